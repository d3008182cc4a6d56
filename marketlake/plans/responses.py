"""The whole job from what the providers sent: decode the responses, refresh
the master tables and load the warehouse.

A decoded record stands where its response and its place in it put it, so the
loads treat it like any landed record. Which news responses count was decided
by their own sizes, before the load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.plans import master, warehouse
from marketlake.sources import feeds, files
from marketlake.sources.tables import INPUT_COLUMNS
from marketlake.store import Store

DECODERS = {
    "ingest_companies": feeds.ingest_companies, "ingest_markets": feeds.ingest_markets,
    "ingest_candles": feeds.ingest_candles, "ingest_news": feeds.ingest_news,
}
QUARANTINE_TABLE = "_quarantine_responses"


def rejected_responses(decoded: feeds.Decoded, name: str) -> DataFrame:
    """The responses that the decoder ``name`` rejected, as quarantine rows."""
    return decoded.rejected.select(
        F.lit(name).alias("table_name"), F.to_json(F.struct("request_no")).alias("source_key"), "reason",
        F.col("body").alias("record"), F.col("batch_date").alias("load_date"),
    )


def landed_records(responses: DataFrame) -> dict[str, DataFrame]:
    """The decoded records as landed tables. The response's number takes the
    place of the page, except for markets, which count through the day."""
    found = files.feed_records(responses)
    of_day = F.row_number().over(Window.partitionBy("batch_date").orderBy("request_no", "pos"))
    place = {"page_no": F.col("request_no"), "rec_pos": F.col("pos")}
    snapshot = F.col("batch_date")
    bar_names = {"ts" if key == "t" else key: F.col(name) for key, _, name in feeds.BAR_FIELDS}
    tables = {
        "market_records": found["markets"].withColumns({"snapshot_date": snapshot, "rec_pos": of_day}),
        "listings": found["listings"].withColumns({"snapshot_date": snapshot, **place}).withColumn("request_no", F.lit(1)),
        "daily_bars": found["bars"].select("batch_date", *(c.alias(n) for n, c in (place | bar_names).items())),
        "articles": found["news"].withColumns({"window_no": F.lit(1), **place}),
    }
    return {name: df.select(*(F.col(c).cast(t).alias(c) for c, t in INPUT_COLUMNS[name])) for name, df in tables.items()}


def answered_days(responses: DataFrame) -> DataFrame:
    """Days with a response of the bars feed or a readable one of the news
    feed, with or without records."""
    unreadable = feeds.ingest_news(responses).rejected.select("request_no")
    news = responses.where("feed = 'news'").join(unreadable, "request_no", "left_anti")
    return responses.where("feed = 'bars'").select("batch_date").union(news.select("batch_date")).distinct()


def load_responses(store: Store, responses: DataFrame) -> None:
    """Save the decoded records as raw snapshots, set unreadable responses
    aside, and load all pending days into the master and warehouse tables."""
    files.write_raw_snapshots(responses, store.path("raw"))
    rejected = reduce(DataFrame.unionByName, (rejected_responses(decode(responses), name) for name, decode in DECODERS.items()))
    store.replace(rejected, QUARANTINE_TABLE, schemas.QUARANTINE)
    # Every load reads its records several times; decode them once.
    markets, listings, bars, articles = (df.checkpoint() for df in landed_records(responses).values())
    master.refresh_master(store, markets, listings)
    warehouse.load_warehouse(store, listings, bars, articles, answered=answered_days(responses).checkpoint())


def rows_by_table_and_day(store: Store) -> DataFrame:
    """Rows that each load day gave each master and warehouse table."""
    counts = warehouse.rows_by_load_day(store, master.JOB).unionByName(warehouse.rows_by_load_day(store))
    return counts.select("table_name", "load_date", "n_rows")
