"""Data-quality views over the landed tables: what the loads clean, split,
reject, find late or unmatched, and how often records were landed twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions import blank_to_null, epoch_ms_to_timestamp, epoch_ms_utc_date, fill_otc, split_list
from marketlake.operators.versions import match_current_version, version_ranges
from marketlake.plans import master
from marketlake.plans.warehouse import QUARANTINE_TABLE, last_bars, rows_by_load_day, warehouse_table
from marketlake.sources.tables import LANDING_POSITION
from marketlake.store import LOAD_DATE, Store


def clean_listings(listings: DataFrame) -> DataFrame:
    """Distinct cleaned company records per snapshot, with how many landed
    rows gave each; no exchange or currency filter."""
    fields = master.COMPANY_FIELDS
    rows = master.clean(listings.select("snapshot_date", *fields), fields)
    return rows.groupBy("snapshot_date", *fields).agg(F.count(F.lit(1)).alias("n_rows")).select(
        "snapshot_date", "exchange", "industry", "sector", "sic", "name", "ticker",
        F.col("isDelisted").alias("is_delisted"), "category", "currency", "location", "n_rows",
    )


def split_exchange_lists(market_records: DataFrame) -> DataFrame:
    """One row per exchange named in each distinct market record's list."""
    rec = market_records.dropDuplicates(LANDING_POSITION["market_records"]).withColumn(
        "_list", blank_to_null("primary_exchanges")
    )
    return rec.where(F.col("_list").isNotNull()).select(
        "snapshot_date", "rec_pos", F.posexplode(split_list("_list")).alias("part_no", "exchange_name"), "region"
    ).select("snapshot_date", "rec_pos", "part_no", "region", "exchange_name")


def rejected_listings(store: Store, listings: DataFrame) -> DataFrame:
    """Listing positions that cannot become a company, with the first reason."""
    rows = master.company_rows(
        listings,
        store.read("exchanges", schemas.EXCHANGES),
        store.read("industries", schemas.INDUSTRIES),
        store.read("sicindustries", schemas.SIC_INDUSTRIES),
    )
    return rows.where(F.col("reason").isNotNull()).select(
        "snapshot_date", "request_no", "page_no", "rec_pos", F.col("raw_ticker").alias("ticker"), "reason"
    )


def sic_conflicts(listings: DataFrame) -> DataFrame:
    """SIC codes with several name pairs, and pairs with several codes."""
    rows = master.clean(listings.select("sic", "sicIndustry", "sicSector"), ["sic", "sicIndustry", "sicSector"])
    triples = rows.groupBy("sic", "sicIndustry", "sicSector").agg(F.count(F.lit(1)).alias("n"))
    codes = (
        triples.groupBy("sic")
        .agg(F.count(F.lit(1)).alias("n_variants"), F.sum("n").alias("n_rows"))
        .where(F.col("n_variants") >= 2)
        .select(F.lit("code").alias("kind"), F.col("sic").alias("value"), "n_variants", "n_rows")
    )
    pairs = (
        triples.groupBy("sicIndustry", "sicSector")
        .agg(F.count(F.lit(1)).alias("n_variants"), F.sum("n").alias("n_rows"))
        .where(F.col("n_variants") >= 2)
        .select(F.lit("pair").alias("kind"), F.concat_ws("|", "sicIndustry", "sicSector").alias("value"),
                "n_variants", "n_rows")
    )
    return codes.unionByName(pairs)


def late_bars(bars: DataFrame) -> DataFrame:
    """Per load day, bars whose own UTC date is another day."""
    distinct = bars.dropDuplicates(LANDING_POSITION["daily_bars"])
    own = epoch_ms_utc_date("ts")
    late = own.isNotNull() & (own != F.col("batch_date"))
    return distinct.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.count_if(late).alias("n_late"),
        F.count_if(late & (own < F.col("batch_date"))).alias("n_earlier"),
    )


def unmatched_tickers(store: Store, bars: DataFrame) -> DataFrame:
    """Tickers whose last bar of a day matched no company version."""
    last = last_bars(bars).select("batch_date", "T")
    ranges = version_ranges(warehouse_table(store, "dim_companies"))
    matched = match_current_version(last, "T", "batch_date", ranges).select("batch_date", "T")
    missed = last.join(matched, ["batch_date", "T"], "left_anti")
    return missed.groupBy(F.col("T").alias("ticker")).agg(
        F.countDistinct("batch_date").alias("n_days"),
        F.min("batch_date").alias("first_date"),
        F.max("batch_date").alias("last_date"),
    )


def landing_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """Per landed table: rows, distinct landing positions and the excess."""
    parts = []
    for name, df in tables.items():
        pos = LANDING_POSITION[name]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct(*pos).alias("n_positions")).select(
                F.lit(name).alias("table_name"), "n_rows", "n_positions",
                (F.col("n_rows") - F.col("n_positions")).alias("n_extra"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The table that each feed's records end in.
TARGETS = {"listings": "companies", "daily_bars": "fact_candles", "articles": "dim_news"}


def reconcile_daily_load(store: Store, tables: dict[str, DataFrame]) -> DataFrame:
    """What became of the records landed per feed and day.

    Every landing position counts once: as stored, as quarantined, or as
    skipped, which is the rest. Stored and quarantined records are counted from
    what the loads recorded per day, so only the landed tables are read whole.
    """
    landed = reduce(DataFrame.unionByName, (
        tables[feed].groupBy(F.col(LANDING_POSITION[feed][0]).alias(LOAD_DATE)).agg(
            F.count(F.lit(1)).alias("n_rows"), F.countDistinct(*LANDING_POSITION[feed][1:]).alias("n_positions")
        ).withColumns({"feed": F.lit(feed), "table_name": F.lit(target)})
        for feed, target in TARGETS.items()
    ))
    stored = rows_by_load_day(store).unionByName(rows_by_load_day(store, master.JOB)).select("table_name", LOAD_DATE, F.col("n_rows").alias("n_stored"))
    set_aside = reduce(DataFrame.unionByName, (store.read(t, schemas.QUARANTINE) for t in (master.QUARANTINE_TABLE, QUARANTINE_TABLE)))
    set_aside = set_aside.groupBy("table_name", LOAD_DATE).agg(F.countDistinct("source_key").alias("n_quarantined"))
    keys = ["table_name", LOAD_DATE]
    counted = landed.join(stored, keys, "left").join(set_aside, keys, "left").fillna(0, ["n_stored", "n_quarantined"])
    return counted.select(
        "feed", LOAD_DATE, "n_rows", (F.col("n_rows") - F.col("n_positions")).alias("n_copies"), "n_stored", "n_quarantined",
        (F.col("n_positions") - F.col("n_stored") - F.col("n_quarantined")).alias("n_skipped"),
    )


# Columns whose values are checked as they land, with the most characters
# that the warehouse stores, if it sets a limit.
CHECKED_COLUMNS: dict[str, dict[str, int | None]] = {
    "listings": {
        "ticker": 10, "currency": 10, "exchange": 100, "name": 255, "category": 255, "location": 255, "industry": 255,
        "sector": 255, "sicIndustry": 255, "sicSector": 255, "sic": None, "isDelisted": None,
    },
    "market_records": {"region": 50, "primary_exchanges": None, "local_open": None, "local_close": None},
    "daily_bars": {"T": 10, **dict.fromkeys(["v", "vw", "o", "c", "h", "l", "ts", "n"])},
    "articles": {
        "title": None, "url": None, "time_published": 15, "overall_sentiment_score": None, "overall_sentiment_label": 255,
    },
}


def feed_quality_by_day(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing and too long values per table, day and column.

    Each record becomes its position and two sets of flags before copies are
    removed, so texts are never shuffled.
    """
    parts = []
    for name, df in tables.items():
        types = dict(df.dtypes)
        missing, too_long = {}, {}
        for column, most in CHECKED_COLUMNS[name].items():
            value = blank_to_null(column) if types[column] == "string" else F.col(column)
            missing[column] = value.isNull()
            too_long[column] = F.coalesce(F.length(column) > most, F.lit(False)) if most else F.lit(False)
        position = LANDING_POSITION[name]
        flags = df.select(
            *position, F.struct(*(c.alias(n) for n, c in missing.items())).alias("missing"),
            F.struct(*(c.alias(n) for n, c in too_long.items())).alias("too_long"),
        ).dropDuplicates(position)
        counts = flags.groupBy(F.col(position[0]).alias("load_date")).agg(
            F.count(F.lit(1)).alias("n_records"),
            F.array(*(
                F.struct(
                    F.lit(column).alias("column_name"), F.count_if(F.col("missing")[column]).alias("n_missing"),
                    F.count_if(F.col("too_long")[column]).alias("n_too_long"),
                )
                for column in missing
            )).alias("columns"),
        )
        parts.append(counts.select(F.lit(name).alias("table_name"), "load_date", "n_records", F.inline("columns")).select(
            "table_name", "load_date", "column_name", "n_records", "n_missing", "n_too_long"
        ))
    return reduce(DataFrame.unionByName, parts)


def latest_listing_snapshot(listings: DataFrame) -> DataFrame:
    """Every row of the newest snapshot, copies included."""
    newest = listings.agg(F.max("snapshot_date").alias("_newest"))
    return listings.join(F.broadcast(newest), F.col("snapshot_date") == F.col("_newest")).drop("_newest")


def typed_bars(bars: DataFrame) -> DataFrame:
    """Bars renamed and typed for analysis, one per landing position."""
    return bars.dropDuplicates(LANDING_POSITION["daily_bars"]).select(
        "batch_date", "page_no", "rec_pos",
        F.col("T").alias("company_ticket"), F.col("v").alias("volume"), F.col("vw").alias("volume_weighted"),
        F.col("o").alias("open"), F.col("c").alias("close"), F.col("h").alias("high"), F.col("l").alias("low"),
        epoch_ms_to_timestamp("ts").alias("time_stamp"), F.col("n").alias("num_of_trades"),
        fill_otc("otc").alias("is_otc"),
    )


def distinct_topics(articles: DataFrame) -> DataFrame:
    """Distinct topic names over all records, with their mention counts."""
    distinct = articles.dropDuplicates(LANDING_POSITION["articles"])
    return (
        distinct.select(F.explode("topics").alias("t"))
        .where(F.col("t.topic").isNotNull())
        .groupBy(F.col("t.topic").alias("topic_name"))
        .agg(F.count(F.lit(1)).alias("n_mentions"))
    )


# Expected-result SQL (DuckDB, over the landed tables as views) stating what the
# queries above return.

# Blank test in RE2 syntax: Unicode separators, ASCII controls that count as
# space, and the information separators U+001C to U+001F.
BLANK_RE = r"'^[\pZ\t\n\x0b\x0c\r\x1c-\x1f\x85]*$'"


def _nb(col: str) -> str:
    return f"CASE WHEN NOT regexp_matches({col}, {BLANK_RE}) THEN {col} END"


LATE_BARS_SQL = """
WITH d AS (SELECT DISTINCT batch_date, page_no, rec_pos, ts FROM daily_bars),
o AS (SELECT batch_date, CAST(epoch_ms(ts) AS DATE) AS own FROM d)
SELECT batch_date,
       CAST(count(*) AS BIGINT) AS n_bars,
       CAST(count(*) FILTER (WHERE own IS NOT NULL AND own <> batch_date) AS BIGINT) AS n_late,
       CAST(count(*) FILTER (WHERE own IS NOT NULL AND own < batch_date) AS BIGINT) AS n_earlier
FROM o GROUP BY batch_date
"""

LANDING_DUPLICATES_SQL = """
SELECT 'market_records' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT snapshot_date, rec_pos FROM market_records)) AS BIGINT) AS n_positions
FROM market_records
UNION ALL
SELECT 'listings', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT snapshot_date, request_no, page_no, rec_pos FROM listings)) FROM listings
UNION ALL
SELECT 'daily_bars', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT batch_date, page_no, rec_pos FROM daily_bars)) FROM daily_bars
UNION ALL
SELECT 'articles', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT batch_date, window_no, page_no, rec_pos FROM articles)) FROM articles
UNION ALL
SELECT 'feed_responses', count(*), (SELECT count(DISTINCT request_no) FROM feed_responses) FROM feed_responses
"""
LANDING_DUPLICATES_SQL = (
    "SELECT table_name, n_rows, n_positions, CAST(n_rows - n_positions AS BIGINT) AS n_extra FROM ("
    + LANDING_DUPLICATES_SQL + ")"
)

TYPED_BARS_SQL = """
SELECT DISTINCT batch_date, page_no, rec_pos, "T" AS company_ticket, v AS volume, vw AS volume_weighted,
       o AS open, c AS close, h AS high, l AS low, epoch_ms(ts) AS time_stamp, n AS num_of_trades,
       coalesce(otc, false) AS is_otc
FROM daily_bars
"""

LATEST_LISTING_SNAPSHOT_SQL = """
SELECT * FROM listings WHERE snapshot_date = (SELECT max(snapshot_date) FROM listings)
"""

SPLIT_EXCHANGE_LISTS_SQL = f"""
WITH r AS (SELECT DISTINCT snapshot_date, rec_pos, region, primary_exchanges FROM market_records),
s AS (SELECT snapshot_date, rec_pos, region, string_split(primary_exchanges, ', ') AS parts FROM r
      WHERE {_nb('primary_exchanges')} IS NOT NULL),
e AS (SELECT snapshot_date, rec_pos, region, parts, unnest(range(1, len(parts) + 1)) AS i FROM s)
SELECT snapshot_date, rec_pos, CAST(i - 1 AS INTEGER) AS part_no, region, parts[i] AS exchange_name FROM e
"""

_TEN = ["exchange", "industry", "sector", "sic", "name", "ticker", "category", "currency", "location"]

CLEAN_LISTINGS_SQL = (
    "WITH c AS (SELECT snapshot_date, "
    + ", ".join(f"{_nb(f)} AS {f}" for f in _TEN)
    + ', "isDelisted" AS is_delisted FROM listings) '
    + "SELECT snapshot_date, exchange, industry, sector, sic, name, ticker, is_delisted, category, currency, "
    + "location, CAST(count(*) AS BIGINT) AS n_rows FROM c WHERE "
    + " AND ".join(f"{f} IS NOT NULL" for f in _TEN + ["is_delisted"])
    + " GROUP BY ALL"
)

SIC_CONFLICTS_SQL = f"""
WITH c AS (SELECT {_nb('sic')} AS sic, {_nb('"sicIndustry"')} AS ind, {_nb('"sicSector"')} AS sec FROM listings),
t AS (SELECT sic, ind, sec, count(*) AS n FROM c
      WHERE sic IS NOT NULL AND ind IS NOT NULL AND sec IS NOT NULL GROUP BY ALL)
SELECT 'code' AS kind, sic AS value, CAST(count(*) AS BIGINT) AS n_variants, CAST(sum(n) AS BIGINT) AS n_rows
FROM t GROUP BY sic HAVING count(*) >= 2
UNION ALL
SELECT 'pair', ind || '|' || sec, CAST(count(*) AS BIGINT), CAST(sum(n) AS BIGINT)
FROM t GROUP BY ind, sec HAVING count(*) >= 2
"""

DISTINCT_TOPICS_SQL = """
WITH a AS (SELECT DISTINCT ON (batch_date, window_no, page_no, rec_pos) topics FROM articles),
e AS (SELECT unnest(topics) AS t FROM a)
SELECT t.topic AS topic_name, CAST(count(*) AS BIGINT) AS n_mentions FROM e WHERE t.topic IS NOT NULL GROUP BY 1
"""
