"""Reports over the loaded master and warehouse tables.

Company reports count the current version of each ticker, delisted ones
included. Trading reports use the bar's own UTC date, not the day it was
loaded under. Reports that join candles to companies keep only candles of
the current version, as the warehouse's analysts do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions import epoch_ms_utc_date, fill_otc, flag_to_int, location_country, parse_published
from marketlake.operators.versions import current_versions
from marketlake.plans import master
from marketlake.plans.warehouse import QUARANTINE_TABLE as WAREHOUSE_QUARANTINE
from marketlake.plans.warehouse import expand_links, link_runs, title_copies, warehouse_row_counts, warehouse_table
from marketlake.store import Store


def table_row_counts(store: Store) -> DataFrame:
    """Row count of every master and warehouse table (0 when empty)."""
    return master.master_row_counts(store).unionByName(warehouse_row_counts(store))


def current_companies(store: Store) -> DataFrame:
    cols = schemas.public(schemas.DIM_COMPANIES)
    return current_versions(warehouse_table(store, "dim_companies")).select(*cols)


def _count_by(df: DataFrame, key, name: str, ordered: bool) -> DataFrame:
    out = df.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias("n_companies"))
    return out.orderBy(F.desc("n_companies"), F.asc(name)) if ordered else out


def companies_by_exchange(store: Store) -> DataFrame:
    return _count_by(current_companies(store), F.col("company_exchange_name"), "company_exchange_name", False)


def companies_by_delisted(store: Store) -> DataFrame:
    return _count_by(current_companies(store), F.col("company_is_delisted"), "company_is_delisted", False)


def companies_by_country(store: Store) -> DataFrame:
    return _count_by(current_companies(store), location_country("company_location"), "country", True)


def companies_by_sector(store: Store) -> DataFrame:
    return _count_by(current_companies(store), F.col("company_industry_sector"), "sector", True)


def companies_by_sic_sector(store: Store) -> DataFrame:
    return _count_by(current_companies(store), F.col("company_sic_sector"), "sic_sector", True)


def companies_by_category(store: Store) -> DataFrame:
    return _count_by(current_companies(store), F.col("company_category"), "category", True)


def _candles_by_trade_date(store: Store) -> DataFrame:
    return warehouse_table(store, "fact_candles").withColumn("trade_date", epoch_ms_utc_date("candle_time_stamp"))


def daily_market_summary(store: Store) -> DataFrame:
    return (
        _candles_by_trade_date(store)
        .groupBy("trade_date")
        .agg(
            F.sum("candle_volume").alias("total_volume"),
            F.sum(F.col("candle_num_of_trades").cast("long")).alias("total_trades"),
            F.sum(flag_to_int(fill_otc("candle_is_otc"))).cast("long").alias("n_otc"),
        )
        .orderBy("trade_date")
    )


def daily_volume(store: Store) -> DataFrame:
    return (
        _candles_by_trade_date(store).groupBy("trade_date").agg(F.sum("candle_volume").alias("total_volume"))
        .orderBy("trade_date")
    )


def daily_trades(store: Store) -> DataFrame:
    return (
        _candles_by_trade_date(store)
        .groupBy("trade_date")
        .agg(F.sum(F.col("candle_num_of_trades").cast("long")).alias("total_trades"))
        .orderBy("trade_date")
    )


def candles_of_current_versions(store: Store) -> DataFrame:
    """Candles joined to the current version of their company; candles of
    an older version are left out."""
    current = current_companies(store)
    return warehouse_table(store, "fact_candles").join(
        current, F.col("candle_company_id") == F.col("company_id"), "inner"
    )


def avg_volume_by_sector(store: Store) -> DataFrame:
    return (
        candles_of_current_versions(store)
        .groupBy(F.col("company_industry_sector").alias("sector"))
        .agg(F.avg("candle_volume").alias("avg_volume"))
        .orderBy(F.desc("avg_volume"), F.asc("sector"))
    )


def avg_volume_by_sic_sector(store: Store) -> DataFrame:
    return (
        candles_of_current_versions(store)
        .groupBy(F.col("company_sic_sector").alias("sic_sector"))
        .agg(F.avg("candle_volume").alias("avg_volume"))
        .orderBy(F.desc("avg_volume"), F.asc("sic_sector"))
    )


def top_companies_by_volume(store: Store, k: int = 10) -> DataFrame:
    """The k company names with the largest total volume; the name breaks
    ties. Tickers sharing a name count as one company."""
    totals = (
        candles_of_current_versions(store)
        .groupBy("company_name")
        .agg(
            F.sum("candle_volume").alias("total_volume"),
            F.sum(F.col("candle_num_of_trades").cast("long")).alias("total_trades"),
        )
    )
    order = [F.desc("total_volume"), F.asc("company_name")]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "company_name", "total_volume", "total_trades"
    ).orderBy("rank")


def news_by_source(store: Store) -> DataFrame:
    return (
        warehouse_table(store, "dim_news")
        .groupBy(F.col("new_source").alias("source"))
        .agg(F.count(F.lit(1)).alias("n_articles"))
        .orderBy(F.desc("n_articles"), F.asc("source"))
    )


def news_by_hour(store: Store) -> DataFrame:
    return (
        warehouse_table(store, "dim_news")
        .groupBy(F.hour(parse_published("new_time_published")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_articles"))
        .orderBy("hour")
    )


def preview_fact_candles(store: Store, n: int = 20) -> DataFrame:
    return warehouse_table(store, "fact_candles").orderBy("candle_id").limit(n)


def distinct_company_names(store: Store) -> DataFrame:
    return (
        master.company_delta(store)
        .groupBy("batch_date", "company_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def repeated_titles(store: Store) -> DataFrame:
    return (
        warehouse_table(store, "dim_news")
        .groupBy(F.col("new_title").alias("title"))
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.countDistinct("news_time_id").alias("n_days"),
            F.countDistinct("new_url").alias("n_urls"),
        )
        .where(F.col("n_copies") >= 2)
    )


def _weighted_mean(value: str, weight: str) -> Column:
    """Mean of ``value``, each counted ``weight`` times; nulls do not count."""
    return F.try_divide(F.sum(F.col(value) * F.col(weight)), F.sum(F.when(F.col(value).isNotNull(), F.col(weight))))


def articles_per_topic(store: Store) -> DataFrame:
    """A topic's links to the articles of one title overlap: only the longest
    run is expanded to tell which articles it has."""
    runs = link_runs(store, "fact_news_topics")
    links = runs.groupBy("new_topic_topic_id").agg(
        F.sum("n_links").alias("n_links"), _weighted_mean("new_topic_relevance_score", "n_links").alias("avg_relevance")
    )
    longest = runs.groupBy("new_topic_topic_id", "new_topic_new_id").agg(
        F.max("n_links").alias("n_links"), F.lit(0).cast("long").alias("new_topic_id")
    )
    repeated = expand_links(longest.where("n_links > 1"), store.read("dim_news", schemas.DIM_NEWS), "new_topic_id", "new_topic_new_id")
    articles = longest.where("n_links = 1").drop("n_links").unionByName(repeated).groupBy("new_topic_topic_id").agg(
        F.countDistinct("new_topic_new_id").alias("n_articles")
    )
    topics = warehouse_table(store, "dim_topics").withColumnRenamed("topic_id", "new_topic_topic_id")
    return links.join(articles, "new_topic_topic_id").join(topics, "new_topic_topic_id").select(
        "topic_name", "n_links", "n_articles", "avg_relevance"
    )


def _news_day(store: Store) -> DataFrame:
    """new_id with the date of its day key."""
    times = warehouse_table(store, "dim_time").select("time_id", "date")
    return warehouse_table(store, "dim_news").select("new_id", "news_time_id").join(
        times, F.col("news_time_id") == F.col("time_id")
    ).select("new_id", "date")


def _company_tickers(store: Store) -> DataFrame:
    return warehouse_table(store, "dim_companies").select("company_id", "company_ticket")


BULLISH_LABELS = ["Bullish", "Somewhat-Bullish"]


def _mentions_by_day(store: Store) -> DataFrame:
    """Links between companies and articles with the ticker and the article's
    day. A row counts for ``n_articles`` links, those to the articles that one
    title has on that day."""
    runs = link_runs(store, "fact_news_companies").join(
        _company_tickers(store), F.col("new_company_company_id") == F.col("company_id")
    )
    single = runs.where("n_links = 1").join(_news_day(store), F.col("new_company_new_id") == F.col("new_id")).drop("new_id")
    copies = title_copies(store.read("dim_news", schemas.DIM_NEWS)).join(_news_day(store), "new_id")
    days = copies.groupBy("first_new_id", "date").agg(
        F.count(F.lit(1)).alias("n_articles"), F.max("copy_no").alias("_last_copy")
    )
    repeated = runs.where("n_links > 1").join(
        days, (F.col("new_company_new_id") == F.col("first_new_id")) & (F.col("_last_copy") <= F.col("n_links"))
    ).drop("first_new_id", "_last_copy")
    return single.withColumn("n_articles", F.lit(1).cast("long")).unionByName(repeated)


def sentiment_by_ticker_day(store: Store) -> DataFrame:
    bullish = F.col("new_company_ticker_sentiment_label").isin(*BULLISH_LABELS)
    return _mentions_by_day(store).groupBy("company_ticket", "date").agg(
        F.sum("n_articles").alias("n_mentions"),
        _weighted_mean("new_company_ticker_sentiment_score", "n_articles").alias("avg_sentiment"),
        _weighted_mean("new_company_relevance_score", "n_articles").alias("avg_relevance"),
        F.sum(F.when(bullish, F.col("n_articles")).otherwise(0)).alias("n_bullish"),
    )


def news_and_volume_by_company_day(store: Store) -> DataFrame:
    """Candle volume beside news mentions per (ticker, day); each side is
    aggregated before the full outer join, so the join is one row per key."""
    tickers = _company_tickers(store)
    times = warehouse_table(store, "dim_time").select("time_id", "date")
    candles = (
        warehouse_table(store, "fact_candles")
        .join(tickers, F.col("candle_company_id") == F.col("company_id"))
        .join(times, F.col("candles_time_id") == F.col("time_id"))
        .groupBy("company_ticket", "date")
        .agg(F.sum("candle_volume").alias("volume"), F.count(F.lit(1)).alias("n_candles"))
    )
    mentions = _mentions_by_day(store).groupBy("company_ticket", "date").agg(F.sum("n_articles").alias("n_mentions"))
    both = candles.join(mentions, ["company_ticket", "date"], "full_outer")
    return both.select(
        "company_ticket", "date", "volume",
        F.coalesce("n_candles", F.lit(0)).alias("n_candles"), F.coalesce("n_mentions", F.lit(0)).alias("n_mentions"),
    )


def daily_sentiment_labels(store: Store) -> DataFrame:
    times = warehouse_table(store, "dim_time").select("time_id", "date")
    return (
        warehouse_table(store, "dim_news")
        .join(times, F.col("news_time_id") == F.col("time_id"))
        .groupBy("date", F.col("new_overall_sentiment_label").alias("label"))
        .agg(F.count(F.lit(1)).alias("n_articles"), F.avg("new_overall_sentiment_score").alias("avg_score"))
    )


def company_version_history(store: Store) -> DataFrame:
    return (
        warehouse_table(store, "dim_companies")
        .groupBy("company_ticket")
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.min("company_time_stamp").alias("first_seen"),
            F.max("company_time_stamp").alias("last_seen"),
            F.countDistinct("company_name").alias("n_names"),
            F.coalesce(F.max(F.col("company_is_delisted").cast("int")) == 1, F.lit(False)).alias("ever_delisted"),
        )
    )


def quarantine_summary(store: Store) -> DataFrame:
    """Rows each load step set aside, per target table; each source row
    counts once."""
    q = store.read(master.QUARANTINE_TABLE, schemas.QUARANTINE).unionByName(
        store.read(WAREHOUSE_QUARANTINE, schemas.QUARANTINE)
    )
    return q.groupBy("table_name").agg(F.countDistinct("source_key").alias("n_rows"))
