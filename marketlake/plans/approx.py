"""Approximate aggregates: distinct tickers per day (HyperLogLog++),
volume quantiles per sector (Greenwald-Khanna) and the most mentioned
tickers. All are single-pass aggregations that combine partial sketches
per task before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.plans import reports
from marketlake.sources.tables import LANDING_POSITION
from marketlake.store import Store

# Relative standard deviation of the distinct-count sketch: 1%, so a 5%
# error bound sits five standard deviations out.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy (0.01% of n).
QUANTILE_ACCURACY = 10_000
# Heavy hitters: every ticker above this share of all mentions.
TOP_SHARE = 0.01


def approx_distinct_tickers_per_day(bars: DataFrame) -> DataFrame:
    return bars.groupBy("batch_date").agg(
        F.approx_count_distinct("T", DISTINCT_RSD).cast("long").alias("n_tickers"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_volume_quantiles_by_sector(store: Store) -> DataFrame:
    quantiles = F.percentile_approx("candle_volume", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        reports.candles_of_current_versions(store)
        .groupBy(F.col("company_industry_sector").alias("sector"))
        .agg(F.count(F.lit(1)).alias("n_candles"), quantiles.alias("q"))
        .select("sector", "n_candles", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


def approx_top_mentioned_tickers(articles: DataFrame, share: float = TOP_SHARE) -> DataFrame:
    """Tickers holding more than ``share`` of all mentions. Counts are exact:
    a per-ticker count is a combinable aggregate whose state is one row per
    distinct ticker, far below the mention volume, so no sketch is needed."""
    entries = (
        articles.dropDuplicates(LANDING_POSITION["articles"])
        .select(F.explode("ticker_sentiment").alias("e"))
        .where(F.col("e.ticker").isNotNull())
    )
    counts = entries.groupBy(F.col("e.ticker").alias("ticker")).agg(F.count(F.lit(1)).alias("n_mentions"))
    total = F.sum("n_mentions").over(Window.partitionBy())
    return counts.withColumn("_total", total).where(F.col("n_mentions") > F.col("_total") * share).drop("_total")
