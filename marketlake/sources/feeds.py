"""Decode landed HTTP response bodies of the four feeds into records.

Bodies are parsed once into Spark's VARIANT type. Variant paths are
case-sensitive, so a bar's ``T`` (ticker) and ``t`` (time) stay apart, and
every field is read with ``try_variant_get`` so a missing key or an
unexpected type gives null instead of failing the batch. Each decoder
returns the records and the responses it could not decode, with a reason,
for the quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import request_window_bounds

NEWS_CAP = 1000

COMPANY_FIELDS = [
    ("name", "string"), ("ticker", "string"), ("exchange", "string"), ("isDelisted", "boolean"),
    ("category", "string"), ("sector", "string"), ("industry", "string"), ("sic", "string"),
    ("sicSector", "string"), ("sicIndustry", "string"), ("currency", "string"), ("location", "string"),
]
MARKET_FIELDS = [
    ("market_type", "string"), ("region", "string"), ("primary_exchanges", "string"), ("local_open", "string"),
    ("local_close", "string"), ("current_status", "string"), ("notes", "string"),
]
# Bar keys of the feed and the names they are stored under.
BAR_FIELDS = [
    ("T", "string", "company_ticket"), ("v", "double", "volume"), ("vw", "double", "volume_weighted"),
    ("o", "double", "open"), ("c", "double", "close"), ("h", "double", "high"), ("l", "double", "low"),
    ("t", "bigint", "time_stamp_ms"), ("n", "bigint", "num_of_trades"), ("otc", "boolean", "is_otc"),
]
TOPICS_TYPE = "array<struct<topic:string,relevance_score:string>>"
TICKERS_TYPE = (
    "array<struct<ticker:string,relevance_score:string,ticker_sentiment_score:string,ticker_sentiment_label:string>>"
)
NEWS_FIELDS = [
    ("title", "string"), ("url", "string"), ("time_published", "string"), ("authors", "array<string>"),
    ("summary", "string"), ("source", "string"), ("overall_sentiment_score", "double"),
    ("overall_sentiment_label", "string"), ("topics", TOPICS_TYPE), ("ticker_sentiment", TICKERS_TYPE),
]


@dataclass
class Decoded:
    records: DataFrame
    rejected: DataFrame


def _field(v: Column, key: str, type_: str) -> Column:
    return F.try_variant_get(v, "$." + key, type_)


def _responses(responses: DataFrame, feed: str) -> DataFrame:
    return responses.where(F.col("feed") == feed).select(
        "batch_date", F.col("request_no").cast("bigint").alias("request_no"), "body",
        F.try_parse_json("body").alias("_doc"),
    )


def _decode(responses: DataFrame, feed: str, path: str, fields, missing_ok: bool) -> Decoded:
    """Explode the array at ``path`` of each body into one row per element."""
    docs = _responses(responses, feed).withColumn("_items", F.try_variant_get("_doc", path, "array<variant>"))
    rejected = docs.where(F.col("_items").isNull()).select(
        "batch_date", "request_no",
        F.when(F.col("_doc").isNull(), F.lit("not_json")).otherwise(F.lit("no_" + path.lstrip("$.") + "_array"))
        .alias("reason"),
        "body",
    )
    if missing_ok:
        rejected = rejected.where(F.col("reason") == "not_json")
    items = docs.select("batch_date", "request_no", F.posexplode("_items").alias("pos", "_e"))
    cols = []
    for f in fields:
        key, type_ = f[0], f[1]
        name = f[2] if len(f) > 2 else key
        cols.append(_field(F.col("_e"), key, type_).alias(name))
    return Decoded(items.select("batch_date", "request_no", "pos", *cols), rejected)


def ingest_companies(responses: DataFrame) -> Decoded:
    """Listing responses (a bare array per exchange request) to company
    records; order is (batch_date, request_no, pos)."""
    return _decode(responses, "listings", "$", COMPANY_FIELDS, missing_ok=False)


def ingest_markets(responses: DataFrame) -> Decoded:
    """Market-status responses to market records; a body without a
    ``markets`` array is an error for that response."""
    return _decode(responses, "markets", "$.markets", MARKET_FIELDS, missing_ok=False)


def ingest_candles(responses: DataFrame) -> Decoded:
    """All-ticker daily bar responses to bars; a body without ``results``
    (a weekend or holiday) means no bars, not an error."""
    return _decode(responses, "bars", "$.results", BAR_FIELDS, missing_ok=True)


def ingest_news(responses: DataFrame) -> Decoded:
    """News-sentiment responses to article records with nested topics and
    ticker mentions; a body without ``feed`` (a rate-limit notice) is an
    error for that response."""
    return _decode(responses, "news", "$.feed", NEWS_FIELDS, missing_ok=False)


def news_request_windows(responses: DataFrame) -> DataFrame:
    """The three request time ranges of each day with news responses."""
    days = responses.where(F.col("feed") == "news").select("batch_date").distinct()
    return days.select("batch_date", F.inline(request_window_bounds("batch_date")))


def news_select_responses(responses: DataFrame, cap: int = NEWS_CAP) -> DataFrame:
    """Which window responses a day keeps under the provider's article cap.

    A day's news responses in request order are windows 1, 2 and 3. When
    the whole-day window returned fewer items than the cap it is complete
    and kept alone; exactly the cap means it was cut off, so the two half
    days replace it; more than the cap keeps all three. ``at_cap`` flags a
    kept response that itself reached the cap.
    """
    news = _responses(responses, "news").select(
        "batch_date", "request_no", F.size(F.try_variant_get("_doc", "$.feed", "array<variant>")).alias("_n")
    )
    day = Window.partitionBy("batch_date")
    ranked = news.select(
        "batch_date", "request_no",
        F.row_number().over(day.orderBy("request_no")).cast("int").alias("window_no"),
        F.when(F.col("_n") >= 0, F.col("_n")).cast("int").alias("n_items"),
    )
    ranked = ranked.withColumn(
        "_k", F.coalesce(F.max(F.when(F.col("window_no") == 1, F.col("n_items"))).over(day), F.lit(0))
    )
    k = F.col("_k")
    keep = (
        F.when(k < cap, F.col("window_no") == 1)
        .when(k == cap, F.col("window_no").isin(2, 3))
        .otherwise(F.col("window_no").isin(1, 2, 3))
    )
    return ranked.where(keep).select(
        "batch_date", "request_no", "window_no", "n_items", F.coalesce(F.col("n_items") == cap, F.lit(False))
        .alias("at_cap")
    )


def selected_news(responses: DataFrame) -> Decoded:
    """Article records of the responses each day keeps."""
    decoded = ingest_news(responses)
    kept = news_select_responses(responses).select("request_no")
    return Decoded(decoded.records.join(kept, "request_no", "left_semi"), decoded.rejected)


# Expected-result SQL (DuckDB, over feed_responses as a view).
NEWS_REQUEST_WINDOWS_SQL = """
WITH d AS (SELECT DISTINCT batch_date FROM feed_responses WHERE feed = 'news'),
w AS (SELECT * FROM (VALUES (1, 'T0000', 'T2359'), (2, 'T0000', 'T1200'), (3, 'T1201', 'T2359')) v(no, f, t))
SELECT batch_date, CAST(w.no AS INTEGER) AS window_no, strftime(batch_date, '%Y%m%d') || w.f AS time_from,
       strftime(batch_date, '%Y%m%d') || w.t AS time_to
FROM d JOIN w ON true
"""
