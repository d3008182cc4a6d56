"""The landed input tables, read with their canonical column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column order and types of each landed table.
INPUT_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "market_records": [
        ("snapshot_date", "date"), ("rec_pos", "int"), ("market_type", "string"), ("region", "string"),
        ("primary_exchanges", "string"), ("local_open", "string"), ("local_close", "string"),
        ("current_status", "string"), ("notes", "string"),
    ],
    "listings": [
        ("snapshot_date", "date"), ("request_no", "int"), ("page_no", "bigint"), ("rec_pos", "int"),
        ("ticker", "string"), ("name", "string"), ("exchange", "string"), ("isDelisted", "boolean"),
        ("category", "string"), ("sector", "string"), ("industry", "string"), ("sic", "string"),
        ("sicSector", "string"), ("sicIndustry", "string"), ("currency", "string"), ("location", "string"),
    ],
    "daily_bars": [
        ("batch_date", "date"), ("page_no", "bigint"), ("rec_pos", "int"), ("T", "string"), ("v", "double"),
        ("vw", "double"), ("o", "double"), ("c", "double"), ("h", "double"), ("l", "double"), ("ts", "bigint"),
        ("n", "bigint"), ("otc", "boolean"),
    ],
    "articles": [
        ("batch_date", "date"), ("window_no", "int"), ("page_no", "bigint"), ("rec_pos", "int"),
        ("title", "string"), ("url", "string"), ("time_published", "string"), ("authors", "array<string>"),
        ("summary", "string"), ("source", "string"), ("overall_sentiment_score", "double"),
        ("overall_sentiment_label", "string"),
        ("topics", "array<struct<topic:string,relevance_score:string>>"),
        (
            "ticker_sentiment",
            "array<struct<ticker:string,relevance_score:string,"
            "ticker_sentiment_score:string,ticker_sentiment_label:string>>",
        ),
    ],
    "feed_responses": [("request_no", "bigint"), ("batch_date", "date"), ("feed", "string"), ("body", "string")],
}

# Columns that locate a landed record; rows equal in them are copies.
LANDING_POSITION: dict[str, list[str]] = {
    "market_records": ["snapshot_date", "rec_pos"],
    "listings": ["snapshot_date", "request_no", "page_no", "rec_pos"],
    "daily_bars": ["batch_date", "page_no", "rec_pos"],
    "articles": ["batch_date", "window_no", "page_no", "rec_pos"],
    "feed_responses": ["request_no"],
}


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``{source_dir}/{name}.parquet`` with the canonical column types."""
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in INPUT_COLUMNS[name]])
