"""Schemas of the stored master and warehouse tables.

Each stored schema is the table's public columns plus ``load_date``, the day
partition written by the load. ``public(schema)`` drops that column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from marketlake.store import LOAD_DATE


def _table(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols] + [StructField(LOAD_DATE, DateType(), True)])


def public(schema: StructType) -> list[str]:
    """Column names of a stored table without the load partition."""
    return [f.name for f in schema.fields if f.name != LOAD_DATE]


S, L, I, D, B, TS, DT = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType(), TimestampNTZType(), DateType()

REGIONS = _table(
    ("region_id", L), ("region_name", S), ("region_local_open", S), ("region_local_close", S),
    ("region_update_time_stamp", TS),
)
EXCHANGES = _table(
    ("exchange_id", L), ("exchange_region_id", L), ("exchange_name", S), ("company_update_time_stamp", TS),
)
INDUSTRIES = _table(
    ("industry_id", L), ("industry_name", S), ("industry_sector", S), ("industry_update_time_stamp", TS),
)
SIC_INDUSTRIES = _table(
    ("sic_id", I), ("sic_industry", S), ("sic_sector", S), ("sicindustry_update_time_stamp", TS),
)
COMPANIES = _table(
    ("company_id", L), ("company_exchange_id", L), ("company_industry_id", L), ("company_sic_id", I),
    ("company_update_time_stamp", TS), ("company_name", S), ("company_ticket", S), ("company_is_delisted", B),
    ("company_category", S), ("company_currency", S), ("company_location", S),
)

DESCRIPTIVE = [
    "company_name", "company_ticket", "company_is_delisted", "company_category", "company_currency",
    "company_location", "company_exchange_name", "company_region_name", "company_industry_name",
    "company_industry_sector", "company_sic_industry", "company_sic_sector",
]

COMPANY_DELTA = _table(
    ("batch_date", DT), ("master_company_id", L), ("company_name", S), ("company_ticket", S),
    ("company_is_delisted", B), ("company_category", S), ("company_currency", S), ("company_location", S),
    ("company_exchange_name", S), ("company_region_name", S), ("company_industry_name", S),
    ("company_industry_sector", S), ("company_sic_industry", S), ("company_sic_sector", S),
)
DIM_COMPANIES = _table(
    ("company_id", L), ("company_name", S), ("company_time_stamp", TS), ("company_ticket", S),
    ("company_is_delisted", B), ("company_category", S), ("company_currency", S), ("company_location", S),
    ("company_exchange_name", S), ("company_region_name", S), ("company_industry_name", S),
    ("company_industry_sector", S), ("company_sic_industry", S), ("company_sic_sector", S),
)
DIM_TIME = _table(
    ("time_id", L), ("date", DT), ("day_of_week", S), ("month", S), ("quarter", S), ("year", I),
)
DIM_TOPICS = _table(("topic_id", L), ("topic_name", S))
DIM_NEWS = _table(
    ("new_id", L), ("new_title", S), ("new_url", S), ("new_time_published", S), ("new_authors", ArrayType(S)),
    ("new_summary", S), ("new_source", S), ("new_overall_sentiment_score", D), ("new_overall_sentiment_label", S),
    ("news_time_id", L),
)
FACT_CANDLES = _table(
    ("candle_id", L), ("candle_company_id", L), ("candle_volume", L), ("candle_volume_weighted", D),
    ("candle_open", D), ("candle_close", D), ("candle_high", D), ("candle_low", D), ("candle_time_stamp", L),
    ("candle_num_of_trades", I), ("candle_is_otc", B), ("candles_time_id", L),
)
FACT_NEWS_TOPICS = _table(
    ("new_topic_id", L), ("new_topic_new_id", L), ("new_topic_topic_id", L), ("new_topic_relevance_score", D),
)
FACT_NEWS_COMPANIES = _table(
    ("new_company_id", L), ("new_company_company_id", L), ("new_company_new_id", L),
    ("new_company_relevance_score", D), ("new_company_ticker_sentiment_score", D),
    ("new_company_ticker_sentiment_label", S),
)
QUARANTINE = _table(("table_name", S), ("source_key", S), ("reason", S), ("record", S))

MASTER_TABLES = {
    "regions": REGIONS,
    "exchanges": EXCHANGES,
    "industries": INDUSTRIES,
    "sicindustries": SIC_INDUSTRIES,
    "companies": COMPANIES,
}
WAREHOUSE_TABLES = {
    "dim_time": DIM_TIME,
    "dim_companies": DIM_COMPANIES,
    "dim_topics": DIM_TOPICS,
    "dim_news": DIM_NEWS,
    "fact_candles": FACT_CANDLES,
    "fact_news_topics": FACT_NEWS_TOPICS,
    "fact_news_companies": FACT_NEWS_COMPANIES,
}
# Rows of the news bridges for titles stored more than once. A row stands for
# ``n_links`` bridge rows with consecutive ids, one for each of the first
# ``n_links`` articles of the title; it holds the first id and the first article.
LINK_RUNS = {
    name: StructType([*WAREHOUSE_TABLES[name].fields[:-1], StructField("n_links", L, True), WAREHOUSE_TABLES[name].fields[-1]])
    for name in ("fact_news_topics", "fact_news_companies")
}
