"""Results do not depend on the session time zone."""

from __future__ import annotations

from marketlake import jobs

TIME_QUERIES = ["typed_bars", "daily_market_summary", "news_by_hour", "build_dim_companies", "late_bars",
                "stream_ticker_mentions_hourly", "build_fact_candles"]


def test_results_are_the_same_in_any_session_zone(spark, sf0001):
    utc = {name: sorted(getattr(jobs, name)(spark, sf0001).collect()) for name in TIME_QUERIES}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        tokyo = {name: sorted(getattr(jobs, name)(spark, sf0001).collect()) for name in TIME_QUERIES}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for name in TIME_QUERIES:
        assert tokyo[name] == utc[name], name
