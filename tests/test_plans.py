"""Physical plans: day filters reach the scans, reports read only the
columns they use, and no step evaluates Python per row."""

from __future__ import annotations

import datetime as dt

from marketlake import jobs, schemas
from marketlake.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_range_of_days_reaches_the_scan(spark, sf0001):
    store = jobs.warehouse_store(spark, sf0001)
    plan = _plan(store.read("fact_candles", schemas.FACT_CANDLES, before=dt.date(2024, 1, 1)))
    assert "PushedFilters: [IsNotNull(load_date), LessThan(load_date,2024-01-01)]" in plan


def test_reports_read_only_needed_columns(spark, sf0001):
    store = jobs.warehouse_store(spark, sf0001)
    plan = _plan(reports.daily_volume(store))
    assert "ReadSchema: struct<candle_volume:bigint,candle_time_stamp:bigint>" in plan


def test_no_python_evaluation_in_loads_and_reports(spark, sf0001):
    store = jobs.warehouse_store(spark, sf0001)
    for df in [reports.top_companies_by_volume(store), reports.news_by_hour(store),
               reports.sentiment_by_ticker_day(store), jobs.typed_bars(spark, sf0001),
               jobs.rejected_listings(spark, sf0001), jobs.unmatched_tickers(spark, sf0001)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
