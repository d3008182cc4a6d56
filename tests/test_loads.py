"""Replays, resumes, streams and approximate aggregates against the batch
load of the same input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.plans import master
from marketlake.sources import feeds
from marketlake.sources.tables import read_input
from marketlake.store import Store


def _counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_stream_fact_candles_equals_the_batch_fact(spark, sf0001):
    streamed = jobs.stream_fact_candles(spark, sf0001).collect()
    batch = jobs.build_fact_candles(spark, sf0001).collect()
    assert sorted(streamed) == sorted(batch)


def test_stream_land_bars_keeps_each_position_once(spark, sf0001):
    landed = jobs.stream_land_bars(spark, sf0001)
    bars = read_input(spark, sf0001, "daily_bars")
    assert landed.count() == bars.dropDuplicates(["batch_date", "page_no", "rec_pos"]).count()
    assert sorted(landed.collect()) == sorted(bars.dropDuplicates(["batch_date", "page_no", "rec_pos"]).collect())


def test_a_stream_goes_on_where_it_stopped(spark, sf0001):
    first = jobs.stream_land_bars(spark, sf0001)
    again = jobs.stream_land_bars(spark, sf0001)
    assert again.count() > 0 and sorted(again.inputFiles()) == sorted(first.inputFiles())


def test_stream_summaries_equal_batch_aggregates(spark, sf0001):
    summary = {r["trade_date"]: tuple(r)[1:] for r in jobs.stream_daily_market_summary(spark, sf0001).collect()}
    bars = read_input(spark, sf0001, "daily_bars").dropDuplicates(["batch_date", "page_no", "rec_pos"])
    want = (
        bars.where(F.col("ts").isNotNull())
        .groupBy(F.to_date(F.timestamp_millis("ts")).alias("d"))
        .agg(F.sum(F.bround("v", 0).cast("long")), F.sum("n"), F.count(F.lit(1)), F.count_if(F.col("otc")))
        .collect()
    )
    assert summary == {r[0]: tuple(r)[1:] for r in want}
    hours = {r["hour"]: r["n_articles"] for r in jobs.stream_news_by_hour(spark, sf0001).collect()}
    assert hours == {r["hour"]: r["n_articles"] for r in jobs.news_by_hour(spark, sf0001).collect()}


def test_stream_ticker_mentions_equal_a_batch_count(spark, sf0001):
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.stream_ticker_mentions_hourly(spark, sf0001).collect()}
    articles = read_input(spark, sf0001, "articles").dropDuplicates(["batch_date", "window_no", "page_no", "rec_pos"])
    rows = articles.collect()
    want = {}
    for a in rows:
        tp = a["time_published"]
        try:
            t = dt.datetime.strptime(tp, "%Y%m%dT%H%M%S") if tp and len(tp) == 15 else None
        except ValueError:
            t = None
        if t is None or t.date() < a["batch_date"] - dt.timedelta(days=1):
            continue
        start = t.replace(minute=0, second=0)
        pos = (a["batch_date"], a["window_no"], a["page_no"], a["rec_pos"])
        for e in a["ticker_sentiment"] or []:
            if e["ticker"] is None:
                continue
            n, arts = want.get((start, e["ticker"]), (0, set()))
            want[(start, e["ticker"])] = (n + 1, arts | {pos})
    assert got == {k: (n, len(s)) for k, (n, s) in want.items()}


def test_approximate_aggregates_within_bounds(spark, sf001):
    bars = read_input(spark, sf001, "daily_bars")
    exact = {r[0]: r[1] for r in bars.groupBy("batch_date").agg(F.countDistinct("T")).collect()}
    for r in jobs.approx_distinct_tickers_per_day(spark, sf001).collect():
        assert abs(r["n_tickers"] - exact[r["batch_date"]]) <= 0.05 * exact[r["batch_date"]]
    top = {r["ticker"]: r["n_mentions"] for r in jobs.approx_top_mentioned_tickers(spark, sf001).collect()}
    entries = (read_input(spark, sf001, "articles").dropDuplicates(["batch_date", "window_no", "page_no", "rec_pos"])
               .select(F.explode("ticker_sentiment.ticker").alias("t")).where("t is not null"))
    counts = {r[0]: r[1] for r in entries.groupBy("t").count().collect()}
    n = sum(counts.values())
    assert {t for t, c in counts.items() if c > 0.01 * n} <= set(top)
    assert all(counts[t] > 0.005 * n and abs(c - counts[t]) <= 0.001 * n for t, c in top.items())


def test_news_selection_follows_the_cap(spark):
    def responses(k):
        # Made-up news bodies: window 1 holds k items, the halves one each.
        feed = ",".join(['{"title": "t"}'] * k)
        return [(1, dt.date(2024, 1, k), "news", '{"feed": [' + feed + "]}"),
                (2, dt.date(2024, 1, k), "news", '{"feed": [{"title": "a"}]}'),
                (3, dt.date(2024, 1, k), "news", '{"feed": [{"title": "b"}]}')]

    rows = []
    for k in (2, 3, 4):
        rows += [(r[0] + 10 * k, *r[1:]) for r in responses(k)]
    df = spark.createDataFrame(rows, "request_no long, batch_date date, feed string, body string")
    kept = feeds.news_select_responses(df, cap=3).collect()
    by_day = {}
    for r in kept:
        by_day.setdefault(r["batch_date"].day, set()).add(r["window_no"])
    assert by_day == {2: {1}, 3: {2, 3}, 4: {1, 2, 3}}
    assert [r["at_cap"] for r in kept if r["batch_date"].day == 3 and r["window_no"] == 2] == [False]


def test_bodies_without_their_array_are_quarantined(spark):
    # Made-up responses: a rate-limit notice and a body that is not JSON.
    df = spark.createDataFrame(
        [(1, dt.date(2024, 1, 2), "markets", '{"Note": "limit"}'), (2, dt.date(2024, 1, 2), "news", "oops"),
         (3, dt.date(2024, 1, 3), "bars", '{"status": "OK"}'),
         (4, dt.date(2024, 1, 3), "bars", '{"results": [{"t": 5, "T": "A", "v": 3000000000}, {"T": "B", "v": 2.7}]}')],
        "request_no long, batch_date date, feed string, body string",
    )
    assert [r["request_no"] for r in feeds.ingest_markets(df).rejected.collect()] == [1]
    assert [r["reason"] for r in feeds.ingest_news(df).rejected.collect()] == ["not_json"]
    bars = feeds.ingest_candles(df)
    assert bars.rejected.count() == 0
    got = sorted((r["company_ticket"], r["time_stamp_ms"], r["volume"]) for r in bars.records.collect())
    assert got == [("A", 5, 3e9), ("B", None, 2.7)]
