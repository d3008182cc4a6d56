"""The load from provider responses, and the account of landed records. All
responses are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from marketlake.plans import master, responses
from marketlake.store import Store

FIRST, SECOND, THIRD = (dt.date(2024, 5, i) for i in (1, 2, 3))
MARKET = {"region": "United States", "primary_exchanges": "NYSE, NASDAQ", "local_open": "09:30", "local_close": "16:00"}
LISTING = {
    "name": "Acme", "ticker": "ACME", "exchange": "NYSE", "isDelisted": False, "category": "Stock", "sector": "Tech",
    "industry": "Software", "sic": "7372", "sicSector": "Services", "sicIndustry": "Software", "currency": "USD", "location": "Ohio; U.S.A",
}
BAR = {"T": "ACME", "v": 10.5, "vw": 1, "o": 1, "c": 2, "h": 2, "l": 1, "t": 1714593600000, "n": 3}


def _news(title: str) -> dict:
    return {"title": title, "url": title, "time_published": "20240501T100000", "overall_sentiment_score": 0.1,
            "overall_sentiment_label": "Neutral", "topics": [{"topic": "IPO", "relevance_score": "0.5"}],
            "ticker_sentiment": [{"ticker": "ACME", "relevance_score": "1", "ticker_sentiment_score": "0.2", "ticker_sentiment_label": "Bullish"}]}


RESPONSES = [
    (FIRST, "markets", {"markets": [MARKET]}), (FIRST, "markets", {"notice": "too many requests"}),
    (FIRST, "markets", {"markets": [MARKET | {"region": "Canada", "primary_exchanges": "Toronto"}]}),
    (FIRST, "listings", [LISTING, LISTING | {"ticker": "OTHER", "currency": "CAD"}]),
    (FIRST, "bars", {"results": [BAR, BAR | {"c": 3}, BAR | {"T": "NONE"}]}), (SECOND, "bars", {"status": "closed"}),
    # The whole day reached the provider's cap, so its two halves count.
    (FIRST, "news", {"feed": [_news(f"cut off {i}") for i in range(1000)]}),
    (FIRST, "news", {"feed": [_news("morning")]}), (FIRST, "news", {"feed": [_news("noon"), _news("night")]}),
    (THIRD, "news", {"notice": "too many requests"}),
]


@pytest.fixture(scope="module")
def loaded(spark):
    rows = [(i, day, feed, json.dumps(body)) for i, (day, feed, body) in enumerate(RESPONSES, 1)]
    landed = spark.createDataFrame(rows[::-1], "request_no long, batch_date date, feed string, body string")
    store = Store.create(spark, "responses")
    responses.load_responses(store, landed)
    return store, landed


def test_loading_the_same_responses_again_changes_nothing(loaded):
    store, landed = loaded
    before = sorted(map(tuple, responses.rows_by_table_and_day(store).collect()))
    responses.load_responses(store, landed)
    assert sorted(map(tuple, responses.rows_by_table_and_day(store).collect())) == before
