"""Price and news analysis compared with plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from marketlake import schemas
from marketlake.plans import master, quality
from marketlake.sources.files import scan_latest_snapshot, stage
from marketlake.sources.tables import INPUT_COLUMNS
from marketlake.store import Store

DAY = dt.date(2024, 1, 1)
STAMP = dt.datetime(2024, 1, 1)
COMPANIES = [("AAA", "Tech"), ("BBB", None), ("AAA", "Energy")]


def _prices() -> list[tuple]:
    """(candle id, company, date, volume, close): dates with gaps, some twice."""
    dice, rows = random.Random(7), []
    for company in (1, 2, 3):
        for i in range(60):
            if dice.random() < 0.8:
                day = DAY + dt.timedelta(days=i + (100 if company == 3 else 0))
                for _ in range(1 + (dice.random() < 0.2)):
                    rows.append((len(rows) + 1, company, day, dice.choice([0, 100, 250]), round(dice.uniform(5, 50), 2)))
    return rows


PRICES = _prices()


def _article(pos, title, published, topics, tickers):
    return (DAY, 1, 1, pos, title, "u", published, None, "s", "Wire", 0.1, "Neutral", topics, tickers)


ARTICLES = [
    _article(1, "Same title", "20240103T100000", [("IPO", "0.5"), (None, "1"), ("IPO", "x"), ("Energy", "1")],
             [("BBB", "0.1", "0.2", "Bullish"), ("AAA", "0.3", "0.4", "Bearish"), ("BBB", "0.5", "0.6", "Bearish")]),
    _article(2, "Same title", "20240110T000000", None, [("ZZZ", "0.1", "0.2", "Bullish"), ("AAA", "bad", "0.4", None)]),
    _article(3, "Other", "not a time", [], [("AAA", "1", "1", "Bullish")]),
]


@pytest.fixture(scope="module")
def store(spark) -> Store:
    made = Store.create(spark, "analysis")
    load = made.begin("analysis", DAY, DAY)
    ms = lambda day: int(dt.datetime(day.year, day.month, day.day, 20, tzinfo=dt.timezone.utc).timestamp() * 1000)
    broken = [(900, 1, 1, 1.0, 1.0, float("nan"), 1.0, 1.0, ms(DAY), 1, None, 1), (901, 1, 1, 1.0, 0.0, 1.0, 1.0, 1.0, ms(DAY), 1, None, 1)]
    rows = {
        "dim_time": [(1, DAY, "Monday", "January", "1", 2024)],
        "dim_companies": [
            (i + 1, "N", STAMP, ticker, False, "C", "USD", "L", "NYSE", "US", "I", sector, "S", "S")
            for i, (ticker, sector) in enumerate(COMPANIES)
        ],
        "fact_candles": [(i, c, v, p, p + 1, p, p + 2, p / 2, ms(d), 1, None, 1) for i, c, d, v, p in PRICES] + broken,
    }
    for name, values in rows.items():
        schema = schemas.WAREHOUSE_TABLES[name]
        load.write(spark.createDataFrame([(*row, DAY) for row in values], schema).coalesce(1), name, schema)
    load.publish()
    return made


@pytest.fixture(scope="module")
def articles(spark):
    return spark.createDataFrame(ARTICLES, ", ".join(f"{c} {t}" for c, t in INPUT_COLUMNS["articles"]))


def _series() -> dict[str, list[tuple]]:
    """Per ticker, (date, close, volume) in date order; the last candle counts."""
    last = {(COMPANIES[c - 1][0], d): (p, v) for _, c, d, v, p in PRICES}
    return {t: [(d, *last[t, d]) for t2, d in sorted(last) if t2 == t] for t in ("AAA", "BBB")}


def _returns(rows) -> list:
    return [None] + [b[1] / a[1] - 1 for a, b in zip(rows, rows[1:])]


def test_feed_quality_counts_a_record_once(spark):
    bar = (DAY, 1, 1, "TICKER-TOO-LONG", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1, 1, None)
    bars = spark.createDataFrame([bar, bar, (DAY, 1, 2, "  ", *bar[4:])], ", ".join(f"{c} {t}" for c, t in INPUT_COLUMNS["daily_bars"]))
    got = {r["column_name"]: tuple(r)[3:] for r in quality.feed_quality_by_day({"daily_bars": bars}).collect()}
    assert got == {"T": (2, 1, 1), "v": (2, 2, 0), **dict.fromkeys(["vw", "o", "c", "h", "l", "ts", "n"], (2, 0, 0))}


def test_the_newest_snapshot_is_read_whole_or_empty(spark, tmp_path):
    schema = spark.range(0).schema
    root = str(tmp_path / "bars")
    spark.range(10).repartition(3).write.json(f"{root}/batch_date=2024-01-02")
    spark.range(99).write.json(f"{root}/batch_date=2024-01-01")
    assert sorted(r[0] for r in scan_latest_snapshot(spark, root, schema).collect()) == list(range(10))
    spark.range(0).coalesce(1).write.json(f"{root}/batch_date=2024-01-03")
    newest = scan_latest_snapshot(spark, root, schema)
    assert stage(newest, str(tmp_path / "staged")).count() == 0 and newest.columns == ["id"]
