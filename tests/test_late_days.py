"""Days that arrive late, and bars on a stream, against one load in date order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions.times import epoch_ms_utc_date, parse_published
from marketlake.functions.text import is_decimal_integer
from marketlake.operators.checks import ConstraintViolation
from marketlake.plans import master
from marketlake.sources.tables import INPUT_COLUMNS, read_input
from marketlake.store import Store

DAYS = [dt.date(2024, 3, 4), dt.date(2024, 3, 5), dt.date(2024, 3, 6)]


@pytest.fixture(scope="module")
def landed(spark, sf0001):
    """Listings of one snapshot, and bars and articles of three days."""
    listings, bars, articles = (read_input(spark, sf0001, n) for n in ("listings", "daily_bars", "articles"))
    newest = listings.where(F.col("snapshot_date") < F.lit(DAYS[0])).agg(F.max("snapshot_date")).first()[0]
    of_days = F.col("batch_date").isin(DAYS)
    return [df.coalesce(1).checkpoint() for df in (
        listings.where(F.col("snapshot_date") == F.lit(newest)), bars.where(of_days), articles.where(of_days)
    )]


@pytest.fixture(scope="module")
def master_data(spark, sf0001, landed) -> Store:
    store, snapshot = Store.create(spark), landed[0].first()["snapshot_date"]
    markets = read_input(spark, sf0001, "market_records").where(F.col("snapshot_date") == F.lit(snapshot))
    master.refresh_master(store, markets, landed[0])
    return store


def _rows(store: Store) -> dict[str, list]:
    return {name: sorted(store.read(name, schema).collect(), key=str) for name, schema in schemas.WAREHOUSE_TABLES.items()}


def test_a_late_day_needs_the_later_days_to_be_landed(spark):
    store = Store.create(spark)
    days = spark.createDataFrame([(d,) for d in DAYS], "load_date date")
    store.begin("job", DAYS[1], DAYS[2]).publish(days.where(F.col("load_date") > F.lit(DAYS[0])))
    assert store.pending_range("job", days) == (DAYS[0], DAYS[2])
    with pytest.raises(ValueError, match="no longer landed"):
        store.pending_range("job", days.where(F.col("load_date") < F.lit(DAYS[2])))


def _markets(spark, *regions):
    """Market records made up for the test: (day, region, exchange list)."""
    rows = [(day, i, "Equity", region, names, "09:30", "16:00", "open", None) for i, (day, region, names) in enumerate(regions)]
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in INPUT_COLUMNS["market_records"]))


def _regions(store: Store) -> list:
    return sorted((r["region_id"], r["region_name"], r["load_date"].month) for r in store.read("regions", schemas.REGIONS).collect())


def test_a_late_snapshot_takes_over_the_rows_of_a_later_month(spark, landed):
    january, february, march = (dt.date(2024, m, 1) for m in (1, 2, 3))
    listings = landed[0].limit(0)
    on_time = [(january, "Japan", "Tokyo"), (march, "Chile", "Santiago")]
    store = Store.create(spark)
    master.refresh_master(store, _markets(spark, *on_time), listings)
    assert _regions(store) == [(1, "Japan", 1), (2, "Chile", 3)]
    # Seen first in February now, so March is left without a new region.
    late = _markets(spark, on_time[0], (february, "Chile", "Santiago"), on_time[1])
    reopened = Store(spark, store.root)
    master.refresh_master(reopened, late, listings)
    assert _regions(reopened) == [(1, "Japan", 1), (2, "Chile", 2)]
    assert _regions(Store(spark, store.root)) == _regions(reopened)


def test_a_load_that_breaks_a_rule_changes_nothing(spark, landed, monkeypatch):
    january, march = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    listings = landed[0].limit(0)
    store = Store.create(spark)
    master.refresh_master(store, _markets(spark, (january, "Japan", "Tokyo")), listings)
    both = _markets(spark, (january, "Japan", "Tokyo"), (march, "Chile", "Santiago"))
    with monkeypatch.context() as patch:
        # Every new region gets the id of a stored one.
        patch.setattr(master, "new_regions", lambda records, stored, start: stored)
        with pytest.raises(ConstraintViolation):
            master.refresh_master(store, both, listings)
    assert _regions(Store(spark, store.root)) == [(1, "Japan", 1)]
    master.refresh_master(store, both, listings)
    assert _regions(store) == [(1, "Japan", 1), (2, "Chile", 3)]


def test_parsers_reject_near_misses(spark):
    texts = spark.createDataFrame([("20240102T235960",), ("20240102T235959\n",), ("20240102T235959",)], "t string")
    assert [r[0] is None for r in texts.select(parse_published("t")).collect()] == [True, True, False]
    codes = spark.createDataFrame([("1073\n",), ("1073",)], "t string")
    assert [r[0] for r in codes.select(is_decimal_integer(F.col("t"))).collect()] == [False, True]
    times = spark.createDataFrame([(2**63 - 1,), (-1,), (-(2**63),)], "ts long")
    assert [r[0] for r in times.select(epoch_ms_utc_date("ts")).collect()] == [None, dt.date(1969, 12, 31), None]
