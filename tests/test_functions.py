"""Column functions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlake.functions import (
    blank_to_null,
    calendar_attributes,
    epoch_ms_to_timestamp,
    epoch_ms_utc_date,
    is_decimal_integer,
    location_country,
    parse_published,
    round_volume,
    split_list,
)


def test_blank_to_null_keeps_other_text_untrimmed(spark):
    values = ["", " ", "\t", " ", "　", "\x1c", " a ", "A", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(blank_to_null("s")).collect()]
    assert got == [None, None, None, None, None, None, " a ", "A", None]


def test_split_list_uses_the_exact_separator(spark):
    df = spark.createDataFrame([("A, B",), ("C,D",), ("E, ",), ("F",)], "s string")
    got = [r[0] for r in df.select(split_list("s")).collect()]
    assert got == [["A", "B"], ["C,D"], ["E", ""], ["F"]]


def test_location_country(spark):
    df = spark.createDataFrame([("X; Y",), ("Y",), (None,), ("A; B; C",), ("A;B",)], "s string")
    assert [r[0] for r in df.select(location_country("s")).collect()] == ["Y", "Y", None, "C", "A;B"]


def test_decimal_integer(spark):
    df = spark.createDataFrame([("1073",), (" 2460",), ("12a",), ("99999999999",), ("-5",)], "s string")
    assert [r[0] for r in df.select(is_decimal_integer("s")).collect()] == [True, False, False, False, False]


def test_bar_times_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        # 2024-01-02 23:30 UTC, and one millisecond before 1970.
        df = spark.createDataFrame([(1704238200000,), (-1,)], "ms long")
        rows = df.select(epoch_ms_utc_date("ms"), epoch_ms_to_timestamp("ms")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0][0] == dt.date(2024, 1, 2)
    assert rows[0][1] == dt.datetime(2024, 1, 2, 23, 30)
    assert rows[1][0] == dt.date(1969, 12, 31)
    assert rows[1][1] == dt.datetime(1969, 12, 31, 23, 59, 59, 999000)


def test_parse_published_is_strict(spark):
    texts = ["20240102T093005", "2024-01-02T09:30:05", "20241340T250000", None, "20240102T0930"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_published("s")).collect()]
    assert got == [dt.datetime(2024, 1, 2, 9, 30, 5), None, None, None, None]


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 2),)], "d date")
    row = df.select(*[v.alias(k) for k, v in calendar_attributes("d").items()]).first()
    assert tuple(row) == ("Tuesday", "January", "1", 2024)


def test_round_volume_half_to_even_and_large(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (2.7,), (3e9,), (None,)], "v double")
    assert [r[0] for r in df.select(round_volume("v")).collect()] == [2, 4, 3, 3_000_000_000, None]


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("20240102T093005", 1704238200000)], "s string, ms long")
    plan = df.select(parse_published("s"), epoch_ms_to_timestamp("ms"), blank_to_null("s"))._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "Python" not in text and "ArrowEval" not in text


def test_day_helpers(spark):
    from marketlake.functions import changed_on, previous_day_labels, truncate_timestamp

    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2, 0, 0), dt.date(2024, 1, 3)), (dt.datetime(2024, 1, 2, 23, 59, 59, 999999), None),
         (dt.datetime(2024, 1, 3, 0, 0), None)],
        "ts timestamp_ntz, run date",
    )
    assert [r[0] for r in df.select(changed_on("ts", dt.date(2024, 1, 2))).collect()] == [True, True, False]
    labels = df.select(*[v.alias(k) for k, v in previous_day_labels("run").items()]).first()
    assert tuple(labels) == (dt.date(2024, 1, 2), "2024-01-02", "2024_01_02")
    assert df.select(truncate_timestamp("ts", "month")).first()[0] == dt.datetime(2024, 1, 1)
