"""Time functions. All produce zoneless values, independent of the session
time zone: bar times are UTC wall times, news times are taken as written."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
# 0001-01-01 and 9999-12-31 as days since 1970.
CALENDAR_DAYS = (-719_162, 2_932_896)

# The provider's compact publication time, e.g. 20240102T093005.
PUBLISHED_PATTERN = r"^[0-9]{8}T[0-9]{4}[0-5][0-9]\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(c: str | Column) -> Column:
    """Epoch milliseconds to a zoneless UTC timestamp, exact to the millisecond."""
    return F.timestamp_add("MILLISECOND", _col(c), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def epoch_ms_utc_date(c: str | Column) -> Column:
    """UTC calendar date of epoch milliseconds (floor division, so times
    before 1970 land on the right day); null for a time outside the calendar."""
    days = F.floor(_col(c) / F.lit(MS_PER_DAY))
    return F.when(days.between(*CALENDAR_DAYS), F.date_from_unix_date(days.try_cast("int")))


def parse_published(c: str | Column) -> Column:
    """Parse ``yyyyMMdd'T'HHmmss`` into a zoneless timestamp; any other text,
    or an impossible date or time, gives null."""
    c = _col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).try_cast("int")

    parsed = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), part(14, 2))
    return F.when(c.rlike(PUBLISHED_PATTERN), parsed)


def midnight(c: str | Column) -> Column:
    """A date as the zoneless timestamp of its midnight."""
    return _col(c).cast("timestamp_ntz")


def calendar_attributes(d: str | Column) -> dict[str, Column]:
    """English weekday and month names, the quarter as text and the year."""
    d = _col(d)
    return {
        "day_of_week": F.date_format(d, "EEEE"),
        "month": F.date_format(d, "MMMM"),
        "quarter": F.quarter(d).cast("string"),
        "year": F.year(d).cast("int"),
    }


def request_window_bounds(d: str | Column) -> Column:
    """The three daily news request ranges as an array of
    (window_no, time_from, time_to): the whole day, then its two halves."""
    day = F.date_format(_col(d), "yyyyMMdd")

    def window(no: int, start: str, end: str) -> Column:
        return F.struct(
            F.lit(no).alias("window_no"),
            F.concat(day, F.lit("T" + start)).alias("time_from"),
            F.concat(day, F.lit("T" + end)).alias("time_to"),
        )

    return F.array(window(1, "0000", "2359"), window(2, "0000", "1200"), window(3, "1201", "2359"))


def previous_day_labels(run_date: str | Column) -> dict[str, Column]:
    """The business day a daily run loads (the previous calendar day) and
    its labels for requests (yyyy-MM-dd) and file names (yyyy_MM_dd)."""
    day = F.date_sub(_col(run_date), 1)
    return {
        "batch_date": day,
        "request_day": F.date_format(day, "yyyy-MM-dd"),
        "file_day": F.date_format(day, "yyyy_MM_dd"),
    }


def truncate_timestamp(c: str | Column, unit: str) -> Column:
    """Truncate to ``unit`` (day, month, year, ...)."""
    return F.date_trunc(unit, _col(c))


def changed_on(c: str | Column, day) -> Column:
    """True for stamps on ``day`` (from its midnight up to, not including,
    the next one), written as a range so the filter reaches the scan."""
    start = F.lit(day).cast("date").cast("timestamp_ntz")
    end = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz")
    return (_col(c) >= start) & (_col(c) < end)
