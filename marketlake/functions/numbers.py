"""Numeric conversions applied when feed values enter typed tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: str | Column) -> Column:
    """Decimal text as a double; text that is not a number gives null."""
    return _col(c).try_cast("double")


def round_volume(c: str | Column) -> Column:
    """A volume as a whole number: rounded half to even, then stored as long.
    Values beyond the long range give null instead of failing the batch."""
    return F.bround(_col(c), 0).try_cast("long")


def fill_otc(c: str | Column) -> Column:
    """A missing OTC flag means the bar did not trade over the counter."""
    return F.coalesce(_col(c), F.lit(False))


def flag_to_int(c: str | Column) -> Column:
    """1 when the flag is true, otherwise 0 (null included)."""
    return F.when(_col(c), 1).otherwise(0)
