"""First-wins and last-wins selection per key.

Both are aggregations rather than windows: ``min_by``/``max_by`` combine
partially before the shuffle, so a key holding a large share of the rows is
reduced on the map side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: list[str], order: list[str], fn) -> DataFrame:
    payload = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*keys).agg(fn(F.struct(*[F.col(c) for c in payload]), ordering).alias("_row"))
    return picked.select(*keys, *[F.col("_row." + c).alias(c) for c in payload])


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the smallest ``order`` for each key (null keys group
    together, as one value)."""
    return _pick(df, keys, order, F.min_by)


def keep_last_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the largest ``order`` for each key."""
    return _pick(df, keys, order, F.max_by)
