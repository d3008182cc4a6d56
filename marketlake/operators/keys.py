"""Surrogate keys: dense increasing ids in a given row order, computed in
parallel.

A global ``row_number`` runs in one task and ``monotonically_increasing_id``
depends on partitioning, so neither gives stable ids at scale. Instead rows
are grouped into buckets by a prefix of the order key whose groups stay
bounded (a day and a response page, say). Bucket counts become running
offsets in two levels: a running total over the major bucket (the day,
a small table), and per major bucket a running total over its minor buckets,
computed in parallel across days. An id is the offset of its bucket plus its
row number inside the bucket, so ids depend only on the data and the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_id(df: DataFrame, id_col: str) -> int:
    """One more than the largest stored id (1 for an empty table)."""
    row = df.agg(F.max(id_col).alias("m")).first()
    return (row["m"] or 0) + 1


def bucket_offsets(df: DataFrame, buckets: list[str], start: int, size: str | None = None) -> DataFrame:
    """(buckets..., _bucket_offset): ids before each bucket, plus start - 1."""
    counts = df.groupBy(*buckets).agg((F.sum(size) if size else F.count(F.lit(1))).alias("_n"))
    major, minor = buckets[0], buckets[1:]
    before = Window.unboundedPreceding
    totals = counts.groupBy(major).agg(F.sum("_n").alias("_major_n"))
    major_off = totals.select(
        major,
        F.coalesce(F.sum("_major_n").over(Window.orderBy(major).rowsBetween(before, -1)), F.lit(0)).alias("_major_off"),
    )
    if minor:
        within = Window.partitionBy(major).orderBy(*minor).rowsBetween(before, -1)
        counts = counts.withColumn("_minor_off", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    else:
        counts = counts.withColumn("_minor_off", F.lit(0))
    return counts.join(major_off, major).select(
        *buckets, (F.col("_major_off") + F.col("_minor_off") + F.lit(start - 1)).alias("_bucket_offset")
    )


def assign_ids(
    df: DataFrame,
    id_col: str,
    order: list[str | Column],
    buckets: list[str],
    start: int = 1,
    size: str | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start + 1, ...`` in ``order``.

    ``buckets`` must be a prefix of ``order`` (plain column names) whose
    groups are bounded in size; the first bucket column is the major one.
    Where ``size`` names a column, a row takes that many ids and is given the
    first of them.
    """
    offsets = bucket_offsets(df, buckets, start, size)
    within = Window.partitionBy(*buckets).orderBy(*order)
    place = F.row_number().over(within)
    if size:
        place = F.sum(size).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col(size) + 1
    return (
        df.join(offsets, buckets, "inner")
        .withColumn(id_col, (F.col("_bucket_offset") + place).cast("long"))
        .drop("_bucket_offset")
    )
