"""Sharding by a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import bisect
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The ring is a circle of this many equal buckets of the 64-bit hash range.
RING_BITS = 14


def ring_order(points: Sequence[tuple[int, int]], shards: int) -> list[list[int]]:
    """For each bucket the shards in the order in which their virtual nodes,
    given as (bucket, shard), follow it clockwise."""
    points = sorted(points)
    at = [bucket for bucket, _ in points]
    orders: dict[int, list[int]] = {}
    for start in range(len(points)):
        clockwise = (points[(start + i) % len(points)][1] for i in range(len(points)))
        orders[start] = list(dict.fromkeys(clockwise))
        if len(orders[start]) != shards:
            raise ValueError("every shard needs a virtual node")
    return [orders[bisect.bisect_left(at, bucket) % len(points)] for bucket in range(1 << RING_BITS)]


def fill_shards(counts: dict[int, int], orders: list[list[int]], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Place each bucket's rows on the first shard clockwise that has room.

    Rows beyond a shard's room go on to the next shard. Returns runs
    (bucket, first rank, end rank, shard, slot of the first rank).
    """
    room, used, left, runs = list(room), [0] * len(room), {b: (0, n) for b, n in sorted(counts.items())}, []
    for step in range(len(room)):
        for bucket, (start, end) in list(left.items()):
            shard = orders[bucket][step]
            taken = min(end - start, room[shard] - used[shard])
            if taken:
                runs.append((bucket, start, start + taken, shard, used[shard]))
                used[shard] += taken
            if start + taken == end:
                del left[bucket]
            else:
                left[bucket] = (start + taken, end)
    return runs


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Most rows per shard. Without slack the capacities add up to ``rows``
    and differ by one at most, so the counts do, too."""
    if slack > 0:
        return [-(-int(rows * (1 + slack)) // shards) + 1] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def assign_shards(docs: DataFrame, shards: int = 8, slack: float = 0.0, virtual_nodes: int = 64) -> DataFrame:
    """Give every row of ``docs`` a shard and a slot within it.

    A row's place on the ring is the hash of its ``doc_id``; rows without one
    are placed by their text. It goes to the next virtual node clockwise whose
    shard is not full. A shard takes (1 + ``slack``) times its even share of
    rows; with no slack the shards' counts differ by one at most. Returns
    ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot``, counted from 0 without gaps in each shard. A null
    text counts as empty. Repeated rows each take a slot. An empty table gives
    an empty result.

    Only the row count of each bucket of the ring, a table of fixed size,
    reaches the driver.
    """
    spark, text = docs.sparkSession, F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    place = F.when(F.col("doc_id").isNull(), F.xxhash64("text_crc32", "size")).otherwise(F.xxhash64("doc_id"))
    placed = placed.withColumn("place", place).withColumn("bucket", F.shiftrightunsigned("place", 64 - RING_BITS))
    counts = {row["bucket"]: row["count"] for row in placed.groupBy("bucket").count().collect()}

    nodes = spark.range(shards * virtual_nodes).select(
        F.shiftrightunsigned(F.xxhash64("id", F.lit("ring")), 64 - RING_BITS), (F.col("id") / virtual_nodes).cast("long")
    ).collect()
    room = capacities(sum(counts.values()), shards, slack)
    runs = fill_shards(counts, ring_order([tuple(node) for node in nodes], shards), room)
    runs = spark.createDataFrame(runs, "bucket long, start long, end long, shard int, slot_from long")

    ranked = placed.withColumn("rank", F.row_number().over(
        Window.partitionBy("bucket").orderBy("place", "doc_id", "text_crc32", "size")
    ) - 1)
    # At most one run per bucket and one more per shard: a table of fixed size.
    here = F.expr("rank >= start AND rank < end")
    return ranked.join(F.broadcast(runs), "bucket").where(here).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot_from") + F.col("rank") - F.col("start")).alias("slot")
    )
