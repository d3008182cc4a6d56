"""Exact Jaccard similarity join of documents on word n-grams.

Documents of similar set size share a tile. In a tile the hash range of
shingles is cut into more parts than two linked documents can differ in, so
linked documents have at least one part with the same content. Documents that
share a part are compared by their hashed bitmaps, whose bit counts bound the
overlap from above, and what remains by exact intersection of sorted arrays.
"""

from __future__ import annotations

import bisect
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.components import components
from marketlake.llm.tables import broadcast_marks, is_marked, stored
from marketlake.llm.words import mix, rows_of, shingle_set

TILE_RATIO = 1.25
BITMAP_WORDS = 8


def _tile_starts() -> list[int]:
    """Smallest set size of each tile, up to sets of more than 2**40."""
    starts = [1]
    while starts[-1] < 2**40:
        starts.append(max(starts[-1] + 1, math.ceil(starts[-1] * TILE_RATIO)))
    return starts


TILE_STARTS = _tile_starts()


def tile_of(size: int) -> int:
    return bisect.bisect_right(TILE_STARTS, size) - 1


def tile_parts(tile: int, percent: int) -> tuple[int, int]:
    """Number of parts of a tile, and how many of them a document may leave
    out because they are empty.

    Linked documents of the tile differ in at most ``most`` shingles, so with
    ``most + 1 + spare`` parts more than ``spare`` are equal in both.
    """
    largest = TILE_STARTS[tile + 1] - 1
    most = 2 * largest * (100 - percent) // (100 + percent)
    if most == 0:
        return 0, 0
    smallest = TILE_STARTS[tile] * percent / 100
    spare = 1
    for _ in range(20):
        empty = (most + 1 + spare) * math.exp(-smallest / (most + 1 + spare))
        if spare >= empty + 4 * math.sqrt(empty) or spare > most:
            break
        spare += max(1, math.ceil((empty + 4 * math.sqrt(empty) - spare) / 2))
    return most + 1 + spare, spare


def part_keys(shingles: np.ndarray, percent: int, plan: list[tuple[int, int]]) -> np.ndarray:
    """Keys of a set's parts in every tile where a linked partner may lie.
    ``plan`` has ``tile_parts`` of every tile."""
    size, found = len(shingles), []
    if size == 0:
        return np.empty(0, np.uint64)
    mixed = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)))])
    for tile in range(tile_of(size), tile_of(size * 100 // percent) + 1):
        parts, spare = plan[tile]
        if parts == 0:
            continue
        edges = (np.arange(1, parts, dtype=np.float64) * (2.0**64 / parts)).astype(np.uint64)
        at = np.concatenate([[0], np.searchsorted(shingles, edges), [size]])
        empty = at[1:] == at[:-1]
        label = np.arange(parts, dtype=np.uint64) + np.uint64(tile << 32)
        keys = mix(mixed[at[1:]] - mixed[at[:-1]] + mix(label + np.uint64(1)))
        found.append(keys if empty.sum() > spare else keys[~empty])
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def bitmap(shingles: np.ndarray, words: int = BITMAP_WORDS) -> np.ndarray:
    """Parity of the shingles per bit. The bits in which two bitmaps differ
    are never more than the shingles in which the sets differ. ``words`` must
    be a power of two."""
    bits = np.bincount((mix(shingles) & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.int64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The size of a set, then a bitmap of four to eight bits per shingle. The
    short bitmaps of large sets fill up and then tell little."""
    words = max(BITMAP_WORDS, 1 << (len(shingles) // 16).bit_length())
    return np.concatenate([[len(shingles)], bitmap(shingles, words)]).astype(np.int64)


def sketches_may_link(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """False where two sketches show that their sets cannot link."""
    total, (x, y) = int(x[0] + y[0]), sorted((x[1:], y[1:]), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return (100 + percent) * (total - int(np.bitwise_count((x ^ y).view(np.uint64)).sum())) >= 2 * percent * total


def sets_link(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Set size, digest and bitmap of each document's shingles."""

    def batch(batches):
        for rows in rows_of(batches):
            sets = [shingle_set(text, words) for text in rows["text"]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(rows["doc_id"], pa.int64()),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                "bits": pa.array([bitmap(s) for s in sets], pa.list_(pa.int64())),
            })

    schema = "doc_id long, n_shingles long, digest binary, bits array<long>"
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(batch, schema)


def _may_link(percent: int) -> Column:
    """False where sizes or bitmaps show that two sets cannot link."""
    differ = sum((F.bit_count(F.col("bits_a")[i].bitwiseXOR(F.col("bits_b")[i])) for i in range(BITMAP_WORDS)), F.lit(0))
    total = F.col("n_a") + F.col("n_b")
    # 2 * overlap <= total - differ, and a link needs 100 * overlap >= percent * (total - overlap).
    return ((100 + percent) * (total - differ) >= 2 * percent * total) & (
        100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    )


def _side(df: DataFrame, side: str, *more: str | Column) -> DataFrame:
    named = {"doc_id": side, "n_shingles": f"n_{side}", "bits": f"bits_{side}"}
    return df.select(*(F.col(k).alias(v) for k, v in named.items()), *more)


def _of_wanted(docs: DataFrame, wanted: DataFrame, name: str, kind: pa.DataType, make) -> DataFrame:
    """``make(text)`` as column ``name`` for the documents in ``wanted``.

    Most other texts are dropped where they are read, by a table of flags of
    fixed size; the join removes the few that pass it.
    """
    marks = broadcast_marks(wanted, F.xxhash64("doc_id"))

    def batch(batches):
        for rows in rows_of(batches):
            keep = is_marked(marks, np.array(rows["mark"], np.int64))
            rows = {column: [v for v, k in zip(values, keep, strict=True) if k] for column, values in rows.items()}
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(rows["doc_id"], pa.int64()), name: pa.array([make(t) for t in rows["text"]], kind),
            })

    schema = f"doc_id long, {name} {'binary' if kind == pa.binary() else 'array<long>'}"
    docs = docs.select("doc_id", F.xxhash64("doc_id").alias("mark"), F.col("text").cast("binary").alias("text"))
    return docs.mapInArrow(batch, schema).join(wanted.select("doc_id"), "doc_id", "left_semi")


def _linked(pairs: DataFrame, docs: DataFrame, percent: int, make, link) -> DataFrame:
    """The pairs (``a``, ``b``) for which ``link`` holds between what ``make``
    gives for their texts."""

    def batch(batches):
        for rows in rows_of(batches):
            made = ((np.frombuffer(rows["of_a"][i], np.int64), np.frombuffer(rows["of_b"][i], np.int64)) for i in range(len(rows["a"])))
            keep = [link(x, y, percent) for x, y in made]
            yield pa.RecordBatch.from_pydict({
                side: pa.array([v for v, k in zip(rows[side], keep, strict=True) if k], pa.int64()) for side in "ab"
            })

    pairs = joined = stored(pairs)
    for side in "ab":
        wanted = pairs.select(F.col(side).alias("doc_id")).distinct()
        values = _of_wanted(docs, wanted, "made", pa.binary(), lambda text: make(text).tobytes())
        joined = joined.join(values.select(F.col("doc_id").alias(side), F.col("made").alias(f"of_{side}")), side)
    return joined.select("a", "b", "of_a", "of_b").mapInArrow(batch, "a long, b long")


def _verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that link by exact intersection. Sketches drop
    nearly all others first, so whole sets travel only for pairs that link or
    almost do. Shingles are computed again from the texts of the paired
    documents, which is cheaper than storing them."""
    near = _linked(pairs, docs, percent, lambda text: sketch(shingle_set(text, words)), sketches_may_link)
    return _linked(near, docs, percent, lambda text: shingle_set(text, words), sets_link)


def similarity_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are similar.

    Two documents link when 100 * |intersection| >= ``percent`` * |union|.
    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    doc_id reachable by links. A null text, or one without words, has an empty
    set and links with nothing. Rows that repeat a doc_id are copies and come
    back as often as they came; rows without a doc_id start no component but
    join that of an equal text. Other columns of ``docs`` are ignored.

    Equal sets are one class, compared once. Links are tested first between
    each class and the first class that shares a part with it, and then only
    between classes still in different components, so a large group of near
    copies costs about one test per member and part.
    """
    signed = stored(signatures(docs, words))
    filled = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(filled.groupBy("digest").agg(F.min("doc_id").alias("first_id")))
    plan = [tile_parts(tile, percent) for tile in range(len(TILE_STARTS) - 1)]
    firsts = classes.select(F.col("first_id").alias("doc_id")).distinct()
    keyed = _of_wanted(docs, firsts, "keys", pa.list_(pa.int64()),
                       lambda text: part_keys(shingle_set(text, words), percent, plan).view(np.int64))

    by_key = Window.partitionBy("key").orderBy("doc_id")
    shared = (
        keyed.select("doc_id", F.explode("keys").alias("key"))
        .select("key", "doc_id", F.first("doc_id").over(by_key).alias("hub"), F.lead("doc_id").over(by_key).alias("next"))
        .where("doc_id <> hub OR next IS NOT NULL")
        .select("key", "doc_id", "hub")
    )
    shared = stored(shared)
    known = stored(
        signed.select("doc_id", "n_shingles", "bits", "digest")
        .join(shared.select("doc_id").distinct(), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
    )

    tested = shared.where("doc_id <> hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    tested = tested.join(_side(known, "a"), "a").join(_side(known, "b"), "b").where(_may_link(percent))
    links = stored(_verified(tested.select("a", "b"), docs, words, percent))
    groups = stored(components(links))

    of = groups.select(F.col("node").alias("doc_id"), "component")
    placed = shared.select("key", "doc_id").join(of, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    placed = stored(placed.join(mixed.select("key"), "key", "left_semi").join(known, "doc_id"))
    left = _side(placed, "a", "key", F.col("component").alias("group_a"))
    right = _side(placed, "b", "key", F.col("component").alias("group_b"))
    crossing = left.join(right, "key").where(F.expr("a < b AND group_a <> group_b") & _may_link(percent))
    more = _verified(crossing.select("a", "b").distinct(), docs, words, percent)
    groups = components(links.unionByName(more))

    members = classes.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first_id").alias("component_id")
    )
    return (
        signed.select("doc_id", "n_shingles", "digest")
        .join(members, "digest", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        )
    )
