"""Removal of long byte strings that occur more than once in a corpus.

Only suffixes at anchors are sorted: an anchor is the 16-byte string with the
least hash among those inside some window of the given length. Equal windows
have equal anchors, so every repetition shows between the texts around two
equal anchors. A repetition covers at least half of its length on one side of
the anchor, so only anchors that agree that far on a side are compared, however
common the anchor itself is. Where the texts around are equal as a whole their
hashes tell; the rest are sorted, once by what follows the anchor and once by
what precedes it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.suffixes import common_prefix, sort_strings
from marketlake.llm.tables import stored
from marketlake.llm.words import mix, rows_of

SEED = 16
# Windows looked at together; bounds memory for very long texts.
STEP = 1 << 20


def _sliding(values: np.ndarray, width: int, least: bool) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbouring values."""
    choose, pad = (np.minimum, np.uint64(2**64 - 1)) if least else (np.maximum, np.uint64(0))
    n = len(values)
    blocks = np.full(-(-n // width) * width, pad, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = choose.accumulate(blocks, axis=1).ravel()
    back = choose.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return choose(back[: n - width + 1], ahead[width - 1 : n])


def anchors(text: bytes, length: int) -> np.ndarray:
    """Positions of the anchors of all windows of ``length``."""
    width, found = length - SEED + 1, [np.empty(0, np.int64)]
    for start in range(0, len(text) - length + 1, STEP):
        part = text[start : start + STEP + length - 1]
        eight = np.ndarray((len(part) - 7,), "<u8", part, 0, (1,))
        hashes = mix(eight[:-8] * np.uint64(0x9E3779B97F4A7C15) + eight[8:])
        least = _sliding(hashes, width, True)
        edge = np.zeros(width - 1, np.uint64)
        at = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, False) == hashes)
        found.append(at + start)
    return np.unique(np.concatenate(found))


def around(text: bytes, at: int, length: int) -> tuple[bytes, bytes]:
    """What precedes and follows an anchor within windows that hold it."""
    return text[max(0, at - length + SEED) : at], text[at : at + length]


def side_keys(text: bytes, at: int, length: int) -> list[int]:
    """Hashes of an anchor with half a window after it and before it. Two
    anchors inside a repeated window have one of them in common."""
    after, before = length - length // 2, length // 2 + 1
    keys = [xxhash.xxh3_64_intdigest(text[at : at + after])] if at + after <= len(text) else []
    return keys + ([xxhash.xxh3_64_intdigest(text[at - before : at + SEED], seed=1)] if at >= before else [])


def reaches(before: list[bytes], after: list[bytes], length: int) -> list[tuple[int, int]]:
    """How far repeated windows around each of several equal anchors reach to
    the left and right; (0, 0) when none is repeated."""
    sides = [[text[::-1] for text in before], after]
    sorted_sides = [sort_strings(side) for side in sides]
    places = [{index: rank for rank, index in enumerate(order)} for order, _ in sorted_sides]

    def nearest(side: int, index: int):
        """The others by falling common prefix on one side."""
        (order, shared), rank = sorted_sides[side], places[side][index]
        low, high = rank - 1, rank + 1
        below = shared[rank] if rank else -1
        above = shared[high] if high < len(order) else -1
        while low >= 0 or high < len(order):
            if low >= 0 and (below >= above or high >= len(order)):
                yield order[low], below
                below, low = min(below, shared[low]), low - 1
            else:
                yield order[high], above
                high += 1
                above = min(above, shared[high]) if high < len(order) else -1

    def reach(side: int, index: int) -> int:
        most = next(nearest(1 - side, index))[1]
        for other, shared in nearest(side, index):
            if shared + most < length:
                return 0
            if shared + common_prefix(sides[1 - side][index], sides[1 - side][other]) >= length:
                return shared
        return 0

    return [(reach(0, index), reach(1, index)) for index in range(len(after))]


def _anchor_rows(texts: DataFrame, length: int) -> DataFrame:
    def batch(batches):
        for rows in rows_of(batches):
            found = {"row": [], "keys": [], "contexts": [], "places": []}
            for row, text in zip(rows["row"], rows["text"], strict=True):
                keys, contexts, places = [], [], []
                for at in anchors(text, length).tolist():
                    before, after = around(text, at, length)
                    context = xxhash.xxh3_64_intdigest(before + after, seed=len(before))
                    for key in side_keys(text, at, length):
                        keys.append(key)
                        contexts.append(context)
                        places.append(at)
                found["row"].append(row)
                found["keys"].append(np.array(keys, np.uint64).view(np.int64))
                found["contexts"].append(np.array(contexts, np.uint64).view(np.int64))
                found["places"].append(np.array(places, np.int64))
            yield pa.RecordBatch.from_pydict(found, pa.schema(
                [("row", pa.int64())] + [(name, pa.list_(pa.int64())) for name in ("keys", "contexts", "places")]
            ))

    arrays = texts.mapInArrow(batch, "row long, keys array<long>, contexts array<long>, places array<long>")
    each = F.explode(F.arrays_zip("keys", "contexts", "places")).alias("a")
    return arrays.select("row", each).select(
        "row", F.col("a.keys").alias("key"), F.col("a.contexts").alias("context"), F.col("a.places").alias("place")
    )


def _contexts(wanted: DataFrame, length: int) -> DataFrame:
    def batch(batches):
        for rows in rows_of(batches, 64):
            found = {"row": [], "key": [], "place": [], "before": [], "after": []}
            for row, text, asked in zip(rows["row"], rows["text"], rows["asked"], strict=True):
                for one in asked:
                    before, after = around(text, one["place"], length)
                    for name, value in zip(found, (row, one["key"], one["place"], before, after), strict=True):
                        found[name].append(value)
            yield pa.RecordBatch.from_pydict(found, pa.schema([
                ("row", pa.int64()), ("key", pa.int64()), ("place", pa.int64()), ("before", pa.binary()), ("after", pa.binary())
            ]))

    return wanted.mapInArrow(batch, "row long, key long, place long, before binary, after binary")


def _sorted_spans(contexts: DataFrame, length: int) -> DataFrame:
    """Repeated spans around anchors whose surroundings differ in part."""

    def batch(batches):
        key, group = None, []

        def finish():
            ends = reaches([r[2] for r in group], [r[3] for r in group], length) if len(group) > 1 else []
            spans = [(r[0], r[1] - left, r[1] + right) for r, (left, right) in zip(group, ends, strict=False) if right]
            return pa.RecordBatch.from_pydict({
                name: pa.array([span[i] for span in spans], pa.int64()) for i, name in enumerate(("row", "start", "end"))
            })

        for rows in rows_of(batches, 1024):
            for row, one, place, before, after in zip(*(rows[c] for c in ("row", "key", "place", "before", "after")), strict=True):
                if one != key:
                    if len(group) > 1:
                        yield finish()
                    key, group = one, []
                group.append((row, place, before, after))
        if len(group) > 1:
            yield finish()

    return contexts.repartition("key").sortWithinPartitions("key").mapInArrow(batch, "row long, start long, end long")


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs covered by the spans."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], end))
        else:
            runs.append((start, end))
    return runs


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts
    elsewhere in the corpus, the same document included.

    Returns ``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs). Strings are judged
    on the input, so all copies go. A null text is empty; texts shorter than
    ``length`` stay whole; repeated rows are copies of each other. Cuts may
    fall inside a character. ``length`` must be at least 32.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    found = _anchor_rows(texts.where(F.octet_length("text") >= length).select("row", "text"), length)
    by_key = Window.partitionBy("key").orderBy("context", "row", "place")
    previous, following = F.lag("context").over(by_key), F.lead("context").over(by_key)
    found = found.select("*", previous.alias("previous"), following.alias("following"))
    found = stored(found.where("previous IS NOT NULL OR following IS NOT NULL").select(
        "row", "key", "place",
        F.expr("coalesce(context = previous, false) OR coalesce(context = following, false)").alias("copied"),
        F.expr("coalesce(context <> previous, true)").alias("first"),
    ))
    # Of equal surroundings one is sorted; keys with one kind of surroundings need no sorting.
    several = found.where("first").groupBy("key").count().where("count > 1").select("key")
    asked = found.where("first").join(several, "key", "left_semi")
    asked = asked.groupBy("row").agg(F.collect_set(F.struct("key", "place")).alias("asked"))
    contexts = _contexts(texts.select("row", "text").dropDuplicates(["row"]).join(asked, "row"), length)
    partial = _sorted_spans(contexts, length)
    whole = found.where("copied").select("row", F.greatest(F.col("place") - length + SEED, F.lit(0)).alias("start"), (F.col("place") + length).alias("end"))
    spans = whole.unionByName(partial).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def batch(batches):
        for rows in rows_of(batches):
            out = {"doc_id": rows["doc_id"], "kept": [], "n_bytes": [], "n_removed": [], "n_spans": []}
            for text, spans in zip(rows["text"], rows["spans"], strict=True):
                runs = merged([(s["start"], min(s["end"], len(text))) for s in spans or []])
                edges = [0, *(edge for run in runs for edge in run), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                for name, value in (("kept", kept), ("n_bytes", len(text)), ("n_removed", len(text) - len(kept)), ("n_spans", len(runs))):
                    out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, pa.schema([
                ("doc_id", pa.int64()), ("kept", pa.binary()), *((n, pa.int64()) for n in ("n_bytes", "n_removed", "n_spans"))
            ]))

    return texts.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        batch, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )
