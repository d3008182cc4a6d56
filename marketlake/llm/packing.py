"""Best-fit packing of documents into training sequences of a fixed length."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import stored

MASK_BITS = 1024


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """Bin of each item. Items come in the order given, best longest first.

    Open bins are kept by the room they have left. The search starts at the
    smallest room that holds the item and goes on to the next larger one until
    a bin has neither the item's source nor its cluster. Bins with the same
    room and the same masks are alike, so one look settles all of them.
    """
    rooms: dict[int, dict[tuple[int, int], list[int]]] = {}
    filled, bins, n_bins = 0, [], 0  # bit r of ``filled``: some bin has room r
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        room, chosen = size, None
        while chosen is None and filled >> room:
            above = filled >> room
            room += (above & -above).bit_length() - 1
            chosen = next((masks for masks in rooms[room] if not (masks[0] & source or masks[1] & cluster)), None)
            room += chosen is None
        if chosen is None:
            place, room, chosen, n_bins = n_bins, capacity, (0, 0), n_bins + 1
        else:
            place = rooms[room][chosen].pop()
            if not rooms[room][chosen]:
                del rooms[room][chosen]
            if not rooms[room]:
                filled ^= 1 << room
        bins.append(place)
        room -= size
        if room:
            rooms.setdefault(room, {}).setdefault((chosen[0] | source, chosen[1] | cluster), []).append(place)
            filled |= 1 << room
    return bins


def pack_documents(
    docs: DataFrame, capacity: int = 2048, per_source: int = 4, rows_per_group: int = 50_000
) -> DataFrame:
    """Pieces of documents in bins of at most ``capacity`` words.

    Returns ``bin_id``, ``position``, ``doc_id``, ``first_word`` and
    ``n_words``. A text longer than ``capacity`` is cut into full pieces and a
    rest; every word is in exactly one piece. A bin holds at most
    ``per_source`` pieces of one source, and never two equal texts. Null texts
    and texts without words have no piece. A null source is one source.
    Repeated rows are equal texts and go to different bins.

    Pieces are dealt at random into groups of about ``rows_per_group`` that
    are packed apart, which costs at most a few half-empty bins a group.
    """
    text = F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r"))
    words = F.when(text == "", 0).otherwise(F.size(F.split(text, r"[\x20\x09-\x0D]+")))
    lane = F.pmod(F.xxhash64("text", "doc_id"), F.lit(per_source))
    pieces = docs.select(
        "doc_id", words.alias("total"), F.xxhash64("source", lane).alias("source"), F.xxhash64("text").alias("cluster")
    ).where("total > 0")
    first = F.explode(F.sequence(F.lit(0), F.col("total") - 1, F.lit(capacity)))
    pieces = stored(pieces.withColumn("first_word", first).select(
        "doc_id", "source", "cluster", "first_word", F.least(F.col("total") - F.col("first_word"), F.lit(capacity)).alias("n_words")
    ))
    groups = pieces.count() // rows_per_group + 1

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_words", "cluster", "doc_id", "first_word"], ascending=False, kind="stable")
        repeated = rows["cluster"].duplicated(keep=False)
        mask = lambda values: [1 << int(v) for v in values.to_numpy() % MASK_BITS]
        clusters = np.where(repeated, mask(rows["cluster"]), 0)
        bins = best_fit(rows["n_words"].tolist(), mask(rows["source"]), clusters.tolist(), capacity)
        rows = rows.assign(bin_id=rows["part"] * 2**32 + np.array(bins, np.int64))
        rows["position"] = rows.groupby("bin_id").cumcount()
        return rows[["bin_id", "position", "doc_id", "first_word", "n_words"]]

    # Spread by content and place, so that copies and repeated rows are dealt out, too.
    part = F.pmod(F.xxhash64("doc_id", "first_word", F.lit("group")), F.lit(groups))
    schema = "bin_id long, position int, doc_id long, first_word int, n_words int"
    return pieces.withColumn("part", part).groupBy("part").applyInPandas(pack, schema)
