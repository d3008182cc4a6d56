"""Benchmark decontamination by templates.

Numbers, names and units become typed placeholders, so a question matches
copies of itself with other values. Windows of template words are joined by
hash, and within one copy of a benchmark item the values must replace those of
the item consistently.
"""

from __future__ import annotations

import re
import string

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.tables import broadcast_marks, is_marked, stored
from marketlake.llm.words import rows_of, window_hashes

UNITS = (
    "mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg gram grams lb lbs pound pounds oz ounce ounces "
    "ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks "
    "month months year years % percent dollar dollars usd euro euros eur cent cents degree degrees mph kmh hz w kw v"
)
NUMBER = re.compile(rb"[-+$]?[0-9][0-9.,/:]*")
EDGES = (string.punctuation.replace("%", "")).encode()
NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = 1, 2, np.uint64(3)
MIN_WORDS = 5
# A task's vocabulary starts anew beyond this many words.
VOCABULARY_WORDS = 100_000


class Vocabulary(dict):
    """Numbers words; keeps each one's hash and what it may stand for."""

    def __init__(self):
        super().__init__()
        self.units = frozenset(UNITS.encode().split())
        self.kept: list[tuple[int, int, bool, bool]] = []
        self.columns: list[np.ndarray] = []

    def __missing__(self, word: bytes) -> int:
        bare = word.strip(EDGES)
        value = xxhash.xxh3_64_intdigest(bare.lower())
        slot = NUMBER_SLOT if NUMBER.fullmatch(bare) else UNIT_SLOT if bare.lower() in self.units else 0
        self.kept.append((value, slot, bare[:1].isupper(), word.rstrip(b"\"')]")[-1:] in b".!?:"))
        self[word] = len(self.kept) - 1
        return self[word]

    def number(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """The words of each text as indexes into ``columns``: hash,
        placeholder, capitalised, ends a sentence."""
        indexes = [np.fromiter(map(self.__getitem__, words), np.int64, len(words)) for words in texts]
        kept = self.kept or [(0, 0, False, False)]
        kinds = (np.uint64, np.uint64, bool, bool)
        self.columns = [np.array(column, kind) for column, kind in zip(zip(*kept, strict=True), kinds, strict=True)]
        return indexes


def templates(at: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word of a numbered text its template value, its own hash and
    whether it is a placeholder. A capitalised word inside a sentence is a
    name."""
    value, slot, capital, ends = (column[at] for column in vocabulary.columns)
    inside = np.concatenate([[False], ~ends[:-1]])[: len(at)]
    slot = np.where((slot == 0) & capital & inside, NAME_SLOT, slot)
    return np.where(slot > 0, slot, value), value, slot > 0


def _template_windows(table: DataFrame, id_column: str, sizes: list[int], likely=None) -> DataFrame:
    """Windows (``id``, ``size``, ``key``, ``at``, ``slots``) of every text.

    A window that is mostly placeholders says too little, so its own words are
    its key. ``likely`` drops windows that no benchmark item has.
    """

    def batch(batches):
        vocabulary = Vocabulary()
        for rows in rows_of(batches, 1024):
            if len(vocabulary) > VOCABULARY_WORDS:
                vocabulary = Vocabulary()
            found = {name: [] for name in ("id", "size", "n_words", "key", "at", "slots")}
            numbered = vocabulary.number([(text or b"").split() for text in rows["text"]])
            for key, words in zip(rows["id"], numbered, strict=True):
                template, value, slot = templates(words, vocabulary)
                for size in sizes:
                    hashes = window_hashes(template, size)
                    if len(hashes) == 0:
                        continue
                    filled = np.concatenate([[0], np.cumsum(slot)])
                    vague = 2 * (filled[size:] - filled[:-size]) > size
                    if vague.any():
                        hashes = np.where(vague, window_hashes(value, size), hashes)
                    keep = np.ones(len(hashes), bool) if likely is None else is_marked(likely, hashes)
                    for at in np.flatnonzero(keep):
                        run = slice(at, at + size)
                        found["id"].append(key)
                        found["size"].append(size)
                        found["n_words"].append(len(template))
                        found["key"].append(int(hashes[at].view(np.int64)))
                        found["at"].append(int(at))
                        found["slots"].append(value[run][slot[run]].view(np.int64).tolist())
            yield pa.RecordBatch.from_pydict(found, pa.schema([
                ("id", pa.int64()), ("size", pa.int32()), ("n_words", pa.int32()), ("key", pa.int64()), ("at", pa.int32()),
                ("slots", pa.list_(pa.int64())),
            ]))

    schema = "id long, size int, n_words int, key long, at int, slots array<long>"
    table = table.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col("text").cast("binary").alias("text"))
    return table.mapInArrow(batch, schema)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 8, min_share: float = 0.5) -> DataFrame:
    """Documents that hold a benchmark item, perhaps with other values.

    Returns ``doc_id``, ``item_id``, ``share`` (of the item's windows found
    in one copy) and ``n_changed`` (values that differ), of the fullest copy in
    the document, for a share of at least ``min_share``. Within a copy an item's
    value must become the same value wherever it recurs; windows where it does
    not are not counted. Windows lie in one copy if words put in or left out
    move them by at most half the item's length. Items of fewer than
    ``window`` words are matched as a whole; those of fewer than 5 words, and
    null or empty texts, match nothing. Repeated rows give one result.
    """
    items = _template_windows(benchmark, "item_id", list(range(MIN_WORDS, window + 1)))
    items = stored(items.where(F.col("size") == F.least("n_words", F.lit(window))).dropDuplicates(["id", "at", "size", "key"]))
    sizes = [row.size_ for row in items.select(F.col("size").alias("size_")).distinct().collect()]
    likely = broadcast_marks(items, F.col("key"))
    found = _template_windows(docs, "doc_id", sorted(sizes), likely)
    found = found.select(F.col("id").alias("doc_id"), "size", "key", F.col("at").alias("doc_at"), F.col("slots").alias("doc_slots"))
    matched = found.join(items.withColumnRenamed("id", "item_id"), ["key", "size"])
    pairs = F.arrays_zip("slots", "doc_slots")
    start = (F.col("doc_at") - F.col("at")).alias("start")
    matched = matched.select("doc_id", "item_id", "at", start, "n_words", pairs.alias("pairs")).distinct()
    by_start = Window.partitionBy("doc_id", "item_id").orderBy("start")
    apart = (2 * (F.col("start") - F.lag("start").over(by_start)) > F.col("n_words")).cast("int")
    matched = matched.withColumn("apart", F.coalesce(apart, F.lit(0))).withColumn("copy", F.sum("apart").over(by_start))
    copy = ["doc_id", "item_id", "copy"]
    matched = stored(matched.select(*copy, "at", "pairs"))

    values = matched.select(*copy, F.explode("pairs").alias("p")).groupBy(*copy, "p").count()
    chosen = values.groupBy(*copy, F.col("p.slots").alias("was")).agg(
        F.max_by("p.doc_slots", F.struct("count", "p.doc_slots")).alias("now")
    )
    chosen = chosen.groupBy(*copy).agg(
        F.collect_set(F.struct(F.col("was").alias("slots"), F.col("now").alias("doc_slots"))).alias("chosen"),
        F.count_if(F.col("was") != F.col("now")).alias("n_changed"),
    )
    fits = F.size(F.array_except("pairs", F.coalesce("chosen", F.array().cast(dict(matched.dtypes)["pairs"])))) == 0
    counted = matched.join(chosen, copy, "left").where(fits).groupBy(*copy).agg(
        F.countDistinct("at").alias("n"), F.coalesce(F.max("n_changed"), F.lit(0)).alias("n_changed")
    )
    best = F.max_by(F.struct("n", "n_changed"), F.struct("n", -F.col("n_changed"))).alias("best")
    counted = counted.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")
    totals = items.groupBy(F.col("id").alias("item_id")).agg(F.countDistinct("at").alias("total"))
    share = (F.col("n") / F.col("total")).alias("share")
    return counted.join(totals, "item_id").select("doc_id", "item_id", share, "n_changed").where(F.col("share") >= min_share)
