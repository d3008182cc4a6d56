"""Audit of document filters that run one after another.

Each text passes a table-driven transducer over its UTF-8 bytes once. It has
two states, inside and outside a word, and says of each byte whether it starts
or ends a word and whether it is a capital, a symbol or the start of a code
point. The spans of words go into a hash table whose matches are verified byte
by byte, which gives the number of distinct words.

What the filters do to each other follows from how many documents fail which
set of filters, so every order of the filters is judged from one small table.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import stored
from marketlake.llm.words import mix, rows_of

STARTS_WORD, ENDS_WORD, CAPITAL, SYMBOL, CODE_POINT = 1, 2, 4, 8, 16
SPACES = b"\t\n\v\f\r "
SYMBOLS = b"#$%&*|"
COUNTS = ["n_words", "n_distinct", "n_capitals", "n_code_points", "n_symbols"]
# Filters by letter: the condition under which a document fails.
FILTERS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_code_points",
    "D": "n_symbols > 0",
}
# Identical to a document with a smaller id.
COPY = "E"
# Bytes that one pass takes at once, apart from longer texts.
BLOCK_BYTES = 1 << 20


def _actions() -> np.ndarray:
    """What a byte does, by the state before it (0 outside, 1 in a word)."""
    table = np.zeros((2, 256), np.uint8)
    for byte in range(256):
        space = byte in SPACES
        table[0, byte] |= 0 if space else STARTS_WORD
        table[1, byte] |= ENDS_WORD if space else 0
        table[:, byte] |= CAPITAL * (65 <= byte <= 90) | SYMBOL * (byte in SYMBOLS) | CODE_POINT * (not 128 <= byte < 192)
    return table


ACTIONS = _actions()
IN_WORD = np.array([byte not in SPACES for byte in range(256)], np.uint8)


def count_distinct(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
    """Distinct words per owner. Words with equal hashes are compared with the
    first of them; those that differ go into the table again, rehashed."""
    found = np.zeros(owners, np.int64)
    seed = 0
    while len(starts):
        lengths = ends - starts
        first = np.cumsum(lengths) - lengths
        place = np.arange(lengths.sum()) - np.repeat(first, lengths)
        letters = data[np.repeat(starts, lengths) + place]
        salted = (letters.astype(np.uint64) + np.uint64(1 + 256 * seed)) * mix(place.astype(np.uint64) + np.uint64(1))
        keys = mix(np.add.reduceat(salted, first) + mix(owner.astype(np.uint64) + np.uint64(1)))
        _, at, slot = np.unique(keys, return_index=True, return_inverse=True)
        found += np.bincount(owner[at], minlength=owners)
        holder = at[slot]
        same = (owner == owner[holder]) & (lengths == lengths[holder])
        # Bytes of words of equal length lie at the same distance from their starts.
        checked = np.repeat(same, lengths)
        other = data[(np.repeat(starts[holder], lengths) + place)[checked]]
        differs = np.zeros(len(letters), bool)
        differs[checked] = letters[checked] != other
        left = ~same | np.logical_or.reduceat(differs, first)
        starts, ends, owner, seed = starts[left], ends[left], owner[left], seed + 1
    return found


def count_texts(texts: list[bytes]) -> np.ndarray:
    """One row per text with the numbers named in ``COUNTS``."""
    data = np.frombuffer(b"".join(text + b"\n" for text in texts), np.uint8)
    sizes = np.array([len(text) + 1 for text in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    state = np.concatenate([np.zeros(1, np.uint8), IN_WORD[data[:-1]]])
    done = ACTIONS[state, data]
    starts, ends = np.flatnonzero(done & STARTS_WORD), np.flatnonzero(done & ENDS_WORD)
    owner = np.searchsorted(begins, starts, "right") - 1

    def total(action: int) -> np.ndarray:
        return np.add.reduceat((done & action) > 0, begins, dtype=np.int64)

    distinct = count_distinct(data, starts, ends, owner, len(texts))
    # Each text has one line end more than it came with.
    return np.stack([total(STARTS_WORD), distinct, total(CAPITAL), total(CODE_POINT) - 1, total(SYMBOL)], axis=1)


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, a digest of the text and its ``COUNTS``."""

    def blocks(rows):
        block, size = [], 0
        for i, text in enumerate(rows["text"]):
            block.append(text)
            size += len(text)
            if size >= BLOCK_BYTES or i + 1 == len(rows["text"]):
                yield count_texts(block)
                block, size = [], 0

    def batch(batches):
        for rows in rows_of(batches):
            counts = np.concatenate(list(blocks(rows)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(rows["doc_id"], pa.int64()), "part": pa.array(rows["part"], pa.string()),
                "digest": pa.array(rows["digest"], pa.binary()), **{name: pa.array(counts[:, i]) for i, name in enumerate(COUNTS)},
            })

    text = F.coalesce("text", F.lit(""))
    schema = "doc_id long, part string, digest binary, " + ", ".join(f"{name} long" for name in COUNTS)
    return docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
        text.cast("binary").alias("text"),
    ).mapInArrow(batch, schema)


def failed_sets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each part fail which set of filters, with how
    many good and toxic ones among them.

    Copies share all filters but the last, so it is enough to count all
    documents and the first of each text; copies are never gathered.
    """
    failed = F.concat(*(F.when(F.expr(fails), letter).otherwise("") for letter, fails in FILTERS.items()))
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    rows = stored(text_counts(docs).select("doc_id", "part", "digest", failed.alias("failed"))).join(marks, "doc_id", "left")
    rows = rows.fillna(0, ["good", "toxic"]).withColumn("n", F.lit(1).cast("long"))
    sums = ["n", "good", "toxic"]
    row = F.struct("part", "failed", *sums)
    firsts = rows.groupBy("digest").agg(F.min_by(row, F.struct(F.col("doc_id").isNull(), "doc_id")).alias("row")).select("row.*")
    copied = F.concat("failed", F.lit(COPY)).alias("failed")
    # All documents as copies, less the first of each text, which is none.
    every = (
        rows.select("part", copied, *sums)
        .unionByName(firsts.select("part", copied, *((-F.col(name)).alias(name) for name in sums)))
        .unionByName(firsts)
    )
    return every.groupBy("part", "failed").agg(*(F.sum(name).alias(name) for name in sums))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes in every order, per part of the corpus.

    ``docs`` has doc_id, text and lang; ``labels`` doc_id, quality and toxic.
    Returns a row per ``part`` (a language), ``filter_order`` and ``step``
    with the documents ``kept`` after the step, ``removed`` by it, failing its
    filter but removed before (``redundant``), failing no other filter
    (``unique_fails``), and the good and toxic ones it removes. ``shapley`` is
    what the filter removes over all orders together.

    A null text is empty; a null language is the part "". A document without
    labels is neither good nor toxic. An empty table gives no rows. Other
    columns are ignored.
    """
    letters = [*FILTERS, COPY]
    orders = docs.sparkSession.createDataFrame(
        [("".join(o), i + 1, o[i], "".join(o[:i])) for o in itertools.permutations(letters) for i in range(len(o))],
        "filter_order string, step int, letter string, earlier string",
    )
    # A few rows per language against the 600 steps of all orders.
    steps = failed_sets(docs, labels).join(F.broadcast(orders))
    fails = F.contains("failed", "letter")
    before = F.expr("translate(failed, earlier, '') <> failed")
    removed = fails & ~before

    def total(condition, of: str = "n"):
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    found = steps.groupBy("part", "filter_order", "step", "letter").agg(
        total(~before & ~fails).alias("kept"), total(removed).alias("removed"), total(fails & before).alias("redundant"),
        total(F.col("failed") == F.col("letter")).alias("unique_fails"), total(removed, "good").alias("good_lost"),
        total(removed, "toxic").alias("toxic_lost"),
    )
    shares = found.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return found.join(shares, ["part", "letter"]).drop("letter")
