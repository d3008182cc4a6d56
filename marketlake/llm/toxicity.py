"""Toxicity scores from a bidirectional gated recurrent network.

A text is read in overlapping windows of words. A word enters as a vector of
its own, if the examples use it often enough, and as the mean vector of its
character trigrams, so misspelt words stay close to what they imitate. A gated recurrent
unit reads the window in either direction, attention picks the words that
matter, and the highest window is the score of the text. The network is
trained in numpy, from labels of whole documents.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.words import mix, rows_of

WINDOW, STEP = 40, 30
WORD_WIDTH, TRIGRAM_ROWS, TRIGRAM_WIDTH = 12, 1 << 12, 8
# Examples that must use a word for it to have a vector of its own: this many,
# and this share of all.
WORD_DOCUMENTS, WORD_SHARE = 4, 0.03
HIDDEN = 12
# Bound on what the network is fitted on: documents of each label, and windows
# of each of them. Scoring has no such bound.
EXAMPLES, EXAMPLE_WINDOWS = 1500, 12
UPDATES, BATCH, RATE = 400, 256, 0.01
SCORED_AT_ONCE = 2048

# Letters, digits and bytes of other alphabets; the rest only separates.
LETTER = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


class Vocabulary:
    """Table rows of distinct words, which count from 1; 0 is the padding.
    ``known`` has the sorted hashes of the words with their own vector."""

    def __init__(self, words: list[bytes], known: np.ndarray):
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.array([len(word) for word in words], np.int64)
        self.starts = np.cumsum(lengths) - lengths
        letters = LETTER[data]
        seen = np.cumsum(letters)
        place = seen - np.repeat(seen[self.starts] - letters[self.starts], lengths)
        hashed = (data.astype(np.uint64) + np.uint64(1)) * mix(place.astype(np.uint64)) * letters
        self.hashes = mix(np.add.reduceat(hashed, self.starts))
        at = np.searchsorted(known, self.hashes)
        self.word = np.where(np.append(known, 0)[at] == self.hashes, at + 1, 0)
        plain = np.where(letters, data, 32).astype(np.uint64)
        before, after = np.roll(plain, 1), np.roll(plain, -1)
        before[self.starts], after[self.starts - 1] = 32, 32
        self.trigram = (mix((before << np.uint64(16)) + (plain << np.uint64(8)) + after) % np.uint64(TRIGRAM_ROWS)).astype(np.int64)
        self.lengths = lengths

    def vectors(self, net: dict[str, np.ndarray]) -> np.ndarray:
        trigrams = np.add.reduceat(net["trigrams"][self.trigram], self.starts) / self.lengths[:, None]
        known = np.concatenate([net["words"][self.word], trigrams], axis=1)
        return np.concatenate([np.zeros((1, known.shape[1]), np.float32), known]).astype(np.float32)


def windows_of(texts: list[list[bytes]], known: np.ndarray) -> tuple[Vocabulary | None, np.ndarray, np.ndarray]:
    """Distinct words, the word numbers of all overlapping windows, and the
    number of windows of each text. A text without words is one empty window."""
    numbers: defaultdict[bytes, int] = defaultdict(count(1).__next__)
    parts, starts, counts, at = [], [], [], 0
    for words in texts:
        parts += [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), np.zeros(WINDOW, np.int64)]
        begins = np.arange(0, max(len(words) - WINDOW + STEP, 1), STEP)
        starts.append(at + begins)
        counts.append(len(begins))
        at += len(words) + WINDOW
    index = np.concatenate(starts)[:, None] + np.arange(WINDOW)
    return Vocabulary(list(numbers), known) if numbers else None, np.concatenate(parts)[index], np.array(counts)


def new_network(dice: np.random.Generator, known: np.ndarray) -> dict[str, np.ndarray]:
    width = WORD_WIDTH + TRIGRAM_WIDTH
    shapes = {"words": (len(known) + 1, WORD_WIDTH), "trigrams": (TRIGRAM_ROWS, TRIGRAM_WIDTH), "look": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
    for way in ("ahead", "back"):
        shapes |= {f"in_{way}": (width, 3 * HIDDEN), f"re_{way}": (HIDDEN, 3 * HIDDEN), f"b_{way}": (3 * HIDDEN,)}
    return {
        name: np.zeros(shape, np.float32) if name[:2] in ("b_", "bi")
        else (dice.standard_normal(shape) * (0.1 if name in ("words", "trigrams") else shape[0] ** -0.5)).astype(np.float32)
        for name, shape in shapes.items()
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _summed(values: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """``values`` added up by the row each belongs to."""
    order = np.argsort(rows, kind="stable")
    found, first = np.unique(rows[order], return_index=True)
    out = np.zeros((size, values.shape[1]), np.float32)
    out[found] = np.add.reduceat(values[order], first)
    return out


def _read(net, way: str, entered: np.ndarray, windows: np.ndarray, keep: list | None) -> np.ndarray:
    """States after each word, read ahead or back; padding leaves them."""
    state = np.zeros((len(windows), HIDDEN), np.float32)
    states = np.empty((*windows.shape, HIDDEN), np.float32)
    order = range(WINDOW) if way == "ahead" else range(WINDOW - 1, -1, -1)
    for t in order:
        given, recalled = entered[windows[:, t]], state @ net[f"re_{way}"]
        gates = _sigmoid(given[:, : 2 * HIDDEN] + recalled[:, : 2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = np.tanh(given[:, 2 * HIDDEN :] + reset * recalled[:, 2 * HIDDEN :])
        real = (windows[:, t] > 0)[:, None]
        if keep is not None:
            keep.append((t, state, update, reset, fresh, recalled[:, 2 * HIDDEN :], real))
        state = np.where(real, fresh + update * (state - fresh), state)
        states[:, t] = state
    return states


def forward(net, vectors: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """The log-odds of each window."""
    states = np.concatenate([
        _read(net, way, vectors @ net[f"in_{way}"] + net[f"b_{way}"], windows, None if keep is None else keep.setdefault(way, []))
        for way in ("ahead", "back")
    ], axis=2)
    looks = np.where(windows > 0, states @ net["look"], -1e9)
    weights = np.exp(looks - looks.max(1, keepdims=True)) * (windows > 0)
    weights /= np.maximum(weights.sum(1, keepdims=True), 1e-9)
    pooled = np.einsum("bt,bth->bh", weights, states)
    if keep is not None:
        keep |= {"states": states, "weights": weights, "pooled": pooled}
    return pooled @ net["out"] + net["bias"][0]


def gradients(net, vocabulary: Vocabulary, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss, by backpropagation through time."""
    vectors, kept = vocabulary.vectors(net), {}
    error = ((_sigmoid(forward(net, vectors, windows, kept)) - labels) / len(labels)).astype(np.float32)
    states, weights = kept["states"], kept["weights"]
    grad = {"out": error @ kept["pooled"], "bias": error.sum(keepdims=True)}
    to_pooled = error[:, None] * net["out"]
    to_weights = np.einsum("bh,bth->bt", to_pooled, states)
    to_looks = weights * (to_weights - (weights * to_weights).sum(1, keepdims=True))
    grad["look"] = np.einsum("bt,bth->h", to_looks, states)
    to_states = weights[:, :, None] * to_pooled[:, None] + to_looks[:, :, None] * net["look"]
    to_vectors = np.zeros_like(vectors)
    for side, way in enumerate(("ahead", "back")):
        recur = net[f"re_{way}"]
        to_recur, entered = np.zeros_like(recur), np.empty((*windows.shape, 3 * HIDDEN), np.float32)
        carried = np.zeros((len(windows), HIDDEN), np.float32)
        for t, state, update, reset, fresh, recalled, real in reversed(kept[way]):
            total = carried + to_states[:, t, side * HIDDEN : (side + 1) * HIDDEN]
            inner = total * real
            to_fresh = inner * (1 - update) * (1 - fresh**2)
            to_update = inner * (state - fresh) * update * (1 - update)
            to_reset = to_fresh * recalled * reset * (1 - reset)
            given = np.concatenate([to_update, to_reset, to_fresh], axis=1)
            back = np.concatenate([to_update, to_reset, to_fresh * reset], axis=1)
            entered[:, t] = given
            to_recur += state.T @ back
            carried = total * ~real + inner * update + back @ recur.T
        to_entered = _summed(entered.reshape(-1, 3 * HIDDEN), windows.ravel(), len(vectors))
        grad[f"re_{way}"], grad[f"in_{way}"], grad[f"b_{way}"] = to_recur, vectors.T @ to_entered, to_entered.sum(0)
        to_vectors += to_entered @ net[f"in_{way}"].T
    grad["words"] = _summed(to_vectors[1:, :WORD_WIDTH], vocabulary.word, len(net["words"]))
    each = to_vectors[1:, WORD_WIDTH:] / vocabulary.lengths[:, None]
    grad["trigrams"] = _summed(np.repeat(each, vocabulary.lengths, axis=0), vocabulary.trigram, TRIGRAM_ROWS)
    return grad


def train(examples: list[tuple[list[list[bytes]], int]], seed: int = 1) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Fit a network to (windows of words, label) of documents; returns it
    with the hashes of the words it knows.

    A toxic document may have clean windows, so after a third of the passes it
    is represented by those that the network finds toxic, or its highest one.
    """
    dice = np.random.default_rng(seed)
    used = [np.unique(Vocabulary(words, np.empty(0, np.uint64)).hashes) for found, _ in examples if (words := sum(found, []))]
    hashes, documents = np.unique(np.concatenate(used or [np.empty(0, np.uint64)]), return_counts=True)
    known = hashes[documents >= max(WORD_DOCUMENTS, WORD_SHARE * len(examples))]
    net = new_network(dice, known)
    moments = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in net.items()}
    windows = [w for found, _ in examples for w in found]
    owner = np.repeat(np.arange(len(examples)), [len(found) for found, _ in examples])
    labels = np.array([label for _, label in examples], np.float32)[owner]
    chosen, step = np.ones(len(windows), bool), 0
    passes = min(max(3, -(-UPDATES * BATCH // len(windows))), 12)
    for turn in range(passes):
        if 3 * turn >= passes:
            scores = score_texts(net, known, windows)
            highest = np.full(len(examples), -np.inf)
            np.maximum.at(highest, owner, scores)
            chosen = (labels == 0) | (scores >= np.minimum(highest[owner], 0.5))
        order = dice.permutation(np.flatnonzero(chosen))
        for start in range(0, len(order), BATCH):
            picked = order[start : start + BATCH]
            vocabulary, numbers, _ = windows_of([windows[i] for i in picked], known)
            if vocabulary is None:
                continue
            grad, step = gradients(net, vocabulary, numbers, labels[picked]), step + 1
            for name, value in grad.items():
                mean, square = moments[name]
                mean += 0.1 * (value - mean)
                square += 0.001 * (value**2 - square)
                net[name] -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net, known


def score_texts(net: dict[str, np.ndarray], known: np.ndarray, texts: list[list[bytes]]) -> np.ndarray:
    """The highest window of each text, from 0 to 1."""
    vocabulary, numbers, counts = windows_of(texts, known)
    if vocabulary is None:
        return np.full(len(texts), float(_sigmoid(net["bias"][0])))
    vectors = vocabulary.vectors(net)
    scores = np.concatenate([forward(net, vectors, numbers[i : i + SCORED_AT_ONCE]) for i in range(0, len(numbers), SCORED_AT_ONCE)])
    return _sigmoid(np.maximum.reduceat(scores, np.cumsum(counts) - counts).astype(np.float64))


def _examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A bounded sample of labelled documents, as some of their windows."""
    ranked = F.xxhash64("doc_id")
    sample = [labels.where(F.col("toxic") == label).orderBy(ranked, "doc_id").limit(EXAMPLES) for label in (0, 1)]
    sample = F.broadcast(sample[0].unionByName(sample[1]).select(F.col("doc_id").alias("_doc"), F.col("toxic").cast("int").alias("_toxic")))

    def batch(batches):
        for rows in rows_of(batches):
            found = []
            for text in rows["text"]:
                words = split_words(text)
                starts = range(0, max(len(words) - WINDOW + STEP, 1), STEP)
                even = range(0, len(starts), -(-len(starts) // EXAMPLE_WINDOWS))
                found.append([b" ".join(words[starts[i] : starts[i] + WINDOW]) for i in islice(even, EXAMPLE_WINDOWS)])
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(rows["doc_id"], pa.int64()), "toxic": pa.array(rows["toxic"], pa.int32()),
                "windows": pa.array(found, pa.list_(pa.binary())),
            })

    chosen = docs.join(sample, F.col("doc_id") == F.col("_doc")).select(
        "doc_id", F.col("_toxic").alias("toxic"), F.col("text").cast("binary").alias("text")
    )
    return chosen.mapInArrow(batch, "doc_id long, toxic int, windows array<binary>")


def _fitted(examples: DataFrame) -> tuple[tuple | None, float]:
    """The network and the share of toxic examples; no network where the
    examples lack one of the labels. The bounded sample is fitted in a task."""

    def fit(batches):
        rows = sorted((row for found in batches for row in found.to_pylist()), key=lambda row: (row["doc_id"], row["toxic"]))
        toxic = sum(row["toxic"] for row in rows)
        network = None
        if 0 < toxic < len(rows):
            network = pickle.dumps(train([([window.split() for window in row["windows"]], row["toxic"]) for row in rows]))
        yield pa.RecordBatch.from_pydict({"network": pa.array([network], pa.binary()), "share": [toxic / max(len(rows), 1)]})

    row = examples.repartition(1).mapInArrow(fit, "network binary, share double").first()
    return (pickle.loads(row["network"]) if row["network"] else None), row["share"]


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and the toxicity ``score`` of every whole text, 0 to 1.

    ``labels`` (doc_id, toxic as 0 or 1) are what the network may learn from;
    a score depends on the text alone. A null text is empty. An empty text has
    the score of no evidence, which is below one half unless the labels lack
    clean documents. Without labels of both kinds every score is the share of
    toxic ones, or 0. Rows that repeat come back as often; equal texts have
    equal scores; other columns are ignored.
    """
    network, share = _fitted(_examples(docs, labels))
    if network is None:
        return docs.select("doc_id", F.lit(share).alias("score"))
    network = docs.sparkSession.sparkContext.broadcast(network)

    def batch(batches):
        for rows in rows_of(batches, 64):
            scores = score_texts(*network.value, [split_words(text) for text in rows["text"]])
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(rows["doc_id"], pa.int64()), "score": pa.array(scores, pa.float64())})

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(batch, "doc_id long, score double")
