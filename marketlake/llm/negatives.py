"""Hard negatives for contrastive training: rows of another label whose score
with an anchor is close to, but below, that of the anchor's positives.

The anchors of a block form a minimum spanning tree. Two anchors at distance d
score a candidate of norm n at most d * n apart, so what is known of a
candidate at the parent bounds its score at the child. Only candidates whose
bounds overlap the wanted range of scores are scored there.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.tables import stored

POSITIVES = 5
NEGATIVES = 10
# Percent of the positive's score that a hard negative reaches.
RANGE = (30, 90)
# Anchors that go to the tasks at once, and candidates scored at once.
BLOCK_ANCHORS = 2048
CANDIDATES = 4096


def spanning_tree(anchors: np.ndarray) -> list[tuple[int, int, float]]:
    """(node, parent, distance) of a minimum spanning tree, parents first; the
    first node is its own parent."""
    squares = (anchors**2).sum(1)
    nearest = np.full(len(anchors), np.inf)
    parent = np.zeros(len(anchors), np.int64)
    open_ = np.ones(len(anchors), bool)
    tree, node = [], 0
    for _ in range(len(anchors)):
        tree.append((node, int(parent[node]), float(nearest[node]) ** 0.5 if tree else 0.0))
        open_[node] = False
        far = np.maximum(squares + squares[node] - 2 * anchors @ anchors[node], 0)
        closer = open_ & (far < nearest)
        nearest[closer], parent[closer] = far[closer], node
        node = int(np.argmin(np.where(open_, nearest, np.inf)))
    return tree


class Best:
    """The best few (score, id) of each wanted range, as far as seen."""

    def __init__(self, low: float, high: float, size: int):
        self.low, self.high, self.size = low, high, size
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    def floor(self) -> float:
        """Lower scores cannot enter any more."""
        return max(self.low, self.scores[-1]) if len(self.scores) == self.size else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.floor()) & (scores <= self.high)
        if fits.any():
            scores, ids = np.concatenate([self.scores, scores[fits]]), np.concatenate([self.ids, ids[fits]])
            order = np.lexsort((ids, -scores))[: self.size]
            self.scores, self.ids = scores[order], ids[order]


def search(tree, anchors: np.ndarray, wanted: list[list[Best]], allowed, vectors: np.ndarray, ids: np.ndarray) -> int:
    """Offer the candidates ``vectors`` to the ranges wanted at each anchor and
    return how many scores were computed. ``allowed(i)`` masks the candidates
    that anchor ``i`` may take."""
    norms = np.sqrt((vectors**2).sum(1)) * (1 + 1e-9)
    low, high, computed = {}, {}, 0
    children = np.bincount([parent for node, parent, _ in tree if node != parent], minlength=len(anchors))
    for node, parent, distance in tree:
        if node == parent:
            low[node] = high[node] = vectors @ anchors[node]
            near = np.arange(len(ids))
        else:
            slack = norms * (distance * (1 + 1e-9)) + 1e-6
            low[node], high[node] = low[parent] - slack, high[parent] + slack
            overlaps = np.zeros(len(ids), bool)
            for best in wanted[node]:
                overlaps |= (high[node] >= best.floor()) & (low[node] <= best.high)
            near = np.flatnonzero(overlaps)
            exact = vectors[near] @ anchors[node]
            low[node][near] = high[node][near] = exact
            children[parent] -= 1
            if children[parent] == 0:
                del low[parent], high[parent]
        computed += len(near)
        near = near[allowed(node)[near]]
        for best in wanted[node]:
            best.add(low[node][near], ids[near])
        if children[node] == 0:
            del low[node], high[node]
    return computed


def _matrix(rows: list, width: int) -> np.ndarray:
    """Vectors as rows of equal width; short ones are filled up with zeros."""
    out = np.zeros((len(rows), max(map(len, rows), default=0) if width < 0 else width))
    for i, row in enumerate(rows):
        out[i, : min(len(row), out.shape[1])] = row[: out.shape[1]]
    return out


def _offer(vectors: DataFrame, anchors: pa.Table, ranges: dict[int, list[tuple]], same_label: bool, size: int) -> DataFrame:
    """The best ``size`` rows of each task for every anchor and range: columns
    ``anchor_id``, ``slot`` (which range), ``vec_id`` and ``score``."""
    names, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    matrix = _matrix(anchors["vector"].to_pylist(), -1)
    block = vectors.sparkSession.sparkContext.broadcast((names, labels, matrix, spanning_tree(matrix), ranges))

    def batch(batches):
        names, labels, matrix, tree, ranges = block.value
        wanted = [[Best(low, high, size) for low, high in ranges.get(int(name), [])] for name in names]
        for found in batches:
            for start in range(0, found.num_rows, CANDIDATES):
                part = found.slice(start, CANDIDATES)
                ids, own = part["vec_id"].to_numpy(), part["label"].to_numpy()

                def allowed(i: int) -> np.ndarray:
                    return (own == labels[i]) & (ids != names[i]) if same_label else own != labels[i]

                search(tree, matrix, wanted, allowed, _matrix(part["vector"].to_pylist(), matrix.shape[1]), ids)
        rows = [(int(name), slot, best) for name, slots in zip(names, wanted, strict=True) for slot, best in enumerate(slots)]
        lengths = [len(best.ids) for *_, best in rows]
        if sum(lengths):
            yield pa.RecordBatch.from_pydict({
                "anchor_id": np.repeat([name for name, *_ in rows], lengths), "slot": np.repeat([slot for _, slot, _ in rows], lengths),
                "vec_id": np.concatenate([best.ids for *_, best in rows]),
                "score": np.concatenate([best.scores for *_, best in rows]).astype(np.int64),
            })

    return vectors.mapInArrow(batch, "anchor_id long, slot long, vec_id long, score long")


def _first(rows: DataFrame, size: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256) -> DataFrame:
    """The hardest negatives of every anchor and each of its positives.

    ``vectors`` has vec_id, label and embedding. Components become whole
    numbers, floor(``scale`` * x), so scores are exact inner products (below
    2**53). An anchor's positives are the best 5 other rows of its label; its
    negatives for a positive are the best 10 rows of other labels that score
    30 to 90 percent of the positive. Equal scores are ordered by vec_id.

    Rows with a null id, label or vector, or a null or non-finite component
    take no part; missing components of shorter vectors count as 0. Without
    rows of another label, or an empty table, there is nothing to return.
    Other columns are ignored. All anchors meet all rows, a block of anchors
    of bounded size at a time.
    """
    number = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    usable = usable.withColumn("_anchor", F.coalesce(is_anchor, F.lit(False)))
    usable = stored(usable.select("vec_id", "label", number.alias("vector"), "_anchor"))
    anchors, rows = usable.where("_anchor").drop("_anchor"), usable.drop("_anchor")
    blocks = math.ceil(anchors.count() / BLOCK_ANCHORS)
    found = []
    for i in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).toArrow()
        if block.num_rows == 0:
            continue
        everything = {int(name): [(-math.inf, math.inf)] for name in block["vec_id"].to_pylist()}
        positives = stored(_first(_offer(rows, block, everything, True, POSITIVES), POSITIVES)).drop("slot")
        ranges: dict[int, list[tuple]] = {}
        for row in positives.orderBy("anchor_id", "rank").collect():
            low, high = -(-RANGE[0] * row["score"] // 100), RANGE[1] * row["score"] // 100
            ranges.setdefault(row["anchor_id"], []).append((low, high))
        negatives = _first(_offer(rows, block, ranges, False, NEGATIVES), NEGATIVES)
        named = positives.select(
            "anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
        )
        found.append(stored(negatives.join(named, ["anchor_id", "slot"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"),
        )))
    if not found:
        schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return vectors.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, found)
