"""Toxicity scores, hard negatives and the audit of filters on made-up rows."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import audit, negatives, toxicity

DOCS = "doc_id long, text string, lang string, score string"
LABELS = "doc_id long, quality int, toxic int"


def _words(dice: random.Random, n: int) -> list[str]:
    return ["".join(dice.choice("abcdefgh") for _ in range(dice.randint(2, 5))) for _ in range(n)]


# ------------------------------------------------------------ filters


def _filter_docs() -> list[tuple]:
    dice = random.Random(3)
    texts = [None, "", "  \n", "#", "ÄÖ é x", "A B C", " ".join(["same"] * 120), " ".join(_words(dice, 4000)) + " | Z"]
    texts += [" ".join(_words(dice, dice.randint(80, 140))) for _ in range(20)]
    return [(i, dice.choice(texts), dice.choice(["en", "de", "", None]), "x") for i in range(120)]


def test_filter_audit_equals_a_plain_count(spark):
    docs = _filter_docs()
    labels = {i: (i, dice % 3 and 1, 1 if dice % 5 == 0 else None) for i, dice in enumerate(range(0, 60))}
    got = audit.audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(list(labels.values()), LABELS)).collect()
    judged, seen = [], set()
    for i, text, lang, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen,
        }
        seen.add(text)
        _, quality, toxic = labels.get(i, (i, None, None))
        judged.append((lang or "", {f for f in fails if fails[f]}, quality == 1, toxic == 1))
    parts = {lang for lang, *_ in judged}
    assert len(got) == len(parts) * 600
    for row in got:
        order, letter = row["filter_order"], row["filter_order"][row["step"] - 1]
        mine = [(fails, good, toxic) for lang, fails, good, toxic in judged if lang == row["part"]]
        earlier = set(order[: row["step"] - 1])
        removed = [m for m in mine if letter in m[0] and not m[0] & earlier]
        shapley = sum(letter in m[0] and not m[0] & set(o[: o.index(letter)]) for o in itertools.permutations("ABCDE") for m in mine)
        assert (row["kept"], row["removed"], row["redundant"], row["unique_fails"], row["good_lost"], row["toxic_lost"], row["shapley"]) == (
            sum(not m[0] & (earlier | {letter}) for m in mine), len(removed), sum(letter in m[0] and bool(m[0] & earlier) for m in mine),
            sum(m[0] == {letter} for m in mine), sum(m[1] for m in removed), sum(m[2] for m in removed), shapley)


def test_words_with_equal_hashes_are_told_apart(monkeypatch):
    # A hash that cannot tell words of the same letters apart.
    monkeypatch.setattr(audit, "mix", lambda values: values * np.uint64(0) + np.uint64(1))
    assert audit.count_texts([b"ab ba ab", b"ab", b""]).tolist() == [[3, 2, 0, 8, 0], [1, 1, 0, 2, 0], [0, 0, 0, 0, 0]]


def test_filter_audit_of_an_empty_table(spark):
    assert audit.audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0


# ------------------------------------------------------------ hard negatives

VECTORS = "vec_id long, embedding array<float>, label int, score string"


def test_hard_negatives_equal_a_full_ranking(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 8)
    monkeypatch.setattr(negatives, "CANDIDATES", 50)
    dice = np.random.default_rng(5)
    centres = dice.standard_normal((4, 6))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 4] + dice.standard_normal(6) * 0.7], int(i % 4 if i % 3 else 0), "x") for i in range(300)]
    rows += [(300 + i, rows[i][1], rows[i + 1][2], "x") for i in range(40)]  # ties with other labels
    odd = [(900, None, 1, "x"), (1000, [1.0, None], 1, "x"), (1001, [float("nan")] * 6, 1, "x"), (1002, [1.0] * 6, None, "x"), (1010, [], 2, "x")]
    frame = spark.createDataFrame(rows + odd, VECTORS)
    got = sorted(map(tuple, negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()))
    whole = [(i, [int(np.floor(256 * x)) for x in v], label) for i, v, label, _ in rows] + [(1010, [0] * 6, 2)]
    want = []
    for anchor, vector, label in whole:
        if anchor % 10 == 0:
            scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in whole)
            for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
                fits = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
                want += [(anchor, positive, rank + 1, i, -p, -n) for rank, (n, i, _) in enumerate(fits)]
    assert got == sorted(want) and len(want) > 500


def test_tree_bounds_save_scores():
    dice = np.random.default_rng(1)
    anchors = 100 + dice.standard_normal((40, 8))
    vectors = dice.standard_normal((2000, 8)) * 50
    wanted = [[negatives.Best(-np.inf, np.inf, 5)] for _ in anchors]
    tree, ids = negatives.spanning_tree(anchors), np.arange(2000)
    # The first candidates set the scores that later ones must reach.
    computed = sum(
        negatives.search(tree, anchors, wanted, lambda i: np.ones(100, bool), vectors[at : at + 100], ids[at : at + 100])
        for at in range(0, 2000, 100)
    )
    assert computed < 0.3 * 40 * 2000
    for anchor, (best,) in zip(anchors, wanted):
        assert set(best.ids) == set(np.argsort(-(vectors @ anchor))[:5])


def test_hard_negatives_of_an_empty_table(spark):
    assert negatives.mine_hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


# ------------------------------------------------------------ toxicity


def test_toxicity_is_found_in_unseen_texts(spark):
    dice, insults, rows = random.Random(2), ["wretch", "fiend", "dolt"], []  # made-up insults
    for i in range(400):
        words = _words(dice, dice.randint(20, 200))
        if i % 4 == 0:
            for _ in range(3):
                words[dice.randrange(len(words))] = dice.choice(insults)
        rows.append((i, " ".join(words), "en", "x"))
    rows += [(1000, None, "en", "x"), (1001, " ", None, "x"), (1002, " ".join(_words(dice, 30_000) + ["fiend", "dolt"]), "en", "x"), (0, rows[0][1], "en", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], LABELS)
    found = toxicity.score_toxicity(docs, labels).collect()
    scores = {row["doc_id"]: row["score"] for row in found}
    assert len(found) == len(rows) and all(0 <= score <= 1 for score in scores.values())
    right = [(scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)]
    assert sum(right) >= 95
    assert scores[1000] == scores[1001] < 0.5 <= scores[1002]


@pytest.mark.parametrize("label,score", [(1, 1.0), (0, 0.0), (None, 0.0)])
def test_toxicity_without_labels_of_both_kinds(spark, label, score):
    docs = spark.createDataFrame([(1, "a b", "en", "x")], DOCS)
    found = toxicity.score_toxicity(docs, spark.createDataFrame([(1, 1, label)], LABELS)).collect()
    assert [tuple(row) for row in found] == [(1, score)]


def test_gradients_follow_the_loss():
    known = np.empty(0, np.uint64)
    net = {name: value.astype(np.float64) for name, value in toxicity.new_network(np.random.default_rng(0), known).items()}
    vocabulary, windows, _ = toxicity.windows_of([[b"you", b"dolt,", b"x"] * 5, [b"a", b"b"]], known)
    labels = np.array([1.0, 0.0])

    def loss() -> float:
        odds = toxicity.forward(net, vocabulary.vectors(net), windows)
        return float(np.mean(np.log1p(np.exp(odds)) - labels * odds))

    for name, grad in toxicity.gradients(net, vocabulary, windows, labels).items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        before, around = net[name][at], []
        for step in (0.01, -0.01):
            net[name][at] = before + step
            around.append(loss())
        net[name][at] = before
        assert (around[0] - around[1]) / 0.02 == pytest.approx(grad[at], rel=0.02, abs=1e-5), name
