"""Quality rules whose thresholds carry a guarantee.

Fixed rules reject texts that are too short or repeat themselves. On top of
them, measured signals reject a text beyond a cutoff. Cutoffs are chosen per
language: bad and unlabelled documents settle in which order cutoffs are taken
up, and exact binomial tests on the good documents, one after the other until
one fails, show how far one may go and still reject at most a given share of
good documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.tables import stored

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Signals that grow as quality falls, each a share of the text.
SIGNALS = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "dup_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
}
# Cutoffs tried for every signal.
CUTOFFS = [0.01, 0.02, 0.03, 0.05, 0.075, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7]
# A cutoff is taken up if bad documents exceed it this many times as often as
# unlabelled ones.
MIN_LIFT = 2


# Low bits of a packed window that hold its position in the text.
_PLACE = (1 << 28) - 1


def _repeat_words(hashes: Column, ordered: Column) -> Column:
    """Words inside three-word windows that occur twice or more.

    ``hashes`` has a hash per window and ``ordered`` the same windows sorted,
    each packed into a number of hash and position, so equal ones are
    neighbours.
    """

    def same(x: Column, other: Column) -> Column:
        return F.get(hashes, x.bitwiseAND(_PLACE).cast("int")) == F.get(hashes, other.bitwiseAND(_PLACE).cast("int"))

    def repeated(x: Column, j: Column) -> Column:
        none = F.lit(False)
        return F.coalesce(same(x, F.get(ordered, j - 1)), none) | F.coalesce(same(x, F.get(ordered, j + 1)), none)

    places = F.sort_array(F.transform(F.filter(ordered, repeated), lambda x: x.bitwiseAND(_PLACE)))
    return F.aggregate(
        places,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(i - acc["last"], F.lit(3))).alias("n"), i.alias("last")),
        lambda acc: acc["n"],
    )


def text_signals(docs: DataFrame) -> DataFrame:
    """``docs`` with word, symbol, line and repetition counts of the whole
    text. A null text counts as one without words."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE[1:]}"))
    window = lambda i: F.xxhash64(*(F.get(F.col("_words"), i + k) for k in range(3)))
    packed = F.transform("_hashes", lambda h, i: h.bitwiseAND(~_PLACE).bitwiseOR(i.cast("long")))
    several = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    return (
        docs.withColumns({
            "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{SPACE}+")),
            "_lines": lines,
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long"),
            "n_capitals": F.regexp_count(text, F.lit("[A-Z]")).cast("long"),
        })
        .withColumn("_hashes", F.transform(F.sequence(F.lit(0), F.greatest(F.size("_words") - 3, F.lit(0))), window))
        .withColumn("_ordered", F.when(several, F.sort_array(packed)))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(_repeat_words(F.col("_hashes"), F.col("_ordered")), F.lit(0)).cast("long"),
        })
        .drop("_words", "_lines", "_hashes", "_ordered")
    )


def _log_factorial(n: Column) -> Column:
    """log n!, by Stirling's series beyond 20."""
    x = F.greatest(n, F.lit(1)).cast("double")
    series = (x + 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.coalesce(F.log(F.factorial(F.least(n, F.lit(21)).cast("int"))), series)


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed from k downwards until the
    terms vanish, ten deviations below the mean or k."""
    odds = math.log(p / (1 - p))
    start = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(p) + (n - k) * math.log(1 - p)
    lowest = F.greatest(F.lit(0), F.floor(F.least(k, n * p) - 10 * F.sqrt(n * p))).cast("long")

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log(i / (n - i + 1)) - odds
        return F.struct(term.alias("term"), (acc["total"] + F.exp(term)).alias("total"))

    steps = F.when(k > lowest, F.sequence(k, lowest + 1, F.lit(-1).cast("long"))).otherwise(F.array().cast("array<long>"))
    return F.aggregate(steps, F.struct(start.alias("term"), F.exp(start).alias("total")), add, lambda acc: acc["total"])


def beyond_cutoffs() -> Column:
    """Whether any signal exceeds its cutoff, a column of the signal's name. A
    null cutoff rejects nothing."""
    beyond = F.lit(False)
    for name, signal in SIGNALS.items():
        beyond = beyond | F.coalesce(F.expr(signal) > F.col(name), F.lit(False))
    return beyond


def _signal_levels(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each ``stratum`` and ``kind`` (good, bad or
    unlabelled) exceed how many of the cutoffs of each signal."""
    level = lambda signal: sum((F.expr(signal) > c).cast("int") for c in CUTOFFS)
    levels = measured.where("NOT base_failed").select("doc_id", "stratum", *(level(s).alias(name) for name, s in SIGNALS.items()))
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    kind = F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "bad").otherwise("unlabelled")
    return levels.join(known, "doc_id", "left").groupBy("stratum", kind.alias("kind"), *SIGNALS).agg(F.count("*").alias("docs"))


def _ordered_rules(levels: DataFrame) -> DataFrame:
    """Rules of each stratum in the order of their tests. Each ``step`` adds a
    cutoff to the rule before it: first the one that tells bad documents from
    unlabelled ones best. Good documents have no say in the order."""
    cutoffs = F.array(*(
        F.struct(F.lit(name).alias("signal"), F.lit(i).alias("level"), (F.col(name) >= i).alias("beyond"))
        for name in SIGNALS for i in range(1, len(CUTOFFS) + 1)
    ))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("docs"))), F.lit(0))
    bad, unlabelled = F.col("kind") == "bad", F.col("kind") == "unlabelled"
    shares = levels.select("stratum", "kind", "docs", F.explode(cutoffs).alias("c")).groupBy("stratum", "c.signal", "c.level").agg(
        (total(bad & F.col("c.beyond")) / F.greatest(total(bad), F.lit(1))).alias("bad"),
        (total(unlabelled & F.col("c.beyond")) / F.greatest(total(unlabelled), F.lit(1))).alias("unlabelled"),
    )
    order = Window.partitionBy("stratum").orderBy(F.desc(F.col("bad") - F.col("unlabelled")), "unlabelled", "level", "signal")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    strictest = lambda name: F.min(F.when(F.col("signal") == name, F.col("level"))).over(so_far).alias(f"{name}_from")
    return shares.where(F.col("bad") >= MIN_LIFT * F.col("unlabelled")).select(
        "stratum", F.row_number().over(order).alias("step"), *map(strictest, SIGNALS)
    )


def certified_cutoffs(measured: DataFrame, labels: DataFrame, max_false: float, significance: float) -> DataFrame:
    """The strictest certified rule per stratum: a cutoff, or null, for every
    signal.

    All good documents (``quality`` = 1) that the fixed rules keep form the
    holdout. Each rule is one test of the hypothesis that more than
    ``max_false`` of good documents exceed any of its cutoffs. The order of the
    rules does not depend on the holdout and the first failure ends the tests,
    so every test of a stratum may use its whole significance level:
    ``significance`` divided by the number of strata that have enough good
    documents for any test to succeed.
    """
    levels = stored(_signal_levels(measured, labels))
    good = levels.where("kind = 'good'")
    fewest = math.log(significance) / math.log(1 - max_false)
    strata = good.groupBy("stratum").agg(F.sum("docs").alias("n")).where(F.col("n") >= fewest).count()
    rules = _ordered_rules(levels)
    beyond = F.lit(False)
    for name in SIGNALS:
        beyond = beyond | F.coalesce(F.col(name) >= F.col(f"{name}_from"), F.lit(False))
    tests = good.join(rules, "stratum").groupBy(rules.columns).agg(
        F.sum("docs").alias("n"), F.sum(F.when(beyond, F.col("docs")).otherwise(0)).alias("k")
    )
    chance = F.when(F.col("k") > F.col("n") * max_false, 1.0).otherwise(binomial_cdf(F.col("k"), F.col("n"), max_false))
    until_now = Window.partitionBy("stratum").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    passed = tests.withColumn("passed", F.min(chance <= significance / max(strata, 1)).over(until_now)).where("passed")
    cutoff = lambda name: F.get(F.array(*map(F.lit, CUTOFFS)), F.col(f"{name}_from") - 1).alias(name)
    return passed.groupBy("stratum").agg(F.max_by(F.struct(*map(cutoff, SIGNALS)), "step").alias("rule")).select("stratum", "rule.*")


def judge_quality(docs: DataFrame, labels: DataFrame, max_false: float = 0.01, significance: float = 0.05) -> DataFrame:
    """Counts and verdict for every row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and ``kept``. A null
    or empty text fails the fixed rules. A null language is a stratum of its
    own. A stratum with too few labels to certify a rule, or an empty
    ``labels``, is judged by the fixed rules alone. Repeated rows are judged
    alike.
    """
    measured = text_signals(docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("stratum"))).drop("text")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = stored(measured.withColumn("base_failed", failed))
    cutoffs = certified_cutoffs(measured, labels, max_false, significance)
    return measured.join(cutoffs, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~beyond_cutoffs()).alias("kept"),
    )
