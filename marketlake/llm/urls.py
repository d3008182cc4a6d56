"""URL filter: allow and block rules, and a character model for the rest.

The model compares how well a URL fits two variable-order Markov models of
characters, one of accepted and one of rejected URLs. The URLs that the rules
decide are its examples.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.tables import stored

# Characters of a window: one that is predicted and up to three before it.
WINDOW = 4
# a-z, 0 for any digit, . / - _, ~ for anything else, ^ before and $ after.
ALPHABET = 34


class Rule(NamedTuple):
    """Applies to a host with its subdomains where the path has a prefix."""

    pattern: str
    verdict: str


RULES = (
    Rule("org/", "allow"),
    Rule("example.org/es/", "block"),
    Rule("example.org/en/1", "block"),
    Rule("com/fr/", "allow"),
    Rule("com/de/", "block"),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path; both empty when there is no ``://``."""
    rest = F.when(url.contains("://"), F.expr("substring(_url, instr(_url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def match_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path`` as (pattern, verdict)."""
    found = []
    for rule in sorted(rules, key=lambda r: -len(r.pattern)):
        host, slash, path = rule.pattern.partition("/")
        fits = F.concat(F.lit("."), F.col("host")).endswith(f".{host}") & F.col("path").startswith(slash + path)
        found.append(F.when(fits, F.struct(F.lit(rule.pattern).alias("pattern"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*found)


def _windows(urls: DataFrame) -> DataFrame:
    """One row per character of a URL, with the characters before it."""
    plain = F.regexp_replace(F.lower(F.concat("host", "path")), "[0-9]", "0")
    plain = F.concat(F.lit("^" * (WINDOW - 1)), F.regexp_replace(plain, r"[^a-z0./_-]", "~"), F.lit("$"))
    cut = F.transform(F.sequence(F.lit(1), F.length("_plain") - WINDOW + 1), lambda i: F.substr("_plain", i, F.lit(WINDOW)))
    return urls.withColumn("_plain", plain).withColumn("window", F.explode(cut)).drop("_plain")


def _log_probability(count: str) -> Column:
    """Witten-Bell estimate of a window's last character in the examples that
    ``count`` counts: each context length is smoothed by the next shorter."""
    last, likely = F.right("window", F.lit(1)), F.lit(1.0 / ALPHABET)
    for before in range(WINDOW):
        context = Window.partitionBy(F.substr("window", F.lit(WINDOW - before), F.lit(before)))
        gram = Window.partitionBy(F.right("window", F.lit(before + 1)))
        seen = F.coalesce(F.sum(count).over(context), F.lit(0))
        kinds = F.size(F.collect_set(F.when(F.col(count) > 0, last)).over(context))
        smoothed = (F.sum(count).over(gram) + kinds * likely) / (seen + kinds)
        likely = F.when(seen > 0, smoothed).otherwise(likely)
    return F.log(likely)


def url_scores(urls: DataFrame) -> DataFrame:
    """Mean log-likelihood difference per character for every ``url_id`` of
    ``urls`` (``host``, ``path``, and ``example``: allow, block or null)."""
    windows = _windows(urls)
    counts = windows.groupBy("window").agg(*(
        F.count_if(F.coalesce(F.col("example") == verdict, F.lit(False))).alias(verdict) for verdict in ("allow", "block")
    ))
    # Windows are at most ALPHABET ** WINDOW, however many URLs there are.
    model = counts.select("window", (_log_probability("allow") - _log_probability("block")).alias("score"))
    return windows.join(F.broadcast(model), "window").groupBy("url_id").agg(F.avg("score").alias("score"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, max_false: float = 0.01) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    A rule decides where one fits, the longest first. Elsewhere a URL is
    blocked when it leans to the rejected examples more than all but
    ``max_false`` of the accepted ones do, and is nearer to the typical
    rejected than to the typical accepted example: nine tenths of the examples
    train the models and the rest set these limits. A null URL, or one without ``://``,
    has empty parts and is allowed, as nothing speaks against it; so is every
    URL if the rules leave no example of both kinds. Repeated rows are judged
    alike.
    """
    host, path = split_url(F.col("_url"))
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("_url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("found", match_rule(rules))
    urls = pages.select("host", "path", "found").distinct().withColumns({
        "url_id": F.xxhash64("host", "path"), "held": F.pmod(F.xxhash64("path", "host"), F.lit(10)) == 0
    })
    urls = urls.withColumn("example", F.when(~F.col("held"), F.col("found.verdict")))
    scored = urls.join(url_scores(urls), "url_id")
    scored = stored(scored.select("host", "path", "score", "held", "found.verdict", "example"))
    quantile = lambda verdict, share: F.percentile_approx(F.when(F.col("verdict") == verdict, F.col("score")), F.lit(share), F.lit(10_000))
    lowest, accepted, rejected = scored.where("held").agg(
        quantile("allow", max_false), quantile("allow", 0.5), quantile("block", 0.5)
    ).first()
    limit = None if lowest is None or rejected is None else min(lowest, (accepted + rejected) / 2)
    kinds = {row[0] for row in scored.where("example IS NOT NULL").select("example").distinct().collect()}
    fits = F.lit(limit is None or len(kinds) < 2) | (F.col("host") == "") | (F.col("score") >= F.lit(limit or 0.0))
    scored = scored.select("host", "path", "score", F.when(fits, "allow").otherwise("block").alias("fitted"))
    return pages.join(scored, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("found.pattern").alias("rule"),
        F.coalesce("found.verdict", "fitted").alias("verdict"), "score",
    )
