"""Personal data in texts: fixed patterns, and spans found by weak supervision.

Well-formed e-mail addresses, IP addresses, card and phone numbers are found
by patterns. Number runs and spelled-out addresses that these miss are
candidates: labelling functions (format, words near the span, characters
around it, check digit, a gazetteer of first names and of assigned prefixes and
domains) vote on each, expectation maximisation estimates how
far each function can be trusted, and a naive Bayes classifier trained on the
resulting probabilities decides.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import stored


def _any_word(words: str, ignore_case: bool = True) -> str:
    """A pattern for any of the words, also beside letters with accents."""
    return rf"(?{'i' if ignore_case else ''}uU)\b(?:{'|'.join(words.split())})\b"


KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A cheap test that every text with a match passes.
HINTS = {"email": r"@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

LOOSE = {
    "email": r"(?i)[a-z0-9._%+-]++ ?[\[(] ?at ?[\])] ?[a-z0-9-]+(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[a-z0-9-]+)++",
    "number": r"[0-9](?:[\x20().-]{0,2}[0-9]){7,}+",
}
LOOSE_HINTS = {"email": r"(?i)[\[(] ?at ?[\])]", "number": r"[0-9](?:[\x20().-]{0,2}[0-9]){7}"}
# Words that announce personal data, and words that announce other numbers, in
# English, German, French and Spanish.
PERSONAL_WORDS = _any_word(
    "tel phone telephone mobile cell fax call whatsapp contact mail email e-mail card visa mastercard amex credit "
    "telefon telefonnummer rufnummer handy mobil anruf anrufen kontakt karte kartennummer kreditkarte "
    "téléphone portable appeler appelez contacter contactez courriel carte "
    "teléfono telefono móvil movil celular llamar llame llama contacto correo tarjeta"
)
OTHER_WORDS = _any_word(
    "isbn issn order invoice version build page total year date serial part price id no "
    "bestellung bestellnummer rechnung seite jahr datum seriennummer preis "
    "commande facture page année prix référence série "
    "pedido factura página año fecha precio referencia serie"
)
# Gazetteer: frequent first names in the same languages, the top-level domains
# of most addresses, the country codes of telephone numbers after an
# international prefix, and the first digits of cards by issuer.
FIRST_NAMES = _any_word(
    "James John Robert Michael William David Richard Joseph Thomas Charles Mary Patricia Jennifer Linda Elizabeth Susan Sarah Karen "
    "Hans Peter Klaus Wolfgang Jürgen Stefan Andreas Ursula Monika Petra Sabine Claudia Anna Julia "
    "Jean Pierre Michel Philippe Nicolas François Marie Nathalie Isabelle Sylvie Catherine Camille "
    "José Juan Antonio Manuel Francisco Carlos Javier Miguel María Carmen Ana Isabel Dolores Pilar Lucía", ignore_case=False
)
DOMAINS = r"(?i)(?:\.|dot[\])] ?)(?:com|org|net|edu|gov|info|io|eu|uk|us|ca|au|de|at|ch|fr|be|es|mx|ar)$"
COUNTRY_CODES = (
    "^(?:00|011)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|(?:2[1-69]|3[578]|42|5[09]|6[7-9]|8[058]|9[679])[0-9])"
)
ISSUERS = "^(?:4|5[1-5]|2[2-7]|3[04-8]|6[0245])"
NEAR = 24

_SPAN = "array<struct<kind:string,start:int,end:int,found:string>>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(found)).between(16, 19) & F.call_function("luhn_check", _digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(8, 15)
    return F.lit(True)


def _matches(text: Column, kind: str, pattern: str, hint: str) -> Column:
    """Matches of ``pattern`` from left to right with their code-point
    offsets: the lengths of the matches and of the text between them."""
    between, found = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(_SPAN)

    def add(acc: Column, gap: Column, match: Column) -> Column:
        start = acc["at"] + gap
        end = start + F.length(match)
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), match.alias("found"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(
        F.slice(F.transform(between, F.length), 1, F.size(found)), found, lambda g, m: F.struct(g.alias("g"), m.alias("m"))
    )
    spans = F.aggregate(
        pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), lambda acc, p: add(acc, p["g"], p["m"]), lambda acc: acc["spans"]
    )
    return F.when(text.rlike(hint), spans).otherwise(none)


def _base_spans(text: Column, kind: str) -> Column:
    return F.filter(_matches(text, kind, PATTERNS[kind], HINTS[kind]), lambda s: _valid(kind, s["found"]))


def _of_kind(spans: Column, kind: str) -> Column:
    return F.array_sort(F.filter(spans, lambda s: s["kind"] == kind))


def _candidates(text: Column, base: Column) -> Column:
    """Loose matches that no base span touches, each with its votes."""
    loose = F.concat(*(_matches(text, kind, LOOSE[kind], LOOSE_HINTS[kind]) for kind in LOOSE))
    free = F.filter(loose, lambda c: ~F.exists(base, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))

    def judged(c: Column) -> Column:
        size = F.length(_digits(c["found"]))
        kind = F.when(c["kind"] == "email", "email").when(size >= 13, "card").otherwise("phone")
        before = F.substring(text, F.greatest(c["start"] - NEAR + 1, F.lit(1)), F.least(c["start"], F.lit(NEAR)))
        after = F.substring(text, c["end"] + 1, F.lit(2))
        shape = r"^(?:[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}|3[47][0-9]{13})$"
        vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
        digits = _digits(c["found"])
        listed = F.when(c["kind"] == "email", c["found"].rlike(DOMAINS)).when(size >= 13, digits.rlike(ISSUERS)).otherwise(digits.rlike(COUNTRY_CODES))
        unassigned = (c["kind"] != "email") & (size > 15) & ~listed
        return F.struct(
            kind.alias("kind"), c["start"].alias("start"), c["end"].alias("end"),
            F.array(
                vote((c["kind"] == "email") | c["found"].rlike(shape), c["found"].rlike(r"^[0-9]+$|\.[0-9]{1,2}$")),
                vote(before.rlike(PERSONAL_WORDS), before.rlike(OTHER_WORDS)),
                vote(before.rlike(r"[:(]\s?$"), before.rlike(r"[A-Za-z0-9$#=_/.-]$") | after.rlike(r"^ ?[%A-Za-z0-9_/=]")),
                vote((size >= 13) & F.call_function("luhn_check", _digits(c["found"])), (size > 15) & ~F.call_function("luhn_check", _digits(c["found"]))),
                vote(listed | before.rlike(FIRST_NAMES), unassigned),
            ).alias("votes"),
            F.array(
                kind, F.least(size, F.lit(20)).cast("string"),
                F.regexp_extract(c["found"], r"[^0-9]", 0), F.regexp_extract(before, r"(.?)\s*$", 1).rlike("[:(]").cast("string"),
                before.rlike(PERSONAL_WORDS).cast("string"), before.rlike(FIRST_NAMES).cast("string"), listed.cast("string"),
            ).alias("features"),
        )

    fitting = F.filter(free, lambda c: (c["kind"] == "email") | (F.length(_digits(c["found"])) <= 19))
    return F.transform(fitting, judged)


def estimate_votes(patterns: Sequence[tuple[Sequence[int], int]], rounds: int = 50) -> list[float]:
    """Probability that a span with each vote pattern is personal data.

    Expectation maximisation over (votes, count): a function's reliability is
    how often its votes agree with what the others suggest. Reliabilities
    start above a half, which fixes the meaning of a positive vote.
    """
    functions = range(len(patterns[0][0])) if patterns else ()
    trust, prior = [0.8 for _ in functions], 0.3
    for _ in range(rounds):
        sure = []
        for votes, _count in patterns:
            logit = math.log(prior / (1 - prior)) + sum(v * math.log(t / (1 - t)) for v, t in zip(votes, trust, strict=True))
            sure.append(1 / (1 + math.exp(-logit)))
        total = sum(n for _, n in patterns)
        prior = min(0.95, max(0.01, (sum(p * n for p, (_, n) in zip(sure, patterns, strict=True)) + 1) / (total + 2)))
        for f in functions:
            cast = sum(n for votes, n in patterns if votes[f])
            agree = sum(n * (p if votes[f] > 0 else 1 - p) for p, (votes, n) in zip(sure, patterns, strict=True) if votes[f])
            trust[f] = min(0.99, max(0.55, (agree + 4) / (cast + 5)))
    return sure if patterns else []


def train_classifier(groups: Sequence[tuple[Sequence[int], Sequence[str], int]]) -> Callable[[Column], Column]:
    """A naive Bayes score of a span's features, trained on counted groups of
    spans (votes, features, count) whose labels the votes give."""
    totals: dict[tuple[int, ...], int] = {}
    for votes, _, n in groups:
        totals[tuple(votes)] = totals.get(tuple(votes), 0) + n
    chance = dict(zip(totals, estimate_votes(list(totals.items())), strict=True))
    yes = 1 + sum(n * chance[tuple(v)] for v, _, n in groups)
    no = 1 + sum(n * (1 - chance[tuple(v)]) for v, _, n in groups)
    weights: dict[tuple[int, str], list[float]] = {}
    for votes, features, n in groups:
        for place in enumerate(features):
            weight = weights.setdefault(place, [1.0, 1.0])
            weight[0] += n * chance[tuple(votes)]
            weight[1] += n * (1 - chance[tuple(votes)])

    def score(features: Column) -> Column:
        total = F.lit(math.log(yes / no))
        for (place, value), (a, b) in sorted(weights.items()):
            total = total + F.when(features[place] == value, math.log(a / yes) - math.log(b / no)).otherwise(0.0)
        return total

    return score


def find_personal_data(docs: DataFrame, min_odds: float = 9.0) -> DataFrame:
    """``docs`` with ``base`` and ``spans``, arrays of (kind, start, end) in
    code points with the end exclusive, ordered by kind and start.

    ``base`` has the well-formed e-mail and IP addresses, card numbers (16 to
    19 digits that pass the Luhn check) and phone numbers (``+`` and 8 to 15
    digits). ``spans`` adds candidates whose odds of being personal data are
    at least ``min_odds``. Both are empty for a null or empty text. Repeated
    rows are treated alike. Columns of other names are kept; ``base`` and
    ``spans`` are replaced.
    """
    text = F.coalesce("doc.text", F.lit(""))
    # The columns of docs stay in a struct, apart from those added here.
    found = docs.drop("base", "spans").select(F.struct("*").alias("doc"))
    found = found.withColumn("base", F.concat(*(_base_spans(text, kind) for kind in KINDS)))
    found = stored(found.withColumn("more", _candidates(text, F.col("base"))))
    # Votes and features take few values, so their groups do, too.
    groups = found.select(F.explode("more").alias("c")).groupBy("c.votes", "c.features").count().collect()
    score = train_classifier([tuple(group) for group in groups])
    plain = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    more = F.transform(F.filter("more", lambda c: score(c["features"]) >= math.log(min_odds)), plain)
    both = F.concat(F.transform("base", plain), more)
    ordered = F.concat(*(_of_kind(both, kind) for kind in KINDS))
    return found.select("doc.*", F.transform("base", plain).alias("base"), ordered.alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets. Of spans that
    overlap, the later ones lose what earlier ones cover."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def add(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        tag = F.when(s["end"] > acc["at"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.concat(acc["out"], gap, tag).alias("out"))

    rest = lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text)))
    changed = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add, rest)
    return F.when(F.size(spans) > 0, changed).otherwise(text)
