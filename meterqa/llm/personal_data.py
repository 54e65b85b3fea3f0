"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find candidates: those of strict form, and looser ones such as
spelled-out addresses and national phone numbers. Four labelers vote on each
candidate or abstain: the strict form with its checks, lists of known endings
and prefixes, cue words before it, and its borders. The votes of all documents
give, by expectation-maximisation, how reliable each labeler is and how likely
each voting pattern is to mean personal data. On these likelihoods a logistic
regression over votes and shape is trained, which decides about every
candidate. Candidates of strict form that pass their checks always stay.

Everything runs as Spark SQL expressions. Only counts of voting patterns, a few
hundred rows at most, reach the driver.
"""

from __future__ import annotations

from collections import defaultdict
from math import exp, log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from meterqa.jobs.standard import new_run_dir

KINDS = ("email", "ip", "card", "phone")

# One pattern a kind: the strict form first, then looser ones. No loose match can hold the start of a strict one.
# Repeats are possessive, so that long runs are read once.
_LOCAL = "[A-Za-z0-9._%+-]"
_DOMAIN = r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL}))(?:{_LOCAL}++@{_DOMAIN}|[A-Za-z0-9._%+-]{{1,64}}+ ?[(\[](?:at|AT|@)[)\]] ?{_DOMAIN}(?![A-Za-z0-9._%+@-]))",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]|(?<![A-Za-z0-9+])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![A-Za-z0-9])",
}
# Text that a pattern's matches always hold; others need no search.
NEEDED = {"email": r"[@(\[]", "phone": r"[+(.\- ][0-9]"}

IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Endings and prefixes in use: top-level domains, first numbers of public addresses, card issuers, country and area codes.
KNOWN = {
    "email": r"\.(?:com|org|net|edu|gov|info|io|eu|de|fr|es|it|nl|uk|ch|at|us|ca)$",
    "ip": r"^0*(?!127\.)(?:22[0-3]|2[01][0-9]|1?[0-9]?[0-9])\.",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|36|6011|65)",
    "phone": r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?[2-9])",
}
CUES = {
    "email": r"mail|contact|write|correo|adresse",
    "ip": r"\bip\b|host|server|login|client",
    "card": r"card|visa|credit|karte|carte|tarjeta",
    "phone": r"phone|tel|call|mobile|fax|anruf|appel",
}
# Words before numbers that are something else.
OTHER_CUES = r"token|key|hash|version|isbn|order|serial|id[ =:]+$"
CONTEXT_CHARS = 40

LABELERS = ("form", "known", "cue", "border")
MIN_SCORE = 0.5
EM_ROUNDS = 100
_BLOCK = 512


def running_totals(sizes: Column) -> Column:
    """Sum of the sizes before each element; long arrays are summed block by block.

    What a lambda function refers to is worked out again for each element, so
    the sizes and the sums of earlier blocks are handed to it as arguments.
    """

    def sums(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0)), lambda acc, v: F.concat(acc, F.array(F.element_at(acc, -1) + v)))

    def cut(values: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _BLOCK).cast("int")), lambda b: F.slice(values, b * _BLOCK + 1, _BLOCK))

    blocks = F.element_at(F.transform(F.array(sizes), cut), 1)
    before = sums(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda acc, v: acc + v)))
    totals = F.zip_with(blocks, before, lambda b, first: F.transform(F.slice(sums(b), 1, F.size(b)), lambda s: s + first))
    return F.flatten(F.filter(totals, lambda t: t.isNotNull()))


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""

    def value(i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda acc, i: acc + value(i))
    return total % 10 == 0


def _strict(kind: str, value: Column) -> Column:
    """True for a strict match that passes its checks, false if it fails them, null for a loose match."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "email":
        return F.when(~value.rlike(r"[(\[]"), True)
    if kind == "ip":
        return value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)
    return F.when(value.startswith("+"), F.length(digits).between(9, 15))


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _candidates(kind: str, found: Column, pieces: Column) -> Column:
    """Array of candidates from the matches of a kind and the text pieces around them."""
    sizes = F.transform(found, lambda v, i: F.char_length(F.get(pieces, i)) + F.char_length(v))
    totals = running_totals(sizes)

    def candidate(value: Column, i: Column) -> Column:
        before, after = F.get(pieces, i), F.get(pieces, i + 1)
        context = F.lower(F.right(before, F.lit(CONTEXT_CHARS)))
        strict = _strict(kind, value)
        inner = before.rlike(r"[A-Za-z0-9_]$") | after.rlike("^[A-Za-z0-9_]")
        votes = (
            _vote(strict, ~strict),
            _vote(value.rlike(KNOWN[kind]), ~value.rlike(KNOWN[kind])),
            _vote(context.rlike(CUES[kind]), context.rlike(OTHER_CUES)),
            _vote(~inner, inner),
        )
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            F.char_length(before).alias("start"),
            F.char_length(value).alias("length"),
            F.coalesce(strict, F.lit(False)).alias("strict"),
            F.array(*votes).alias("votes"),
            F.when(value.rlike("[ ().-]"), 1).otherwise(0).alias("parted"),
        )

    listed = F.transform(found, candidate)
    return F.zip_with(listed, totals, lambda c, t: c.withField("start", c.start + t).withField("end", c.start + t + c.length))


def find_candidates(df: DataFrame, text: str) -> DataFrame:
    """``df`` without the text, with ``candidates`` of all kinds."""
    others = [F.col(f"`{c}`") for c in df.columns if c not in (text, "candidates", "spans")]
    column = F.col(f"`{text}`")
    found = df.select(*others, column.alias("__text"), *(
        F.when(column.rlike(NEEDED.get(k, "[0-9][ .-]?[0-9]")), F.regexp_extract_all(column, F.lit(PATTERNS[k]), 0)).alias(f"__{k}") for k in KINDS
    ))
    cut = found.select(*others, *(f"__{k}" for k in KINDS), *(
        F.when(F.size(f"__{k}") > 0, F.split("__text", PATTERNS[k], -1)).alias(f"__{k}_pieces") for k in KINDS
    ))
    each = [F.when(F.size(f"__{k}") > 0, _candidates(k, F.col(f"__{k}"), F.col(f"__{k}_pieces"))) for k in KINDS]
    return cut.select(*others, F.flatten(F.filter(F.array(*each), lambda c: c.isNotNull())).alias("candidates"))


def label_likelihoods(patterns: list[Row]) -> list[float]:
    """For each (kind, votes, n) row the chance that its candidates are personal data.

    Expectation-maximisation over the counts of each kind: a labeler that does
    not abstain is right with a reliability of its own, at least a half.
    """
    chance = [0.5] * len(patterns)
    by_kind = defaultdict(list)
    for i, row in enumerate(patterns):
        by_kind[row.kind].append(i)
    for rows in by_kind.values():
        reliable, share = [0.8] * len(LABELERS), 0.5
        for _ in range(EM_ROUNDS):
            for i in rows:
                odds = log(share / (1 - share)) + sum(v * log(r / (1 - r)) for v, r in zip(patterns[i].votes, reliable))
                chance[i] = 1 / (1 + exp(-odds))
            total = sum(patterns[i].n for i in rows)
            share = (1 + sum(patterns[i].n * chance[i] for i in rows)) / (2 + total)
            for j in range(len(LABELERS)):
                said = [(patterns[i].n, chance[i] if patterns[i].votes[j] > 0 else 1 - chance[i]) for i in rows if patterns[i].votes[j]]
                right = (4 + sum(n * c for n, c in said)) / (5 + sum(n for n, _ in said))
                reliable[j] = min(0.99, max(0.5, right))
    return chance


def _features(c: Column) -> Column:
    """Each kind's own weight, and for every kind its votes and whether it is written in parts."""
    zero = F.lit(0)
    own = [F.when(c.kind == k, v).otherwise(zero).cast("double") for k in range(len(KINDS)) for v in (F.lit(1), c.parted, *(F.get(c.votes, F.lit(j)) for j in range(len(LABELERS))))]
    return F.array(*own)


def train_classifier(candidates: DataFrame) -> tuple[list[float], float]:
    """Weights and intercept of the span classifier, from the ``candidates`` of all documents."""
    each = candidates.select(F.explode("candidates").alias("c"))
    counts = each.groupBy("c.kind", "c.votes", "c.parted").agg(F.count("*").alias("n")).orderBy("kind", "votes", "parted").collect()
    if not counts:
        return [0.0] * (len(KINDS) * (2 + len(LABELERS))), 0.0
    chances = label_likelihoods(counts)
    rows = [(r.kind, r.votes, r.parted, float(label), r.n * (c if label else 1 - c) + 1e-6) for r, c in zip(counts, chances) for label in (0, 1)]
    training = candidates.sparkSession.createDataFrame(rows, "kind int, votes array<int>, parted int, label double, weight double").coalesce(1)
    training = training.select("label", "weight", array_to_vector(_features(F.struct("kind", "votes", "parted"))).alias("features"))
    model = LogisticRegression(weightCol="weight", regParam=1e-3, standardization=False, maxIter=50).fit(training)
    return [float(w) for w in model.coefficients], float(model.intercept)


def find_personal_data(df: DataFrame, text: str, min_score: float = MIN_SCORE) -> DataFrame:
    """``df`` without the text, with ``spans``: personal data by kind and place.

    A span has ``kind`` (position in ``KINDS``), ``start`` and ``end`` in
    characters, end exclusive, ``strict`` and ``score``. Spans of one kind never
    overlap. A null or empty text has none. Rows are judged one by one, so
    repeated rows and keys stay; an input column ``spans`` or ``candidates`` is
    replaced.
    """
    folder = new_run_dir(df.sparkSession, "personal-data")
    find_candidates(df, text).write.parquet(f"{folder}/candidates")
    stored = df.sparkSession.read.parquet(f"{folder}/candidates")
    weights, intercept = train_classifier(stored)

    def scored(c: Column) -> Column:
        odds = F.aggregate(F.zip_with(_features(c), F.array(*map(F.lit, weights)), lambda x, w: x * w), F.lit(intercept), lambda a, x: a + x)
        score = 1 / (1 + F.exp(-odds))
        return F.struct(c.kind.alias("kind"), c.start.alias("start"), c.end.alias("end"), c.strict.alias("strict"), score.alias("score"))

    spans = F.filter(F.transform("candidates", scored), lambda s: s.strict | (s.score >= min_score))
    return stored.withColumn("spans", F.array_sort(spans)).drop("candidates")


def span_list(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")
