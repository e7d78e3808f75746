"""Personal data in texts: fixed patterns, and secrets found by weak supervision.

Emails, addresses, card and phone numbers follow fixed patterns and checks.
Secrets such as passwords and access tokens have none; three weak labelers (a
pattern, a list of words and the context) vote on every candidate. Expectation
maximisation estimates how reliable each labeler is, and a logistic regression
trained on the resulting probabilities decides about each span.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfcast.llm.storage import stored

KINDS = ["email", "ip", "card", "phone", "secret"]
# Each may start where the last match ended, or where no character before it could belong to it:
# only there can a leftmost match begin, so long runs are scanned once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])[A-Za-z0-9_]{12,}+",
}
HINTS = {"email": "@", "phone": "+"}
OCTETS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"
CREDENTIAL_WORDS = ["password", "passwd", "pwd", "passphrase", "token", "secret", "apikey", "api_key", "access_key", "auth", "bearer"]
REFERENCE_WORDS = ["order", "invoice", "isbn", "page", "article", "version", "serial", "ref"]
BEFORE = 24
FEATURES = ["letters", "digits", "length", "assigned", "credential"]


def _spans(text: Column, kind: str) -> Column:
    """Start, end, text and preceding characters of every match, in order; offsets are code points."""
    pattern = F.lit(PATTERNS[kind])
    hint = F.contains(text, F.lit(HINTS[kind])) if kind in HINTS else text.rlike("[0-9]")
    gaps = F.split(text, PATTERNS[kind], -1)
    pairs = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"))
    empty = F.expr("struct(0 as at, cast(array() as array<struct<start:int,stop:int,value:string,before:string>>) as spans)")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        stop = start + F.coalesce(F.length(pair["found"]), F.lit(0))
        span = F.struct(start.alias("start"), stop.alias("stop"), pair["found"].alias("value"), F.right(pair["gap"], F.lit(BEFORE)).alias("before"))
        return F.struct(stop.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    found = F.filter(F.aggregate(pairs, empty, step, lambda s: s["spans"]), lambda s: s["value"].isNotNull())
    return F.when(hint, found).otherwise(empty["spans"])


def _luhn(digits: Column) -> Column:
    def step(total: Column, k: Column) -> Column:
        digit = F.substring(F.reverse(digits), k, F.lit(1)).cast("int") * F.when(k % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), step) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    if kind == "ip":
        return span["value"].rlike(OCTETS)
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _votes(span: Column) -> list[Column]:
    """Votes of the pattern, word-list and context labelers: 1 for a secret, -1 against, 0 for no opinion."""
    value, before = span["value"], F.lower(span["before"])
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    mixed = value.rlike("[A-Za-z]") & (digits >= 4) & (F.length(value) >= 16)
    return [
        F.when(mixed, 1).when(value.rlike("^[0-9]+$"), -1).otherwise(0),
        F.when(before.rlike("|".join(CREDENTIAL_WORDS)), 1).when(before.rlike("|".join(REFERENCE_WORDS)), -1).otherwise(0),
        F.when(before.rlike("[=:][\\x20\"']*$"), 1).otherwise(-1),
    ]


def _features(span: Column) -> Column:
    """Coarse traits in tenths, so that the number of distinct ones is bounded."""
    value, before = span["value"], F.lower(span["before"])
    letters = F.length(F.regexp_replace(value, "[^A-Za-z]", "")) / F.length(value)
    digits = F.length(F.regexp_replace(value, "[^0-9]", "")) / F.length(value)
    return F.struct(
        F.round(letters, 1).alias("letters"),
        F.round(digits, 1).alias("digits"),
        (F.least(F.length(value), F.lit(40)) / 40).alias("length"),
        before.rlike("[=:][\\x20\"']*$").cast("double").alias("assigned"),
        before.rlike("|".join(CREDENTIAL_WORDS)).cast("double").alias("credential"),
    )


def label_probabilities(counts: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Chance of a true span for every combination of votes, by expectation maximisation.

    Labelers count as independent given the truth. ``counts`` has each
    combination once, so its size depends on the number of labelers alone.
    """
    chance = {votes: min(0.9, max(0.1, 0.5 + 0.2 * sum(votes))) for votes, _ in counts}
    for _ in range(rounds):
        total = {t: sum(n * (chance[v] if t else 1 - chance[v]) for v, n in counts) + 1 for t in (0, 1)}
        rate = {
            (t, k, vote): (sum(n * (chance[v] if t else 1 - chance[v]) for v, n in counts if v[k] == vote) + 1 / 3) / total[t]
            for t in (0, 1) for k in range(len(counts[0][0]) if counts else 0) for vote in (-1, 0, 1)
        }
        for votes, _ in counts:
            score = {t: math.log(total[t]) + sum(math.log(rate[t, k, vote]) for k, vote in enumerate(votes)) for t in (0, 1)}
            chance[votes] = 1 / (1 + math.exp(min(500, score[0] - score[1])))
    return chance


def _weights(candidates: DataFrame) -> tuple[list[float], float]:
    """Coefficients and intercept of the span classifier; candidates have ``votes`` and ``features``."""
    spark = candidates.sparkSession
    groups = candidates.groupBy("votes", "features").agg(F.count("*").alias("n")).collect()
    votes: dict[tuple[int, ...], int] = {}
    for g in groups:
        votes[tuple(g.votes)] = votes.get(tuple(g.votes), 0) + g.n
    chance = label_probabilities(sorted(votes.items()))
    rows = [
        Row(**g.features.asDict(), label=float(t), weight=g.n * (p if t else 1 - p))
        for g in groups for p in [chance[tuple(g.votes)]] for t in (0, 1)
    ]
    if sum(r.weight for r in rows if r.label) < 0.5:
        return [0.0] * len(FEATURES), -1.0
    table = VectorAssembler(inputCols=FEATURES, outputCol="x").transform(spark.createDataFrame(rows))
    model = LogisticRegression(featuresCol="x", weightCol="weight", regParam=0.001).fit(table)
    return model.coefficients.toArray().tolist(), float(model.intercept)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text.

    Returns ``doc_id`` and ``spans``, an array of (``start``, ``kind``, ``stop``)
    ordered by start and then by the order of ``KINDS``, of which ``kind`` is the
    place there. Offsets count code points and ``stop`` is exclusive. A secret
    that overlaps another kind's span is left to that kind. Null and empty texts
    have no spans; rows that repeat are all returned.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = stored(texts.select("doc_id", *(F.filter(_spans(F.col("text"), k), partial(_valid, k)).alias(k) for k in KINDS)), "spans")

    def tagged(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["stop"].alias("stop")))

    rest = F.filter("secret", lambda s: ~F.exists("base", lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"])))
    found = found.withColumn("base", F.concat(*(tagged(k) for k in KINDS[:-1]))).withColumn("secret", rest)
    secrets = found.select(F.explode("secret").alias("s")).select(F.array(*_votes(F.col("s"))).alias("votes"), _features(F.col("s")).alias("features"))
    weights, intercept = _weights(secrets)

    def accepted(span: Column) -> Column:
        score = F.lit(intercept)
        traits = _features(span)
        for name, weight in zip(FEATURES, weights):
            score = score + traits[name] * weight
        return score >= 0

    return found.withColumn("secret", F.filter("secret", accepted)).select("doc_id", F.array_sort(F.concat("base", tagged("secret"))).alias("spans"))
