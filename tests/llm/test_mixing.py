"""Poisson replication meets its targets and repeats the same way every time."""

import math

from pyspark.sql import functions as F

from shelfcast.llm import mixing

SCHEMA = "doc_id long, source string, text string, copy string, rate double"


def test_sources_reach_their_targets(spark):
    rows = [(i, "big" if i % 3 else "small" if i % 2 else None, "word " * (i % 9), "clash", 1.0) for i in range(30_000)]
    table = spark.createDataFrame(rows, SCHEMA)
    targets = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0)], "source string, weight double")
    mixed = mixing.poisson_mix(table, mixing.replication_rates(table, targets, growth=2.0), seed=5)
    size = F.sum(F.length("text") + 1)
    before = table.agg(size).first()[0]
    after = {r[0]: r[1] for r in mixed.groupBy("source").agg(size).collect()}
    for source, share in (("big", 0.25), ("small", 0.5), (None, 0.25)):
        assert abs(after[source] / (2 * before * share) - 1) < 0.05
    first = mixed.select("doc_id", "copy").collect()
    assert first == mixed.select("doc_id", "copy").collect()
    assert len(set(first)) == len(first)
    assert abs(sum(a.doc_id < b.doc_id for a, b in zip(first, first[1:])) / len(first) - 0.5) < 0.02


def test_counts_follow_the_poisson_distribution(spark):
    table = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(None).cast("string").alias("text"))
    for rate in (0.3, 4.0):
        rates = spark.createDataFrame([("s", rate)], "source string, rate double")
        times = mixing.poisson_mix(table, rates).groupBy("doc_id").count().groupBy("count").count().collect()
        for k, n in times:
            chance = math.exp(-rate) * rate**k / math.factorial(k)
            assert abs(n - 40_000 * chance) < 6 * math.sqrt(40_000 * chance) + 3


def test_large_rates_missing_targets_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "a", "x", None, None), (1, "a", "x", None, None), (2, "b", None, None, None)], SCHEMA)
    rates = mixing.replication_rates(table, spark.createDataFrame([("a", 1.0), ("c", 9.0)], "source string, weight double"), growth=1000.0)
    assert {r.source: r.rate > 0 for r in rates.collect()} == {"a": True, "b": False}
    mixed = mixing.poisson_mix(table, rates)
    assert mixed.columns == ["doc_id", "source", "text", "rate", "copy"]
    counts = {r[0]: r[1] for r in mixed.groupBy("doc_id").count().collect()}
    assert set(counts) == {1} and abs(counts[1] / 2 - 1250) < 200
    assert mixing.poisson_mix(table.limit(0), mixing.replication_rates(table.limit(0), mixing.smoothed_targets(table.limit(0), 0.5))).count() == 0
