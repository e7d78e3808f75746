"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import stored


def smoothed_targets(documents: DataFrame, power: float) -> DataFrame:
    """Target ``weight`` per ``source``: its share of all characters to a power, so small sources gain."""
    return _sizes(documents).select("source", F.pow("size", F.lit(power)).alias("weight"))


def _sizes(documents: DataFrame) -> DataFrame:
    # One for the end of each document, so that a source of empty texts has a size.
    size = F.coalesce(F.length("text"), F.lit(0)).cast("long") + 1
    return documents.groupBy("source").agg(F.sum(size).alias("size"))


def _chances(rate: Column) -> Column:
    """Chances of at most 0, 1, 2, ... repetitions, up to where the rest is below double precision."""
    top = F.ceil(rate + 9 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("all"))

    def more(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(rate) - F.log(k.cast("double"))
        total = state["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.array_append(state["all"], total).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), top), start, more, lambda s: s["all"])


def replication_rates(documents: DataFrame, targets: DataFrame, growth: float = 1.0) -> DataFrame:
    """Mean repetitions per source that bring the corpus to the targets.

    ``targets`` has a positive ``weight`` per ``source``; the mix keeps ``growth``
    times the characters of all documents. A source without a target gets rate 0.
    """
    sizes = _sizes(documents).withColumnRenamed("source", "name")
    joined = sizes.join(targets, F.col("name").eqNullSafe(F.col("source")), "left")
    totals = joined.agg(F.sum("size").alias("size_all"), F.sum(F.when(F.col("weight") > 0, F.col("weight"))).alias("weight_all"))
    rate = F.col("weight") / F.col("weight_all") * F.col("size_all") * growth / F.col("size")
    return joined.crossJoin(totals).select(F.col("name").alias("source"), F.when(F.col("weight") > 0, rate).otherwise(0.0).alias("rate"))


def poisson_mix(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat every document by a Poisson count of its source's mean ``rate`` and shuffle all copies.

    The count inverts the distribution at a number hashed from the seed, the id
    and the text, so a rerun or a retried task gives the same copies, and rows
    that are equal repeat equally often. Null sources are a source of their own;
    null texts and ids are kept like others. Returns the columns of ``documents``
    and ``copy`` (from 0; a column of that name is replaced).
    """
    table = stored(
        rates.select(F.col("source").alias("_source"), F.when(F.col("rate") > 0, _chances(F.col("rate"))).alias("_chances")).filter("_chances is not null"),
        "rates",
    )
    number = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) * F.lit(2.0**-53)
    names = [c for c in documents.columns if c != "copy"]
    counted = documents.join(table, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_number", number)
    times = F.size(F.filter("_chances", lambda c: c <= F.col("_number")))
    copies = counted.withColumn("_times", times).select(*names, F.posexplode(F.array_repeat(F.lit(0), F.col("_times"))).alias("copy", "_zero"))
    return copies.select(*names, "copy").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id", F.length("text"), "copy"))
