"""Running sums don't depend on the number of shuffle partitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.functions.ordered import global_running, grouped_quantiles


@pytest.mark.parametrize("partitions", [4, 2000])
def test_running_sum_with_many_ties(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        table = spark.range(500).select(F.col("id").alias("item"), F.when(F.col("id") % 3 > 0, F.col("id") % 7).otherwise(0).cast("double").alias("value"))
        found = global_running(table, "value", True, ["item"], weight="value").orderBy("_rank").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    expected = sorted(((i % 7 if i % 3 else 0, i) for i in range(500)), key=lambda x: (-x[0], x[1]))
    total = 0
    for rank, (row, (value, item)) in enumerate(zip(found, expected, strict=True), 1):
        total += value
        assert (row.item, row["_rank"], row["_running"], row["_total_n"]) == (item, rank, total, 500)
    assert found[0]["_total"] == total


@pytest.mark.parametrize("partitions", [3, 40])
def test_medians_of_groups_that_span_many_ranges(spark, partitions):
    rng = np.random.default_rng(1)
    groups = {"large": rng.normal(size=4000).round(3), None: rng.normal(size=301).round(1), "one": np.array([2.5]), "two": np.array([1.0, 4.0])}
    rows = [(g, float(v), int(n)) for g, values in groups.items() for v, n in zip(*np.unique(values, return_counts=True))]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # these few rows would fit one task
    try:
        table = spark.createDataFrame(rows, "name string, e double, cnt long").repartition(7)
        ranges = table.repartitionByRange("name", "e").filter("name = 'large'").select(F.spark_partition_id()).distinct().count()
        found = {(r.name, r.q): (r.value, r.n) for r in grouped_quantiles(table, ["name"], "e", "cnt", [0.5, 0.9]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert ranges > 1
    assert found.keys() == {(g, q) for g in groups for q in (0.5, 0.9)}
    for (g, q), (value, n) in found.items():
        assert n == len(groups[g]) and value == pytest.approx(np.quantile(groups[g], q))
