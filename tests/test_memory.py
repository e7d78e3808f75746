"""What single tasks hold and what is shuffled: parts of files, hash tables instead of sorted lines, few columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfcast.operators import cleaning, panel
from shelfcast.operators.profiling import raw_profile
from shelfcast.plans.ledger import Ledger
from shelfcast.session import BYTES_A_PART, FILE_PART, FIRST_PARTS, MERGED_PART, read_in_small_parts, shuffle_in_small_parts
from shelfcast.sources import tables


def test_raw_profile_sorts_no_lines(spark, sf0001):
    plan = raw_profile(tables.ledger(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "Expand" in plan and "Sort [" not in plan


def test_tasks_read_small_parts_unless_the_session_has_a_limit(spark, sf0001):
    before = spark.conf.get(FILE_PART)
    try:
        spark.conf.unset(FILE_PART)
        Ledger.of(spark, sf0001)
        assert spark.conf.get(FILE_PART) == "16m"
        spark.conf.set(FILE_PART, "48m")
        read_in_small_parts(spark)
        assert spark.conf.get(FILE_PART) == "48m"
    finally:
        spark.conf.set(FILE_PART, before)


def test_shuffle_parts_grow_in_number_with_the_table(spark):
    before = {k: spark.conf.get(k, None) for k in (FIRST_PARTS, MERGED_PART)}
    try:
        for k in before:
            spark.conf.unset(k)
        shuffle_in_small_parts(spark, 2 * BYTES_A_PART)
        assert spark.conf.get(FIRST_PARTS, None) is None and spark.conf.get(MERGED_PART) == "16m"
        shuffle_in_small_parts(spark, 300 * BYTES_A_PART)
        assert spark.conf.get(FIRST_PARTS) == "300"
        shuffle_in_small_parts(spark, 100 * BYTES_A_PART)
        assert spark.conf.get(FIRST_PARTS) == "300"
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_values_of_product_months_are_counted_apart(spark):
    # Made-up lines; some lack a code, an invoice or a customer.
    rows = [("A", "2022-01", "1", 7), ("A", "2022-01", "1", 8), ("A", "2022-01", None, None), (None, "2022-01", "2", None), (None, "2022-01", "3", None)]
    lines = spark.createDataFrame(rows, "stock_code string, month string, invoice string, customer_id long")
    found = panel.monthly_aggregate(lines.withColumns({"quantity": F.lit(2), "line_revenue": F.lit(0.5), "description": F.lit("MUG")}))
    # An Expand would shuffle every line three times, with all its columns.
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
    got = {r.stock_code: (r.units_sold, r.gross_revenue, r.invoice_count, r.sale_line_count, r.customer_count, r.description) for r in found.collect()}
    assert got == {"A": (6, 1.5, 1, 3, 2, "MUG"), None: (4, 1.0, 2, 2, 0, "MUG")}


def test_panel_aggregates_clean_lines_once(spark, sf0001, monkeypatch):
    stored = []
    build = panel.build_panel
    monkeypatch.setattr(panel, "build_panel", lambda clean, returns, calendar, store=None: build(clean, returns, calendar, lambda df: stored.append(store(df)) or stored[-1]))
    led = Ledger(spark, sf0001)
    led.panel
    assert len(stored) == 1 and "clean-lines" not in stored[0]._jdf.queryExecution().toString()


def test_lines_of_an_invoice_stay_together(spark, sf0001):
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge)
    try:
        spark.conf.set(merge, "false")
        kept = cleaning.collapse_repeats(cleaning.normalise_keys(tables.ledger(spark, sf0001)))
        parts = kept.withColumn("part", F.spark_partition_id()).groupBy("invoice").agg(F.count_distinct("part").alias("n"), F.min("part").alias("part"))
        most, used = parts.agg(F.max("n"), F.count_distinct("part")).first()
        assert most == 1 and used > 1
    finally:
        spark.conf.set(merge, before)
