"""Jobs of the profiling and descriptive analyses over one ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import descriptive as d
from shelfcast.operators import profiling as p
from shelfcast.plans.ledger import Ledger


def raw_profile(spark: SparkSession, root: str) -> DataFrame:
    return p.raw_profile(Ledger.of(spark, root).raw)


def missing_values(spark: SparkSession, root: str) -> DataFrame:
    return p.missing_values(Ledger.of(spark, root).raw)


def raw_calendar_profile(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return p.raw_calendar_profile(led.raw, led.calendar)


def source_overlap(spark: SparkSession, root: str) -> DataFrame:
    return p.source_overlap(Ledger.of(spark, root).raw)


def rule_hit_profile(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return p.rule_hit_profile(led.raw, led.rules)


def cancellation_profile(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return p.cancellation_profile(led.raw, led.rules)


def duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return p.duplicate_profile(led.raw, led.rules)


def top_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return p.top_duplicates(Ledger.of(spark, root).raw)


def nonproduct_codes(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return p.nonproduct_codes(led.raw, led.exclusions, led.rules)


def exclusion_review_upsert(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return p.review_exclusions(led.exclusions, led.raw, led.rules)


def abnormal_lines(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return p.abnormal_lines(led.clean, led.rules.abnormal_quantity)


def panel_summary(spark: SparkSession, root: str) -> DataFrame:
    return p.panel_summary(Ledger.of(spark, root).panel)


def monthly_demand(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return d.monthly_demand(led.clean, led.calendar)


def seasonal_index(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return d.seasonal_index(d.monthly_demand(led.clean, led.calendar), led.calendar)


def year_over_year(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return d.year_over_year(d.monthly_demand(led.clean, led.calendar), led.calendar)


def peak_share(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return d.peak_share(d.monthly_demand(led.clean, led.calendar), led.calendar)


def weekday_pattern(spark: SparkSession, root: str) -> DataFrame:
    return d.weekday_pattern(Ledger.of(spark, root).clean)


def hour_pattern(spark: SparkSession, root: str) -> DataFrame:
    return d.hour_pattern(Ledger.of(spark, root).clean)


def products_per_month(spark: SparkSession, root: str) -> DataFrame:
    return d.products_per_month(Ledger.of(spark, root).panel)


def portfolio_churn(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return d.portfolio_churn(led.panel, led.calendar)


def product_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return d.product_lifecycle(Ledger.of(spark, root).panel)


def lifecycle_summary(spark: SparkSession, root: str) -> DataFrame:
    return d.lifecycle_summary(d.product_lifecycle(Ledger.of(spark, root).panel))


def selling_months_histogram(spark: SparkSession, root: str) -> DataFrame:
    return d.selling_months_histogram(d.product_lifecycle(Ledger.of(spark, root).panel))


def abc_summary(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return d.abc_summary(led.panel, led.calendar, led.policy)


def pareto_curve(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return d.pareto_curve(led.panel, led.calendar)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return d.top_products(led.panel, led.calendar)


def zero_share_per_product(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return d.zero_share_per_product(led.panel, led.calendar)


def zero_share_by_k(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return d.zero_share_by_k(led.panel, led.split.first_target, led.split.last_target, configured_k=led.split.k)


def largest_lines(spark: SparkSession, root: str) -> DataFrame:
    return d.largest_lines(Ledger.of(spark, root).clean)


def largest_product_months(spark: SparkSession, root: str) -> DataFrame:
    return d.largest_product_months(Ledger.of(spark, root).panel)


def demand_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return d.demand_quantiles(Ledger.of(spark, root).panel)


def order_structure(spark: SparkSession, root: str) -> DataFrame:
    return d.order_structure(Ledger.of(spark, root).clean)


def customer_identification(spark: SparkSession, root: str) -> DataFrame:
    return d.customer_identification(Ledger.of(spark, root).clean)


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    return d.top_countries(Ledger.of(spark, root).clean)


def cancellation_rate(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return d.cancellation_rate(led.returns, led.clean)


def top_returned(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return d.top_returned(led.returns, led.panel)


def price_stability(spark: SparkSession, root: str) -> DataFrame:
    return d.price_stability(Ledger.of(spark, root).panel)


def price_distribution(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return d.price_distribution(led.clean, d.price_stability(led.panel))


def panel_by_month(spark: SparkSession, root: str) -> DataFrame:
    return d.panel_by_month(Ledger.of(spark, root).panel)


def units_histogram(spark: SparkSession, root: str) -> DataFrame:
    return d.log_histogram(Ledger.of(spark, root).panel, "units_sold")


def distribution_histograms(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return d.distribution_histograms(led.clean, led.panel, led.calendar)
