"""Product-by-month demand panel, activity mask and ABC classes.

The panel has one row per product and month from the product's first sale
through the data set's end, zero-filled where nothing sold. Line-level work is
a partial aggregation by (product, month), so a product holding a large share
of all lines is combined map-side before any shuffle; everything after works
on the much smaller product-month table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.months import index_month, month_index, to_index
from shelfcast.functions.ordered import global_running
from shelfcast.params import Calendar, PolicyConfig

PANEL_COLUMNS = (
    "month",
    "stock_code",
    "description",
    "units_sold",
    "gross_revenue",
    "avg_unit_price",
    "invoice_count",
    "sale_line_count",
    "customer_count",
    "max_line_qty",
    "returned_units",
    "is_partial_month",
)

MEASURES = (
    "units_sold",
    "gross_revenue",
    "invoice_count",
    "sale_line_count",
    "customer_count",
    "max_line_qty",
)



# Exact type for summing line revenue: eight decimals, far beyond any price's precision.
MONEY = "decimal(28,8)"


def by_product() -> Window:
    return Window.partitionBy("stock_code").orderBy("month_idx")


# Groups into which the invoices, or customers, of a product-month are dealt while they are counted.
COUNTING_GROUPS = 8


def _distinct_by_month(clean: DataFrame, column: str, name: str) -> DataFrame:
    """Number of distinct values of ``column`` per product-month; product-months without any are absent.

    All values of a group meet in one task, so each product-month leaves few
    counts to add up, and one with a large share of all lines is still spread.
    """
    group = F.pmod(F.xxhash64(column), F.lit(COUNTING_GROUPS)).alias("_group")
    keys = ["stock_code", "month", "_group"]
    values = clean.filter(F.col(column).isNotNull()).select("stock_code", "month", group, column)
    return values.repartition(*keys).distinct().groupBy("stock_code", "month").agg(F.count(F.lit(1)).alias(name))


def monthly_aggregate(clean: DataFrame, with_description: bool = True) -> DataFrame:
    """Units, revenue, distinct invoices, lines, distinct customers and largest line per product-month.

    Only the columns to be counted are shuffled, each by itself; sums are added
    up before any shuffle. Clean lines carry one canonical description per
    product, so it joins their key without splitting a group.
    """
    keys = ["stock_code", "month"]
    sums = clean.groupBy(*keys, *(["description"] if with_description else [])).agg(
        F.sum("quantity").cast("long").alias("units_sold"),
        # Summed as decimals so the total does not depend on partition order.
        F.sum(F.col("line_revenue").cast(MONEY)).alias("gross_revenue"),
        F.count(F.lit(1)).alias("sale_line_count"),
        F.max("quantity").cast("long").alias("max_line_qty"),
    )
    # Put together by a union, as a join would lose product-months without a code or month.
    both = sums.unionByName(_distinct_by_month(clean, "invoice", "invoice_count"), allowMissingColumns=True)
    both = both.unionByName(_distinct_by_month(clean, "customer_id", "customer_count"), allowMissingColumns=True)
    count = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return both.groupBy(*keys).agg(
        F.sum("units_sold").alias("units_sold"),
        F.sum("gross_revenue").cast("double").alias("gross_revenue"),
        count("invoice_count"),
        count("sale_line_count"),
        count("customer_count"),
        F.max("max_line_qty").alias("max_line_qty"),
        *([F.max("description").alias("description")] if with_description else []),
    )


def zero_fill(monthly: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """A row per product and month from first sale to the later of the calendar's and the data's end."""
    m = monthly.withColumn("month_idx", month_index(F.col("month")))
    firsts = m.groupBy("stock_code").agg(
        F.min("month_idx").alias("_first"), F.max("month_idx").alias("_last"), F.max("description").alias("_desc")
    )
    # The data's last month, as a one-row aggregate joined to every product:
    # the plan stays lazy and both branches share one shuffle of ``firsts``.
    data_end = firsts.agg(F.max("_last").alias("_data_end"))
    end = F.greatest(F.lit(to_index(calendar.partial_month)), F.col("_data_end"))
    dense = firsts.crossJoin(F.broadcast(data_end)).select(
        "stock_code",
        "_desc",
        F.explode(F.sequence(F.col("_first"), F.greatest(F.col("_first"), end))).alias("month_idx"),
    )
    joined = dense.join(m.drop("description"), ["stock_code", "month_idx"], "left")
    fills = {c: F.coalesce(F.col(c), F.lit(0)) for c in MEASURES}
    fills["gross_revenue"] = F.coalesce(F.col("gross_revenue"), F.lit(0.0))
    fills["month"] = index_month(F.col("month_idx"))
    return joined.withColumns(fills).withColumnRenamed("_desc", "description")


def price_forward_fill(dense: DataFrame) -> DataFrame:
    """revenue / units in selling months, else the last known price, else 0."""
    own = F.when(F.col("units_sold") > 0, F.col("gross_revenue") / F.col("units_sold"))
    carried = F.last(own, ignorenulls=True).over(
        by_product().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return dense.withColumn("avg_unit_price", F.coalesce(carried, F.lit(0.0)))


def returns_by_month(returns: DataFrame) -> DataFrame:
    return returns.groupBy("stock_code", "month").agg(F.sum("quantity_abs").cast("long").alias("returned_units"))


def attach_returns(dense: DataFrame, returns: DataFrame) -> DataFrame:
    """Add returned_units (0 if none); returns without a panel row are not added."""
    r = returns_by_month(returns)
    return dense.join(r, ["stock_code", "month"], "left").withColumn(
        "returned_units", F.coalesce(F.col("returned_units"), F.lit(0)).cast("long")
    )


def orphan_returns(panel: DataFrame, returns: DataFrame) -> DataFrame:
    """Returned (code, month) pairs with no panel row, with their units."""
    return returns_by_month(returns).join(panel.select("stock_code", "month"), ["stock_code", "month"], "left_anti")


def build_panel(
    clean: DataFrame,
    returns: DataFrame,
    calendar: Calendar = Calendar(),
    store: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Gap-free product-month panel with prices carried forward and returns attached.

    The product-month aggregate is read twice, for first sales and for all months;
    ``store`` may keep it, so that clean lines are aggregated once.
    """
    return panel_from_monthly(store(monthly_aggregate(clean)), returns_by_month(returns), calendar)


def panel_from_monthly(monthly: DataFrame, returned: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """The panel from product-month aggregates (with description) and returned units per (code, month)."""
    dense = zero_fill(monthly, calendar)
    priced = price_forward_fill(dense)
    full = priced.join(returned, ["stock_code", "month"], "left").withColumn(
        "returned_units", F.coalesce(F.col("returned_units"), F.lit(0)).cast("long")
    )
    return full.select(
        "month",
        "stock_code",
        "description",
        F.col("units_sold").cast("long").alias("units_sold"),
        F.col("gross_revenue").cast("double").alias("gross_revenue"),
        "avg_unit_price",
        F.col("invoice_count").cast("long").alias("invoice_count"),
        F.col("sale_line_count").cast("long").alias("sale_line_count"),
        F.col("customer_count").cast("long").alias("customer_count"),
        F.col("max_line_qty").cast("long").alias("max_line_qty"),
        "returned_units",
        (F.col("month") == F.lit(calendar.partial_month)).alias("is_partial_month"),
    )


def with_index(panel: DataFrame) -> DataFrame:
    return panel.withColumn("month_idx", month_index(F.col("month")))


def active_flag(units: str, k: int) -> F.Column:
    """Active at t when units over t-k..t-1 exceed 0; month t itself is never read."""
    if k < 1:
        raise ValueError("the activity window k must be positive")
    prior = F.sum(units).over(by_product().rangeBetween(-k, -1))
    return F.coalesce(prior, F.lit(0)) > 0


def active_mask(panel: DataFrame, k: int = 6) -> DataFrame:
    """stock_code, month, is_active for every panel row."""
    p = with_index(panel)
    return p.select("stock_code", "month", active_flag("units_sold", k).alias("is_active"))


def abc_from_revenue(revenue: DataFrame, policy: PolicyConfig = PolicyConfig()) -> DataFrame:
    """Classes from per-product revenue: A to cum share 0.80, B to 0.95, else C; non-positive is C.

    The running share is a distributed running sum over revenue buckets, not a
    single-task window.
    """
    ran = global_running(revenue, "revenue", True, ["stock_code"], weight="revenue")
    total = F.col("_total")
    share = F.when(total != 0, F.col("revenue") / total).otherwise(F.lit(0.0))
    cum = F.when(total != 0, F.col("_running") / total).otherwise(F.lit(0.0))
    eps = 1e-9
    cls = (
        F.when(F.col("revenue") <= 0, "C")
        .when(F.col("cum_share") <= policy.abc_a + eps, "A")
        .when(F.col("cum_share") <= policy.abc_b + eps, "B")
        .otherwise("C")
    )
    return (
        ran.withColumn("revenue_share", share)
        .withColumn("cum_share", cum)
        .withColumn("abc_class", cls)
        .select("stock_code", "revenue", "revenue_share", "cum_share", "abc_class", "_rank")
    )


def product_revenue(panel: DataFrame, first: str | None, last: str) -> DataFrame:
    rows = panel.filter(F.col("month") <= last)
    if first:
        rows = rows.filter(F.col("month") >= first)
    return rows.groupBy("stock_code").agg(
        F.sum("gross_revenue").alias("revenue"), F.sum("units_sold").cast("long").alias("units")
    )


def abc_classify(panel: DataFrame, through_month: str, policy: PolicyConfig = PolicyConfig()) -> DataFrame:
    """ABC classes by cumulative revenue share over panel months up to ``through_month``."""
    rev = product_revenue(panel, None, through_month).select("stock_code", "revenue")
    return abc_from_revenue(rev, policy).drop("_rank")


def abc_train(panel: DataFrame, train_end: str, policy: PolicyConfig = PolicyConfig()) -> DataFrame:
    """Training-window class for every panel product; later launches default to C."""
    classes = abc_classify(panel, train_end, policy)
    products = panel.select("stock_code").distinct()
    j = products.join(classes, "stock_code", "left")
    seen = F.col("abc_class").isNotNull()
    return j.select(
        "stock_code",
        F.coalesce(F.col("abc_class"), F.lit("C")).alias("abc_class"),
        F.coalesce(F.col("revenue_share"), F.lit(0.0)).alias("revenue_share"),
        F.coalesce(F.col("cum_share"), F.lit(0.0)).alias("cum_share"),
        F.when(seen, "training_window").otherwise("default_no_train_history").alias("abc_source"),
    )
