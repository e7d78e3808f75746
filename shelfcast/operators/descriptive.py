"""Descriptive analyses of demand, portfolio, outliers, orders, customers, returns and prices.

A "year" is a complete twelve-month window counted from the data set's first
month, not a calendar year. Distributions use exact percentiles with linear
interpolation at position (n - 1) * q; populations whose distinct values grow
with the data (invoice values) go through the bucketed order statistics so no
single task holds them all.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.months import month_index, month_range, quarter_label, to_index, to_month
from shelfcast.functions.ordered import global_quantiles, global_running
from shelfcast.operators.panel import MONEY, abc_from_revenue, product_revenue
from shelfcast.operators.profiling import share0
from shelfcast.params import Calendar, PolicyConfig


def complete_years(calendar: Calendar) -> list[tuple[str, str, str]]:
    """(label, first_month, last_month) of each complete 12-month window from the first month."""
    first = to_index(calendar.first_month)
    last = to_index(calendar.last_full_month)
    out = []
    start = first
    while start + 11 <= last:
        a, b = to_month(start), to_month(start + 11)
        out.append((f"{a}..{b}", a, b))
        start += 12
    return out


def _year_table(spark: SparkSession, calendar: Calendar) -> DataFrame:
    rows = []
    for label, a, b in complete_years(calendar):
        for m in month_range(a, b):
            rows.append((label, a, b, m))
    return spark.createDataFrame(rows, "year string, first_month string, last_month string, month string")


def monthly_demand(clean: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    g = clean.groupBy("month").agg(
        F.sum("quantity").cast("long").alias("units"),
        # Summed as decimals so the total does not depend on partition order.
        F.sum(F.col("line_revenue").cast(MONEY)).cast("double").alias("revenue"),
        F.count_distinct("invoice").cast("long").alias("invoices"),
    )
    return g.withColumn("is_partial_month", F.col("month") == F.lit(calendar.partial_month))


def _by_year(monthly: DataFrame, calendar: Calendar) -> DataFrame:
    years = F.broadcast(_year_table(monthly.sparkSession, calendar))
    return years.join(monthly, "month", "left").withColumns(
        {
            "units": F.coalesce(F.col("units"), F.lit(0)),
            "revenue": F.coalesce(F.col("revenue"), F.lit(0.0)),
            "invoices": F.coalesce(F.col("invoices"), F.lit(0)),
        }
    )


def seasonal_index(monthly: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Mean share of the year's units per calendar month, times twelve, over complete years."""
    y = _by_year(monthly, calendar)
    per_year = Window.partitionBy("year")
    y = y.withColumn("_share", share0(F.col("units"), F.sum("units").over(per_year)))
    n_years = len(complete_years(calendar))
    g = y.groupBy(F.substring("month", 6, 2).cast("long").alias("month_of_year")).agg(F.avg("_share").alias("mean_share"))
    return g.select(
        "month_of_year", "mean_share", (F.col("mean_share") * 12).alias("seasonal_index"), F.lit(n_years).cast("long").alias("years")
    )


def year_over_year(monthly: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    y = _by_year(monthly, calendar)
    g = y.groupBy("year", "first_month", "last_month").agg(
        F.sum("units").cast("long").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("invoices").cast("long").alias("invoices"),
    )
    # A handful of complete years: ordering them in one task is bounded by the calendar.
    w = Window.orderBy("first_month")

    def growth(c: str) -> Column:
        prev = F.lag(c).over(w)
        return F.when(prev.isNotNull() & (prev != 0), F.col(c) / prev - 1)

    return g.select("year", "first_month", "last_month", "units", "revenue", "invoices",
                    growth("units").alias("units_growth"), growth("revenue").alias("revenue_growth"))


def peak_share(monthly: DataFrame, calendar: Calendar = Calendar(), peak_months: tuple[int, ...] = (9, 10, 11)) -> DataFrame:
    y = _by_year(monthly, calendar)
    peak = F.substring("month", 6, 2).cast("int").isin(list(peak_months))
    g = y.groupingSets([["year"], []], "year").agg(
        F.sum(F.when(peak, F.col("units")).otherwise(0)).cast("long").alias("peak_units"),
        F.sum("units").alias("_u"),
        F.sum(F.when(peak, F.col("revenue")).otherwise(0.0)).alias("peak_revenue"),
        F.sum("revenue").alias("_r"),
        F.grouping_id().alias("_gid"),
    )
    return g.select(
        F.when(F.col("_gid") == 1, F.lit("pooled")).otherwise(F.col("year")).alias("year"),
        "peak_units",
        share0(F.col("peak_units"), F.col("_u")).alias("units_share"),
        "peak_revenue",
        share0(F.col("peak_revenue"), F.col("_r")).alias("revenue_share"),
    )


def _pattern(clean: DataFrame, key: Column, name: str) -> DataFrame:
    return clean.groupBy(key.cast("int").alias(name)).agg(
        F.sum("quantity").cast("long").alias("units"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_distinct("invoice").cast("long").alias("invoices"),
    )


def weekday_pattern(clean: DataFrame) -> DataFrame:
    return _pattern(clean, F.weekday(F.col("invoice_date")), "weekday")


def hour_pattern(clean: DataFrame) -> DataFrame:
    return _pattern(clean, F.hour(F.col("invoice_date")), "hour")


def products_per_month(panel: DataFrame) -> DataFrame:
    return panel.groupBy("month").agg(
        F.count_distinct(F.when(F.col("units_sold") > 0, F.col("stock_code"))).cast("long").alias("products_selling"),
        F.max("is_partial_month").alias("is_partial_month"),
    )


def product_lifecycle(panel: DataFrame) -> DataFrame:
    sold = panel.filter(F.col("units_sold") > 0)
    g = sold.groupBy("stock_code").agg(
        F.count(F.lit(1)).cast("long").alias("selling_months"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.sum("units_sold").cast("long").alias("units"),
    )
    return g.select(
        "stock_code", "selling_months", "first_month", "last_month",
        (month_index(F.col("last_month")) - month_index(F.col("first_month")) + 1).cast("long").alias("span_months"),
        "units",
    )


def portfolio_churn(panel: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Products by quarter of first and of last sale; both end quarters flagged censored."""
    life = product_lifecycle(panel)
    months = month_range(calendar.first_month, calendar.partial_month)
    quarters = sorted({f"{m[:4]}Q{(int(m[5:7]) - 1) // 3 + 1}" for m in months})
    spark = panel.sparkSession
    q = spark.createDataFrame([(i, x) for i, x in enumerate(quarters)], "o int, quarter string")
    new = life.groupBy(quarter_label(F.col("first_month"), "Q").alias("quarter")).agg(F.count(F.lit(1)).alias("_new"))
    gone = life.groupBy(quarter_label(F.col("last_month"), "Q").alias("quarter")).agg(F.count(F.lit(1)).alias("_gone"))
    last_q = quarters[-1]
    j = q.join(new, "quarter", "left").join(gone, "quarter", "left")
    return j.orderBy("o").select(
        "quarter",
        F.coalesce(F.col("_new"), F.lit(0)).cast("long").alias("new_products"),
        F.when(F.col("quarter") != last_q, F.coalesce(F.col("_gone"), F.lit(0))).cast("long").alias("disappearing_products"),
        (F.col("quarter") == quarters[0]).alias("censored_start"),
        (F.col("quarter") == last_q).alias("censored_end"),
    )


def lifecycle_summary(life: DataFrame, short_max: int = 6, long_min: int = 24) -> DataFrame:
    g = life.agg(
        F.count(F.lit(1)).cast("long").alias("products"),
        F.count_if(F.col("selling_months") <= short_max).cast("long").alias("short_lived"),
        F.count_if(F.col("selling_months") >= long_min).cast("long").alias("long_lived"),
        F.percentile(F.col("selling_months"), F.lit(0.5)).alias("median_selling_months"),
        F.percentile(F.col("span_months"), F.lit(0.5)).alias("median_span_months"),
    )
    return g.select(
        "products",
        "short_lived",
        share0(F.col("short_lived"), F.col("products")).alias("short_share"),
        "long_lived",
        share0(F.col("long_lived"), F.col("products")).alias("long_share"),
        F.col("median_selling_months").cast("double"),
        F.col("median_span_months").cast("double"),
    )


def full_month_classes(panel: DataFrame, calendar: Calendar, policy: PolicyConfig) -> DataFrame:
    rev = product_revenue(panel, calendar.first_month, calendar.last_full_month)
    classes = abc_from_revenue(rev.select("stock_code", "revenue"), policy)
    return classes.join(rev.select("stock_code", "units"), "stock_code")


def abc_summary(panel: DataFrame, calendar: Calendar = Calendar(), policy: PolicyConfig = PolicyConfig()) -> DataFrame:
    c = full_month_classes(panel, calendar, policy)
    g = c.groupBy("abc_class").agg(
        F.count(F.lit(1)).alias("products"), F.sum("revenue").alias("revenue"), F.sum("units").alias("units")
    )
    spark = panel.sparkSession
    classes = spark.createDataFrame([("A",), ("B",), ("C",)], "abc_class string")
    j = classes.join(g, "abc_class", "left").select(
        "abc_class",
        F.coalesce(F.col("products"), F.lit(0)).cast("long").alias("products"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).cast("double").alias("revenue"),
        F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units"),
    )
    # Three rows: one window over the whole table.
    all3 = Window.partitionBy()
    return j.select(
        "abc_class", "products", "revenue", "units",
        share0(F.col("products"), F.sum("products").over(all3)).alias("product_share"),
        share0(F.col("revenue"), F.sum("revenue").over(all3)).alias("revenue_share"),
        share0(F.col("units"), F.sum("units").over(all3)).alias("units_share"),
    ).orderBy("abc_class")


def pareto_curve(panel: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    rev = product_revenue(panel, calendar.first_month, calendar.last_full_month).select("stock_code", "revenue")
    r = global_running(rev, "revenue", True, ["stock_code"], weight="revenue")
    return r.select(
        "stock_code",
        F.col("_rank").alias("rank"),
        "revenue",
        (F.col("_rank") / F.col("_total_n")).alias("cum_product_share"),
        share0(F.col("_running"), F.col("_total")).alias("cum_revenue_share"),
    )


def top_products(panel: DataFrame, calendar: Calendar = Calendar(), n: int = 20) -> DataFrame:
    rows = panel.filter(F.col("month").between(calendar.first_month, calendar.last_full_month))
    per = rows.groupBy("stock_code").agg(
        F.sum("units_sold").cast("double").alias("units"),
        F.sum("gross_revenue").alias("revenue"),
        F.max("description").alias("description"),
    )
    totals = per.agg(F.sum("units").alias("_t_units"), F.sum("revenue").alias("_t_revenue"))
    out = None
    for measure in ("units", "revenue"):
        total = F.col(f"_t_{measure}")
        order = [F.col(measure).desc(), F.col("stock_code").asc()]
        top = per.orderBy(*order).limit(n).crossJoin(F.broadcast(totals))
        ranked = top.select(
            F.lit(measure).alias("measure"),
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            "stock_code",
            "description",
            F.col(measure).alias("value"),
            share0(F.col(measure), total).alias("share"),
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out


def zero_share_per_product(panel: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    rows = panel.filter(F.col("month").between(calendar.first_month, calendar.last_full_month))
    g = rows.groupBy("stock_code").agg(
        F.count(F.lit(1)).cast("long").alias("panel_months"),
        F.count_if(F.col("units_sold") == 0).cast("long").alias("zero_months"),
        F.sum("units_sold").cast("long").alias("units"),
    )
    return g.withColumn("zero_share", F.col("zero_months") / F.col("panel_months"))


def zero_share_by_k(
    panel: DataFrame, first_target: str, last_target: str, ks: tuple[int, ...] = (1, 3, 6, 12), configured_k: int = 6
) -> DataFrame:
    p = panel.withColumn("month_idx", month_index(F.col("month")))
    w = Window.partitionBy("stock_code").orderBy("month_idx")
    flags = {f"_a{k}": F.coalesce(F.sum("units_sold").over(w.rangeBetween(-k, -1)), F.lit(0)) > 0 for k in ks}
    p = p.withColumns(flags).filter(F.col("month").between(first_target, last_target))
    x = p.select(
        "stock_code",
        "units_sold",
        F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"_a{k}").alias("a")) for k in ks])).alias("e"),
    ).filter(F.col("e.a"))
    g = x.groupBy(F.col("e.k").alias("k")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("stock_code").cast("long").alias("products"),
        F.count_if(F.col("units_sold") == 0).cast("long").alias("zero_rows"),
    )
    spark = panel.sparkSession
    kk = spark.createDataFrame([(k,) for k in ks], "k int")
    j = kk.join(g, "k", "left")
    return j.select(
        F.col("k").cast("long"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("products"), F.lit(0)).cast("long").alias("products"),
        F.coalesce(F.col("zero_rows"), F.lit(0)).cast("long").alias("zero_rows"),
        share0(F.coalesce(F.col("zero_rows"), F.lit(0)), F.coalesce(F.col("rows"), F.lit(0))).alias("zero_target_share"),
        (F.col("k") == configured_k).alias("is_configured_k"),
    )


def _top_ranked(df: DataFrame, order: list[Column], n: int, cols: list[str]) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def largest_lines(clean: DataFrame, n: int = 20) -> DataFrame:
    order = [F.col("quantity").desc(), F.col("invoice").asc(), F.col("stock_code").asc(), F.col("invoice_date").asc()]
    return _top_ranked(clean, order, n, ["invoice", "stock_code", "description", "quantity", "price", "invoice_date", "customer_id", "country"])


def largest_product_months(panel: DataFrame, n: int = 20) -> DataFrame:
    order = [F.col("units_sold").desc(), F.col("stock_code").asc(), F.col("month").asc()]
    return _top_ranked(panel, order, n, ["stock_code", "month", "description", "units_sold", "gross_revenue", "invoice_count", "max_line_qty"])


def _stat_label(q: float) -> str:
    v = q * 100
    return f"p{int(v)}" if abs(v - round(v)) < 1e-9 else f"p{v:g}"


def distribution(values: DataFrame, value: str, metric: str, unit: str, qs: list[float], with_min: bool = True) -> DataFrame:
    """count, mean, min, percentiles and max of one column, as (metric, unit, statistic, value) rows.

    Percentiles come from a (value, count) histogram ordered in buckets, so
    the work is distributed however many distinct values there are.
    """
    v = values.select(F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    basic = v.agg(
        F.count(F.lit(1)).cast("double").alias("count"),
        F.avg("v").alias("mean"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    hist = v.groupBy("v").agg(F.count(F.lit(1)).alias("cnt"))
    qv = global_quantiles(hist, "v", "cnt", qs)
    labels = F.create_map(*[x for q in qs for x in (F.lit(float(q)), F.lit(_stat_label(q)))])
    pct = qv.select(labels[F.col("q")].alias("statistic"), "value", F.col("q").alias("_o"))
    stats = ["count", "mean"] + (["min"] if with_min else []) + ["max"]
    order = {"count": -3.0, "mean": -2.0, "min": -1.0, "max": 2.0}
    base = basic.select(
        F.explode(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).alias("value"), F.lit(order[s]).alias("_o")) for s in stats])).alias("e")
    ).select("e.*")
    return (
        base.unionByName(pct)
        .select(F.lit(metric).alias("metric"), F.lit(unit).alias("unit"), "statistic", "value", "_o")
    )


def demand_quantiles(panel: DataFrame) -> DataFrame:
    qs = [0.10, 0.25, 0.50, 0.75, 0.90, 0.99, 0.999]
    d = distribution(panel.filter(F.col("units_sold") > 0), "units_sold", "units_sold", "units", qs, with_min=False)
    return d.orderBy("_o").drop("_o")


def order_structure(clean: DataFrame, bulk_qty: int = 12) -> DataFrame:
    qs = [0.10, 0.25, 0.50, 0.75, 0.90, 0.99]
    inv = clean.groupBy("invoice").agg(F.sum("line_revenue").alias("value"), F.count(F.lit(1)).alias("lines"))
    parts = [
        distribution(inv, "value", "invoice_value", "currency", qs),
        distribution(inv, "lines", "lines_per_invoice", "lines", qs),
        distribution(clean, "quantity", "units_per_line", "units", qs),
    ]
    bulk = clean.agg(F.count_if(F.col("quantity") >= bulk_qty).alias("c"), F.count(F.lit(1)).alias("n")).select(
        F.explode(
            F.array(
                F.struct(F.lit("count").alias("statistic"), F.col("c").cast("double").alias("value"), F.lit(0.0).alias("_o")),
                F.struct(F.lit("share").alias("statistic"), share0(F.col("c"), F.col("n")).alias("value"), F.lit(1.0).alias("_o")),
            )
        ).alias("e")
    ).select(F.lit("bulk_lines").alias("metric"), F.lit("lines").alias("unit"), "e.*")
    out = parts[0]
    for p in parts[1:] + [bulk]:
        out = out.unionByName(p)
    return out.drop("_o")


def customer_identification(clean: DataFrame) -> DataFrame:
    known = F.col("customer_id").isNotNull()
    g = clean.agg(
        F.count_if(known).alias("r1"), F.sum(F.when(known, F.col("quantity"))).alias("u1"), F.sum(F.when(known, F.col("line_revenue"))).alias("v1"),
        F.count_if(~known).alias("r0"), F.sum(F.when(~known, F.col("quantity"))).alias("u0"), F.sum(F.when(~known, F.col("line_revenue"))).alias("v0"),
    )
    tot_r = F.col("r1") + F.col("r0")
    tot_u = F.coalesce(F.col("u1"), F.lit(0)) + F.coalesce(F.col("u0"), F.lit(0))
    tot_v = F.coalesce(F.col("v1"), F.lit(0.0)) + F.coalesce(F.col("v0"), F.lit(0.0))

    def seg(name: str, i: str) -> Column:
        r, u, v = F.col(f"r{i}"), F.coalesce(F.col(f"u{i}"), F.lit(0)), F.coalesce(F.col(f"v{i}"), F.lit(0.0))
        return F.struct(
            F.lit(name).alias("segment"), r.cast("long").alias("rows"), u.cast("long").alias("units"), v.cast("double").alias("revenue"),
            share0(r, tot_r).alias("row_share"), share0(u, tot_u).alias("units_share"), share0(v, tot_v).alias("revenue_share"),
        )

    return g.select(F.explode(F.array(seg("identified", "1"), seg("anonymous", "0"))).alias("e")).select("e.*")


def top_countries(clean: DataFrame, n: int = 10) -> DataFrame:
    per = clean.groupBy("country").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.sum("line_revenue").alias("revenue"),
        F.count_distinct("customer_id").cast("long").alias("customers"),
    )
    totals = per.agg(F.sum("units").alias("_tu"), F.sum("revenue").alias("_tr"))
    order = [F.col("units").desc(), F.col("country").asc()]
    top = (
        per.crossJoin(F.broadcast(totals))
        .withColumn("units_share", share0(F.col("units"), F.col("_tu")))
        .withColumn("revenue_share", share0(F.col("revenue"), F.col("_tr")))
    )
    return _top_ranked(top, order, n, ["country", "units", "revenue", "customers", "units_share", "revenue_share"])


def cancellation_rate(returns: DataFrame, clean: DataFrame) -> DataFrame:
    sold = clean.groupBy("month").agg(F.sum("quantity").alias("sold_units"), F.count(F.lit(1)).alias("sale_rows"))
    ret = returns.groupBy("month").agg(F.sum("quantity_abs").alias("returned_units"), F.count(F.lit(1)).alias("cancellation_rows"))
    j = sold.join(ret, "month", "full_outer")
    c = {k: F.coalesce(F.col(k), F.lit(0)).cast("long") for k in ("sold_units", "returned_units", "sale_rows", "cancellation_rows")}
    j = j.withColumns(c)
    return j.select(
        "month", "sold_units", "returned_units", "sale_rows", "cancellation_rows",
        share0(F.col("returned_units"), F.col("sold_units")).alias("unit_return_rate"),
        share0(F.col("cancellation_rows"), F.col("sale_rows") + F.col("cancellation_rows")).alias("row_cancel_rate"),
    )


def top_returned(returns: DataFrame, panel: DataFrame, n: int = 20) -> DataFrame:
    r = returns.groupBy("stock_code").agg(
        F.sum("quantity_abs").cast("long").alias("returned_units"), F.count(F.lit(1)).cast("long").alias("return_lines")
    )
    sold = panel.groupBy("stock_code").agg(F.sum("units_sold").cast("long").alias("units_sold"))
    j = r.join(sold, "stock_code", "left").select(
        "stock_code", "returned_units", "return_lines", "units_sold",
        F.when(F.col("units_sold").isNotNull() & (F.col("units_sold") != 0), F.col("returned_units") / F.col("units_sold")).alias("return_ratio"),
        F.col("units_sold").isNotNull().alias("in_panel"),
    )
    order = [F.col("returned_units").desc(), F.col("stock_code").asc()]
    return _top_ranked(j, order, n, ["stock_code", "returned_units", "return_lines", "units_sold", "return_ratio", "in_panel"])


def price_stability(panel: DataFrame) -> DataFrame:
    sold = panel.filter(F.col("units_sold") > 0)
    g = sold.groupBy("stock_code").agg(
        F.count(F.lit(1)).cast("long").alias("selling_months"),
        F.avg("avg_unit_price").alias("mean_price"),
        F.stddev_samp("avg_unit_price").alias("_sd"),
    )
    std = F.when(F.col("selling_months") < 2, F.lit(0.0)).otherwise(F.col("_sd"))
    return g.select(
        "stock_code", "selling_months", "mean_price", std.alias("std_price"),
        F.when((F.col("selling_months") >= 2) & (F.col("mean_price") != 0), std / F.col("mean_price")).alias("cv"),
    )


def price_distribution(clean: DataFrame, stability: DataFrame) -> DataFrame:
    qs = [0.01, 0.10, 0.25, 0.50, 0.75, 0.90, 0.99]
    a = distribution(clean, "price", "line_price", "currency", qs)
    b = distribution(stability.filter(F.col("cv").isNotNull()), "cv", "price_cv", "ratio", qs)
    few = stability.agg(F.count_if(F.col("cv").isNull()).cast("double").alias("value")).select(
        F.lit("price_cv").alias("metric"), F.lit("ratio").alias("unit"), F.lit("too_few_months").alias("statistic"), "value", F.lit(9.0).alias("_o")
    )
    return a.unionByName(b).unionByName(few).drop("_o")


def panel_by_month(panel: DataFrame) -> DataFrame:
    g = panel.groupBy("month").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("units_sold") == 0).cast("long").alias("zero_rows"),
        F.count_distinct("stock_code").cast("long").alias("products"),
        F.sum("units_sold").cast("long").alias("units"),
        F.count_if(F.col("is_partial_month")).cast("long").alias("partial_rows"),
    )
    return g.select("month", "rows", "zero_rows", (F.col("zero_rows") / F.col("rows")).alias("zero_share"), "products", "units", "partial_rows")


def log_histogram(values: DataFrame, value: str, n_edges: int = 40) -> DataFrame:
    """Counts on ``n_edges`` edges spaced evenly in log10 between min and max; last bin closed."""
    v = values.select(F.col(value).cast("double").alias("v")).filter(F.col("v") > 0)
    mm = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    spark = values.sparkSession
    if mm is None or mm["lo"] is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    lo, hi = float(mm["lo"]), float(mm["hi"])
    if lo == hi:
        n = v.count()
        return spark.createDataFrame([(1, lo, hi, n)], "bin int, lo double, hi double, n bigint")
    bins = n_edges - 1
    llo, lhi = math.log10(lo), math.log10(hi)
    step = (lhi - llo) / bins
    edges = [10 ** (llo + i * step) for i in range(n_edges)]
    edges[0], edges[-1] = lo, hi
    edge_arr = F.array(*[F.lit(e) for e in edges])
    guess = F.least(F.greatest(F.floor((F.log10("v") - F.lit(llo)) / F.lit(step)).cast("int") + 1, F.lit(1)), F.lit(bins))
    below = F.col("v") < F.element_at(edge_arr, F.col("_g"))
    above = (F.col("_g") < bins) & (F.col("v") >= F.element_at(edge_arr, F.col("_g") + 1))
    b = v.withColumn("_g", guess).withColumn("bin", F.when(below, F.col("_g") - 1).when(above, F.col("_g") + 1).otherwise(F.col("_g")))
    counts = b.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    table = spark.createDataFrame([(i + 1, edges[i], edges[i + 1]) for i in range(bins)], "bin int, lo double, hi double")
    return table.join(counts, "bin", "left").select("bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")).orderBy("bin")


def _even_edges(low: float, high: float, n: int) -> list[float]:
    return [low + (high - low) * k / (n - 1) for k in range(n)]


def _log_edges(low: float, high: float, n: int = 40) -> list[float]:
    return [10**e for e in _even_edges(math.log10(low), math.log10(high), n)]


def distribution_histograms(clean: DataFrame, panel: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Histograms of months without sales, invoice value, lines per invoice, unit price and price variation.

    Values and edges are rounded to 9 decimals. A bin holds its lower edge but not
    its upper one; the outer bins also take all that lies beyond them. Empty bins
    are kept, and a metric without values has no rows.
    """
    invoices = clean.groupBy("invoice").agg(F.sum("line_revenue").alias("value"), F.count(F.lit(1)).alias("lines"))
    metrics = {
        "zero_share": (zero_share_per_product(panel, calendar), "zero_share", lambda low, high: _even_edges(0.0, 1.0, 21)),
        "invoice_value": (invoices, "value", lambda low, high: _log_edges(1.0, max(10.0, high))),
        "lines_per_invoice": (invoices, "lines", lambda low, high: _log_edges(1.0, max(10.0, high))),
        "line_price": (clean, "price", lambda low, high: _log_edges(max(0.01, low), max(1.0, high))),
        "price_cv": (price_stability(panel), "cv", lambda low, high: _even_edges(low, high, 41) if low < high else [low, high]),
    }
    values = None
    for metric, (rows, column, _) in metrics.items():
        part = rows.select(F.lit(metric).alias("metric"), F.round(F.col(column).cast("double"), 9).alias("v")).filter("v is not null")
        # Equal values are counted first, so that bins are looked up once for each.
        part = part.groupBy("metric", "v").agg(F.count(F.lit(1)).alias("n"))
        values = part if values is None else values.unionByName(part)
    values = values.checkpoint()
    bins = []
    for r in values.groupBy("metric").agg(F.min("v").alias("low"), F.max("v").alias("high")).collect():
        edges = [round(e, 9) for e in metrics[r.metric][2](r.low, r.high)]
        bins += [(r.metric, k, low, high) for k, (low, high) in enumerate(zip(edges, edges[1:]), 1)]
    table = values.sparkSession.createDataFrame(bins, "metric string, bin int, lo double, hi double")
    edges = table.groupBy("metric").agg(F.array_sort(F.collect_list("lo")).alias("edges"))
    own = F.greatest(F.size(F.filter("edges", lambda e: e <= F.col("v"))), F.lit(1))
    counts = values.join(edges, "metric").groupBy("metric", own.alias("bin")).agg(F.sum("n").alias("n"))
    return table.join(counts, ["metric", "bin"], "left").select("metric", "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def selling_months_histogram(life: DataFrame) -> DataFrame:
    return life.groupBy("selling_months").agg(F.count(F.lit(1)).cast("long").alias("products"))
