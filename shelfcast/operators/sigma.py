"""Robust forecast-error sigma with product, class and global fallbacks.

sigma = 1.4826 * median(|e - median(e)|) over the residuals of the same model
that precede the month being planned. A product with at least six own
residuals uses them; otherwise its class's pooled residuals if the pool has at
least six; otherwise every product's. Pooled medians are exact and computed
from value histograms: a pool holding a third of all rows still only sorts
its distinct residual values, and each level is computed once per (pool,
month), not per product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.months import month_index
from shelfcast.functions.ordered import grouped_quantiles
from shelfcast.params import PolicyConfig

SIGMA_COLUMNS = (
    "stock_code",
    "target_month",
    "model",
    "sigma",
    "sigma_source",
    "n_residuals_product",
    "abc_class",
    "zero_mad",
)


def robust_sigma_from_hist(hist: DataFrame, group_cols: list[str], scale: float) -> DataFrame:
    """Exact MAD sigma per group from a (group, e, cnt) histogram; returns group, sigma, n."""
    med = grouped_quantiles(hist, group_cols, "e", "cnt", [0.5]).select(*group_cols, F.col("value").alias("_med"), "n")
    dev = (
        hist.join(med.drop("n"), group_cols)
        .groupBy(*group_cols, F.abs(F.col("e") - F.col("_med")).alias("e"))
        .agg(F.sum("cnt").alias("cnt"))
    )
    mad = grouped_quantiles(dev, group_cols, "e", "cnt", [0.5]).select(*group_cols, F.col("value").alias("_mad"))
    # Every group has a median row, and its total count comes with it.
    n = med.select(*group_cols, "n")
    return n.join(mad, group_cols, "left").select(
        *group_cols, (F.lit(float(scale)) * F.col("_mad")).alias("sigma"), "n"
    )


def _pool_hist(residuals: DataFrame, months: DataFrame, key_cols: list[str]) -> DataFrame:
    """Histogram of residuals per pool key and planned month t, using residuals with target < t.

    Residuals are first counted per (key, target, value); the planned-month
    table has one row per month being planned (a size set by the calendar),
    so the range join broadcasts it.
    """
    counted = residuals.groupBy(*key_cols, "model", "_r_idx", "e").agg(F.count(F.lit(1)).alias("cnt"))
    j = counted.join(F.broadcast(months), F.col("_r_idx") < F.col("_t_idx"))
    return j.groupBy(*key_cols, "model", "target_month", "e").agg(F.sum("cnt").alias("cnt"))


def _sorted_median(sorted_values: Column) -> Column:
    """Median of a sorted, non-empty array: interpolation at 0-based position (n - 1) / 2."""
    n = F.size(sorted_values)
    lo = F.element_at(sorted_values, F.floor((n - 1) / 2).cast("int") + 1)
    hi = F.element_at(sorted_values, F.ceil((n - 1) / 2).cast("int") + 1)
    return lo + F.lit(0.5) * (hi - lo)


def _product_sigma(res: DataFrame, targets: DataFrame, scale: float) -> DataFrame:
    """Targets with the product-level sigma (``s_prod``) and residual count (``n_prod``).

    A product's residuals for one model are one per back-test month, a number
    bounded by the calendar however many lines the product sells, so they are
    gathered into one array per (product, model). Each planned month then
    keeps the residuals of earlier months and takes two medians in place: no
    further shuffle, and a product with a third of all lines costs the same.
    """
    keys = targets.select("stock_code", "model").distinct()
    per_product = (
        res.join(keys, ["stock_code", "model"], "left_semi")
        .groupBy("stock_code", "model")
        .agg(F.collect_list(F.struct("_r_idx", "e")).alias("_res"))
    )
    t_idx = month_index(F.col("target_month"))
    prior = F.filter(F.coalesce(F.col("_res"), F.array()), lambda r: r["_r_idx"] < t_idx)
    j = (
        targets.join(per_product, ["stock_code", "model"], "left")
        .withColumn("_vals", F.array_sort(F.transform(prior, lambda r: r["e"])))
        .withColumn("n_prod", F.size("_vals").cast("long"))
        .withColumn("_med", F.when(F.col("n_prod") > 0, _sorted_median(F.col("_vals"))))
        .withColumn("_dev", F.array_sort(F.transform("_vals", lambda x: F.abs(x - F.col("_med")))))
    )
    s_prod = F.when(F.col("n_prod") > 0, F.lit(float(scale)) * _sorted_median(F.col("_dev")))
    return j.withColumn("s_prod", s_prod).drop("_res", "_vals", "_med", "_dev")


def _residuals_and_targets(backtest: DataFrame, abc: DataFrame, targets: DataFrame):
    """Residuals with month index and class; targets with class; the planned months."""
    classes = abc.select("stock_code", "abc_class")
    res = (
        backtest.filter(F.col("residual").isNotNull())
        .select("stock_code", "model", month_index(F.col("target_month")).alias("_r_idx"), F.col("residual").cast("double").alias("e"))
    )
    res = res.join(classes, "stock_code", "left")
    t = targets.select("stock_code", "target_month", "model").join(classes, "stock_code", "left")
    months = t.select("target_month").distinct().withColumn("_t_idx", month_index(F.col("target_month")))
    return res, t, months


def _choose_level(base: DataFrame, cls: DataFrame, glob: DataFrame, policy: PolicyConfig) -> DataFrame:
    """Pick product, class or global sigma per target row by the residual counts."""
    j = base.join(cls, ["abc_class", "model", "target_month"], "left").join(glob, ["model", "target_month"], "left")
    use_prod = F.col("n_prod") >= policy.min_residuals
    use_cls = F.coalesce(F.col("n_cls"), F.lit(0)) >= policy.min_residuals
    sigma = F.when(use_prod, F.col("s_prod")).when(use_cls, F.col("s_cls")).otherwise(F.col("s_glob"))
    source = F.when(use_prod, "product").when(use_cls, "abc_group").otherwise("global")
    return j.select(
        "stock_code",
        "target_month",
        "model",
        sigma.alias("sigma"),
        source.alias("sigma_source"),
        F.col("n_prod").alias("n_residuals_product"),
        "abc_class",
        (sigma == 0).alias("zero_mad"),
    )


def sigma_table(
    backtest: DataFrame,
    abc: DataFrame,
    targets: DataFrame,
    policy: PolicyConfig = PolicyConfig(),
) -> DataFrame:
    """Sigma for each (stock_code, target_month, model) row of ``targets``.

    ``targets`` lists the rows to plan; residuals come from ``backtest``. Class
    and global levels are computed only for (model, month) pairs in
    ``targets`` where some product falls back to them.
    """
    res, t, months = _residuals_and_targets(backtest, abc, targets)
    scale = policy.mad_scale
    base = _product_sigma(res, t, scale)
    need_class = base.filter(F.col("n_prod") < policy.min_residuals)
    class_keys = need_class.select("abc_class", "model", "target_month").distinct()
    class_hist = _pool_hist(res.filter(F.col("abc_class").isNotNull()), months, ["abc_class"]).join(
        class_keys, ["abc_class", "model", "target_month"], "left_semi"
    )
    cls = robust_sigma_from_hist(class_hist, ["abc_class", "model", "target_month"], scale).select(
        "abc_class", "model", "target_month", F.col("sigma").alias("s_cls"), F.col("n").alias("n_cls")
    )
    global_keys = need_class.select("model", "target_month").distinct()
    glob_hist = (
        _pool_hist(res.withColumn("_all", F.lit(1)), months, ["_all"])
        .join(global_keys, ["model", "target_month"], "left_semi")
        .drop("_all")
    )
    glob = robust_sigma_from_hist(glob_hist, ["model", "target_month"], scale).select(
        "model", "target_month", F.col("sigma").alias("s_glob")
    )
    return _choose_level(base, cls, glob, policy)


def approx_sigma_table(
    backtest: DataFrame,
    abc: DataFrame,
    targets: DataFrame,
    policy: PolicyConfig = PolicyConfig(),
    accuracy: int = 10000,
) -> DataFrame:
    """As ``sigma_table``, with mergeable approximate medians for the class and global pools.

    Product pools stay exact (they are bounded by the calendar). Pooled
    medians use ``percentile_approx`` sketches, whose rank error is about
    1/accuracy; pool sizes, which pick the level, are exact counts.
    """
    res, t, months = _residuals_and_targets(backtest, abc, targets)
    scale = float(policy.mad_scale)
    base = _product_sigma(res, t, policy.mad_scale)
    need_class = base.filter(F.col("n_prod") < policy.min_residuals)
    pooled = res.join(F.broadcast(months), F.col("_r_idx") < F.col("_t_idx"))

    def approx(pool: DataFrame, keys: list[str], needed: DataFrame) -> DataFrame:
        rows = pool.join(needed, keys, "left_semi")
        med = rows.groupBy(*keys).agg(
            F.percentile_approx("e", 0.5, accuracy).alias("_m"), F.count(F.lit(1)).cast("long").alias("_n")
        )
        dev = rows.join(med.select(*keys, "_m"), keys).groupBy(*keys).agg(
            F.percentile_approx(F.abs(F.col("e") - F.col("_m")), 0.5, accuracy).alias("_mad")
        )
        return med.join(dev, keys).select(*keys, (F.lit(scale) * F.col("_mad")).alias("_s"), "_n")

    class_keys = ["abc_class", "model", "target_month"]
    cls = approx(
        pooled.filter(F.col("abc_class").isNotNull()), class_keys, need_class.select(*class_keys).distinct()
    ).select(*class_keys, F.col("_s").alias("s_cls"), F.col("_n").alias("n_cls"))
    glob_keys = ["model", "target_month"]
    glob = approx(pooled, glob_keys, need_class.select(*glob_keys).distinct()).select(
        *glob_keys, F.col("_s").alias("s_glob")
    )
    return _choose_level(base, cls, glob, policy)


def sigma_summary(sigma: DataFrame) -> DataFrame:
    """Per model and month: rows, share per fallback level, exact median sigma, zero-MAD share."""
    g = sigma.groupBy("model", "target_month").agg(
        F.count(F.lit(1)).cast("long").alias("n_products"),
        F.avg((F.col("sigma_source") == "product").cast("double")).alias("share_product"),
        F.avg((F.col("sigma_source") == "abc_group").cast("double")).alias("share_abc_group"),
        F.avg((F.col("sigma_source") == "global").cast("double")).alias("share_global"),
        F.avg(F.coalesce(F.col("zero_mad"), F.lit(False)).cast("double")).alias("zero_mad_share"),
    )
    hist = (
        sigma.filter(F.col("sigma").isNotNull())
        .groupBy("model", "target_month", F.col("sigma").alias("e"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    med = grouped_quantiles(hist, ["model", "target_month"], "e", "cnt", [0.5]).select(
        "model", "target_month", F.col("value").alias("median_sigma")
    )
    return g.join(med, ["model", "target_month"], "left").select(
        "model",
        "target_month",
        "n_products",
        "share_product",
        "share_abc_group",
        "share_global",
        "median_sigma",
        "zero_mad_share",
    )
