"""Stocking policy replay, KPIs and the next-month inventory plan.

The replay has no clock and carries no stock between months: each row's
target stock is ceil(max(0, forecast + z * sigma)) and is compared with the
actual demand, so the whole replay is column arithmetic over the forecast
table, fanned out over policies and service factors by a small literal array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.params import BASELINE_IDS, PolicyConfig

POLICY_FORECAST_ONLY = "forecast_only"
POLICY_SAFETY_STOCK = "forecast_plus_ss"

STATUS_FORECAST = "Forecast"
STATUS_NEW = "Insufficient History / New Product"


def status_inactive(k: int) -> str:
    return f"Inactive (no sales in last {k} months)"


def target_inventory(forecast: Column, sigma: Column, z: Column) -> Column:
    """ceil(max(0, forecast + z * sigma)), the sum rounded to 9 decimals first; null without a forecast."""
    raw = F.round(forecast + z * sigma, 9)
    return F.when(forecast.isNotNull() & sigma.isNotNull(), F.ceil(F.greatest(raw, F.lit(0.0))).cast("long"))


def policy_inputs(backtest_holdout: DataFrame, sigma: DataFrame, abc: DataFrame, models: tuple[str, ...] = BASELINE_IDS):
    """Rows of keys that every model forecasts, with sigma and class; and the dropped keys.

    Returns (rows, dropped) where dropped has one row per key some model lacks.
    """
    bt = backtest_holdout.filter(F.col("model").isin(list(models)))
    keys = bt.groupBy("stock_code", "target_month").agg(
        F.count_distinct(F.when(F.col("prediction").isNotNull(), F.col("model"))).alias("_n")
    )
    full = keys.filter(F.col("_n") == len(models)).select("stock_code", "target_month")
    dropped = keys.filter(F.col("_n") < len(models)).select("stock_code", "target_month")
    rows = (
        bt.join(full, ["stock_code", "target_month"], "left_semi")
        .join(sigma.select("stock_code", "target_month", "model", "sigma", "sigma_source"), ["stock_code", "target_month", "model"], "left")
        .join(abc.select("stock_code", "abc_class"), "stock_code", "left")
        .select(
            "stock_code",
            "target_month",
            "abc_class",
            "actual",
            "model",
            F.col("prediction").alias("forecast"),
            "sigma",
            "sigma_source",
        )
    )
    return rows, dropped


def policy_replay(rows: DataFrame, z_values: tuple[float, ...] = PolicyConfig().z_options) -> DataFrame:
    """Target stock, shortage, excess and fulfilled units per row, policy and z."""
    for z in z_values:
        if not z > 0:
            raise ValueError(f"service factor z must be positive, got {z}")
    grid = F.array(
        *[
            F.struct(F.lit(p).alias("policy"), F.lit(float(z)).cast("double").alias("z"))
            for p in (POLICY_FORECAST_ONLY, POLICY_SAFETY_STOCK)
            for z in z_values
        ]
    )
    x = rows.withColumn("_pz", F.explode(grid)).select("*", "_pz.policy", "_pz.z").drop("_pz")
    eff_sigma = F.when(F.col("policy") == POLICY_FORECAST_ONLY, F.lit(0.0)).otherwise(F.col("sigma"))
    t = target_inventory(F.col("forecast"), eff_sigma, F.col("z"))
    x = x.withColumn("target_inventory", t)
    tgt = F.col("target_inventory").cast("double")
    a = F.col("actual")
    known = tgt.isNotNull() & a.isNotNull()
    return x.select(
        "stock_code",
        "target_month",
        "abc_class",
        "model",
        "policy",
        "z",
        "actual",
        "forecast",
        "sigma",
        "sigma_source",
        "target_inventory",
        # greatest and least skip nulls; without a target there is no outcome.
        F.when(known, F.greatest(a - tgt, F.lit(0.0))).alias("shortage"),
        F.when(known, F.greatest(tgt - a, F.lit(0.0))).alias("excess"),
        F.when(known, F.least(tgt, a)).alias("fulfilled"),
    )


def _kpi_cols() -> list[Column]:
    return [
        F.sum("fulfilled").alias("_ful"),
        F.sum(F.when(F.col("fulfilled").isNotNull(), F.col("actual"))).alias("_act"),
        F.sum("shortage").alias("stockout_units"),
        F.sum("excess").alias("excess_units"),
        F.avg((F.col("shortage") > 0).cast("double")).alias("stockout_skumonth_rate"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
    ]


def _kpi_finish(g: DataFrame, keys: list[str]) -> DataFrame:
    return g.select(
        *keys,
        F.when(F.col("_act") != 0, F.col("_ful") / F.col("_act")).alias("fill_rate"),
        F.col("stockout_units").cast("double"),
        F.col("excess_units").cast("double"),
        "stockout_skumonth_rate",
        F.when(F.col("stockout_units") != 0, F.col("excess_units") / F.col("stockout_units")).alias(
            "excess_per_unit_shortage"
        ),
        "n_rows",
    )


def inventory_kpis(replay: DataFrame) -> DataFrame:
    """KPIs per model, policy and z at three scopes in one grouping-sets aggregate."""
    g = replay.groupingSets(
        [
            ["model", "policy", "z"],
            ["model", "policy", "z", "target_month"],
            ["model", "policy", "z", "abc_class"],
        ],
        "model",
        "policy",
        "z",
        "target_month",
        "abc_class",
    ).agg(*_kpi_cols(), F.grouping_id().alias("_gid"))
    scope = F.when(F.col("_gid") == 3, "overall").when(F.col("_gid") == 1, "month").otherwise("abc")
    group = (
        F.when(F.col("_gid") == 3, F.lit("all"))
        .when(F.col("_gid") == 1, F.col("target_month"))
        .otherwise(F.col("abc_class"))
    )
    g = g.withColumn("scope", scope).withColumn("group", group)
    return _kpi_finish(g, ["model", "policy", "z", "scope", "group"])


def service_level_whatif(rows: DataFrame, models: tuple[str, ...], z_values: tuple[float, ...]) -> DataFrame:
    """Overall fill rate and excess at any service factors, from stored forecasts and sigmas."""
    replay = policy_replay(rows.filter(F.col("model").isin(list(models))), z_values).filter(
        F.col("policy") == POLICY_SAFETY_STOCK
    )
    g = replay.groupBy("model", "z").agg(*_kpi_cols())
    return _kpi_finish(g, ["model", "z"]).select("model", "z", "fill_rate", "stockout_units", "excess_units", "n_rows")


def excess_concentration(replay: DataFrame, z: float, shares: tuple[float, ...] = (0.01, 0.05)) -> DataFrame:
    """Share of all excess held by the top max(1, ceil(n * p)) rows per model and policy.

    Rows are counted per distinct excess value (integral units), then a running
    count from the largest value down finds how much of the cut value falls
    inside the top k; ties at the cut do not change the sum.
    """
    r = replay.filter(F.col("z") == F.lit(float(z)))
    keys = ["model", "policy"]
    hist = r.groupBy(*keys, "excess").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy(*keys).orderBy(F.col("excess").desc())
    cum = hist.withColumn("_cum", F.sum("cnt").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    totals = hist.groupBy(*keys).agg(
        F.sum("cnt").cast("long").alias("n"), F.sum(F.col("excess") * F.col("cnt")).alias("total_excess")
    )
    ps = F.array(*[F.lit(float(p)) for p in shares])
    kk = totals.withColumn("p", F.explode(ps)).withColumn(
        "k", F.greatest(F.lit(1), F.ceil(F.col("n") * F.col("p"))).cast("long")
    )
    j = cum.join(kk, keys)
    inside = F.least(F.col("cnt"), F.greatest(F.col("k") - (F.col("_cum") - F.col("cnt")), F.lit(0)))
    top = j.groupBy(*keys, "p", "k", "total_excess").agg(F.sum(inside * F.col("excess")).alias("_top"))
    return top.select(
        "model",
        "policy",
        "p",
        "k",
        F.col("total_excess").cast("double"),
        F.when(F.col("total_excess") != 0, F.col("_top") / F.col("total_excess")).alias("top_share"),
    )


def inventory_plan(
    panel: DataFrame,
    operational_features: DataFrame,
    forecast: DataFrame,
    sigma: DataFrame,
    abc: DataFrame,
    origin: str,
    target: str,
    model: str,
    run_id: str,
    policy: PolicyConfig = PolicyConfig(),
    k: int = 6,
) -> DataFrame:
    """One row per panel product with status, forecast and target stock.

    ``forecast`` holds (stock_code, prediction) for the active products;
    policy fields are null unless the status is Forecast.
    """
    products = panel.groupBy("stock_code").agg(
        F.max("description").alias("description"),
        F.min("month").alias("_first_month"),
    )
    feats = operational_features.select(
        "stock_code",
        F.col("lag_1").alias("_lag_1"),
        F.col("rolling_mean_3").cast("double").alias("_ma3"),
        "months_since_last_sale",
        "product_age_months",
    )
    fc = forecast.select("stock_code", F.col("prediction").alias("_forecast"))
    sg = sigma.select("stock_code", "sigma", "sigma_source", "n_residuals_product")
    j = (
        products.join(feats, "stock_code", "left")
        .join(fc, "stock_code", "left")
        .join(sg, "stock_code", "left")
        .join(abc.select("stock_code", "abc_class"), "stock_code", "left")
    )
    is_fc = F.col("_forecast").isNotNull()
    status = (
        F.when(is_fc, STATUS_FORECAST)
        .when(F.col("_first_month") > F.lit(origin), STATUS_NEW)
        .otherwise(status_inactive(k))
    )
    z = F.lit(float(policy.z))

    def only(c: Column) -> Column:
        return F.when(is_fc, c)

    return j.select(
        "stock_code",
        "description",
        F.lit(origin).alias("forecast_origin"),
        F.lit(target).alias("target_month"),
        F.lit(model).alias("model"),
        only(F.col("_forecast")).alias("forecast"),
        only(F.col("sigma")).alias("sigma"),
        only(F.col("sigma_source")).alias("sigma_source"),
        only(F.col("n_residuals_product")).cast("long").alias("n_residuals_product"),
        only(z).alias("z"),
        only(z * F.col("sigma")).alias("safety_stock"),
        only(target_inventory(F.col("_forecast"), F.col("sigma"), z)).alias("target_inventory"),
        only(F.col("sigma") / F.greatest(F.col("_forecast"), F.lit(1.0))).alias("uncertainty_ratio"),
        "abc_class",
        only(F.col("_lag_1")).cast("long").alias("last_month_units"),
        only(F.col("_ma3")).alias("ma3_units"),
        only(F.col("months_since_last_sale")).cast("long").alias("months_since_last_sale"),
        only(F.col("product_age_months")).cast("long").alias("product_age_months"),
        status.alias("status"),
        F.lit(run_id).alias("run_id"),
    )


def plan_summary(plan: DataFrame, top_n: int = 10) -> DataFrame:
    """Products per status, forecast and target totals, sigma-source shares and the largest targets."""
    fc = plan.filter(F.col("status") == STATUS_FORECAST)
    status = plan.groupBy(F.col("status").alias("name")).agg(F.count(F.lit(1)).cast("double").alias("value"))
    totals = fc.agg(
        F.sum("forecast").alias("forecast"), F.sum("target_inventory").cast("double").alias("target_inventory")
    ).unpivot([], ["forecast", "target_inventory"], "name", "value")
    n_fc = Window.partitionBy()
    src = (
        fc.groupBy(F.col("sigma_source").alias("name"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("name", (F.col("_n") / F.sum("_n").over(n_fc)).alias("value"))
    )
    top = (
        fc.orderBy(F.col("target_inventory").desc_nulls_last(), F.col("stock_code").asc())
        .limit(top_n)
        .select(F.col("stock_code").alias("name"), F.col("target_inventory").cast("double").alias("value"))
    )
    top = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("value").desc_nulls_last(), F.col("name").asc())).cast("int"),
    )
    none = F.lit(None).cast("int")
    return (
        status.select(F.lit("status").alias("kind"), "name", "value", none.alias("rank"))
        .unionByName(totals.select(F.lit("total").alias("kind"), "name", F.col("value").cast("double"), none.alias("rank")))
        .unionByName(src.select(F.lit("sigma_source").alias("kind"), "name", "value", none.alias("rank")))
        .unionByName(top.select(F.lit("top").alias("kind"), "name", "value", "rank"))
    )


def high_uncertainty(policy: PolicyConfig = PolicyConfig()) -> Column:
    return F.coalesce(
        (F.col("status") == STATUS_FORECAST)
        & ((F.col("sigma_source") != "product") | (F.col("uncertainty_ratio") >= policy.high_uncertainty_ratio)),
        F.lit(False),
    )


def plan_search(
    plan: DataFrame,
    text: str = "lantern",
    classes: tuple[str, ...] = ("A", "B"),
    statuses: tuple[str, ...] = (STATUS_FORECAST,),
    positive_only: bool = True,
    high_uncertainty_only: bool = False,
    policy: PolicyConfig = PolicyConfig(),
) -> DataFrame:
    """Plan rows whose code or description holds ``text`` literally, case-insensitively."""
    needle = F.lit(text.lower())
    hit = F.coalesce(F.lower(F.col("stock_code")).contains(needle), F.lit(False)) | F.coalesce(
        F.lower(F.col("description")).contains(needle), F.lit(False)
    )
    out = plan.withColumn("high_uncertainty", high_uncertainty(policy)).filter(
        hit & F.col("abc_class").isin(list(classes)) & F.col("status").isin(list(statuses))
    )
    if positive_only:
        out = out.filter(F.col("forecast") > 0)
    if high_uncertainty_only:
        out = out.filter(F.col("high_uncertainty"))
    return out.select("stock_code", "description", "abc_class", "status", "forecast", "target_inventory", "high_uncertainty")
