"""Jobs of the main chain: clean lines to the next-month inventory plan.

Each function takes a session and the folder holding the ledger tables and
returns the result as a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import baselines, cleaning, features, inventory, metrics, panel, quarterly, sigma
from shelfcast.operators import champion as champ
from shelfcast.params import B1, B2, B3, BASELINE_IDS
from shelfcast.plans.ledger import Ledger


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Clean gross-demand sale lines."""
    return Ledger.of(spark, root).clean


def cleaning_waterfall(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return cleaning.cleaning_waterfall(led.raw, led.exclusions, led.calendar, led.rules)


def normalise_keys(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return cleaning.normalised_view(led.raw, led.calendar)


def returns_lines(spark: SparkSession, root: str) -> DataFrame:
    return Ledger.of(spark, root).returns


def canonical_description(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    kept = cleaning.kept_lines(led.raw, led.exclusions, led.calendar, led.rules)
    return cleaning.canonical_description(kept)


def monthly_aggregate(spark: SparkSession, root: str) -> DataFrame:
    return panel.monthly_aggregate(Ledger.of(spark, root).clean, with_description=False)


def build_panel(spark: SparkSession, root: str) -> DataFrame:
    return Ledger.of(spark, root).panel


def orphan_returns(spark: SparkSession, root: str) -> DataFrame:
    """Returned units per (code, month) with no panel row: returns of codes never sold
    as inventory, or before a product's first sale, which the panel cannot carry."""
    led = Ledger.of(spark, root)
    return panel.orphan_returns(led.panel, led.returns)


def active_mask(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return panel.active_mask(led.panel, led.split.k)


def abc_classify(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return panel.abc_classify(led.panel, led.split.train[1], led.policy)


def abc_train(spark: SparkSession, root: str) -> DataFrame:
    return Ledger.of(spark, root).abc_train


def build_features(spark: SparkSession, root: str) -> DataFrame:
    return Ledger.of(spark, root).features


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return features.temporal_split(led.features, led.split)


def rolling_folds(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return features.rolling_folds(led.features, led.split)


def baseline_backtest(spark: SparkSession, root: str) -> DataFrame:
    return Ledger.of(spark, root).backtest


def holdout_evaluation(spark: SparkSession, root: str) -> DataFrame:
    return Ledger.of(spark, root).holdout_overall


def holdout_by_month(spark: SparkSession, root: str) -> DataFrame:
    return Ledger.of(spark, root).holdout_by_month


def holdout_by_abc(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return metrics.holdout_by_abc(led.holdout, led.abc_train)


def forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    m = metrics.forecast_metrics(Ledger.of(spark, root).backtest, ["model", "stock_code"])
    return m.select(
        "model", "stock_code", "wmape", "bias", "mae", "rmse", "n_rows", "sum_actual", "sum_forecast", "negative_share"
    )


def backtest_by_origin(spark: SparkSession, root: str) -> DataFrame:
    return metrics.backtest_by_origin(Ledger.of(spark, root).backtest)


def improvement_vs_baseline(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return metrics.improvement_vs_baseline(led.holdout_overall, B2, led.gates.meaningful_points)


def backtest_consistency(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return metrics.backtest_consistency(metrics.backtest_by_origin(led.backtest), led.gates.month_bias_report)


def predictions_wide(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    wide = (
        led.holdout.groupBy("stock_code", "target_month")
        .pivot("model", list(BASELINE_IDS))
        .agg(F.first("prediction"))
    )
    actual = led.holdout.groupBy("stock_code", "target_month").agg(F.max("actual").alias("actual"))
    j = wide.join(actual, ["stock_code", "target_month"]).join(
        led.abc_train.select("stock_code", "abc_class"), "stock_code", "left"
    )
    return j.select(
        "stock_code",
        "target_month",
        "abc_class",
        "actual",
        *[F.col(m).cast("double").alias(f"pred_{m}") for m in BASELINE_IDS],
    )


def actual_vs_forecast(spark: SparkSession, root: str) -> DataFrame:
    wide = predictions_wide(spark, root)
    long = wide.unpivot(
        ["stock_code", "target_month", "actual"], [f"pred_{m}" for m in BASELINE_IDS], "model", "forecast"
    ).filter(F.col("forecast").isNotNull())
    g = long.groupBy(F.substring("model", 6, 100).alias("model"), "target_month").agg(
        F.sum("actual").alias("actual_total"),
        F.sum("forecast").alias("forecast_total"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
    )
    return g


def _baseline_gates(led: Ledger):
    return champ.champion_gates(
        led.holdout_overall, led.holdout_by_month, led.gates, tie_order=(B2, B1, B3)
    )


def _gate3_kpis(led: Ledger) -> DataFrame:
    return led.kpis.filter(
        (F.col("policy") == inventory.POLICY_SAFETY_STOCK)
        & (F.col("z") == F.lit(float(led.policy.z)))
        & (F.col("scope") == "overall")
    ).select("model", "fill_rate", "excess_units")


def baseline_champion_gates(spark: SparkSession, root: str) -> DataFrame:
    return _baseline_gates(Ledger.of(spark, root)).drop("_tie")


def baseline_champion(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return champ.select_champion(_baseline_gates(led), _gate3_kpis(led), led.gates)


def champion_by_abc(spark: SparkSession, root: str) -> DataFrame:
    """Gates 1 and 2 inside each ABC class; the leader is rank 1, or the bias fallback."""
    led = Ledger.of(spark, root)
    h = led.holdout.join(led.abc_train.select("stock_code", "abc_class"), "stock_code", "left")
    m = metrics.forecast_metrics(h, ["abc_class", "model"])
    cov = h.groupBy("abc_class", "model").agg((F.count("prediction") / F.count(F.lit(1))).alias("coverage_share"))
    overall = m.join(cov, ["abc_class", "model"])
    by_month = metrics.forecast_metrics(h, ["abc_class", "model", "target_month"], raw=None)
    gated = champ.champion_gates(overall, by_month, led.gates, tie_order=(B2, B1, B3), by=["abc_class"])
    fb = champ.fallback_min_bias(gated, ["abc_class"]).select("abc_class", F.col("champion").alias("_fb"))
    any_pass = gated.groupBy("abc_class").agg(F.max(F.col("gate1_pass").cast("int")).alias("_any"))
    j = gated.join(any_pass, "abc_class").join(fb, "abc_class", "left")
    leader = F.when(F.col("_any") == 1, F.col("gate2_rank") == 1).otherwise(F.col("model") == F.col("_fb"))
    return j.select(
        "abc_class", "model", "wmape", "bias", "gate1_pass", "gate2_rank", F.coalesce(leader, F.lit(False)).alias("is_leader")
    )


def sigma_table(spark: SparkSession, root: str) -> DataFrame:
    return Ledger.of(spark, root).sigma


def approx_sigma_table(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return sigma.approx_sigma_table(
        led.backtest, led.abc_train, led.holdout.select("stock_code", "target_month", "model"), led.policy
    )


def sigma_summary(spark: SparkSession, root: str) -> DataFrame:
    return sigma.sigma_summary(Ledger.of(spark, root).sigma)


def operational_sigma(spark: SparkSession, root: str) -> DataFrame:
    return Ledger.of(spark, root).operational_sigma(B2)


def policy_replay(spark: SparkSession, root: str) -> DataFrame:
    return Ledger.of(spark, root).replay


def policy_kpis(spark: SparkSession, root: str) -> DataFrame:
    return Ledger.of(spark, root).kpis


def service_level_whatif(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return inventory.service_level_whatif(led.policy_rows, (B1, B2), (0.5, 1.0, 1.28, 1.645, 2.05, 2.5, 3.0))


def excess_concentration(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return inventory.excess_concentration(led.replay, led.policy.z)


def inventory_plan(spark: SparkSession, root: str) -> DataFrame:
    return Ledger.of(spark, root).plan()


def plan_summary(spark: SparkSession, root: str) -> DataFrame:
    return inventory.plan_summary(Ledger.of(spark, root).plan())


def plan_search(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return inventory.plan_search(led.plan(), policy=led.policy)


def quarterly_forecast(spark: SparkSession, root: str) -> DataFrame:
    return quarterly.quarterly_forecast(Ledger.of(spark, root).backtest, BASELINE_IDS)


def quarterly_metrics(spark: SparkSession, root: str) -> DataFrame:
    return quarterly.quarterly_metrics(quarterly_forecast(spark, root))


def rolling_quarter_estimate(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return quarterly.rolling_quarter_estimate(led.plan(), led.panel, led.operational_target, B2)


def product_timeline(spark: SparkSession, root: str, model: str = B2) -> DataFrame:
    """Actuals and back-test forecasts per panel month, plus the next month's band and target."""
    led = Ledger.of(spark, root)
    z = float(led.policy.z)
    origin = led.split.operational_origin
    hist = led.panel.filter(F.col("month") <= origin)
    span = hist.filter(F.col("units_sold") > 0).groupBy("stock_code").agg(
        F.min("month").alias("first_sale_month"), F.max("month").alias("last_sale_month")
    )
    bt = led.backtest.filter(F.col("model") == model).select(
        "stock_code", F.col("target_month").alias("month"), F.col("prediction").alias("backtest_forecast")
    )
    past = hist.select("stock_code", "month", F.col("units_sold").alias("actual")).join(bt, ["stock_code", "month"], "left")
    past = past.select(
        "stock_code",
        "month",
        "actual",
        "backtest_forecast",
        *[F.lit(None).cast(t).alias(c) for c, t in (("next_forecast", "double"), ("band_low", "double"), ("band_high", "double"), ("target_inventory", "bigint"))],
    )
    plan = led.plan().filter(F.col("status") == inventory.STATUS_FORECAST)
    band = F.lit(z) * F.col("sigma")
    nxt = plan.select(
        "stock_code",
        F.col("target_month").alias("month"),
        F.lit(None).cast("bigint").alias("actual"),
        F.lit(None).cast("double").alias("backtest_forecast"),
        F.col("forecast").alias("next_forecast"),
        F.greatest(F.lit(0.0), F.col("forecast") - band).alias("band_low"),
        (F.col("forecast") + band).alias("band_high"),
        "target_inventory",
    )
    return past.unionByName(nxt).join(span, "stock_code", "left")
