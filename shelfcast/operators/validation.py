"""Structural, contract and leakage checks.

Each check returns a violations table (rule, passed, count, examples) with
the true count of offending rows and up to five sorted examples; the caller
decides whether to stop. Row rules are one pass of filters over the table;
series rules use per-product aggregates; leakage rules rebuild features from
a corrupted panel and compare by joins, on every row rather than a sample.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.checks import rule_table
from shelfcast.functions.months import index_month, month_index, shift, to_index
from shelfcast.functions.text import strip
from shelfcast.operators.features import FEATURE_TABLE_COLUMNS, build_features, features_for_origin
from shelfcast.operators.panel import MEASURES, PANEL_COLUMNS, active_mask
from shelfcast.params import FEATURE_COLUMNS, Calendar, SplitConfig
from shelfcast.sources.text_export import TEXT_COLUMNS, parse_datetime, parse_price, parse_quantity

PANEL_TYPES = {
    "month": "string",
    "stock_code": "string",
    "description": "string",
    "units_sold": "bigint",
    "gross_revenue": "double",
    "avg_unit_price": "double",
    "invoice_count": "bigint",
    "sale_line_count": "bigint",
    "customer_count": "bigint",
    "max_line_qty": "bigint",
    "returned_units": "bigint",
    "is_partial_month": "boolean",
}
PANEL_MEASURES = (
    "units_sold",
    "gross_revenue",
    "avg_unit_price",
    "invoice_count",
    "sale_line_count",
    "customer_count",
    "max_line_qty",
    "returned_units",
)
MONTH_PATTERN = r"^\d{4}-\d{2}$"
CODE_PATTERN = r"^\d{5}[A-Z]{0,2}$|^DCGS"


def _ex(df: DataFrame, col: Column) -> DataFrame:
    return df.select(col.cast("string").alias("example"))


def _code_month(df: DataFrame, month: str = "month") -> DataFrame:
    return _ex(df, F.concat_ws("|", F.col("stock_code"), F.col(month)))


# Raw text export --------------------------------------------------------------


def validate_raw(text: DataFrame) -> DataFrame:
    """required_columns, numeric_quantity, numeric_price, datetime, non_null_invoice, non_null_stock_code."""
    spark = text.sparkSession
    rules = ["required_columns", "numeric_quantity", "numeric_price", "datetime", "non_null_invoice", "non_null_stock_code"]
    missing = [c for c in TEXT_COLUMNS if c not in text.columns]
    offenders: dict[str, DataFrame] = {}
    if missing:
        offenders["required_columns"] = spark.createDataFrame([(m,) for m in missing], "example string")
        return rule_table(spark, rules, offenders)

    def bad_parse(col: str, parsed: Column) -> DataFrame:
        c = F.col(col)
        return text.filter(c.isNotNull() & parsed.isNull()).select(c.alias("example"))

    offenders["numeric_quantity"] = bad_parse("quantity", parse_quantity(F.col("quantity")))
    offenders["numeric_price"] = bad_parse("unitprice", parse_price(F.col("unitprice")))
    offenders["datetime"] = bad_parse("invoicedate", parse_datetime(F.col("invoicedate")))
    for rule, col in (("non_null_invoice", "invoiceno"), ("non_null_stock_code", "stockcode")):
        blank = F.col(col).isNull() | (strip(F.col(col)) == "")
        offenders[rule] = text.filter(blank).select(F.lit("").alias("example"))
    return rule_table(spark, rules, offenders)


# Panel ------------------------------------------------------------------------


def _schema_problems(panel: DataFrame) -> tuple[list[str], list[str], list[str]]:
    types = {f.name: f.dataType.simpleString() for f in panel.schema.fields}
    missing = [c for c in PANEL_COLUMNS if c not in types]
    unexpected = [c for c in types if c not in PANEL_TYPES]
    wrong = [c for c in PANEL_COLUMNS if c in types and types[c] != PANEL_TYPES[c]]
    return missing, unexpected, wrong


def _series_offenders(panel: DataFrame) -> dict[str, DataFrame]:
    p = panel.withColumn("_idx", month_index(F.col("month")))
    per = p.groupBy("stock_code").agg(
        F.min("_idx").alias("_first"),
        F.max("_idx").alias("_last"),
        F.count_distinct("_idx").alias("_n"),
        F.min_by("units_sold", "_idx").alias("_first_units"),
    )
    observed_last = p.select(F.max("_idx")).scalar()
    return {
        "first_row_is_a_sale": _ex(per.filter(F.col("_first_units") == 0), F.col("stock_code")),
        "contiguous_months": _ex(per.filter(F.col("_n") != F.col("_last") - F.col("_first") + 1), F.col("stock_code")),
        "panel_end": _ex(per.filter(F.col("_last") != observed_last), F.col("stock_code")),
    }


def _row_offenders(panel: DataFrame, calendar: Calendar, first: str, last: str) -> dict[str, DataFrame]:
    dup_keys = panel.groupBy("stock_code", "month").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    dups = panel.join(dup_keys.select("stock_code", "month"), ["stock_code", "month"], "left_semi")
    negative = F.lit(False)
    for m in PANEL_MEASURES:
        if m in panel.columns:
            negative = negative | F.coalesce(F.col(m) < 0, F.lit(False))
    flag_wrong = F.col("is_partial_month").isNull() | (F.col("is_partial_month") != (F.col("month") == calendar.partial_month))
    outside = F.col("month").isNull() | (F.col("month") < first) | (F.col("month") > last)
    return {
        "primary_key": _code_month(dups),
        "non_negative": _code_month(panel.filter(negative)),
        "is_partial_month": _code_month(panel.filter(flag_wrong)),
        "month_range": _code_month(panel.filter(outside)),
    }


def validate_panel(panel: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    spark = panel.sparkSession
    rules = ["schema", "primary_key", "non_negative", "is_partial_month", "month_range",
             "first_row_is_a_sale", "contiguous_months", "panel_end"]
    missing, unexpected, wrong = _schema_problems(panel)
    bad = missing + unexpected + wrong
    if bad:
        return rule_table(spark, rules, {"schema": spark.createDataFrame([(c,) for c in bad], "example string")})
    off = _row_offenders(panel, calendar, calendar.first_month, calendar.partial_month)
    off.update(_series_offenders(panel))
    return rule_table(spark, rules, off)


def derive_contract(panel: DataFrame) -> DataFrame:
    """One row per panel column: declared type, nullability, minimum, pattern, observed counts."""
    spark = panel.sparkSession
    types = {f.name: f.dataType.simpleString() for f in panel.schema.fields}
    spec = []
    for i, c in enumerate(PANEL_COLUMNS):
        minimum = 0.0 if c in PANEL_MEASURES else None
        pattern = MONTH_PATTERN if c == "month" else CODE_PATTERN if c == "stock_code" else None
        spec.append((i, c, types.get(c, PANEL_TYPES[c]), c == "description", minimum, pattern))
    s = spark.createDataFrame(spec, "o int, column string, spark_type string, nullable boolean, minimum double, pattern string")
    obs = panel.agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct("stock_code").cast("long").alias("n_products"),
    )
    return (
        s.crossJoin(obs)
        .select("o", "column", "spark_type", "nullable", "minimum", "pattern", "first_month", "last_month", "n_rows", "n_products")
        .orderBy("o")
        .drop("o")
    )


def contract_document(contract_rows: list[dict]) -> str:
    """The contract as a JSON document (column specs plus observed range and counts)."""
    head = contract_rows[0] if contract_rows else {}
    doc = {
        "grain": ["stock_code", "month"],
        "primary_key": ["stock_code", "month"],
        "columns": [
            {k: r[k] for k in ("column", "spark_type", "nullable", "minimum", "pattern")} for r in contract_rows
        ],
        "first_month": head.get("first_month"),
        "last_month": head.get("last_month"),
        "n_rows": head.get("n_rows"),
        "n_products": head.get("n_products"),
    }
    return json.dumps(doc, indent=2, sort_keys=True)


def validate_contract(panel: DataFrame, contract: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Thirteen rules against a derived contract; the contract is a small table (one row per column)."""
    spark = panel.sparkSession
    rules = ["columns", "unexpected_columns", "dtype", "nullable", "primary_key", "non_negative",
             "is_partial_month", "month_format", "month_range", "stock_code_pattern",
             "first_row_is_a_sale", "contiguous_months", "panel_end"]
    spec = [r.asDict() for r in contract.collect()]
    declared = {r["column"]: r for r in spec}
    types = {f.name: f.dataType.simpleString() for f in panel.schema.fields}
    lists = {
        "columns": [c for c in declared if c not in types],
        "unexpected_columns": [c for c in types if c not in declared],
        "dtype": [c for c in declared if c in types and types[c] != declared[c]["spark_type"]],
    }
    off: dict[str, DataFrame] = {
        k: spark.createDataFrame([(c,) for c in v], "example string") for k, v in lists.items()
    }
    present = [c for c in declared if c in types]
    nulls = F.lit(False)
    null_cols = [c for c in present if not declared[c]["nullable"]]
    for c in null_cols:
        nulls = nulls | F.col(c).isNull()
    off["nullable"] = _code_month(panel.filter(nulls)) if null_cols else spark.createDataFrame([], "example string")
    first = spec[0]["first_month"] if spec else calendar.first_month
    last = spec[0]["last_month"] if spec else calendar.partial_month
    if {"stock_code", "month"} <= set(types):
        rows = _row_offenders(panel, calendar, first, last)
        off["primary_key"] = rows["primary_key"]
        off["non_negative"] = rows["non_negative"]
        off["is_partial_month"] = rows["is_partial_month"]
        off["month_range"] = rows["month_range"]
        off["month_format"] = _code_month(panel.filter(~F.coalesce(F.col("month").rlike(MONTH_PATTERN), F.lit(False))))
        code_ok = F.coalesce(F.col("stock_code").rlike(CODE_PATTERN), F.lit(False))
        off["stock_code_pattern"] = _ex(panel.filter(~code_ok), F.col("stock_code"))
        if "units_sold" in types:
            off.update(_series_offenders(panel))
    return rule_table(spark, rules, off)


def contract_drift(panel: DataFrame, contract: DataFrame) -> list[str]:
    """Warnings when row or product counts differ from the contract's."""
    head = contract.select("n_rows", "n_products").first()
    now = panel.agg(F.count(F.lit(1)).alias("r"), F.count_distinct("stock_code").alias("p")).first()
    out = []
    if head is not None and head["n_rows"] != now["r"]:
        out.append(f"panel rows {now['r']} differ from the contract's {head['n_rows']}")
    if head is not None and head["n_products"] != now["p"]:
        out.append(f"panel products {now['p']} differ from the contract's {head['n_products']}")
    return out


# Features ---------------------------------------------------------------------


def feature_checks(features: DataFrame, panel: DataFrame, split: SplitConfig = SplitConfig()) -> DataFrame:
    spark = features.sparkSession
    rules = ["target_present", "required_features_present", "no_nan_in_required", "origin_before_target",
             "active_rule", "target_range", "key_unique", "calendar"]
    key = F.concat_ws("|", F.col("stock_code"), F.col("target_month"))
    missing = [c for c in FEATURE_COLUMNS if c not in features.columns]
    present = [c for c in FEATURE_COLUMNS if c in features.columns]
    bad_value = F.lit(False)
    for c in present:
        bad_value = bad_value | F.col(c).isNull() | F.isnan(F.col(c).cast("double"))
    t_idx = month_index(F.col("target_month"))
    dup = features.groupBy("stock_code", "target_month").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    mask = active_mask(panel, split.k).filter(F.col("is_active") & F.col("month").between(split.first_target, split.last_target))
    mask = mask.select("stock_code", F.col("month").alias("target_month"))
    fk = features.select("stock_code", "target_month")
    extra = fk.join(mask, ["stock_code", "target_month"], "left_anti")
    lacking = mask.join(fk, ["stock_code", "target_month"], "left_anti")
    moy = (t_idx - F.floor(t_idx / 12) * 12 + 1)
    cal_bad = (F.col("target_month_of_year") != moy) | (F.col("target_quarter") != F.ceil(moy / 3))
    off = {
        "target_present": _ex(features.filter(F.col("y").isNull()), key),
        "required_features_present": spark.createDataFrame([(c,) for c in missing], "example string"),
        "no_nan_in_required": _ex(features.filter(bad_value), key),
        "origin_before_target": _ex(features.filter(F.col("forecast_origin") != index_month(t_idx - 1)), key),
        "active_rule": _ex(extra.unionByName(lacking), key),
        "target_range": _ex(features.filter(~F.col("target_month").between(split.first_target, split.last_target)), key),
        "key_unique": _ex(features.join(dup, ["stock_code", "target_month"], "left_semi"), key),
        "calendar": _ex(features.filter(cal_bad), key),
    }
    return rule_table(spark, rules, off)


def check_lag_recomputation(features: DataFrame, panel: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Every feature row whose lags or three-month mean disagree with a direct panel look-up."""
    start = to_index(calendar.first_month)
    f = features.select("stock_code", "target_month", "lag_1", "lag_2", "lag_3", "rolling_mean_3").withColumn(
        "_t", month_index(F.col("target_month"))
    )
    p = panel.select("stock_code", month_index(F.col("month")).alias("_m"), F.col("units_sold").cast("double").alias("_u"))
    longf = f.withColumn("n", F.explode(F.array(F.lit(1), F.lit(2), F.lit(3)))).withColumn("_m", F.col("_t") - F.col("n"))
    j = longf.join(p, ["stock_code", "_m"], "left").filter(F.col("_m") >= start)
    j = j.withColumn("expected", F.coalesce(F.col("_u"), F.lit(0.0)))
    actual = F.when(F.col("n") == 1, F.col("lag_1")).when(F.col("n") == 2, F.col("lag_2")).otherwise(F.col("lag_3"))
    lags = j.select(
        "stock_code", "target_month",
        F.concat(F.lit("lag_"), F.col("n").cast("string")).alias("feature"),
        "expected", actual.cast("double").alias("actual"),
    )
    mean = j.groupBy("stock_code", "target_month").agg(
        F.avg("expected").alias("expected"), F.first("rolling_mean_3").cast("double").alias("actual")
    ).select("stock_code", "target_month", F.lit("rolling_mean_3").alias("feature"), "expected", "actual")
    both = lags.unionByName(mean)
    differs = F.col("actual").isNull() | (F.abs(F.col("actual") - F.col("expected")) > 1e-6)
    return both.filter(differs)


def perturbation_sample(features: DataFrame, n: int = 300, seed: int = 42) -> DataFrame:
    """Up to ``n`` products of the feature table chosen by a seeded hash, with their cut target.

    The cut is the middle one of every third target month of the product.
    """
    products = features.select("stock_code").distinct()
    chosen = products.withColumn("_h", F.xxhash64(F.lit(seed), F.col("stock_code"))).orderBy("_h", "stock_code").limit(n)
    f = features.select("stock_code", "target_month").join(chosen.select("stock_code"), "stock_code", "left_semi")
    w = Window.partitionBy("stock_code").orderBy("target_month")
    every3 = f.withColumn("_r", F.row_number().over(w) - 1).filter(F.col("_r") % 3 == 0)
    w2 = Window.partitionBy("stock_code").orderBy("target_month")
    c = every3.withColumn("_k", F.row_number().over(w2) - 1).withColumn("_L", F.count(F.lit(1)).over(Window.partitionBy("stock_code")))
    return c.filter(F.col("_k") == F.floor(F.col("_L") / 2)).select("stock_code", F.col("target_month").alias("cut_target"))


def corrupt(panel: DataFrame, where: Column) -> DataFrame:
    """Panel with every measure x turned into x * 1000 + 12345 on rows matching ``where``."""
    out = {}
    for m in MEASURES + ("returned_units", "avg_unit_price"):
        if m in panel.columns:
            out[m] = F.when(where, F.col(m) * 1000 + 12345).otherwise(F.col(m)).cast(panel.schema[m].dataType)
    return panel.withColumns(out)


def check_future_perturbation(
    features: DataFrame,
    panel: DataFrame,
    calendar: Calendar = Calendar(),
    split: SplitConfig = SplitConfig(),
    n: int = 300,
    seed: int = 42,
) -> DataFrame:
    """Per sampled product: earlier features hold and the cut target's y moves after corrupting the future."""
    cuts = perturbation_sample(features, n, seed)
    marked = panel.join(cuts, "stock_code", "left")
    bad = corrupt(marked, F.col("cut_target").isNotNull() & (F.col("month") >= F.col("cut_target"))).drop("cut_target")
    rebuilt = build_features(bad, calendar, split).join(cuts.select("stock_code"), "stock_code", "left_semi")
    orig = features.join(cuts, "stock_code", "inner")
    names = list(FEATURE_COLUMNS)
    r = rebuilt.select("stock_code", "target_month", *[F.col(c).alias(f"_r_{c}") for c in names], F.col("y").alias("_r_y"))
    j = orig.join(r, ["stock_code", "target_month"], "left")
    same = F.lit(True)
    for c in names:
        same = same & F.coalesce(F.abs(F.col(c).cast("double") - F.col(f"_r_{c}").cast("double")) <= 1e-6, F.lit(False))
    early = F.col("target_month") <= F.col("cut_target")
    at_cut = F.col("target_month") == F.col("cut_target")
    g = j.groupBy("stock_code", "cut_target").agg(
        F.min(F.when(early, same.cast("int"))).alias("_eq"),
        F.max(F.when(at_cut, F.coalesce(F.col("_r_y") != F.col("y"), F.lit(False)).cast("int"))).alias("_ych"),
    )
    return g.select("stock_code", "cut_target", F.coalesce(F.col("_eq") == 1, F.lit(False)).alias("features_equal"),
                    F.coalesce(F.col("_ych") == 1, F.lit(False)).alias("y_changed"))


# Predictions and policy inputs ------------------------------------------------


def validate_predictions(
    backtest: DataFrame, split: SplitConfig = SplitConfig(), calendar: Calendar = Calendar(), models: list[str] | None = None
) -> DataFrame:
    """Checks of back-test rows. ``models`` names those that must be present; by default, those found."""
    spark = backtest.sparkSession
    rules = ["origin_is_target_minus_one", "same_keys_every_model", "target_range", "never_scored_month"]
    key = F.concat_ws("|", F.col("stock_code"), F.col("target_month"))
    t_idx = month_index(F.col("target_month"))
    n_models = len(models) if models else backtest.select(F.count_distinct("model")).scalar()
    keys = backtest.groupBy("stock_code", "target_month").agg(F.count_distinct("model").alias("_n"))
    first, last = shift(split.origins[0], 1), shift(split.origins[1], 1)
    off = {
        "origin_is_target_minus_one": _ex(backtest.filter(F.col("forecast_origin") != index_month(t_idx - 1)), key),
        "same_keys_every_model": _ex(keys.filter(F.col("_n") < n_models), key),
        "target_range": _ex(backtest.filter(~F.col("target_month").between(first, last)), key),
        "never_scored_month": _ex(backtest.filter(F.col("target_month") == calendar.partial_month), key),
    }
    return rule_table(spark, rules, off)


def validate_policy_inputs(rows: DataFrame, models: tuple[str, ...]) -> DataFrame:
    spark = rows.sparkSession
    rules = ["identical_rows", "no_nan_inputs"]
    key = F.concat_ws("|", F.col("stock_code"), F.col("target_month"), F.col("model"))
    per_key = rows.groupBy("stock_code", "target_month").agg(
        F.count_distinct("model").alias("_d"), F.count(F.lit(1)).alias("_n")
    )
    uneven = per_key.filter((F.col("_d") != len(models)) | (F.col("_n") != F.col("_d")))
    offending = rows.join(uneven, ["stock_code", "target_month"], "left_semi")
    nan = F.lit(False)
    for c in ("forecast", "sigma", "actual"):
        nan = nan | F.col(c).isNull() | F.isnan(F.col(c))
    return rule_table(spark, rules, {"identical_rows": _ex(offending, key), "no_nan_inputs": _ex(rows.filter(nan), key)})


def validate_operational(
    panel: DataFrame,
    op_features: DataFrame,
    train_features: DataFrame,
    origin: str,
    calendar: Calendar = Calendar(),
    split: SplitConfig = SplitConfig(),
) -> DataFrame:
    """single_origin, partial_month_blind, no_future_training."""
    spark = panel.sparkSession
    rules = ["single_origin", "partial_month_blind", "no_future_training"]
    target = shift(origin, 1)
    bad = corrupt(panel, F.col("month") == target)
    rebuilt = features_for_origin(bad, origin, calendar, split)
    cols = [c for c in FEATURE_TABLE_COLUMNS if c in op_features.columns]
    a, b = op_features.select(*cols), rebuilt.select(*cols)
    changed = a.exceptAll(b).unionByName(b.exceptAll(a)).select("stock_code")
    off = {
        "single_origin": _ex(op_features.filter((F.col("forecast_origin") != origin) | (F.col("target_month") != target)), F.col("stock_code")),
        "partial_month_blind": _ex(changed, F.col("stock_code")),
        "no_future_training": _ex(train_features.filter(F.col("target_month") > origin), F.col("stock_code")),
    }
    return rule_table(spark, rules, off)

