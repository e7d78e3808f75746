"""Jobs that read or write files: intake, quarantine, fingerprints, samples, exports, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.checks import passed
from shelfcast.operators import validation as v
from shelfcast.operators.validation import PANEL_TYPES
from shelfcast.params import BASELINE_IDS
from shelfcast.plans import core
from shelfcast.plans.ledger import Ledger
from shelfcast.session import scratch_folder
from shelfcast.sources import files, intake, sample
from shelfcast.sources.releases import Releases, new_run_id, publish, results_folder
from shelfcast.sources.tables import EXCLUSIONS, LEDGER, TEXT_EXPORT, table_path


def raw_intake(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return intake.raw_intake(led.raw, led.text)


def raw_intake_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Check the text export, stop when a required column is missing, write the raw table; returns violations."""
    led = Ledger.of(spark, root)
    checks = v.validate_raw(led.text)
    first = checks.filter(F.col("rule") == "required_columns").select("passed").first()
    if first is not None and not first["passed"]:
        raise RuntimeError("text export lacks required columns; intake stopped")
    intake.raw_intake(led.raw, led.text).write.mode("overwrite").parquet(out)
    return checks


def text_extract_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return intake.text_quarantine(Ledger.of(spark, root).text)


def source_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    paths = [table_path(root, t) for t in (LEDGER, TEXT_EXPORT, EXCLUSIONS)]
    return files.source_fingerprint(spark, paths)


def coverage_sample(spark: SparkSession, root: str) -> DataFrame:
    led = Ledger.of(spark, root)
    return sample.coverage_sample(led.raw, led.exclusions, seed=led.split.seed, calendar=led.calendar, rules=led.rules)


def panel_schema() -> T.StructType:
    mapping = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType()}
    return T.StructType([T.StructField(c, mapping[t]) for c, t in PANEL_TYPES.items()])


def typed_export_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the panel as ordered CSV with 4 decimals and read it back with the panel schema."""
    led = Ledger.of(spark, root)
    out = scratch_folder(spark, "panel-csv")
    files.export_csv(led.panel, out, ["month", "stock_code"], 4)
    return files.read_typed_csv(spark, out, panel_schema())


def gated_publish(spark: SparkSession, root: str) -> DataFrame:
    """Write the run's required outputs, count them on read-back and release them if every check passed."""
    led = Ledger.of(spark, root)
    check_tables = [
        v.validate_panel(led.panel, led.calendar),
        v.validate_contract(led.panel, v.derive_contract(led.panel), led.calendar),
        v.feature_checks(led.features, led.panel, led.split),
        v.validate_predictions(led.backtest, led.split, led.calendar, list(BASELINE_IDS)),
        v.validate_policy_inputs(led.policy_rows, BASELINE_IDS),
    ]
    ok = all(passed(t) for t in check_tables)
    run_id = new_run_id()
    outputs = {
        "clean_lines": led.clean,
        "panel": led.panel,
        "features": led.features,
        "baseline_backtest": led.backtest,
        "sigma": led.sigma,
        "policy_kpis": led.kpis,
        "inventory_plan": led.plan(run_id),
        "quarterly_forecast": core.quarterly_forecast(spark, root),
    }
    return publish(Releases(spark, results_folder(spark, root, "published")), outputs, ok, run_id)
