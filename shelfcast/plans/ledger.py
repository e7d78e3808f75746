"""The planning chain over one ledger, built stage by stage.

``Ledger`` holds the tables of one root folder and builds each stage on
first use. The small core tables (panel, features, back-test, classes) are
materialised once with a reliable checkpoint in the session's checkpoint
folder: later stages then read a short lineage, and a lost executor costs a
re-read, not a rerun of the cleaning chain. Clean lines, which grow with the
data, are written once as a Parquet table partitioned by month under the same
folder (never held in memory); the panel and every analysis of clean lines
read that table instead of repeating the repeat collapse over the ledger.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.months import shift
from shelfcast.operators import baselines, cleaning, features, inventory, metrics, panel, sigma
from shelfcast.params import B2, BASELINE_IDS, Calendar, CleaningRules, GateConfig, PolicyConfig, SplitConfig
from shelfcast.session import delete_own_folder, ensure_checkpoint_dir, own_folder, read_in_small_parts, scratch_folder, shuffle_in_small_parts
from shelfcast.sources import files, tables
from shelfcast.sources.releases import Releases, Run, new_run_id, results_folder

_LOCK = threading.Lock()
_LEDGERS: dict[tuple[str, str], "Ledger"] = {}


def materialise(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the session's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@dataclass
class Ledger:
    spark: SparkSession
    root: str
    calendar: Calendar = field(default_factory=Calendar)
    rules: CleaningRules = field(default_factory=CleaningRules)
    split: SplitConfig = field(default_factory=SplitConfig)
    policy: PolicyConfig = field(default_factory=PolicyConfig)
    gates: GateConfig = field(default_factory=GateConfig)
    stamp: str = ""
    _cache: dict = field(default_factory=dict)
    _building: dict = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, root: str) -> "Ledger":
        """The session's ledger for ``root`` with default parameters, built once and reused until the files change."""
        key = (spark.sparkContext.applicationId, root)
        stamp = tables.stamp(spark, root)
        read_in_small_parts(spark)
        shuffle_in_small_parts(spark, tables.ledger_bytes(spark, root))
        with _LOCK:
            if key not in _LEDGERS or _LEDGERS[key].stamp != stamp:
                _LEDGERS[key] = cls(spark, root, stamp=stamp)
            return _LEDGERS[key]

    def keep(self, name: str, df: DataFrame, facts: dict[str, str] | None = None) -> DataFrame:
        """Write a result where later sessions find it, and return it as written."""
        releases = Releases(self.spark, results_folder(self.spark, self.root, name))
        run_id = new_run_id()
        rows = releases.write(run_id, name, df)
        releases.record(Run(run_id, True, {name: rows}, {"stamp": self.stamp} | (facts or {})))
        return self.spark.read.schema(df.schema).parquet(releases.table_path(run_id, name))

    def kept(self, name: str, facts: dict[str, str] | None = None) -> DataFrame | None:
        """The last result kept under this name, if it was computed from the present files and with these facts."""
        releases = Releases(self.spark, results_folder(self.spark, self.root, name))
        run = releases.last()
        wanted = {"stamp": self.stamp} | (facts or {})
        if run is None or any(run.facts.get(k) != v for k, v in wanted.items()):
            return None
        return self.spark.read.parquet(releases.table_path(run.run_id, name))

    def _memo(self, name, build):
        with _LOCK:
            building = self._building.setdefault(name, threading.RLock())
        with building:  # threads that ask for one table at once share its build
            if name not in self._cache:
                self._cache[name] = build()
            return self._cache[name]

    # Inputs ---------------------------------------------------------------
    @property
    def raw(self) -> DataFrame:
        return tables.ledger(self.spark, self.root)

    @property
    def exclusions(self) -> DataFrame:
        return tables.exclusions(self.spark, self.root)

    @property
    def text(self) -> DataFrame:
        return tables.text_export(self.spark, self.root)

    # Cleaning -------------------------------------------------------------
    @property
    def clean(self) -> DataFrame:
        def build():
            steps: list[str] = []

            def store(df: DataFrame, name: str) -> DataFrame:
                steps.append(own_folder(scratch_folder(self.spark, name)))
                return files.parquet_roundtrip(df, steps[-1])

            try:
                lines = cleaning.clean_transactions(self.raw, self.exclusions, self.calendar, self.rules, store)
                return files.parquet_roundtrip(lines, scratch_folder(self.spark, "clean-lines"), partition_by=("month",))
            finally:
                for path in steps:
                    delete_own_folder(self.spark, path)

        return self._memo("clean", build)

    @property
    def returns(self) -> DataFrame:
        return cleaning.returns_lines(self.raw, self.calendar, self.rules)

    # Panel and classes ----------------------------------------------------
    @property
    def panel(self) -> DataFrame:
        return self._memo(
            "panel", lambda: materialise(panel.build_panel(self.clean, self.returns, self.calendar, materialise))
        )

    @property
    def abc_train(self) -> DataFrame:
        return self._memo(
            "abc_train",
            lambda: materialise(panel.abc_train(self.panel, self.split.train[1], self.policy)),
        )

    # Features and back-test ----------------------------------------------
    @property
    def features(self) -> DataFrame:
        return self._memo(
            "features", lambda: materialise(features.build_features(self.panel, self.calendar, self.split))
        )

    @property
    def operational_features(self) -> DataFrame:
        return self._memo(
            "op_features",
            lambda: materialise(
                features.features_for_origin(self.panel, self.split.operational_origin, self.calendar, self.split)
            ),
        )

    @property
    def backtest(self) -> DataFrame:
        return self._memo(
            "backtest", lambda: materialise(baselines.baseline_backtest(self.features, self.panel, self.split))
        )

    @property
    def holdout(self) -> DataFrame:
        return baselines.holdout_rows(self.backtest, self.split)

    @property
    def holdout_overall(self) -> DataFrame:
        return metrics.holdout_overall(self.holdout)

    @property
    def holdout_by_month(self) -> DataFrame:
        return metrics.holdout_by_month(self.holdout)

    # Sigma and policy -----------------------------------------------------
    @property
    def sigma(self) -> DataFrame:
        return self._memo(
            "sigma",
            lambda: materialise(
                sigma.sigma_table(
                    self.backtest, self.abc_train, self.holdout.select("stock_code", "target_month", "model"), self.policy
                )
            ),
        )

    def policy_inputs(self):
        return inventory.policy_inputs(self.holdout, self.sigma, self.abc_train, BASELINE_IDS)

    @property
    def policy_rows(self) -> DataFrame:
        return self._memo("policy_rows", lambda: materialise(self.policy_inputs()[0]))

    @property
    def replay(self) -> DataFrame:
        return inventory.policy_replay(self.policy_rows, self.policy.z_options)

    @property
    def kpis(self) -> DataFrame:
        return self._memo("kpis", lambda: materialise(inventory.inventory_kpis(self.replay)))

    # Next month -----------------------------------------------------------
    @property
    def operational_target(self) -> str:
        return shift(self.split.operational_origin, 1)

    def operational_sigma(self, model: str = B2) -> DataFrame:
        targets = self.operational_features.select(
            "stock_code", F.col("target_month"), F.lit(model).alias("model")
        )
        bt = self.backtest.filter(F.col("model") == model)
        return sigma.sigma_table(bt, self.abc_train, targets, self.policy)

    def latest_baseline_forecast(self, model: str = B2) -> DataFrame:
        col = {"B1_last_month": "lag_1", "B2_ma3": "rolling_mean_3"}[model]
        return self.operational_features.select(
            "stock_code", F.greatest(F.col(col).cast("double"), F.lit(0.0)).alias("prediction")
        )

    def plan(self, run_id: str = "plan", model: str = B2) -> DataFrame:
        key = f"plan:{run_id}:{model}"
        return self._memo(
            key,
            lambda: materialise(
                inventory.inventory_plan(
                    self.panel,
                    self.operational_features,
                    self.latest_baseline_forecast(model),
                    self.operational_sigma(model),
                    self.abc_train,
                    self.split.operational_origin,
                    self.operational_target,
                    model,
                    run_id,
                    self.policy,
                    self.split.k,
                )
            ),
        )
