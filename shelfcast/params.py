"""Typed parameters of the planning chain.

Every operator takes its parameters as arguments; these frozen dataclasses
carry the defaults of the gift-ware ledger the library was built for. A user
with another calendar or policy passes their own instances.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Model identifiers, in the order reports list them.
B1 = "B1_last_month"
B2 = "B2_ma3"
B3 = "B3_seasonal_naive"
M1 = "M1_linear"
M2 = "M2_gbm_poisson"
M3 = "M3_gbm_squared"
M4 = "M4_gbm_absolute"
BASELINE_IDS = (B1, B2, B3)
LEARNED_IDS = (M1, M2, M3, M4)
MODEL_IDS = (B1, B2, B3, M1, M2, M3, M4)

# The fifteen model inputs, in design-matrix order.
FEATURE_COLUMNS = (
    "lag_1",
    "lag_2",
    "lag_3",
    "rolling_mean_3",
    "rolling_mean_6",
    "rolling_median_6",
    "rolling_std_3",
    "rolling_max_6",
    "nonzero_months_6",
    "months_since_last_sale",
    "product_age_months",
    "invoice_count_lag_1",
    "avg_unit_price_lag_1",
    "target_month_of_year",
    "target_quarter",
)


@dataclass(frozen=True)
class Calendar:
    """Months of the data set: first month, last full month and the partial month."""

    first_month: str = "2021-03"
    last_full_month: str = "2023-02"
    partial_month: str = "2023-03"


@dataclass(frozen=True)
class CleaningRules:
    """Rules that turn raw ledger lines into gross-demand sale lines."""

    cancellation_prefixes: tuple[str, ...] = ("C",)
    adjustment_prefixes: tuple[str, ...] = ("A",)
    min_quantity: float = 0.0
    min_price: float = 0.0
    # A product code is five digits with up to two letters, or a DCGS code.
    product_pattern: str = r"^[0-9]{5}[A-Z]{0,2}$"
    product_prefix: str = "DCGS"
    duplicate_row_share_warn: float = 0.015
    duplicate_unit_share_warn: float = 0.01
    abnormal_quantity: int = 5000
    excluded_status: str = "confirmed"


@dataclass(frozen=True)
class SplitConfig:
    """Feature target range, temporal splits and the back-test origins."""

    k: int = 6
    first_target: str = "2021-06"
    last_target: str = "2023-02"
    train: tuple[str, str] = ("2021-06", "2022-08")
    validation: tuple[str, str] = ("2022-04", "2022-08")
    holdout: tuple[str, str] = ("2022-09", "2023-02")
    origins: tuple[str, str] = ("2021-08", "2023-01")
    operational_origin: str = "2023-02"
    quarter_origins: tuple[str, str] = ("2021-09", "2022-12")  # every third month
    seed: int = 42


@dataclass(frozen=True)
class PolicyConfig:
    """Safety-stock policy and the robust sigma rules."""

    z: float = 1.645
    z_options: tuple[float, ...] = (1.28, 1.645, 2.05)
    mad_scale: float = 1.4826
    min_residuals: int = 6
    abc_a: float = 0.80
    abc_b: float = 0.95
    high_uncertainty_ratio: float = 1.0


@dataclass(frozen=True)
class GateConfig:
    """Champion-selection gates."""

    max_abs_bias: float = 0.10
    month_bias_report: float = 0.25
    tie_points: float = 1.0
    meaningful_points: float = 2.0
    fill_rate_tolerance: float = 0.01
    tie_order: tuple[str, ...] = (M2, M3, M1, M4, B2, B1, B3)


@dataclass(frozen=True)
class BoostParams:
    """One boosted-tree setting: learning rate, leaves and number of trees."""

    learning_rate: float
    num_leaves: int
    n_trees: int

    @property
    def max_depth(self) -> int:
        # MLlib bounds depth, not leaves: 15 / 31 / 63 leaves are full trees of depth 4 / 5 / 6.
        depth = 1
        while (2 ** (depth + 1)) - 1 <= self.num_leaves:
            depth += 1
        return max(depth, 1)


@dataclass(frozen=True)
class ModelParams:
    """Fixed settings of the learned candidates."""

    poisson: BoostParams = field(default_factory=lambda: BoostParams(0.03, 31, 200))
    squared: BoostParams = field(default_factory=lambda: BoostParams(0.03, 15, 200))
    absolute: BoostParams = field(default_factory=lambda: BoostParams(0.05, 15, 100))
    max_bins: int = 32
    seed: int = 42
    grid_rates: tuple[float, ...] = (0.03, 0.05, 0.1)
    grid_leaves: tuple[int, ...] = (15, 31, 63)
    grid_trees: tuple[int, ...] = (100, 200, 400)

    def for_model(self, model: str) -> BoostParams:
        return {M2: self.poisson, M3: self.squared, M4: self.absolute}[model]
