"""Business rules and model settings, defined as frozen dataclasses with presets.

Derive variants with :func:`dataclasses.replace`, for example
``replace(PRODUCTION, scope=SalesScope(company_id=151))``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from decimal import Decimal
from itertools import product
from typing import Literal

from shelfcast.schemas import SERIES_KEYS, SERIES_ID_KEYS


@dataclass(frozen=True)
class SalesScope:
    """Filters that define which sale lines count as demand and which products are eligible for forecasting.

    Attributes:
        company_id: The company to forecast; ``None`` includes all companies.
        status_id: The status of an accepted sale; ``None`` for sources that have no status.
        price_floor: Lines priced at or below this are excluded as gifts or placeholders.
        history_start: The start date of the sales history, inclusive.
        min_months: The minimum number of distinct months with sales for a product to be eligible.
        by_raw_name: Group monthly rows by raw product name, instead of merging spellings that
            normalize to the same name. A series may then have multiple rows per month.
    """

    company_id: int | None = 150
    status_id: int | None = 19
    price_floor: Decimal = Decimal(1)
    history_start: date = date(2023, 1, 1)
    min_months: int = 6
    by_raw_name: bool = False

    def __post_init__(self) -> None:
        if self.min_months < 1:
            raise ValueError("min_months must be at least 1")


@dataclass(frozen=True)
class FeatureSpec:
    """Series key and feature engineering settings.

    Jobs that output ``lag_1``, ``roll_3`` or ``roll_6`` with a forecast require the spec to include those features.

    Attributes:
        by_name: Identify a product by id and name, so that a reused id starts a new series.
        lags: The offset of each lag feature, in rows.
        windows: The window size of each rolling mean, in preceding rows.
        smoothing: The prior weight, in rows, that shrinks a category's target encoding towards the global mean.
    """

    by_name: bool = True
    lags: tuple[int, ...] = (1, 3, 6)
    windows: tuple[int, ...] = (3, 6, 12)
    smoothing: float = 15.0

    def __post_init__(self) -> None:
        if any(num_rows < 1 for num_rows in (*self.lags, *self.windows)):
            raise ValueError("lags and windows must look at least one row back")
        if self.smoothing < 0:
            raise ValueError("smoothing must not be negative")

    @property
    def series_columns(self) -> tuple[str, ...]:
        return SERIES_KEYS if self.by_name else SERIES_ID_KEYS

    @property
    def category_columns(self) -> tuple[str, ...]:
        return (
            "company_id",
            "product_key" if self.by_name else "product_id",
            "branch_id",
            "warehouse_id",
        )

    @property
    def encoded_columns(self) -> tuple[str, ...]:
        return tuple(f"{column}_te" for column in self.category_columns)

    @property
    def history_columns(self) -> tuple[str, ...]:
        return (
            *(f"lag_{lag}" for lag in self.lags),
            *(f"roll_{window}" for window in self.windows),
        )

    @property
    def model_columns(self) -> tuple[str, ...]:
        """The model's input columns, in feature vector order."""
        return (
            "month",
            "year",
            *self.encoded_columns,
            *self.history_columns,
            "unit_price_log",
        )


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the gradient-boosted tree model."""

    trees: int = 100
    leaves: int = 31
    min_leaf_rows: int = 30
    learning_rate: float = 0.1
    bins: int = 255
    seed: int = 42

    @property
    def depth(self) -> int:
        """The minimum depth that allows ``leaves`` leaf nodes, since Spark grows trees level-wise."""
        return (self.leaves - 1).bit_length()


@dataclass(frozen=True)
class GridSearch:
    """Grid search settings for time series cross-validation. Ties go to the first candidate."""

    candidates: tuple[TreeSettings, ...]
    folds: int
    metric: Literal["mae", "r2"]

    def __post_init__(self) -> None:
        if not self.candidates or self.folds < 1:
            raise ValueError("a search needs at least one candidate and one fold")
        if self.metric not in ("mae", "r2"):
            raise ValueError(f"unknown metric {self.metric!r}")


def production_search(
    trees: int = 100,
    leaves: tuple[int, ...] = (31, 64, 127),
    min_leaf_rows: tuple[int, ...] = (30, 50, 100, 300, 400),
) -> GridSearch:
    """Build the monthly job's grid search: five folds, scored by mean absolute error."""
    grid = product(min_leaf_rows, leaves)
    return GridSearch(
        tuple(
            TreeSettings(trees, num_leaves, min_rows) for min_rows, num_leaves in grid
        ),
        folds=5,
        metric="mae",
    )


def backtest_search(
    trees: tuple[int, ...] = (500, 1000),
    leaves: tuple[int, ...] = (31, 64),
    min_leaf_rows: tuple[int, ...] = (20, 50),
    learning_rates: tuple[float, ...] = (0.01, 0.05),
) -> GridSearch:
    """Build the backtest grid search: three folds, scored by R2."""
    grid = product(learning_rates, min_leaf_rows, trees, leaves)
    return GridSearch(
        tuple(
            TreeSettings(num_trees, num_leaves, min_rows, lr)
            for lr, min_rows, num_trees, num_leaves in grid
        ),
        3,
        "r2",
    )


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for model quality warnings: the maximum train-test R2 gap and the minimum test R2."""

    max_gap: float = 0.15
    min_r2: float = 0.40


@dataclass(frozen=True)
class Settings:
    """Top-level job configuration.

    Attributes:
        split_date: The first day of the test period; earlier months form the training set.
        recency_months: A series is forecast if it has sales in the latest month or up to this many months earlier.
        learner: The hyperparameters for jobs that train without tuning.
        search: The candidates and folds for jobs that tune hyperparameters.
        half_life: The exponential smoothing half-life, in rows of a series.
        missing_name: The placeholder for missing product names in purchase lists.
        parallel_fits: The number of models or cross-validation folds to fit concurrently.
    """

    scope: SalesScope = SalesScope()
    features: FeatureSpec = FeatureSpec()
    split_date: date = date(2025, 1, 1)
    recency_months: int = 4
    learner: TreeSettings = TreeSettings()
    search: GridSearch = production_search()
    quality: QualityThresholds = QualityThresholds()
    half_life: float = 6.0
    missing_name: str = "SIN NOMBRE"
    parallel_fits: int = 10


PRODUCTION = Settings()
BACKTEST = Settings(
    scope=SalesScope(company_id=None),
    features=FeatureSpec(by_name=False),
    learner=TreeSettings(trees=500, min_leaf_rows=20, learning_rate=0.05),
    search=backtest_search(),
)

# Presets for exploring new data only; no job uses them by default. They use the same rows, features
# and folds, but with small ensembles and two candidates.
QUICK_TREES = 5
QUICK = replace(
    PRODUCTION,
    learner=replace(PRODUCTION.learner, trees=QUICK_TREES),
    search=production_search(QUICK_TREES, leaves=(31,), min_leaf_rows=(30, 100)),
)
QUICK_BACKTEST = replace(
    BACKTEST,
    learner=replace(BACKTEST.learner, trees=QUICK_TREES),
    search=backtest_search((QUICK_TREES,), leaves=(31,), learning_rates=(0.05,)),
)
