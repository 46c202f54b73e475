"""Shared pipeline steps that load the stored tables and build the training and forecast inputs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from shelfcast.functions.dates import date_literal
from shelfcast.model.bundle import ModelStore
from shelfcast.model.forecaster import (
    AccuracyMetrics,
    Forecaster,
    fit_forecaster,
    tune_forecaster,
)
from shelfcast.operators import horizon
from shelfcast.operators.changes import get_current_lines
from shelfcast.operators.features import (
    TEST,
    TRAIN,
    add_features,
    add_row_features,
    all_not_null,
    drop_nulls_and_split,
)
from shelfcast.operators.rollup import (
    MonthlyExtract,
    demand_lines,
    is_line_in_scope,
    join_sales_in_scope,
    join_sale_lines,
    monthly_extract,
    build_monthly_extracts,
    monthly_rollup,
    rollup_keys,
)
from shelfcast.schemas import PREDICTION
from shelfcast.settings import SalesScope, Settings
from shelfcast.sources.files import Location, PathName
from shelfcast.sources.scratch import ObservedTable, resolve_output_folder, stage
from shelfcast.sources.tables import read_sales, read_table


def load_sale_lines(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Load all stored sale lines joined to their headers."""
    return join_sale_lines(*read_sales(spark, data_dir))


def stored_lines(
    spark: SparkSession, data_dir: PathName, scope: SalesScope
) -> DataFrame:
    """Load the stored sale lines that are in scope."""
    return join_sales_in_scope(*read_sales(spark, data_dir), scope).where(
        is_line_in_scope(scope)
    )


def lines_after_changes(
    spark: SparkSession, data_dir: PathName, scope: SalesScope
) -> DataFrame:
    """Load the in-scope sale lines with the change feed applied."""
    changes_df = read_table(spark, data_dir, "sale_change")
    return get_current_lines(*read_sales(spark, data_dir), changes_df, scope).where(
        is_line_in_scope(scope)
    )


def load_demand_lines(
    spark: SparkSession, data_dir: PathName, scope: SalesScope
) -> DataFrame:
    """Load the stored in-scope lines that reference a product, with their month and normalized product name."""
    return demand_lines(stored_lines(spark, data_dir, scope), scope)


def load_monthly_rollup(
    spark: SparkSession, data_dir: PathName, scope: SalesScope
) -> DataFrame:
    """Aggregate the stored sales by month, including rarely sold products."""
    return monthly_rollup(load_demand_lines(spark, data_dir, scope), rollup_keys(scope))


def load_monthly_extract(
    spark: SparkSession, data_dir: PathName, scope: SalesScope
) -> MonthlyExtract:
    """Build the monthly extract from the stored sales."""
    return monthly_extract(stored_lines(spark, data_dir, scope), scope)


class SalesHistory:
    """A monthly sales panel and the datasets lazily derived from it."""

    def __init__(self, panel: DataFrame, settings: Settings) -> None:
        self.panel = panel
        self.settings = settings

    @classmethod
    def of_extract(cls, extract: MonthlyExtract, settings: Settings) -> SalesHistory:
        history = cls(extract.rows, settings)
        history.row_count, history.latest_month = (
            extract.row_count,
            extract.latest_month,
        )
        return history

    @classmethod
    def of_lines(cls, lines_df: DataFrame, settings: Settings) -> SalesHistory:
        return cls.of_extract(monthly_extract(lines_df, settings.scope), settings)

    @classmethod
    def stored(
        cls, spark: SparkSession, data_dir: PathName, settings: Settings
    ) -> SalesHistory:
        return cls.of_extract(
            load_monthly_extract(spark, data_dir, settings.scope), settings
        )

    @classmethod
    def stored_and_current(
        cls, spark: SparkSession, data_dir: PathName, settings: Settings
    ) -> list[SalesHistory]:
        """Return the histories before and after applying the change feed, shuffling the stored lines only once."""
        scope = settings.scope
        versions = [
            stored_lines(spark, data_dir, scope),
            lines_after_changes(spark, data_dir, scope),
        ]
        return [
            cls.of_extract(extract, settings)
            for extract in build_monthly_extracts(versions, scope)
        ]

    @cached_property
    def row_count(self) -> int:
        return self.panel.count()

    @cached_property
    def latest_month(self) -> date | None:
        return horizon.latest_month(self.panel)

    @property
    def features(self) -> DataFrame:
        return add_features(self.panel, self.settings.features)

    @property
    def complete_rows(self) -> DataFrame:
        """The feature rows without nulls, labeled with their ``split``. Intended for single-pass jobs."""
        return drop_nulls_and_split(self.features, self.settings.split_date)

    @property
    def examples(self) -> DataFrame:
        """:attr:`complete_rows`, staged because training makes multiple passes."""
        return self._staged_examples[0]

    @property
    def example_count(self) -> int:
        return self._staged_examples[1]

    @cached_property
    def _staged_examples(self) -> tuple[DataFrame, int]:
        """Stage the examples along with each series' last row, so forecasting avoids a second window pass."""
        is_complete = all_not_null(
            self._windowed.drop(horizon.NEXT_FEATURES_COLUMN).columns
        )
        observed = ObservedTable(
            self._windowed.where(is_complete | isnotnull(horizon.NEXT_FEATURES_COLUMN)),
            rows=count_if(is_complete),
        )
        self._windowed = stage(observed.table, "examples")
        return (
            drop_nulls_and_split(
                self._windowed.drop(horizon.NEXT_FEATURES_COLUMN),
                self.settings.split_date,
            ),
            observed["rows"],
        )

    @cached_property
    def _windowed(self) -> DataFrame:
        spec = self.settings.features
        return horizon.with_outlook(add_row_features(self.panel, spec), spec)

    @property
    def train(self) -> DataFrame:
        return self.examples.where(col("split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.examples.where(col("split") == TEST)

    @property
    def placeholders(self) -> DataFrame:
        """One next-month placeholder row per recently sold series."""
        spec = self.settings.features
        latest_month = date_literal(self.latest_month)
        return horizon.placeholders(
            self.panel, spec, latest_month, self.settings.recency_months
        )

    @property
    def upcoming(self) -> DataFrame:
        """Next month's features for every recently sold series."""
        spec = self.settings.features
        latest_month = date_literal(self.latest_month)
        return horizon.select_next_month_features(
            self._windowed, spec, latest_month, self.settings.recency_months
        )

    def forecast(self, get_model: Callable[[], Forecaster]) -> DataFrame:
        """Forecast next month per series. An empty history returns no rows and does not call ``get_model``."""
        if self.latest_month is None:
            column_types = {
                "date": "date",
                PREDICTION: "double",
                "predicted_quantity": "bigint",
            }
            forecast_df = self.panel.withColumns(
                {name: lit(None).cast(dtype) for name, dtype in column_types.items()}
            )
        else:
            forecast_df = get_model().forecast(self.upcoming)
        return forecast_df.select(
            "date",
            *self.settings.features.series_columns,
            PREDICTION,
            "predicted_quantity",
        )

    def fit(self) -> Forecaster:
        """Fit a model on the training period without hyperparameter tuning."""
        return fit_forecaster(self.train, self.settings)

    def model(self, model_dir: PathName | None) -> Forecaster:
        """Load the model from ``model_dir``, which must contain one. If ``None``, fit a model without saving it."""
        return self.fit() if model_dir is None else self.saved_model(model_dir)

    def adopt(self, loaded_model: Forecaster) -> Forecaster:
        """Prepare a loaded model to score this history, rebuilding its encodings if they are missing."""
        return loaded_model.ready_for(self.settings, lambda: self.train)

    def fit_and_save(self, model_store: ModelStore) -> Forecaster:
        """Fit a model without tuning, evaluate it, and save it with its metrics."""
        model = self.fit()
        model = model.with_metrics(model.measure(self.examples))
        model_store.save(model)
        return model

    def tune_and_save(self, model_store: ModelStore) -> AccuracyMetrics:
        """Tune hyperparameters, refit the best model, save it with its metrics, and return the metrics."""
        model, _ = tune_forecaster(self.train, self.settings)
        metrics = model.measure(self.examples)
        model_store.save(model.with_metrics(metrics))
        return metrics

    def search(self, metric_name: str, model_dir: PathName | None) -> DataFrame:
        """Tune on ``metric_name`` and return all scores. Save the refitted best model if ``model_dir`` is given."""
        spark = self.panel.sparkSession
        settings = self.settings
        model, search_result = tune_forecaster(
            self.train,
            replace(settings, search=replace(settings.search, metric=metric_name)),
        )
        metrics = model.measure(self.examples)
        if model_dir is not None:
            ModelStore(Location(spark, model_dir)).save(model.with_metrics(metrics))
        return search_result.table(spark)

    def saved_model(self, model_dir: PathName | None) -> Forecaster:
        """Load the model from ``model_dir``, which must contain one. If ``None``, fit and save a model first."""
        model_store = ModelStore(
            resolve_output_folder(self.panel.sparkSession, model_dir)
        )
        if model_dir is None:
            self.fit_and_save(model_store)
        return self.adopt(model_store.load())


class TrainingHistory(SalesHistory):
    """A history for fitting and scoring that stages its examples without next month's features.

    This halves the number of window frames, but forecasting from it would require sorting the series again.
    """

    @cached_property
    def _staged_examples(self) -> tuple[DataFrame, int]:
        observed = ObservedTable(self.features.dropna(), rows=count("*"))
        return (
            drop_nulls_and_split(
                stage(observed.table, "examples"), self.settings.split_date
            ),
            observed["rows"],
        )
