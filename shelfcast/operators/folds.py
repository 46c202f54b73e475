"""Expanding-window cross-validation folds over time-ordered rows.

Spark's ``CrossValidator`` trains each fold on all the others, including later ones, which would leak
future data into a forecasting model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, when

from shelfcast.errors import NotEnoughHistory
from shelfcast.operators.features import tiebreak_columns
from shelfcast.operators.ordering import add_row_position
from shelfcast.settings import FeatureSpec


@dataclass(frozen=True)
class FoldPlan:
    """Fold boundaries over ``rows`` row positions.

    The last ``folds`` equal-sized blocks are the validation sets. Each fold trains on all rows before its block.
    """

    rows: int
    folds: int

    def __post_init__(self) -> None:
        if self.rows <= self.folds:
            raise NotEnoughHistory(
                f"{self.folds} folds need {self.folds + 1} training rows; found {self.rows}"
            )

    @property
    def valid_rows(self) -> int:
        return self.rows // (self.folds + 1)

    def train_rows(self, fold: int) -> int:
        return self.rows - (self.folds - fold) * self.valid_rows

    def valid_fold(self, position: Column) -> Column:
        """Return the validation fold for a row position, or null for the initial training-only rows."""
        offset = position - self.train_rows(0)
        return when(offset >= 0, floor(offset / self.valid_rows)).cast("int")


def time_order_columns(df: DataFrame, spec: FeatureSpec) -> list[str]:
    """Return sort columns that define a total order on feature rows: by month, then by series."""
    return ["month_start", *spec.category_columns, *tiebreak_columns(df)]


def assign_folds(
    train_df: DataFrame, spec: FeatureSpec, folds: int
) -> tuple[DataFrame, FoldPlan]:
    """Add ``row_position`` and ``valid_fold``. Folds are split by row count, so a month may span a fold boundary."""
    indexed_df, row_count = add_row_position(
        train_df, time_order_columns(train_df, spec)
    )
    plan = FoldPlan(row_count, folds)
    return (
        indexed_df.withColumn("valid_fold", plan.valid_fold(col("row_position"))),
        plan,
    )
