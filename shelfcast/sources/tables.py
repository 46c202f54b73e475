"""Readers for input tables at ``<data_dir>/<name>.parquet``, and writers for plain Parquet outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schemas
from shelfcast.sources.files import Location, PathName, publishing

TABLE_SCHEMAS = {
    "sale_header": schemas.SALE_HEADER_SCHEMA,
    "sale_detail": schemas.SALE_DETAIL_SCHEMA,
    "sale_change": schemas.SALE_CHANGE_SCHEMA,
    "sales_export": schemas.SALES_EXPORT_SCHEMA,
    "export_file": schemas.EXPORT_FILE_SCHEMA,
    "saved_model": schemas.SAVED_MODEL_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: PathName, name: str) -> DataFrame:
    """Read a Parquet file or folder, validate its schema, and select the declared columns."""
    path = (Location(spark, data_dir) / f"{name}.parquet").require()
    return schemas.conform_to_schema(
        spark.read.parquet(str(path)), TABLE_SCHEMAS[name], name
    )


def read_sales(spark: SparkSession, data_dir: PathName) -> tuple[DataFrame, DataFrame]:
    """Read the sale header and sale detail tables."""
    return read_table(spark, data_dir, "sale_header"), read_table(
        spark, data_dir, "sale_detail"
    )


def write_table(
    df: DataFrame, folder: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back."""
    df.write.parquet(str(folder), partitionBy=list(partition_by))
    return _read_back(df, folder)


def publish_table(
    df: DataFrame, target: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`write_table`, but replace any existing table at ``target``."""
    with publishing(target) as staging_folder:
        df.write.parquet(str(staging_folder), partitionBy=list(partition_by))
    return _read_back(df, target)


def _read_back(df: DataFrame, folder: Location) -> DataFrame:
    stored_df = df.sparkSession.read.schema(df.schema).parquet(str(folder))
    # Spark puts partition columns last, so restore the original column order.
    return (
        stored_df if stored_df.columns == df.columns else stored_df.select(*df.columns)
    )
