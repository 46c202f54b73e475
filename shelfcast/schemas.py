"""Column groups, input schemas and schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shelfcast.errors import SchemaError

SITE_KEYS = ("company_id", "branch_id", "warehouse_id")
COMPANY_PRODUCT_KEYS = ("company_id", "product_id")
SERIES_ID_KEYS = (*SITE_KEYS, "product_id")
SERIES_KEYS = (*SERIES_ID_KEYS, "product_name")
SERIES_MONTH_ID_KEYS = ("month_start", *SERIES_ID_KEYS)
SERIES_MONTH_KEYS = ("month_start", *SERIES_KEYS)
MEASURES = ("quantity", "unit_price")

LABEL = "quantity_log"
PREDICTION = "prediction_log"

ID = COUNT = LongType()
DATE = DateType()
STRING = StringType()
DOUBLE = DoubleType()
PRICE = DecimalType(18, 6)
TIMESTAMP_NTZ = TimestampNTZType()


def record(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SITE_FIELDS = dict.fromkeys(SITE_KEYS, ID)
SERIES_FIELDS = {**_SITE_FIELDS, "product_id": ID, "product_name": STRING}
_SALE_FIELDS = {"created_at": TIMESTAMP_NTZ, **_SITE_FIELDS, "status_id": IntegerType()}
_ITEM_FIELDS = {
    "product_id": ID,
    "product_name": STRING,
    "quantity": DOUBLE,
    "unit_price": PRICE,
}

SALE_HEADER_SCHEMA = record(sale_id=ID, **_SALE_FIELDS)
SALE_DETAIL_SCHEMA = record(sale_detail_id=ID, sale_id=ID, **_ITEM_FIELDS)
SALE_CHANGE_SCHEMA = record(
    change_id=ID,
    sale_id=ID,
    change_type=STRING,
    changed_at=TIMESTAMP_NTZ,
    **_SALE_FIELDS,
    details=ArrayType(record(sale_detail_id=ID, **_ITEM_FIELDS)),
)
SALE_LINE_SCHEMA = record(created_at=TIMESTAMP_NTZ, **_SITE_FIELDS, **_ITEM_FIELDS)
SALES_EXPORT_SCHEMA = record(
    create_date=STRING, **_SITE_FIELDS, product_id=ID, quantity=DOUBLE, unit_price=PRICE
)
MONTHLY_PANEL_SCHEMA = record(
    month_start=DATE, **SERIES_FIELDS, quantity=DOUBLE, unit_price=DOUBLE
)
EXPORT_FILE_SCHEMA = record(file_name=STRING, csv_text=STRING)

# Evaluation metrics saved with a model. Legacy models have only the three unprefixed metrics.
MODEL_METRICS_SCHEMA = record(
    **{
        prefix + metric: DOUBLE
        for prefix in ("train_", "test_", "")
        for metric in ("mae", "rmse", "r2")
    }
)
SAVED_MODEL_SCHEMA = record(
    model_id=ID,
    company_id=ID,
    saved_at=TIMESTAMP_NTZ,
    has_encodings=BooleanType(),
    last_metrics=MODEL_METRICS_SCHEMA,
)

# A persisted forecast, with its main explanatory features.
ISSUED_FORECAST_SCHEMA = record(
    date=DATE,
    **SERIES_FIELDS,
    unit_price=DOUBLE,
    lag_1=DOUBLE,
    roll_6=DOUBLE,
    predicted_quantity=COUNT,
)

# Column names used by the point-of-sale (POS) system in its database and CSV headers.
POS_COLUMN_NAMES = {
    "sale_detail_id": "IdSaleDetails",
    "sale_id": "IdSale",
    "status_id": "IdStatus",
    "created_at": "CreateDate",
    "company_id": "IdCompany",
    "branch_id": "IdBranchCompany",
    "warehouse_id": "IdWarehouse",
    "product_id": "IdProduct",
    "product_name": "NameProduct",
    "quantity": "Quantity",
    "unit_price": "UnitPrice",
}


def conform_to_schema(df: DataFrame, schema: StructType, input_name: str) -> DataFrame:
    """Select the columns of ``schema`` from ``df`` and cast them to their declared types.

    Compatible types, such as ``int`` ids or ``double`` prices, are cast. Missing or incompatible columns
    raise a single :class:`SchemaError` that lists all validation errors for ``input_name``.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors, columns = [], []
    for field in schema:
        actual = actual_types.get(field.name)
        expected = field.dataType
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif not _is_convertible(actual, expected):
            errors.append(
                f"column {field.name} is {actual.simpleString()}, not {expected.simpleString()}"
            )
        else:
            columns.append(
                field.name if actual == expected else col(field.name).cast(expected)
            )
    if errors:
        raise SchemaError(f"{input_name}: {'; '.join(errors)}")
    return df.select(*columns)


def _is_convertible(actual: DataType, expected: DataType) -> bool:
    if isinstance(expected, IntegralType):
        return isinstance(actual, IntegralType) or (
            isinstance(actual, DecimalType) and actual.scale == 0
        )
    if isinstance(expected, NumericType):
        return isinstance(actual, NumericType)
    if isinstance(expected, TimestampNTZType):
        return isinstance(actual, (TimestampNTZType, TimestampType, DateType))
    if isinstance(expected, ArrayType):
        return isinstance(actual, ArrayType) and _is_convertible(
            actual.elementType, expected.elementType
        )
    if isinstance(expected, StructType):
        # Structs are cast by position, so field names and order must match.
        return (
            isinstance(actual, StructType)
            and actual.names == expected.names
            and all(
                _is_convertible(actual[field.name].dataType, field.dataType)
                for field in expected
            )
        )
    return actual == expected
