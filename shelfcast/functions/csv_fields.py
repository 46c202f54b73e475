"""Strict parsing of single-line CSV records.

Spark's CSV reader silently repairs malformed quoting. Malformed uploads must be rejected with a reason
instead, so their lines are validated and split with these expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive quantifiers
# keep matching linear and prevent stack overflows on long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

# Digit limits ensure that IDs fit in a bigint and numbers fit in a decimal(18,6).
_ID_PATTERN = r"\A\d{1,18}\z"
_NUMBER_PATTERN = r"\A-?\d{1,12}(?:\.\d{1,6})?\z"


def split_record(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), quoted_fields
    )


def field_value(field: Column) -> Column:
    """Unquote a field from :func:`split_record`. Return null for an empty field, quoted or not."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def is_id(text: Column) -> Column:
    return text.rlike(_ID_PATTERN)


def is_number(text: Column) -> Column:
    return text.rlike(_NUMBER_PATTERN)
