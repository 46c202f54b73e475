"""Expressions for quantities and prices: cleaning, the model's log transform, and rounding."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count,
    expm1,
    lit,
    log1p,
    rint,
    shiftright,
    try_divide,
    when,
)

from shelfcast.schemas import PRICE

# An unscaled price fits in 60 bits, so each half can be summed over billions of rows without bigint overflow.
_HALF_BITS = 30


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so they do not propagate through sums."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return when(F.abs(value) < math.inf, value)


def to_log(value: Column) -> Column:
    """Return ``ln(1 + x)``, or null where it is undefined, such as a month in which returns exceed sales."""
    return log1p(finite_or_null(value))


def to_units(log_value: Column | str) -> Column:
    """Invert :func:`to_log` without clipping the result."""
    return expm1(log_value)


def round_hundredths(value: Column) -> Column:
    """Round to two decimal places, applying half-even rounding to the value scaled by 100."""
    return rint(value * 100) / 100


def whole_units(log_value: Column | str) -> Column:
    """Convert a log-scale forecast to an integer purchase quantity.

    Rounding to two decimals before taking the ceiling stops noise from adding a unit: 2.004 gives 2, 2.006 gives 3.
    """
    return ceil(round_hundredths(to_units(log_value)))


def mean_price(price: Column) -> Column:
    """Aggregate prices to their unweighted mean. The sum is exact, so the result is independent of row order.

    Unscaled values are summed as two integers, because a decimal sum of this precision is deserialized and
    reserialized for every row.
    """
    unscaled = (price * 10**PRICE.scale).cast("bigint")
    high_sum = F.sum(shiftright(unscaled, _HALF_BITS))
    low_sum = F.sum(unscaled.bitwiseAND(2**_HALF_BITS - 1))
    total = (high_sum.cast("decimal(19,0)") * 2**_HALF_BITS + low_sum) * lit(
        Decimal(1).scaleb(-PRICE.scale)
    )
    return try_divide(total.cast("double"), count(price))
