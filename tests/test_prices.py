"""Test that mean prices are exact without a decimal sum aggregation over the sales lines."""

import re
from decimal import Decimal

from pyspark.sql.functions import col

from shelfcast.functions.numbers import mean_price
from shelfcast.session import create_small_dataframe
from tests.support import get_final_plan, values

MAX_DECIMAL = "999999999999.999999"
DECIMAL_GROUPS = [
    [MAX_DECIMAL] * 50,
    [f"-{MAX_DECIMAL}"] * 50,
    [MAX_DECIMAL, "0.000001", f"-{MAX_DECIMAL}"],
    ["0.1", "0.2", "-1073.741825"],
]


def test_prices_are_summed_exactly_as_integers(spark):
    price_groups = [[*map(Decimal, group)] for group in DECIMAL_GROUPS]
    rows = [
        (group_id, price)
        for group_id, group in enumerate([*price_groups, []])
        for price in (*group, None)
    ]
    lines = create_small_dataframe(
        spark, rows, "number int, price decimal(18,6)"
    ).repartition(3)
    means = lines.groupBy("number").agg(mean_price(col("price")).alias("mean"))
    expected = [float(sum(group)) / len(group) for group in price_groups]
    assert values(means, "number", "mean") == list(enumerate([*expected, None]))
    assert not re.search(r"sum\(price", get_final_plan(means))
