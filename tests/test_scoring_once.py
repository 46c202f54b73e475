"""Test that a job encodes and scores each example only once for its reports."""

from shelfcast.plans import evaluation
from tests.support import SMALL, get_final_plan


def test_holdout_evaluation_joins_each_encoding_once(spark, seasonal_shop):
    plan = get_final_plan(
        evaluation.holdout_evaluate(spark, seasonal_shop, settings=SMALL)
    )
    assert plan.count("LeftOuter") == len(SMALL.features.category_columns)
