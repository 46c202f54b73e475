"""Tests that jobs covering only historical periods do not compute features for a future month."""

from shelfcast.operators import horizon
from shelfcast.plans import backfill, training
from shelfcast.plans.history import SalesHistory
from tests.support import SMALL, assert_same_rows
from tests.test_repeated_work import spy_on


def test_fit_and_score_skips_future_month_features(spark, untidy_shop):
    with spy_on(horizon, "with_outlook") as outlook_spy:
        scored_df = training.fit_and_score(spark, untidy_shop, settings=SMALL)
    assert not outlook_spy.called
    history = SalesHistory.stored(spark, untidy_shop, SMALL)
    assert_same_rows(
        scored_df, history.fit().score(history.examples).select(scored_df.columns)
    )


def test_backfill_training_skips_future_month_features(spark, seasonal_shop):
    with spy_on(horizon, "with_outlook") as outlook_spy:
        assert (
            backfill.forecast_backfill(spark, seasonal_shop, settings=SMALL).count() > 0
        )
    assert not outlook_spy.called
