"""Test that multi-step jobs reuse shared intermediate results instead of recomputing them."""

import re
from unittest.mock import patch

from shelfcast.model import learner
from shelfcast.operators import horizon, rollup
from shelfcast.plans.evaluation import rolling_origin_backtest
from shelfcast.plans.history import SalesHistory, lines_after_changes, stored_lines
from shelfcast.plans.ledger import IncrementalExtract
from shelfcast.plans.lifecycle import retrain_and_promote
from shelfcast.plans.reports import saved_model_test_rows
from shelfcast.sources.files import Location
from shelfcast.sources.store import TableStore
from shelfcast.sources.tables import read_table
from shelfcast.streaming.demand import stream_forecast_refresh
from shelfcast.streaming.feed import FileFeed
from tests.support import SMALL, assert_same_rows, configured, get_final_plan


def spy_on(module, name):
    return patch.object(module, name, wraps=getattr(module, name))


def test_streaming_forecast_reuses_training_features(spark, seasonal_shop, tmp_path):
    (tmp_path / "feed").mkdir()
    options = {
        "settings": SMALL,
        "feed": FileFeed(tmp_path / "feed"),
        "model_dir": tmp_path / "model",
    }
    with spy_on(horizon, "with_outlook") as features_spy:
        initial_forecast = stream_forecast_refresh(spark, seasonal_shop, **options)
    assert features_spy.call_count == 1
    assert initial_forecast.count() > 0
    assert_same_rows(
        initial_forecast, stream_forecast_refresh(spark, seasonal_shop, **options)
    )


def test_keys_affected_by_batch_are_read_without_shuffle(spark, untidy_shop, tmp_path):
    extract = IncrementalExtract(SMALL.scope)
    store = TableStore(Location(spark, tmp_path))
    extract.open(store, stored_lines(spark, untidy_shop, SMALL.scope))
    affected_keys = extract.update(store, read_table(spark, untidy_shop, "sale_change"))
    assert "Exchange hashpartitioning" not in get_final_plan(affected_keys)


def capture_staged_rollups(job, spark, data_dir):
    with spy_on(rollup, "stage") as stage_spy:
        job(spark, data_dir, settings=SMALL)
    return [
        call.args[0] for call in stage_spy.call_args_list if call.args[1] == "rollup"
    ]


def test_retraining_shuffles_stored_lines_once_for_both_models(spark, seasonal_shop):
    (shared_rollup,) = capture_staged_rollups(retrain_and_promote, spark, seasonal_shop)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert re.search(
            r"ReusedExchange \[sale_id.*unit_price",
            get_final_plan(shared_rollup.select("*")),
        )


def test_combined_history_extraction_matches_separate_extractions(
    spark, untidy_shop, empty_shop
):
    for data_dir in (untidy_shop, empty_shop):
        for actual, read_lines in zip(
            SalesHistory.stored_and_current(spark, data_dir, SMALL),
            (stored_lines, lines_after_changes),
        ):
            expected = SalesHistory.of_lines(
                read_lines(spark, data_dir, SMALL.scope), SMALL
            )
            assert (actual.row_count, actual.latest_month) == (
                expected.row_count,
                expected.latest_month,
            )
            assert_same_rows(actual.panel, expected.panel)


def test_rolling_origin_fits_share_cluster_resources(spark, seasonal_shop):
    with spy_on(learner, "_fit_ensembles") as fit_spy:
        origin_count = rolling_origin_backtest(
            spark, seasonal_shop, settings=SMALL
        ).count()
    assert origin_count > 1
    assert [call.args[3:] for call in fit_spy.call_args_list] == [
        (origin_count,)
    ] * origin_count


def test_model_and_current_test_rows_share_one_rollup(spark, seasonal_shop):
    assert len(capture_staged_rollups(saved_model_test_rows, spark, seasonal_shop)) == 1
