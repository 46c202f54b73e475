"""Tests that batch and streaming CDC results are unaffected by ordering, duplicates, batch boundaries and restarts."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.errors import ShelfcastError
from shelfcast.model.bundle import ModelStore
from shelfcast.plans import refresh, refresh_sql
from shelfcast.plans.history import SalesHistory, lines_after_changes
from shelfcast.settings import PRODUCTION, SalesScope
from shelfcast.sources.files import Location
from shelfcast.sources.store import TableStore
from shelfcast.streaming import demand, final_states_sql, sales, uploads
from shelfcast.streaming.feed import FileFeed
from tests import shops
from tests.shops import UPLOAD_HEADER, SalesDataBuilder, make_line_item, write_rows
from tests.support import SMALL, assert_same_rows, read_folder_contents, run_sql, values


def make_shop_with_change_batches():
    """Build a sales dataset and three change batches containing out-of-order and duplicate events.

    Product 1 drops to five months of history, product 2 reaches six, and product 3 has one month corrected and one moved.
    """
    builder = SalesDataBuilder()
    sale_ids = {
        (product, month): builder.sell(
            date(2024, month, 9), make_line_item(product, quantity=month)
        )
        for product, num_months in ((1, 6), (2, 5), (3, 9))
        for month in range(1, num_months + 1)
    }
    stale_update = builder.change(
        sale_ids[1, 6], date(2024, 6, 9), make_line_item(1, quantity=99)
    )
    final_delete = builder.delete(sale_ids[1, 6])
    backdated_insert = builder.change(
        None,
        date(2023, 5, 1),
        make_line_item(2),
        make_line_item(2),
        make_line_item(2, None),
    )
    bad_update = builder.change(
        sale_ids[3, 2],
        date(2024, 2, 9),
        make_line_item(3, quantity=1e300),
        make_line_item(3, quantity=0.1),
    )
    correction = builder.change(
        sale_ids[3, 2], date(2024, 2, 9), make_line_item(3, quantity=0.1)
    )
    superseded_delete = builder.delete(sale_ids[3, 4])
    move_update = builder.change(
        sale_ids[3, 4], date(2024, 12, 1), make_line_item(3), warehouse_id=None
    )
    return builder, [
        [final_delete, bad_update, superseded_delete],
        [stale_update, backdated_insert, bad_update],
        [move_update, correction, final_delete, stale_update],
    ]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (refresh.merge_sale_changes, refresh_sql.MERGED_LINES),
        (refresh.refresh_features, refresh_sql.CURRENT_FEATURES),
    ],
    ids=["sales", "features"],
)
def test_incremental_refresh_matches_full_rebuild_after_each_batch(
    spark, tmp_path, job, sql
):
    (builder, batches), cumulative_changes = make_shop_with_change_batches(), []
    for batch_id, batch in enumerate(batches):
        builder.rows["sale_change"] = batch
        input_dir = builder.write(tmp_path / f"batch-{batch_id}")
        input_snapshot = read_folder_contents(input_dir)
        result_df = job(spark, input_dir, output_dir=tmp_path / "out")
        builder.rows["sale_change"] = cumulative_changes = cumulative_changes + batch
        assert_same_rows(
            result_df, run_sql(sql, builder.write(tmp_path / f"so-far-{batch_id}"))
        )
        assert read_folder_contents(input_dir) == input_snapshot


def test_reapplying_changes_is_idempotent(spark, tmp_path):
    input_dir = make_shop_with_change_batches()[0].write(tmp_path / "in")
    first_df = refresh.refresh_monthly_panel(spark, input_dir, output_dir=tmp_path)
    assert set(values(first_df, "product_id", "is_new")) == {
        (2, True),
        (3, False),
        (3, True),
    }
    rerun_df = refresh.refresh_monthly_panel(spark, input_dir, output_dir=tmp_path)
    assert rerun_df.where("is_new OR NOT previous_quantity <=> quantity").isEmpty()
    assert_same_rows(
        *(df.drop("is_new", "previous_quantity") for df in (rerun_df, first_df))
    )

    other_company_settings = replace(PRODUCTION, scope=SalesScope(company_id=151))
    with pytest.raises(ShelfcastError, match="use a new folder"):
        refresh.refresh_monthly_panel(
            spark, input_dir, settings=other_company_settings, output_dir=tmp_path
        )


def run_stream_with_restarts(monkeypatch, run_stream):
    """Inject a failure just before the second micro-batch commits, then just after, then run to completion."""
    original_commit = TableStore.commit
    for fail_after_commit in (False, True):

        def failing_commit(store, fail_after_commit=fail_after_commit):
            should_fail = store.notes.get("batch_id") == 1
            if fail_after_commit or not should_fail:
                original_commit(store)
            if should_fail:
                raise ZeroDivisionError

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="ZeroDivisionError"
        ):
            patch.setattr(TableStore, "commit", failing_commit)
            run_stream()
    return run_stream()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (sales.stream_sale_changes, final_states_sql.SALE_STATES),
        (sales.stream_late_changes, final_states_sql.LATE_CHANGES),
        (demand.stream_monthly_rollup, final_states_sql.FEED_ROLLUP),
        (demand.stream_eligible_products, final_states_sql.ELIGIBILITY_CHANGES),
    ],
    ids=["states", "late", "rollup", "eligibility"],
)
def test_stream_applies_changes_exactly_once_across_restarts(
    spark, tmp_path, monkeypatch, job, sql
):
    builder, batches = make_shop_with_change_batches()
    input_dir = builder.write(tmp_path / "in")
    feed = FileFeed(tmp_path / "feed", files_per_batch=1)
    for batch_id, batch in enumerate(batches):
        write_rows(batch, "sale_change", feed.folder / f"{batch_id}.parquet")
    result_df = run_stream_with_restarts(
        monkeypatch, lambda: job(spark, input_dir, feed=feed, output_dir=tmp_path)
    )
    assert_same_rows(result_df, run_sql(sql, input_dir))


def test_uploads_are_deduplicated_across_batches_and_restarts(
    spark, tmp_path, monkeypatch
):
    builder = SalesDataBuilder()
    line = "2024-01-05,150,1,1,7,tea,2,3"
    first_csv = "\n".join([UPLOAD_HEADER, line, line, "cut off"])
    second_csv = "\n".join([UPLOAD_HEADER, line + "0"])
    feed = FileFeed(tmp_path / "feed", files_per_batch=1)
    for batch_id, texts in enumerate(
        [[first_csv, first_csv], [second_csv, "no header"], [first_csv, second_csv]]
    ):
        write_rows(
            [builder.upload(text) for text in texts],
            "export_file",
            feed.folder / f"{batch_id}.parquet",
        )

    def run_stream():
        return uploads.stream_export_files(spark, "", feed=feed, output_dir=tmp_path)

    assert values(
        run_stream_with_restarts(monkeypatch, run_stream),
        "line_count",
        "quantity",
        "unit_price",
    ) == [(3, 6, 12)]
    quarantine_df = TableStore(Location(spark, tmp_path / "live_uploads")).read(
        uploads.QUARANTINE
    )
    assert values(quarantine_df, "reason", "raw_line") == [
        ("bad_header", "no header"),
        ("field_count", "cut off"),
    ]


@pytest.mark.parametrize(
    "job",
    [
        sales.stream_sale_changes,
        demand.stream_monthly_rollup,
        uploads.stream_export_files,
    ],
)
def test_empty_feed_returns_empty_table(spark, tmp_path_factory, job):
    assert job(spark, "", feed=FileFeed(tmp_path_factory.mktemp("feed"))).isEmpty()


def test_streaming_forecast_matches_batch_forecast_with_same_model(spark, tmp_path):
    builder = shops.make_seasonal_dataset()
    feed = FileFeed(tmp_path / "feed")
    new_month_batch = list(builder.rows["sale_change"])
    new_product_sale_ids = [
        line["sale_id"]
        for line in builder.rows["sale_detail"]
        if line["product_id"] == 35
    ]
    # Within the same forecast month, one product becomes ineligible and a discontinued one sells again.
    same_month_batch = [
        *map(builder.delete, new_product_sale_ids[:5]),
        builder.change(None, "2025-12-24", make_line_item(34, "discontinued", 70)),
    ]

    for batch_id, (batch, cumulative_changes) in enumerate(
        [
            (new_month_batch, new_month_batch),
            (same_month_batch, new_month_batch + same_month_batch),
        ]
    ):
        write_rows(batch, "sale_change", feed.folder / f"{batch_id}.parquet")
        builder.rows["sale_change"] = cumulative_changes
        input_dir = builder.write(tmp_path / f"so-far-{batch_id}")
        streamed_df = demand.stream_forecast_refresh(
            spark,
            input_dir,
            settings=SMALL,
            feed=feed,
            output_dir=tmp_path,
            model_dir=tmp_path / "model",
        )
        model = ModelStore(Location(spark, tmp_path / "model")).load()
        upcoming_df = SalesHistory.of_lines(
            lines_after_changes(spark, input_dir, SMALL.scope), SMALL
        ).upcoming
        assert_same_rows(
            streamed_df, model.forecast(upcoming_df).select(*streamed_df.columns)
        )
    assert {34, 35} & set(values(streamed_df, "product_id")) == {34}
    assert len(list(tmp_path.glob("model/bundle-*"))) == 1
