"""Tests for file, table store, CSV and database sources. The corrupt files and password are synthetic test data."""

import math
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shelfcast.errors import ConcurrentWriteError, ShelfcastError
from shelfcast.session import side_by_side, create_small_dataframe
from shelfcast.sources import scratch, store
from shelfcast.sources.files import Location, publishing, finalize_folder_swap
from shelfcast.sources.scratch import short_lived_scratch, stage
from shelfcast.sources.store import TableStore, transaction
from tests.shops import SalesDataBuilder
from tests.support import assert_same_rows, configured, get_final_plan, values

SPARK_EXCEPTIONS = (Py4JJavaError, PySparkException)


@pytest.fixture
def root(spark, tmp_path):
    return Location(spark, tmp_path)


def make_key_value_df(spark, *rows):
    return create_small_dataframe(spark, rows, "key string, value int")


def test_publishing_replaces_folder_only_on_success_and_archives_previous_version(
    root, tmp_path
):
    target = root / "report"
    with publishing(target) as staging_dir:
        (staging_dir / "first.json").write_json({})
    with pytest.raises(ZeroDivisionError), publishing(target) as staging_dir:
        (staging_dir / "broken.json").write_json({})
        raise ZeroDivisionError
    assert target.children() == ["first.json"]

    with publishing(target) as staging_dir:
        (staging_dir / "second.json").write_json({"name": "ñ"})
    assert target.children() == ["second.json"]
    assert (target / "second.json").read_json() == {"name": "ñ"}
    assert len(list(tmp_path.glob("_superseded/*/first.json"))) == 1


def test_interrupted_folder_swap_is_rolled_back_on_restart(root, monkeypatch):
    def fail_on_staging_dir_move(source, target, move_to=Location.move_to):
        if source.name.startswith("_incoming"):
            raise ZeroDivisionError
        move_to(source, target)

    target = root / "report"
    (target / "first.json").write_json({})
    monkeypatch.setattr(Location, "move_to", fail_on_staging_dir_move)
    with pytest.raises(ZeroDivisionError), publishing(target) as staging_dir:
        (staging_dir / "second.json").write_json({})
    assert not target.exists()
    finalize_folder_swap(target)
    assert target.children() == ["first.json"]


def test_latest_commit_is_found_without_listing_log_directory(root, monkeypatch):
    monkeypatch.delattr(Location, "children")
    log = store.CommitLog(root)
    assert log.latest() == (0, {})
    for version in range(1, 11):
        log.commit(version, {"number": version})
        assert log.latest() == (version, {"number": version})


def test_stage_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    staged_df = stage(session.range(5), "numbers")
    assert staged_df.count() == 5
    assert all(str(tmp_path) in file for file in staged_df.inputFiles())


def test_missing_checkpoint_dir_falls_back_to_local_disk_only_in_local_mode(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.conf), "get", lambda _, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.get_shared_folder(spark).url.startswith("file:")
    monkeypatch.setattr(scratch, "is_local", lambda _: False)
    with pytest.raises(ShelfcastError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(spark)


def test_bucketed_table_is_not_shuffled_in_join_and_leaves_no_catalog_entry(spark):
    bucketed_df = scratch.stage_bucketed(spark.range(100), "numbers", "id", 4)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = bucketed_df.join(spark.range(90, 110), "id")
        assert get_final_plan(joined_df).count("Exchange") == 1
    assert values(joined_df, "id") == list(range(90, 100))
    assert not spark.catalog.listTables(pattern="shelfcast*")


def test_short_lived_scratch_removes_only_files_staged_in_its_block(spark):
    outer_file = stage(spark.range(5), "lasting").inputFiles()[0]
    with short_lived_scratch(spark):
        inner_file = stage(spark.range(5), "passing").inputFiles()[0]
    assert [Location(spark, file).exists() for file in (outer_file, inner_file)] == [
        True,
        False,
    ]


def test_concurrent_actions_preserve_order_and_propagate_local_properties_and_errors(
    spark,
):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "caller")
    results = side_by_side(
        spark,
        lambda number: (number, sc.getLocalProperty("owner")),
        range(5),
        workers=2,
    )
    sc.setLocalProperty("owner", None)
    assert results == [(number, "caller") for number in range(5)]
    with pytest.raises(ZeroDivisionError):
        side_by_side(spark, lambda number: 1 / number, [1, 0, 2], workers=2)


@pytest.mark.parametrize(
    ("patch_share", "unused_folders"),
    [(0, 6), (1000, 8)],
    ids=["into base", "into one patch"],
)
def test_upserts_match_dict_updates_across_compactions(
    spark, root, monkeypatch, patch_share, unused_folders
):
    monkeypatch.setattr(store, "MAX_PATCHES", 2)
    monkeypatch.setattr(store, "MAX_PATCH_SHARE", patch_share)
    expected = {"key 0": -1, "untouched": -1}
    with transaction(root) as tables:
        tables.replace("table", make_key_value_df(spark, *expected.items()))
    for step in range(6):
        update = {None: step, f"key {step % 5}": step}
        expected |= update
        with transaction(root) as tables:
            tables.upsert("table", make_key_value_df(spark, *update.items()), ["key"])
        assert_same_rows(
            TableStore(root).read("table"), make_key_value_df(spark, *expected.items())
        )

    unused_paths = [str(folder) for folder in tables.unused_folders()]
    assert len(unused_paths) == unused_folders
    assert not any(
        folder in file
        for folder in unused_paths
        for file in tables.read("table").inputFiles()
    )


def test_replace_groups_deletes_keys_without_new_rows_and_preserves_read_snapshots(
    spark, root
):
    with transaction(root) as tables:
        tables.replace(
            "table", make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4))
        )
        snapshot_df = tables.read("table")
        keys_df = make_key_value_df(spark, ("a", 0), ("b", 0)).select("key")
        tables.replace_groups(
            "table", keys_df, make_key_value_df(spark, ("a", 5), ("a", 5))
        )
    assert values(TableStore(root).read("table"), "key", "value") == [
        ("a", 5),
        ("a", 5),
        ("c", 4),
    ]
    assert snapshot_df.count() == 4


def test_failed_transaction_leaves_tables_unchanged(spark, root):
    with transaction(root) as tables:
        tables.replace("first", make_key_value_df(spark, ("a", 1)))
    with pytest.raises(ZeroDivisionError), transaction(root) as tables:
        tables.upsert("first", make_key_value_df(spark, ("a", 2)), ["key"])
        tables.replace("second", make_key_value_df(spark))
        raise ZeroDivisionError
    assert values(TableStore(root).read("first"), "value") == [1]
    assert "second" not in TableStore(root)


def test_conflicting_commit_raises_concurrent_write_error(root):
    first_writer = TableStore(root)
    second_writer = TableStore(root)
    first_writer.commit()
    with pytest.raises(ConcurrentWriteError):
        second_writer.commit()
