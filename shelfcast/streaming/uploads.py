"""Streaming ingestion of CSV uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2

from shelfcast.operators.export_rollup import (
    combine_totals,
    aggregate_monthly_totals,
    with_mean_price,
)
from shelfcast.operators.uploads import accepted_lines, rejected_lines, validate_uploads
from shelfcast.plans.ledger import stage_with_months
from shelfcast.schemas import (
    SALE_LINE_SCHEMA,
    SERIES_ID_KEYS,
    SERIES_MONTH_ID_KEYS,
    STRING,
    record,
)
from shelfcast.session import create_small_dataframe
from shelfcast.sources.files import PathName
from shelfcast.sources.scratch import resolve_output_folder, stage
from shelfcast.sources.store import (
    TableStore,
    make_month_filter,
    make_key_filter,
    transaction,
)
from shelfcast.streaming.feed import FileFeed, run_feed_stream

FILES = "files"
QUARANTINE = "quarantine"
TOTALS = "monthly_totals"


def stream_export_files(
    spark: SparkSession,
    data_dir: PathName,
    *,
    feed: FileFeed | None = None,
    output_dir: PathName | None = None,
) -> DataFrame:
    """Ingest CSV uploads as they arrive and maintain a monthly rollup by product ID, skipping duplicate files."""
    store_dir = resolve_output_folder(spark, output_dir) / "live_uploads"
    if TOTALS not in TableStore(store_dir):
        with transaction(store_dir) as store:
            store.declare(FILES, record(digest=STRING, file_name=STRING))
            store.declare(
                TOTALS,
                aggregate_monthly_totals(
                    create_small_dataframe(spark, [], SALE_LINE_SCHEMA)
                ).schema,
                SERIES_ID_KEYS,
            )
    return with_mean_price(
        run_feed_stream(
            spark, data_dir, "export_file", feed, store_dir, take_in_files
        ).read(TOTALS)
    )


def take_in_files(tables: TableStore, files: DataFrame) -> None:
    """Validate files with new content, quarantine invalid lines, and add valid lines to the monthly totals.

    Files are deduplicated by digest to avoid grouping on their full text. The batch's digests and totals
    are staged so that Spark can look them up without shuffling the large tables.
    """
    unique_files_df = files.groupBy(sha2("csv_text", 256).alias("digest")).agg(
        F.min("file_name").alias("file_name")
    )
    digests_df = stage(unique_files_df, "digests")
    new_digests_df = digests_df.join(
        tables.read(FILES, make_key_filter(digests_df.select("digest"))),
        "digest",
        "left_anti",
    )
    new_files_df = tables.upsert(FILES, new_digests_df, ["digest"])
    validated_df = stage(
        validate_uploads(files.join(new_files_df, "file_name", "left_semi")), "lines"
    )
    tables.upsert(QUARANTINE, rejected_lines(validated_df), ["file_name", "line_no"])

    batch_totals_df, months = stage_with_months(
        aggregate_monthly_totals(accepted_lines(validated_df)), "added"
    )
    existing_totals_df = tables.read(
        TOTALS,
        make_month_filter(
            months, make_key_filter(batch_totals_df.select(*SERIES_MONTH_ID_KEYS))
        ),
    )
    tables.upsert(
        TOTALS,
        combine_totals(existing_totals_df, batch_totals_df),
        SERIES_MONTH_ID_KEYS,
    )
