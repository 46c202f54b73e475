"""Run the monthly forecast job for all companies in a single batch."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import replace
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from shelfcast.model.bundle import ModelStore
from shelfcast.model.forecaster import AccuracyMetrics, as_forecast, fit_encoded
from shelfcast.model.review import review_each
from shelfcast.operators.accuracy import with_unit_columns, regression_metrics
from shelfcast.operators.encoding import CompanyTargetEncodings
from shelfcast.operators.features import TRAIN, add_row_features, drop_nulls_and_split
from shelfcast.operators.horizon import (
    NEXT_FEATURES_COLUMN,
    select_next_month_features,
    with_outlook,
)
from shelfcast.operators.joins import join_on_keys
from shelfcast.operators.purchasing import in_list_order, purchase_rows
from shelfcast.plans.history import load_monthly_extract
from shelfcast.schemas import (
    DATE,
    DOUBLE,
    LABEL,
    PREDICTION,
    SERIES_KEYS,
    SERIES_FIELDS,
    STRING,
    record,
)
from shelfcast.session import side_by_side, create_small_dataframe
from shelfcast.settings import PRODUCTION, Settings
from shelfcast.sources.csv_files import PURCHASE_LIST
from shelfcast.sources.files import Location, PathName, put_in_place
from shelfcast.sources.scratch import resolve_output_folder, scratch_folder, stage

logger = logging.getLogger(__name__)

# Rows for next month have a null split.
_SCORED_SCHEMA = record(
    month_start=DATE,
    **SERIES_FIELDS,
    split=STRING,
    **{LABEL: DOUBLE, PREDICTION: DOUBLE},
)


def forecast_all_companies(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    output_dir: PathName | None = None,
    force_retrain: bool = False,
) -> DataFrame:
    """Produce a model, quality report and purchase list per company, and return the combined forecasts.

    Extraction, features, encodings, metrics and purchase lists each run as one Spark query over all
    companies. Only model fitting, saving and scoring run per company, with concurrency matching the
    cluster's core count. Each fit is distributed and reads only its company's partition, so a company with
    most of the sales gets most of the cluster. Saved models are reused, so an interrupted run can resume.
    Companies with insufficient history are skipped and returned with null predicted quantities.
    """
    rows, companies = _prepare_company_features(spark, data_dir, settings)
    folder = resolve_output_folder(spark, output_dir)
    with folder.temporary_child("_incoming") as staging_dir:
        encodings = CompanyTargetEncodings(
            rows.where(col("split") == TRAIN),
            settings.features,
            staging_dir / "encodings",
        )
        sizes = {company: encodings.train_rows(company) for company in companies}
        # Schedule the largest companies first so that smaller ones fill the idle capacity.
        eligible_companies = sorted(
            (company for company in sizes if sizes[company] > settings.search.folds),
            key=sizes.get,
            reverse=True,
        )
        scored, fitted_companies = _score_by_company(
            rows, encodings, eligible_companies, folder, settings, force_retrain
        )
        forecasts = as_forecast(scored.where(isnull("split")))
        _publish_purchase_lists(
            forecasts, eligible_companies, staging_dir / "lists", folder, settings
        )
    _write_quality_reports(scored, sizes, fitted_companies, folder, settings)

    train_counts = create_small_dataframe(
        spark, sizes.items(), "company_id bigint, train_rows bigint"
    )
    next_month_rows = rows.where(isnull("split")).select(
        col("month_start").alias("date"), *SERIES_KEYS
    )
    skipped = join_on_keys(
        next_month_rows,
        train_counts.where(col("train_rows") <= settings.search.folds),
        ["company_id"],
    )
    forecasts = join_on_keys(forecasts, train_counts, ["company_id"]).select(
        *skipped.columns, "predicted_quantity"
    )
    return forecasts.unionByName(skipped, allowMissingColumns=True)


def _company_folder(folder: Location, company: int) -> Location:
    return folder / f"company_{company}"


def _prepare_company_features(
    spark: SparkSession, data_dir: PathName, settings: Settings
) -> tuple[DataFrame, list[int]]:
    """Return the union of complete historical rows and next month's features for all companies, and the company ids."""
    spec = settings.features
    panel = load_monthly_extract(
        spark, data_dir, replace(settings.scope, company_id=None)
    ).rows
    latest_months = stage(
        panel.groupBy("company_id").agg(F.max("month_start").alias("latest_month")),
        "company-months",
    )
    history = add_row_features(join_on_keys(panel, latest_months, ["company_id"]), spec)
    windowed = stage(with_outlook(history, spec), "company-rows")
    complete_rows = drop_nulls_and_split(
        windowed.drop(NEXT_FEATURES_COLUMN), settings.split_date
    )
    next_month_rows = select_next_month_features(
        windowed, spec, col("latest_month"), settings.recency_months
    )
    return complete_rows.unionByName(next_month_rows, allowMissingColumns=True), [
        row.company_id for row in latest_months.collect()
    ]


def _score_by_company(
    rows: DataFrame,
    encodings: CompanyTargetEncodings,
    companies: list[int],
    folder: Location,
    settings: Settings,
    force_retrain: bool,
) -> tuple[DataFrame, set[int]]:
    """Score each company with its saved or newly fitted model. Return the scored rows and newly fitted company ids."""
    spark = rows.sparkSession
    encoded = encodings.apply(rows)
    features_dir = scratch_folder(spark, "by-company")
    scored_dir = scratch_folder(spark, "scored").make_folder()
    rebalanced = encoded.withColumn("owner", col("company_id")).hint(
        "rebalance", "owner"
    )
    rebalanced.write.parquet(str(features_dir), partitionBy="owner")

    def score_company(company: int) -> bool:
        company_df = spark.read.schema(encoded.schema).parquet(
            str(features_dir / f"owner={company}")
        )
        train_df = company_df.where(col("split") == TRAIN)
        model_store = ModelStore(_company_folder(folder, company) / "model")
        company_settings = replace(
            settings, scope=replace(settings.scope, company_id=company)
        )
        saved_model = None if force_retrain else model_store.find()
        if saved_model:
            scored = saved_model.ready_for(company_settings, lambda: train_df).score(
                company_df.drop(*settings.features.encoded_columns)
            )
        else:
            model = fit_encoded(train_df, encodings.of(company), company_settings)
            model_store.save(model)
            scored = model.score_encoded(company_df)
        scored.to(_SCORED_SCHEMA).write.parquet(
            str(_company_folder(scored_dir, company))
        )
        return saved_model is None

    max_workers = max(settings.parallel_fits, spark.sparkContext.defaultParallelism)
    fitted_companies = set(
        compress(companies, side_by_side(spark, score_company, companies, max_workers))
    )
    return (
        spark.read.schema(_SCORED_SCHEMA).parquet(
            str(scored_dir), recursiveFileLookup=True
        ),
        fitted_companies,
    )


def _publish_purchase_lists(
    forecasts: DataFrame,
    companies: Iterable[int],
    staging_dir: Location,
    folder: Location,
    settings: Settings,
) -> None:
    """Stage all purchase lists in one sorted write, then move each partition to its company's directory."""
    purchases = purchase_rows(forecasts, settings.missing_name, "company_id")
    PURCHASE_LIST.write(
        in_list_order(purchases, "company_id"), staging_dir, partition_by=["company_id"]
    )
    for company in companies:
        partition_dir = staging_dir / f"company_id={company}"
        if not partition_dir.exists():
            PURCHASE_LIST.write_header(partition_dir)
        put_in_place(partition_dir, _company_folder(folder, company) / "purchase_list")


def _write_quality_reports(
    scored: DataFrame,
    sizes: dict[int, int],
    fitted_companies: set[int],
    folder: Location,
    settings: Settings,
) -> None:
    """Evaluate all models in one aggregation and write each company's quality check results or skipped status."""
    split_metrics = defaultdict(dict)
    for row in regression_metrics(
        with_unit_columns(scored.dropna(subset="split")), ["company_id", "split"]
    ).collect():
        split_metrics[row.company_id][row.split] = row
    company_metrics = {
        company: AccuracyMetrics(metrics) for company, metrics in split_metrics.items()
    }
    quality_results = review_each(folder.spark, company_metrics, settings.quality)
    for company, train_rows in sizes.items():
        company_dir = _company_folder(folder, company)
        skipped = company not in quality_results
        if skipped:
            logger.warning(
                "Company %d is skipped: it has %d training rows", company, train_rows
            )
        if company in fitted_companies:
            ModelStore(company_dir / "model").note_metrics(
                company_metrics[company].figures()
            )
        run_metadata = {
            "company_id": company,
            "train_rows": train_rows,
            "skipped": skipped,
        }
        (company_dir / "runs").add_json(
            "run",
            (
                run_metadata
                if skipped
                else run_metadata | quality_results[company].asDict()
            ),
        )
