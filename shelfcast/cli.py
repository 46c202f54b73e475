"""Command-line interface for running the monthly forecast or any other job by name."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from shelfcast.errors import ShelfcastError
from shelfcast.jobs import all_jobs
from shelfcast.plans.monthly import (
    ExportedSales,
    MonthlySales,
    Outputs,
    SalesSource,
    StoredSales,
    UploadedSales,
    run_monthly_forecast,
)
from shelfcast.schemas import POS_COLUMN_NAMES
from shelfcast.session import start_session
from shelfcast.settings import BACKTEST, PRODUCTION, QUICK, Settings
from shelfcast.sources.database import SalesDatabase
from shelfcast.sources.files import Location
from shelfcast.sources.tables import publish_table
from shelfcast.streaming.feed import FileFeed

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on invalid or missing input."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        options.command(options)
    except (ShelfcastError, FileNotFoundError) as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--company", type=int, metavar="ID", help="the company to forecast"
    )
    common.add_argument(
        "--split-date",
        type=date.fromisoformat,
        metavar="DATE",
        help="first day of the test period",
    )
    common.add_argument(
        "--quick",
        action="store_true",
        help="fit short ensembles instead of the full ones",
    )

    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Monthly demand forecasts and purchase lists."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    forecast = subparsers.add_parser(
        "forecast", parents=[common], help="publish next month's purchase list"
    )
    forecast.set_defaults(command=_run_forecast)
    source = forecast.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--sales",
        metavar="DIR",
        help="a folder with the sale_header and sale_detail tables",
    )
    source.add_argument(
        "--changed-sales",
        metavar="DIR",
        help="the same, with its sale_change table applied",
    )
    source.add_argument(
        "--uploads", metavar="DIR", help="a folder of uploaded CSV files"
    )
    source.add_argument("--export", metavar="PATH", help="a flat CSV export")
    source.add_argument("--extract", metavar="DIR", help="a stored monthly extract")
    source.add_argument(
        "--database",
        type=Path,
        metavar="FILE",
        help="a JSON file with the connection settings",
    )
    forecast.add_argument(
        "--output",
        required=True,
        metavar="DIR",
        help="where the model and the reports are kept",
    )
    forecast.add_argument(
        "--retrain", action="store_true", help="train even if a model is saved"
    )

    run = subparsers.add_parser("run", parents=[common], help="run any job by name")
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument("data_dir", metavar="DATA_DIR", help="the folder of input tables")
    run.add_argument(
        "--output",
        dest="output_dir",
        metavar="DIR",
        help="where the job keeps what it writes",
    )
    run.add_argument(
        "--model", dest="model_dir", metavar="DIR", help="where the job's model is kept"
    )
    run.add_argument(
        "--feed", metavar="DIR", help="for a stream: the folder in which files arrive"
    )
    run.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep watching the feed, for example '5 minutes'",
    )
    run.add_argument(
        "--result",
        metavar="DIR",
        help="store the result as Parquet instead of showing its first rows",
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _run_forecast(options: argparse.Namespace) -> None:
    source = _build_sales_source(options)
    settings = _build_settings(options, QUICK)
    spark = start_session()
    outputs = Outputs.under(Location(spark, options.output))
    result = run_monthly_forecast(
        spark, source, outputs, settings, force_retrain=options.retrain
    )
    print(json.dumps(result.record, indent=1))


def _run_job(options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    parameters = inspect.signature(job).parameters
    if options.every and not options.feed:
        raise ShelfcastError("--every needs a --feed to watch")
    feed = options.feed and FileFeed(options.feed, interval=options.every)
    cli_kwargs = {
        "output_dir": options.output_dir,
        "model_dir": options.model_dir,
        "feed": feed,
    }
    if "settings" in parameters:
        cli_kwargs["settings"] = _build_settings(
            options, parameters["settings"].default
        )
    else:
        cli_kwargs |= {"company": options.company, "split_date": options.split_date}
    job_kwargs = {
        name: value for name, value in cli_kwargs.items() if value is not None
    }
    if unsupported_args := sorted(job_kwargs.keys() - parameters.keys()):
        raise ShelfcastError(
            f"{options.job} takes no {' and no '.join(unsupported_args)}"
        )

    spark = start_session()
    result_df = job(spark, options.data_dir, **job_kwargs)
    if options.result:
        publish_table(result_df, Location(spark, options.result))
    else:
        result_df.show(truncate=40)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _build_sales_source(options: argparse.Namespace) -> SalesSource:
    if options.database:
        db_config = json.loads(options.database.read_text())
        if db_config.pop("till_names", False):
            db_config["columns"] = POS_COLUMN_NAMES
        return SalesDatabase(**db_config)
    if options.uploads:
        return UploadedSales(options.uploads)
    if options.export:
        return ExportedSales(options.export)
    if options.extract:
        return MonthlySales(options.extract)
    return StoredSales(
        options.sales or options.changed_sales, with_changes=bool(options.changed_sales)
    )


def _build_settings(options: argparse.Namespace, quick_settings: Settings) -> Settings:
    full_settings = PRODUCTION if quick_settings.features.by_name else BACKTEST
    settings = quick_settings if options.quick else full_settings
    if options.company is not None:
        if settings.scope.company_id is None:
            raise ShelfcastError(
                "the back-test always covers every company in the export"
            )
        settings = replace(
            settings, scope=replace(settings.scope, company_id=options.company)
        )
    return replace(settings, split_date=options.split_date or settings.split_date)
