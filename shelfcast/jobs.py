"""Registry of jobs that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast.plans import (
    backfill,
    backtest,
    companies,
    evaluation,
    extraction,
    forecasting,
    ingestion,
    lifecycle,
    monthly_runs,
    preparation,
    products,
    profiling,
    refresh,
    reports,
    smoothing,
    steps,
    training,
)
from shelfcast.streaming import demand, sales, uploads

JOB_MODULES = (
    *(monthly_runs, companies, forecasting, smoothing, reports, backfill),
    *(training, evaluation, lifecycle, backtest),
    *(ingestion, extraction, preparation, steps, products, profiling),
    *(refresh, sales, demand, uploads),
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
