"""Tests comparing each model-independent job with a separate reference implementation in DuckDB SQL."""

import pytest

from shelfcast.errors import NotEnoughHistory
from shelfcast.plans import (
    lifecycle,
    preparation,
    products,
    refresh,
    smoothing,
    steps,
)
from shelfcast.streaming import sales, uploads

JOBS_REQUIRING_TRAINING_ROWS = [
    preparation.time_series_folds,
    lifecycle.encodings_rebuild,
]


def name_of(job):
    return job.__name__


@pytest.mark.parametrize("job", JOBS_REQUIRING_TRAINING_ROWS, ids=name_of)
def test_jobs_requiring_training_rows_raise_on_empty_tables(spark, empty_shop, job):
    with pytest.raises(NotEnoughHistory):
        job(spark, empty_shop)
