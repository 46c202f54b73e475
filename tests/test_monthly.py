"""End-to-end tests for the monthly job, through the library API and the CLI."""

import json
from dataclasses import replace

import pytest

from shelfcast import cli
from shelfcast.jobs import all_jobs
from shelfcast.plans.preparation_sql import NEXT_MONTH_MODEL_INPUT
from shelfcast.plans.profiling_sql import STAGE_ROW_COUNTS
from tests.support import values


def read_run_records(output_dir):
    return [
        json.loads(path.read_text()) for path in sorted(output_dir.glob("runs/*.json"))
    ]


@pytest.fixture(scope="module")
def first_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("first-month")


def test_run_command(spark, seasonal_shop, tmp_path):
    result_path = str(tmp_path / "result")
    assert (
        cli.main(
            [
                "run",
                "eligible_products",
                str(seasonal_shop),
                "--company",
                "151",
                "--result",
                result_path,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(result_path), "product_id", "months_sold") == [
        (1, 30),
        (2, 30),
    ]
    assert (
        cli.main(
            ["run", "eligible_products", str(seasonal_shop), "--model", result_path]
        )
        == 1
    )


def test_jobs_command_describes_every_job(capsys):
    assert cli.main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_jobs())
    assert all(line.endswith(".") for line in lines)
