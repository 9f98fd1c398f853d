"""The command line runs a catalogued job."""

import os

from strata.__main__ import main
from strata.jobs import JOBS
from tests.compare import data_root


def test_every_job_has_a_docstring():
    assert all(job.__doc__ for job in JOBS.values())


def test_run_writes_the_result(spark, tmp_path):
    out = os.path.join(str(tmp_path), "summary")
    assert main(["run", "gold_department_summary", data_root("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
