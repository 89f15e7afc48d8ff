"""The command line runs a table job and the daily refresh."""

from __future__ import annotations

import os

from shoplens import cli
from tests.conftest import data_dir


def test_job_to_parquet(spark, workdir):
    out = os.path.join(workdir, "out")
    assert cli.main(["job", "agg_shipments", "--tables", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1
