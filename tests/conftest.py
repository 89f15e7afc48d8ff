"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders (and ``odd``, a small copy with NULLs and repeats).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from shoplens.session import build_session


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables in {path}")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shoplens-tests-")
    session = build_session(
        "shoplens-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
              "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
              "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch}"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def workdir(tmp_path):
    return str(tmp_path)
