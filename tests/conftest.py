"""Shared fixtures: one local Spark session and the test-table folder.

``TEST_DATA_DIR`` names the folder that holds the sf0.001, sf0.01 and
sf0.1 table folders; tests that need those tables are skipped without it.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from newsfold.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("newsfold-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", "8")
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="newsfold-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch(tmp_path):
    """A fresh folder per test, for stores and stream checkpoints."""
    return str(tmp_path)
