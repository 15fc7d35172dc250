"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB runner."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ("users", "products", "product_updates", "user_sessions", "event_logs", "support_tickets",
          "ticket_updates")


def data_dir(scale: str) -> str:
    """The folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or of the odd-rows copy."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="docmart-tests-")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", checkpoint)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
