"""Fixtures shared by all tests."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from courtmart.operators.scans import MAX_GROUP_ROWS_SETTING
from courtmart.session import build_session
from courtmart.sources.warehouse import Warehouse
from tests.support import copy_with_edge_cases, sample_dir


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_overrides(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["whole groups", "sliced groups"])
def either_scan(request, configure) -> None:
    """Run a test twice: with default settings, and with groups of more than two rows split."""
    if request.param == "sliced groups":
        configure({MAX_GROUP_ROWS_SETTING: 2})
        configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    """Copy the smallest sample dataset, injecting nulls, skewed names and edge-case text."""
    return copy_with_edge_cases(sample_dir("sf0.001"), tmp_path_factory.mktemp("rough"))
