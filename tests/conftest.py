from __future__ import annotations

import os
from pathlib import Path

import pytest

from ordermill.session import build_session, scoped_settings
from ordermill.sources.lake import Lake
from tests.awkward_tables import write_edge_case_tables
from tests.builders import LOW_THRESHOLD_CONFIG


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.log.level": "OFF",
            "spark.driver.memory": "4g",
            # Disable the optimising JIT compiler: its cost outweighs the gain on thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        }
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def low_limits(spark):
    with scoped_settings(spark, LOW_THRESHOLD_CONFIG):
        yield


@pytest.fixture(params=["usual_limits", "low_limits"])
def either_limits(request):
    if request.param == "low_limits":
        request.getfixturevalue("low_limits")


def exported_tables(dataset_name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {dataset_name}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / dataset_name)


@pytest.fixture(scope="session")
def small_tables():
    return exported_tables("sf0.001")


@pytest.fixture(scope="session")
def large_tables():
    return exported_tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), size=0)
