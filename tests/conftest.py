from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tabwright.session import BROADCAST_BYTES, ROWS_PER_TASK, build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Retry failed tasks, as on a cluster.
    session = build_session("local[4, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(small_tables, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(small_tables), data_dir)
    return str(data_dir)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Lower the size limits to force the large-input code paths: range and cell partitioning, salting, no broadcast."""
    with session_settings(
        spark,
        {
            ROWS_PER_TASK: 120,
            BROADCAST_BYTES: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request) -> None:
    """Run a test on both the small-input and large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
