import os
from collections.abc import Iterator
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import SparkSession

from slotcast.operators.lookup import BROADCAST_LIMIT_SETTING
from slotcast.operators.segments import SEGMENT_ROWS_SETTING
from slotcast.session import apply_defaults
from slotcast.streaming.upsert_table import RANGE_BYTES_SETTING
from tests.odd_warehouse import write_edge_case_warehouse, write_known_signal_warehouse
from tests.support import settings_changed

# Disable shrinking: every example runs Spark jobs, so shrinking a failure would take minutes.
hypothesis.settings.register_profile(
    "spark", phases=[hypothesis.Phase.explicit, hypothesis.Phase.generate]
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Retry failed tasks once to mimic a cluster.
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return apply_defaults(session)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    warehouse_dir = tmp_path_factory.mktemp("odd_warehouse")
    write_edge_case_warehouse(warehouse_dir)
    return str(warehouse_dir)


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    warehouse_dir = tmp_path_factory.mktemp("planted_warehouse")
    write_known_signal_warehouse(warehouse_dir)
    return str(warehouse_dir)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths: segmented series, split key ranges, shuffle joins and many Arrow batches."""
    conf_overrides = {
        SEGMENT_ROWS_SETTING: "7",
        BROADCAST_LIMIT_SETTING: "-1",
        RANGE_BYTES_SETTING: "3000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with settings_changed(spark, conf_overrides):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request: pytest.FixtureRequest) -> None:
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
