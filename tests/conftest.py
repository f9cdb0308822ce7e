import os

import pytest

from tests.support.awkward import write_edge_case_tables
from vacansift.session import (
    BROADCAST_BYTES_KEY,
    ROWS_PER_TASK_KEY,
    build_session,
    configured,
)

# Forces small inputs onto the large-scale code paths: broadcasts disabled, keys salted and many slices.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES_KEY: "0",
    ROWS_PER_TASK_KEY: "150",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.minPartitionNum": "8",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "2g",
        # The tests run thousands of tiny jobs, so tune the JVM for low GC and JIT overhead.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        # Use a half-hour offset with DST to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("vacansift-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the data folders sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Provide the sample tables with the default config, then the edge-case tables with `LARGE_SCALE_CONF`."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
