import os
from pathlib import Path

import pytest

from storekeep.operators import skew
from storekeep.plans.registry import JOBS
from storekeep.session import build_session
from tests.build import make_data_dir, collect_sorted
from tests.hostile_tables import AdversarialTables

_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "storekeep-tests",
        master="local[*]",
        warehouse_dir=str(tmp_dir / "warehouse"),
        settings={
            "spark.sql.shuffle.partitions": "8",
            # Use a non-UTC zone to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir}/derby.log",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            # Compilation and file listing dominate the runtime on inputs this small.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.driver.defaultJavaOptions": _JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data, sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory) -> str:
    return AdversarialTables(2).write(tmp_path_factory.mktemp("hostile"))


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out put")


@pytest.fixture
def run_job(spark, tmp_path):
    """Provide a helper that runs a job on the given tables and returns sorted rows, optionally selecting columns."""

    def run_job(job: str, *columns: str, **tables) -> list[tuple]:
        return collect_sorted(
            JOBS[job](spark, make_data_dir(tmp_path, **tables)), *columns
        )

    return run_job


@pytest.fixture
def many_blocks(spark):
    """Disable AQE partition coalescing so small shuffles keep multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    """Disable size-based broadcast joins."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
