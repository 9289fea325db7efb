from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from cabledger.catalog import JOBS
from cabledger.operators import joins
from cabledger.session import get_or_create_session
from cabledger.sources import filesystem
from cabledger.sources.workspace import Outputs
from tests.compare import collect_sorted
from tests.samples import generate_edge_case_tables, write_input_base


@pytest.fixture(scope="session")
def spark():
    """Yield a SparkSession in a time zone with daylight saving; results must not depend on the time zone."""
    spark_conf = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.driver.memory": "4g",
        # Tests run each plan once on a few rows, so the C1 JIT compiler alone is fastest.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_or_create_session("cabledger tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def outputs(tmp_path) -> Outputs:
    return Outputs(str(tmp_path / "out"))


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs the named job on the given input tables and collects its sorted output."""
    return lambda name, **tables: collect_sorted(
        JOBS[name](spark, write_input_base(tmp_path / "given", **tables))
    )


@pytest.fixture
def configure(spark):
    """Yield a function that sets a Spark config value for the duration of the test."""
    overridden_keys = []

    def set_conf(key: str, value: str) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def stopped_before_completion(monkeypatch):
    """Return a context manager that fails a revisable table write after its data files but before its commit marker."""
    original_touch = filesystem.touch

    def fail_on_commit_marker(spark, path: str) -> None:
        if "/complete=" in path:
            raise InterruptedError("stopped for the test")
        original_touch(spark, path)

    @contextmanager
    def interrupt_commit():
        with monkeypatch.context() as patcher, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patcher.setattr(filesystem, "touch", fail_on_commit_marker)
            yield

    return interrupt_commit()


@pytest.fixture
def no_broadcast(configure, monkeypatch):
    """Treat every join side as too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def sample_base(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def rough_base(tmp_path_factory) -> str:
    return write_input_base(
        tmp_path_factory.mktemp("rough"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_base(tmp_path_factory) -> str:
    return write_input_base(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "rough", "empty"])
def any_base(request) -> str:
    """Parametrize a test over the sample, edge-case and empty input directories."""
    return request.getfixturevalue(f"{request.param}_base")
