import os
from pathlib import Path

import pytest

from epitally.plans.workspace import Workspace
from epitally.session import build_session
from tests import messy
from tests.support import MicroBatchSource


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    # Test inputs are too small to benefit from the optimising JIT compiler.
    java_options = ["-XX:TieredStopAtLevel=1", "-XX:ReservedCodeCacheSize=512m"]
    java_options.append(f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}")
    session = build_session(
        "epitally tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "3g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "2",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.extraJavaOptions": " ".join(java_options),
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Results are defined in UTC, so use a large UTC offset to expose time zone bugs.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_capture(tmp_path_factory) -> str:
    return messy.write(tmp_path_factory.mktemp("messy"))


@pytest.fixture
def inbox(spark, tmp_path) -> MicroBatchSource:
    return MicroBatchSource(spark, tmp_path / "inbox")


@pytest.fixture
def work(spark) -> Workspace:
    return Workspace(spark, "test")
