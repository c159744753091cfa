import os
from pathlib import Path

import pytest

from abasto.session import build_session
from tests import messy
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Enlarge the code cache: thousands of small jobs in one JVM generate a lot of code.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        # Fail on accidental cross joins caused by missing join keys.
        "spark.sql.crossJoin.enabled": "false",
        # Use a zone with daylight saving time to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("abasto tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_tables(spark, tmp_path_factory) -> str:
    """Return a directory of small tables made up mostly of edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("messy"), **messy.tables(seed=1))


@pytest.fixture(params=["sample", "messy_tables"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def places(tmp_path) -> dict[str, Path]:
    """Return the input, output and checkpoint paths for a streaming job."""
    (tmp_path / "in").mkdir()
    return {
        "stream": tmp_path / "in",
        "output": tmp_path / "out",
        "restart": tmp_path / "restart",
    }


@pytest.fixture
def shop(spark, tmp_path_factory):
    """Return a factory that writes the given rows to a directory of tables, leaving all other tables empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("shop"), **tables)
