import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ratewise.session import get_session
from ratewise.sources.catalog import Catalog
from tests.datasets import make_edge_case_tables, write_catalog

# Failed tasks are retried once, to mimic a cluster.
# The time zone is deliberately far from UTC: results must not depend on it.
TEST_SETTINGS = {
    "spark.master": "local[8,2]",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = get_session("ratewise-tests", TEST_SETTINGS)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_scale(spark) -> SparkSession:
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def catalogs(spark, large_scale, data_root, tmp_path_factory) -> dict[str, Catalog]:
    """Return typical and empty catalogs on the default session, and a skewed, dirty one on ``large_scale``."""
    return {
        "ordinary": Catalog(spark, str(data_root / "sf0.001")),
        "hostile": Catalog(
            large_scale,
            write_catalog(
                tmp_path_factory.mktemp("hostile"), **make_edge_case_tables()
            ),
        ),
        "empty": Catalog(spark, write_catalog(tmp_path_factory.mktemp("empty"))),
    }


@pytest.fixture(params=["ordinary", "hostile"])
def catalog(request, catalogs) -> Catalog:
    return catalogs[request.param]
