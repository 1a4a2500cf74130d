import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tablewarden.plans.sizing import MAX_BROADCAST_ROWS, MAX_GRAPH_EDGES, MAX_GROUP_ROWS
from tablewarden.session import build_session, temporary_settings
from tablewarden.sources.files import Folder
from tablewarden.sources.tables import small_table
from tests import odd_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    options = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, spark) -> str:
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.make_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, spark) -> str:
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("empty"), odd_tables.salesdb_catalogs()
    )


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(small_table, spark)


@pytest.fixture
def output(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture
def every_group_hot(spark) -> Iterator[None]:
    """Lower the size thresholds to force the query plans for skewed groups and large join inputs."""
    limits = {
        MAX_GROUP_ROWS.name: "3",
        MAX_GRAPH_EDGES.name: "3",
        MAX_BROADCAST_ROWS.name: "2",
    }
    with temporary_settings(
        spark, {**limits, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(params=["small groups", "hot groups"])
def both_plans(request) -> None:
    if request.param == "hot groups":
        request.getfixturevalue("every_group_hot")
