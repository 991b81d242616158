import os
from collections.abc import Iterator
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tests.scale import planned_as_large
from threatlens.detection.forest import Forest
from threatlens.schemas import NODE_FIELDS
from threatlens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "4g",
        # On small tables the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # The test data spans this zone's DST gap, which exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Europe/London",
    }
    # Python workers inherit the JVM's working directory. As on a cluster, it should not contain this package.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Directory of synthetic traffic data, large enough to evaluate the models and estimates."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small edge-case tables: ties, boundary values, nulls, malformed text and skew on one address."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory in which all tables are empty except for the saved models."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def forest(spark: SparkSession) -> Forest:
    return Forest.from_nodes(
        made_up.create_df(spark, made_up.FOREST_NODES, NODE_FIELDS), "live"
    )


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    with planned_as_large(spark):
        yield
