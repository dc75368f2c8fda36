import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gridform.operators.sizing import MAX_GROUP_ROWS_SETTING
from gridform.session import build_session
from tests.made_up import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """A session that disables auto-broadcast and treats a group with 4% of the rows as skewed."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "25")
    session.conf.set(MAX_GROUP_ROWS_SETTING, "2")
    return session


@pytest.fixture(params=["spark", "cramped"])
def either(request) -> SparkSession:
    """Run a test on both code paths: small data, and large, skewed data."""
    return request.getfixturevalue(request.param)


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A data directory in which all tables are empty except those of the saved model."""
    tables = {
        name: rows if "model_" in name else []
        for name, rows in make_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
