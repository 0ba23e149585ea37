"""Shared Spark fixtures, including settings that exercise large-data code paths on small inputs."""

from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from tallyhouse.session import build_session, configured
from tests.awkward_tables import TABLES
from tests.support import AT_SCALE_SETTINGS, write_input

# Each example runs a Spark job, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing all input tables, populated with hand-written edge cases."""
    input_dir = tmp_path_factory.mktemp("awkward")
    for table_name, (schema, rows) in TABLES.items():
        write_input(input_dir, table_name, schema, rows)
    return str(input_dir)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing all input tables, with no rows."""
    input_dir = tmp_path_factory.mktemp("empty")
    for table_name, (schema, _) in TABLES.items():
        write_input(input_dir, table_name, schema, [])
    return str(input_dir)


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    with configured(spark, AT_SCALE_SETTINGS):
        yield


@pytest.fixture(params=[{}, AT_SCALE_SETTINGS], ids=["small", "at_scale"])
def any_scale(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    with configured(spark, request.param):
        yield
