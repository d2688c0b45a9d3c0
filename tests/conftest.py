import os
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfwork import Run, Tables, build_session
from shelfwork.clock import SAMPLE_CLOCK
from shelfwork.session import session_settings
from tests.building import RandomTableGenerator, write_tables

pytest.register_assert_rewrite("tests.comparing")

# Force small tables through the large-scale code paths: hot keys are salted, sorts span several
# partitions and broadcast joins are disabled. The session time zone is far from the library's.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def large_scale_paths(spark) -> Iterator[None]:
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        yield


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_sample() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def messy(spark, tmp_path_factory) -> str:
    return RandomTableGenerator(seed=1).write(tmp_path_factory.mktemp("messy"))


@pytest.fixture
def make_tables(spark, tmp_path):
    table_dirs = (tmp_path / f"tables-{index}" for index in count())
    return lambda **table_rows: Tables(
        spark, write_tables(next(table_dirs), **table_rows)
    )


@pytest.fixture
def make_run(make_tables, tmp_path):
    """Return a ``Run`` factory for test-defined tables. Runs in a test share an output directory."""
    return lambda **table_rows: Run(
        make_tables(**table_rows), SAMPLE_CLOCK, str(tmp_path / "out")
    )
