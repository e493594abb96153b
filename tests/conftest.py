"""Shared pytest fixtures for the Spark session and test tables."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse import Warehouse, build_session
from tallyhouse.operators.joins import HOT_KEY_ROWS_SETTING
from tallyhouse.session import preferring
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.tables import Table
from tests.awkward import generate_edge_case_tables
from tests.builders import create_dataframe, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "tallyhouse-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Limit JIT compilation, which takes longer than running the thousands of tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of the sample tables."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Return the directory of a 10x sample, large enough to evaluate models and estimates."""
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a directory of small tables in which almost every row is an edge case."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def small_keys_are_hot(spark) -> Iterator[None]:
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    with preferring(spark, {HOT_KEY_ROWS_SETTING: "4"}):
        yield


@pytest.fixture
def warehouse_of(
    spark, tmp_path_factory
) -> Callable[[dict[Table, list[dict]]], Warehouse]:
    """Return a factory that creates a new warehouse populated with the given rows."""

    def create_warehouse(rows_by_table: dict[Table, list[dict]]) -> Warehouse:
        warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
        warehouse.commit(
            replace={
                t: create_dataframe(spark, t, rows) for t, rows in rows_by_table.items()
            }
        )
        return warehouse

    return create_warehouse


@pytest.fixture
def stored_steps(monkeypatch) -> list[DataFrame]:
    """Capture the intermediate DataFrames materialized in a test, one per pass over the data."""
    materialized_dfs = []

    def make_spy(original_method):
        def spy(self, df, *args):
            materialized_dfs.append(df)
            return original_method(self, df, *args)

        return spy

    for name in ("keep", "keep_divided"):
        monkeypatch.setattr(ScratchDir, name, make_spy(getattr(ScratchDir, name)))
    return materialized_dfs


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {name}/", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
