from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession
from tests.building import build_arrow_table
from tidemark.session import create_session
from tidemark.sources import files
from tidemark.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
    }
    session = create_session("local[*]", settings)
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given_data() -> str:
    """Return the directory of the sample dataset at the medium scale factor (0.01)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session", params=["given_data", "odd_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def frame(spark) -> Callable[[str, list], DataFrame]:
    """Return a factory that creates a DataFrame from a DDL schema and rows."""
    return lambda schema, rows: spark.createDataFrame(
        build_arrow_table(schema, rows), schema
    )


@pytest.fixture
def empty_warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "empty-warehouse"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stopping(monkeypatch):
    """Return a context manager that injects and expects a failure around a table's commit.

    The failure is raised just before the commit, or just after it if `committed` is true.
    """

    @contextmanager
    def fail_at_commit(table: str, committed: bool = False) -> Iterator[None]:
        original_make_marker = files.make_marker

        def failing_make_marker(session: SparkSession, path: str) -> None:
            is_target_commit = f"/{table}/commits/" in path
            if committed or not is_target_commit:
                original_make_marker(session, path)
            if is_target_commit:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(files, "make_marker", failing_make_marker)
            yield

    return fail_at_commit


@pytest.fixture
def lose_executor(spark):
    """Return a function that simulates losing the only executor by dropping its shuffle outputs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def remove_shuffle_outputs() -> None:
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    return remove_shuffle_outputs
