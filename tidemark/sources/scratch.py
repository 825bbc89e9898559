"""Scratch space on shared storage, for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources import files

_application_dirs: dict[str, str] = {}
_step_dir: ContextVar[str] = ContextVar("step_folder")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _create_scratch_dir(spark: SparkSession) -> str:
    """Create a randomly named directory that is deleted no later than application exit."""
    scratch_dir = f"{_get_scratch_root(spark)}/tidemark-{uuid.uuid4().hex}"
    file_system, hadoop_path = files.resolve_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir


def _get_current_scratch_dir(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_dirs:
        _application_dirs[app_id] = _create_scratch_dir(spark)
    return _step_dir.get(_application_dirs[app_id])


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Give a step its own scratch directory and delete it when the context exits.

    Long-running streams need this to avoid accumulating scratch data.
    """
    scratch_dir = _create_scratch_dir(spark)
    token = _step_dir.set(scratch_dir)
    try:
        yield
    finally:
        _step_dir.reset(token)
        file_system, hadoop_path = files.resolve_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under `spark.checkpoint.dir`, valid until the step or application ends."""
    return f"{_get_current_scratch_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(
    rows: DataFrame, purpose: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write rows to scratch storage and read them back, truncating their lineage.

    The result belongs to the `reader` session if one is given, otherwise to the original session.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)
