"""Stage checkpointing, so that an interrupted job can resume from its last completed stage.

    <folder>/_source                  fingerprint of the input files
    <folder>/<stage>/attempt-2/       Parquet output, valid only once it has a `_FINISHED` marker

Nothing is overwritten or deleted: incomplete attempts are left in place and each retry gets a new
attempt number. Concurrent writers to the same folder are not supported.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from tidemark.sources import files
from tidemark.sources.scratch import short_lived

_log = logging.getLogger(__name__)


def record_or_verify_source(spark: SparkSession, folder: str, source: str) -> None:
    """Record the source files' fingerprint in `folder`, or raise if a different one is recorded."""
    source_files = spark.read.format("binaryFile").load(
        source, recursiveFileLookup=True
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    fingerprint = str(source_files.agg(digest).first()[0])
    fingerprint_path = f"{folder}/_source"
    if not files.exists(spark, fingerprint_path):
        files.write_text(spark, fingerprint_path, fingerprint)
    elif files.read_text(spark, fingerprint_path) != fingerprint:
        raise ValueError(
            f"{folder} holds results of other files than those now at {source}"
        )


def load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the completed checkpoint in `folder`, calling `compute` to create it if there is none.

    Scratch storage used by `compute` is released as soon as its result is written.
    """
    attempts = files.names_in(spark, folder)
    for attempt in attempts:
        if files.exists(spark, f"{folder}/{attempt}/_FINISHED"):
            _log.info("%s is finished already", folder)
            return spark.read.parquet(f"{folder}/{attempt}")
    path = next(
        f"{folder}/attempt-{n}" for n in count(1) if f"attempt-{n}" not in attempts
    )
    with short_lived(spark):
        compute().write.parquet(path)
    files.make_marker(spark, f"{path}/_FINISHED")
    return spark.read.parquet(path)
