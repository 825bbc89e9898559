"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession


def _get_java_class(spark: SparkSession, name: str):
    """Look up a class by fully qualified name, in one Py4J call rather than one per package."""
    return getattr(spark._jvm, name)


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path or URI."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def get_scan_bytes(scan: DataFrame) -> int:
    """Return the total size of a scan's input files, using Spark's existing file listing."""
    return int(str(scan._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it doesn't exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return _relative_paths(spark, entries, 1)


def list_partition_dirs(
    spark: SparkSession, folder: str, depth: int, holding: str = ""
) -> set[str]:
    """List the partition directories `depth` levels below `folder`, formatted as "a=1/b=2/".

    If `holding` is given, only partitions containing a file that matches it are returned.
    """
    glob_parts = ["*=*"] * depth + [holding] * bool(holding)
    file_system, hadoop_path = resolve_path(spark, "/".join([folder, *glob_parts]))
    paths = _relative_paths(
        spark, file_system.globStatus(hadoop_path), len(glob_parts) + 1
    )
    return {
        "".join(f"{name}/" for name in path.split("/")[1 : depth + 1]) for path in paths
    }


def _relative_paths(spark: SparkSession, entries, levels: int) -> list[str]:
    """Return the last `levels` components of each entry's path. The prefixes must be identical."""
    if not entries:
        return []
    # Join the paths in the JVM, as "{a,b}", to avoid several Py4J calls per entry.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
    joined = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    parent = paths[0].toString().rsplit("/", levels)[0]
    return f",{joined[1:-1]}".split(f",{parent}/")[1:]


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def create_directory(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    write_text(spark, path, "")


def create_marker_files(spark: SparkSession, paths: Sequence[str]) -> None:
    """Create empty marker files concurrently, since the work is I/O-bound."""
    with ThreadPoolExecutor() as pool:
        list(pool.map(partial(make_marker, spark), paths))
