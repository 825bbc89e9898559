"""Executor-side binary file I/O on any file system Arrow supports, such as local, HDFS or S3."""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def require_arrow_filesystem(folder: str) -> None:
    """Fail before any task starts if Arrow cannot access `folder`, even though Hadoop might."""
    try:
        file_system, path = _resolve_uri(folder)
        file_system.get_file_info(path)
    except (pa.ArrowException, OSError) as error:
        reason = "token files need a scheme and credentials that Arrow's file systems know too"
        raise OSError(f"Arrow can't reach {folder}: {reason}") from error


def create(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    return file_system.open_output_stream(path, compression=None)


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for reading byte ranges with `read_at`."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)
