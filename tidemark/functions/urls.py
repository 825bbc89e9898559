"""Extract URL components with string operations that tolerate malformed and schemeless URLs.

Values are not decoded or case-normalized, and ports and fragments are not stripped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    replace,
    split_part,
    substring_index,
    when,
)

from tidemark.functions.columns import ColumnOrName, as_column

# Schemes to strip, in order, before extracting the host or path.
HOST_SCHEMES = ("android-app://", "http://", "https://")
PATH_SCHEMES = ("http://", "https://")


def _strip_schemes(url: ColumnOrName, schemes: Sequence[str]) -> Column:
    stripped = as_column(url)
    for scheme in schemes:
        stripped = replace(stripped, lit(scheme))
    return stripped


def url_host(url: ColumnOrName) -> Column:
    """Extract the host: the text before the first '/' or '?' after stripping the scheme."""
    return regexp_extract(_strip_schemes(url, HOST_SCHEMES), "^[^/?]*", 0)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path: the text between the first '/' after the scheme and the next '?'.

    Without a '/', returns an empty string if there is a query, or the whole stripped URL otherwise.
    """
    stripped = _strip_schemes(url, PATH_SCHEMES)
    return when(
        stripped.rlike("[/?]"), regexp_extract(stripped, "/([^?]*)", 1)
    ).otherwise(stripped)


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract the value after the first `name=`, or null if it is missing or empty.

    This also matches longer parameter names that end in `name`.
    """
    remainder = split_part(url, lit(f"{name}="), lit(2))
    return nullif(substring_index(remainder, "&", 1), lit(""))
