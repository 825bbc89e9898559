"""Helpers for column and column-name arguments."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

ColumnOrName = Column | str
ColumnOrSql = Column | str


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted so that it may contain dots or spaces."""
    return col("`" + name.replace("`", "``") + "`")


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def as_condition(condition: ColumnOrSql | None) -> Column:
    """Convert a Column or SQL string to a predicate; None matches every row."""
    if condition is None:
        return lit(True)
    return expr(condition) if isinstance(condition, str) else condition


def only(names: Iterable[str], include: Iterable[str]) -> list[str]:
    """Return the names that are in `include`, ignoring case and preserving order."""
    lowercase_names = {name.lower() for name in include}
    return [name for name in names if name.lower() in lowercase_names]


def exclude_names(names: Iterable[str], exclude: Iterable[str]) -> list[str]:
    """Return the names that are not in `exclude`, ignoring case and preserving order."""
    lowercase_names = {name.lower() for name in exclude}
    return [name for name in names if name.lower() not in lowercase_names]
