"""Count data quality check failures per group in one pass over each table, and assign statuses."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    expr,
    from_json,
    inline,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from tidemark.functions.arithmetic import zero_if_null
from tidemark.functions.columns import ColumnOrSql, as_condition
from tidemark.operators.unions import union_all
from tidemark.quality import row_checks

PASS, WARN, ERROR = "pass", "warn", "error"
FAILURE_COUNTS_COL = "_tally"

NOT_NULL = "not_null"
NON_NEGATIVE = "non_negative"
UNIQUE = "unique"
_ROW_CHECK_CONDITIONS = {
    NOT_NULL: row_checks.is_null,
    NON_NEGATIVE: row_checks.is_negative,
}


@dataclass(frozen=True)
class SeverityConfig:
    """Thresholds that map a failure count to a status, given as SQL comparisons such as "> 20".

    With severity `warn`, the status is never `error`.
    """

    severity: str = ERROR
    warn_if: str = "> 0"
    error_if: str = "> 0"

    def __post_init__(self) -> None:
        if self.severity not in (WARN, ERROR):
            raise ValueError(
                f"severity must be {WARN!r} or {ERROR!r}, not {self.severity!r}"
            )

    def status(self, failures_col: str = "failures") -> Column:
        """Return the status for the failure count in `failures_col`."""
        warn_or_pass = when(expr(f"{failures_col} {self.warn_if}"), WARN).otherwise(
            PASS
        )
        if self.severity == WARN:
            return warn_or_pass
        return when(expr(f"{failures_col} {self.error_if}"), ERROR).otherwise(
            warn_or_pass
        )


@dataclass(frozen=True)
class Check:
    """A data quality check on one column of a relation, applied to the rows matching `where`.

    `not_null` and `non_negative` count failing rows, and `unique` counts duplicated values. A
    custom check supplies either `condition`, which maps a column name to a failure condition as in
    `row_checks`, or `violations`, which takes a DataFrame and column name and returns the failures.
    """

    relation: str
    column: str
    name: str
    grading: SeverityConfig = SeverityConfig()
    where: ColumnOrSql | None = None
    condition: Callable[[str], Column] | None = None
    violations: Callable[[DataFrame, str], DataFrame] | None = None

    def __post_init__(self) -> None:
        is_built_in = self.name in (*_ROW_CHECK_CONDITIONS, UNIQUE)
        if is_built_in + bool(self.condition) + bool(self.violations) != 1:
            raise ValueError(
                f"{self.name!r} must be built in, or have a condition or violations"
            )

    def counted_rows(self) -> Column:
        """Return a predicate for failing rows or, for `unique`, rows to check for duplicates."""
        if self.name == UNIQUE:
            predicate = col(self.column).isNotNull()
        else:
            predicate = (self.condition or _ROW_CHECK_CONDITIONS[self.name])(
                self.column
            )
        return predicate if self.where is None else as_condition(self.where) & predicate


def _group_checks_into_passes(checks: Sequence[Check]) -> list[list[Check]]:
    """Group checks that can share an aggregation: a relation's row checks and one `unique`."""
    unique_columns = {
        check.relation: check.column for check in checks if check.name == UNIQUE
    }
    shared_passes: dict[tuple, list[Check]] = {}
    for check in checks:
        if not check.violations:
            column = (
                check.column
                if check.name == UNIQUE
                else unique_columns.get(check.relation)
            )
            shared_passes.setdefault((check.relation, column), []).append(check)
    return [*shared_passes.values(), *([check] for check in checks if check.violations)]


def _count_failures(
    rows: DataFrame, checks: list[Check], by: Sequence[str]
) -> DataFrame:
    """Return a `_failures` array per group, with one count for each check in the pass."""
    first_check = checks[0]
    if FAILURE_COUNTS_COL in rows.columns:
        sums = [F.sum(col(FAILURE_COUNTS_COL)[index]) for index in range(len(checks))]
        return rows.groupBy(*by).agg(array(sums).alias("_failures"))
    if first_check.violations:
        rows = first_check.violations(
            rows.filter(as_condition(first_check.where)), first_check.column
        )
        return rows.groupBy(*by).agg(array(F.count("*")).alias("_failures"))

    counts = [count_if(check.counted_rows()) for check in checks]
    unique_column = next(
        (check.column for check in checks if check.name == UNIQUE), None
    )
    if unique_column:
        per_value_counts = {
            f"_count_{index}": (
                (count > 1).cast("bigint") if check.name == UNIQUE else count
            )
            for index, (check, count) in enumerate(zip(checks, counts))
        }
        rows = rows.groupBy(*by, col(unique_column).alias("_value")).agg(
            *(count.alias(name) for name, count in per_value_counts.items())
        )
        counts = [F.sum(name) for name in per_value_counts]
    return rows.groupBy(*by).agg(array(*counts).alias("_failures"))


def count_row_check_failures(checks: Sequence[Check], relation: str) -> Column:
    """Return a relation's row check failure counts as an expression for an existing aggregation."""
    relation_checks = [check for check in checks if check.relation == relation]
    if any(check.name == UNIQUE or check.violations for check in relation_checks):
        raise ValueError(f"Not all checks of {relation} can be counted row by row")
    return array([count_if(check.counted_rows()) for check in relation_checks]).alias(
        FAILURE_COUNTS_COL
    )


def _build_check_metadata(
    passes: list[list[Check]], severity_configs: list[SeverityConfig]
) -> Column:
    """Build a literal array of each check's identifiers and its count and severity indexes."""
    metadata = [
        {
            "relation_name": check.relation,
            "column_name": check.column,
            "check_name": check.name,
            "_pass": pass_index,
            "_slot": check_index,
            "_grading": severity_configs.index(check.grading),
        }
        for pass_index, checks in enumerate(passes)
        for check_index, check in enumerate(checks)
    ]
    schema = """array<struct<relation_name string, column_name string, check_name string,
        _pass int, _slot int, _grading int>>"""
    return from_json(lit(json.dumps(metadata)), schema)


def run_checks(
    relations: Mapping[str, DataFrame], checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return `failures` and `status` for every check, for each group seen by at least one check.

    A relation may be passed pre-aggregated if it includes the `count_row_check_failures` column.
    """
    passes = _group_checks_into_passes(checks)
    severity_configs = list(dict.fromkeys(check.grading for check in checks))
    count_dfs = [
        _count_failures(relations[pass_checks[0].relation], pass_checks, by).withColumn(
            "_pass", lit(pass_index)
        )
        for pass_index, pass_checks in enumerate(passes)
    ]
    failures_by_pass = map_from_entries(collect_list(struct("_pass", "_failures")))
    return (
        union_all(count_dfs)
        .groupBy(*by)
        .agg(failures_by_pass.alias("_by_pass"))
        .select("*", inline(_build_check_metadata(passes, severity_configs)))
        .withColumn(
            "failures", zero_if_null(try_element_at("_by_pass", "_pass")[col("_slot")])
        )
        .withColumn(
            "status",
            array([config.status() for config in severity_configs])[col("_grading")],
        )
        .select(*by, "relation_name", "column_name", "check_name", "failures", "status")
    )


def find_groups_with_errors(results_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the groups in `run_checks` output that an error blocks. Warnings are non-blocking."""
    return results_df.filter(col("status") == ERROR).select(*by).distinct()
