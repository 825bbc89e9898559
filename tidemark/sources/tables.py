"""Typed Parquet tables with atomic writes, so that every job can be restarted safely.

An interrupted plain Parquet append or overwrite leaves a table partially written. Here each write
goes to its own directory and becomes visible only once its empty commit marker is created:

    <table>/rows/version=3/part=2024/bucket=5/         data files of version 3 for one partition
    <table>/rows/version=3/part=2024/bucket=5/_WHOLE   present if they hold the full partition
    <table>/commits/3.replace.label                    commit marker: version, write mode and label

A read is a single Parquet scan in which partition pruning skips the superseded directories.
Files are never renamed, modified or deleted, and a table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import re
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidemark.operators.joins import lookup_join
from tidemark.schemas import DEFAULT_PARTITION, TableSpec
from tidemark.session import limit_task_size
from tidemark.sources import files, scans
from tidemark.sources.placement import PartitionLayout

_log = logging.getLogger(__name__)

APPEND = "append"
REPLACE = "replace"
OVERWRITE = "overwrite"
_WHOLE = "_WHOLE"


class Commit(NamedTuple):
    number: int
    kind: str
    label: str


class Table:
    """A versioned table at `path`. Version 0 is the optional `base`: a table or plain Parquet."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        base: Table | str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.base = base
        self._placement = PartitionLayout(spec)
        self.schema, self._levels = self._placement.schema, list(self._placement.levels)
        self._commits: list[Commit] = []
        self._superseded: set[int] = set()
        self._base_dealing: scans.RepartitionPlan | None = None

    def create(self) -> Table:
        """Create an empty table if it doesn't already exist."""
        files.create_directory(self.spark, f"{self.path}/commits")
        return self

    def exists(self) -> bool:
        return bool(self.base) or files.exists(self.spark, f"{self.path}/commits")

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first. The list is cached until another writer writes."""
        last_version = self._commits[-1].number if self._commits else 0
        if not self._is_used(last_version) or self._is_used(last_version + 1):
            markers = (
                n.split(".") for n in files.names_in(self.spark, f"{self.path}/commits")
            )
            self._commits = sorted(
                Commit(int(version), *rest) for version, *rest in markers
            )
        return self._commits

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        return max((commit.number for commit in self.commits()[-1:]), default=0)

    def has_label(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(commit.label == label for commit in self.commits())

    def next_label(self, prefix: str) -> str:
        """Return a label for an in-progress job, which is stable until a commit uses it."""
        return f"{prefix}-{sum(c.label.startswith(f'{prefix}-') for c in self.commits()) + 1}"

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table doesn't exist.

        If `near` is given, only the partitions matching its rows are read. It should contain the
        table's bucket key, its partition column or both.
        """
        return self._near(self._current(near), near)

    def written(
        self, label: str | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows appended under `label`, or by default all current non-base rows."""
        if label is None:
            return self._near(self._current(with_base=False), near)
        return self._near(
            self._scan([c.number for c in self.commits() if c.label == label]), near
        )

    def append(self, df: DataFrame, label: str = "unnamed") -> DataFrame:
        """Append `df` and return its rows as read back from storage."""
        return self._write(APPEND, label, df)

    def append_once(self, df: DataFrame, label: str) -> DataFrame:
        """Append idempotently, skipping an already committed label. Return the label's rows."""
        return self.written(label) if self.has_label(label) else self.append(df, label)

    def overwrite(self, df: DataFrame, label: str = "unnamed") -> DataFrame:
        """Overwrite the table with `df` and return its rows as read back from storage."""
        return self._write(OVERWRITE, label, df)

    def replace(
        self, df: DataFrame, scope: DataFrame | None = None, label: str = "unnamed"
    ) -> DataFrame:
        """Replace stored rows with `df` by key, and return the new rows as read back from storage.

        The keys come from `scope`, which defaults to `df`. Keys in `scope` with no new row are
        deleted. A scope with only the first key column, such as the market, matches all keys with
        that prefix. Only the partitions containing those keys are rewritten.
        """
        if not self.spec.replace_key:
            raise ValueError(f"The table at {self.path} has no key to replace rows by")
        return self._write(
            REPLACE if self.base or self.version() else APPEND, label, df, scope
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/rows/version={version}"

    def _is_used(self, version: int) -> bool:
        return files.exists(self.spark, self._folder(version))

    def _near(self, df: DataFrame, near: DataFrame | None) -> DataFrame:
        partition_filter = self._placement.is_near(near if self.version() else None)
        return df.filter(partition_filter).select(self.schema.names)

    def _current(
        self, near: DataFrame | None = None, with_base: bool = True
    ) -> DataFrame:
        """Read each partition from the latest version that holds it in full, plus later writes."""
        versions = []
        covered_partitions = set()
        min_version_cases = "when false then 0"
        for version, mode, _ in reversed(self.commits()):
            if mode == REPLACE and (
                version in self._superseded or self._held(version) <= covered_partitions
            ):
                self._superseded.add(version)
                continue
            versions.append(version)
            if mode == OVERWRITE:
                with_base = False
                break
            if mode == REPLACE and (
                full_partitions := self._held(version, _WHOLE) - covered_partitions
            ):
                min_version_cases += (
                    f" when {self._placement.is_in(full_partitions)} then {version}"
                )
                covered_partitions |= full_partitions
        df = self._scan(versions)
        if self.base and with_base:
            base_df = (
                self.base.read(near)
                if isinstance(self.base, Table)
                else self._plain_base()
            )
            base_df = self._placement.placed(base_df).withColumn("version", lit(0))
            df = base_df.unionByName(df) if versions else base_df
        return df.filter(f"version >= case {min_version_cases} else 0 end")

    def _plain_base(self) -> DataFrame:
        """Read the plain Parquet base, repartitioning it if needed.

        Unlike the table's own files, base files may have row groups of any size.
        """
        df = self._load([self.base])
        if self._base_dealing is None:
            self._base_dealing = scans.plan_repartition(df)
        return scans.spread(df, self._base_dealing)

    def _held(self, version: int, marker: str = "") -> set[str]:
        return files.list_partition_dirs(
            self.spark, self._folder(version), len(self._levels), marker
        )

    def _load(
        self, paths: list[str], *partition_columns: str, **options: str
    ) -> DataFrame:
        reader = self.spark.read.schema(
            ", ".join([self.spec.columns, *partition_columns])
        )
        df = reader.options(**options).parquet(*paths).filter(lit(bool(paths)))
        if paths:
            limit_task_size(self.spark, files.get_scan_bytes(df))
        return df.fillna(0, self.spec.unstored) if self.spec.unstored else df

    def _scan(self, versions: list[int]) -> DataFrame:
        partition_columns = [
            "version int",
            *(f"{name} string" for name in self._levels),
        ]
        options = {"basePath": f"{self.path}/rows"} if versions else {}
        df = self._load(
            list(map(self._folder, versions)), *partition_columns, **options
        )
        if not (self.spec.partition and self.spec.partition.is_named_by_value):
            return df
        # The equality predicate lets Spark infer a partition filter from a filter on the column.
        non_default_df = df.filter(
            f"part = {self.spec.partition.column} and part != '{DEFAULT_PARTITION}'"
        )
        return non_default_df.union(df.filter(f"part = '{DEFAULT_PARTITION}'"))

    def _carry_over(self, scope: DataFrame, version_dir: str) -> None:
        """Copy the unchanged rows of each partition affected by `scope` into the new version."""
        key_columns = list(self.spec.replace_key)
        partition = self.spec.partition
        key_columns = (
            key_columns[:1] if scope.columns == key_columns[:1] else key_columns
        )
        replaced_df = keys_df = scope.select(key_columns).distinct()
        # Most dates in a stream are new, in which case nothing has to be rewritten.
        is_range_partitioned = partition and not partition.is_named_by_value
        if (
            is_range_partitioned
            or self._placement.levels_of(key_columns) != self._levels
        ):
            replaced_df = lookup_join(
                self.read(near=keys_df), keys_df, key_columns, "left_semi"
            )
        if affected_dirs := self._placement.folders_of(replaced_df):
            existing_df = (
                self._current()
                .filter(self._placement.is_in(affected_dirs))
                .select(self.schema.names)
            )
            self._placement.write(
                lookup_join(existing_df, keys_df, key_columns, "left_anti"), version_dir
            )
            files.create_marker_files(
                self.spark,
                [f"{version_dir}/{subdir}{_WHOLE}" for subdir in affected_dirs],
            )

    def _write(
        self, mode: str, label: str, df: DataFrame, scope: DataFrame | None = None
    ) -> DataFrame:
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"A label holds letters, digits, '_' and '-' only, not {label!r}"
            )
        # Skip version numbers taken by writes that never committed.
        version = next(n for n in count(self.version() + 1) if not self._is_used(n))
        self._placement.write(self._placement.conformed(df), self._folder(version))
        # List the new files now, so that this scan excludes any unchanged rows copied in below.
        written_df = self._scan([version]).select(self.schema.names)
        if mode == REPLACE:
            self._carry_over(
                written_df if scope is None else scope, self._folder(version)
            )
        files.make_marker(self.spark, f"{self.path}/commits/{version}.{mode}.{label}")
        self._commits.append(Commit(version, mode, label))
        if _log.isEnabledFor(logging.INFO):
            _log.info(
                "%s: write %d, %s of %d rows",
                self.path,
                version,
                mode,
                written_df.count(),
            )
        return written_df
