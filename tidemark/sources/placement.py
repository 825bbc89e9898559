"""Conform rows to a table's schema and map them to its partition directories."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidemark.schemas import Partition, TableSpec

# A scan can't split a row group, and sorted series pack tens of millions of rows into one.
ROWS_PER_FILE = 1_000_000


class PartitionLayout:
    """A table's directory layout. `levels` holds its partition columns, outermost first."""

    def __init__(self, spec: TableSpec):
        self.spec = spec
        self.schema = StructType.fromDDL(spec.columns)
        self.levels = {"part": spec.partition} if spec.partition else {}
        if (key := spec.bucket_key) and key not in spec.unstored:
            typed_key = f"cast({key} as {self.schema[key].dataType.simpleString()})"
            self.levels["bucket"] = Partition(
                key, f"pmod(hash({typed_key}), {spec.buckets})"
            )

    def levels_of(self, columns: Sequence[str]) -> list[str]:
        """Return the partition columns that can be derived from the given table columns."""
        return [name for name, level in self.levels.items() if level.column in columns]

    def placed(self, rows: DataFrame) -> DataFrame:
        """Add the partition columns that can be derived from `rows`."""
        partition_cols = self.levels_of(rows.columns)
        return rows.selectExpr(
            "*",
            *(
                f"string({self.levels[name].value}) as {name}"
                for name in partition_cols
            ),
        )

    def folders_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition paths of `rows`, formatted as "part=2024/bucket=5/".

        The result size is bounded by the number of buckets and date partitions.
        """
        partition_paths = (
            self.placed(rows)
            .selectExpr(_folder(self.levels_of(rows.columns)))
            .distinct()
        )
        return [path for (path,) in partition_paths.collect()]

    def is_in(
        self, partition_paths: Iterable[str], partition_cols: Sequence[str] = ()
    ) -> str:
        """Build a SQL predicate on the partition columns that matches the given partitions."""
        in_list = ", ".join(f"'{path}'" for path in sorted(partition_paths))
        return (
            f"{_folder(partition_cols or self.levels)} in ({in_list})"
            if in_list
            else "false"
        )

    def is_near(self, rows: DataFrame | None) -> str:
        """Build a SQL predicate that matches the partitions containing `rows`.

        Only partition columns derivable from `rows` are used. If there are none, all rows match.
        """
        if rows is None or not (partition_cols := self.levels_of(rows.columns)):
            return "true"
        return self.is_in(self.folders_of(rows), partition_cols)

    def conformed(self, rows: DataFrame) -> DataFrame:
        """Cast rows to the table's schema. A null in a non-nullable column raises an error."""
        select_exprs = []
        for field in (
            field for field in self.schema if field.name not in self.spec.unstored
        ):
            expr = f"cast({field.name} as {field.dataType.simpleString()})"
            if not field.nullable:
                expr = f"coalesce({expr}, raise_error('Required column {field.name} is null'))"
            select_exprs.append(f"{expr} as {field.name}")
        return rows.selectExpr(*select_exprs)

    def write(self, rows: DataFrame, directory: str) -> None:
        """Append rows as Parquet, writing few files per partition and splitting skewed ones."""
        rows = self.placed(rows).drop(*self.spec.unstored)
        if self.levels:
            sort_cols = [
                *self.levels,
                *(level.column for level in self.levels.values()),
            ]
            rows = rows.hint("rebalance", *self.levels).sortWithinPartitions(sort_cols)
        writer = rows.write.option("maxRecordsPerFile", ROWS_PER_FILE)
        writer.parquet(directory, "append", list(self.levels))


def _folder(partition_cols: Iterable[str]) -> str:
    return "concat({})".format(
        ", ".join(f"'{name}=', {name}, '/'" for name in partition_cols)
    )
