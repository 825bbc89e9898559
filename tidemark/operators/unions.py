"""Stacking tables whose columns differ, and finding sharded tables by name."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from tidemark.functions.columns import ColumnOrSql, named, only, exclude_names


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union by column name, using a balanced tree to keep planning fast for thousands of inputs."""
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def union_relations(
    relations: Mapping[str, DataFrame],
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    column_types: Mapping[str, str] | None = None,
    where: ColumnOrSql | None = None,
    source_column: str | None = "source_relation",
) -> DataFrame:
    """Union named tables, matching column names case-insensitively.

    Each column is cast to its type in `column_types`, or else to its type in the first table that
    has it. Missing columns are filled with null. `where` is applied to each table's original
    columns, and `source_column` records the name of each row's source table.
    """
    if include and exclude:
        raise ValueError(
            "Give either columns to include or columns to exclude, not both"
        )
    if not relations:
        raise ValueError("There are no tables to stack")
    fields = {}
    for relation in relations.values():
        for field in relation.schema:
            fields.setdefault(field.name.lower(), field)
    selected_cols = only(fields, include) if include else exclude_names(fields, exclude)
    if not selected_cols:
        raise ValueError("No column is left to stack")
    overrides = {
        name.lower(): data_type for name, data_type in (column_types or {}).items()
    }

    def align_schema(source: str, relation: DataFrame) -> DataFrame:
        present_cols = only(selected_cols, relation.columns)
        columns = [lit(source).alias(source_column)] if source_column else []
        for name in selected_cols:
            value = (
                named(only(relation.columns, [name])[0])
                if name in present_cols
                else lit(None)
            )
            data_type = overrides.get(name, fields[name].dataType)
            columns.append(value.cast(data_type).alias(fields[name].name))
        return (relation if where is None else relation.filter(where)).select(columns)

    return union_all(
        [align_schema(source, relation) for source, relation in relations.items()]
    )


def find_tables(
    spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str = ""
) -> list[str]:
    """Return the qualified names of catalog tables matching case-insensitive SQL LIKE patterns."""
    schemas_df = spark.sql("show schemas").filter(
        col("namespace").ilike(schema_pattern)
    )
    name = col("tableName")
    is_match = name.ilike(table_pattern) & ~name.ilike(exclude) & ~col("isTemporary")
    return sorted(
        f"{schema.namespace}.{table.tableName}"
        for schema in schemas_df.collect()
        for table in spark.sql(f"show tables in {schema.namespace}")
        .filter(is_match)
        .collect()
    )


def find_tables_by_prefix(
    spark: SparkSession, schema_pattern: str, prefix: str, exclude: str = ""
) -> list[str]:
    """Find tables whose names start with `prefix`, treating LIKE wildcards in it as literals."""
    return find_tables(
        spark, schema_pattern, re.sub(r"([\\%_])", r"\\\1", prefix) + "%", exclude
    )


def union_by_pattern(
    spark: SparkSession,
    schema_pattern: str,
    table_pattern: str,
    exclude: str = "",
    source_column: str = "source_table",
) -> DataFrame:
    """Union the tables matched by `find_tables`, tagging rows with their unqualified table name."""
    table_names = find_tables(spark, schema_pattern, table_pattern, exclude)
    shards = {name.lower(): spark.table(name) for name in table_names}
    unioned_df = union_relations(shards, source_column=source_column)
    return unioned_df.withColumn(source_column, substring_index(source_column, ".", -1))
