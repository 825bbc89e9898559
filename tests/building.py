"""Helpers for building test data."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.schemas import TABLES
from tidemark.sources.tables import Table


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2024, 1, 1) + timedelta(days=int(number) - 1)


def at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after 2024-07-01 00:00."""
    return datetime(2024, 7, 1) + timedelta(hours=float(hours))


def get_nullable_schema(table_name: str) -> str:
    """Return the table's DDL schema with every column made nullable."""
    return TABLES[table_name].columns.replace(" not null", "")


def build_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def write_table(data_dir: Path | str, name: str, rows: list[tuple]) -> None:
    """Write rows to `<data_dir>/<name>.parquet` using the table's declared columns."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(get_nullable_schema(name), rows), f"{data_dir}/{name}.parquet"
    )


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def random_params(rng: np.random.Generator, n_states: int, n_features: int = 6) -> dict:
    """Generate random `params` for a valid HMM with high self-transition probabilities."""
    factors = rng.normal(0, 0.3, (n_states, n_features, n_features))
    arrays = {
        "start_prob": rng.dirichlet(np.ones(n_states)),
        "trans": 0.8 * np.eye(n_states)
        + 0.2 * rng.dirichlet(np.ones(n_states), n_states),
        "means": rng.normal(0, 0.6, (n_states, n_features)),
        "covars": factors @ factors.transpose(0, 2, 1) + 0.5 * np.eye(n_features),
        "scaler_mean": rng.normal(0, 0.2, n_features),
        "scaler_scale": rng.uniform(0.7, 1.4, n_features),
    }
    return {name: values.tolist() for name, values in arrays.items()}


def corrupt_parquet_files(
    base_dir: Path | str, pattern: str, exclude: str | None = None
) -> None:
    """Corrupt the Parquet files under matching directories so that any job reading them fails."""
    matching_files = Path(base_dir).glob(f"{pattern}/**/*.parquet")
    target_files = [file for file in matching_files if exclude not in file.parts]
    assert target_files
    for file in target_files:
        file.write_text("Made unreadable by the test")


def get_last_written_partitions(table: Table) -> set[str]:
    version_dir = Path(f"{table.path}/rows/version={table.version()}")
    return {
        str(file.parent.relative_to(version_dir))
        for file in version_dir.glob("**/*.parquet")
    }


def get_bucket_partition(table: Table, market: int) -> str:
    bucket_sql = f"select pmod(hash(bigint({market})), {table.spec.buckets})"
    return f"bucket={table.spark.sql(bucket_sql).first()[0]}"
