"""Read and write raw provider pulls in the landing zone, as CSV, JSON Lines or Parquet files."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from tidemark.schemas import TABLES

# Pull timestamps are written with microseconds. Reads accept any ISO format without a time zone.
_WRITE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Read and write options per format. CSV follows RFC 4180 and preserves whitespace. Multiline
# fields make CSV files unsplittable (one task each), so land many files rather than one huge one.
FORMAT_OPTIONS = {
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "quoteAll": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}

# Pulls are read in permissive mode. CSV headers are read as data, so an invalid header is treated
# as a corrupt record.
_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "broken_record",
    "header": "false",
}
_IS_HEADER = """broken_record is not null and series_id ilike '%series_id'
    and lower(date_text) = 'date_text' and lower(value_text) = 'value_text'"""


def get_format_options(file_format: str) -> dict[str, str]:
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"file_format must be one of {list(FORMAT_OPTIONS)}, not {file_format!r}"
        )
    return FORMAT_OPTIONS[file_format]


def write_landed(lines: DataFrame, directory: str, file_format: str) -> None:
    """Append lines to a landing directory in the format that `read_landed` expects."""
    writer = lines.write.options(
        timestampNTZFormat=_WRITE_TIMESTAMP_FORMAT, **get_format_options(file_format)
    )
    writer.save(directory, file_format, "append")


def load_lines(
    reader: DataFrameReader | DataStreamReader, directory: str, file_format: str
) -> DataFrame:
    """Load all lines under a directory, with their source `file` and any `broken_record`.

    CSV can't distinguish empty strings from nulls; both are read as null and treated as missing.
    """
    schema_ddl = f"{TABLES['landed_observations'].columns}, broken_record string"
    reader = reader.option("recursiveFileLookup", True)
    permissive_reader = reader.schema(schema_ddl).options(
        **get_format_options(file_format) | _PERMISSIVE_OPTIONS
    )
    lines = permissive_reader.load(directory, file_format).withColumn(
        "file", col("_metadata.file_path")
    )
    return (
        lines.filter(f"({_IS_HEADER}) is not true") if file_format == "csv" else lines
    )


def read_landed(spark: SparkSession, dirs_by_format: Mapping[str, str]) -> DataFrame:
    """Union the `load_lines` output of one directory per format, adding a `file_format` column.

    An empty directory contributes no rows. A missing directory is an error, and so is a corrupt
    Parquet file, since it has no recoverable records.
    """
    dfs = [
        load_lines(spark.read, directory, file_format).withColumn(
            "file_format", lit(file_format)
        )
        for file_format, directory in dirs_by_format.items()
    ]
    return reduce(DataFrame.unionByName, dfs)
