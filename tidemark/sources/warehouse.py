"""A directory of tables accessed by name. Plain `<table>.parquet` datasets are also supported."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidemark.operators.joins import lookup_join
from tidemark.schemas import DEFAULT_BUCKETS, TABLES, TableSpec
from tidemark.sources import files
from tidemark.sources.scratch import new_scratch_path
from tidemark.sources.tables import Table

# Stored in place of a base path when a warehouse has none, so that it stays relocatable.
_NO_BASE = "none"


class Layout(NamedTuple):
    """The bucket count of keyed tables, and whether the warehouse holds a single market.

    Updating one market rewrites one bucket, so choose enough `buckets` to keep that write cheap.
    With `one_market`, the files have no `market_id` column and jobs see a `market_id` of 0.
    """

    buckets: int = DEFAULT_BUCKETS
    one_market: bool = False

    def of(self, name: str) -> TableSpec:
        spec = TABLES[name]._replace(buckets=self.buckets)
        has_market_id = "market_id" in spec.columns.split()
        return (
            spec._replace(unstored=("market_id",))
            if self.one_market and has_market_id
            else spec
        )


def _read_property(spark: SparkSession, root: str, name: str) -> str | None:
    return next(map(unquote, files.names_in(spark, f"{root}/_{name}")), None)


def _init_property(
    spark: SparkSession, root: str, name: str, requested: object, default: object
) -> None:
    """Persist a warehouse property on first use. Raise if a different value is requested later."""
    existing = _read_property(spark, root, name)
    if existing is None:
        value = default if requested is None else requested
        files.make_marker(spark, f"{root}/_{name}/{quote(str(value), safe='')}")
    elif requested is not None and str(requested) != existing:
        raise ValueError(f"The warehouse at {root} already has the {name} {existing}")


def _require_directory(spark: SparkSession, directory: str) -> None:
    if not files.exists(spark, directory):
        raise FileNotFoundError(f"There is no folder {directory}")


def _lacks_market_ids(spark: SparkSession, directory: str) -> bool | None:
    """Return whether the plain Parquet tables lack `market_id`, or None if there are no tables."""
    table_names = (
        "series_catalog",
        "series_history",
        "model_artifacts",
        "prediction_history",
    )
    paths = [
        path
        for name in table_names
        if files.exists(spark, path := f"{directory}/{name}.parquet")
    ]
    missing_id_flags = {
        "market_id" not in spark.read.parquet(path).columns for path in paths
    }
    if len(missing_id_flags) > 1:
        raise ValueError(f"Only some of the tables in {directory} have a market_id")
    return next(iter(missing_id_flags), None)


@dataclass(frozen=True)
class Warehouse:
    """The collection of tables under `root`.

    Each table's initial rows come from `base`: another warehouse, or a directory of plain Parquet
    data (`root` itself by default). The base is read-only, so existing data is used in place.
    """

    spark: SparkSession
    root: str
    base: Warehouse | str | None = None
    layout: Layout = Layout()
    _tables: dict[str, Table] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> Warehouse:
        """Load the warehouse in an existing directory, using its persisted base and layout."""
        stored_base = _read_property(spark, root, "base")
        layout = Layout()
        base = None if stored_base == _NO_BASE else stored_base
        _require_directory(spark, base or root)
        if stored_base:
            buckets, one_market = (
                _read_property(spark, root, name) for name in Layout._fields
            )
            if buckets is None:
                raise ValueError(
                    f"The warehouse at {root} has an earlier layout, without buckets"
                )
            layout = Layout(int(buckets), one_market == str(True))
        return cls(spark, root, base, layout)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        base: str | None = None,
        buckets: int | None = None,
        one_market: bool | None = None,
    ) -> Warehouse:
        """Open or create a persistent warehouse. Its base and `Layout` are fixed at creation.

        `one_market` is inferred to be true if the initial tables have no `market_id` column.
        """
        if base:
            _require_directory(spark, base)
        if buckets is not None and buckets < 1:
            raise ValueError(f"buckets must be positive, unlike {buckets}")
        if _read_property(spark, root, "base"):
            cls.at(spark, root)
        elif (
            inferred_one_market := _lacks_market_ids(spark, base or root)
        ) is not None:
            if one_market not in (None, inferred_one_market):
                raise ValueError(
                    f"The tables in {base or root} contradict one_market={one_market}"
                )
            one_market = inferred_one_market
        _init_property(spark, root, "buckets", buckets, DEFAULT_BUCKETS)
        _init_property(spark, root, "one_market", one_market, False)
        _init_property(
            spark,
            root,
            "base",
            files.get_qualified_uri(spark, base) if base else None,
            _NO_BASE,
        )
        return cls.at(spark, root)

    @classmethod
    def working_copy(cls, spark: SparkSession, directory: str) -> Warehouse:
        """Return a writable shallow clone of a warehouse. Changes are stored in scratch space."""
        source = cls.at(spark, directory)
        return cls(spark, new_scratch_path(spark, "warehouse"), source, source.layout)

    def keyed(self, df: DataFrame) -> DataFrame:
        """Add the `market_id` of 0 that jobs expect, if this is a single-market warehouse."""
        if not self.layout.one_market:
            return df
        return df.withColumn("market_id", lit(0).cast("bigint"))

    def unkeyed(self, df: DataFrame) -> DataFrame:
        """Drop `market_id` to match the stored schema, if this is a single-market warehouse."""
        return df.drop("market_id") if self.layout.one_market else df

    def table(self, name: str) -> Table:
        if isinstance(self.base, Warehouse):
            base = self.base.table(name)
            base_exists = base.exists()
        else:
            base = f"{self.base or self.root}/{name}.parquet"
            base_exists = files.exists(self.spark, base)
        if name not in self._tables:
            table = Table(self.spark, f"{self.root}/{name}", self.layout.of(name))
            self._tables.setdefault(name, table)
        self._tables[name].base = base if base_exists else None
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        """Return a table's current rows, or an empty DataFrame if it doesn't exist yet."""
        return self.table(name).read()

    def rows_of(self, name: str, markets_df: DataFrame) -> DataFrame:
        """Return a table's current rows for the given markets, scanning only their buckets."""
        ids_df = markets_df.select("market_id").distinct()
        return lookup_join(
            self.table(name).read(near=ids_df), ids_df, ["market_id"], "left_semi"
        )

    def require(self, name: str) -> DataFrame:
        """Return a required table's current rows. Raise `FileNotFoundError` if it is missing."""
        table = self.table(name)
        if not table.exists():
            directory = (
                self.base.root if isinstance(self.base, Warehouse) else self.root
            )
            raise FileNotFoundError(f"There is no table {name} in {directory}")
        return table.read()

    def compact(self, name: str) -> None:
        """Compact a table into one version with few files. Later reads skip earlier versions."""
        self.table(name).overwrite(self.require(name), "compacted")


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Return the current rows of a table that must exist in `directory`."""
    return Warehouse.at(spark, directory).require(name)
