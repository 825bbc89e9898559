"""Many-to-one joins that tolerate heavily skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add the non-key columns of `lookup_df` to `df` using a null-safe join on `keys`.

    Adaptive query execution splits a skewed key across tasks only if both sides come directly from
    a shuffle, which isn't true of a side just aggregated on the join keys. The null-safe condition
    forces a separate shuffle of that side, which is cheap at one row per key. Spark's size check
    decides whether to broadcast it instead.
    """
    if not keys:
        return df.withColumns(
            {name: lookup_df.select(name).scalar() for name in lookup_df.columns}
        )
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )
