"""Serialization and strict parsing of the JSON metadata stored with each model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    explode,
    lit,
    map_from_arrays,
    struct,
    transform,
    try_element_at,
)

from tidemark.series.features import MODEL_FEATURES


def to_json(trained_at: datetime) -> Column:
    """Serialize the ten metadata fields to JSON from a selected model's columns and `labels`."""
    states = transform("labels", lambda _, state: state)
    return F.to_json(
        struct(
            lit(trained_at.isoformat()).alias("trained_at"),
            "n_components",
            lit(list(MODEL_FEATURES)).alias("feature_cols"),
            map_from_arrays(states, "labels").alias("regime_labels"),
            "bic_scores",
            *(
                concat(col(name).cast("string"), lit(" 00:00:00")).alias(name)
                for name in ("train_start", "train_end")
            ),
            "n_obs",
            lit("full").alias("covariance_type"),
            "converged",
        )
    )


def _cast_json_sql(value: str, type_pattern: str, data_type: str) -> str:
    """Build SQL that casts a JSON value to `data_type` if its type matches the pattern, else null."""
    return f"""if(schema_of_variant({value}) rlike '^({type_pattern})',
        try_cast({value} as {data_type}), null)"""


def _parse_json_sql(json_expr: str, schema: str) -> str:
    """Build SQL that parses strictly standard JSON. For duplicate keys, the last value is used."""
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    return f"from_json({json_expr}, '{schema}', {strict_options})"


def _extract_member_sql(name: str, data_type: str) -> str:
    return f"{_parse_json_sql('metadata', f'{name} {data_type}')}.{name}"


def _typed_field_sql(name: str, type_pattern: str, data_type: str) -> str:
    return _cast_json_sql(f"_json.{name}", type_pattern, data_type)


def _map_field_sql(name: str) -> str:
    """Build SQL that reads a JSON object as a map, keeping the last entry for duplicate keys."""
    later_keys = f"slice(map_keys(_json.{name}), place + 2, size(_json.{name}))"
    is_last = f"(entry, place) -> not array_contains({later_keys}, entry.key)"
    return f"map_from_entries(filter(map_entries(_json.{name}), {is_last}))"


def _date_field(name: str) -> str:
    string_expr = _typed_field_sql(name, "STRING", "string")
    return f"try_cast(regexp_extract({string_expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}', 0) as date)"


_FEATURE_COLS_SQL = _typed_field_sql(
    "feature_cols", "ARRAY<(STRING|VOID)>", "array<string>"
)
_SCORE_SQL = _cast_json_sql("score", "BIGINT|DECIMAL|DOUBLE", "double")

_FIELD_EXPRESSIONS = {
    "n_components": _typed_field_sql("n_components", "BIGINT", "int"),
    "feature_cols": f"if(exists({_FEATURE_COLS_SQL}, name -> name is null), null, {_FEATURE_COLS_SQL})",
    "regime_labels": _map_field_sql("regime_labels"),
    "bic_scores": f"transform_values({_map_field_sql('bic_scores')}, (size, score) -> {_SCORE_SQL})",
    "train_start": _date_field("train_start"),
    "train_end": _date_field("train_end"),
    "n_obs": _typed_field_sql("n_obs", "BIGINT", "bigint"),
    "converged": _typed_field_sql("converged", "BOOLEAN", "boolean"),
}

# Each member is parsed separately, so a type mismatch in one doesn't affect the others.
_MAP_FIELD_TYPES = {
    "regime_labels": "map<string, string>",
    "bic_scores": "map<string, variant>",
}

# Spark's parser ignores anything after the first JSON value. To reject trailing content, parse the
# text as the first element of a two-element array. The second element is the text's own hash, which
# trailing content cannot forge.
_PARSED_WITH_CHECKSUM = _parse_json_sql(
    """concat('[', metadata, ', "', md5(metadata), '"]')""", "array<string>"
)
_IS_JSON_OBJECT = rf"""metadata rlike r'^[ \t\r\n]*\{{'
    and slice({_PARSED_WITH_CHECKSUM}, 2, 2) = array(md5(metadata))"""


def with_metadata_fields(
    models: DataFrame, field_names: Sequence[str] = tuple(_FIELD_EXPRESSIONS)
) -> DataFrame:
    """Parse the given fields of `metadata` and add them as typed columns.

    A missing or wrongly typed field is null. All fields are null if the JSON is malformed.
    """
    members = (
        f"{_extract_member_sql(name, _MAP_FIELD_TYPES.get(name, 'variant'))} as {name}"
        for name in field_names
    )
    fields = (f"{_FIELD_EXPRESSIONS[name]} as {name}" for name in field_names)
    # Generators act as a pushdown barrier; without them, every reference would re-parse the JSON.
    parsed_expr = f"explode(array(if({_IS_JSON_OBJECT}, struct({', '.join(members)}), null))) as _json"
    typed_expr = f"inline(array(struct({', '.join(fields)})))"
    return models.selectExpr("*", parsed_expr).selectExpr(*models.columns, typed_expr)


def explode_state_metadata(models: DataFrame) -> DataFrame:
    """Return one typed row per stored model and state labeled in its metadata."""
    selected_bic = try_element_at("bic_scores", col("n_components").cast("string"))
    return (
        with_metadata_fields(models.drop("params"))
        .select("*", explode("regime_labels").alias("state", "regime_label"))
        .filter(col("state").rlike(r"^(0|[1-9][0-9]*)\z"))
        .select(
            "market_id",
            "model_name",
            "model_version",
            col("state").try_cast("int").alias("regime_state"),
            "regime_label",
            "n_components",
            array_join("feature_cols", ",").alias("feature_cols"),
            "train_start",
            "train_end",
            "n_obs",
            "converged",
            selected_bic.alias("bic"),
        )
        .filter(col("regime_state").isNotNull())
    )
