"""Queries that apply the generic table operators and column functions to stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, weekday

from tidemark.functions import arithmetic, geo, text, urls
from tidemark.operators import reshape, spines, unions
from tidemark.sources.warehouse import read_table

_PREDICTION_KEY_COLS = ["market_id", "obs_date", "scored_at"]


def generate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the integers from 1 to the row count of `series_history`."""
    return spines.generate_series(
        spark, read_table(spark, data_dir, "series_history").count()
    )


GENERATE_SERIES_SQL = (
    "select row_number() over () as generated_number from series_history"
)


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily, monthly and yearly date spines over each market's history."""
    history = read_table(spark, data_dir, "series_history")
    date_ranges = history.groupBy("market_id").agg(
        F.min("obs_date").alias("start"), F.max("obs_date").alias("end")
    )
    periods = spines.date_spine_per_key(
        date_ranges, ["market_id"], "start", "end", ["day", "month", "year"]
    )
    return periods.select(
        "market_id", "date_part", col("period_no").cast("int"), "period_start"
    )


DATE_SPINE_SQL = """
with spans as (
    select market_id, min(obs_date) as first_date, max(obs_date) as last_date,
        unnest(['day', 'month', 'year']) as date_part
    from series_history group by market_id
), periods as (
    select *, unnest(range(date_diff(date_part, first_date, last_date)))::int as period_no
    from spans
)
select market_id, date_part, period_no,
    (first_date + (period_no || ' ' || date_part)::interval)::date as period_start
from periods"""


def star_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the non-excluded prediction columns, aliased for comparison with a newer version."""
    return reshape.star_select(
        read_table(spark, data_dir, "prediction_history"),
        exclude=["REGIME_STATE", "Scored_At", "no_such_column"],
        prefix="pred_",
        suffix="_old",
    )


STAR_SELECT_SQL = r"""
select columns('(.*)') as "pred_\1_old"
from (select * exclude (regime_state, scored_at) from prediction_history)"""


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings in `markets` with null."""
    return reshape.blank_to_null(read_table(spark, data_dir, "markets"))


BLANK_TO_NULL_SQL = """
select * replace (
    nullif(market_name, '') as market_name,
    nullif(sector, '') as sector,
    nullif(desk_note, '') as desk_note
) from markets"""


def unpivot_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the predictions to one row per measure."""
    return reshape.unpivot(
        read_table(spark, data_dir, "prediction_history"),
        keep=_PREDICTION_KEY_COLS,
        remove=["regime_label", "regime_state"],
        cast_to="double",
        value_name="field_value",
    )


UNPIVOT_PREDICTIONS_SQL = """
select market_id, obs_date, scored_at, field_name, field_value
from prediction_history unpivot include nulls (
    field_value for field_name
    in (prob_compression, prob_elevated, prob_stress, hy_oas, stress_composite)
)"""


def group_by_leading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ingestion stats by market and date, the first two columns of `series_history`."""
    return reshape.group_by_leading(
        read_table(spark, data_dir, "series_history"), 2
    ).agg(
        count("*").alias("n_rows"),
        count("obs_value").alias("n_values"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


GROUP_BY_LEADING_SQL = """
select market_id, obs_date,
    count(*) as n_rows, count(obs_value) as n_values, max(ingested_at) as last_ingested_at
from series_history group by 1, 2"""


def union_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the weekday rows of `series_history` and `prediction_history` by column name."""
    table_names = ["series_history", "prediction_history"]
    return unions.union_relations(
        {name: read_table(spark, data_dir, name) for name in table_names},
        exclude=["SERIES_ID", "REGIME_STATE", "Stress_Composite"],
        column_types={"market_id": "string"},
        where=weekday("obs_date") < 5,
    )


UNION_RELATIONS_SQL = """
select * exclude (series_id, regime_state, stress_composite)
    replace (market_id::varchar as market_id)
from (
    select 'series_history' as source_relation, * from series_history
    union all by name
    select 'prediction_history' as source_relation, * from prediction_history
) where isodow(obs_date) <= 5"""


def safe_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each prediction's probability total, margin and odds, handling nulls and zeros."""
    compression_col = "prob_compression"
    elevated_col = "prob_elevated"
    stress_col = "prob_stress"
    return read_table(spark, data_dir, "prediction_history").select(
        *_PREDICTION_KEY_COLS,
        arithmetic.safe_add(compression_col, elevated_col, stress_col).alias(
            "prob_total"
        ),
        arithmetic.safe_subtract(stress_col, elevated_col, compression_col).alias(
            "stress_margin"
        ),
        arithmetic.safe_divide(stress_col, compression_col).alias("stress_odds"),
    )


SAFE_ARITHMETIC_SQL = """
select market_id, obs_date, scored_at,
    ifnull(prob_compression, 0) + ifnull(prob_elevated, 0) + ifnull(prob_stress, 0) as prob_total,
    ifnull(prob_stress, 0) - ifnull(prob_elevated, 0) - ifnull(prob_compression, 0)
        as stress_margin,
    if(prob_compression <> 0, prob_stress / prob_compression, null) as stress_odds
from prediction_history"""


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic hashed surrogate key for each ingestion log row."""
    key = text.surrogate_key(
        ["market_id", "run_id", "min_date", "error_message"], null_text=""
    )
    ingestion_log = read_table(spark, data_dir, "ingestion_log")
    return ingestion_log.select("market_id", "run_at", key.alias("surrogate_key"))


SURROGATE_KEY_SQL = """
select market_id, run_at,
    md5(concat(market_id, '-', run_id, '-', min_date, '-', error_message)) as surrogate_key
from ingestion_log"""


def haversine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between each market's venue and data feed, in miles and kilometres."""
    venue_coords = ("venue_lat", "venue_lon")
    feed_coords = ("feed_lat", "feed_lon")
    distances = [
        geo.haversine_distance(venue_coords, feed_coords, unit).alias(
            f"distance_{unit}"
        )
        for unit in ("mi", "km")
    ]
    return read_table(spark, data_dir, "markets").select("market_id", *distances)


HAVERSINE_DISTANCE_SQL = """
select market_id, 7922 * asin(sqrt(case when h > 1 then 1 when h < 0 then 0 else h end))
    as distance_mi, distance_mi * 1.60934 as distance_km
from (
    select *, sin(radians(feed_lat - venue_lat) / 2) ^ 2 + cos(radians(venue_lat))
        * cos(radians(feed_lat)) * sin(radians(feed_lon - venue_lon) / 2) ^ 2 as h
    from markets
)"""


def slugify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each market name to a slug that is safe as a column or directory name."""
    markets = read_table(spark, data_dir, "markets")
    return markets.select("market_id", text.slugify("market_name").alias("slug"))


SLUGIFY_SQL = r"""
select market_id,
    lower(ifnull(market_name, ''))
        .regexp_replace('[ -]+', '_', 'g')
        .regexp_replace('[^a-z0-9_]', '', 'g')
        .regexp_replace('^([0-9])', '_\1') as slug
from markets"""


def _count_pages(spark: SparkSession, data_dir: str, group_col: Column) -> DataFrame:
    return (
        read_table(spark, data_dir, "pages")
        .groupBy(group_col)
        .agg(count("*").alias("n_pages"))
    )


def url_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages per URL host."""
    return _count_pages(spark, data_dir, urls.url_host("url").alias("host"))


URL_HOST_SQL = """
select url.replace('android-app://', '').replace('http://', '').replace('https://', '')
    .string_split_regex('[/?]')[1] as host, count(*) as n_pages
from pages group by all"""


def url_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages per URL path."""
    return _count_pages(spark, data_dir, urls.url_path("url").alias("path"))


URL_PATH_SQL = """
select case when contains(rest, '/') then string_split(substr(rest, instr(rest, '/') + 1), '?')[1]
    when contains(rest, '?') then '' else rest end as path, count(*) as n_pages
from (select url.replace('http://', '').replace('https://', '') as rest from pages) group by all"""


def url_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages per traffic source, taken from the `utm_source` query parameter."""
    utm_source = urls.url_parameter("url", "utm_source")
    return _count_pages(spark, data_dir, utm_source.alias("parameter_value"))


URL_PARAMETER_SQL = """
select nullif(string_split(string_split(url, 'utm_source=')[2], '&')[1], '') as parameter_value,
    count(*) as n_pages
from pages group by all"""
