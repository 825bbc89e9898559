"""Queries for ingesting provider pulls, backfilling series and reporting data coverage."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, desc, lit

from tidemark.operators.joins import lookup_join
from tidemark.operators.ranking import top_n_per_key
from tidemark.plans.ingest import LoadResult, backfill, ingest, normalize
from tidemark.regimes import predictions
from tidemark.series import history, pulls
from tidemark.sources.warehouse import Warehouse, read_table

_log = logging.getLogger(__name__)


def _tally(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = read_table(spark, data_dir, "landed_observations")
    return pulls.aggregate_lines(
        lines_df, read_table(spark, data_dir, "series_catalog")
    )


def _load(spark: SparkSession, data_dir: str) -> LoadResult:
    warehouse = Warehouse.working_copy(spark, data_dir)
    return ingest(warehouse, warehouse.require("landed_observations"))


PARSED_LINES_SQL = r"""
select *,
    case when regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') and day_text >= '0001'
        then try_cast(day_text as date) end as obs_date,
    case when regexp_full_match(number_text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        then try_cast(number_text as double) end as obs_value,
    case when obs_date is null then 'malformed_date'
        when number_text not in ('', '.', 'NaN') and not coalesce(isfinite(obs_value), false)
        then 'malformed_value' end as problem
from (
    select *, trim(date_text, ' ') as day_text, trim(coalesce(value_text, ''), ' ') as number_text
    from landed_observations
)"""


def series_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed lines into typed daily observations, writing rejects to `rejected_lines`."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    observations_df = normalize(warehouse, warehouse.require("landed_observations"))
    if rejected_count := warehouse.read("rejected_lines").count():
        _log.warning(
            "%d lines are left out; see %s/rejected_lines",
            rejected_count,
            warehouse.root,
        )
    return observations_df


SERIES_NORMALIZE_SQL = f"""
select market_id, series_name, series_id, pulled_at, obs_date, avg(obs_value) as obs_value
from ({PARSED_LINES_SQL}) join series_catalog using (series_id)
where problem is null and obs_date >= date '2005-01-01'
    and (end_date is null or obs_date <= end_date)
group by all"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected landed lines with their rejection reasons, to report to the provider."""
    return pulls.rejected_lines(_tally(spark, data_dir)).drop("file", "broken_record")


REJECTED_LINES_SQL = f"""
select series_id, pulled_at, date_text, value_text,
    case when market_id is null then 'unknown_series' else problem end as reason
from ({PARSED_LINES_SQL}) left join series_catalog using (series_id)
where market_id is null or problem is not null"""


def dq_extract_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pulled series' validation result, which determines whether its run is loaded."""
    return pulls.validate_pulls(pulls.pulled_days(_tally(spark, data_dir)))


DQ_EXTRACT_GATE_SQL = f"""
with lines as (
    select market_id, pulled_at, series_name, count(problem) as n_malformed
    from ({PARSED_LINES_SQL}) join series_catalog using (series_id) group by all
), counted as (
    select market_id, pulled_at, series_name, n_malformed, count(obs_date) as n_rows,
        count(obs_date) - count(obs_value) as n_missing,
        count(*) filter (obs_value < 0) as n_negative
    from lines left join ({SERIES_NORMALIZE_SQL}) using (market_id, pulled_at, series_name)
    group by all
)
select *, case when n_malformed > 0 then 'malformed'
    when 5 * n_missing > 2 * n_rows then 'too_many_missing'
    when series_name = 'hy_oas' and n_negative > 0 then 'negative_spread'
    else 'passed' end as verdict
from counted"""


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed runs and return the observations appended to the history."""
    return _load(spark, data_dir).appended


INCREMENTAL_INGEST_SQL = f"""
with failing as (select * from ({DQ_EXTRACT_GATE_SQL}) where verdict <> 'passed'),
passing as (select * from ({SERIES_NORMALIZE_SQL}) anti join failing using (market_id, pulled_at))
select market_id, obs_date, series_name, series_id, obs_value, pulled_at as ingested_at
from passing as p
where not exists (
    select 1 from series_history as h
    where h.market_id = p.market_id and h.series_name = p.series_name and h.obs_date >= p.obs_date
) and not exists (
    select 1 from passing as e
    where e.market_id = p.market_id and e.series_name = p.series_name
        and e.pulled_at < p.pulled_at and e.obs_date >= p.obs_date
)"""


def ingestion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed runs and return the new audit log rows, one per run."""
    return _load(spark, data_dir).audit


INGESTION_AUDIT_SQL = f"""
with runs as (
    select market_id, pulled_at as run_at,
        min(printf('%s: %s (%d malformed lines; of %d days %d missing and %d negative)',
            series_name, verdict, n_malformed, n_rows, n_missing, n_negative)
        ) filter (verdict <> 'passed') as error_message
    from ({DQ_EXTRACT_GATE_SQL}) group by all
), catalogued as (select market_id, count(*)::int as series_pulled from series_catalog group by all)
select r.market_id, strftime(run_at, '%Y%m%d_%H%M%S') as run_id, run_at, series_pulled,
    count(obs_date)::int as rows_inserted, min(obs_date) as min_date, max(obs_date) as max_date,
    if(error_message is null, 'success', 'failed') as status, error_message
from runs as r
join catalogued using (market_id)
left join ({INCREMENTAL_INGEST_SQL}) as a on a.market_id = r.market_id and ingested_at = run_at
group by all"""


def series_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite both spread series with their archive pulls and return the full history."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    backfill(warehouse, warehouse.require("archive_pulls"))
    return warehouse.read("series_history")


SERIES_BACKFILL_SQL = """
with pulls as (
    select * from archive_pulls join series_catalog using (series_id)
    where series_name in ('hy_oas', 'ig_oas')
)
select * from series_history anti join pulls using (market_id, series_name)
union all
select market_id, entry.obs_date, series_name, series_id, entry.obs_value, pulled_at
from (select * exclude (observations), unnest(observations) as entry from pulls)
where entry.obs_date >= date '1996-01-01' and not isnan(entry.obs_value)"""


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and row count of each stored series."""
    return history.coverage(read_table(spark, data_dir, "series_history"))


SERIES_COVERAGE_SQL = """
select market_id, series_name,
    min(obs_date) as first_date, max(obs_date) as last_date, count(*) as n_rows
from series_history group by all"""


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog series' last loaded date, its market's last scored date and the lag."""
    loaded_df = history.get_high_water_marks(
        read_table(spark, data_dir, "series_history")
    )
    scored_df = predictions.scored_through(
        read_table(spark, data_dir, "prediction_history")
    )
    series_df = read_table(spark, data_dir, "series_catalog").join(
        loaded_df, history.SERIES_KEY, "left"
    )
    return lookup_join(series_df, scored_df, ["market_id"], "left").select(
        *history.SERIES_KEY,
        "loaded_through",
        "scored_through",
        datediff("loaded_through", "scored_through").alias("days_unscored"),
    )


HIGH_WATER_MARKS_SQL = """
select market_id, series_name, loaded_through, scored_through,
    (loaded_through - scored_through)::int as days_unscored
from series_catalog
left join (
    select market_id, series_name, max(obs_date) as loaded_through from series_history group by all
) using (market_id, series_name)
left join (
    select market_id, max(obs_date) as scored_through from prediction_history group by all
) using (market_id)"""


def recent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's five latest load attempts and five latest predictions to check a run."""

    def get_latest_rows(table: str, kind: str, *order_by) -> DataFrame:
        latest_df = top_n_per_key(
            read_table(spark, data_dir, table),
            ["market_id"],
            order_by,
            5,
            "recency_rank",
        )
        return latest_df.withColumn("kind", lit(kind))

    common_columns = ["market_id", "kind", "recency_rank"]
    runs_df = get_latest_rows(
        "ingestion_log", "run", desc("run_at"), "status", desc("rows_inserted")
    )
    predictions_df = get_latest_rows(
        "prediction_history", "prediction", desc("obs_date"), desc("scored_at")
    )
    runs_df = runs_df.selectExpr(
        *common_columns, "run_at as written_at", "status as detail", "rows_inserted"
    )
    predictions_df = predictions_df.selectExpr(
        *common_columns,
        "scored_at as written_at",
        "regime_label as detail",
        "obs_date",
        "prob_stress",
    )
    return runs_df.unionByName(predictions_df, allowMissingColumns=True)


RECENT_ROWS_SQL = """
select * from (
    select market_id, 'run' as kind,
        row_number() over (
            partition by market_id order by run_at desc, status, rows_inserted desc
        )::int as recency_rank,
        run_at as written_at, status as detail, rows_inserted,
        null::date as obs_date, null::double as prob_stress
    from ingestion_log
    union all
    select market_id, 'prediction',
        row_number() over (partition by market_id order by obs_date desc, scored_at desc)::int,
        scored_at, regime_label, null, obs_date, prob_stress
    from prediction_history
) where recency_rank <= 5"""
