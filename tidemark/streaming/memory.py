"""Per-market state for the scoring streams, held in Spark's keyed state store.

A market's state is its feature history with one row per date, so its size is bounded: thirty years
take half a megabyte. The history is independent of the model and stays valid after retraining. A
micro-batch reads and updates state only for the markets it contains, and emits their history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lit,
    nullif,
    unix_date,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.regimes import registry
from tidemark.regimes.sequences import DAY_FIELDS

# State stores dates as days since the Unix epoch, with this sentinel representing null.
_NULL_DAY_SENTINEL = -(2**31)

_VALUE_COLUMNS = list(DAY_FIELDS[1:])
_DAY_DTYPE = np.dtype(
    [("obs_date", "<i4"), *((name, "<f8") for name in _VALUE_COLUMNS)]
)
_DAY_SCHEMA = ", ".join(
    ["market_id long", "obs_date int", *(f"{name} double" for name in _VALUE_COLUMNS)]
)


def accumulate_days(features_df: DataFrame) -> DataFrame:
    """Emit the full history of each market in a batch, flagging the batch's dates as `arrived`.

    Rows are deduplicated by date, keeping the first. A null date, or a new date earlier than the
    latest in state, is flagged `is_late`: it is emitted once and not stored. Rows with a missing
    feature are dropped.
    """
    output_schema = f"{_DAY_SCHEMA}, arrived boolean, is_late boolean"
    return _apply_with_state_by_market(
        _to_day_events(features_df),
        _update_day_state,
        output_schema,
        "days binary",
        ["obs_date"],
    )


def accumulate_days_with_models(features_df: DataFrame, models: DataFrame) -> DataFrame:
    """Like `accumulate_days`, adding each market's last usable model and its validity period.

    A market's active model is its highest version so far, and models take effect before feature
    rows of the same date. The usable `model_version`, if any, became active on `rebuilt_on`, or
    before this batch if that is null. It is valid until `ends_on`, or still active if that is null.
    Each market also gets a late placeholder row with a null date, so that markets without feature
    rows still appear in the output.
    """
    model_events_df = registry.with_usability(models).selectExpr(
        "market_id",
        "unix_date(date(created_at)) as obs_date",
        "timestampdiff(microsecond, timestamp_ntz '1970-01-01', created_at) as created",
        "model_version",
        "usable",
        "true as is_model",
    )
    events_df = _to_day_events(features_df).unionByName(
        model_events_df, allowMissingColumns=True
    )
    events_df = events_df.fillna(
        {"created": 0, "model_version": 0, "usable": False, "is_model": False}
    )
    output_schema = f"""{_DAY_SCHEMA}, arrived boolean, is_late boolean,
        serves boolean, model_version long, rebuilt_on int, ends_on int"""
    state_schema = "days binary, version long, usable boolean"
    days_df = _apply_with_state_by_market(
        events_df,
        _update_model_state,
        output_schema,
        state_schema,
        ["obs_date", "rebuilt_on", "ends_on"],
    )
    serving_version = when(col("serves"), col("model_version"))
    return days_df.withColumn("model_version", serving_version).drop("serves")


def _to_day_events(features_df: DataFrame) -> DataFrame:
    epoch_day = coalesce(unix_date("obs_date"), lit(_NULL_DAY_SENTINEL)).alias(
        "obs_date"
    )
    return features_df.dropna(subset=["market_id", *_VALUE_COLUMNS]).select(
        "market_id", epoch_day, *_VALUE_COLUMNS
    )


def _apply_with_state_by_market(
    events_df: DataFrame,
    update_func: Callable,
    output_schema: str,
    state: str,
    date_columns: list[str],
) -> DataFrame:
    output_df = events_df.groupBy("market_id").applyInPandasWithState(
        update_func, output_schema, state, "append", GroupStateTimeout.NoTimeout
    )
    return output_df.withColumns(
        {
            c: date_from_unix_date(nullif(c, lit(_NULL_DAY_SENTINEL)))
            for c in date_columns
        }
    )


def _to_day_array(frame: pd.DataFrame) -> np.ndarray:
    days = np.empty(len(frame), _DAY_DTYPE)
    for name in _DAY_DTYPE.names:
        days[name] = frame[name].to_numpy()
    return days


def _merge_into_state(
    state_bytes: bytes, chunks: Iterable[np.ndarray], undated: int = 0
) -> tuple[bytes, dict[str, np.ndarray]]:
    """Return the updated state and the output columns, deduplicating one chunk at a time.

    The output starts with `undated` late placeholder rows. This runs for every market in every
    batch, and pandas overhead would dominate on so few rows, so it uses only NumPy arrays.
    """
    stored_days = np.frombuffer(state_bytes, _DAY_DTYPE)
    incoming_days = np.empty(0, _DAY_DTYPE)
    for rows in chunks:
        rows = np.concatenate([incoming_days, rows])
        rows = rows[np.lexsort([rows[name] for name in reversed(_DAY_DTYPE.names)])]
        incoming_days = rows[np.unique(rows["obs_date"], return_index=True)[1]]
    is_newer = incoming_days["obs_date"] > _get_last_day(state_bytes)
    merged_days = np.concatenate([stored_days, incoming_days[is_newer]])
    late_days = incoming_days[
        ~np.isin(incoming_days["obs_date"], merged_days["obs_date"])
    ]
    rows = np.concatenate(
        [np.full(undated, _NULL_DAY_SENTINEL, _DAY_DTYPE), merged_days, late_days]
    )
    offsets = np.arange(len(rows)) - undated
    return merged_days.tobytes(), {
        **{name: rows[name] for name in _DAY_DTYPE.names},
        "arrived": np.isin(rows["obs_date"], incoming_days["obs_date"])
        & (offsets >= 0),
        "is_late": (offsets < 0) | (offsets >= len(merged_days)),
    }


def _get_last_day(state_bytes: bytes) -> int:
    return int(
        np.frombuffer(state_bytes, _DAY_DTYPE)["obs_date"].max(
            initial=_NULL_DAY_SENTINEL
        )
    )


def _update_day_state(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    updated_bytes, output_columns = _merge_into_state(
        state.get[0] if state.exists else b"", map(_to_day_array, frames)
    )
    state.update((updated_bytes,))
    yield pd.DataFrame({**output_columns, "market_id": key[0]})


def _update_model_state(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    state_bytes, version, is_usable = state.get if state.exists else (b"", None, False)
    model_events = set()

    def split_events(frame: pd.DataFrame) -> np.ndarray:
        is_model = frame["is_model"].to_numpy()
        model_columns = "created", "model_version", "obs_date", "usable"
        model_events.update(
            zip(*(frame[name].to_numpy()[is_model].tolist() for name in model_columns))
        )
        return _to_day_array(frame)[~is_model]

    updated_bytes, output_columns = _merge_into_state(
        state_bytes, map(split_events, frames), undated=1
    )
    serving_period = dict(
        serves=is_usable,
        model_version=version or 0,
        rebuilt_on=_NULL_DAY_SENTINEL,
        ends_on=_NULL_DAY_SENTINEL,
    )
    for _, candidate_version, created_on, is_candidate_usable in sorted(model_events):
        if version is None or candidate_version > version:
            effective_day = max(created_on, _get_last_day(state_bytes) + 1)
            if is_candidate_usable:
                serving_period.update(
                    serves=True,
                    model_version=candidate_version,
                    rebuilt_on=effective_day,
                    ends_on=_NULL_DAY_SENTINEL,
                )
            elif is_usable:
                serving_period.update(ends_on=effective_day)
            version = candidate_version
            is_usable = is_candidate_usable
    state.update((updated_bytes, version, is_usable))
    yield pd.DataFrame({**output_columns, "market_id": key[0], **serving_period})
