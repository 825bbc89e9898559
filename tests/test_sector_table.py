"""Tests for the pivot table of market counts in a regime, whose columns come from free-text sector names."""

import pytest

from tests.building import at, get_nullable_schema, day, write_table
from tests.comparing import assert_rows_equal
from tidemark.queries.monitoring import sector_stress_table
from tidemark.regimes.predictions import count_regime_by_group


def prediction(market_id: int, number: int, label: str, hour: int = 0) -> tuple:
    return market_id, day(number), label, 0, None, None, None, None, None, at(hour)


def test_pivot_merges_sectors_with_same_slug_and_fills_missing_with_zero(
    frame, configure
):
    sectors = enumerate(["Energy", "energy", "Energy ", "", None, "Oil & Gas"], 1)
    markets_df = frame("market_id long, sector string", list(sectors))
    rows = [
        prediction(market_id, 1, "stress") for market_id in (1, 1, 2, 3, 4, 5, 6, 99)
    ]
    rows += [prediction(6, 1, "elevated", hour=1), prediction(1, 2, "Stress")]
    predictions_df = frame(
        get_nullable_schema("prediction_history"), [*rows, prediction(99, 3, "stress")]
    )
    wide_df = count_regime_by_group(predictions_df, markets_df)
    assert wide_df.columns[1:] == [
        "sector_",
        "sector_energy",
        "sector_energy_",
        "sector_oil__gas",
    ]
    assert_rows_equal(
        wide_df, [(day(1), 1, 2, 1, 0), (day(2), 0, 0, 0, 0), (day(3), 0, 0, 0, 0)]
    )

    configure({"spark.sql.pivotMaxValues": "3"})
    with pytest.raises(ValueError, match="more than 3 values"):
        count_regime_by_group(predictions_df, markets_df)


def test_sector_stress_table_is_empty_without_sectors(spark, tmp_path):
    write_table(tmp_path, "markets", [(1, *[None] * 7)])
    write_table(tmp_path, "prediction_history", [prediction(1, 1, "stress")])
    result_df = sector_stress_table(spark, str(tmp_path))
    assert (
        result_df.columns == ["obs_date", "column_name", "n_stress"]
        and result_df.isEmpty()
    )
