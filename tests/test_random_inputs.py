"""Randomized tests comparing set-based operators with reference loops on many small groups."""

import itertools
import random
from collections import defaultdict

from tests.building import at, get_nullable_schema, day, write_table
from tests.comparing import assert_rows_equal
from tidemark.plans.ingest import ingest
from tidemark.quality import order_checks
from tidemark.regimes import predictions
from tidemark.series import staging

GROUPS = range(150)


def _nulls_last_key(values: tuple) -> list[tuple]:
    return [(value is None, value) for value in values]


def test_batch_ingest_matches_loading_runs_sequentially(frame, empty_warehouse):
    rng = random.Random(0)
    series_names = ("hy_oas", "vix")
    catalog = [
        (f"{name}{market}", market, name, None)
        for market in GROUPS
        for name in series_names
    ]
    high_water_marks = {
        entry: rng.randint(1, 8) for entry in catalog if rng.random() < 0.7
    }
    history_rows = [
        (entry[1], day(n), entry[2], entry[0], None, at(0))
        for entry, n in high_water_marks.items()
    ]
    write_table(empty_warehouse.root, "series_catalog", catalog)
    write_table(empty_warehouse.root, "series_history", history_rows)

    landed_rows, expected = [], []
    for market, run in itertools.product(GROUPS, range(1, 6)):
        is_valid_run = rng.random() < 0.8
        if not is_valid_run:
            landed_rows.append((f"vix{market}", at(run), "not a date", "1"))
        for entry in catalog[2 * market : 2 * market + 2]:
            days, high_water_mark = rng.sample(
                range(1, 14), rng.randint(0, 4)
            ), high_water_marks.get(entry, 0)
            landed_rows += [(entry[0], at(run), str(day(n)), str(run)) for n in days]
            loaded_days = [n for n in days if is_valid_run and n > high_water_mark]
            expected += [
                (market, day(n), entry[2], entry[0], run, at(run)) for n in loaded_days
            ]
            high_water_marks[entry] = max(loaded_days, default=high_water_mark)
    rng.shuffle(landed_rows)
    result = ingest(
        empty_warehouse, frame(get_nullable_schema("landed_observations"), landed_rows)
    )
    assert_rows_equal(result.appended, expected)


def test_find_newer_revisions_returns_new_and_superseding_rows(frame):
    rng = random.Random(1)

    def generate_history_rows() -> list[tuple]:
        return [
            (
                market,
                day(1),
                "vix",
                "id",
                rng.choice([None, 1.0, 2.0]),
                at(rng.randint(0, 2)),
            )
            for market in GROUPS
            for _ in range(rng.randint(0, 2))
        ]

    existing = generate_history_rows()
    incoming = generate_history_rows()
    latest_by_market = {}
    for row in sorted(incoming + existing, key=lambda row: (row[5], row[4] or 0)):
        latest_by_market[row[0]] = row
    expected = [
        (
            market,
            "vix",
            day(1),
            *row[4:],
            any(existing_row[0] == market for existing_row in existing),
        )
        for market, row in latest_by_market.items()
        if row not in existing
    ]
    dfs = (
        frame(get_nullable_schema("series_history"), rows)
        for rows in (incoming, existing)
    )
    assert_rows_equal(staging.find_newer_revisions(*dfs), expected)


def test_order_checks_match_sequential_scan_with_duplicates(frame):
    rng = random.Random(2)
    bounds = [None, 1, 2, 3, 4, 5]
    ranges_by_group = {
        group: sorted(
            (tuple(rng.choices(bounds, k=2)) for _ in range(6)), key=_nulls_last_key
        )
        for group in [None, *GROUPS]
    }
    sequence_violations, range_violations = [], []
    for group, ranges in ranges_by_group.items():
        lows = [low for low, _ in ranges]
        sequence_violations += [
            (group, b, a) for a, b in itertools.pairwise(lows) if b and b != a + 1
        ]
        for (low, high), next_low in zip(ranges, [*lows[1:], None]):
            if not (
                low and high and low < high and (next_low is None or high <= next_low)
            ):
                range_violations.append((group, low, high, next_low))

    df = frame(
        "g int, low int, high int",
        [(g, *r) for g, ranges in ranges_by_group.items() for r in ranges],
    )
    assert_rows_equal(
        order_checks.sequential_values(df, "low", groups=["g"]), sequence_violations
    )
    assert_rows_equal(
        order_checks.exclusive_ranges(df, "low", "high", ["g"]), range_violations
    )


def test_regime_shifts_use_latest_prediction_per_day(frame):
    rng = random.Random(3)
    rows = []
    labels_by_market = defaultdict(dict)
    for market, run in itertools.product(GROUPS, range(3)):
        for day_number in rng.sample(range(9), rng.randint(0, 3)):
            label = labels_by_market[market][day(day_number)] = rng.choice("ab")
            rows += [
                (market, day(day_number), label, 0, 0.5, *[None] * 4, at(run))
            ] * rng.randint(1, 2)

    expected_shifts, expected_alerts = [], []
    for market, labels in labels_by_market.items():
        streaks = [
            list(days) for _, days in itertools.groupby(sorted(labels), labels.get)
        ]
        for prev_streak, next_streak in itertools.pairwise(streaks):
            shift = (
                market,
                next_streak[0],
                labels[prev_streak[0]],
                labels[next_streak[0]],
                0.5,
            )
            expected_shifts.append((*shift, prev_streak[0], len(prev_streak)))
            expected_alerts += [shift] * (next_streak[0] == max(labels))
    history_df = frame(get_nullable_schema("prediction_history"), rows)
    assert_rows_equal(predictions.build_shift_history(history_df), expected_shifts)
    assert_rows_equal(
        predictions.build_shift_alerts(history_df).drop("message"), expected_alerts
    )
