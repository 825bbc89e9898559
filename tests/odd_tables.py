"""Small synthetic tables covering the edge cases that the jobs must handle.

Market 1 is valid but reloaded many times, 2 has a negative spread, 3 failed its latest ingestion,
4 has two mart rows, 5 has flatlined values, 6 has an invalid latest model, and 7 was never loaded.
"""

from __future__ import annotations

import json
from datetime import date, timedelta

import numpy as np

from tests.building import at, day, random_params, write_table
from tidemark.series.features import MODEL_FEATURES

BASE_LEVELS = {
    "hy_oas": 4.0,
    "ig_oas": 1.5,
    "vix": 18.0,
    "yield_curve": 0.3,
    "ted_spread": 0.4,
}
LAST_STORED_DAY = 173
SPINE_LENGTHS = {1: 400, 2: 330, 3: 300, 4: 254, 5: 300, 6: 290}
NAN = float("nan")


def series_id(market: int, name: str) -> str:
    return f"{name}-{market}"


def _make_catalog_rows() -> list[tuple]:
    return [
        (
            series_id(market, name),
            market,
            name,
            date(2023, 6, 30) if name == "ted_spread" else None,
        )
        for market in range(1, 8)
        for name in BASE_LEVELS
    ]


def _make_history_rows(rng: np.random.Generator) -> list[tuple]:
    rows = []
    for market, length in SPINE_LENGTHS.items():
        for name, level in BASE_LEVELS.items():
            values = np.round(level * np.exp(np.cumsum(rng.normal(0, 0.02, length))), 4)
            for days_ago, value in enumerate(values):
                is_flatlined = market == 5 and (name != "vix" or days_ago != 20)
                is_holiday = market < 4 and rng.random() < 0.03
                stored_value = (
                    None if is_holiday else level + 0.1 if is_flatlined else value
                )
                observation_date = day(LAST_STORED_DAY - days_ago)
                rows.append(
                    (
                        market,
                        observation_date,
                        name,
                        series_id(market, name),
                        stored_value,
                        at(-200),
                    )
                )
    rows += [(*row[:5], at(-300 - load)) for row in rows[:400] for load in range(12)]
    rows += [rows[7]] * 30
    for market, day_offset, name, value, hour in [
        (1, 100, "hy_oas", None, -100),
        (1, 101, "hy_oas", 1e6, -100),
        (1, 102, "hy_oas", 3.0, -100),
        (1, 102, "hy_oas", 3.5, -100),
        (1, 102, "hy_oas", None, -100),
        (1, 103, "ig_oas", 0.0, -100),
        (1, 104, "ig_oas", -1.0, -400),
        (1, 105, "HY_OAS", 9.0, -100),
        (1, 106, "vix ", None, -100),
        (2, 110, "ig_oas", -0.25, -100),
        (2, 111, "ig_oas", 20.0, -100),
        (2, 112, "hy_oas", 10.0, -100),
        (2, 113, "hy_oas", 2.0, -100),
        (8, 31, "loan_spread", 0.0, -100),
        (8, 61, "loan_spread", -0.0, -100),
    ]:
        rows.append(
            (market, day(day_offset), name, series_id(market, name), value, at(hour))
        )
    return [rows[index] for index in rng.permutation(len(rows))]


def _make_landed_rows(rng: np.random.Generator) -> list[tuple]:
    rows = [
        (
            series_id(market, name),
            at(24 * run + market),
            str(day(day_offset)),
            f"{value:.3f}",
        )
        for market in (1, 2, 3, 6, 7)
        for run in range(3)
        for name, level in BASE_LEVELS.items()
        for day_offset in range(LAST_STORED_DAY - 5, LAST_STORED_DAY + 2 * run + 3)
        for value in [level * rng.uniform(0.8, 1.6)]
    ]
    hy_series_id = series_id(1, "hy_oas")
    first_run_ts = at(1)
    rows += [
        (hy_series_id, first_run_ts, f" {day(176)} ", text)
        for text in (" +4.5 ", "45e-1", "4.8", ".", None)
    ]
    rows += [
        (hy_series_id, first_run_ts, str(day(179)), "NaN"),
        (hy_series_id, first_run_ts, "2004-12-31", "1"),
        rows[0],
    ]
    rows += [
        ("unknown", first_run_ts, str(day(175)), "1"),
        ("unknown", first_run_ts, "never", "1"),
    ]
    rows += [(series_id(3, "hy_oas"), at(51), str(day(190)), "-0.5")]
    rows += [(series_id(7, "vix"), at(8), str(day(n)), "") for n in range(1, 4)]
    bad_values = [
        "N/A",
        "3,14",
        "1e999",
        ".5",
        "5.",
        "nan",
        "1\n",
        "\t1",
        "١",
        '<a b="c">\r\n,',
    ]
    rows += [(series_id(2, "vix"), at(1.5), str(day(174)), text) for text in bad_values]
    bad_dates = [
        "2024-02-30",
        "2024-6-1",
        "20240601",
        "0000-01-01",
        "2024-06-01T",
        "2024-06-01\n",
    ]
    return rows + [(series_id(2, "vix"), at(1.5), text, "1") for text in bad_dates]


def _make_archive_rows(rng: np.random.Generator) -> list[tuple]:
    entries = [(day(n), round(rng.uniform(3, 5), 3)) for n in range(-300, 178)]
    entries += [
        (date(1995, 12, 31), 1.0),
        (None, 1.0),
        (day(179), NAN),
        (day(180), None),
        None,
    ]
    return [
        (series_id(1, "hy_oas"), at(100), entries + entries[:3]),
        (series_id(2, "ig_oas"), at(100), []),
        (series_id(4, "ig_oas"), at(100), None),
        (series_id(3, "vix"), at(100), entries),
        ("unknown", at(100), entries),
    ]


def _make_quote_rows(rng: np.random.Generator) -> list[tuple]:
    rows = [
        (name, at(step / 7), round(value, 4), at(step / 7 + rng.uniform(0, 60)))
        for name, length in [("long", 900), ("short", 40), ("single", 1)]
        for step, value in enumerate(4 + np.cumsum(rng.normal(0, 0.05, length)))
    ]
    rows += [("stuck", at(step), 0.1, at(step)) for step in range(300)]
    rows += [("long", at(1), value, at(200)) for value in (NAN, 4.0, 4.25, None)]
    rows += [("long", at(2), NAN, at(200)), ("void", at(24), None, at(24))]
    return (
        rows
        + [rows[5]] * 20
        + [("long", at(24) - timedelta(microseconds=1), 4.0, at(25))]
    )


def _candidates(rng: np.random.Generator) -> list[tuple]:
    rows = [
        (market, num_states, restart, random_params(rng, num_states))
        for market in (2, 3, 4, 7)
        for num_states in (2, 3)
        for restart in (1, 2)
    ]
    tied_means_params = random_params(rng, 5)
    tied_means_params["means"][3] = tied_means_params["means"][1]
    absorbing_params = random_params(rng, 2) | {"trans": [[1.0, 0.0], [0.0, 1.0]]}
    return rows + [
        *[
            (market, num_states, restart + 40, params)
            for market, num_states, restart, params in rows[:4]
        ],
        (2, 2, 0, None),
        (2, 3, 0, random_params(rng, 2)),
        (3, 5, 0, tied_means_params),
        (3, 4, 0, random_params(rng, 4)),
        (6, 2, 0, absorbing_params),
        (6, 3, 0, random_params(rng, 3) | {"means": [[NAN] * 6] * 3}),
        (6, 3, 1, random_params(rng, 3) | {"covars": [[[1.0] * 6] * 6] * 3}),
    ]


def _make_prediction_rows(rng: np.random.Generator) -> list[tuple]:
    regimes = ["compression", "elevated", "stress"]
    rows = [
        (
            market,
            day(day_offset),
            regimes[day_offset // 9 % 3],
            0,
            *rng.dirichlet([1] * 3),
            4.0,
            0.5,
            at(-99),
        )
        for market in (1, 2, 6)
        for day_offset in range(120, 170 + market)
    ]
    return rows + [
        *[rows[3]] * 3,
        (1, day(170), "wide", 3, 0.0, None, 1.0000001, -0.0005, 3.0, at(-50)),
        (2, day(140), "Stress", 1, None, None, None, None, None, at(-50)),
        (6, day(175), "stress", 1, None, None, None, 2.0005, None, at(-50)),
        (9, day(1), "regime_5", 4, 0.125, 0.0, -1e-9, 1e15, -4.0, at(-50)),
    ]


def _make_log_rows() -> list[tuple]:
    day_ranges = [
        (1, 5),
        (1, 5),
        (1, 7),
        (7, 7),
        (9, 8),
        (10, 12),
        (13, 13),
        (14, None),
        (None, 20),
    ]
    rows = [
        (
            1,
            f"run-{run // 2}",
            at(-run - 9),
            5,
            3,
            *(n and day(n) for n in day_range),
            "success",
            None,
        )
        for run, day_range in enumerate(day_ranges)
    ]
    messages = ["", "  ", "\t", "délai dépassé"]
    return rows + [
        (2, "run-0", at(-9), 5, 0, None, None, "failed", text) for text in messages
    ]


def _make_market_rows() -> list[tuple]:
    return [
        (1, "9 Lives -- High Yield!", "", " ", 48.85, 2.35, 51.5, -0.12),
        (2, "İstanbul\tÉnergie \N{KELVIN SIGN}", None, "\t", 0.0, 179.5, 0.0, -179.5),
        (3, "", "Retail", "", 10.0, 20.0, 10.0, 20.0),
        (4, None, "__x__", None, None, 1.0, 2.0, 3.0),
        (5, "%%", "", "", 90.0, 0.0, -90.0, 0.0),
    ]


def _make_page_rows() -> list[tuple]:
    urls = [
        "https://Example.test:8080/a/b/?xutm_source=mail#top&b=1",
        "android-app://app.test?next=http://other.test/x?y",
        "example.test",
        "example.test?utm_source=&utm_source=late",
        "hthttp://tps://split.test/utm_source=autm_source=b",
        "HTTP://loud.test/line\nbreak",
        "",
        None,
    ]
    return [(index, url, None) for index, url in enumerate(urls + urls[:1])]
