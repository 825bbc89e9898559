"""Tests for the per-market state and output of the scoring streams."""

import numpy as np

from tidemark.streaming import memory


def _make_day_records(*pairs: tuple[int, float]) -> np.ndarray:
    return np.array([(day, *[value] * 7) for day, value in pairs], memory._DAY_DTYPE)


def test_merge_into_state_deduplicates_and_flags_late_days():
    state, _ = memory._merge_into_state(b"", [_make_day_records((5, 1.0), (3, 1.0))])
    batches = [
        _make_day_records((7, 2.0), (4, 1.0), (5, 9.0)),
        _make_day_records((7, 1.5), (memory._NULL_DAY_SENTINEL, 1.0)),
    ]
    state, output = memory._merge_into_state(state, batches, undated=1)
    assert state == _make_day_records((3, 1.0), (5, 1.0), (7, 1.5)).tobytes()
    assert list(zip(output["obs_date"], output["arrived"], output["is_late"])) == [
        (memory._NULL_DAY_SENTINEL, False, True),
        (3, False, False),
        (5, True, False),
        (7, True, False),
        (memory._NULL_DAY_SENTINEL, True, True),
        (4, True, True),
    ]
