"""Tests that blockwise decoding matches row-by-row decoding of each full sequence."""

import numpy as np
import pytest

from tests import textbook
from tests.building import random_params
from tests.comparing import assert_rows_equal
from tidemark.queries import quotes
from tidemark.regimes.gaussian import Hmm
from tidemark.regimes.long_sequences import decode_long_sequences

SCHEMA = "key string, step int, a double, b double"


@pytest.mark.parametrize(
    ("block_rows", "trans"),
    [
        (6, [[0.99, 0.01], [0.02, 0.98]]),
        (50, [[0.9, 0.1], [0.0, 1.0]]),
        (19, [[1.0, 0.0], [0.0, 1.0]]),
    ],
)
def test_state_propagates_across_blocks_and_levels_but_not_keys(
    frame, block_rows, trans
):
    rng = np.random.default_rng(block_rows)
    params = random_params(rng, 2, 2) | {"trans": trans}
    rows, expected = [], []
    for key, length in {None: 3, "a": 1, "b": 2, "hot": 330, "y": 6, "z": 41}.items():
        values = rng.normal(5, 2, (length, 2))
        reference = textbook.ReferenceDecoding(params, textbook.standardize(values))
        rows += [(key, step, *value) for step, value in enumerate(values)]
        expected += zip(
            [key] * length, range(length), reference.path, reference.posteriors[:, 0]
        )

    shuffled_df = frame(
        SCHEMA, [rows[index] for index in rng.permutation(len(rows))]
    ).repartition(5)
    decoded_df = decode_long_sequences(
        shuffled_df, ["key"], "step", ["a", "b"], Hmm.from_params(params), block_rows
    )
    assert_rows_equal(
        decoded_df.selectExpr("key", "step", "regime_state", "state_probs[0] as p"),
        expected,
    )


def test_empty_input_returns_no_rows(frame):
    decoded_df = decode_long_sequences(
        frame(SCHEMA, []), ["key"], "step", ["a"], quotes.QUOTE_MODEL
    )
    assert decoded_df.collect() == []
