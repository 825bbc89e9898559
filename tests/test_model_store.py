"""Tests for stored model validation and metadata parsing."""

import json

import numpy as np
import pytest

from tests import textbook
from tests.building import at, get_nullable_schema, random_params
from tests.comparing import assert_rows_equal
from tidemark.regimes import metadata, params
from tidemark.schemas import MODEL_PARAMS_TYPE

NAN, INFINITY = float("nan"), float("inf")
IDENTITY_MATRIX = [[1.0, 0.0], [0.0, 1.0]]
VALID_PARAMS = random_params(np.random.default_rng(0), 2, 2)

INVALID_PARAM_VALUES = {
    "start_prob": [
        None,
        [],
        [1.0],
        [0.5, None],
        [1.1, -0.1],
        [0.5, 0.50001],
        [NAN, 1.0],
    ],
    "trans": [
        None,
        IDENTITY_MATRIX[:1],
        [[1.0], [1.0]],
        [IDENTITY_MATRIX[0], None],
        [[0.5, 0.4], IDENTITY_MATRIX[1]],
    ],
    "means": [
        None,
        [[0.0, INFINITY], IDENTITY_MATRIX[0]],
        [[0.0], [0.0]],
        [[0.0, None], IDENTITY_MATRIX[0]],
    ],
    "covars": [
        [IDENTITY_MATRIX],
        [IDENTITY_MATRIX, None],
        [IDENTITY_MATRIX, []],
        [IDENTITY_MATRIX, [[1.0, 0.0], [0.0]]],
        [IDENTITY_MATRIX, [[1.0, 0.0], None]],
        [IDENTITY_MATRIX, [[1.0, 1e-8], [0.0, 1.0]]],
        [IDENTITY_MATRIX, [[1.0, 1.0], [1.0, 1.0]]],
        [IDENTITY_MATRIX, [[1.0, 2.0], [2.0, 1.0]]],
        [IDENTITY_MATRIX, [[0.0, 0.0], [0.0, 1.0]]],
        [IDENTITY_MATRIX, [[1.0, 0.0], [0.0, NAN]]],
    ],
    "scaler_mean": [None, [], [0.0], [0.0, NAN]],
    "scaler_scale": [
        None,
        [1.0],
        [1.0, 0.0],
        [1.0, -1.0],
        [1.0, None],
        [1.0, INFINITY],
    ],
}


@pytest.fixture
def store(frame):
    """Return a factory for a model store with one valid model per metadata string, versioned from 0."""
    return lambda metadata_strings: frame(
        get_nullable_schema("model_artifacts"),
        [
            (1, "hmm", version, at(0), VALID_PARAMS, text)
            for version, text in enumerate(metadata_strings)
        ],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_is_usable_model_rejects_invalid_params(frame, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    borderline_params = {
        "start_prob": [0.0, 1.0000005],
        "covars": [[[1e-12, 0], [0, 1e9]]] * 2,
    }
    valid = [VALID_PARAMS, VALID_PARAMS | borderline_params]
    invalid = [
        None,
        *(
            VALID_PARAMS | {name: value}
            for name, values in INVALID_PARAM_VALUES.items()
            for value in values
        ),
    ]
    assert all(map(textbook.is_usable, valid)) and not any(
        map(textbook.is_usable, invalid)
    )
    df = frame(f"id int, params {MODEL_PARAMS_TYPE}", list(enumerate(valid + invalid)))
    result_df = df.repartition(2).select("id", params.is_usable_model().alias("usable"))
    assert_rows_equal(
        result_df,
        [(index, index < len(valid)) for index in range(len(valid + invalid))],
    )
