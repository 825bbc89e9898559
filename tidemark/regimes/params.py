"""Model validation and state labeling, based only on the `params` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, expr, posexplode

from tidemark.series.features import MODEL_FEATURES

# State labels in ascending order of mean high-yield z-score, keyed by the number of states.
REGIME_NAMES = {
    2: ("compression", "stress"),
    3: ("compression", "elevated", "stress"),
    4: ("compression", "elevated", "wide", "stress"),
}

_N_STATES_SQL = "size(params.start_prob)"
_N_FEATURES_SQL = "size(params.scaler_mean)"


def _is_finite_vector(values: str) -> str:
    return f"size({values}) = {_N_FEATURES_SQL} and forall({values}, x -> abs(x) < double('infinity'))"


def _is_distribution(values: str) -> str:
    return f"""size({values}) = {_N_STATES_SQL} and forall({values}, x -> x >= 0)
        and abs(aggregate({values}, 0d, (total, x) -> total + x) - 1) <= 1e-6"""


def _is_covariance(matrix: str) -> str:
    """Build a SQL predicate that checks a matrix is square, symmetric and positive definite.

    Every pivot of Gaussian elimination must be positive. The diagonal is first shrunk by a rounding
    tolerance, so any matrix that passes has a Cholesky factorization.
    """
    return f"""case when size({matrix}) = {_N_FEATURES_SQL} and forall({matrix}, r -> {_is_finite_vector("r")})
        then array_max(flatten(
            transform({matrix}, (r, i) -> transform(r, (x, j) -> abs(x - {matrix}[j][i])))
        )) <= 1e-9
        and aggregate(
            {matrix},
            transform({matrix}, (r, i) -> transform(r, (x, j) ->
                if(i = j, x * (1 - 1e-13), {matrix}[greatest(i, j)][least(i, j)]))),
            (m, step) -> if(m[0][0] > 0, transform(slice(m, 2, size(m)), r ->
                slice(zip_with(r, m[0], (x, y) -> x - r[0] / m[0][0] * y), 2, size(m))), null)
        ) is not null end"""


def is_usable_model() -> Column:
    """Check that `params` is complete, finite and well formed, with consistent dimensions."""
    return expr(f"""coalesce(
            {_N_STATES_SQL} > 0 and {_N_FEATURES_SQL} > 0
            and {_is_finite_vector("params.scaler_mean")}
            and {_is_finite_vector("params.scaler_scale")} and array_min(params.scaler_scale) > 0
            and {_is_distribution("params.start_prob")}
            and size(params.trans) = {_N_STATES_SQL}
            and forall(params.trans, t -> {_is_distribution("t")})
            and size(params.means) = {_N_STATES_SQL}
            and forall(params.means, p -> {_is_finite_vector("p")})
            and size(params.covars) = {_N_STATES_SQL}
            and forall(params.covars, c -> {_is_covariance("c")}),
            false)""")


def is_usable_candidate() -> Column:
    """Check that a candidate fit is a usable model with `n_components` states and all features."""
    has_expected_shape = expr(
        f"{_N_STATES_SQL} = n_components and {_N_FEATURES_SQL} = {len(MODEL_FEATURES)}"
    )
    return has_expected_shape & is_usable_model()


def with_state_labels(models: DataFrame) -> DataFrame:
    """Add three array columns indexed by state: `state_levels`, `state_ranks` and `labels`.

    State indices are not stable across fits, so states are labeled by their level: the unscaled mean
    of the first model feature, the high-yield z-score. Ties are broken by state index.
    """
    when_clauses = " ".join(
        f"when {n_states} then array{names}" for n_states, names in REGIME_NAMES.items()
    )
    levels = "transform(params.means, m -> m[0] * params.scaler_scale[0] + params.scaler_mean[0])"
    ranks = """transform(state_levels, (own, i) ->
        size(filter(state_levels, (other, j) -> other < own or (other = own and j <= i))))"""
    labels = f"""transform(state_ranks, r ->
        coalesce(element_at(case {_N_STATES_SQL} {when_clauses} end, r), concat('regime_', r)))"""
    return (
        models.withColumn("state_levels", expr(levels))
        .withColumn("state_ranks", expr(ranks))
        .withColumn("labels", expr(labels))
    )


def explode_labeled_states(models: DataFrame) -> DataFrame:
    """Explode the output of `with_state_labels` into one row per model and state."""
    states = posexplode(arrays_zip("state_levels", "state_ranks", "labels"))
    id_cols = [name for name in models.columns if name != "params"]
    return (
        with_state_labels(models)
        .select(*id_cols, states.alias("regime_state", "state"))
        .select(
            *id_cols,
            "regime_state",
            col("state.state_levels").alias("mean_hy_zscore"),
            col("state.state_ranks").alias("state_rank"),
            col("state.labels").alias("regime_label"),
        )
    )
