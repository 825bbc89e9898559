"""Language identification with a byte-level bidirectional recurrent network.

Texts are split into consecutive windows, so texts of any length can be batched together. The
network classifies every byte as a language or as noise, a class learned from synthetic examples.
Mean-pooling over all bytes gives a text's *pooled probabilities*, which answer two questions:

- Which language is it? Individual bytes become less informative as the number of languages grows,
  so the largest pooled value is not a reliable confidence. It is calibrated on held-out texts.
- Is it any known language? This is the sum over all languages, the *familiarity* score. Ambiguity
  between two languages doesn't lower it, so it means the same for any number of labels.
"""

from __future__ import annotations

from itertools import product
from string import ascii_lowercase, printable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from tidemark.functions.columns import ColumnOrName, named
from tidemark.llm import arrays, gru, vectors
from tidemark.llm.frames import apply_text_udf
from tidemark.operators.joins import lookup_join
from tidemark.sources.scratch import materialize

UNDETERMINED = "und"

_WINDOW_BYTES = 64

# Budget for windows * (units + languages) in one network step, sized to fit the CPU cache.
_VALUES_PER_STEP = 10_000

# Hold out one text in this many, but only for languages with at least the minimum number of texts.
_HELD_OUT_EVERY, _FEWEST_TO_SPARE = 8, 16

# Number of synthetic noise windows, and the ratio of real to noise windows during training.
_NOISE_WINDOWS, _REAL_PER_NOISE = 2048, 7


class Calibration(NamedTuple):
    """Length-dependent temperature scaling of a text's pooled probabilities.

    Probabilities are raised to the power `sharpness * windows ** growth` and normalised. A fraction
    `doubt` of the probability mass is then spread uniformly to account for label noise.
    """

    sharpness: float = 1.0
    growth: float = 0.0
    doubt: float = 0.0

    def chances(self, probs: np.ndarray, byte_lengths: np.ndarray) -> np.ndarray:
        """Return calibrated language probabilities, given the pooled ones and the text lengths."""
        power = self.sharpness * (byte_lengths[:, None] / _WINDOW_BYTES) ** self.growth
        odds = ((probs + 1e-30) / (probs.max(axis=1, keepdims=True) + 1e-30)) ** power
        normalised = odds / odds.sum(axis=1, keepdims=True)
        return np.minimum(
            (1 - self.doubt) * normalised + self.doubt / probs.shape[1], 1
        )


class LanguageModel(NamedTuple):
    """A language classifier. Without training data, `languages` is empty and `weights` is None."""

    languages: list[str]
    weights: gru.Weights | None
    calibration: Calibration = Calibration()
    least_familiarity: float = 0.0


def train_language_model(
    labelled_df: DataFrame,
    *,
    keep_share: float = 0.998,
    sample_windows: int = 32_768,
    held_out_texts: int = 1024,
    units: int = 16,
    updates: int | None = None,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train the network on at most `sample_windows` windows, balanced across languages.

    `updates` defaults to 30 per language, clipped to between 300 and 6,000 in total. Up to
    `held_out_texts` held-out texts are then used to calibrate the score and set the familiarity
    threshold. The threshold is the midpoint between noise and real text, lowered if necessary to
    retain `keep_share` of the held-out texts, excluding outliers that score close to noise.

    Window offsets are derived from a hash of the text, so the model depends only on the texts and
    labels, not on other columns, partitioning or row order. Windows from duplicate rows are
    deduplicated. Rows with a null label, a null text or no letters are ignored; if no rows remain,
    the model has no languages.
    """
    if not 0 < keep_share <= 1:
        raise ValueError(f"keep_share must lie between 0 and 1, unlike {keep_share}")
    text = named(text_col).cast("string")
    lang = named(lang_col).cast("string")
    valid_df = labelled_df.filter(lang.isNotNull() & text.rlike(r"\p{L}"))
    seeded_df = valid_df.select(
        lang.alias("lang"), text.alias("text"), xxhash64(text).alias("seed")
    )
    counts_df = seeded_df.groupBy("lang").agg(
        approx_count_distinct("seed").alias("texts")
    )
    counts_df = materialize(counts_df, "languages")
    num_languages, num_texts = counts_df.agg(count("*"), F.sum("texts")).first()
    if not num_languages:
        return LanguageModel([], None)
    split_value = pmod(xxhash64("seed", lit("held out")), lit(1 << 53)) / 2.0**53
    is_held_out = split_value < min(1 / _HELD_OUT_EVERY, held_out_texts / num_texts)
    is_held_out &= col("texts") >= _FEWEST_TO_SPARE
    examples_df = lookup_join(seeded_df, counts_df, ["lang"])
    if not (
        sample := _sample_windows(
            examples_df.filter(~is_held_out), sample_windows, num_languages
        )
    ):
        return LanguageModel([], None)

    languages, classes = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    real = _split_into_windows(sample["window"].combine_chunks())[0]
    noise = _make_noise_windows()
    real_idx = np.resize(
        np.arange(len(classes)), max(len(classes), _REAL_PER_NOISE * len(noise.T))
    )
    noise_idx = np.resize(np.arange(len(noise.T)), len(real_idx) // _REAL_PER_NOISE)
    windows = np.hstack([real[:, real_idx], noise[:, noise_idx]])
    classes = np.append(classes[real_idx], np.full(len(noise_idx), len(languages)))
    updates = updates or int(np.clip(30 * len(languages), 300, 6000))
    model = LanguageModel(
        languages.tolist(), gru.train(windows, classes, units, updates)
    )

    scored_df = examples_df.filter(is_held_out).select(
        "seed",
        "lang",
        octet_length("text").alias("size"),
        language_probabilities("text", model),
    )
    held_out_df = (
        scored_df.dropDuplicates(["seed", "lang"])
        .orderBy("seed", "lang")
        .limit(held_out_texts)
    )
    return _calibrate(
        model, held_out_df.toArrow(), real[:, :_NOISE_WINDOWS], noise, keep_share
    )


def language_probabilities(text: ColumnOrName, model: LanguageModel) -> Column:
    """Return each language's mean probability over a text's bytes, followed by that of noise.

    All values are 0 for a null or empty text. The model must have at least one language.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        probs = _predict_text_probabilities(texts, model.weights)
        return arrays.list_array(
            probs.ravel(), np.arange(len(texts) + 1) * probs.shape[1]
        )

    return apply_text_udf(text, predict_batch, "array<double>").alias("shares")


def identify_language(text: ColumnOrName, model: LanguageModel) -> Column:
    """Return a struct of the whole text's most likely `lang` and its calibrated probability, `score`.

    Below the model's familiarity threshold, the score is scaled down proportionally. A text that is
    null, empty or has no letters gets `und` with a score of 0, as does every text if the model has
    no languages. Ties are broken alphabetically. The result is a column expression, so it preserves
    all rows, including duplicates, and their other columns.
    """
    return apply_text_udf(
        text, lambda texts: _identify_batch(texts, model), "lang string, score double"
    )


def is_known_language(text: ColumnOrName, model: LanguageModel) -> Column:
    """Return whether a text contains a letter and is written in one or more known languages.

    A model with no languages accepts every text that contains a letter.
    """

    def check_batch(texts: pa.Array) -> pa.Array:
        noise_prob = (
            _predict_text_probabilities(texts, model.weights)[:, -1]
            if model.languages
            else 0
        )
        return pa.array(
            _has_letter(texts) & (1 - noise_prob >= model.least_familiarity)
        )

    return apply_text_udf(text, check_batch, "boolean")


def _sample_windows(df: DataFrame, sample_size: int, num_languages: int) -> pa.Table:
    """Sample about the same number of windows per language, downsampling before the shuffle."""
    text_bytes = col("text").cast("binary")

    def sample_window(window_idx: Column) -> Column:
        window_hash = xxhash64("seed", window_idx)
        max_start = greatest(length(text_bytes) - _WINDOW_BYTES // 4, lit(1))
        window = substring(
            text_bytes, pmod(window_hash, max_start).cast("int") + 1, lit(_WINDOW_BYTES)
        )
        return struct(window_hash.alias("draw"), window.alias("window"))

    # Apply stochastic rounding to each text's quota of its language's windows.
    quota = floor(
        sample_size / num_languages / col("texts")
        + pmod("seed", lit(1 << 53)) / 2.0**53
    )
    num_windows = least(quota, ceil(length(text_bytes) / _WINDOW_BYTES))
    sampled_df = df.withColumn("text", text_bytes).filter(num_windows > 0)
    windows_df = sampled_df.select(
        "lang", inline(transform(sequence(lit(1), num_windows), sample_window))
    )
    return windows_df.distinct().orderBy("draw", "lang").limit(sample_size).toArrow()


def _make_noise_windows() -> np.ndarray:
    """Generate noise windows of random letters, random symbols or characters of a random script."""
    rng, texts = np.random.default_rng(0), []
    for i in range(_NOISE_WINDOWS):
        first_codepoint = rng.integers(0x100, (0x800, 0xD000)[i // 4 % 2])
        script = "".join(
            map(chr, range(first_codepoint, first_codepoint + 48))
        ) + " " * rng.integers(9)
        letters = ascii_lowercase + " " * rng.integers(6)
        alphabet = list((letters, printable, letters + letters.upper(), script)[i % 4])
        texts.append(
            "".join(rng.choice(alphabet, _WINDOW_BYTES)).encode()[:_WINDOW_BYTES]
        )
    return _split_into_windows(pa.array(texts))[0]


def _calibrate(
    model: LanguageModel,
    held_out: pa.Table,
    real: np.ndarray,
    noise: np.ndarray,
    keep_share: float,
) -> LanguageModel:
    def mean_familiarity(windows: np.ndarray) -> float:
        return (
            1
            - _pool_probabilities(
                windows, np.zeros(len(windows.T), int), 1, model.weights
            )[0, -1]
        )

    noise_score = mean_familiarity(noise)
    real_score = mean_familiarity(real)
    midpoint = (noise_score + real_score) / 2
    if not held_out:
        return model._replace(least_familiarity=midpoint)
    probs = vectors.to_matrix(held_out["shares"])[:, :-1]
    byte_lengths = held_out["size"].to_numpy()
    label_mask = held_out["lang"].to_numpy()[:, None] == np.array(
        model.languages, object
    )

    def negative_log_likelihood(calibration: Calibration) -> float:
        return -np.log(calibration.chances(probs, byte_lengths)[label_mask]).sum()

    smoothing_values = np.geomspace(0.5 / (len(held_out) + 1), 0.5, 4)
    grid = product(np.geomspace(0.25, 16, 13), (0, 0.25, 0.5), smoothing_values)
    calibration = min(
        (Calibration(*map(float, params)) for params in grid),
        key=negative_log_likelihood,
    )
    familiarity = probs.sum(axis=1)
    inlier_scores = np.append(
        familiarity[familiarity > (noise_score + midpoint) / 2], 1
    )
    threshold = min(
        midpoint, np.quantile(inlier_scores, 1 - keep_share, method="lower")
    )
    return model._replace(calibration=calibration, least_familiarity=float(threshold))


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' bytes as padded windows, one per column, and each window's text index."""
    data, offsets = arrays.flatten_bytes(texts)
    byte_lengths = np.diff(offsets)
    window_counts = -(-byte_lengths // _WINDOW_BYTES)
    pad_positions = np.repeat(offsets[1:], window_counts * _WINDOW_BYTES - byte_lengths)
    padded = np.insert(data.astype(np.uint16), pad_positions, gru.PAD)
    return padded.reshape(-1, _WINDOW_BYTES).T, np.repeat(
        np.arange(len(texts)), window_counts
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(texts, r"\p{L}"))


def _pool_probabilities(
    windows: np.ndarray, text_idx: np.ndarray, num_texts: int, weights: gru.Weights
) -> np.ndarray:
    totals = np.zeros((num_texts, len(weights.bias)))
    batch_size = 1 + _VALUES_PER_STEP // (weights.inputs.shape[-1] + len(weights.bias))
    for start in range(0, len(text_idx), batch_size):
        batch = slice(start, start + batch_size)
        np.add.at(
            totals,
            text_idx[batch],
            gru.predict_probabilities(weights, windows[:, batch]).sum(axis=0).T,
        )
    return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-30)


def _predict_text_probabilities(texts: pa.Array, weights: gru.Weights) -> np.ndarray:
    return _pool_probabilities(*_split_into_windows(texts), len(texts), weights)


def _identify_batch(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    langs = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.languages:
        has_letter = _has_letter(texts)
        texts = texts.filter(has_letter)
        probs = _predict_text_probabilities(texts, model.weights)[:, :-1]
        calibrated = model.calibration.chances(
            probs, pc.binary_length(texts).to_numpy()
        )
        familiarity_factor = np.minimum(
            probs.sum(axis=1) / max(model.least_familiarity, 1e-30), 1
        )
        langs[has_letter] = np.array(model.languages, object)[probs.argmax(axis=1)]
        scores[has_letter] = calibrated.max(axis=1) * familiarity_factor
    return pa.StructArray.from_arrays(
        [pa.array(langs, pa.string()), scores], ["lang", "score"]
    )
