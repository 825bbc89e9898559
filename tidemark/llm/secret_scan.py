"""Secret detection in text, using known patterns and statistical tests for random tokens.

A candidate is a run of 20 or more characters from common key encodings. Segments of that length
between a run's slashes or dashes are also candidates, since the words in a path would mask a key.
So are the spans between such words, since a key may itself contain slashes or dashes. A candidate's
*deviation* from randomness is the sum of its squared z-scores from `run_randomness_tests`. A short
word can have a low deviation by chance, and a large corpus has many words, so the thresholds are
fitted to the corpus:

1. One pass counts distinct candidates by encoding, length class and deviation, along with the
   character bigrams in all other text.
2. Decoys of each length, sampled from those bigrams, estimate the p-value: the probability that
   ordinary text deviates no more than a candidate. Decoys are importance-weighted, so the sample
   size puts no lower bound on the p-value.
3. The Benjamini-Hochberg procedure selects a threshold for each encoding and length class.

Both the fitting and detection passes are narrow transformations. Only counts and the hashes of each
task's distinct candidates are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tidemark.functions.columns import ColumnOrName, as_column, named
from tidemark.llm import arrays
from tidemark.llm.frames import apply_text_udf
from tidemark.llm.randomness import ALPHABETS, run_randomness_tests

# Secrets with a known format, as kind -> (regex, minimum length of the last capture group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"
KINDS = (*PATTERNS, RANDOM_KIND)

# Minimum candidate length for each length class.
_LENGTH_CLASSES = (20, 24, 28, 32, 40, 48, 64, 96)
_CANDIDATE_PATTERN = rf"([A-Za-z0-9+/_-]{{{_LENGTH_CLASSES[0]},}})={{0,2}}"
# Segments of a run: those delimited by slashes, and those delimited by any punctuation.
_SEGMENT_PATTERNS = [
    re.compile(_CANDIDATE_PATTERN.replace("+/_-", punctuation))
    for punctuation in ("+_-", "")
]

# A whole alphanumeric segment that is not a word, camel-case name or acronym (with or without a
# numeric suffix).
_GIBBERISH_RE = re.compile(
    r"""(?<![A-Za-z0-9])
    (?! (?: [a-z]* (?:[A-Z][a-z]{2,})* | [A-Z]+ ) [0-9]* (?![A-Za-z0-9]) )
    [A-Za-z0-9]+""",
    re.VERBOSE,
)
# Merge gibberish spans at most this far apart, as short parts of a key can look like words.
_MAX_MERGE_GAP = 10

# Histogram bin width and count for deviations. One random token in 10,000 exceeds this range.
_DEPARTURE_STEP, _DEPARTURE_STEPS = 0.25, 85
_STRATA_SHAPE = len(ALPHABETS), len(_LENGTH_CLASSES)
_NUM_DECOYS = 5000

# Extra decoys are sampled from each alphabet with the bigram probabilities raised to each of these
# powers, interpolating between text and uniform noise.
_FLATTENINGS = (0.8, 0.6, 0.45, 0.3, 0.15, 0.0)
_FLATTENED_DECOYS = 200

# Pseudocount added to every bigram so that no token has zero probability.
_BIGRAM_SMOOTHING = 0.001

# Assumed fraction of ordinary tokens that are out of distribution, such as foreign words.
_FOREIGN_SHARE = 1 / _NUM_DECOYS

# English letters by descending frequency: the prior for decoys when a corpus has no other text.
_COMMON_LETTERS = "etaoinshrdlcumwfgypbvkjxqz"

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


class _Candidates(NamedTuple):
    rows: list[int]
    matches: list[re.Match]
    runs: list[str]
    strata: tuple[np.ndarray, np.ndarray]
    steps: np.ndarray


def fit_thresholds(
    docs: DataFrame, text_col: str = "text", false_discovery_rate: float = 0.01
) -> np.ndarray:
    """Fit the deviation below which a candidate is a secret, per encoding and length class.

    Candidates are deduplicated before counting. If there are none, as in an empty table, all
    thresholds are 0.
    """
    texts = docs.select(named(text_col).cast("string").alias("text"))
    partial_counts = texts.mapInArrow(
        _emit_histogram_counts, "cell int, token long, n long"
    )
    deduped_count = when(col("token").isNull(), F.sum("n")).otherwise(1).alias("n")
    cells = (
        partial_counts.groupBy("cell", "token")
        .agg(deduped_count)
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = _zero_counts()
    counts[cells[0].to_numpy()] = cells[1].to_numpy()
    bigram_counts, observed = _split_counts(counts)

    cumulative = observed[..., :-1].cumsum(axis=-1)
    p_values = _decoy_chances(bigram_counts) + _FOREIGN_SHARE * _foreign_chances()
    expected_false = p_values * observed.sum(axis=-1, keepdims=True)
    # Rescale so that expected false positives within the histogram range don't exceed the count
    # observed there, however many candidates fall in the overflow bin.
    expected_false /= np.maximum(
        expected_false[..., -1:] / np.maximum(cumulative[..., -1:], 1), 1
    )
    accepted = (cumulative > 0) & (expected_false <= false_discovery_rate * cumulative)
    return (accepted * np.arange(1, _DEPARTURE_STEPS + 1)).max(
        axis=-1
    ) * _DEPARTURE_STEP


def find_secret_spans(text: ColumnOrName, thresholds: np.ndarray) -> Column:
    """Scan the full text and return its secrets as an array of `kind`, `start` and `end` structs.

    Offsets are zero-based code points, and `end` is exclusive. Spans are sorted by start, then in
    `KINDS` order. Spans of the same kind never overlap: `random` spans are merged, and dropped if
    contained in another span. Null or empty text has no spans, and identical texts get identical
    spans. The result is a column expression, so rows and other columns are unaffected.
    """
    span_type = "array<struct<kind: string, start: int, end: int>>"
    return apply_text_udf(
        text,
        lambda texts: pa.array(_detect_spans(texts, thresholds), _SPANS_TYPE),
        span_type,
    )


def redacted(
    text: ColumnOrName, thresholds: np.ndarray, mask: str = "[REDACTED]"
) -> Column:
    """Replace each contiguous range found by `find_secret_spans` with `mask`. Preserves nulls."""

    def redact(texts: pa.Array) -> pa.Array:
        spans = _detect_spans(texts, thresholds)
        masked = [
            _mask_spans(_decode_text(texts, row), row_spans, mask)
            for row, row_spans in enumerate(spans)
            if row_spans
        ]
        return pc.replace_with_mask(
            texts, list(map(bool, spans)), pa.array(masked, texts.type)
        )

    return when(as_column(text).isNotNull(), apply_text_udf(text, redact, "string"))


def _mask_spans(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    parts, max_end = [], 0
    for _, start, end in spans:
        if start > max_end or not parts:
            parts += [text[max_end:start], mask]
        max_end = max(max_end, end)
    return "".join([*parts, text[max_end:]])


def _decode_text(texts: pa.Array, row: int) -> str:
    return texts[row].as_buffer().to_pybytes().decode(errors="replace")


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, prefiltering rows with Arrow's much faster regex engine."""
    has_match = pc.match_substring_regex(texts.cast(pa.large_binary()), pattern)
    for row in pc.indices_nonzero(has_match).to_pylist():
        for match in re.finditer(pattern, _decode_text(texts, row), re.ASCII):
            yield row, match


def _detect_spans(
    texts: pa.Array, thresholds: np.ndarray
) -> list[list[tuple[str, int, int]]]:
    spans_by_row: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in PATTERNS.items():
        for row, match in _iter_matches(texts, pattern):
            if len(match[match.lastindex]) >= min_length:
                spans_by_row[row].append((kind, *match.span()))
    candidates = _candidates(texts)
    for index in np.flatnonzero(
        candidates.steps * _DEPARTURE_STEP < thresholds[candidates.strata]
    ):
        row_spans, (start, end) = (
            spans_by_row[candidates.rows[index]],
            candidates.matches[index].span(),
        )
        if row_spans and row_spans[-1][0] == RANDOM_KIND and start < row_spans[-1][2]:
            _, start, prev_end = row_spans.pop()
            end = max(end, prev_end)
        row_spans.append((RANDOM_KIND, start, end))
    return [list(_sort_and_deduplicate_spans(spans)) for spans in spans_by_row]


def _sort_and_deduplicate_spans(
    spans: list[tuple[str, int, int]],
) -> Iterator[tuple[str, int, int]]:
    max_end = 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], KINDS.index(span[0]))
    ):
        if kind != RANDOM_KIND or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)


def _find_gibberish_spans(run: re.Match) -> list[tuple[int, int]]:
    """Return the gibberish spans in a run, merging those at most `_MAX_MERGE_GAP` apart."""
    spans: list[tuple[int, int]] = []
    for match in _GIBBERISH_RE.finditer(run.string, *run.span()):
        should_merge = spans and match.start() - spans[-1][1] <= _MAX_MERGE_GAP
        spans.append((spans.pop()[0] if should_merge else match.start(), match.end()))
    return spans


def _expand_segments(run: re.Match) -> list[re.Match]:
    """Return a run with its distinct segments and gibberish spans, sorted by start offset."""
    matches_by_span = {run.span(): run}
    for pattern in _SEGMENT_PATTERNS:
        matches_by_span |= {
            match.span(): match for match in pattern.finditer(run.string, *run.span())
        }
    for span in _find_gibberish_spans(run):
        matches_by_span |= {
            match.span(): match for match in run.re.finditer(run.string, *span)
        }
    return sorted(matches_by_span.values(), key=re.Match.start)


def _candidates(texts: pa.Array) -> _Candidates:
    runs = list(_iter_matches(texts, _CANDIDATE_PATTERN))
    row_matches = [(row, match) for row, run in runs for match in _expand_segments(run)]
    data, offsets = arrays.flatten_bytes(
        pa.array([match[1] for _, match in row_matches], pa.string())
    )
    encodings, scores = run_randomness_tests(data, offsets)
    length_classes = np.searchsorted(_LENGTH_CLASSES, np.diff(offsets), "right") - 1
    rows = [row for row, _ in row_matches]
    matches = [match for _, match in row_matches]
    run_texts = [run[1] for _, run in runs]
    return _Candidates(
        rows, matches, run_texts, (encodings, length_classes), _deviation_bins(scores)
    )


def _deviation_bins(scores: np.ndarray) -> np.ndarray:
    return np.minimum(
        (scores**2).sum(axis=1) / _DEPARTURE_STEP, _DEPARTURE_STEPS
    ).astype(int)


def _zero_counts() -> np.ndarray:
    return np.zeros(
        256 * 256 + np.prod(_STRATA_SHAPE) * (_DEPARTURE_STEPS + 1), np.int64
    )


def _split_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return views of the byte bigram counts and of the candidate counts by stratum and bin."""
    return counts[: 256 * 256].reshape(256, 256), counts[256 * 256 :].reshape(
        *_STRATA_SHAPE, -1
    )


def _count_bigrams(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.flatten_bytes(texts)
    codes = data[:-1].astype(np.uint16) << 8 | data[1:]
    # Map bigrams that cross a text boundary to two zero bytes, which never occur in a token.
    codes[offsets[(offsets > 0) & (offsets < len(data))] - 1] = 0
    return np.bincount(codes, minlength=256 * 256).reshape(256, 256)


def _emit_histogram_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit a row per candidate, with its hash as `token`, and a null-`token` row per bigram."""
    bigram_counts = np.zeros((256, 256), np.int64)
    _, candidate_cells = _split_counts(np.arange(len(_zero_counts()), dtype=np.int32))
    for batch in arrays.iter_text_slices(batches):
        candidates = _candidates(batch["text"])
        tokens = [match[1] for match in candidates.matches]
        bigram_counts += _count_bigrams(batch["text"]) - _count_bigrams(
            pa.array(candidates.runs, pa.string())
        )
        hashes = np.array(
            [xxhash.xxh3_64_intdigest(token.encode()) for token in tokens], np.uint64
        )
        cells = candidate_cells[(*candidates.strata, candidates.steps)]
        ones = np.ones(len(tokens), np.int64)
        yield pa.record_batch(
            {"cell": cells, "token": hashes.view(np.int64), "n": ones}
        )
    cells = np.flatnonzero(bigram_counts).astype(np.int32)
    null_tokens = pa.nulls(len(cells), pa.int64())
    yield pa.record_batch(
        {"cell": cells, "token": null_tokens, "n": bigram_counts.ravel()[cells]}
    )


def _decoy_chances(bigram_counts: np.ndarray) -> np.ndarray:
    """Estimate the CDF of the deviation of ordinary tokens, by stratum and bin."""
    cdf = np.empty((*_STRATA_SHAPE, _DEPARTURE_STEPS))
    decimal_idx = list(ALPHABETS).index("decimal")
    for length_class, (decoys, weights) in enumerate(
        _generate_weighted_decoys(bigram_counts)
    ):
        encodings, scores = run_randomness_tests(
            decoys.ravel(), np.arange(len(decoys) + 1) * decoys.shape[1]
        )
        bins = _deviation_bins(scores)
        num_bins = _DEPARTURE_STEPS + 1
        # Ordinary numbers look random at any length, but can only be mistaken for decimal keys.
        non_decimal_hist = np.bincount(
            bins, weights * (encodings != decimal_idx), num_bins
        )
        cdf[:, length_class] = non_decimal_hist[:-1].cumsum()
        cdf[decimal_idx, length_class] = np.bincount(bins, weights, num_bins)[
            :-1
        ].cumsum()
    return cdf


@cache
def _foreign_chances() -> np.ndarray:
    """Return `_decoy_chances` for arbitrary text whose only bias is toward same-class bigrams."""
    bigram_counts = np.full((256, 256), 1000)
    for characters in (digits, ascii_lowercase, ascii_uppercase):
        class_bytes = np.frombuffer(characters.encode(), np.uint8)
        bigram_counts[np.ix_(class_bytes, class_bytes)] *= 20
    return _decoy_chances(bigram_counts)


def _generate_weighted_decoys(
    bigram_counts: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield decoy tokens and their importance weights for each length class.

    Ordinary text looks random too rarely for direct sampling to capture. Most decoys therefore come
    from flatter Markov chains, and each is weighted by its likelihood as text over its likelihood
    under all the chains (importance sampling, with the balance heuristic of Veach and Guibas,
    1995). A weight is the fraction of ordinary tokens that the decoy represents.
    """
    characters = np.frombuffer(ALPHABETS["mixed"].encode(), np.uint8)
    chains = _build_markov_chains(bigram_counts[np.ix_(characters, characters)])
    sample_sizes = np.array([_NUM_DECOYS] + [_FLATTENED_DECOYS] * (len(chains) - 1))
    chain_idx = np.repeat(np.arange(len(chains)), sample_sizes)
    transition_cdf = chains.cumsum(axis=-1)[..., :-1]
    with np.errstate(divide="ignore"):
        log_ratios = np.moveaxis(np.log(chains / chains[0]), 0, -1).copy()

    rng = np.random.default_rng(0)
    states = [np.full(len(chain_idx), len(characters))]
    log_odds = np.tile(np.log(sample_sizes), (len(chain_idx), 1))
    for length in range(1, _LENGTH_CLASSES[-1] + 1):
        states.append(
            (
                transition_cdf[chain_idx, states[-1]] < rng.random((len(chain_idx), 1))
            ).sum(axis=1)
        )
        log_odds += log_ratios[states[-2], states[-1]]
        if length in _LENGTH_CLASSES:
            max_log_odds = log_odds.max(axis=1)
            weights = np.exp(-max_log_odds) / np.exp(
                log_odds - max_log_odds[:, None]
            ).sum(axis=1)
            yield characters[np.column_stack(states[1:])], weights


def _build_markov_chains(bigram_counts: np.ndarray) -> np.ndarray:
    """Build transition matrices over the `mixed` alphabet: the text model, then flattened variants.

    The last row of each matrix is the distribution of a token's first character.
    """
    mixed = ALPHABETS["mixed"]
    weights = bigram_counts + _BIGRAM_SMOOTHING
    for rank, letter in enumerate(_COMMON_LETTERS):
        weights[:, mixed.index(letter)] += 1 / (rank + 3)
    chains = [np.vstack([weights, weights.sum(axis=0)])]
    for alphabet in ALPHABETS.values():
        in_alphabet = np.array([character in alphabet for character in mixed])
        chains += [chains[0] ** power * in_alphabet for power in _FLATTENINGS]
    return np.array(chains) / np.sum(chains, axis=-1, keepdims=True)
