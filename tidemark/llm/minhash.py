"""Word shingles and b-bit MinHash signatures (Li and König, 2010), computed within a task."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from tidemark.llm import arrays
from tidemark.llm.linking import PairPredicate

NUM_PERMUTATIONS = 256
BITS_PER_HASH = 2
NUM_BANDS = 32
SKETCH_BYTES = NUM_PERMUTATIONS * BITS_PER_HASH // 8

# For a pair exactly at the threshold: the maximum probability that it shares no LSH band, and how
# many standard deviations its estimate may fall below the threshold before it is filtered out.
_BAND_MISS_PROBABILITY = 1e-5
_MARGIN_STDDEVS = 5

# Probability that two different MinHash values collide in the retained bits.
_COLLISION_PROBABILITY = 2.0**-BITS_PER_HASH
_SEEDS = arrays.mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64))
_MULTIPLIERS = (_SEEDS.astype(np.uint32) | 1)[:, None]
_SHINGLE_BATCH_SIZE = 512


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Return the sorted 64-bit fingerprints of a text's distinct shingles of `words` words each.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text with fewer words
    yields a single shingle, and a text with no words yields none.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    num_shingles = max(len(word_hashes) - words + 1, 1)
    shingles = word_hashes[:num_shingles]
    for offset in range(1, min(words, len(word_hashes))):
        shingles = arrays.mix64(shingles) + word_hashes[offset : offset + num_shingles]
    shingles.sort()
    return shingles[arrays.run_offsets(shingles)[:-1]] if len(shingles) else shingles


def compute_minhashes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return each set's minimum under each permutation, rehashed so that its low bits are uniform."""
    minhashes = np.full(
        (len(shingle_sets), NUM_PERMUTATIONS), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, shingles in zip(minhashes, shingle_sets):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = _MULTIPLIERS * shingles[
                start : start + _SHINGLE_BATCH_SIZE
            ].astype(np.uint32)
            np.minimum(signature, permuted.min(axis=1), out=signature)
    return arrays.mix64(minhashes + _SEEDS)


def compute_band_keys(minhashes: np.ndarray, threshold: float) -> np.ndarray:
    """Return one LSH key per band, using the longest bands that don't miss pairs at `threshold`."""
    for band_size in range(NUM_PERMUTATIONS // NUM_BANDS, 0, -1):
        if (1 - threshold**band_size) ** NUM_BANDS <= _BAND_MISS_PROBABILITY:
            break
    return (
        minhashes[:, : NUM_BANDS * band_size]
        .reshape(len(minhashes), NUM_BANDS, band_size)
        .sum(axis=2)
        .view(np.int64)
    )


def pack_signatures(minhashes: np.ndarray) -> np.ndarray:
    """Pack the low `BITS_PER_HASH` bits of each MinHash value into bit planes of 64-bit words."""
    planes = (
        minhashes.astype(np.uint8)[:, None, :]
        >> np.arange(BITS_PER_HASH, dtype=np.uint8)[:, None]
        & 1
    )
    return np.packbits(planes, axis=2).view(np.uint64)


def estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity of pairs of packed signatures, corrected for collisions."""
    mismatches = np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=1)).sum(
        axis=1
    )
    return (1 - mismatches / NUM_PERMUTATIONS - _COLLISION_PROBABILITY) / (
        1 - _COLLISION_PROBABILITY
    )


def make_candidate_filter(sketches: np.ndarray, threshold: float) -> PairPredicate:
    """Return a predicate accepting pairs whose estimate doesn't rule out a similarity of `threshold`."""
    match_prob = _COLLISION_PROBABILITY + (1 - _COLLISION_PROBABILITY) * threshold
    stddev = math.sqrt(match_prob * (1 - match_prob) / NUM_PERMUTATIONS) / (
        1 - _COLLISION_PROBABILITY
    )
    min_estimate = threshold - _MARGIN_STDDEVS * stddev
    return (
        lambda left, right: estimate_similarity(sketches[left], sketches[right])
        >= min_estimate
    )


def compare_sketches(
    payloads: pa.Array, groups: np.ndarray, threshold: float
) -> PairPredicate:
    packed = arrays.flatten_bytes(payloads)[0].copy().view(np.uint64)
    return make_candidate_filter(
        packed.reshape(len(groups), BITS_PER_HASH, -1), threshold
    )


def compare_texts(
    texts: pa.Array, groups: np.ndarray, words: int, threshold: float
) -> PairPredicate:
    """Return a predicate accepting candidate pairs with an exact Jaccard similarity >= `threshold`."""
    shingle_sets = [
        shingle_set(text, words)
        for text in arrays.to_python_list(texts.cast(pa.binary()))
    ]
    is_candidate = make_candidate_filter(
        pack_signatures(compute_minhashes(shingle_sets)), threshold
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    starts = arrays.lengths_to_offsets(sizes)
    ratio = Fraction(threshold).limit_denominator(10**6)
    # Salt the shingles by group, so that all groups can share a single membership mask.
    salts = np.repeat(arrays.mix64(groups.astype(np.uint64)), sizes)
    unique_shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets) + salts, return_inverse=True
    )
    in_left = np.zeros(len(unique_shingles), bool)

    def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = is_candidate(left, right) & (sizes[right] > 0)
        left, right = left[is_match], right[is_match]
        if len(left):
            unique_left = np.unique(left)
            left_shingles = shingle_ids[
                arrays.concat_ranges(starts[unique_left], sizes[unique_left])
            ]
            in_left[left_shingles] = True
            is_shared = in_left[
                shingle_ids[arrays.concat_ranges(starts[right], sizes[right])]
            ]
            in_left[left_shingles] = False
            intersection = np.add.reduceat(
                is_shared, arrays.lengths_to_offsets(sizes[right])[:-1], dtype=np.int64
            )
            union = sizes[left] + sizes[right] - intersection
            is_match[is_match] = (
                ratio.denominator * intersection >= ratio.numerator * union
            )
        return is_match

    return verify_pairs
