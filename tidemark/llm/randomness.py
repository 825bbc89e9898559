"""Statistical tests of whether a token was sampled uniformly from its encoding's alphabet."""

from __future__ import annotations

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np

# Ordered by size: a token's encoding is the first whose alphabet contains all its characters.
ALPHABETS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_letters,
    "base64": digits + ascii_letters + "+/",
    "base64url": digits + ascii_letters + "-_",
    "mixed": digits + ascii_letters + "+/-_",
}

_ALPHABET_SIZES = np.array([len(alphabet) for alphabet in ALPHABETS.values()])
_SYMBOL_INDICES = np.array(
    [
        [alphabet.find(chr(byte)) for byte in range(128)]
        for alphabet in ALPHABETS.values()
    ],
    np.int8,
)


def _character_classes(alphabet: str) -> list[int]:
    """Classify symbols as digit, lowercase, uppercase or punctuation (low or high for decimal)."""
    if alphabet == digits:
        return [int(symbol) // 5 for symbol in alphabet]
    classes = digits, ascii_lowercase, ascii_uppercase
    return [
        next((i for i, chars in enumerate(classes) if symbol in chars), 3)
        for symbol in alphabet
    ]


_SYMBOL_CLASSES = np.array(
    [
        np.resize(_character_classes(a), _ALPHABET_SIZES.max())
        for a in ALPHABETS.values()
    ]
)
_CLASS_PROBABILITIES = np.array(
    [
        np.bincount(_character_classes(a), minlength=4) / len(a)
        for a in ALPHABETS.values()
    ]
)


def run_randomness_tests(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's encoding, as an index into `ALPHABETS`, and its three z-scores.

    The scores come from a chi-squared test on symbol counts, a runs test on character classes, and
    a serial correlation test on adjacent symbols. Each is approximately standard normal for a
    random token. Tokens must consist of at least two characters from the `mixed` alphabet.
    """
    lengths, starts = np.diff(offsets), offsets[:-1]
    token_idx = np.repeat(np.arange(len(lengths)), lengths)
    encodings = np.argmax(
        np.minimum.reduceat(_SYMBOL_INDICES[:, data], starts, axis=1) >= 0, axis=0
    )
    sizes = _ALPHABET_SIZES[encodings]
    symbols = _SYMBOL_INDICES[encodings[token_idx], data]

    max_size = _ALPHABET_SIZES.max()
    counts = np.bincount(
        token_idx * max_size + symbols, minlength=len(lengths) * max_size
    )
    chi_squared = (counts.reshape(-1, max_size) ** 2).sum(
        axis=1
    ) * sizes / lengths - lengths
    # Wilson-Hilferty transform: the cube root of a chi-squared variable is approximately normal.
    variance = 2 / (9 * (sizes - 1))
    uniformity = (np.cbrt(chi_squared / (sizes - 1)) - 1 + variance) / np.sqrt(variance)

    def sum_pairs_per_token(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            values * (token_idx[:-1] == token_idx[1:]), starts, dtype=float
        )

    classes = _SYMBOL_CLASSES[encodings[token_idx], symbols]
    p_same_pair, p_same_triple = (
        (_CLASS_PROBABILITIES**n).sum(axis=1)[encodings] for n in (2, 3)
    )
    excess_runs = sum_pairs_per_token(classes[:-1] != classes[1:]) - (lengths - 1) * (
        1 - p_same_pair
    )
    covariance = 2 * (lengths - 2) * (p_same_triple - p_same_pair**2)
    runs = excess_runs / np.sqrt(
        (lengths - 1) * p_same_pair * (1 - p_same_pair) + covariance
    )

    standardised = (symbols - ((sizes - 1) / 2)[token_idx]) / np.sqrt(
        (sizes**2 - 1) / 12
    )[token_idx]
    correlation = sum_pairs_per_token(standardised[:-1] * standardised[1:]) / np.sqrt(
        lengths - 1
    )
    return encodings, np.column_stack([uniformity, runs, correlation])
