"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The polar factor of `A - shift * I` has the same eigenvectors as A, with eigenvalue 1 for those above
the shift and -1 for those below. This gives a projector onto an invariant subspace, which splits the
problem into two smaller symmetric eigenproblems.
"""

from __future__ import annotations

import numpy as np

_EPSILON = np.finfo(np.float64).eps

# A shift fails only if it is very close to an eigenvalue, which is unlikely for a random shift.
_MAX_SHIFT_ATTEMPTS = 20


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a nonsingular square matrix.

    Uses the QR-based dynamically weighted Halley iteration (QDWH), which converges in about six
    iterations for any condition number that double precision can resolve.
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    lower_bound = _EPSILON
    while 1 - lower_bound > 4 * _EPSILON:
        a, b, c = _halley_weights(lower_bound)
        q = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))[0]
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return factor


def top_eigenpairs(
    matrix: np.ndarray, count: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `count` largest eigenvalues (default: all) and their unit eigenvectors.

    Eigenvalues are in descending order and eigenvectors are columns. Subspaces containing none of
    the requested eigenvalues are not split further. Each vector's largest-magnitude entry is
    positive, and repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    """
    size = len(matrix)
    scale = np.abs(matrix).max() or 1
    count = min(size, count or size)
    rng = np.random.default_rng(0)
    scaled = (matrix / scale + matrix.T / scale) / 2
    tolerance = 10 * np.sqrt(size) * _EPSILON * np.linalg.norm(scaled)
    eigenvalues = []
    eigenvectors = []
    stack = [(scaled, np.eye(size))]
    while len(eigenvalues) < count:
        block, basis = stack.pop()
        diagonal = np.diag(block)
        if np.linalg.norm(block - np.diag(diagonal)) <= tolerance:
            eigenvalues.extend(diagonal)
            eigenvectors.extend(basis.T)
            continue
        for subspace in _split_spectrum(block, tolerance, rng):
            reduced = subspace.T @ block @ subspace
            stack.append(((reduced + reduced.T) / 2, basis @ subspace))

    order = np.argsort(np.negative(eigenvalues), kind="stable")[:count]
    top_vectors = np.array(eigenvectors)[order]
    signs = np.sign(top_vectors[np.arange(count), np.abs(top_vectors).argmax(axis=1)])
    return np.array(eigenvalues)[order] * scale, top_vectors.T * signs


def _halley_weights(lower_bound: float) -> tuple[float, float, float]:
    """Return the weights that map singular values in [`lower_bound`, 1] closest to 1 in one step."""
    gamma = np.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
    root = np.sqrt(1 + gamma)
    a = (
        root
        + np.sqrt(8 - 4 * gamma + 8 * (2 - lower_bound**2) / (lower_bound**2 * root))
        / 2
    )
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def _split_spectrum(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Find a shift and return orthonormal bases of the invariant subspaces below and above it."""
    size, identity = len(block), np.eye(len(block))
    centered = block - np.trace(block) / size * identity
    # The smallest and largest eigenvalues are always further than this from the mean eigenvalue.
    max_shift = np.linalg.norm(centered) / size
    for shift in [
        np.median(np.diag(centered)),
        *rng.uniform(-max_shift, max_shift, _MAX_SHIFT_ATTEMPTS),
    ]:
        projector = (polar_factor(centered - shift * identity) + identity) / 2
        rank = round(np.trace(projector))
        if (
            not 0 < rank < size
            or np.linalg.norm(projector @ projector - projector) > 1e-10
        ):
            continue
        initial_basis = np.linalg.qr(projector @ rng.normal(size=(size, rank)))[0]
        upper, lower = np.hsplit(
            np.linalg.qr(projector @ initial_basis, mode="complete")[0], [rank]
        )
        if np.linalg.norm(lower.T @ centered @ upper) <= tolerance:
            return lower, upper
    raise ArithmeticError("No shift splits the matrix's spectrum")
