"""Block Lanczos iteration with thick restarts (Golub and Underwood 1977; Wu and Simon 2000).

Each pass over the data processes a whole block of vectors, so a fit takes tens of Spark jobs where
MLlib's single-vector solver takes hundreds. This module only handles small square matrices.
"""

from typing import Protocol

import numpy as np

# Maximum number of vector blocks in the basis.
MAX_BLOCKS = 7

# Beyond this many columns, convergence is checked only at restarts.
_CHEAP_CHECK_MAX_SIZE = 256

_BLOCKS_KEPT_AT_RESTART = 2
_MAX_PASSES = 2000

# Rounding error of the eigenvalues, relative to the largest. When it would exceed the requested
# accuracy, the largest are converged first, to a tighter tolerance, and *locked*: kept in the basis
# but excluded from the projected matrix.
_ROUNDING_NOISE = 1e-15
_MIN_TOLERANCE = 1e-10
_LOCKING_TOLERANCE_FACTOR = 1e-3

# Relative squared norms below which a column counts as dependent, and an eigenvalue as zero.
_LINEAR_DEPENDENCE_THRESHOLD = 1e-14
_ZERO_THRESHOLD = 1e-24


class Basis(Protocol):
    """The columns of a tall matrix, and a positive semi-definite operator that applies to them."""

    def extend(self, width: int) -> None:
        """Apply the operator to the last `width` columns and append the result."""

    def overlaps(self, width: int) -> np.ndarray:
        """Return the inner products of all columns with the last `width` columns."""

    def recombine(self, num_retained: int, transform: np.ndarray) -> None:
        """Keep the first `num_retained` columns and replace the rest with `basis @ transform`."""


def top_eigenvalues(basis: Basis, width: int, k: int, tolerance: float) -> np.ndarray:
    """Return the operator's top `k` eigenvalues, descending, to a relative residual `tolerance`.

    `basis` must start with `width >= k` random columns. On return, it holds the eigenvectors.
    """
    block_size = width
    accuracy = max(tolerance**2, _MIN_TOLERANCE)
    width = len(_orthonormalise(basis, 0, width)[1])
    locked, projected = np.empty(0), np.empty((0, 0))
    for _ in range(_MAX_PASSES):
        basis.extend(width)
        projection_coeffs, residual_coeffs = _orthonormalise(
            basis, len(locked) + len(projected) + width, width
        )
        projected = np.pad(projected, (0, width))
        projected[:, -width:] = projection_coeffs[len(locked) :]
        prev_width = width
        width = len(residual_coeffs)
        num_remaining = k - len(locked)
        is_full = len(locked) + len(projected) + 2 * width > MAX_BLOCKS * block_size
        if width and not is_full and len(projected) > _CHEAP_CHECK_MAX_SIZE:
            continue

        values, vectors = np.linalg.eigh(projected, UPLO="U")
        values, vectors = values[::-1], vectors[:, ::-1]
        residuals = np.linalg.norm(residual_coeffs @ vectors[-prev_width:], axis=0)
        if values[0] <= _ZERO_THRESHOLD * locked.max(initial=0):
            _rotate(basis, len(locked), vectors[:, :num_remaining], width)
            return np.pad(locked, (0, num_remaining))
        num_resolvable = min(
            num_remaining,
            np.count_nonzero(values * accuracy > values[0] * _ROUNDING_NOISE),
        )
        residual_tolerance = tolerance * (
            1 if num_resolvable == num_remaining else _LOCKING_TOLERANCE_FACTOR
        )
        if np.all(
            residuals[:num_resolvable] <= residual_tolerance * values[:num_resolvable]
        ):
            if num_resolvable == num_remaining:
                _rotate(basis, len(locked), vectors[:, :num_remaining], width)
                return np.concatenate([locked, values[:num_remaining]])
            # Rounding error from dominant eigenvalues (e.g. from a very large playlist) masks the
            # smaller ones, so lock the dominant ones and restart.
            restart_vectors = vectors[:, : num_resolvable + block_size]
            _rotate(basis, len(locked), restart_vectors, width)
            locked = np.concatenate([locked, values[:num_resolvable]])
            projected = np.empty((0, 0))
            width = restart_vectors.shape[1] - num_resolvable
        elif is_full:
            num_retained = _BLOCKS_KEPT_AT_RESTART * block_size
            _rotate(
                basis, len(locked), vectors[:, :num_retained], width, keep_next=True
            )
            projected = np.diag(values[:num_retained])
    raise RuntimeError(f"The decomposition did not converge in {_MAX_PASSES} passes")


def _rotate(
    basis: Basis,
    num_locked: int,
    vectors: np.ndarray,
    next_width: int,
    keep_next: bool = False,
) -> None:
    """Replace the active basis columns with the linear combinations given by `vectors`."""
    transform = np.pad(vectors, ((num_locked, next_width), (0, 0)))
    if keep_next:
        transform = np.hstack(
            [transform, np.eye(len(transform))[:, len(transform) - next_width :]]
        )
    basis.recombine(num_locked, transform)


def _orthonormalise(
    basis: Basis, num_existing: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Make the last `width` columns orthonormal to all others, dropping linearly dependent ones.

    Returns the coefficients of the original columns with respect to the first `num_existing`
    columns and to the new orthonormal columns.
    """
    projection_coeffs = np.zeros((num_existing, width))
    residual_coeffs = np.eye(width)
    for attempt in range(3):
        projections, gram = np.split(
            basis.overlaps(len(residual_coeffs)), [num_existing]
        )
        squared_norms, directions = np.linalg.eigh(gram - projections.T @ projections)
        if attempt == 0:
            # Directions with a small norm are indistinguishable from rounding error until rescaled.
            squared_norms = np.maximum(
                squared_norms, _LINEAR_DEPENDENCE_THRESHOLD * np.trace(gram) or 1
            )
        else:
            squared_norms, directions = (
                squared_norms[squared_norms > _LINEAR_DEPENDENCE_THRESHOLD],
                directions[:, squared_norms > _LINEAR_DEPENDENCE_THRESHOLD],
            )
        norms = np.sqrt(squared_norms)
        basis.recombine(
            num_existing,
            np.vstack([-projections, np.eye(len(gram))]) @ (directions / norms),
        )
        projection_coeffs += projections @ residual_coeffs
        residual_coeffs = (directions * norms).T @ residual_coeffs
        if attempt > 0 and np.all(squared_norms > 0.25):
            break
    return projection_coeffs, residual_coeffs
