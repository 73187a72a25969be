"""Estimate softmax denominators with a guaranteed error bound, without scoring every track.

Tracks are bucketed into shells of similar vector norm. A shell's first two moments give the mean
and variance of a query's scores in that shell, and its maximum norm bounds their range. Among all
distributions with that mean, variance and range, those with a point mass at either endpoint
minimize and maximize the sum of exponentials (Karlin and Studden, 1966). Only shells whose bounds
are too far apart are summed exactly.
"""

import numpy as np

# Maximum relative error of each estimated sum.
TOLERANCE = 0.02

_MAX_SHELLS = 32
_SHELLS_PER_HALVING = 2
_EPSILON = 1e-100


class NormShells:
    """Track vectors bucketed into shells by norm, with summary statistics for each shell."""

    def __init__(self, matrix: np.ndarray):
        norms = np.linalg.norm(matrix, axis=1).clip(min=_EPSILON)
        log_ratios = np.log2(norms.max() / norms)
        shell_ids = (
            (log_ratios * _SHELLS_PER_HALVING).astype(int).clip(max=_MAX_SHELLS - 1)
        )
        self._members = [
            matrix[shell_ids == shell_id] for shell_id in np.unique(shell_ids)
        ]
        self._log_sizes = np.log([[len(rows)] for rows in self._members])
        self._radii = np.array(
            [[np.linalg.norm(rows, axis=1).max()] for rows in self._members]
        )
        self._means = np.array([rows.mean(axis=0) for rows in self._members])
        centered = (rows - mean for rows, mean in zip(self._members, self._means))
        self._covariances = np.array([rows.T @ rows / len(rows) for rows in centered])

    def log_sums(self, vectors: np.ndarray, excluded_sums: np.ndarray) -> np.ndarray:
        """Estimate `log(sum(exp(score)) - excluded_sums)` over all tracks for each query vector."""
        with np.errstate(divide="ignore"):
            lower, upper = (self._log_bounds(vectors, sign) for sign in (-1, 1))
            log_min_total = np.logaddexp.reduce(lower)
            log_excluded = np.log(excluded_sums)
            included_fraction = -np.expm1((log_excluded - log_min_total).clip(max=0))
            # Allocate half of the error budget in proportion to each shell's sum, and half evenly.
            log_error_budget = np.log(TOLERANCE * included_fraction) + np.logaddexp(
                lower, log_min_total - np.log(len(lower))
            )
            shell_log_sums = np.logaddexp(lower, upper) - np.log(2)
            for shell, needs_exact_sum in enumerate(
                upper > np.logaddexp(lower, log_error_budget)
            ):
                scores = vectors[needs_exact_sum] @ self._members[shell].T
                max_scores = scores.max(axis=1)
                shell_log_sums[shell, needs_exact_sum] = max_scores + np.log(
                    np.exp(scores - max_scores[:, None]).sum(axis=1)
                )
            log_total = np.logaddexp.reduce(shell_log_sums)
            return log_total + np.log(-np.expm1((log_excluded - log_total).clip(max=0)))

    def _log_bounds(self, vectors: np.ndarray, sign: int) -> np.ndarray:
        """Return a lower (`sign=-1`) or upper (`sign=1`) log-sum-exp bound per shell and query.

        The bound places as many scores as possible at that endpoint of the score range.
        """
        mean = self._means @ vectors.T
        variance = ((vectors @ self._covariances) * vectors).sum(axis=2).clip(min=0)
        score_bound = self._radii * np.linalg.norm(vectors, axis=1) * (1 + 1e-9) + 1e-6
        endpoint_offset = sign * score_bound - mean
        endpoint_mass = variance / (variance + endpoint_offset**2)
        endpoint_term = np.log(endpoint_mass) + endpoint_offset
        interior_term = np.log1p(-endpoint_mass) - variance / endpoint_offset
        return self._log_sizes + mean + np.logaddexp(endpoint_term, interior_term)
