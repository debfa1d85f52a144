"""Exact integer inner products using float32 matrix multiplication in a residue number system.

Fast matrix kernels are only available for floats, and float32 represents integers exactly only up to 2^24. To stay
within that limit, the vectors are reduced modulo a few small primes and multiplied once per prime. The exact score
is then reconstructed from its residues with the Chinese remainder theorem (CRT).
"""

import math

import numpy as np

# The largest 8-bit primes. Residues are centred on zero, so their magnitude is at most 125.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)
# Below this squared norm, inner products fit in both a bigint and the range these primes can represent.
SQUARED_NORM_LIMIT = 2**62
# A dot product of residues over this many dimensions stays below 2^24.
_EXACT_DIMS = 1024


class ResidueMatrix:
    """Integer row vectors, stored as residues modulo enough primes to represent scores up to ``bound``."""

    def __init__(self, matrix: np.ndarray, bound: int) -> None:
        self.primes = select_primes(bound)
        self._residues = [
            _symmetric_residue(matrix, prime).astype(np.float32)
            for prime in self.primes
        ]

    def scores(self, queries: np.ndarray) -> np.ndarray:
        """Compute ``queries @ matrix.T`` exactly.

        Uses Garner's algorithm for CRT reconstruction, which computes one mixed-radix digit per prime. The digits
        are also centred on zero, so the result needs no sign correction.
        """
        dtype = np.int32 if math.prod(self.primes) < 2**31 else np.int64
        scores = np.zeros((len(queries), len(self._residues[0])), dtype)
        radix = 1
        for prime, residues in zip(self.primes, self._residues):
            product = _modular_matmul(
                _symmetric_residue(queries, prime).astype(np.float32), residues, prime
            )
            digit = _symmetric_residue(
                _symmetric_residue(product - scores, prime) * pow(radix, -1, prime),
                prime,
            )
            scores += digit * radix
            radix *= prime
        return scores


def select_primes(bound: int) -> tuple[int, ...]:
    """Return the fewest primes needed to uniquely represent every integer in ``[-bound, bound]``."""
    if bound >= 2**63:
        raise ValueError("the scores may not fit a bigint")
    return next(
        PRIMES[:count]
        for count in range(1, len(PRIMES) + 1)
        if math.prod(PRIMES[:count]) > 2 * bound
    )


def score_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return the Cauchy-Schwarz upper bound on the magnitude of any entry of ``left @ right.T``."""
    return math.isqrt(
        math.prod(
            int((side * side).sum(axis=1).max(initial=0)) for side in (left, right)
        )
    )


def _modular_matmul(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    """Return an integer matrix congruent to ``left @ right.T`` modulo ``prime``."""
    product = (left[:, :_EXACT_DIMS] @ right[:, :_EXACT_DIMS].T).astype(np.int32)
    for start in range(_EXACT_DIMS, left.shape[1], _EXACT_DIMS):
        dims = slice(start, start + _EXACT_DIMS)
        product = _symmetric_residue(product, prime) + (
            left[:, dims] @ right[:, dims].T
        ).astype(np.int32)
    return product


def _symmetric_residue(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce each value modulo ``prime`` to the residue closest to zero."""
    return values - (values + prime // 2) // prime * prime
