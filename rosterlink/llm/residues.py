"""Exact integer matrix multiplication using float32 products in a residue number system.

Both operands are reduced modulo a few primes below 256. Sums of residue products fit in the 24 bits
that float32 represents exactly, regardless of summation order. The signed results are then
reconstructed with Garner's algorithm for the Chinese remainder theorem, using balanced digits.
"""

from __future__ import annotations

import math

import numpy as np

from rosterlink.llm.arrays import to_int64_scores

PRIMES = [n for n in range(251, 2, -2) if all(n % factor for factor in range(3, n))]

# Residues are in [-125, 125], so a sum of this many products stays below 2^24.
_COLUMNS_PER_BATCH = 1_024

# The minimum int64 is never a valid product, so callers can use it as a sentinel.
NO_SCORE = np.iinfo(np.int64).min

_ROUNDING_MARGIN = 1 + 1e-6


class ResidueMatrix:
    """An int64 matrix that lazily computes and caches its residues for each prime."""

    def __init__(self, rows: np.ndarray):
        self._rows, self._longest = rows, _longest(rows)
        self._residues: dict[int, np.ndarray] = {}

    def products(self, queries: np.ndarray) -> np.ndarray:
        """Return the inner products of ``queries`` (rows) with the stored vectors (columns).

        Raises ``OverflowError`` if any product has an absolute value of 2^63 or more.
        """
        primes = select_primes(self._longest * _longest(queries) * _ROUNDING_MARGIN)
        return _reconstruct_from_residues(
            [self._products_modulo(queries, prime) for prime in primes], primes
        )

    def _products_modulo(self, queries: np.ndarray, prime: int) -> np.ndarray:
        if prime not in self._residues:
            self._residues[prime] = _residues(self._rows, prime)
        left = _residues(queries, prime)
        right = self._residues[prime]
        total = 0
        for start in range(0, left.shape[1], _COLUMNS_PER_BATCH):
            batch = slice(start, start + _COLUMNS_PER_BATCH)
            total = _centred_mod(
                (left[:, batch] @ right[:, batch].T).astype(np.int32) + total, prime
            )
        return total


def select_primes(bound: float) -> list[int]:
    """Return the fewest primes needed to uniquely represent all integers in ``[-bound, bound]``."""
    count = next(n for n in range(1, len(PRIMES)) if math.prod(PRIMES[:n]) > 2 * bound)
    return PRIMES[:count]


def _reconstruct_from_residues(
    residues: list[np.ndarray], primes: list[int]
) -> np.ndarray:
    digits: list[np.ndarray] = []
    for digit, prime in zip(residues, primes):
        for lower_digit, base in zip(digits, primes):
            digit = _centred_mod((digit - lower_digit) * pow(base, -1, prime), prime)
        digits.append(digit)
    values = np.zeros(
        digits[0].shape, np.int64 if math.prod(primes) < 1 << 64 else object
    )
    for digit, prime in zip(reversed(digits), reversed(primes)):
        values *= prime
        values += digit
    return to_int64_scores(values)


def _residues(rows: np.ndarray, prime: int) -> np.ndarray:
    return _centred_mod(rows % prime, prime).astype(np.float32)


def _centred_mod(values: np.ndarray, prime: int) -> np.ndarray:
    return values - (values + prime // 2) // prime * prime


def _longest(rows: np.ndarray) -> float:
    return float(np.linalg.norm(rows, axis=1).max(initial=0))
