"""NumPy utilities for span hashing and ragged arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers: the golden ratio and the two SplitMix64 finalizer constants.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_POWER_CACHE_SIZE = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of uint64 values with the SplitMix64 finalizer, which is bijective."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given integer ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs of True. The last element must be False."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False))
    return boundaries[0::2].copy(), boundaries[1::2].copy()


def pack_span_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Pack the first ``width`` bytes of each span into a zero-padded row of 64-bit integers."""
    windows = np.ndarray(
        len(data) + 1, f"V{width}", np.pad(data, (0, width)), strides=1
    )
    masks = (np.tri(width + 1, width, -1, np.uint8) * 0xFF).view(np.uint64)
    prefixes = windows[starts].view(np.uint64).reshape(-1, width // 8)
    prefixes &= masks.take(lengths, axis=0, mode="clip")
    return prefixes


def positions_in_runs(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert each vector column to a matrix of row vectors, zero-padded to a common width."""
    columns = [column.combine_chunks() for column in columns]
    vector_lengths = [column.value_lengths().to_numpy() for column in columns]
    width = max(lengths.max(initial=1) for lengths in vector_lengths)
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, lengths in zip(matrices, columns, vector_lengths):
        matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return matrices


def to_int64_scores(products: np.ndarray) -> np.ndarray:
    """Cast integer-valued products to int64. Raise ``OverflowError`` if a magnitude is >= 2^63."""
    if products.dtype == object and np.abs(products).max(initial=0) >= 1 << 63:
        raise OverflowError("an inner product does not fit into 64 bits")
    return products.astype(np.int64, copy=False)


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node ID in its component, given edges ``(src, dst)``."""
    roots = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots


class SpanHasher:
    """Computes a 64-bit polynomial hash of any span of a sequence in constant time.

    Equal spans have the same hash regardless of position. Adversarial input can cause collisions,
    so equal hashes indicate a candidate match but do not prove one.
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols) + 1
        powers, self._inverses = (
            _get_cached_powers() if size <= _POWER_CACHE_SIZE else _compute_powers(size)
        )
        self._sums = np.zeros(size, np.uint64)
        np.multiply(symbols, powers[: size - 1], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


def _compute_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    bases = (GOLDEN_RATIO_64, pow(GOLDEN_RATIO_64, -1, 1 << 64))
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


@lru_cache(maxsize=1)
def _get_cached_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_powers(_POWER_CACHE_SIZE)


class HashSet:
    """Sorted 64-bit hashes with a bitmap prefilter, optimized for lookups that mostly miss."""

    def __init__(self, sorted_hashes: np.ndarray):
        self.hashes = sorted_hashes
        self._mask = (1 << min(24, (32 * len(sorted_hashes)).bit_length())) - 1
        self._taken = np.zeros(self._mask + 1, bool)
        self._taken[sorted_hashes.view(np.int64) & self._mask] = True

    def find(self, query_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching hashes in ``query_hashes`` and in ``self.hashes``."""
        candidates = np.flatnonzero(
            self._taken[query_hashes.view(np.int64) & self._mask]
        )
        positions = np.searchsorted(self.hashes, query_hashes[candidates])
        is_match = self.hashes.take(positions, mode="clip") == query_hashes[candidates]
        return candidates[is_match], positions[is_match]
