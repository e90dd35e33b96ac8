"""Memoize tokenizer output for short text chunks, most of which occur repeatedly."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from rosterlink.llm.arrays import (
    GOLDEN_RATIO_64,
    pack_span_prefixes,
    lengths_to_offsets,
    concat_ranges,
)
from rosterlink.llm.texts import to_binary_array, from_binary_array

# An entry fills one CPU cache line. The last byte of each part stores that part's length.
_CHUNK_BYTES, _RESULT_BYTES = 24, 40


class ChunkCache:
    """Fixed-size, direct-mapped cache for a function from byte chunks to arrays of ``dtype``.

    Each chunk hashes to a single slot, and lookups compare the full key. Chunks or results too
    long for an entry are recomputed each time. The default size is 64 MB.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], dtype: type, slot_bits: int = 20
    ):
        self._compute = compute
        self._dtype = np.dtype(dtype)
        self._slot_bits = slot_bits
        self._entries = np.zeros(
            (1 << slot_bits, (_CHUNK_BYTES + _RESULT_BYTES) // 8), np.uint64
        )

    def __call__(
        self, data: np.ndarray, chunk_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split at ascending ``chunk_offsets``; return the concatenated results and their offsets."""
        chunk_sizes = np.diff(chunk_offsets)
        itemsize = self._dtype.itemsize
        keys = _pack_with_lengths(data, chunk_offsets[:-1], chunk_sizes, _CHUNK_BYTES)
        hashes = (
            (keys[:, 2] * GOLDEN_RATIO_64 + keys[:, 1]) * GOLDEN_RATIO_64 + keys[:, 0]
        ) * GOLDEN_RATIO_64
        slots = (hashes >> (64 - self._slot_bits)).view(np.int64)
        entries = self._entries.take(slots, axis=0)
        cached = entries.view(self._dtype).ravel()
        starts = np.arange(
            _CHUNK_BYTES // itemsize,
            len(cached),
            (_CHUNK_BYTES + _RESULT_BYTES) // itemsize,
        )
        result_sizes = entries.view(np.uint8)[:, -1].astype(np.int64)

        is_miss = entries[:, 0] != keys[:, 0]
        is_miss |= (entries[:, 1] != keys[:, 1]) | (entries[:, 2] != keys[:, 2])
        misses = np.flatnonzero(is_miss)
        if len(misses):
            uncached_chunks = (
                to_binary_array(data, chunk_offsets).take(misses).dictionary_encode()
            )
            computed, offsets = from_binary_array(
                self._compute(uncached_chunks.dictionary).take(uncached_chunks.indices),
                np.uint8,
            )
            result_sizes[misses] = np.diff(offsets)
            results = _pack_with_lengths(
                computed, offsets[:-1], result_sizes[misses], _RESULT_BYTES
            )
            is_cacheable = (chunk_sizes[misses] < _CHUNK_BYTES) & (
                result_sizes[misses] < _RESULT_BYTES
            )
            self._entries[slots[misses[is_cacheable]]] = np.hstack(
                [keys[misses], results]
            )[is_cacheable]

        counts = result_sizes // itemsize
        offsets = lengths_to_offsets(counts)
        values = cached.take(concat_ranges(starts, counts), mode="clip")
        if len(misses):
            values[concat_ranges(offsets[misses], counts[misses])] = computed.view(
                self._dtype
            )
        return values, offsets


def _pack_with_lengths(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    rows = pack_span_prefixes(data, starts, sizes, width)
    rows.view(np.uint8)[:, -1] = np.minimum(sizes, width)
    return rows
