"""Build word shingle sets from texts and compute pairwise intersection sizes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from rosterlink.llm.arrays import (
    SpanHasher,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from rosterlink.llm.texts import Words, to_utf8_bytes, to_binary_array

# Elements shared by at least this fraction of pairs are cheaper to count by matrix multiplication.
_DENSE_THRESHOLD = 1 / 256
_CELLS_PER_BATCH = 1 << 21


class ShingleSets:
    """The distinct ``size``-word shingles of each text, with ASCII letters lowercased.

    A text with fewer words has one shingle, and a text with no words has none. The shingle ids of
    text ``t`` are ``numbers[offsets[t]:offsets[t + 1]]``. Two shingles share an id if and only if
    they have the same words, but ids are only comparable within this batch of texts.
    """

    def __init__(self, texts: pa.Array, size: int):
        self._words = words = Words([text.lower() for text in to_utf8_bytes(texts)])
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
        rows = offsets_to_row_indices(lengths_to_offsets(shingle_counts))
        starts = concat_ranges(words.offsets[:-1], shingle_counts)
        shingle_sizes = np.minimum(word_counts, size)[rows]

        encoded_words = to_binary_array(words.spaced, words.starts).dictionary_encode()
        word_ids = encoded_words.indices.to_numpy() + 1
        base = len(encoded_words.dictionary) + 1
        shingle_ids = np.zeros(len(starts), np.int64)
        id_bound = 1
        for position in range(size):
            shingle_ids = shingle_ids * base + word_ids.take(
                starts + position, mode="clip"
            ) * (position < shingle_sizes)
            id_bound *= base
            if id_bound * max(base, len(texts)) >= 1 << 63:
                shingle_ids, id_bound = np.unique(shingle_ids, return_inverse=True)[
                    1
                ], len(shingle_ids)

        dedup_keys = rows * id_bound + shingle_ids
        order = np.argsort(dedup_keys)
        unique_indices = order[run_offsets(dedup_keys[order])[:-1]]
        self.numbers = shingle_ids[unique_indices]
        self.offsets = np.searchsorted(rows[unique_indices], np.arange(len(texts) + 1))
        self._firsts = starts[unique_indices]
        self._spans = shingle_sizes[unique_indices]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each shingle in ``numbers`` that is stable across batches."""
        starts = self._words.starts
        hash_spans = SpanHasher(self._words.spaced)
        return hash_spans(starts[self._firsts], starts[self._firsts + self._spans])


def compute_symmetric_differences(
    texts: pa.Array, references: pa.Array, size: int
) -> pa.Array:
    """Return the symmetric difference between the shingle sets of each text and its reference."""

    @lru_cache(maxsize=2)
    def get_shingles(text: bytes) -> set[bytes]:
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(*(words[offset:] for offset in range(min(size, len(words))))),
            )
        )

    pairs = zip(to_utf8_bytes(references), to_utf8_bytes(texts))
    differences = [
        list(get_shingles(reference) ^ get_shingles(text)) for reference, text in pairs
    ]
    return pa.array(differences, pa.list_(pa.binary()))


def count_overlaps(
    elements: np.ndarray, offsets: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Return the intersection size of each ``left`` set (row) with each ``right`` set (column)."""
    unique_elements, elements = np.unique(elements, return_inverse=True)
    left_index, right_index = (
        _InvertedIndex(elements, offsets, side, len(unique_elements))
        for side in (left, right)
    )
    overlaps = np.zeros((left_index.sets, right_index.sets), np.int64)

    pair_counts = left_index.counts * right_index.counts
    is_dense = pair_counts >= _DENSE_THRESHOLD * overlaps.size
    dense_elements = np.flatnonzero(is_dense)
    batch_size = _CELLS_PER_BATCH // max(overlaps.shape) + 1
    for start in range(0, len(dense_elements), batch_size):
        batch = dense_elements[start : start + batch_size]
        overlaps += (left_index.matrix(batch).T @ right_index.matrix(batch)).astype(
            np.int64
        )

    sparse_elements = np.flatnonzero(~is_dense & (pair_counts > 0))
    batch_offsets = run_offsets(
        np.cumsum(pair_counts[sparse_elements]) // _CELLS_PER_BATCH
    )
    for start, stop in zip(batch_offsets[:-1], batch_offsets[1:]):
        batch = sparse_elements[start:stop]
        probe_keys = np.repeat(batch, left_index.counts[batch])
        flat_indices = np.repeat(
            left_index.of(batch) * right_index.sets, right_index.counts[probe_keys]
        ) + right_index.of(probe_keys)
        np.add.at(overlaps.ravel(), flat_indices, 1)
    return overlaps


class _InvertedIndex:
    """Maps each element to the sets that contain it, within a given range of sets."""

    def __init__(
        self,
        elements: np.ndarray,
        offsets: np.ndarray,
        set_range: slice,
        domain_size: int,
    ):
        offsets = offsets[set_range.start : set_range.stop + 1]
        set_elements = elements[offsets[0] : offsets[-1]]
        self.sets = len(offsets) - 1
        self.counts = np.bincount(set_elements, minlength=domain_size)
        self._starts = lengths_to_offsets(self.counts)
        self._holders = offsets_to_row_indices(offsets)[np.argsort(set_elements)]

    def of(self, elements: np.ndarray) -> np.ndarray:
        return self._holders[
            concat_ranges(self._starts[elements], self.counts[elements])
        ]

    def matrix(self, elements: np.ndarray) -> np.ndarray:
        incidence = np.zeros((len(elements), self.sets), np.float32)
        incidence[
            offsets_to_row_indices(lengths_to_offsets(self.counts[elements])),
            self.of(elements),
        ] = 1
        return incidence
