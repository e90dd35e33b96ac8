"""Flat array representations of text batches: bytes, words and case-folded terms."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterlink.llm.arrays import SpanHasher, lengths_to_offsets, find_true_runs

# At this size, arrays with one entry per character fit in the CPU cache.
SLICE_BYTES = 1 << 18

SPACE = 0x20

# Unicode assigns no letters or digits at or above this code point.
_FIRST_UNUSED_CODE = 0x34000

# Unicode blocks of scripts written without spaces between words, as half-open code point ranges:
# Thai and Lao, Myanmar, Khmer, kana, and the Han blocks.
_UNSPACED_SCRIPT_RANGES = [
    (0x0E00, 0x0F00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x34000),
]


def slice_by_bytes(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts in order, in batches of at most ``max_bytes``. Longer texts are yielded alone."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        batch = texts.slice(start, stop - start)
        yield batch.combine_chunks() if isinstance(batch, pa.ChunkedArray) else batch
        start = stop


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` in a zero-copy Arrow binary array, split at the given element offsets."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(
    values: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and row offsets. Inverse of :func:`to_binary_array`."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    elements = np.frombuffer((data or b"")[offsets[0] : offsets[-1]], dtype)
    return elements, (offsets - offsets[0]) // elements.itemsize


class Words:
    """A batch of texts split into words on ASCII whitespace.

    ``spaced`` holds the bytes of all words, each followed by one space, and word ``i`` starts at
    ``spaced[starts[i]]``. The words of text ``t`` start at index ``offsets[t]``.
    """

    def __init__(self, texts: list[bytes]):
        raw = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        word_mask = (raw != SPACE) & (raw - np.uint8(0x09) > 0x0D - 0x09)
        raw_starts, raw_ends = find_true_runs(word_mask)
        word_mask[raw_ends] = True
        self.spaced = raw[word_mask]
        self.starts = lengths_to_offsets(raw_ends - raw_starts + 1)
        self.spaced[self.starts[1:] - 1] = SPACE
        self._raw_starts = raw_starts
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.offsets = np.searchsorted(raw_starts, self._text_starts)

    def byte_positions(self, text_index: int) -> np.ndarray:
        """Return the byte offset of each word in the original text at ``text_index``."""
        start, stop = self.offsets[text_index : text_index + 2]
        return self._raw_starts[start:stop] - self._text_starts[text_index]


class Terms:
    """A batch of texts tokenized into terms: lowercased runs of letters, marks and digits.

    In scripts written without spaces between words, each character is a term.

    ``codes`` holds the code points of all texts, each text followed by a newline. Term ``i`` spans
    ``codes[starts[i]:ends[i]]``. Text ``t`` starts at ``text_starts[t]``, and its terms start at
    index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.codes, self.text_starts = to_code_points(texts)
        self._folded = fold_code_points(self.codes, "LMN")
        self.starts, self.ends = find_true_runs(self._folded != 0)
        candidates = np.flatnonzero(self._folded >= _UNSPACED_SCRIPT_RANGES[0][0])
        unspaced = candidates[
            np.searchsorted(
                np.ravel(_UNSPACED_SCRIPT_RANGES), self._folded[candidates], "right"
            )
            % 2
            == 1
        ]
        if len(unspaced):
            boundaries = np.append(unspaced, unspaced + 1)
            self.starts = np.union1d(
                self.starts, boundaries[self._folded[boundaries] != 0]
            )
            self.ends = np.union1d(
                self.ends, boundaries[self._folded[boundaries - 1] != 0]
            )
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.hash_spans = SpanHasher(self._folded)
        self.hashes = self.hash_spans(self.starts, self.ends)

    def spelled(self, first: int, stop: int) -> list[str]:
        """Decode the terms in the index range ``[first, stop)`` to strings."""
        if first >= stop:
            return []
        base_offset = self.starts[first]
        decoded = (
            self._folded[base_offset : self.ends[stop - 1]]
            .tobytes()
            .decode("utf-32-le")
        )
        spans = (
            (boundaries[first:stop] - base_offset).tolist()
            for boundaries in (self.starts, self.ends)
        )
        return [decoded[start:end] for start, end in zip(*spans)]


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, with a newline after each text, and the text offsets."""
    decoded = [text.decode(errors="replace") for text in to_utf8_bytes(texts)]
    codes = np.frombuffer("\n".join([*decoded, ""]).encode("utf-32-le"), np.uint32)
    return codes, lengths_to_offsets([len(text) + 1 for text in decoded])


def fold_code_points(codes: np.ndarray, categories: str) -> np.ndarray:
    """Lowercase code points in the given major Unicode categories and map all others to 0."""
    return _build_folding_table(categories).take(codes, mode="clip")


@cache
def _build_folding_table(categories: str) -> np.ndarray:
    characters = map(chr, range(_FIRST_UNUSED_CODE + 1))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in categories else 0
            for c in characters
        ],
        np.uint32,
    )
