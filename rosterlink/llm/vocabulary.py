"""Tokenizer loading and batch text encoding."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable
from functools import cache, lru_cache, partial
from itertools import pairwise
from pathlib import Path
from weakref import proxy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rosterlink.llm.arrays import lengths_to_offsets
from rosterlink.llm.memo import ChunkCache
from rosterlink.llm.texts import (
    SPACE,
    to_utf8_bytes,
    to_binary_array,
    from_binary_array,
)

_CHUNKS_PER_CALL = 50

# A single word of Latin, Greek or Cyrillic letters, which a byte-level pre-tokenizer never splits.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]"
_SINGLE_WORD_PATTERN = f"^ ?{_LETTER}+$"

# The byte-level token for NUL. It works as a separator because no longer token contains it.
_SEPARATOR_TOKEN = "Ā"

# All code points through U+3000 (ideographic space), the last Unicode whitespace character.
_CHARACTERS = "".join(map(chr, range(0x3001)))


def read_tokenizer(filename: str, base_dir: str | None = None) -> bytes:
    """Read a tokenizer file. Its contents are shipped with tasks, so executors need no local copy.

    Relative paths are resolved against ``base_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    path = Path(filename)
    if not path.is_absolute():
        path = Path(base_dir or os.environ["TOKENIZER_DIR"]) / path
    return path.read_bytes()


def get_max_token_id(definition: bytes) -> int:
    """Return the highest token id in a ``tokenizers`` definition."""
    return max(Tokenizer.from_buffer(definition).get_vocab().values())


class Encoder:
    """Encodes texts to token ids with a ``tokenizers`` definition, without adding special tokens.

    A plain byte-level BPE never merges whitespace or punctuation with the preceding word, or a
    single line feed with the following word. Texts are split at those boundaries and the chunks
    are looked up in a cache. Other tokenizer types encode each text in full.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = None
        if _is_plain_byte_level(json.loads(definition)):
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
            self._fence = vocabulary[_SEPARATOR_TOKEN]
            self._unsplitting = Tokenizer(self._tokenizer.model)
            self._spelling = _build_byte_to_unicode_table()
            self._may_merge = _build_adjacent_pair_table(
                vocabulary, self._spelling.max() + 1
            )
            self._id_type = np.min_scalar_type(len(self._token_bytes) - 1)
            # The weak proxy avoids a reference cycle, so the cache is freed along with the encoder.
            self._memo = ChunkCache(
                partial(Encoder._encode_chunks, proxy(self)), self._id_type
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids as a flat unsigned array, along with each text's offset into it."""
        texts = _repair_utf8(texts)
        if self._memo is None:
            ids = [
                _ids(self._tokenizer, [text.decode()]) for text in to_utf8_bytes(texts)
            ]
            return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))
        data, text_offsets = from_binary_array(
            texts.cast(pa.large_binary()).fill_null(b""), np.uint8
        )
        is_split = _find_safe_split_points(data)
        is_split[text_offsets] = True
        split_points = np.flatnonzero(is_split)
        ids, token_offsets = self._memo(data, split_points)
        return ids, token_offsets[np.searchsorted(split_points, text_offsets)]

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        chunks = chunks.cast(pa.string())
        is_word = pc.match_substring_regex(chunks, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        encoded_parts = [
            self._encode_words(chunks.filter(is_word)),
            self._encode_any(chunks.filter(~is_word)),
        ]
        indices = (
            np.where(is_word, np.cumsum(is_word), is_word.sum() + np.cumsum(~is_word))
            - 1
        )
        return pa.concat_arrays(encoded_parts).take(indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode single words, skipping the pre-tokenization that accounts for most of the cost.

        Separator tokens are inserted between adjacent words that could otherwise merge.
        """
        data, offsets = from_binary_array(words, np.uint8)
        codes = self._spelling.take(data)
        boundaries = offsets[1:-1]
        sep_offsets = boundaries[
            self._may_merge[codes[boundaries - 1], codes[boundaries]]
        ]
        text = (
            np.insert(codes, sep_offsets, ord(_SEPARATOR_TOKEN))
            .tobytes()
            .decode("utf-32-le")
        )
        batch_starts = offsets[:-1:_CHUNKS_PER_CALL]
        splits = [
            *(batch_starts + np.searchsorted(sep_offsets, batch_starts)).tolist(),
            len(text),
        ]
        ids = _ids(
            self._unsplitting, [text[start:stop] for start, stop in pairwise(splits)]
        )
        return self._by_chunk(ids[ids != self._fence], offsets)

    def _encode_any(self, chunks: pa.Array) -> pa.Array:
        ids = _ids(self._tokenizer, _batch_chunks(chunks), is_pretokenized=True)
        return self._by_chunk(ids, from_binary_array(chunks, np.uint8)[1])

    def _by_chunk(self, ids: np.ndarray, chunk_offsets: np.ndarray) -> pa.Array:
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), chunk_offsets
        )
        return to_binary_array(ids.astype(self._id_type), token_offsets)


@lru_cache(maxsize=1)
def encoder_for(definition: bytes) -> Encoder:
    """Return the per-process encoder, whose chunk cache is reused across tasks."""
    # Spark already runs one task per core, so tokenizer threads would only add CPU contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _ids(
    tokenizer: Tokenizer, texts: list, is_pretokenized: bool = False
) -> np.ndarray:
    ids = array("I")
    for text in texts:
        (encoding,) = tokenizer.encode_batch_fast(
            [text], is_pretokenized, add_special_tokens=False
        )
        ids.fromlist(encoding.ids)
    return np.frombuffer(ids, np.uint32)


def _batch_chunks(chunks: pa.Array) -> list[list[str]]:
    texts = chunks.to_numpy(zero_copy_only=False).tolist()
    return [
        texts[i : i + _CHUNKS_PER_CALL] for i in range(0, len(texts), _CHUNKS_PER_CALL)
    ]


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    word_bytes = list(" ".join(re.findall(_LETTER, _CHARACTERS)).encode())
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and [t for t in definition["model"]["vocab"] if _SEPARATOR_TOKEN in t]
        == [_SEPARATOR_TOKEN]
        and all(
            chr(code) in definition["model"]["vocab"]
            for code in _build_byte_to_unicode_table()[word_bytes]
        )
        and not any(
            definition["model"].get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            re.search(r"[^!-~]|[A-Za-z][!-/]", token["content"])
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in definition["added_tokens"]
        )
    )


def _build_byte_to_unicode_table() -> np.ndarray:
    """Map each byte to its byte-level vocabulary code point. Printable bytes map to themselves."""
    alphabet = np.sort(list(map(ord, ByteLevel.alphabet())))
    codes = np.arange(256, dtype="<u4")
    codes[~np.isin(codes, alphabet)] = alphabet[alphabet >= len(codes)]
    return codes


def _build_adjacent_pair_table(tokens: Iterable[str], limit: int) -> np.ndarray:
    """Build a lookup table of code point pairs below ``limit`` that are adjacent in any token."""
    codes = np.minimum(
        np.frombuffer(" ".join(tokens).encode("utf-32-le"), "<u4"), limit
    )
    is_adjacent = np.zeros((limit + 1, limit + 1), bool)
    is_adjacent[codes[:-1], codes[1:]] = True
    return is_adjacent


@cache
def _build_utf8_suffix_table(pattern: str) -> np.ndarray:
    """Build a lookup table of the 16-bit UTF-8 suffixes of matching non-ASCII characters."""
    is_suffix = np.zeros(1 << 16, bool)
    for character in re.findall(pattern, _CHARACTERS):
        is_suffix[int.from_bytes(character.encode()[-2:], "big")] = True
    return is_suffix


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets 0 to ``len(data)``, marking splits that no token can span."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (prev_bytes > SPACE) & (
        (next_bytes == SPACE) | (next_bytes == ord("\n"))
    )
    multibyte_offsets = np.flatnonzero(prev_bytes & next_bytes >= 0x80)
    byte_pairs = (
        prev_bytes[multibyte_offsets].astype(int) << 8 | next_bytes[multibyte_offsets]
    )
    is_split[multibyte_offsets[_build_utf8_suffix_table(r"\s")[byte_pairs]] + 2] = False
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    letter_offsets = multibyte_offsets[_build_utf8_suffix_table(_LETTER)[byte_pairs]]
    is_letter[letter_offsets] = is_letter[letter_offsets + 1] = True
    is_split[1:-1] |= (
        is_letter[:-1] & (next_bytes >= ord("!")) & (next_bytes <= ord("/"))
    )
    is_split[1:-1] |= is_split[:-2] & (prev_bytes == ord("\n")) & is_letter[1:]
    return is_split


def _repair_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 sequences with the Unicode replacement character."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in to_utf8_bytes(texts)]
        )
    return texts
