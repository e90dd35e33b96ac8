"""Exact token counts for every prefix of a text, for SentencePiece BPE models.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair, encoded in
isolation, yields the same two pieces (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). So of the pieces that end a prefix, only one can follow the last piece of the preceding text,
and the prefix has one more token than that shorter prefix. Counts can decrease as a prefix grows,
so they cannot be derived from the token offsets of a single encoding.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rosterlink.llm.arrays import lengths_to_offsets
from rosterlink.llm.memo import ChunkCache
from rosterlink.llm.tasks import column, build_arrow_table, with_text_columns
from rosterlink.llm.texts import to_utf8_bytes

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# No piece contains this character, so it stops the model's leading space merging with what follows.
_SEPARATOR = "\0"
_CACHED_CALLS = 1 << 17

_PREFIX_TOKENS_SCHEMA = pa.schema({"prefix_tokens": pa.list_(pa.int32())})
_TOKEN_COUNTS_SCHEMA = pa.schema(
    {"n_tokens": pa.int64(), "over_limit": pa.bool_(), "fitting_chars": pa.int64()}
)


def with_prefix_tokens(
    docs: DataFrame, model: bytes, text_column: str = "text"
) -> DataFrame:
    """Add ``prefix_tokens``, where element ``i`` is the token count of the first ``i`` characters.

    ``model`` is the content of a ``.model`` file. BOS and EOS tokens are not counted. Once stored,
    the column supports :func:`tokens_in_prefix` and :func:`longest_prefix_within` for any budget.
    Null or empty text yields ``[0]``. All rows are returned regardless of their other columns; an
    input column of the same name is replaced.
    """

    def compute_prefix_counts(texts: pa.Array) -> pa.Table:
        counts, offsets = _get_prefix_counter(model).tables(texts)
        return build_arrow_table(
            _PREFIX_TOKENS_SCHEMA,
            pa.ListArray.from_arrays(offsets.astype(np.int32), counts),
        )

    return with_text_columns(
        docs, text_column, compute_prefix_counts, _PREFIX_TOKENS_SCHEMA
    )


def tokens_in_prefix(prefix_tokens: Column, num_chars: Column | int) -> Column:
    """Return the token count of the first ``num_chars`` characters, or the whole text if shorter."""
    return F.get(
        prefix_tokens, F.least(F.lit(num_chars), F.size(prefix_tokens) - 1).cast("int")
    )


def longest_prefix_within(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens."""
    return F.array_max(
        F.transform(prefix_tokens, lambda n, length: F.when(n <= budget, length))
    )


def count_tokens(
    docs: DataFrame, model: bytes, limit: int = 4096, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, ``over_limit`` and ``fitting_chars`` (max prefix length within ``limit``).

    All three are derived from the prefix counts inside the task, which avoids transferring those
    counts. Null and empty texts have no tokens, and long texts are counted in full. All rows are
    returned, including duplicates, and empty input produces an empty result. Input columns with
    these names are replaced.
    """
    if limit < 0:
        raise ValueError("a token limit cannot be negative")

    def compute_token_counts(texts: pa.Array) -> pa.Table:
        counts, offsets = _get_prefix_counter(model).tables(texts)
        totals = counts[offsets[1:] - 1]
        fitting_chars = np.diff(offsets) - 1
        for row in np.flatnonzero(totals > limit):
            fitting_chars[row] = np.flatnonzero(
                counts[offsets[row] : offsets[row + 1]] <= limit
            )[-1]
        return build_arrow_table(
            _TOKEN_COUNTS_SCHEMA, totals, totals > limit, fitting_chars
        )

    return with_text_columns(
        docs, text_column, compute_token_counts, _TOKEN_COUNTS_SCHEMA
    )


def truncate(
    docs: DataFrame, model: bytes, limit: int, text_column: str = "text"
) -> DataFrame:
    """Add the :func:`count_tokens` columns and ``truncated``, the longest prefix within ``limit``.

    Null text stays null.
    """
    counts_df = count_tokens(docs, model, limit, text_column)
    return counts_df.withColumn(
        "truncated", F.left(column(text_column), F.col("fitting_chars").cast("int"))
    )


class PrefixCounter:
    """Computes prefix token counts for one model using dynamic programming.

    Pieces are stored with plain spaces in place of the SentencePiece whitespace marker.
    """

    def __init__(self, model: bytes):
        self._library = tokenizer = SentencePieceProcessor(model_proto=model)
        probe = " \N{LATIN SMALL LIGATURE FI}  A\t"
        preserves_text = tokenizer.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARK
        )
        if not preserves_text or not tokenizer.is_byte(tokenizer.piece_to_id("<0x00>")):
            raise ValueError(
                "prefix counts need a BPE model with byte fallback and no normalising"
            )
        self._fence = tokenizer.encode(_SEPARATOR)
        special_checks = (
            tokenizer.is_byte,
            tokenizer.is_control,
            tokenizer.is_unknown,
            tokenizer.is_unused,
        )
        self._ids = {
            tokenizer.id_to_piece(i).replace(_SPACE_MARK, " "): i
            for i in range(tokenizer.get_piece_size())
            if not any(is_special(i) for is_special in special_checks)
        }
        self._beginnings = {
            piece[:n] for piece in self._ids for n in range(len(piece) + 1)
        }
        self._cuts = self._byte_pairs_in_no_piece()
        self._advance = lru_cache(_CACHED_CALLS)(self._advance)
        self._may_follow = lru_cache(_CACHED_CALLS)(self._may_follow)
        self._memo = ChunkCache(
            lambda chunks: pa.array(list(map(self._steps, to_utf8_bytes(chunks)))),
            np.int16,
        )

    def tables(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened prefix token counts of all texts and each text's offset into them.

        A token cannot span a byte pair that appears in no piece. Texts are split into chunks at
        those boundaries, and counts are computed only for chunks that are not cached.
        """
        # The model prepends a space to every text. That position represents the empty prefix.
        prefixed_texts = [
            b" " + text.replace(_SPACE_MARK.encode(), b" ")
            for text in to_utf8_bytes(texts)
        ]
        data = np.frombuffer(b"".join(prefixed_texts), np.uint8)
        text_starts = lengths_to_offsets(list(map(len, prefixed_texts)))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        deltas, chunk_offsets = self._memo(data, boundaries)
        offsets = chunk_offsets[np.searchsorted(boundaries, text_starts)]
        counts = np.cumsum(deltas, dtype=np.int32)
        counts -= np.repeat(
            counts[offsets[:-1]] - deltas[offsets[:-1]], np.diff(offsets)
        )
        counts[offsets[:-1]] = 0
        return counts, offsets

    def _steps(self, chunk: bytes) -> bytes:
        """Compute the token count delta for each character in a chunk."""
        advance = self._advance
        may_follow = self._may_follow
        counts = [0]
        last_pieces = [""]
        deltas = array("h")
        suffix = ""
        for character in chunk.decode(errors="replace"):
            suffix, candidates = advance(suffix + character)
            for piece, prefix_index in candidates:
                if may_follow(last_pieces[prefix_index], piece):
                    count = counts[prefix_index] + 1
                    break
            else:
                piece = ""
                count = counts[-1] + len(character.encode())
            deltas.append(count - counts[-1])
            counts.append(count)
            last_pieces.append(piece)
        return deltas.tobytes()

    def _advance(self, text: str) -> tuple[str, tuple[tuple[str, int], ...]]:
        """Return the longest suffix that starts a piece, and all suffixes that are complete pieces.

        Each piece is paired with the negative index of the prefix it would extend.
        """
        suffixes = [text[start:] for start in range(len(text) + 1)]
        pieces = tuple(
            (suffix, -len(suffix)) for suffix in suffixes if suffix in self._ids
        )
        return next(suffix for suffix in suffixes if suffix in self._beginnings), pieces

    def _may_follow(self, prev_piece: str, piece: str) -> bool:
        expected_ids = (
            [self._ids[prev_piece], self._ids[piece]]
            if prev_piece
            else [self._ids[piece]]
        )
        return (
            self._library.encode(_SEPARATOR + prev_piece + piece)
            == self._fence + expected_ids
        )

    def _byte_pairs_in_no_piece(self) -> np.ndarray:
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        encoded = [piece.encode() for piece in self._ids]
        left_bytes, right_bytes = zip(
            *{pair for piece in encoded for pair in zip(piece, piece[1:])}
        )
        can_split[left_bytes, right_bytes] = False
        return can_split.ravel()


@lru_cache(maxsize=1)
def _get_prefix_counter(model: bytes) -> PrefixCounter:
    return PrefixCounter(model)
