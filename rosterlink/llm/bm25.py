"""Per-shard BM25 indexes with corpus-wide term statistics.

See Robertson and Zaragoza, "The Probabilistic Relevance Framework: BM25 and Beyond", 2009.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields, replace
from functools import cached_property, reduce
from itertools import groupby
from operator import iadd

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlink.llm.arrays import (
    SpanHasher,
    pack_span_prefixes,
    lengths_to_offsets,
    offsets_to_row_indices,
    positions_in_runs,
    concat_ranges,
    run_offsets,
    find_true_runs,
)
from rosterlink.llm.tasks import prepare_for_short_tasks, build_arrow_table
from rosterlink.llm.texts import (
    to_utf8_bytes,
    to_binary_array,
    from_binary_array,
    slice_by_bytes,
)

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1 = 1.2
B = 0.75

INDEX_SCHEMA = pa.schema(
    {"kind": pa.int64(), "first_key": pa.int64(), "index": pa.binary()}
)

_BAND_FIELDS = {"first_key": pa.int64(), "band": pa.int64()}
_BAND_TERMS_SCHEMA = pa.schema(
    {**_BAND_FIELDS, "terms": pa.binary(), "holders": pa.binary()}
)
_BAND_IDF_SCHEMA = pa.schema({**_BAND_FIELDS, "idf": pa.binary()})
_TERMS_PER_BAND = 1 << 21

# A term is a run of ASCII letters (case-insensitive), digits and non-ASCII characters.
_TERM_TRANSLATION_TABLE = bytes(
    code * (code > 0x7F or chr(code).isalnum()) for code in range(256)
).lower()

# Dense matrix scoring is cheaper for terms matching over this fraction of query-document pairs.
_DENSE_THRESHOLD = 1 / 256
_DENSE_TERMS_PER_BATCH = 1_024
_POSTINGS_PER_BATCH = 1 << 16
_POSTINGS_PER_DOCUMENT = 384

# Sparse postings are fetched in fixed-size blocks (strips), at little more than the cost of one.
_STRIP_SIZE = 16


@dataclass(frozen=True)
class ShardIndex:
    """Inverted index over a shard of documents of one ``kind``, which tend to share a vocabulary.

    Each document has a key, a length in terms and a caller-supplied token count (``tokens``).
    Each of the sorted ``terms`` has an ``idf`` and a document frequency (``holders``), which is the
    length of its posting list. A posting is a document index (``rows``) and a term frequency
    (``counts``).
    """

    kind: int
    keys: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray
    terms: np.ndarray
    idf: np.ndarray
    holders: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(
        kind: int, keys: np.ndarray, token_counts: np.ndarray, texts: pa.ChunkedArray
    ) -> ShardIndex:
        """Build an index from ``texts``, with every term's IDF initialized to 1."""
        hashes, lengths = map(
            np.concatenate, zip(*map(_hash_terms, slice_by_bytes(texts)))
        )
        encoded = pa.array(hashes).dictionary_encode()
        terms, term_indices = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        # Pack term and row into the narrowest integer type that fits, since it sorts faster.
        row_bits = len(keys).bit_length()
        entry_dtype = np.min_scalar_type((len(terms) + 1) << row_bits)
        entries = (
            (term_indices << row_bits)
            .astype(entry_dtype)
            .take(encoded.indices.to_numpy())
        )
        entries |= np.repeat(np.arange(len(keys), dtype=entry_dtype), lengths)
        entries.sort()
        offsets = run_offsets(entries)
        postings = entries.take(offsets[:-1])
        idf = np.ones(len(terms), np.float32)
        posting_arrays = (
            np.diff(run_offsets(postings >> row_bits)),
            postings & ((1 << row_bits) - 1),
            np.diff(offsets),
        )
        return ShardIndex(
            kind,
            keys,
            lengths,
            token_counts,
            terms,
            idf,
            *map(_narrowed, posting_arrays),
        )

    @staticmethod
    def merged(shards: list[ShardIndex]) -> ShardIndex:
        if len(shards) == 1:
            return shards[0]
        keys, lengths, token_counts, terms, idf, doc_freqs, _, term_freqs = (
            np.concatenate([getattr(shard, field.name) for shard in shards])
            for field in fields(ShardIndex)[1:]
        )
        row_offsets = lengths_to_offsets([len(shard.keys) for shard in shards])
        rows = np.concatenate(
            [
                _narrowed(shard.rows + offset)
                for shard, offset in zip(shards, row_offsets)
            ]
        )
        order = np.argsort(terms, kind="stable")
        postings = concat_ranges(lengths_to_offsets(doc_freqs)[order], doc_freqs[order])
        term_offsets = run_offsets(terms[order])
        merged_doc_freqs = _narrowed(
            np.diff(lengths_to_offsets(doc_freqs[order])[term_offsets])
        )
        unique_indices = order[term_offsets[:-1]]
        term_arrays = (
            terms[unique_indices],
            idf[unique_indices],
            merged_doc_freqs,
            rows[postings],
            term_freqs[postings],
        )
        return ShardIndex(shards[0].kind, keys, lengths, token_counts, *term_arrays)

    @staticmethod
    def from_bytes(serialized: bytes) -> ShardIndex:
        buffer = io.BytesIO(serialized)
        return ShardIndex(*(np.load(buffer)[()] for _ in fields(ShardIndex)))

    def as_row(self) -> pa.RecordBatch:
        buffer = io.BytesIO()
        for field in fields(self):
            np.save(buffer, getattr(self, field.name))
        return pa.record_batch(
            [[self.kind], [self.keys[0]], [buffer.getvalue()]], INDEX_SCHEMA
        )

    @cached_property
    def lists(self) -> np.ndarray:
        """The offset of each term's posting list."""
        return lengths_to_offsets(self.holders)

    @cached_property
    def _term_numbers(self) -> np.ndarray:
        return offsets_to_row_indices(self.lists)

    def term_sets(self) -> np.ndarray:
        """Return a 64-bit hash of each document's term set, which fully defines it as a query."""
        hashes = np.zeros(len(self.keys), np.int64)
        np.add.at(hashes, self.rows, np.repeat(self.terms, self.holders))
        return hashes

    def with_tokens(self, token_counts: np.ndarray) -> ShardIndex:
        """Return a copy with the given token counts, dropping documents with no tokens."""
        has_tokens = token_counts > 0
        if has_tokens.all():
            return replace(self, tokens=token_counts)
        retained_postings = np.flatnonzero(has_tokens.take(self.rows))
        term_indices = self._term_numbers.take(retained_postings)
        posting_offsets = run_offsets(term_indices)
        retained_terms = term_indices.take(posting_offsets[:-1])
        return ShardIndex(
            self.kind,
            *(values[has_tokens] for values in (self.keys, self.lengths, token_counts)),
            *(
                self.terms.take(retained_terms),
                self.idf.take(retained_terms),
                _narrowed(np.diff(posting_offsets)),
            ),
            _narrowed(lengths_to_offsets(has_tokens)).take(
                self.rows.take(retained_postings)
            ),
            self.counts.take(retained_postings),
        )

    def weights(self, mean_length: float) -> np.ndarray:
        """Compute each posting's contribution to the BM25 score for a query containing its term."""
        length_norms = (K1 * (1 - B + B * self.lengths / mean_length)).astype(
            np.float32
        )
        weights = np.repeat(self.idf * (K1 + 1), self.holders)
        denominators = length_norms.take(self.rows)
        weights *= self.counts
        denominators += self.counts
        return np.divide(weights, denominators, out=weights)

    def scores(self, queries: ShardIndex, weights: np.ndarray) -> np.ndarray:
        """Compute the BM25 score matrix, with one row per query and one column per document."""
        query_terms, doc_terms = self._shared_terms(queries)
        pair_counts = queries.holders[query_terms] * self.holders[doc_terms].astype(
            np.int64
        )
        is_dense = pair_counts > _DENSE_THRESHOLD * len(queries.keys) * len(self.keys)

        dense_indices = np.flatnonzero(is_dense)
        batch_size = _DENSE_TERMS_PER_BATCH
        partial_scores = (
            queries._matrix(query_terms[batch]).T
            @ self._matrix(doc_terms[batch], weights)
            for batch in np.split(
                dense_indices, range(batch_size, len(dense_indices), batch_size)
            )
        )
        scores = reduce(iadd, partial_scores)

        strip_docs, strip_weights, strip_offsets = self._strips(
            doc_terms[~is_dense], weights
        )
        query_rows, term_positions = queries._by_document(query_terms[~is_dense])
        strip_counts = np.diff(strip_offsets).take(term_positions)
        strip_starts = strip_offsets.take(term_positions)
        row_offsets = query_rows.astype(np.int64) * len(self.keys)
        batch_offsets = run_offsets(
            np.cumsum(strip_counts) // (_POSTINGS_PER_BATCH // _STRIP_SIZE)
        )
        for batch in map(slice, batch_offsets[:-1], batch_offsets[1:]):
            strip_indices = concat_ranges(strip_starts[batch], strip_counts[batch])
            flat_indices = np.repeat(
                row_offsets[batch], strip_counts[batch] * _STRIP_SIZE
            )
            flat_indices += strip_docs.take(strip_indices, axis=0).ravel()
            np.add.at(
                scores.ravel(),
                flat_indices,
                strip_weights.take(strip_indices, axis=0).ravel(),
            )
        return scores

    def _shared_terms(self, queries: ShardIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the shared terms in ``queries.terms`` and in ``self.terms``."""
        all_terms = np.concatenate([queries.terms, self.terms])
        order = np.argsort(all_terms, kind="stable")
        duplicate_positions = np.flatnonzero(np.diff(all_terms.take(order)) == 0)
        return order[duplicate_positions], order[duplicate_positions + 1] - len(
            queries.terms
        )

    def _by_document(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return these terms' postings sorted by row, as row indices and positions in ``terms``."""
        rows = self.rows.take(concat_ranges(self.lists[terms], self.holders[terms]))
        order = np.argsort(rows, kind="stable")
        return rows.take(order), offsets_to_row_indices(
            lengths_to_offsets(self.holders[terms])
        ).take(order)

    def _strips(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return these terms' documents and weights as fixed-width strips, plus per-term offsets.

        Each term's last strip is padded with other documents, which get a weight of 0.
        """
        strip_counts = -(-self.holders[terms].astype(np.int64) // _STRIP_SIZE)
        offsets = lengths_to_offsets(strip_counts)
        starts = np.repeat(
            self.lists[terms], strip_counts
        ) + _STRIP_SIZE * positions_in_runs(offsets)
        remaining = np.repeat(self.lists[terms + 1], strip_counts) - starts

        def pack_strips(values: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
            data = values.view(np.uint8)
            item_size = values.itemsize
            strips = pack_span_prefixes(
                data, item_size * starts, item_size * lengths, item_size * _STRIP_SIZE
            )
            return strips.view(values.dtype)

        return (
            pack_strips(self.rows, _STRIP_SIZE),
            pack_strips(weights, remaining),
            offsets,
        )

    def _matrix(
        self, terms: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        postings = concat_ranges(self.lists[terms], self.holders[terms])
        matrix = np.zeros((len(terms), len(self.keys)), np.float32)
        flat_indices = np.repeat(
            np.arange(len(terms)) * len(self.keys), self.holders[terms]
        )
        flat_indices += self.rows.take(postings)
        matrix.ravel()[flat_indices] = 1 if weights is None else weights.take(postings)
        return matrix


def deserialize_indexes(
    batches: Iterable[pa.RecordBatch | pa.Table],
) -> Iterator[ShardIndex]:
    for batch in batches:
        yield from (
            ShardIndex.from_bytes(serialized.as_py()) for serialized in batch["index"]
        )


def merge_adjacent_indexes(
    indexes: Iterable[ShardIndex], max_documents: int
) -> Iterator[ShardIndex]:
    """Merge adjacent indexes of the same kind, up to ``max_documents`` typical documents each."""
    for _, group in groupby(
        (i for i in indexes if len(i.keys)), lambda index: index.kind
    ):
        pending, remaining_capacity = [], max_documents
        for index in group:
            size = max(len(index.keys), len(index.rows) // _POSTINGS_PER_DOCUMENT)
            if pending and size > remaining_capacity:
                yield ShardIndex.merged(pending)
                pending, remaining_capacity = [], max_documents
            pending.append(index)
            remaining_capacity -= size
        yield ShardIndex.merged(pending)


def with_corpus_idf(
    indexes: DataFrame,
    corpus_indexes: DataFrame,
    num_documents: int,
    total_length: float = 0,
) -> DataFrame:
    """Return the serialized ``indexes`` with each term's IDF computed over ``corpus_indexes``.

    Terms are partitioned into hash ranges (*bands*) for counting, and shuffled as one row per index
    and band. ``total_length``, the corpus length in terms, determines the number of bands.
    """
    parallelism = corpus_indexes.sparkSession.sparkContext.defaultParallelism
    num_bands = max(parallelism, int(total_length / _TERMS_PER_BAND))

    def split_into_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepare_for_short_tasks()
        for index in deserialize_indexes(batches):
            yield from _split_vocabulary_by_band(index, num_bands).to_batches()

    def compute_band_idf(target_vocab: pa.Table, corpus_vocab: pa.Table) -> pa.Table:
        doc_freqs, offsets = _sum_document_frequencies(target_vocab, corpus_vocab)
        idf = np.log1p((num_documents - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(
            np.float32
        )
        return build_arrow_table(
            _BAND_IDF_SCHEMA,
            target_vocab["first_key"],
            target_vocab["band"],
            to_binary_array(idf, offsets),
        )

    def apply_idf(index_row: pa.Table, band_idfs: pa.Table) -> pa.Table:
        (index,) = deserialize_indexes([index_row])
        idf, _ = from_binary_array(band_idfs.sort_by("band")["idf"], np.float32)
        return pa.table(replace(index, idf=idf).as_row())

    target_by_band, corpus_by_band = (
        df.select("index")
        .mapInArrow(split_into_bands, from_arrow_schema(_BAND_TERMS_SCHEMA))
        .groupBy("band")
        for df in (indexes, corpus_indexes)
    )
    idf_df = target_by_band.cogroup(corpus_by_band).applyInArrow(
        compute_band_idf, from_arrow_schema(_BAND_IDF_SCHEMA)
    )
    by_index = indexes.groupBy("first_key").cogroup(idf_df.groupBy("first_key"))
    return by_index.applyInArrow(apply_idf, from_arrow_schema(INDEX_SCHEMA))


def _split_vocabulary_by_band(index: ShardIndex, num_bands: int) -> pa.Table:
    term_bands = (index.terms >> 32) * num_bands >> 32
    offsets = run_offsets(term_bands)
    columns = (
        to_binary_array(values, offsets)
        for values in (index.terms, index.holders.astype(np.int32))
    )
    return build_arrow_table(
        _BAND_TERMS_SCHEMA,
        np.full(len(offsets) - 1, index.keys[0]),
        term_bands[offsets[:-1]],
        *columns,
    )


def _sum_document_frequencies(
    target_vocab: pa.Table, corpus_vocab: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target term's corpus-wide document frequency, plus the target row offsets."""
    (target_terms, offsets), (corpus_terms, _) = (
        from_binary_array(vocab["terms"], np.int64)
        for vocab in (target_vocab, corpus_vocab)
    )
    term_ids = (
        pa.array(np.concatenate([target_terms, corpus_terms]))
        .dictionary_encode()
        .indices.to_numpy()
    )
    doc_freqs, _ = from_binary_array(corpus_vocab["holders"], np.int32)
    totals = np.bincount(term_ids[len(target_terms) :], doc_freqs, len(target_terms))
    return totals.take(term_ids[: len(target_terms)]), offsets


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize ``texts`` and return a 64-bit hash per term and the term count per text."""
    texts = to_utf8_bytes(texts)
    normalized = np.frombuffer(
        b" ".join([*texts, b""]).translate(_TERM_TRANSLATION_TABLE), np.uint8
    )
    starts, ends = find_true_runs(normalized != 0)
    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return SpanHasher(normalized)(starts, ends).view(np.int64), np.diff(offsets)


def _narrowed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
