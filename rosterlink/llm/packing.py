"""Pack lexically similar documents into the same training sequences.

See Staniszewski et al., "Structured Packing in LLM Training Improves Long Context Utilization",
2023. Each document is first split into full-length sequences; the remainder is its *tail*. Some
tails become seeds that start a sequence, and :mod:`rosterlink.llm.neighbours` retrieves other tails
to fill it. Texts are read once and never shuffled; the only tokens shuffled are those in the tails.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlink.llm.arrays import run_offsets
from rosterlink.llm.bm25 import INDEX_SCHEMA, ShardIndex
from rosterlink.llm.neighbours import SEEDS_PER_BLOCK, Corpus, claim_neighbours
from rosterlink.llm.tasks import column, release_memory, ship_library
from rosterlink.llm.texts import to_binary_array, from_binary_array, slice_by_bytes
from rosterlink.llm.vocabulary import encoder_for, get_max_token_id
from rosterlink.operators.ranking import running_total
from rosterlink.session import settings_in_effect
from rosterlink.sources.scratch import ScratchScope, materialize, measure

_BLOCK_BYTES = 8 << 20

# Keep Arrow text batches small, and delete each search wave's shuffle files as soon as it ends.
_SPARK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "32m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Each row holds either a document or the index for a block of documents. Unused columns are null.
_PREPARED_SCHEMA = pa.schema(
    [
        ("is_seed", pa.bool_()),
        *[("key", pa.int64()), ("doc_id", pa.int64()), ("doc_tokens", pa.int64())],
        *[
            ("body", pa.binary()),
            ("tail", pa.binary()),
            ("n_terms", pa.int64()),
            *INDEX_SCHEMA,
        ],
    ]
)


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer: bytes,
    sequence_length: int = 1024,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    kind_column: str | None = None,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a sequence.

    ``tokenizer`` is the content of a ``tokenizers`` file. Each document is encoded as its token ids
    followed by ``end_id``. Tails are sampled as seeds by a hash of id and text, with probability
    equal to the fraction of a sequence they fill. Each seed claims the top-ranked unused tails in
    the corpus and splits the last one to fit. Tails are ranked by their document's BM25 score,
    using all terms of the seed's document as the query. Unmatched tails are concatenated, so at
    most one sequence is incomplete.

    The search is exact, so runtime is quadratic in the number of documents. To speed it up, pass a
    low-cardinality ``kind_column``, such as language, that groups texts with similar vocabulary.
    Documents of other kinds are still scored.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens``, ``ids`` as little-endian 32-bit integers, ``sequence_id``, ``offset``, and the
    ``turn`` in which a seed claimed it, if any. Sequence ids are not consecutive. Other input
    columns are ignored.

    Null or empty text encodes to just ``end_id``. Long texts span as many sequences as needed.
    Scores that tie in single precision are resolved in favour of the earlier row. Duplicate rows
    and rows with a null id or kind are packed normally. Empty input returns an empty result.
    """
    if sequence_length < 1:
        raise ValueError("a sequence needs room for a token")
    spark = docs.sparkSession
    ship_library(spark)
    id_type = np.min_scalar_type(max(get_max_token_id(tokenizer), end_id))
    preprocessor = _DocumentPreprocessor(tokenizer, sequence_length, end_id, id_type)
    docs = docs.select(
        column(id_column).cast("long").alias("doc_id"),
        column(text_column).cast("string").alias("text"),
        F.xxhash64(column(kind_column) if kind_column else F.lit(0)).alias("kind"),
        F.monotonically_increasing_id().alias("key"),
    ).withColumn("draw", F.pmod(F.xxhash64("doc_id", "text"), sequence_length))
    prepared = docs.mapInArrow(
        lambda batches: preprocessor.rows(batches), from_arrow_schema(_PREPARED_SCHEMA)
    )
    with settings_in_effect(spark, _SPARK_CONF):
        prepared = materialize(prepared, compression="zstd")
        prepared = prepared.withColumn(
            "tail_length", F.col("doc_tokens") % sequence_length
        )
        tails = prepared.where("tail_length > 0")
        with ScratchScope(spark) as scope:
            claims = claim_neighbours(_build_corpus(prepared))
            assignments = scope.keep(
                _assign_tail_pieces(tails, claims, sequence_length)
            )

    def slice_token_ids(column_name: str, start: Column) -> Column:
        id_bytes = id_type.itemsize
        return F.substr(
            column_name,
            (start * id_bytes + 1).cast("int"),
            (F.col("length") * id_bytes).cast("int"),
        )

    @F.arrow_udf("binary")
    def cast_to_uint32(ids: pa.Array) -> pa.Array:
        values, offsets = from_binary_array(ids, id_type)
        return to_binary_array(values.astype("<u4"), offsets).cast(pa.binary())

    tail_pieces = tails.join(assignments, "key").withColumn(
        "start", F.expr("doc_tokens - unused")
    )
    tail_pieces = tail_pieces.withColumn(
        "ids", slice_token_ids("tail", F.expr("tail_length - unused"))
    )
    body_pieces = _build_full_sequences(prepared, sequence_length)
    body_pieces = body_pieces.withColumn("ids", slice_token_ids("body", F.col("start")))
    columns = (
        "doc_id",
        "start",
        "length",
        "ids",
        "doc_tokens",
        "sequence_id",
        "offset",
        "turn",
    )
    return (
        tail_pieces.select(*columns)
        .union(body_pieces.select(*columns))
        .withColumn("ids", cast_to_uint32("ids"))
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded ``ids``, ``n_tokens`` and piece ``boundaries``.

    Expects the output of :func:`pack_by_retrieval`, which has no tied offsets or duplicate pieces
    within a sequence. ``doc_id`` (which may be null) and other columns are ignored. Empty input
    returns an empty result.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.rpad(
                concatenated_ids,
                4 * sequence_length,
                F.lit(pad_id.to_bytes(4, "little")),
            ).alias("ids"),
            "n_tokens",
            F.col("pieces.offset").alias("boundaries"),
        )
    )


@dataclass(frozen=True)
class _DocumentPreprocessor:
    """Tokenizes and indexes document batches, producing rows that match ``_PREPARED_SCHEMA``."""

    tokenizer: bytes
    sequence_length: int
    end_id: int
    id_type: np.dtype

    def rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            release_memory()
            tail_lengths = np.zeros(len(batch), np.int64)
            offset = 0
            for texts in slice_by_bytes(batch["text"]):
                chunk = slice(offset, offset := offset + len(texts))
                yield (encoded := self._encoded(batch[chunk]))
                tail_lengths[chunk] = (
                    encoded["doc_tokens"].to_numpy() % self.sequence_length
                )
            yield from self._indexed(batch, tail_lengths)

    def _encoded(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encoder_for(self.tokenizer).encode(docs["text"])
        ids = np.insert(ids.astype(self.id_type), offsets[1:], self.end_id)
        offsets = offsets + np.arange(len(offsets))
        tail_lengths = np.diff(offsets) % self.sequence_length
        parts = to_binary_array(
            ids, np.sort(np.append(offsets, offsets[1:] - tail_lengths))
        )
        return _build_prepared_batch(
            is_seed=docs["draw"].to_numpy() < tail_lengths,
            key=docs["key"],
            doc_id=docs["doc_id"],
            doc_tokens=np.diff(offsets),
            body=parts[0::2],
            tail=parts[1::2],
        )

    def _indexed(
        self, docs: pa.RecordBatch, tail_lengths: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        keys = docs["key"].to_numpy()
        kinds = docs["kind"].to_numpy()
        is_seed = docs["draw"].to_numpy() < tail_lengths
        token_counts = np.where(
            is_seed, self.sequence_length - tail_lengths, tail_lengths
        )
        byte_sizes = (
            pc.binary_length(docs["text"]).fill_null(0).to_numpy().astype(np.int64)
        )
        order = np.lexsort((is_seed, kinds))
        for group in np.split(order, run_offsets(kinds[order], is_seed[order])[1:])[
            :-1
        ]:
            n_blocks = math.ceil(
                max(
                    len(group) / SEEDS_PER_BLOCK, byte_sizes[group].sum() / _BLOCK_BYTES
                )
            )
            for block in np.array_split(group, min(n_blocks, len(group))):
                index = ShardIndex.of(
                    kinds[block[0]],
                    keys[block],
                    token_counts[block],
                    docs["text"].take(block),
                )
                row = dict(zip(INDEX_SCHEMA.names, index.as_row().columns))
                yield _build_prepared_batch(
                    is_seed=is_seed[block[:1]], n_terms=[index.lengths.sum()], **row
                )


def _build_prepared_batch(**columns: object) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(columns["is_seed"]), field.type)
        for field in _PREPARED_SCHEMA
    }
    return pa.record_batch(null_columns | columns).cast(_PREPARED_SCHEMA)


def _build_corpus(prepared: DataFrame) -> Corpus:
    indexes = prepared.where("first_key IS NOT NULL")
    return Corpus(
        *(
            indexes.where(predicate).select(*INDEX_SCHEMA.names)
            for predicate in ("is_seed", "NOT is_seed")
        ),
        **measure(
            prepared,
            n_seeds=F.expr("count_if(tail_length > 0 AND is_seed)"),
            n_offered=F.expr("count_if(tail_length > 0 AND NOT is_seed)"),
            n_documents=F.count("key"),
            mean_length=F.expr("try_divide(greatest(1, sum(n_terms)), count(key))"),
        ),
    )


def _assign_tail_pieces(
    tails: DataFrame, claims: DataFrame, sequence_length: int
) -> DataFrame:
    """Split tails into pieces and assign each piece a sequence and offset.

    A piece has ``length`` tokens and starts ``unused`` tokens before the end of its document.
    A seed and its claimed pieces form one contiguous run, as does the unclaimed part of any other
    tail. Full-length runs sort first, so only short runs can be split at a sequence boundary.
    """
    claimed_lengths = claims.groupBy("key").agg(F.sum("length").alias("taken"))
    unclaimed = (
        tails.join(claimed_lengths, "key", "left")
        .withColumn("length", F.expr("tail_length - coalesce(taken, 0)"))
        .where("length > 0")
        .selectExpr("key AS seed", "key", "length AS unused", "length")
    )
    is_short = F.sum("length").over(Window.partitionBy("seed")) < sequence_length
    runs = claims.unionByName(unclaimed, allowMissingColumns=True).withColumn(
        "is_short", is_short
    )
    n = sequence_length
    return (
        running_total(runs, ["is_short", "seed", "turn"], F.col("length"), "stop")
        .withColumn("first", F.expr("stop - length"))
        .withColumn(
            "sequence_id",
            F.expr(f"explode(sequence(first div {n}, (stop - 1) div {n}))"),
        )
        .withColumn("place", F.expr(f"greatest(first, sequence_id * {n})"))
        .selectExpr(
            "key",
            "unused - (place - first) AS unused",
            f"least(stop, (sequence_id + 1) * {n}) - place AS length",
            "sequence_id",
            f"place % {n} AS offset",
            "turn",
        )
    )


def _build_full_sequences(docs: DataFrame, sequence_length: int) -> DataFrame:
    """Return one row per full single-document sequence, with ids above all tail sequence ids."""
    length = F.lit(sequence_length).cast("long")
    starts = F.sequence(F.lit(0), F.col("doc_tokens") - length, length)
    return (
        docs.where(F.col("doc_tokens") >= length)
        .withColumn("start", F.explode(starts))
        .withColumn("sequence_id", F.monotonically_increasing_id() + (1 << 62))
        .withColumns(
            {"length": length, "offset": F.expr("0L"), "turn": F.expr("bigint(NULL)")}
        )
    )
