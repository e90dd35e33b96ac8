"""Mine hard negatives: rows with another label that score nearly as high as an anchor's positives.

Rows are hash-partitioned by id into bands, and anchors into blocks, so frequent labels and
duplicate vectors do not cause skew. Each task scores one block against one band with
:mod:`rosterlink.llm.residues` and emits only the top rows within each score window. The first pass
finds the positives, whose scores define the windows for the second pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlink.llm.arrays import (
    to_padded_matrices,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from rosterlink.llm.residues import NO_SCORE, ResidueMatrix
from rosterlink.llm.tasks import column, ship_library, build_arrow_table
from rosterlink.operators.ranking import min_row_per_key, top_per_key
from rosterlink.sources.scratch import ScratchScope, materialize

_SCORES_PER_BATCH = 1 << 19

_POSITIVES_SCHEMA = pa.schema(
    dict.fromkeys(["anchor_id", "positive_id", "positive_score"], pa.int64())
)
_TRIPLES_SCHEMA = pa.schema(
    [*_POSITIVES_SCHEMA, ("negative_id", pa.int64()), ("negative_score", pa.int64())]
)

_SelectionFn = Callable[[pa.Table, pa.Table, int], Iterator[tuple[np.ndarray, ...]]]


def mine_hard_negatives(
    candidates: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    band_components: int = 1 << 20,
) -> DataFrame:
    """Build (anchor, positive, hard negative) training triples, scored by exact inner product.

    Both inputs need an integer id, an integer vector and a label, which is compared as a string;
    other columns are ignored. Each anchor gets its top ``positives`` candidates with the same label
    and a different id. Each positive gets the top ``negatives`` candidates with other labels whose
    scores fall within ``window``, an inclusive range in percent of the positive's score. Ties are
    broken by lowest id. The result has ``anchor_id``, ``positive_id``, a 1-based ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    If fewer candidates qualify, all are returned. A positive scoring below zero or an empty input
    yields no triples. Rows with a null id, label, vector or vector component are dropped, and
    shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lowest vector and then
    label. The job fails if a score overflows 64 bits. Each task holds about ``band_components``
    vector components from each input.
    """
    if min(positives, negatives) < 1 or not 0 <= window[0] < window[1] <= 100:
        raise ValueError(
            "need a positive, a negative, and a rising window within 0 to 100"
        )
    ship_library(candidates.sparkSession)
    with ScratchScope(candidates.sparkSession) as scope:
        candidates = materialize(
            _clean_embeddings(candidates, id_column, vector_column, label_column)
        )
        anchors = materialize(
            _clean_embeddings(anchors, id_column, vector_column, label_column)
        )
        cross_join = _BlockCrossJoin(candidates, anchors.count(), band_components)
        matches = cross_join.select(
            anchors, _select_top_positives, positives, _POSITIVES_SCHEMA
        )
        order_by = [F.desc("positive_score"), "positive_id"]
        windows = (
            top_per_key(matches, ["anchor_id"], order_by, positives, "rank")
            .groupBy(F.col("anchor_id").alias("id"))
            .agg(F.collect_list(_build_score_window(*window)).alias("windows"))
        )
        anchors_with_windows = materialize(anchors.join(windows, "id"))
        matches = cross_join.select(
            anchors_with_windows, _select_top_negatives, negatives, _TRIPLES_SCHEMA
        )
        order_by = [F.desc("negative_score"), "negative_id"]
        ranked = top_per_key(
            matches, ["anchor_id", "positive_id"], order_by, negatives, "rank"
        )
        key_columns = "anchor_id", "positive_id", "rank", "negative_id"
        return scope.keep(
            ranked.select(*key_columns, "positive_score", "negative_score")
        )


def top_k_in_windows(
    scores: np.ndarray,
    rows: np.ndarray,
    min_scores: np.ndarray,
    max_scores: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window and column indices of the top ``count`` scores in each window.

    Window ``w`` covers the scores from ``min_scores[w]`` to ``max_scores[w]`` in row ``rows[w]``.
    Ties are broken by lowest column index.
    """
    # Sorting values is much cheaper than argsort, and gives a threshold that leaves few to rank.
    sorted_scores = np.sort(scores, axis=1)
    top_columns = []
    for row, low, high in zip(rows, min_scores, max_scores):
        cutoff_index = max(0, sorted_scores[row].searchsorted(high, "right") - count)
        row_scores = scores[row]
        threshold = max(low, sorted_scores[row, cutoff_index])
        columns = np.flatnonzero((threshold <= row_scores) & (row_scores <= high))
        top_columns.append(
            columns[np.argsort(~row_scores[columns], kind="stable")[:count]]
        )
    return offsets_to_row_indices(
        lengths_to_offsets([len(columns) for columns in top_columns])
    ), np.concatenate(top_columns)


def _clean_embeddings(
    df: DataFrame, id_column: str, vector_column: str, label_column: str
) -> DataFrame:
    typed = df.select(
        column(id_column).cast("long").alias("id"),
        column(label_column).cast("string").alias("label"),
        column(vector_column).cast("array<long>").alias("vector"),
    )
    non_null = typed.dropna().where(~F.exists("vector", lambda x: x.isNull()))
    return min_row_per_key(non_null, ["id"], ["vector", "label"])


def _build_score_window(low_percent: int, high_percent: int) -> Column:
    """Build a struct of a positive and the inclusive integer score bounds for its negatives."""
    score = F.col("positive_score").cast("decimal(19, 0)")
    return F.struct(
        "positive_id",
        "positive_score",
        F.ceil(score * low_percent / 100).cast("long").alias("lowest"),
        F.floor(score * high_percent / 100).cast("long").alias("highest"),
    )


class _BlockCrossJoin:
    """Cogroups every block of anchors with every band of candidate rows."""

    def __init__(self, candidates: DataFrame, n_anchors: int, band_components: int):
        n_candidates, dimensions = candidates.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        bucket_size = max(1, band_components // (dimensions or 1))
        self._rows = candidates
        self._blocks = max(1, math.ceil(n_anchors / bucket_size))
        cores_per_block = (
            candidates.sparkSession.sparkContext.defaultParallelism // self._blocks
        )
        self._bands = max(1, math.ceil(n_candidates / bucket_size), cores_per_block)

    def select(
        self,
        anchors: DataFrame,
        selection_fn: _SelectionFn,
        count: int,
        schema: pa.Schema,
    ) -> DataFrame:
        def process_cogroup(block: pa.Table, band: pa.Table) -> pa.Table:
            batches = (
                selection_fn(block, band, count) if len(block) and len(band) else ()
            )
            tables = (build_arrow_table(schema, *batch) for batch in batches)
            return pa.concat_tables([schema.empty_table(), *tables]).combine_chunks()

        def bucket_and_replicate(
            df: DataFrame, bucket_column: str, replica_column: str
        ) -> DataFrame:
            n_buckets = {"block": self._blocks, "band": self._bands}
            replica_ids = F.explode(
                F.sequence(F.lit(0), F.lit(n_buckets[replica_column] - 1))
            )
            bucketed = df.withColumn(
                bucket_column,
                F.pmod(F.xxhash64("id"), n_buckets[bucket_column]).cast("int"),
            )
            return bucketed.withColumn(replica_column, replica_ids).groupBy(
                "band", "block"
            )

        cogrouped = bucket_and_replicate(anchors, "block", "band").cogroup(
            bucket_and_replicate(self._rows, "band", "block")
        )
        return cogrouped.applyInArrow(process_cogroup, from_arrow_schema(schema))


def _select_top_positives(
    block: pa.Table, band: pa.Table, count: int
) -> Iterator[tuple]:
    """Yield each anchor's top positives, computing inner products only within each label."""
    block = block.sort_by("label")
    band = band.sort_by([("label", "ascending"), ("id", "ascending")])
    anchor_ids = block["id"].to_numpy()
    ids = band["id"].to_numpy()
    anchor_vectors, vectors = to_padded_matrices(block["vector"], band["vector"])
    anchor_labels, labels = _encode_labels(block, band)
    label_offsets = run_offsets(anchor_labels)
    for start, stop in zip(label_offsets[:-1], label_offsets[1:]):
        label_slice = slice(
            *np.searchsorted(labels, anchor_labels[start] + np.arange(2))
        )
        for batch_slice, scores in _score_in_batches(
            anchor_vectors[start:stop], vectors[label_slice]
        ):
            batch_anchor_ids = anchor_ids[start:stop][batch_slice]
            scores[batch_anchor_ids[:, None] == ids[label_slice]] = NO_SCORE
            min_scores = np.full(len(batch_anchor_ids), NO_SCORE + 1)
            rows, columns = top_k_in_windows(
                scores, np.arange(len(batch_anchor_ids)), min_scores, -min_scores, count
            )
            yield batch_anchor_ids[rows], ids[label_slice][columns], scores[
                rows, columns
            ]


def _select_top_negatives(
    block: pa.Table, band: pa.Table, count: int
) -> Iterator[tuple]:
    band = band.sort_by("id")
    anchor_ids = block["id"].to_numpy()
    ids = band["id"].to_numpy()
    anchor_labels, labels = _encode_labels(block, band)
    for batch_slice, scores in _score_in_batches(
        *to_padded_matrices(block["vector"], band["vector"])
    ):
        scores[anchor_labels[batch_slice, None] == labels] = NO_SCORE
        window_lists = block["windows"][batch_slice].combine_chunks()
        rows = offsets_to_row_indices(
            lengths_to_offsets(window_lists.value_lengths().to_numpy())
        )
        positive_ids, positive_scores, *bounds = map(
            np.asarray, window_lists.flatten().flatten()
        )
        window_indices, columns = top_k_in_windows(scores, rows, *bounds, count)
        yield (
            anchor_ids[batch_slice][rows[window_indices]],
            positive_ids[window_indices],
            positive_scores[window_indices],
            ids[columns],
            scores[rows[window_indices], columns],
        )


def _score_in_batches(
    anchors: np.ndarray, vectors: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the slice for each batch of anchors, with the batch's scores against all vectors."""
    if len(vectors):
        matrix = ResidueMatrix(vectors)
        batch_size = max(1, _SCORES_PER_BATCH // len(vectors))
        for start in range(0, len(anchors), batch_size):
            batch_slice = slice(start, start + batch_size)
            yield batch_slice, matrix.products(anchors[batch_slice])


def _encode_labels(block: pa.Table, band: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the labels of both tables, in order of first appearance in the band."""
    labels = pa.concat_arrays([*band["label"].chunks, *block["label"].chunks])
    codes = labels.dictionary_encode().indices.to_numpy()
    return codes[len(band) :], codes[: len(band)]
