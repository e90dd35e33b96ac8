"""Assign each seed the top unused documents in the corpus, by exact BM25 over all its terms.

Seeds are queried in fixed-size batches called *waves*. A wave is broadcast to the index shards,
each shard returns its top hits, the hit lists are merged, and a single task assigns documents to
the seeds sequentially. The first unused entry in a hit list is the best unused document in the
corpus; a seed that exhausts its list is retried in the next wave. The size of the broadcast and
collected data is independent of corpus size. The number of waves is not, so total work scales with
the number of seeds times the number of documents.

Search cost grows with a seed's term count and the number of unused documents. Seeds that consume
the most tokens per term therefore run first, so expensive seeds search a small remaining pool.

Seeds with identical terms would get the same hit list, and the first few would exhaust it. They
are deduplicated into one query whose hit list is long enough for all of them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlink.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from rosterlink.llm.bm25 import (
    INDEX_SCHEMA,
    ShardIndex,
    merge_adjacent_indexes,
    deserialize_indexes,
    with_corpus_idf,
)
from rosterlink.llm.tasks import (
    prepare_for_short_tasks,
    release_memory,
    build_arrow_table,
)
from rosterlink.llm.texts import to_binary_array, from_binary_array
from rosterlink.llm.vocabulary import encoder_for
from rosterlink.session import settings_in_effect
from rosterlink.sources.scratch import IterationCheckpointer, materialize

SEEDS_PER_BLOCK = 1 << 10

_WAVE_SEEDS = 1 << 12
_POSTINGS_PER_WAVE = 1 << 21
_DOCUMENTS_PER_INDEX = 1 << 12
_INDEXES_PER_BATCH = 8
_INDEXES_PER_SHARD = 64

# Python task startup costs more than merging a few hit lists, so target this many hits per task.
_HITS_PER_TASK = 1 << 20
_MERGES_PER_TASK = 8

# Ranking a seed's scores costs about as much as querying this many extra terms.
_RANKING_TERMS = 128

# Executors are idle while the driver fetches seeds, so use few files and few fetches.
_TERMS_PER_SEED_FILE = 1 << 24
_FETCHED_BYTES = 8 << 20

# Bounds for the adaptive search depth (hit list length). A lower depth only costs extra waves.
_DEPTHS = (64, 1_024)

# The depth of a shared query scales by a power of this, so a wave has few distinct depths.
_DEPTH_STEP = 4

# Pending claims are broadcast with each wave up to this limit, then checkpointed and applied.
_PENDING_CLAIMS = 1 << 18

# By default Parquet puts 100 indexes in a page and keeps off-heap buffers of that size.
# Small row groups let a read of one seed tier skip the other tiers.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(2 << 20),
}

# By default Spark splits and combines shard files by size, which leaves some cores idle.
_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
}

_MAX_UINT32 = 0xFFFFFFFF
_LIST_TYPES = {"scores": np.float32, "keys": np.int64, "tokens": np.int32}
_HIT_LISTS_SCHEMA = pa.schema(
    {"asker": pa.int64(), **dict.fromkeys(_LIST_TYPES, pa.binary())}
)
_CLAIMS_SCHEMA = pa.schema(
    dict.fromkeys(["turn", "seed", "key", "unused", "length"], pa.int64())
)


@dataclass(frozen=True)
class Corpus:
    """DataFrames of serialized indexes, plus the corpus-wide statistics that BM25 needs.

    For a seed, ``tokens`` is the remaining capacity of its window. For an ``offered`` (candidate)
    document, it is the unused token count. ``n_offered`` counts the candidates with unused tokens.
    """

    seeds: DataFrame
    offered: DataFrame
    n_seeds: int
    n_offered: int
    n_documents: int
    mean_length: float

    @property
    def total_length(self) -> int:
        return round(self.n_documents * (self.mean_length or 0))


def claim_neighbours(corpus: Corpus) -> DataFrame:
    """Return one row per claim: at step ``turn``, ``seed`` is assigned ``length`` of the ``unused``
    tokens of document ``key``. Each seed claims until it is full or has no unused neighbours.
    """
    pool = _CandidatePool(corpus)
    fits_in_one_wave = corpus.n_seeds <= _WAVE_SEEDS
    rows = (
        corpus.seeds.toLocalIterator()
        if fits_in_one_wave
        else _iter_seeds_by_cost(corpus)
    )
    new_blocks = (ShardIndex.from_bytes(row["index"]) for row in rows)
    min_depth, max_depth = _DEPTHS
    retry_blocks, depth = [], max_depth * _WAVE_SEEDS // max(1, pool.size)
    with settings_in_effect(corpus.seeds.sparkSession, _TASK_PER_FILE_CONF):
        while pool.size and (blocks := _fill_next_wave(retry_blocks, new_blocks)):
            depth = min(max(depth, min_depth), max_depth)
            wave = _QueryWave(
                *_build_distinct_queries(blocks, depth),
                pool.pending,
                pool.turns,
                corpus.mean_length,
            )
            claims = wave.run(pool.indexes, pool.shards)
            pool.take(claims.filter(pc.field("length") > 0))
            retry_blocks = _get_unfilled_seeds(blocks, claims)
            retry_rate = sum(len(b.keys) for b in retry_blocks) / sum(
                len(b.keys) for b in blocks
            )
            depth = (
                4 * depth
                if retry_rate > 1 / 8
                else depth // 2 if retry_rate < 1 / 64 else depth
            )
    return pool.all_claims()


def _iter_seeds_by_cost(corpus: Corpus) -> Iterator[Row]:
    """Iterate over seeds by ascending cost tier. Terms per token of capacity double each tier."""

    def split_by_tier(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in deserialize_indexes(batches):
            costs = np.bincount(block.rows, minlength=len(block.keys)) + _RANKING_TERMS
            tiers = np.floor(np.log2(costs / block.tokens)).astype(np.int64)
            for tier in np.unique(tiers):
                tier_block = block.with_tokens(block.tokens * (tiers == tier))
                yield tier_block.as_row().append_column("tier", [tier])

    cores = corpus.seeds.sparkSession.sparkContext.defaultParallelism
    tiered_seeds = materialize(
        corpus.seeds.coalesce(
            cores * (1 + corpus.total_length // _TERMS_PER_SEED_FILE // cores)
        )
        .mapInArrow(split_by_tier, from_arrow_schema(INDEX_SCHEMA).add("tier", "long"))
        .withColumn("size", F.length("index"))
        .sortWithinPartitions("tier", "first_key"),
        **_SMALL_PAGE_OPTIONS,
    )
    tier_dfs = (
        tiered_seeds.where(F.col("tier") == tier).coalesce(
            math.ceil(size / _FETCHED_BYTES)
        )
        for tier, size in sorted(tiered_seeds.groupBy("tier").sum("size").collect())
    )
    return (
        row for df in tier_dfs for row in df.toLocalIterator(prefetchPartitions=True)
    )


class _CandidatePool:
    """Tracks the sharded index of documents with unused tokens, and the claims made on them."""

    def __init__(self, corpus: Corpus):
        self._spark = spark = corpus.offered.sparkSession
        self._index_files = IterationCheckpointer(spark, **_SMALL_PAGE_OPTIONS)
        self._claim_files = IterationCheckpointer(spark)
        self.pending = _CLAIMS_SCHEMA.empty_table()
        self.turns = 0
        self.size = corpus.n_offered
        self._written = spark.createDataFrame(self.pending)
        all_indexes = corpus.seeds.union(corpus.offered)
        self._rebuild(
            with_corpus_idf(
                corpus.offered, all_indexes, corpus.n_documents, corpus.total_length
            )
        )

    def take(self, claims: pa.Table) -> None:
        self.pending = pa.concat_tables([self.pending, claims])
        self.turns += len(claims)
        self.size -= len(claims.filter(pc.field("length") == pc.field("unused")))
        is_sparse = _DOCUMENTS_PER_INDEX < self.size < self._indexed / 2
        if is_sparse or len(self.pending) > _PENDING_CLAIMS:
            self._rebuild(self.indexes)
            self._written = self._claim_files.advance(self.all_claims())
            self.pending = _CLAIMS_SCHEMA.empty_table()

    def all_claims(self) -> DataFrame:
        return self._written.union(
            self._spark.createDataFrame(self.pending.combine_chunks())
        )

    def _rebuild(self, indexes: DataFrame) -> None:
        claims = self.pending
        cores = self._spark.sparkContext.defaultParallelism
        min_shards = math.ceil(self.size / _DOCUMENTS_PER_INDEX / _INDEXES_PER_SHARD)
        if min_shards > cores:
            min_shards += -min_shards % cores
        self._indexed, self.shards = self.size, max(
            1, min_shards, min(cores, self.size >> 10)
        )

        def compact_indexes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for index in merge_adjacent_indexes(
                _load_unclaimed_indexes(batches, claims), _DOCUMENTS_PER_INDEX
            ):
                yield index.as_row()

        # A wave waits for its slowest shard, so distribute each kind round-robin to avoid skew.
        position = (
            F.monotonically_increasing_id().bitwiseAND(_MAX_UINT32)
            + F.spark_partition_id()
        )
        sharded = (
            indexes.sortWithinPartitions("kind", "first_key")
            .withColumn("shard", (position % self.shards).cast("int"))
            .repartitionById(self.shards, "shard")
            .sortWithinPartitions("kind", "first_key")
        )
        self.indexes = self._index_files.advance(
            sharded.mapInArrow(compact_indexes, from_arrow_schema(INDEX_SCHEMA))
        )


@dataclass(frozen=True)
class _QueryWave:
    """The output of :func:`_build_distinct_queries`, plus the state needed to run the queries."""

    blocks: list[ShardIndex]
    seeds: list[list[tuple[int, int]]]
    earlier_claims: pa.Table
    first_turn: int
    mean_length: float

    def run(self, indexes: DataFrame, shards: int) -> pa.Table:
        """Return the wave's claims, plus a zero-length claim for each seed that needs a retry."""
        broadcast_wave = indexes.sparkSession.sparkContext.broadcast(self)
        hits_schema = from_arrow_schema(_HIT_LISTS_SCHEMA)
        n_hits = shards * sum(block.tokens.sum() for block in self.blocks)
        n_tasks = min(shards, math.ceil(n_hits / _HITS_PER_TASK))
        claims = (
            indexes.coalesce(shards)
            .mapInArrow(
                lambda batches: broadcast_wave.value.search(batches), hits_schema
            )
            .withColumn(
                "part", (F.col("asker") % (n_tasks * _MERGES_PER_TASK)).cast("int")
            )
            .repartitionById(n_tasks, "part")
            .groupBy("part")
            .applyInArrow(lambda hits: broadcast_wave.value.merge(hits), hits_schema)
            .groupBy()
            .applyInArrow(
                lambda hits: broadcast_wave.value.settle(hits),
                from_arrow_schema(_CLAIMS_SCHEMA),
            )
            .toArrow()
        )
        broadcast_wave.destroy()
        return claims

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each query's top hits in a shard, holding only a few indexes in memory at a time."""
        index_iter = _load_unclaimed_indexes(batches, self.earlier_claims)
        hits = [_TopKHits(len(block.keys), block.tokens[0]) for block in self.blocks]
        documents = _DistinctDocuments(*np.zeros((2, 0), np.int64))
        while indexes := list(islice(index_iter, _INDEXES_PER_BATCH)):
            prev_documents = documents
            documents = _DistinctDocuments(
                *_concat_keys_and_tokens([documents, *indexes])
            )
            new_ordinals = documents.numbers[: len(prev_documents.keys)]
            for top_k in hits:
                top_k.renumber(new_ordinals)
            self._ask(indexes, documents, hits)
            indexes.clear()
        block_offsets = lengths_to_offsets([len(block.keys) for block in self.blocks])
        for top_k, query_ids in zip(
            hits, map(np.arange, block_offsets[:-1], block_offsets[1:])
        ):
            yield from top_k.as_lists(query_ids, documents).to_batches()

    def _ask(
        self,
        indexes: list[ShardIndex],
        documents: _DistinctDocuments,
        hits: list[_TopKHits],
    ) -> None:
        """Score each block against same-kind indexes first, so their hits prune most other scores."""
        weights = [index.weights(self.mean_length) for index in indexes]
        for same_kind in (True, False):
            for index, index_weights in zip(indexes, weights):
                ordinals = np.searchsorted(documents.keys, index.keys)
                for block, top_k in zip(self.blocks, hits):
                    if (block.kind == index.kind) == same_kind:
                        top_k.offer_matrix(index.scores(block, index_weights), ordinals)

    def merge(self, hit_lists: pa.Table) -> pa.Table:
        depths = _concat_keys_and_tokens(self.blocks)[1][hit_lists["asker"].to_numpy()]
        return pa.concat_tables(
            _merge_hit_lists(hit_lists.filter(depths == depth), depth)
            for depth in np.unique(depths)
        )

    def settle(self, hit_lists: pa.Table) -> pa.Table:
        hit_lists = hit_lists.sort_by("asker")
        _, (keys, offsets), (tokens, _) = _entries(hit_lists)
        documents, (_, depths) = _DistinctDocuments(
            keys, tokens
        ), _concat_keys_and_tokens(self.blocks)
        unused, claims, retries = documents.tokens, [], []
        hits_by_query = np.split(documents.numbers, offsets[1:-1])
        for query_id, query_hits in zip(hit_lists["asker"].to_pylist(), hits_by_query):
            candidate_stack = query_hits[unused[query_hits] > 0][::-1].tolist()
            for seed, capacity in self.seeds[query_id]:
                while capacity and candidate_stack:
                    ordinal = candidate_stack[-1]
                    turn = self.first_turn + len(claims)
                    length = min(capacity, unused[ordinal])
                    claims.append(
                        (turn, seed, documents.keys[ordinal], unused[ordinal], length)
                    )
                    unused[ordinal] -= length
                    capacity -= length
                    if not unused[ordinal]:
                        candidate_stack.pop()
                if capacity and len(query_hits) == depths[query_id]:
                    retries.append((0, seed, 0, capacity, 0))
        return build_arrow_table(
            _CLAIMS_SCHEMA,
            *np.array(claims + retries, np.int64).reshape(-1, len(_CLAIMS_SCHEMA)).T,
        )


class _DistinctDocuments:
    """Documents and their token counts, deduplicated by key and assigned ordinals in key order.

    ``numbers`` holds the ordinal of each input key.
    """

    def __init__(self, keys: np.ndarray, tokens: np.ndarray):
        encoded_keys = pa.array(keys).dictionary_encode()
        self.keys, ordinals = np.unique(
            encoded_keys.dictionary.to_numpy(), return_inverse=True
        )
        self.numbers = ordinals.take(encoded_keys.indices.to_numpy())
        self.tokens = np.zeros(len(self.keys), _LIST_TYPES["tokens"])
        self.tokens[self.numbers] = tokens


class _TopKHits:
    """Collects the top ``depth`` documents with a positive score for each query.

    Positive floats sort like their bit patterns, so a score and a document ordinal are packed into
    a single integer sort key.
    """

    def __init__(self, n_queries: int, depth: int):
        self._ranks = np.zeros((n_queries, depth), np.int64)
        self._depth = depth

    def renumber(self, new_ordinals: np.ndarray) -> None:
        """Remap document ordinal ``n`` to ``new_ordinals[n]``. The mapping must preserve order."""
        is_filled = self._ranks > 0
        old_ordinals = _MAX_UINT32 - (self._ranks[is_filled] & _MAX_UINT32)
        self._ranks[is_filled] += old_ordinals - new_ordinals[old_ordinals]

    def offer_matrix(self, scores: np.ndarray, ordinals: np.ndarray) -> None:
        score_bits = scores.view(np.int32)
        query_ids = np.arange(len(scores))
        thresholds = np.maximum(self._ranks[:, :1] >> 32, 1).astype(np.int32)
        competitive_rows = np.flatnonzero(
            score_bits.max(axis=1, keepdims=True) >= thresholds
        )
        if len(competitive_rows) < len(query_ids) / 2:
            score_bits = score_bits[competitive_rows]
            query_ids = competitive_rows
            thresholds = thresholds[competitive_rows]
        if (group_size := score_bits.shape[1] // (n_groups := 2 * self._depth)) > 0:
            # At least `depth` hits score as high as the median of the 2 * depth group maxima.
            maxima = (
                score_bits[:, : n_groups * group_size]
                .reshape(-1, group_size, n_groups)
                .max(axis=1)
            )
            thresholds = np.maximum(thresholds, np.sort(maxima)[:, self._depth, None])
        flat_indices = np.flatnonzero(score_bits >= thresholds)
        rows, columns = np.divmod(flat_indices, score_bits.shape[1])
        self.offer(
            query_ids[rows],
            score_bits.take(flat_indices).view(np.float32),
            ordinals[columns],
        )

    def offer(
        self, sorted_query_ids: np.ndarray, scores: np.ndarray, ordinals: np.ndarray
    ) -> None:
        query_offsets = run_offsets(sorted_query_ids)
        query_ids = sorted_query_ids[query_offsets[:-1]]
        hit_counts = np.diff(query_offsets)
        width = self._depth + hit_counts.max(initial=0)
        sort_keys = np.zeros((len(query_ids), width), np.int64)
        sort_keys[:, : self._depth] = self._ranks[query_ids]
        flat_indices = concat_ranges(
            np.arange(len(query_ids)) * width + self._depth, hit_counts
        )
        sort_keys.ravel()[flat_indices] = (
            scores.view(np.int32).astype(np.int64) << 32 | _MAX_UINT32 - ordinals
        )
        sort_keys.sort()
        self._ranks[query_ids] = sort_keys[:, -self._depth :]

    def as_lists(
        self, query_ids: np.ndarray, documents: _DistinctDocuments
    ) -> pa.Table:
        descending = self._ranks[:, ::-1]
        sort_keys = descending[descending > 0]
        offsets = lengths_to_offsets(np.count_nonzero(descending, axis=1))
        ordinals = _MAX_UINT32 - (sort_keys & _MAX_UINT32)
        entries = (
            (sort_keys >> 32).astype(np.int32),
            documents.keys[ordinals],
            documents.tokens[ordinals],
        )
        return build_arrow_table(
            _HIT_LISTS_SCHEMA,
            query_ids,
            *(to_binary_array(values, offsets) for values in entries),
        )


def _build_distinct_queries(
    blocks: list[ShardIndex], depth: int
) -> tuple[list[ShardIndex], list[list[tuple[int, int]]]]:
    """Return blocks with one query per distinct term set, and each query's (key, capacity) seeds.

    Query ids (the ``asker`` column) are sequential across blocks. A query's ``tokens`` holds its
    hit list length, which is constant within a block and at most ``depth`` per seed.
    """
    keys, capacities = _concat_keys_and_tokens(blocks)
    term_sets = np.concatenate([block.term_sets() for block in blocks])
    _, first_indices, seed_counts = np.unique(
        term_sets, return_index=True, return_counts=True
    )
    depths = np.zeros(len(keys), np.int64)
    depths[first_indices] = depth * _DEPTH_STEP ** (
        np.log2(seed_counts) // np.log2(_DEPTH_STEP)
    )
    depths_by_block = np.split(
        depths, lengths_to_offsets([len(block.keys) for block in blocks])[1:-1]
    )
    query_blocks = []
    for length in np.unique(depths[first_indices]):
        same_depth_blocks = (
            block.with_tokens(block_depths * (block_depths == length))
            for block, block_depths in zip(blocks, depths_by_block)
        )
        query_blocks += merge_adjacent_indexes(same_depth_blocks, SEEDS_PER_BLOCK)

    term_set_by_key = dict(zip(keys.tolist(), term_sets.tolist()))
    seeds_by_term_set = defaultdict(list)
    for key, capacity in zip(keys.tolist(), capacities.tolist()):
        seeds_by_term_set[term_set_by_key[key]].append((key, capacity))
    return query_blocks, [
        seeds_by_term_set[term_set_by_key[key]]
        for block in query_blocks
        for key in block.keys.tolist()
    ]


def _get_unfilled_seeds(blocks: list[ShardIndex], claims: pa.Table) -> list[ShardIndex]:
    """Return the seeds that exhausted a full hit list, with their remaining capacity."""
    retries = claims.filter(pc.field("length") == 0)
    capacities = dict(zip(retries["seed"].to_pylist(), retries["unused"].to_pylist()))
    return [
        block.with_tokens(
            np.array([capacities.get(key, 0) for key in block.keys.tolist()])
        )
        for block in blocks
    ]


def _merge_hit_lists(hit_lists: pa.Table, depth: int) -> pa.Table:
    hit_lists = hit_lists.sort_by("asker")
    (scores, offsets), (keys, _), (tokens, _) = _entries(hit_lists)
    query_ids, rows = np.unique(hit_lists["asker"].to_numpy(), return_inverse=True)
    top_k = _TopKHits(len(query_ids), depth)
    documents = _DistinctDocuments(keys, tokens)
    top_k.offer(rows[offsets_to_row_indices(offsets)], scores, documents.numbers)
    return top_k.as_lists(query_ids, documents)


def _entries(hit_lists: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    return [
        from_binary_array(hit_lists[name], dtype) for name, dtype in _LIST_TYPES.items()
    ]


def _concat_keys_and_tokens(
    indexes: list[ShardIndex | _DistinctDocuments],
) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([i.keys for i in indexes]), np.concatenate(
        [i.tokens for i in indexes]
    )


def _fill_next_wave(
    retry_blocks: list[ShardIndex], new_blocks: Iterator[ShardIndex]
) -> list[ShardIndex]:
    """Return the next wave's blocks: the seeds to retry, plus new seeds until the wave is full."""
    blocks = list(retry_blocks)
    while (
        sum(len(block.keys) for block in blocks) < _WAVE_SEEDS
        and sum(len(block.rows) for block in blocks) < _POSTINGS_PER_WAVE
        and (block := next(new_blocks, None))
    ):
        blocks.append(block)
    return list(
        merge_adjacent_indexes(
            sorted(blocks, key=lambda block: block.kind), SEEDS_PER_BLOCK
        )
    )


def _load_unclaimed_indexes(
    batches: Iterable[pa.RecordBatch], claims: pa.Table
) -> Iterator[ShardIndex]:
    """Yield the stored indexes, subtracting the tokens claimed since they were written."""
    # All texts are already encoded, so free the encoder's memory for the search.
    encoder_for.cache_clear()
    prepare_for_short_tasks()
    release_memory()
    claims = claims.select(["key", "length"]).sort_by("key")
    keys = claims["key"].to_numpy()
    cumulative_claimed = lengths_to_offsets(claims["length"].to_numpy())
    for index in deserialize_indexes(batches):
        start, stop = (
            np.searchsorted(keys, index.keys, side) for side in ("left", "right")
        )
        if (
            tokens := index.tokens
            - (cumulative_claimed[stop] - cumulative_claimed[start])
        ).any():
            yield index.with_tokens(tokens)
