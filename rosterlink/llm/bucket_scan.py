"""Bucketed top-k inner product search over one band of vectors for one block of queries.

See Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product",
2015. A query's current k-th best score, divided by its norm and a bucket's maximum norm, is the
minimum cosine similarity a vector in that bucket needs. This local threshold selects the pruning
strategy per query and bucket. Bounds use floats with a small tolerance; scores are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

from rosterlink.llm.arrays import (
    to_int64_scores,
    positions_in_runs,
    concat_ranges,
    run_offsets,
)

TOLERANCE = 1e-6

_BUCKET_SIZE = 2_048
_QUERIES_PER_BATCH = 256
_FOCUS_COORDINATES = 3

# Below this cosine, coordinate pruning removes too few candidates to justify sorting the bucket.
_MIN_COORDINATE_COSINE = 0.5

# Approximate cost of scoring a pair individually, relative to scoring it in a matrix product.
_PAIR_COST = 16

_EXACT_IN_FLOATS = 2.0**52
_EXACT_IN_INTEGERS = 2.0**62

ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class BucketScan:
    """Tracks the top ``k`` vectors per query, among those ranking above the query's lower bound.

    A lower bound is a score and an ID. All ``k`` slots are initialized to it, so the last slot
    always holds the threshold to beat. ``strategies`` counts query-bucket pairs by pruning strategy.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        lower_bounds: tuple[np.ndarray, np.ndarray],
        k: int,
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._floors = lower_bounds
        self._k = k
        self._lengths, unit_vectors = _normalize_vectors(queries)
        self._focus = np.argsort(-np.abs(unit_vectors), axis=1)[:, :_FOCUS_COORDINATES]
        self._angles = np.arccos(np.take_along_axis(unit_vectors, self._focus, axis=1))
        self._scores, self._ids = (
            np.repeat(bound[:, None], k, axis=1) for bound in lower_bounds
        )
        self.strategies: Counter[str] = Counter()

    def scan(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Scan vectors in descending norm order, which raises the thresholds fastest."""
        order = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")
        for start in range(0, len(order), _BUCKET_SIZE):
            bucket = order[start : start + _BUCKET_SIZE]
            for query_indices, vector_indices, scores in self._verified(
                vectors[bucket]
            ):
                self._offer(query_indices, ids[bucket[vector_indices]], scores)

    def results(self) -> ScoredPairs:
        """Return query IDs, vector IDs and scores, excluding slots still at the lower bound."""
        is_filled = (self._scores != self._floors[0][:, None]) | (
            self._ids != self._floors[1][:, None]
        )
        return (
            self._query_ids[np.nonzero(is_filled)[0]],
            self._ids[is_filled],
            self._scores[is_filled],
        )

    def _verified(self, bucket: np.ndarray) -> Iterator[ScoredPairs]:
        norms, unit_vectors = _normalize_vectors(bucket)
        # Clamping is safe: non-zero integer vectors have norm >= 1, and zero vectors score 0.
        min_norms = self._scores[:, -1] / np.maximum(self._lengths, 1) * (1 - TOLERANCE)
        candidate_counts = np.searchsorted(-norms, -min_norms, "right")
        min_cosines = min_norms / max(norms[0], 1)
        use_norm_pruning = candidate_counts > 0
        self.strategies["skipped"] += int(np.sum(~use_norm_pruning))

        selective_queries = np.flatnonzero(
            use_norm_pruning & (min_cosines >= _MIN_COORDINATE_COSINE)
        )
        if len(selective_queries):
            coordinate_queries, query_indices, vector_indices = self._by_coordinates(
                selective_queries,
                min_cosines[selective_queries],
                candidate_counts[selective_queries],
                unit_vectors,
            )
            use_norm_pruning[coordinate_queries] = False
            self.strategies["coordinates"] += len(coordinate_queries)
            for start in range(0, len(query_indices), _BUCKET_SIZE):
                query_batch, vector_batch = (
                    indices[start : start + _BUCKET_SIZE]
                    for indices in (query_indices, vector_indices)
                )
                dtype = self._exact_type(query_batch, norms[0])
                products = self._queries[query_batch].astype(dtype) * bucket[
                    vector_batch
                ].astype(dtype)
                yield query_batch, vector_batch, to_int64_scores(products.sum(axis=1))

        remaining_queries = np.flatnonzero(use_norm_pruning)
        remaining_queries = remaining_queries[
            np.argsort(candidate_counts[remaining_queries])
        ]
        self.strategies["length"] += len(remaining_queries)
        for start in range(0, len(remaining_queries), _QUERIES_PER_BATCH):
            query_batch = remaining_queries[start : start + _QUERIES_PER_BATCH]
            yield self._by_length(
                query_batch, bucket[: candidate_counts[query_batch[-1]]], norms[0]
            )

    def _by_coordinates(
        self,
        query_indices: np.ndarray,
        min_cosines: np.ndarray,
        norm_pruning_costs: np.ndarray,
        unit_vectors: np.ndarray,
    ) -> ScoredPairs:
        """Return the queries cheaper to prune by coordinate than by norm, and their candidate pairs.

        If a unit vector is within some angle of the query, its angle to each axis differs from the
        query's by at most that much. Each coordinate must therefore lie in a range of its sorted list.
        """
        focus_dims = self._focus[query_indices]
        angles = self._angles[query_indices]
        max_angles = np.arccos(min_cosines)
        lower_bounds = (
            np.cos(np.minimum(angles + max_angles[:, None], np.pi)) - TOLERANCE
        )
        upper_bounds = np.cos(np.maximum(angles - max_angles[:, None], 0)) + TOLERANCE
        # Coordinates lie in [-1, 1], so spacing dimensions 4 apart lets them share one sorted list.
        shifted = (unit_vectors + 4 * np.arange(unit_vectors.shape[1])).ravel()
        order = np.argsort(shifted)
        starts, ends = np.searchsorted(
            shifted[order],
            [lower_bounds + 4 * focus_dims, upper_bounds + 4 * focus_dims],
        )
        narrowest_ranges = (
            np.arange(len(query_indices)),
            np.argmin(ends - starts, axis=1),
        )
        starts, counts = starts[narrowest_ranges], (ends - starts)[narrowest_ranges]
        selected = np.flatnonzero(_PAIR_COST * counts < norm_pruning_costs)
        query_positions = np.repeat(selected, counts[selected])
        vector_indices = (
            order[concat_ranges(starts[selected], counts[selected])]
            // unit_vectors.shape[1]
        )
        coordinates = unit_vectors[vector_indices[:, None], focus_dims[query_positions]]
        in_bounds = (
            (lower_bounds[query_positions] <= coordinates)
            & (coordinates <= upper_bounds[query_positions])
        ).all(axis=1)
        return (
            query_indices[selected],
            query_indices[query_positions[in_bounds]],
            vector_indices[in_bounds],
        )

    def _by_length(
        self, query_indices: np.ndarray, vectors: np.ndarray, max_norm: float
    ) -> ScoredPairs:
        dtype = self._exact_type(query_indices, max_norm)
        scores = to_int64_scores(
            self._queries[query_indices].astype(dtype) @ vectors.astype(dtype).T
        )
        is_candidate = scores >= self._scores[query_indices, -1:]
        # Keep k + 1 candidates, because one may be the query's own vector.
        limit = self._k + 1
        rows_to_prune = np.flatnonzero(
            np.count_nonzero(is_candidate, axis=1) > 2 * limit
        )
        if len(rows_to_prune):
            cutoffs = np.partition(scores[rows_to_prune], -limit, axis=1)[
                :, -limit, None
            ]
            is_candidate[rows_to_prune] = scores[rows_to_prune] >= cutoffs
        rows, vector_indices = np.nonzero(is_candidate)
        return query_indices[rows], vector_indices, scores[rows, vector_indices]

    def _exact_type(self, query_indices: np.ndarray, max_norm: float) -> type:
        """Return the fastest dtype that gives exact inner products for norms up to ``max_norm``."""
        bound = self._lengths[query_indices].max() * max_norm
        if bound < _EXACT_IN_FLOATS:
            return float
        return np.int64 if bound < _EXACT_IN_INTEGERS else object

    def _offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        kth_scores = self._scores[query_indices, -1]
        kth_ids = self._ids[query_indices, -1]
        is_better = (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))
        is_better &= ids != self._query_ids[query_indices]
        updated_queries = np.unique(query_indices[is_better])
        query_indices = np.append(
            query_indices[is_better], np.repeat(updated_queries, self._k)
        )
        ids = np.append(ids[is_better], self._ids[updated_queries])
        scores = np.append(scores[is_better], self._scores[updated_queries])
        order = np.lexsort((ids, ~scores, query_indices))
        top_k = order[
            positions_in_runs(run_offsets(query_indices[order])) < self._k
        ].reshape(-1, self._k)
        self._scores[updated_queries], self._ids[updated_queries] = (
            scores[top_k],
            ids[top_k],
        )


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return norms, np.clip(vectors / np.maximum(norms, 1)[:, None], -1, 1)
