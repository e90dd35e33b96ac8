"""Link 64-bit fingerprints within a small Hamming distance by joining on blocks of bits.

See Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007. Fingerprints
that differ in at most k bits differ in at most k of their blocks. There is one table per choice of
k blocks to exclude, and fingerprints that match on the remaining blocks share a bucket in it.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlink.llm.arrays import label_connected_components, run_offsets
from rosterlink.llm.tasks import ship_library

_BITS = 64
_SMALL_BUCKET_SIZE = 32
_ROWS_PER_GROUP = 500_000


def find_hamming_edges(
    fingerprints: DataFrame, count: int, max_distance: int
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance``.

    The input has at most ``count`` distinct values in its ``fingerprint`` column. Whole buckets are
    hash-partitioned into groups, and each group returns a spanning forest instead of all its pairs.
    For distances up to 3, a table excludes at most 24 bits, which bounds the bucket size regardless
    of corpus size.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"the distance must lie between 0 and {_BITS - 1}")
    spark = fingerprints.sparkSession
    ship_library(spark)
    masks = _build_table_masks(max_distance)
    n_groups = max(
        4 * spark.sparkContext.defaultParallelism,
        math.ceil(count * len(masks) / _ROWS_PER_GROUP),
    )

    def build_spanning_forest(group: pa.Table) -> pa.Table:
        hashes, row_masks = (
            group[name].to_numpy().view(np.uint64) for name in ("fingerprint", "mask")
        )
        order = np.lexsort((hashes & row_masks, row_masks))
        hashes = hashes[order]
        row_masks = row_masks[order]
        labels = cluster_within_buckets(
            hashes, run_offsets(row_masks, hashes & row_masks), max_distance
        )
        distinct, nodes = np.unique(hashes.view(np.int64), return_inverse=True)
        roots = label_connected_components(len(distinct), nodes, nodes[labels])
        non_root = roots != np.arange(len(distinct))
        return pa.table({"one": distinct[non_root], "other": distinct[roots[non_root]]})

    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    return (
        fingerprints.select(
            "fingerprint", F.explode(F.lit(masks.view(np.int64))).alias("mask")
        )
        .withColumn("group", F.pmod(bucket, n_groups))
        .groupBy("group")
        .applyInArrow(build_spanning_forest, "one long, other long")
    )


def cluster_within_buckets(
    hashes: np.ndarray, offsets: np.ndarray, max_distance: int
) -> np.ndarray:
    """Label each fingerprint with the first index of its connected component within its bucket.

    Small buckets are compared pairwise. Large buckets are split recursively by applying the
    pigeonhole principle to the bits in which their members differ, to avoid comparing all pairs.
    """
    sizes = np.diff(offsets)
    indices = np.arange(len(hashes))
    n_remaining = (
        np.repeat(np.where(sizes <= _SMALL_BUCKET_SIZE, offsets[1:], 0), sizes)
        - indices
        - 1
    )
    pairs, active = [], indices
    for shift in range(1, _SMALL_BUCKET_SIZE):
        active = active[n_remaining[active] >= shift]
        matches = active[
            np.bitwise_count(hashes[active] ^ hashes[active + shift]) <= max_distance
        ]
        pairs.append((matches, matches + shift))
        if not len(active):
            break
    for bucket in np.flatnonzero(sizes > _SMALL_BUCKET_SIZE):
        members = indices[offsets[bucket] : offsets[bucket + 1]]
        diff_mask = int(np.bitwise_or.reduce(hashes[members] ^ hashes[members[0]]))
        bits = [1 << bit for bit in range(_BITS) if diff_mask >> bit & 1]
        if len(bits) <= max_distance:
            pairs.append((members[:-1], members[1:]))
            continue
        for block in range(max_distance + 1):
            mask = sum(bits[block :: max_distance + 1])
            ordered = members[np.argsort(hashes[members] & mask)]
            sub_offsets = run_offsets(hashes[ordered] & mask)
            pairs.append(
                (
                    ordered,
                    ordered[
                        cluster_within_buckets(
                            hashes[ordered], sub_offsets, max_distance
                        )
                    ],
                )
            )
    return label_connected_components(len(hashes), *map(np.concatenate, zip(*pairs)))


def _build_table_masks(max_distance: int) -> np.ndarray:
    block_count = max(max_distance + 1, min(3 * max_distance, 8))
    blocks = [
        sum(1 << bit for bit in range(b, _BITS, block_count))
        for b in range(block_count)
    ]
    return np.array(
        list(map(sum, combinations(blocks, block_count - max_distance))), np.uint64
    )
