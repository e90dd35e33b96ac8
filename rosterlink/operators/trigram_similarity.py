"""Approximate Jaccard similarity join on trigram sets, using MinHash LSH with banding.

Every returned pair is verified, and identical sets are always found. Pairs at the threshold are
found with probability ``recall``, and the probability increases with similarity.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlink.functions.spelling import jaccard, trigrams
from rosterlink.operators.buckets import Sides, bucket_pairs, deal_into_buckets
from rosterlink.operators.skew import lookup
from rosterlink.sources.scratch import materialize, materialize_all

_HASHES_PER_BAND = 5

# Floating-point tolerance, so that filters never drop a pair exactly at the threshold.
_EPSILON = 1e-9

# Up to this many comparisons per member, comparing all pairs is cheaper than splitting the bucket.
_COMPARISONS_PER_MEMBER = 300


def similar_trigram_pairs(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    recall: float = 0.98,
    comparisons_per_member: int = _COMPARISONS_PER_MEMBER,
) -> DataFrame:
    """Return similar string pairs as ``left_value``, ``right_value`` and ``similarity``.

    Each input must have distinct strings in ``value``, made of one or more words separated by
    single spaces. Both inputs are read several times, so they should be materialized.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    num_bands = math.ceil(
        math.log(1 - recall) / math.log(1 - threshold**_HASHES_PER_BAND)
    )
    sparse, dense = deal_into_buckets(
        (left, right),
        lambda df, _: _band_buckets(df, num_bands),
        comparisons_per_member,
    )
    candidates = _bucket_pairs(*sparse, threshold, sparse=True)
    if dense:
        sub_buckets = _split_by_rare_trigram(dense, threshold)
        candidates = candidates.unionByName(
            _bucket_pairs(*sub_buckets, threshold, sparse=False)
        )
    similarity = jaccard(trigrams(F.col("left_value")), trigrams(F.col("right_value")))
    # Using an aggregate computes the similarity once per distinct pair, not per matching band.
    return (
        candidates.groupBy("left_value", "right_value")
        .agg(F.when(F.count("*") > 0, similarity).alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )


def _band_buckets(df: DataFrame, num_bands: int) -> DataFrame:
    """Return one row per string and band, with a count and 64-bit Bloom filter of its trigrams."""
    hashes = F.transform(trigrams(F.col("value")), lambda trigram: F.xxhash64(trigram))
    return (
        df.withColumn("hashes", hashes)
        .select(
            "value",
            F.array_size("hashes").alias("size"),
            F.expr(
                "aggregate(hashes, 0L, (bits, h) -> bits | shiftleft(1L, int(h & 63))) AS bits"
            ),
            _band_keys(F.col("hashes"), num_bands).alias("bucket"),
        )
        .withColumn("bucket", F.explode("bucket"))
    )


def _band_keys(hashes: Column, num_bands: int) -> Column:
    """Compute one LSH key per band for a non-empty hash array. Similar arrays tend to collide."""
    shape = (num_bands, _HASHES_PER_BAND)
    multipliers = (
        np.random.default_rng(0).integers(2**64, size=shape, dtype=np.uint64) | 1
    )

    def compute_band_keys(hash_sets):
        values = hash_sets.flatten().to_numpy().view(np.uint64)
        offsets = hash_sets.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        keys = np.zeros((len(hash_sets), num_bands), np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            keys[:, band] += (
                np.minimum.reduceat(values * multiplier, starts) * multiplier
            )
        key_offsets = np.arange(0, keys.size + 1, num_bands, dtype=np.int32)
        return pa.ListArray.from_arrays(key_offsets, keys.view(np.int64).ravel())

    return F.arrow_udf(compute_band_keys, "array<bigint>")(hashes)


def _split_by_rare_trigram(dense: Sides, threshold: float) -> list[DataFrame]:
    """Split dense buckets (e.g. a common surname) by prefix filtering, keeping all similar pairs.

    With trigrams sorted by ascending frequency, two similar sets share a trigram in their prefixes
    (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", ICDE 2006).
    """
    left, right = materialize_all(*dense)
    texts = left.unionByName(right).select("value").distinct()
    text_trigrams = materialize(
        texts.withColumn("trigram", F.explode(trigrams(F.col("value"))))
    )
    num_trigrams = F.array_size("by_rarity")
    max_missing = F.floor(num_trigrams * (1 - threshold) + _EPSILON).cast("int")
    prefixes = materialize(
        lookup(
            text_trigrams,
            text_trigrams.groupBy("trigram").count(),
            ["trigram"],
            "inner",
        )
        .groupBy("value")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "trigram"))).alias(
                "by_rarity"
            )
        )
        .select(
            "value", F.slice("by_rarity.trigram", 1, max_missing + 1).alias("rarest")
        )
    )
    return [
        df.join(prefixes, "value")
        .withColumn("trigram", F.explode("rarest"))
        .select(
            "value", "size", "bits", F.xxhash64("bucket", "trigram").alias("bucket")
        )
        for df in (left, right)
    ]


def _bucket_pairs(
    left: DataFrame, right: DataFrame, threshold: float, sparse: bool
) -> DataFrame:
    """Return candidate pairs per bucket. Each differing Bloom bit implies a differing trigram."""
    left, right = (
        df.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in ("value", "size", "bits")}
        )
        for prefix, df in (("left", left), ("right", right))
    )
    max_distance = (
        F.expr("left_size + right_size") * ((1 - threshold) / (1 + threshold))
        + _EPSILON
    )
    return (
        bucket_pairs(left, right, sparse)
        .filter(F.expr("bit_count(left_bits ^ right_bits)") <= max_distance)
        .select("left_value", "right_value")
    )
