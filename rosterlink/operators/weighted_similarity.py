"""Exact similarity join on term sets, using IDF-weighted Jaccard similarity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlink.functions.names import build_terms_key
from rosterlink.operators.blocking import NameBlocks
from rosterlink.operators.skew import lookup, skew_join
from rosterlink.sources.scratch import materialize_all

# Floating-point tolerance, so that filters never drop a pair exactly at the threshold.
_EPSILON = 1e-12


def compute_idf_weights(df: DataFrame) -> DataFrame:
    """Compute the IDF ``weight`` ln(1 + N / n) of each ``term`` in n of the N ``terms`` arrays."""
    doc_freqs = df.select(F.explode("terms").alias("term")).groupBy("term").count()
    return doc_freqs.select(
        "term", F.log1p(df.count() / F.col("count")).alias("weight")
    )


def weighted_jaccard_pairs(
    left: DataFrame, right: DataFrame, weights: DataFrame, threshold: float
) -> DataFrame:
    """Return similar pairs as ``left_value``, ``right_value``, ``shared_terms`` and ``similarity``.

    Each input must have distinct, sorted term arrays in ``value``.

    At threshold ``t``, a similar pair's shared terms account for at least ``t`` of the larger total
    weight and ``2t / (1 + t)`` of the smaller. Names are therefore compared only in blocks that
    cover most of their weight, which excludes the block of a common surname.
    """
    blocks = NameBlocks(
        *materialize_all(
            _with_term_weights(left, weights), _with_term_weights(right, weights)
        )
    )
    min_overlap = threshold - _EPSILON
    min_lighter_overlap = 2 * threshold / (1 + threshold) - _EPSILON
    could_be_lighter = F.col("shared_weight") >= F.col("weight") * min_lighter_overlap

    def prune_blocks(
        blocks_df: DataFrame, side: str, left_is_lighter: Column
    ) -> DataFrame:
        return (
            blocks_df.withColumn(
                "shared_weight", _sum_term_weights(F.split("block", " "))
            )
            .filter(F.col("shared_weight") >= F.col("weight") * min_overlap)
            .select(
                "block",
                left_is_lighter.alias("left_is_lighter"),
                F.struct("terms", "weight", "shared_weight").alias(side),
            )
        )

    lighter_flags = F.when(could_be_lighter, F.lit([True, False])).otherwise(
        F.lit([True])
    )
    sides = materialize_all(
        prune_blocks(blocks.left, "left", could_be_lighter),
        prune_blocks(blocks.right, "right", F.explode(lighter_flags)),
    )
    shared_terms = F.array_intersect("left.terms", "right.terms")
    similarity = F.expr(
        "left.shared_weight / (left.weight + right.weight - left.shared_weight)"
    )
    return (
        skew_join(*sides, ["block", "left_is_lighter"])
        .filter(
            (similarity >= threshold)
            & (F.col("block") == build_terms_key(shared_terms))
        )
        .select(
            F.col("left.terms").alias("left_value"),
            F.col("right.terms").alias("right_value"),
            F.array_size(shared_terms).alias("shared_terms"),
            similarity.alias("similarity"),
        )
    )


def _with_term_weights(names: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each name's ``terms`` with a ``term_weights`` map and their total ``weight``."""
    exploded = names.select(
        F.col("value").alias("terms"), F.explode("value").alias("term")
    )
    return (
        lookup(exploded, weights.hint("merge"), ["term"], "inner")
        .groupBy("terms")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias(
                "term_weights"
            )
        )
        .withColumn("weight", _sum_term_weights(F.col("terms")))
    )


def _sum_term_weights(terms: Column) -> Column:
    return F.aggregate(
        terms, F.lit(0.0), lambda acc, term: acc + F.col("term_weights")[term]
    )
