"""Compute term overlaps within buckets, avoiding all-pairs comparison in oversized buckets.

A bucket's ``path`` holds terms common to all its members, and each member's ``rest`` holds its
remaining terms in one global order. Small buckets are compared pairwise. An oversized bucket is
aggregated and then split, as in frequent itemset mining (Han, Pei and Yin, "Mining Frequent
Patterns without Candidate Generation", 2000): each term in ``rest`` defines a sub-bucket, where the
preceding terms become the new ``rest``. Terms common to all members do not create sub-buckets.

A name is in at most as many buckets as it has subsets, and a bucket is split before its pairs
outnumber those subsets. The work per name is therefore bounded independently of table size.
A search for large overlaps only also prunes buckets in which too few terms remain.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlink.functions.names import count_shared_terms
from rosterlink.operators.skew import lookup, skew_join
from rosterlink.sources.scratch import materialize_all, materialize_counted

# A bucket is oversized if both sides have at least this many members. Does not affect results.
CROWDED_FROM = 32

# Longer paths would overflow the factorials used to derive counts from them.
_MAX_PATH_LENGTH = 20

BUCKET_COLUMNS = ["lane", "path"]

# A predicate on shared last-name and first-name term counts. Must stay true as the counts increase.
OverlapPredicate = Callable[[Column, Column], Column]


def filter_by_overlap(
    df: DataFrame, wanted: OverlapPredicate | None, *terms: str
) -> DataFrame:
    """Keep rows whose combined ``terms`` columns satisfy ``wanted``, or all rows if it is None."""
    if wanted is None:
        return df
    # Spark inlines an expression at each use in a filter, but evaluates a lambda argument once.
    key = F.array(F.concat_ws(" ", *terms))
    counts = F.transform(key, lambda shared: F.array(*count_shared_terms(shared)))
    return df.filter(F.exists(counts, lambda shared: wanted(shared[0], shared[1])))


def meet_in_buckets(
    own: DataFrame,
    others: DataFrame,
    may_be_crowded: bool = True,
    wanted: OverlapPredicate | None = None,
) -> DataFrame:
    """Join each ``own`` row to groups of ``others`` that share its ``path`` and ``extra`` terms.

    Both sides have ``lane``, ``path`` (space-separated terms) and ``rest`` columns. ``others`` also
    has a ``partners`` count and their ``lowest`` id, which the result aggregates per group.
    For each pair, one group represents its exact overlap. Each set of shared terms that contains
    the initial path equals ``path`` plus a subset of ``extra`` in exactly one of the pair's groups.
    Groups are pruned if even the path and all of ``rest`` would not satisfy ``wanted``.
    """

    def prune(df: DataFrame) -> DataFrame:
        return filter_by_overlap(df, wanted, "path", "extra", "rest")

    own = prune(own.withColumn("extra", F.array().cast("array<string>")))
    others = _merge_by_remaining_terms(others)
    if not may_be_crowded:
        return _compare_pairs(
            lookup(own, _rename_rest_column(others), BUCKET_COLUMNS, "inner")
        )

    unsplit_dfs = []
    other_dfs = []
    aggregated_dfs = []
    for depth in range(1, _MAX_PATH_LENGTH + 1):
        own, others = materialize_all(own, others)
        other_dfs.append(others)
        split_buckets_df = (
            _find_buckets_to_split(own, others) if depth < _MAX_PATH_LENGTH else None
        )
        if split_buckets_df is None:
            unsplit_dfs.append(own)
            break
        unsplit_dfs.append(lookup(own, split_buckets_df, BUCKET_COLUMNS, "anti"))
        split_members_df = lookup(own, split_buckets_df, BUCKET_COLUMNS, "inner")
        split_members_df = split_members_df.withColumn(
            "extra", F.concat("extra", "common")
        )
        aggregated_dfs.append(split_members_df.drop("rest", "common"))
        own = prune(_narrowed(split_members_df.drop("partners", "lowest")))
        others = lookup(
            others,
            split_buckets_df.select(*BUCKET_COLUMNS, "common"),
            BUCKET_COLUMNS,
            "inner",
        )
        others = _merge_by_remaining_terms(_narrowed(others))
    pairs = skew_join(
        _union_all(unsplit_dfs),
        _rename_rest_column(_union_all(other_dfs)),
        BUCKET_COLUMNS,
    )
    return _union_all([_compare_pairs(pairs), *aggregated_dfs])


def _find_buckets_to_split(own: DataFrame, others: DataFrame) -> DataFrame | None:
    """Return the buckets to split, with their ``common`` terms, or None if there are none.

    A bucket is split if either processing the next level or enumerating every subset of every
    ``rest`` is cheaper than pairwise comparison.
    """
    members = own.select(*BUCKET_COLUMNS, "rest").unionByName(
        others, allowMissingColumns=True
    )
    is_own = F.col("partners").isNull()
    oversized_df, bucket_count = materialize_counted(
        members.groupBy(*BUCKET_COLUMNS)
        .agg(
            F.count_if(is_own).alias("all_own"),
            F.count_if(~is_own).alias("all_others"),
            F.sum(F.pow(2, F.size("rest"))).alias("subsets"),
            F.sum("partners").alias("partners"),
            F.min("lowest").alias("lowest"),
        )
        .filter(F.least("all_own", "all_others") >= CROWDED_FROM)
    )
    if not bucket_count:
        return None
    oversized_members_df = lookup(
        members.select(*BUCKET_COLUMNS, "rest", is_own.alias("is_own")),
        oversized_df,
        BUCKET_COLUMNS,
        "inner",
    )
    split_buckets_df, bucket_count = materialize_counted(
        oversized_members_df.withColumn("term", F.explode("rest"))
        .groupBy(*oversized_df.columns, "term")
        .agg(
            F.expr("count_if(is_own) AS own"), F.expr("count_if(NOT is_own) AS others")
        )
        .withColumn("is_common", F.expr("own = all_own AND others = all_others"))
        .groupBy(*oversized_df.columns)
        .agg(
            F.expr("collect_list(if(is_common, term, NULL)) AS common"),
            F.expr(
                "sum(if(is_common, 0, own + others + double(own) * others)) AS next_level"
            ),
        )
        .filter(
            "least(next_level, subsets / pow(2, size(common))) < double(all_own) * all_others"
        )
        .select(*BUCKET_COLUMNS, "common", "partners", "lowest")
    )
    return split_buckets_df if bucket_count else None


def _narrowed(members: DataFrame) -> DataFrame:
    return (
        members.withColumn("rest", F.array_except("rest", "common"))
        .select("*", F.posexplode("rest").alias("_place", "_term"))
        .withColumn("path", F.concat_ws(" ", "path", "_term"))
        .withColumn("rest", F.slice("rest", 1, F.col("_place")))
        .drop("common", "_place", "_term")
    )


def _merge_by_remaining_terms(others: DataFrame) -> DataFrame:
    """Aggregate rows with the same bucket and ``rest``, ignoring differences in rarer terms."""
    return others.groupBy(*BUCKET_COLUMNS, "rest").agg(
        F.sum("partners").alias("partners"), F.min("lowest").alias("lowest")
    )


def _rename_rest_column(others: DataFrame) -> DataFrame:
    return others.withColumnRenamed("rest", "_their_rest")


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    extra_terms = F.concat("extra", F.array_intersect("rest", "_their_rest"))
    return pairs.withColumn("extra", extra_terms).drop("rest", "_their_rest")


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
