"""Summary statistics for a matching run, computed without enumerating candidate pairs."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlink.catalog import job
from rosterlink.functions.literals import create_literal_df
from rosterlink.functions.scoring import MATCH_TYPES, match_type
from rosterlink.operators.matching import best_pair_per_key
from rosterlink.operators.ranking import running_total
from rosterlink.operators.skew import lookup
from rosterlink.plans.linking.pairs import name_token_index, read_matcher
from rosterlink.sources.scratch import materialize_all, materialize_measured


@job
def token_block_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate pairs for each token present on both sides, and rank by that count."""
    tokens, totals = materialize_measured(
        name_token_index(spark, data_dir)
        .groupBy("name_field", "token")
        .agg(
            F.count_if(F.col("side") == "student").alias("student_count"),
            F.count_if(F.col("side") == "registry").alias("record_count"),
        )
        .withColumn("pair_count", F.col("student_count") * F.col("record_count"))
        .filter("pair_count > 0"),
        pairs=F.sum("pair_count"),
    )
    histogram = tokens.groupBy("pair_count").count()
    ranks = running_total(
        histogram, [F.desc("pair_count")], F.col("count"), "through"
    ).selectExpr("pair_count", "through - count + 1 AS cost_rank")
    pair_share = F.col("pair_count") / F.lit(totals["pairs"])
    return lookup(tokens, ranks, ["pair_count"], "inner").select(
        *tokens.columns, pair_share.alias("pair_share"), "cost_rank"
    )


@job
def approx_candidate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs that share a ``last`` name token, a ``first`` name token or ``either``.

    The result is exact, because counting from block sizes is as cheap as sampling.
    """
    pair_counts = read_matcher(spark, data_dir).pair_counts()
    totals = pair_counts.selectExpr(
        "coalesce(sum(pairs) FILTER (WHERE last_shared > 0), 0) AS last",
        "coalesce(sum(pairs) FILTER (WHERE first_shared > 0), 0) AS first",
        "coalesce(sum(pairs), 0) AS either",
    )
    return totals.unpivot([], totals.columns, "pair_kind", "estimated_pairs")


@job
def match_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate pairs, top picks and links for each of the seven match scores."""
    matcher = read_matcher(spark, data_dir)
    picks, pair_counts = materialize_all(matcher.picks(), matcher.pair_counts())
    links = best_pair_per_key(picks, "registry_id", "student_id")
    partial_counts = [
        create_literal_df(
            spark, [(score,) for score in MATCH_TYPES], "match_score int"
        ),
        pair_counts.selectExpr("match_score", "pairs AS candidate_count"),
        picks.selectExpr("match_score", "1 AS pick_count"),
        links.selectExpr("match_score", "1 AS link_count"),
    ]
    count_columns = "candidate_count", "pick_count", "link_count"
    tiers = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), partial_counts)
        .groupBy("match_score", match_type(F.col("match_score")).alias("match_type"))
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns))
    )
    # An unpartitioned window is safe here: there are only seven rows, one per score.
    total_links = F.sum("link_count").over(Window.partitionBy())
    return tiers.withColumn("link_share", F.try_divide("link_count", total_links))
