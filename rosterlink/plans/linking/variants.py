"""Alternative linking strategies, each addressing one limitation of basic name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.catalog import job
from rosterlink.functions.scoring import LOWEST_SCORE
from rosterlink.functions.spelling import normalized_tokens
from rosterlink.operators.assignment import (
    BlockGraph,
    repeated_resolution,
    stable_assignment,
)
from rosterlink.operators.auction import near_best_assignment
from rosterlink.operators.matching import (
    LinkSpec,
    NameMatcher,
    best_pair_per_key,
    name_terms,
    resolve_one_to_one,
)
from rosterlink.operators.skew import lookup
from rosterlink.plans.linking.pairs import read_matcher, with_match_type
from rosterlink.plans.registry.versions import latest_versions
from rosterlink.sources.inputs import read_input
from rosterlink.sources.scratch import materialize


@job
def mutual_best_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the links in which student and record are each other's best candidate."""
    matcher = read_matcher(spark, data_dir)
    mutual_pairs = matcher.picks().join(
        matcher.right_picks(), ["student_id", "registry_id"], "semi"
    )
    return with_match_type(mutual_pairs)


def score_claimed_ids(students: DataFrame, records: DataFrame) -> DataFrame:
    """Score the student ids entered on records. ``is_student`` flags whether the student exists;
    ``match_score`` compares the two names and is null if they share no token."""
    claims = name_terms(
        records.dropna(subset="student_id"), "student_id", "registry_id"
    )
    claims = claims.selectExpr("student_id", "registry_id", "terms AS record_terms")
    return lookup(claims, name_terms(students, "student_id"), ["student_id"]).select(
        "student_id",
        "registry_id",
        LinkSpec().score_against(F.col("record_terms")),
        F.col("terms").isNotNull().alias("is_student"),
    )


@job
def id_first_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link by the student id entered on a record if the names share a token; link the rest by name.

    ``link_source`` is ``staged_id`` or ``name``.
    """
    students = read_input(spark, data_dir, "students")
    staging = read_input(spark, data_dir, "registry_staging")
    records = materialize(latest_versions(staging, "student_id"))
    id_candidates = (
        score_claimed_ids(students, records)
        .dropna(subset="match_score")
        .drop("is_student")
    )
    id_links = materialize(
        best_pair_per_key(id_candidates, "student_id", "registry_id")
    )
    name_links = NameMatcher(
        students.join(id_links, "student_id", "anti"),
        records.join(id_links, "registry_id", "anti"),
    ).links()
    return id_links.withColumn("link_source", F.lit("staged_id")).unionByName(
        name_links.withColumn("link_source", F.lit("name"))
    )


@job
def normalized_name_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link by name, ignoring accents, apostrophes, hyphens, extra spaces and duplicate tokens."""
    spec = LinkSpec(tokenizer=normalized_tokens)
    return with_match_type(read_matcher(spark, data_dir, spec).links())


@job
def rare_token_links(
    spark: SparkSession, data_dir: str, max_holders: int = 10
) -> DataFrame:
    """Link only pairs that share a token occurring in at most ``max_holders`` records.

    Common tokens still count towards the score, but are not selective enough to generate pairs.
    """
    pairs = read_matcher(spark, data_dir).rare_token_pairs(max_holders)
    return with_match_type(resolve_one_to_one(pairs, "student_id", "registry_id"))


@job
def second_choice_links(
    spark: SparkSession, data_dir: str, max_rounds: int = 5
) -> DataFrame:
    """Link in rounds, retrying unmatched students against the records still unassigned."""
    graph = _build_candidate_graph(spark, data_dir)
    return graph.named(repeated_resolution(graph, max_rounds))


@job
def stable_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stable matching: no student and record both prefer each other to their own links."""
    graph = _build_candidate_graph(spark, data_dir)
    return graph.named(stable_assignment(graph))


@job
def max_score_assignment(
    spark: SparkSession, data_dir: str, quality: float = 0.95
) -> DataFrame:
    """Return links whose total score is guaranteed to be at least ``quality`` times the optimum."""
    graph = _build_candidate_graph(spark, data_dir)
    return graph.named(near_best_assignment(graph, quality, LOWEST_SCORE))


def _build_candidate_graph(spark: SparkSession, data_dir: str) -> BlockGraph:
    matcher = read_matcher(spark, data_dir)
    return BlockGraph.of(matcher.left_members(), matcher.right_members())
