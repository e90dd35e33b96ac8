"""Worklists for manual review of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.catalog import job
from rosterlink.operators.components import connected_components_by_hub
from rosterlink.operators.matching import (
    CAN_MATCH_PERFECTLY,
    NameMatcher,
    best_pair_per_key,
    covering_blocks,
    full_name_blocks,
)
from rosterlink.operators.ranking import top_per_key
from rosterlink.operators.skew import lookup
from rosterlink.plans.linking.pairs import read_matcher
from rosterlink.plans.linking.variants import score_claimed_ids
from rosterlink.plans.registry.versions import latest_versions
from rosterlink.sources.inputs import read_input
from rosterlink.sources.scratch import materialize, materialize_all


@job
def review_shortlist(
    spark: SparkSession, data_dir: str, candidates: int = 3
) -> DataFrame:
    """List the top candidate records for each student without a perfect link.

    ``linked_student_id`` is the student that this run links the record to, if any.
    """
    shortlists = materialize(read_matcher(spark, data_dir).top_candidates(candidates))
    links = best_pair_per_key(
        shortlists.filter("candidate_rank = 1"), "registry_id", "student_id"
    )
    unresolved = shortlists.join(
        links.filter("match_score = 100"), "student_id", "anti"
    )
    linked_students = links.selectExpr("registry_id", "student_id AS linked_student_id")
    return lookup(unresolved, linked_students, ["registry_id"]).select(
        "student_id",
        "candidate_rank",
        "registry_id",
        "match_score",
        "linked_student_id",
    )


@job
def ambiguous_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List links decided by the lowest-id tiebreaker, with each tie's size and runner-up."""
    matcher = read_matcher(spark, data_dir)
    top_two, tied_records = materialize_all(
        matcher.top_candidates(2),
        matcher.pair_counts("student_id")
        .groupBy("student_id", "match_score")
        .agg(F.sum("pairs").alias("tied_records")),
    )
    runner_up_records = top_two.filter("candidate_rank = 2").selectExpr(
        "student_id", "match_score", "registry_id AS runner_up_registry_id"
    )
    picks = top_two.filter("candidate_rank = 1").drop("candidate_rank")
    sort_order = [F.desc("match_score"), "student_id"]
    ranked_picks = top_per_key(picks, ["registry_id"], sort_order, 2, "place")
    runner_up_students = ranked_picks.filter("place = 2").selectExpr(
        "registry_id", "match_score", "student_id AS runner_up_student_id"
    )
    tied_students = picks.groupBy("registry_id", "match_score").agg(
        F.count("*").alias("tied_students")
    )
    return (
        ranked_picks.filter("place = 1")
        .join(tied_students, ["registry_id", "match_score"])
        .join(runner_up_students, ["registry_id", "match_score"], "left")
        .join(tied_records, ["student_id", "match_score"])
        .join(runner_up_records, ["student_id", "match_score"], "left")
        .filter("tied_records > 1 OR tied_students > 1")
        .select(
            "student_id",
            "registry_id",
            "match_score",
            "tied_records",
            "tied_students",
            "runner_up_registry_id",
            "runner_up_student_id",
        )
    )


@job
def unmatched_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each unmatched student has no link, and who was linked to their top candidate."""
    matcher = read_matcher(spark, data_dir)
    picks = materialize(matcher.picks())
    links = best_pair_per_key(picks, "registry_id", "student_id").selectExpr(
        "registry_id", "student_id AS winner_student_id", "match_score AS winner_score"
    )
    reason = (
        F.when(F.array_size("terms") == 0, "no_name")
        .when(F.col("registry_id").isNull(), "no_candidate")
        .when(F.col("winner_score") > F.col("match_score"), "lost_on_score")
        .otherwise("lost_on_tie")
    )
    return (
        matcher.left.join(
            lookup(picks, links, ["registry_id"], "inner"), "student_id", "left"
        )
        .filter("student_id IS DISTINCT FROM winner_student_id")
        .select(
            "student_id",
            reason.alias("reason"),
            F.col("registry_id").alias("picked_registry_id"),
            F.col("match_score").alias("picked_score"),
            "winner_student_id",
            "winner_score",
        )
    )


@job
def link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the links from a new matching run against the stored links, without overwriting them."""
    stored_links = read_input(spark, data_dir, "registry_records").dropna(
        subset="student_id"
    )
    record_counts = stored_links.groupBy("student_id").agg(
        F.count("*").alias("records_held")
    )
    new_links = (
        read_matcher(spark, data_dir).links().join(record_counts, "student_id", "left")
    )
    stored_id = F.col("stored_student_id")
    linked_id = F.col("student_id")
    change_kind = (
        F.when(stored_id.isNull(), "new")
        .when(linked_id.isNull(), "not_found")
        .when(stored_id == linked_id, "same")
        .otherwise("different")
    )
    other_record_count = F.zeroifnull("records_held") - stored_id.eqNullSafe(
        linked_id
    ).cast("int")
    return (
        stored_links.selectExpr("registry_id", "student_id AS stored_student_id")
        .join(new_links, "registry_id", "full")
        .select(
            "registry_id",
            stored_id,
            linked_id.alias("linked_student_id"),
            "match_score",
            change_kind.alias("change_kind"),
            other_record_count.alias("other_stored_records"),
        )
    )


@job
def doubtful_staged_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List latest records whose staged student id is unknown or has a name mismatch.

    The registry load accepts any manually entered id that belongs to an existing student, so these
    are the stored links most likely to be wrong. ``suggested_student_id`` is the record's
    best-matching student.
    """
    students = read_input(spark, data_dir, "students")
    staging = read_input(spark, data_dir, "registry_staging")
    records = materialize(latest_versions(staging, "student_id"))
    mismatched = materialize(
        score_claimed_ids(students, records).filter("match_score IS NULL")
    )
    matcher = NameMatcher(students, records.join(mismatched, "registry_id", "semi"))
    suggestions = matcher.right_picks().selectExpr(
        "registry_id",
        "student_id AS suggested_student_id",
        "match_score AS suggested_score",
    )
    return mismatched.selectExpr(
        "registry_id",
        "student_id AS staged_student_id",
        "if(is_student, 'different_name', 'unknown_student') AS problem",
    ).join(suggestions, "registry_id", "left")


@job
def link_audit_sample(
    spark: SparkSession, data_dir: str, per_score: int = 50, seed_word: str = "audit"
) -> DataFrame:
    """Draw a deterministic sample of links, stratified by match score, with sampling weights.

    A link's sampling hash depends only on its two ids and ``seed_word``.
    """
    links = materialize(read_matcher(spark, data_dir).links())
    link_hash = F.sha2(
        F.concat_ws("|", F.lit(seed_word), "student_id", "registry_id"), 256
    )
    sample = top_per_key(
        links, ["match_score"], [link_hash, "student_id"], per_score, "sample_rank"
    )
    # Safe to broadcast: at most seven rows, one per score.
    tier_counts = F.broadcast(
        links.groupBy("match_score").agg(F.count("*").alias("tier_links"))
    )
    weight = F.col("tier_links") / F.least("tier_links", F.lit(per_score))
    return sample.join(tier_counts, "match_score").select(
        *sample.columns, "tier_links", weight.alias("sample_weight")
    )


@job
def namesake_review_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group students and records for review by connected component of perfect matches.

    A student and a record that match only each other need no review and are excluded.
    """
    matcher = read_matcher(spark, data_dir)
    students = matcher.left.filter(CAN_MATCH_PERFECTLY)
    # Students with the same name match the same records, so the lowest id represents the block.
    student_blocks = full_name_blocks(students, "student_id")
    representatives = student_blocks.groupBy("block").agg(
        F.min("student_id").alias("namesake")
    )
    record_blocks = covering_blocks(students, matcher.right).select(
        "registry_id", "block"
    )
    matches = materialize(lookup(record_blocks, representatives, ["block"], "inner"))
    groups = materialize(
        matches.select("block", "namesake")
        .distinct()
        .join(
            connected_components_by_hub(matches, "namesake", ["registry_id"]),
            "namesake",
            "left",
        )
        .selectExpr("block", "coalesce(component, namesake) AS group_id")
    )
    records = matches.groupBy("registry_id").agg(F.min("block").alias("block"))
    nodes = student_blocks.selectExpr(
        "'student' AS side", "student_id AS person_id", "block"
    ).union(
        records.selectExpr("'registry' AS side", "registry_id AS person_id", "block")
    )
    members = materialize(lookup(nodes, groups, ["block"], "inner").drop("block"))
    group_sizes = members.groupBy("group_id").agg(
        F.count_if(F.col("side") == "student").alias("student_count"),
        F.count_if(F.col("side") == "registry").alias("record_count"),
    )
    ambiguous_groups = group_sizes.filter("student_count + record_count > 2")
    return lookup(members, ambiguous_groups, ["group_id"], "inner").select(
        *members.columns, "student_count", "record_count"
    )
