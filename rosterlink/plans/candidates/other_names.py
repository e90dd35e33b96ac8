"""Find registry records that match a student perfectly under a swapped or former name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.admissions import PLACEHOLDER_REGISTRY_ID
from rosterlink.catalog import job
from rosterlink.functions.names import swap_name_fields
from rosterlink.operators.matching import (
    CAN_MATCH_PERFECTLY,
    LinkSpec,
    covering_blocks,
    name_terms,
    full_name_blocks,
)
from rosterlink.operators.skew import lookup, skew_join
from rosterlink.plans.linking.pairs import read_matcher
from rosterlink.plans.registry.versions import VERSIONING, valid_versions
from rosterlink.session import run_concurrently
from rosterlink.sources.inputs import read_input
from rosterlink.sources.scratch import materialize, materialize_all


@job
def swapped_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs that match perfectly only when the record's first and last names are swapped.

    Each pair includes the student's current link, if any.
    """
    matcher = read_matcher(spark, data_dir)
    students = matcher.left.filter(CAN_MATCH_PERFECTLY)

    def build_student_blocks() -> DataFrame:
        links = matcher.links().toDF("student_id", "linked_registry_id", "linked_score")
        return materialize(
            full_name_blocks(students, "student_id").join(links, "student_id", "left")
        )

    def build_swapped_blocks() -> DataFrame:
        swapped = matcher.right.withColumns(
            {"own_terms": F.col("terms"), "terms": swap_name_fields(F.col("terms"))}
        )
        record_blocks = covering_blocks(students, swapped).filter(
            _is_partial_block_match("own_terms")
        )
        return materialize(record_blocks.select("registry_id", "block"))

    pairs = skew_join(
        *run_concurrently(spark, build_student_blocks, build_swapped_blocks), ["block"]
    )
    return pairs.select(
        "student_id", "registry_id", "linked_registry_id", "linked_score"
    )


@job
def former_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students who perfectly match an earlier version of a record, but not its latest one."""
    staging = read_input(spark, data_dir, "registry_staging")
    versions = valid_versions(
        staging.filter(F.col("registry_id") != PLACEHOLDER_REGISTRY_ID)
    )
    students, name_history = materialize_all(
        name_terms(read_input(spark, data_dir, "students"), "student_id"),
        name_terms(versions, VERSIONING.key, *VERSIONING.recency, VERSIONING.arrival)
        .groupBy("registry_id", "terms")
        .agg(
            F.count("*").alias("versions"),
            F.max("last_status_change").alias("last_change"),
            F.max(VERSIONING.rank()).alias("rank"),
        ),
    )
    students = students.filter(CAN_MATCH_PERFECTLY)
    renamed = (
        name_history.groupBy("registry_id")
        .agg(
            F.max_by("terms", "rank").alias("latest_terms"), F.count("*").alias("names")
        )
        .filter("names > 1")
    )
    former_names = materialize(
        lookup(name_history, renamed, ["registry_id"], "inner").filter(
            "terms != latest_terms"
        )
    )
    record_blocks = materialize(
        covering_blocks(students, former_names)
        .filter(_is_partial_block_match("latest_terms"))
        .groupBy("block", "registry_id", "latest_terms")
        .agg(
            F.sum("versions").alias("matching_versions"),
            F.max("last_change").alias("last_matching_change"),
        )
    )
    return skew_join(
        full_name_blocks(students, *students.columns), record_blocks, ["block"]
    ).select(
        "student_id",
        "registry_id",
        "matching_versions",
        "last_matching_change",
        LinkSpec().score_against(F.col("latest_terms")).alias("latest_score"),
    )


def _is_partial_block_match(terms_col: str) -> Column:
    """Check whether ``terms_col`` lacks any term of the blocking key (a student's full name)."""
    return F.array_size(F.array_except(F.split("block", " "), terms_col)) > 0
