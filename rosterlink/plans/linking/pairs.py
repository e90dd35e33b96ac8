"""Individual name matching stages: tokenization, candidate pairs, scoring and best candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.catalog import job
from rosterlink.functions.names import exact_tokens
from rosterlink.functions.scoring import match_type
from rosterlink.operators.matching import LinkSpec, NameMatcher
from rosterlink.plans.registry.versions import read_latest
from rosterlink.sources.inputs import read_input


def read_students_and_records(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the students and the latest version of each registry record."""
    return read_input(spark, data_dir, "students"), read_latest(spark, data_dir)


def read_matcher(
    spark: SparkSession, data_dir: str, spec: LinkSpec = LinkSpec()
) -> NameMatcher:
    return NameMatcher(*read_students_and_records(spark, data_dir), spec)


def with_match_type(pairs: DataFrame) -> DataFrame:
    """Select both ids and ``match_score``, and add the ``match_type`` derived from the score."""
    match_type_col = match_type(F.col("match_score")).alias("match_type")
    return pairs.select("student_id", "registry_id", "match_score", match_type_col)


@job
def name_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person, name field and distinct token, for students and latest records."""
    students, records = read_students_and_records(spark, data_dir)
    stack_expr = (
        "stack(2, 'last', last_name, 'first', first_name) AS (name_field, name)"
    )
    names = students.selectExpr(
        "'student' AS side", "student_id AS person_id", stack_expr
    ).unionByName(
        records.selectExpr("'registry' AS side", "registry_id AS person_id", stack_expr)
    )
    return (
        names.withColumn("tokens", exact_tokens(F.col("name")))
        .withColumn("token", F.explode(F.array_distinct("tokens")))
        .selectExpr(
            "side",
            "person_id",
            "name_field",
            "token",
            "size(tokens) - size(array_remove(tokens, token)) AS occurrences",
            "size(tokens) AS name_tokens",
        )
    )


@job
def candidate_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token overlap features for every student-record pair that shares a name token.

    The result grows faster than the inputs; use ``approx_candidate_count`` to estimate its size.
    """
    return read_matcher(spark, data_dir).pair_features()


@job
def scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate pair with its match score and match type."""
    return with_match_type(read_matcher(spark, data_dir).scored_pairs())


@job
def best_candidate_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's best-scoring record; several students may share the same one."""
    return with_match_type(read_matcher(spark, data_dir).picks())
