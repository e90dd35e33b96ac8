"""Detect and consolidate likely duplicates in the students table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.catalog import job
from rosterlink.functions.names import word_tokens
from rosterlink.functions.text import normalize_email
from rosterlink.operators.components import connected_components_by_hub
from rosterlink.operators.matching import (
    HAS_BOTH_NAMES,
    covering_blocks,
    name_terms,
    full_name_blocks,
)
from rosterlink.operators.skew import lookup, skew_join
from rosterlink.sources.inputs import read_input
from rosterlink.sources.scratch import materialize


@job
def duplicate_student_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find student pairs where one name contains all tokens of the other, and flag matching fields.

    Returns one row per pair; ``student_identity_clusters`` returns one row per student.
    """
    students = materialize(
        name_terms(
            _read_student_contacts(spark, data_dir),
            "student_id",
            "email",
            "phone",
            tokenizer=word_tokens,
        )
    ).filter(HAS_BOTH_NAMES)
    student = F.struct(
        "student_id", "email", "phone", F.array_size("terms").alias("size")
    )
    subset_blocks = full_name_blocks(students.withColumn("one", student), "one")
    superset_blocks = covering_blocks(students, students).select(
        "block", student.alias("other")
    )
    return (
        skew_join(subset_blocks, superset_blocks, ["block"])
        .filter("one.size < other.size OR one.student_id < other.student_id")
        .selectExpr(
            "least(one.student_id, other.student_id) AS student_id",
            "greatest(one.student_id, other.student_id) AS other_student_id",
            "one.size = other.size AS same_tokens",
            "(one.email = other.email) IS TRUE AS same_email",
            "(one.phone = other.phone) IS TRUE AS same_phone",
        )
    )


@job
def student_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster student ids that are transitively linked by a shared contact and first-name token.

    The first name separates siblings who share a phone and clients who share an agency's email.
    """
    students = _read_student_contacts(spark, data_dir)
    match_keys = (
        students.withColumn("word", F.explode(word_tokens(F.col("first_name"))))
        .unpivot(["student_id", "word"], ["email", "phone"], "kind", "contact")
        .dropna(subset="contact")
    )
    components = connected_components_by_hub(
        match_keys, "student_id", ["word", "kind", "contact"]
    )
    member_counts = components.groupBy(F.col("component").alias("cluster_id")).count()
    clustered = students.join(components, "student_id", "left").selectExpr(
        "student_id", "coalesce(component, student_id) AS cluster_id"
    )
    # Add 1 for the root (lowest id), which components omits. A singleton cluster has only its root.
    return lookup(clustered, member_counts, ["cluster_id"]).selectExpr(
        "student_id", "cluster_id", "zeroifnull(count) + 1 AS cluster_size"
    )


@job
def consolidated_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose one golden record for each multi-id cluster from ``student_identity_clusters``.

    The id with the most recent application survives. Each name, the email and the phone come from
    the most recent applicant with a non-blank value; ties are broken by the lowest id.
    """
    clusters = student_identity_clusters(spark, data_dir).filter("cluster_size > 1")
    application_stats = (
        read_input(spark, data_dir, "applications")
        .groupBy("student_id")
        .agg(
            F.count("*").alias("applied"),
            F.max("application_submitted_date").alias("latest"),
        )
    )
    precedence = F.expr("struct(latest IS NULL, -unix_date(latest), student_id)")

    def first_non_blank(value_col: str, check_col: str | None = None) -> Column:
        is_non_blank = F.trim(check_col or value_col) != ""
        return F.min_by(value_col, F.when(is_non_blank, precedence)).alias(value_col)

    return (
        clusters.join(_read_student_contacts(spark, data_dir), "student_id")
        .join(application_stats, "student_id", "left")
        .groupBy("cluster_id", "cluster_size")
        .agg(
            F.min_by("student_id", precedence).alias("surviving_student_id"),
            *map(first_non_blank, ("first_name", "last_name", "email_address")),
            first_non_blank("phone_cell_country_code", "phone"),
            first_non_blank("phone_cell_number", "phone"),
            F.sum(F.zeroifnull("applied")).alias("application_count"),
        )
    )


def _read_student_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read students with normalized ``email`` and ``phone`` columns, each null if incomplete."""
    phone = F.concat("phone_cell_country_code", F.lit(" "), "phone_cell_number")
    return read_input(spark, data_dir, "students").withColumns(
        {"email": normalize_email(F.col("email_address")), "phone": phone}
    )
