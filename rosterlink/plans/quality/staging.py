"""Data quality reports on staging: column profiles, distinct applicants and missing ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.admissions import STUDENTS_STAGING_MAP
from rosterlink.catalog import job
from rosterlink.functions.names import build_terms_key, word_tokens
from rosterlink.functions.text import normalize_email
from rosterlink.operators.matching import HAS_BOTH_NAMES, covering_blocks, name_terms
from rosterlink.operators.profiling import profile_text_columns
from rosterlink.operators.skew import lookup
from rosterlink.sources.inputs import read_input
from rosterlink.sources.scratch import materialize, materialize_all


@job
def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, padding, cardinality and max length of each staging text column."""
    applicant_profile, registry_profile = (
        profile_text_columns(read_input(spark, data_dir, table)).select(
            F.lit(table).alias("source_table"), "*"
        )
        for table in ("applicant_staging", "registry_staging")
    )
    return applicant_profile.unionByName(registry_profile)


@job
def distinct_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged applicants to one row per student id and distinct set of attributes."""
    applicants = STUDENTS_STAGING_MAP.project(
        read_input(spark, data_dir, "applicant_staging")
    )
    variants = materialize(
        applicants.dropna(subset="student_id")
        .groupBy(*applicants.columns)
        .agg(F.count("*").alias("staged_rows"))
    )
    variant_counts = variants.groupBy("student_id").agg(
        F.count("*").alias("variant_count")
    )
    return lookup(variants, variant_counts, ["student_id"], "inner")


@job
def recover_missing_school_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose an existing student id for each staged application with a null ``school_id``.

    A candidate's name must contain every token of the staged name in the corresponding field.
    A candidate is proposed if it is the only one with the staged email or, failing that, the only
    one overall.
    """
    missing_id_rows = (
        read_input(spark, data_dir, "applicant_staging")
        .filter("school_id IS NULL")
        .withColumn("email", normalize_email(F.col("email_email_address")))
    )
    students = read_input(spark, data_dir, "students").withColumn(
        "email", normalize_email(F.col("email_address"))
    )
    applicants, students = materialize_all(
        name_terms(missing_id_rows, "source_row", "email", tokenizer=word_tokens)
        .withColumn(
            "block", F.when(F.expr(HAS_BOTH_NAMES), build_terms_key(F.col("terms")))
        )
        .distinct(),
        name_terms(students, "student_id", "email", tokenizer=word_tokens),
    )
    blocks = applicants.select("block").distinct()
    matches = materialize(
        lookup(covering_blocks(applicants, students), blocks, ["block"], "semi")
    )

    def count_candidates(match_kind: str, *keys: str) -> DataFrame:
        return matches.groupBy(*keys).agg(
            F.count("*").alias(f"{match_kind}_candidates"),
            F.when(F.count("*") == 1, F.min("student_id")).alias(
                f"only_by_{match_kind}"
            ),
        )

    with_name_counts = lookup(applicants, count_candidates("name", "block"), ["block"])
    email_counts = count_candidates("email", "block", "email")
    return lookup(with_name_counts, email_counts, ["block", "email"]).select(
        "source_row",
        F.zeroifnull("name_candidates").alias("name_candidates"),
        F.zeroifnull("email_candidates").alias("email_candidates"),
        F.coalesce("only_by_email", "only_by_name").alias("proposed_student_id"),
    )
