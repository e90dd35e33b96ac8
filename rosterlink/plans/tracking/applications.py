"""Reports on application status, transcripts, applicant counts and GPAs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.admissions import GPA_COLUMNS, REPORT_DATE, APPLICATIONS_STAGING_MAP
from rosterlink.catalog import job
from rosterlink.functions.grades import four_point_gpa_or_null
from rosterlink.functions.literals import create_literal_df
from rosterlink.operators.ranking import number_within
from rosterlink.operators.skew import lookup
from rosterlink.sources.inputs import read_input

# HyperLogLog sketches with 2^14 registers have a standard error below 1%.
_SKETCH_BITS = 14

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


@job
def application_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up application, applicant and decision counts and mean GPA by term and major."""
    admitted, denied = (
        F.count_if(F.col("decision_status") == s) for s in ("Admitted", "Denied")
    )
    group_keys = ["application_term", "application_major"]
    aggregated = (
        read_input(spark, data_dir, "applications")
        .rollup(*group_keys)
        .agg(
            _group_level({0: "major", 1: "term", 3: "all"}),
            F.count("*").alias("application_count"),
            F.count_distinct("student_id").alias("applicant_count"),
            admitted.alias("admitted_count"),
            denied.alias("denied_count"),
            F.count_if("all_transcripts_received").alias("complete_count"),
            F.try_divide(admitted, admitted + denied).alias("admit_rate"),
            F.avg(four_point_gpa_or_null(F.col("cumulative_gpa"))).alias("mean_gpa"),
        )
    )
    return _with_grand_total(aggregated, group_keys)


@job
def missing_transcripts(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """List active applications with missing transcripts, ranked per term by days waiting.

    ``received_elsewhere`` is true if the student's transcripts arrived for another application.
    """
    applications = read_input(spark, data_dir, "applications")
    incomplete = (
        applications.filter("all_transcripts_received IS NOT TRUE")
        .filter("(decision_status IN ('Denied', 'Withdrawn')) IS NOT TRUE")
        .select(
            "student_id",
            "application_term",
            "decision_status",
            F.date_diff(F.lit(report_date), "application_submitted_date").alias(
                "days_waiting"
            ),
        )
    )
    sort_order = [F.desc_nulls_last("days_waiting"), "student_id"]
    queue = number_within(
        incomplete, ["application_term"], sort_order, "queue_position"
    )
    contacts = (
        read_input(spark, data_dir, "students")
        .select("student_id", "email_address")
        .unionByName(
            applications.filter("all_transcripts_received"), allowMissingColumns=True
        )
        .groupBy("student_id")
        .agg(
            F.max("email_address").alias("email_address"),
            F.bool_or("all_transcripts_received").alias("received"),
        )
    )
    return lookup(queue, contacts, ["student_id"]).selectExpr(
        "student_id",
        "application_term",
        "decision_status",
        "email_address",
        "days_waiting",
        "bigint(queue_position) AS queue_position",
        "received IS TRUE AS received_elsewhere",
    )


@job
def approx_applicant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct applicants by term and country across stored and staged applications.

    Each row is added to a single HyperLogLog sketch; totals are computed by merging the sketches.
    """
    group_keys = ["application_term", "country_of_citizenship"]
    staged = APPLICATIONS_STAGING_MAP.project(
        read_input(spark, data_dir, "applicant_staging")
    )
    # Hash the id first so that the sketch also counts empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("student_id"), _SKETCH_BITS)
    aggregated = (
        read_input(spark, data_dir, "applications")
        .unionByName(staged)
        .dropna(subset=["student_id", "application_term"])
        .groupBy(*group_keys)
        .agg(sketch.alias("sketch"))
        .cube(*group_keys)
        .agg(
            _group_level({0: "term_country", 1: "term", 2: "country", 3: "all"}),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "applicant_estimate"
            ),
        )
    )
    return _with_grand_total(aggregated, group_keys)


@job
def approx_gpa_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each GPA column by major, for admitted and denied applications."""
    group_keys = ["application_major", "decision_status"]
    quartiles = F.percentile_approx("gpa", [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)
    return (
        read_input(spark, data_dir, "applications")
        .filter(
            "application_major IS NOT NULL AND decision_status IN ('Admitted', 'Denied')"
        )
        .unpivot(group_keys, list(GPA_COLUMNS), "gpa_kind", "gpa")
        .filter(four_point_gpa_or_null(F.col("gpa")).isNotNull())
        .groupBy(*group_keys, "gpa_kind")
        .agg(
            F.count("*").alias("value_count"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(("q25", "q50", "q75"))
            ),
        )
    )


def _group_level(level_names: dict[int, str]) -> Column:
    """Map ``grouping_id`` to the name of its grouping set."""
    cases = (
        F.when(F.grouping_id() == level_id, name)
        for level_id, name in level_names.items()
    )
    return F.coalesce(*cases).alias("group_level")


def _with_grand_total(aggregated: DataFrame, group_keys: list[str]) -> DataFrame:
    """Ensure the grand total (``all``) row exists, as grouping sets omit it for empty input."""
    placeholder = create_literal_df(
        aggregated.sparkSession, [("all",)], "group_level string"
    )
    metric_dtypes = aggregated.drop("group_level", *group_keys).dtypes
    return (
        aggregated.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("group_level", *group_keys)
        .agg(*(F.max(name).alias(name) for name, _ in metric_dtypes))
        .fillna({name: 0 for name, data_type in metric_dtypes if data_type == "bigint"})
    )
