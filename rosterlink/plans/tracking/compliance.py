"""Compliance reports that join applications to visa records."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.admissions import REPORT_DATE
from rosterlink.catalog import job
from rosterlink.operators.skew import lookup
from rosterlink.operators.temporal import overlapping_periods, period_as_of
from rosterlink.plans.linking.pairs import read_matcher
from rosterlink.plans.linking.reports import read_linkage
from rosterlink.plans.registry.history import status_periods
from rosterlink.session import run_concurrently
from rosterlink.sources.inputs import read_input
from rosterlink.sources.scratch import materialize


@job
def student_tracking_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each student's applications and the visa status of their name-matched record."""
    linkage = read_linkage(spark, data_dir)
    submitted_date = F.col("application_submitted_date")
    sort_key = F.struct(
        submitted_date.isNull(), -F.unix_date(submitted_date), "application_term"
    )
    details = F.struct(
        "application_term", "decision_status", "all_transcripts_received"
    )
    application_summary_df = (
        read_input(spark, data_dir, "applications")
        .groupBy("student_id")
        .agg(
            F.count("*").alias("applications"),
            F.count_if(F.col("decision_status") == "Admitted").alias("admissions"),
            F.min_by(details, sort_key).alias("latest"),
        )
    )
    return (
        linkage.students.join(application_summary_df, "student_id", "left")
        .join(linkage.linked_records(), "student_id", "left")
        .selectExpr(
            "student_id",
            "zeroifnull(applications) AS application_count",
            "zeroifnull(admissions) AS admitted_count",
            "latest.application_term AS latest_term",
            "latest.decision_status AS latest_decision",
            "latest.all_transcripts_received AS transcripts_received",
            "registry_id",
            "match_score",
            "class_of_admission",
            "current_status",
            "program_end_date",
        )
    )


@job
def compliance_exceptions(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return compliance exceptions based on the stored student-to-record links.

    Flags admitted international students without a registry record, active records whose
    student was never admitted, and active records whose program ended before the report date.
    """
    records_df = read_input(spark, data_dir, "registry_records")
    active_df = records_df.filter("current_status = 'Active'")
    admitted_df = read_input(spark, data_dir, "applications").filter(
        "decision_status = 'Admitted'"
    )

    def to_exceptions(
        df: DataFrame, kind: str, subject_col: str, since_col: str
    ) -> DataFrame:
        return df.select(
            F.lit(kind).alias("exception_kind"),
            F.col(subject_col).alias("subject_id"),
            "student_id",
            F.col(since_col).alias("since_date"),
        )

    no_record_df = (
        admitted_df.filter("citizenship_status = 'International'")
        .groupBy("student_id")
        .agg(F.min("application_submitted_date").alias("first_applied"))
        .join(records_df.select("student_id").distinct(), "student_id", "anti")
    )
    no_admission_df = lookup(
        active_df.dropna(subset="student_id"),
        admitted_df.select("student_id").distinct(),
        ["student_id"],
        "anti",
    )
    expired_df = active_df.filter(F.col("program_end_date") < report_date)
    exception_dfs = [
        to_exceptions(
            no_record_df, "admitted_without_record", "student_id", "first_applied"
        ),
        to_exceptions(
            no_admission_df,
            "active_without_admission",
            "registry_id",
            "last_status_change",
        ),
        to_exceptions(expired_df, "active_past_end", "registry_id", "program_end_date"),
    ]
    return reduce(DataFrame.unionByName, exception_dfs)


@job
def overlapping_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's stored record pairs with overlapping programs, and the overlap days."""
    records_df = read_input(spark, data_dir, "registry_records")
    overlaps_df = overlapping_periods(
        records_df,
        "student_id",
        "registry_id",
        "program_start_date",
        "program_end_date",
    )
    return overlaps_df.withColumn(
        "overlap_days", F.date_diff("overlap_end", "overlap_start") + 1
    )


@job
def registry_status_at_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application with the student's visa status as of the submission date."""

    def build_linked_applications() -> DataFrame:
        applications_df = read_input(spark, data_dir, "applications").select(
            "student_id", "application_term", "application_submitted_date"
        )
        links_df = read_matcher(spark, data_dir).links().drop("match_score")
        return materialize(lookup(applications_df, links_df, ["student_id"]))

    def build_status_history() -> DataFrame:
        return materialize(
            status_periods(read_input(spark, data_dir, "registry_staging"))
        )

    linked_df, history_df = run_concurrently(
        spark, build_linked_applications, build_status_history
    )
    return period_as_of(
        linked_df, history_df, "registry_id", "application_submitted_date"
    ).selectExpr(
        *linked_df.columns,
        "period.current_status AS status_at_submission",
        "period.valid_from AS status_since",
    )
