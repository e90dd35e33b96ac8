"""Funnel report for international applications, from submission to active visa status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.catalog import job
from rosterlink.operators.skew import lookup
from rosterlink.plans.registry.history import status_periods
from rosterlink.sources.inputs import read_input


@job
def international_intake_funnel(
    spark: SparkSession, data_dir: str, within_days: int = 365
) -> DataFrame:
    """Count the international applications that reach each funnel stage, by term and country.

    The stages are admission, a stored registry record, and an Active period on such a record that
    starts at most ``within_days`` after submission. ``yield_rate`` is the ratio of active to
    admitted, and ``median_wait_days`` is the exact median of the days until the first such period.
    """
    activations_df = (
        status_periods(read_input(spark, data_dir, "registry_staging"))
        .filter("current_status = 'Active'")
        .select("registry_id", "valid_from")
    )
    # Aggregation state is bounded: each student's set holds at most one entry per calendar day,
    # and within_days limits the distinct values in the median's histogram.
    activation_dates_df = (
        read_input(spark, data_dir, "registry_records")
        .dropna(subset="student_id")
        .join(activations_df, "registry_id", "left")
        .groupBy("student_id")
        .agg(F.collect_set("valid_from").alias("active_days"))
    )
    applications_df = read_input(spark, data_dir, "applications")
    international_df = applications_df.filter("citizenship_status = 'International'")
    is_admitted = F.col("decision_status") == "Admitted"
    wait_days = F.transform(
        "active_days", lambda day: F.date_diff(day, "application_submitted_date")
    )
    min_wait_days = F.array_min(
        F.filter(wait_days, lambda days: days.between(0, within_days))
    )
    return (
        lookup(international_df, activation_dates_df, ["student_id"])
        .withColumn("wait", F.when(is_admitted, min_wait_days))
        .groupBy("application_term", "country_of_citizenship")
        .agg(
            F.count("*").alias("applied_count"),
            F.count_if(is_admitted).alias("admitted_count"),
            F.count_if(is_admitted & F.col("active_days").isNotNull()).alias(
                "recorded_count"
            ),
            F.count("wait").alias("active_count"),
            F.try_divide(F.count("wait"), F.count_if(is_admitted)).alias("yield_rate"),
            F.median("wait").alias("median_wait_days"),
        )
    )
