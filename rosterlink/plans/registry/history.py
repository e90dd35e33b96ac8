"""Status history of registry records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlink.catalog import job
from rosterlink.operators.temporal import count_at_month_ends
from rosterlink.plans.registry.versions import VERSIONING, valid_versions
from rosterlink.sources.inputs import read_input
from rosterlink.sources.warehouse import Warehouse


def status_periods(staging: DataFrame) -> DataFrame:
    """Collapse each record's consecutive versions with the same status into validity periods.

    Late-arriving versions are ordered by their effective dates.
    """
    return VERSIONING.periods(
        valid_versions(staging), "current_status", "previous_status"
    )


@job
def registry_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history table with one row per record and status period."""
    periods = status_periods(read_input(spark, data_dir, "registry_staging"))
    return (
        Warehouse(spark, output_dir).table("registry_status_history").replace(periods)
    )


@job
def monthly_registry_headcount(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2020, 1, 1),
    last_month: date = date(2025, 12, 1),
) -> DataFrame:
    """Count the records in each status at each month end, and how many are new to that status."""
    periods = status_periods(read_input(spark, data_dir, "registry_staging"))
    return count_at_month_ends(periods, "current_status", first_month, last_month)


@job
def registry_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between statuses and compute the mean time spent in the new status.

    Useful for spotting invalid transitions, such as from Terminated back to Active.
    ``mean_days_held`` covers closed periods only; open periods are counted in ``still_held``.
    """
    periods = status_periods(read_input(spark, data_dir, "registry_staging"))
    period_number = F.row_number().over(
        Window.partitionBy("registry_id").orderBy("valid_from")
    )
    return (
        periods.withColumn("place", period_number)
        .filter("place > 1")
        .groupBy("previous_status", "current_status")
        .agg(
            F.count("*").alias("transition_count"),
            F.count_if(F.col("valid_to").isNull()).alias("still_held"),
            F.avg(F.date_diff("valid_to", "valid_from")).alias("mean_days_held"),
        )
    )
