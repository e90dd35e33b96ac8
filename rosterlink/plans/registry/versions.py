"""Cleanse staged registry versions and select the latest version of each record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.admissions import LATEST_REGISTRY, LATEST_REGISTRY_STAGING_MAP
from rosterlink.catalog import job
from rosterlink.operators.constraints import (
    refused,
    validate_staging,
    cast_and_validate_rows,
    filter_valid_rows,
)
from rosterlink.operators.ranking import max_row_per_key, number_rows
from rosterlink.operators.versions import Versioning
from rosterlink.sources.inputs import read_input
from rosterlink.sources.quarantine import ValidatedWrite
from rosterlink.sources.scratch import materialize
from rosterlink.sources.warehouse import Warehouse

VERSIONING = Versioning(
    key="registry_id",
    recency=("last_status_change", "program_start_date"),
    arrival="source_row",
)


def invalid_versions(staging: DataFrame) -> DataFrame:
    """Return staged rows with a null id, overlong string or unparseable date, with the reason."""
    return refused(validate_staging(staging, LATEST_REGISTRY_STAGING_MAP))


def valid_versions(staging: DataFrame, *extra_columns: str) -> DataFrame:
    """Return valid staged rows, renamed, trimmed and cast, passing ``extra_columns`` through."""
    return filter_valid_rows(
        LATEST_REGISTRY_STAGING_MAP.project(staging, "source_row", *extra_columns),
        LATEST_REGISTRY,
    )


def latest_versions(staging: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest valid version of each record."""
    return VERSIONING.latest(valid_versions(staging, *extra_columns)).drop("source_row")


def read_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return :func:`latest_versions` of the staging data in ``data_dir``, without writing."""
    return latest_versions(read_input(spark, data_dir, "registry_staging"))


def write_snapshot(
    warehouse: Warehouse, staging: DataFrame, label: str | None = None
) -> DataFrame:
    """Write the ``latest_registry`` table and quarantine the invalid versions.

    Staging is scanned once, and each output row is written once.
    """
    table = warehouse.keyed(LATEST_REGISTRY)
    with ValidatedWrite(
        _get_latest_and_invalid_versions(staging), F.col("invalid"), table
    ) as writer:
        writer.refuse(warehouse.quarantine("registry_versions"), "snapshot", label)
        return writer.accept("snapshot", label)


@job
def cleanse_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all valid staged registry versions, renamed, trimmed and cast.

    Invalid rows go to ``quarantine/registry_versions`` with their rejection reason.
    """
    staging = read_input(spark, data_dir, "registry_staging")
    Warehouse(spark, output_dir).quarantine("registry_versions").replace(
        invalid_versions(staging)
    )
    return valid_versions(staging)


@job
def flag_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign valid versions a gapless ``record_id`` and set ``is_latest`` on one per record."""
    versions = materialize(
        valid_versions(read_input(spark, data_dir, "registry_staging"))
    )
    flagged = VERSIONING.flag_latest(versions, "is_latest")
    return number_rows(flagged, ["source_row"], "record_id").select(
        "record_id", *flagged.columns
    )


@job
def latest_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest valid version of each registry record to a keyed table.

    Versions are ranked by latest status change, then latest program start, then earliest arrival.
    """
    staging = read_input(spark, data_dir, "registry_staging")
    return write_snapshot(Warehouse(spark, output_dir), staging)


def _get_latest_and_invalid_versions(staging: DataFrame) -> DataFrame:
    """Return :func:`latest_versions` plus each invalid version, nested in an ``invalid`` struct."""
    with_raw_row = staging.withColumn("staged", F.struct(*staging.columns))
    projected = LATEST_REGISTRY_STAGING_MAP.project(
        with_raw_row, "source_row", "staged"
    )
    validated = cast_and_validate_rows(
        projected, LATEST_REGISTRY, LATEST_REGISTRY_STAGING_MAP.renames
    )
    invalid_row = F.expr("if(reason IS NULL, NULL, struct(staged.*, reason))")
    # Give each invalid row its own grouping key, so deduplication neither drops it nor lets it
    # replace a valid version.
    keyed = validated.withColumns(
        {"invalid": invalid_row, "apart": invalid_row["source_row"]}
    )
    return max_row_per_key(
        keyed.drop("staged", "reason"), [VERSIONING.key, "apart"], [VERSIONING.rank()]
    ).drop("apart")
