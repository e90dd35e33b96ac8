"""Upsert staged rows, for feeds that resend a key whenever its data changes.

Only new or changed rows are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.admissions import (
    APPLICATIONS,
    REGISTRY_RECORDS,
    APPLICATIONS_STAGING_MAP,
    STUDENTS_STAGING_MAP,
    STUDENTS,
)
from rosterlink.catalog import job
from rosterlink.operators.constraints import accepted, refused, validate_staging
from rosterlink.operators.loading import (
    ConflictResolver,
    merge_rows,
    with_merge_actions,
)
from rosterlink.operators.ranking import max_row_per_key
from rosterlink.plans.registry.versions import (
    VERSIONING,
    invalid_versions,
    latest_versions,
)
from rosterlink.session import run_concurrently
from rosterlink.sources.inputs import read_input
from rosterlink.sources.scratch import materialize
from rosterlink.sources.warehouse import Warehouse
from rosterlink.specs import TableSpec

# Order by export time first, so a late-arriving older export never outranks a newer one.
_EXPORT_ORDER = ("exported_at", "source_row")


@job
def merge_students(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert students, setting each column to its latest non-null value.

    A null never overwrites a value, and the two phone columns are updated together. Returns the
    table with each row's ``merge_action``.
    """
    return _merge_students(Warehouse(spark, output_dir), data_dir)


@job
def merge_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the students, then upsert the latest exported version of each application.

    Returns the applications table with each row's ``merge_action``.
    """
    warehouse = Warehouse(spark, output_dir)
    _merge_students(warehouse, data_dir)
    staging = read_input(spark, data_dir, "applicant_staging")
    # Validate the student columns too: a rejected student would leave an orphaned application.
    validated = validate_staging(
        staging, STUDENTS_STAGING_MAP, APPLICATIONS_STAGING_MAP
    )
    versions = APPLICATIONS_STAGING_MAP.project(accepted(validated), *_EXPORT_ORDER)
    latest = max_row_per_key(versions, APPLICATIONS.key, _EXPORT_ORDER)
    return _merge(warehouse, data_dir, APPLICATIONS, latest, refused(validated))


@job
def merge_registry_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest staged version of each record, if it is newer than the existing one.

    Existing links are preserved. Returns the registry table with each row's ``merge_action``.
    """

    def take_newer_preserving_link(existing: Column, staged: Column) -> Column:
        staged_with_link = staged.withField("student_id", existing["student_id"])
        use_staged = existing.isNull() | VERSIONING.is_newer(staged, existing)
        return F.when(use_staged, staged_with_link).otherwise(existing)

    staging = read_input(spark, data_dir, "registry_staging")
    return _merge(
        Warehouse(spark, output_dir),
        data_dir,
        REGISTRY_RECORDS,
        latest_versions(staging).withColumn("student_id", F.lit(None).cast("string")),
        invalid_versions(staging),
        take_newer_preserving_link,
    )


def _merge_students(warehouse: Warehouse, data_dir: str) -> DataFrame:
    def get_null_check_column(column: str) -> str:
        """Return the column that must be non-null for a row's value of ``column`` to be used."""
        return "phone_cell_number" if column == "phone_cell_country_code" else column

    def get_latest_non_null(column: str) -> Column:
        order_key = F.when(
            F.col(get_null_check_column(column)).isNotNull(), F.struct(*_EXPORT_ORDER)
        )
        return F.max_by(column, order_key).alias(column)

    def coalesce_with_existing(existing: Column, staged: Column) -> Column:
        return F.struct(
            *(
                F.nvl2(
                    staged[get_null_check_column(column)],
                    staged[column],
                    existing[column],
                ).alias(column)
                for column in STUDENTS.value_names
            )
        )

    staging = read_input(warehouse.spark, data_dir, "applicant_staging")
    validated = validate_staging(staging, STUDENTS_STAGING_MAP)
    latest_values = (
        STUDENTS_STAGING_MAP.project(accepted(validated), *_EXPORT_ORDER)
        .groupBy(*STUDENTS.key)
        .agg(*map(get_latest_non_null, STUDENTS.value_names))
    )
    return _merge(
        warehouse,
        data_dir,
        STUDENTS,
        latest_values,
        refused(validated),
        coalesce_with_existing,
    )


def _merge(
    warehouse: Warehouse,
    data_dir: str,
    spec: TableSpec,
    incoming: DataFrame,
    invalid_rows: DataFrame,
    resolver: ConflictResolver | None = None,
) -> DataFrame:
    def upsert() -> DataFrame:
        table = warehouse.seeded(spec, data_dir)
        merged = materialize(merge_rows(table.read(), incoming, spec, resolver))
        table.upsert(merged.filter("is_changed"))
        return with_merge_actions(table.read(), merged, spec, "unchanged")

    quarantine = warehouse.quarantine(f"merge_{spec.name}")
    merged, _ = run_concurrently(
        warehouse.spark, upsert, lambda: quarantine.replace(invalid_rows)
    )
    return merged
