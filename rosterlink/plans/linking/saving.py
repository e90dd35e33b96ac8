"""Write links to the keyed registry table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlink.admissions import REGISTRY_RECORDS, STUDENTS
from rosterlink.catalog import job
from rosterlink.operators.constraints import require_no_violations, validate_constraints
from rosterlink.operators.loading import replace_rows, with_merge_actions
from rosterlink.plans.linking.pairs import read_students_and_records
from rosterlink.plans.linking.reports import Linkage, read_linkage
from rosterlink.sources.scratch import ScratchScope, materialize
from rosterlink.sources.tables import KeyedTable
from rosterlink.sources.warehouse import Warehouse

# Skip length checks: records were checked during cleansing, and existing student ids are used as is.
_KEY_CONSTRAINTS_SPEC = REGISTRY_RECORDS.without_limits()


def append_links(table: KeyedTable, linkage: Linkage) -> DataFrame:
    """Append the linked records, or raise without appending if any of them already exists."""
    return table.append(build_validated_registry_rows(linkage, table.read_or_empty()))


def replace_links(
    table: KeyedTable, linkage: Linkage, label: str | None = None
) -> DataFrame:
    """Upsert the linked records, and return the table with each row's ``merge_action``.

    Only new or changed records are written.
    """
    merged = materialize(
        replace_rows(
            table.read(before=label), build_validated_registry_rows(linkage), table.spec
        )
    )
    table.upsert(merged.filter("is_changed"), label)
    return with_merge_actions(table.read(), merged, table.spec, "kept")


def build_validated_registry_rows(
    linkage: Linkage, existing: DataFrame | None = None
) -> DataFrame:
    """Convert the links to registry rows, raising on a primary key or foreign key violation."""
    registry_rows = materialize(
        linkage.linked_records().select(*REGISTRY_RECORDS.column_names)
    )
    validated = validate_constraints(
        registry_rows,
        _KEY_CONSTRAINTS_SPEC,
        existing,
        {STUDENTS.name: linkage.students},
    )
    require_no_violations(validated, REGISTRY_RECORDS.name)
    return registry_rows


@job
def write_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the links to the registry table, which starts empty, and return it.

    The entire append is rejected if any of the records already exists in the table.
    """
    table = Warehouse(spark, output_dir).keyed(REGISTRY_RECORDS)
    with ScratchScope(spark):
        append_links(table, read_linkage(spark, data_dir))
    return table.read()


@job
def upsert_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the links into the registry table, and return it with each row's ``merge_action``.

    A linked record fully replaces its existing row; other rows are kept. Only changed rows are
    added on disk, so upserting the same links again writes nothing.
    """
    table = Warehouse(spark, output_dir).seeded(REGISTRY_RECORDS, data_dir)
    return replace_links(table, read_linkage(spark, data_dir))


@job
def incremental_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str = "first",
) -> DataFrame:
    """Match only the unlinked students and records, then save and return the new links.

    A retry with the same ``run_id`` is idempotent: it returns the same links and saves nothing
    more. A new ``run_id`` matches the students and records that are unlinked at that point.
    """
    table = Warehouse(spark, output_dir).seeded(REGISTRY_RECORDS, data_dir)
    label = f"{run_id}.incremental"
    existing_links = table.read(before=label).dropna(subset="student_id")
    students, records = read_students_and_records(spark, data_dir)
    with ScratchScope(spark) as scope:
        linkage = Linkage.of(
            students.join(
                existing_links.select("student_id").distinct(), "student_id", "anti"
            ),
            records.join(existing_links, "registry_id", "anti"),
        )
        replace_links(table, linkage, label)
        return scope.keep(linkage.links)
