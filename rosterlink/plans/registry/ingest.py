"""Ingestion of the registry's raw CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlink.catalog import job
from rosterlink.operators.constraints import accepted, refused
from rosterlink.session import run_concurrently
from rosterlink.sources.csv_lines import parse_csv_lines
from rosterlink.sources.inputs import read_input
from rosterlink.sources.scratch import ScratchScope, materialize
from rosterlink.sources.tables import Table
from rosterlink.sources.warehouse import Warehouse

# The accepted CSV header names for each staging column.
EXPORT_TITLES = {
    "registry_id": ["registry_id"],
    "student_id": ["student_id"],
    "surname_primary_name": ["surname_primary_name"],
    "given_name": ["given_name"],
    "class_of_admission": ["class_of_admission"],
    "program_start_date": ["program_start_date"],
    "program_end_date": ["program_end_date"],
    "status": ["status", "current_status"],
    "last_status_change": ["last_status_change"],
}


@job
def ingest_registry_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw registry CSV files, in any column order, and append them to a staging table.

    Malformed lines go to ``quarantine/registry_exports``. Previously ingested lines are skipped.
    """
    warehouse = Warehouse(spark, output_dir)
    lines = read_input(spark, data_dir, "registry_export_lines")
    with ScratchScope(spark):
        parsed = materialize(parse_csv_lines(lines, EXPORT_TITLES))
        valid = accepted(parsed).drop("line")
        malformed = refused(parsed).drop(*EXPORT_TITLES)
        staging_table = warehouse.table("registry_exports", valid.schema)
        run_concurrently(
            spark,
            lambda: _append_new_lines(staging_table, valid),
            lambda: _append_new_lines(
                warehouse.quarantine("registry_exports"), malformed
            ),
        )
    return staging_table.read()


def _append_new_lines(table: Table, lines: DataFrame) -> None:
    if table.exists():
        lines = lines.join(table.read(), ["file_id", "line_no"], "anti")
    table.append(lines)
