"""Delete students whose retention period has expired, cascading to the rows that reference them."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.admissions import INPUT_SCHEMAS, KEYED_TABLES
from rosterlink.catalog import job
from rosterlink.functions.literals import create_literal_df
from rosterlink.operators.constraints import require_no_violations
from rosterlink.operators.skew import lookup
from rosterlink.sources.inputs import read_input
from rosterlink.sources.scratch import ScratchScope, materialize
from rosterlink.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

# The tables to purge, children first, and the id columns that select the rows to delete.
_DELETE_KEYS_BY_TABLE = {
    "match_reviews": ("student_id", "registry_id"),
    "registry_staging": ("registry_id",),
    "applications": ("student_id",),
    "registry_records": ("student_id",),
    "students": ("student_id",),
}
_COUNT_COLUMNS = (
    "deleted_applications",
    "deleted_records",
    "deleted_versions",
    "deleted_reviews",
    "cleared_references",
)


@job
def purge_expired_students(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention_date: date = date(2022, 1, 1),
) -> DataFrame:
    """Delete students last active before ``retention_date``, and return deletion counts for each.

    Students are retained if they have no activity date, an Active record or a staged application.
    The delete cascades to a student's applications, their records with all staged versions, and
    reviews of the student or those records. Their id is set to null in other staged versions. The
    returned rows are appended to ``deletion_log`` after verifying that no such reference remains.

    Until then the run counts as interrupted, and the next run resumes it with the same students.
    A table missing from the output folder is purged before it is written, so this job never writes
    a deleted row. Folders from earlier runs still contain them and are not removed here: they are
    listed in the ``folders_to_remove`` report, and the deletion is permanent once they are removed.
    """
    warehouse = Warehouse(spark, output_dir)
    tables = {
        name: warehouse.table(name, INPUT_SCHEMAS[name])
        for name in _DELETE_KEYS_BY_TABLE
    }
    tables |= {spec.name: warehouse.keyed(spec) for spec in KEYED_TABLES}
    deletion_log = warehouse.table("deletion_log")
    label = f"purge.{len(deletion_log.folders()) + 1}"
    snapshots = {
        name: (
            table.read(label)
            if table.exists(label)
            else read_input(spark, data_dir, name)
        )
        for name, table in tables.items()
    }

    applicants = read_input(spark, data_dir, "applicant_staging")
    deletion_plan = warehouse.table("deletion_plan")
    expired = deletion_plan.replace(
        _build_deletion_log(snapshots, applicants, retention_date), label
    )
    with ScratchScope(spark):
        expired_records = lookup(
            snapshots["registry_records"], expired, ["student_id"], "semi"
        )
        ids_to_delete = {
            "student_id": expired.select("student_id"),
            "registry_id": materialize(expired_records.select("registry_id")),
        }
        dangling_references, none_expired = [], expired.isEmpty()
        for name, delete_keys in _DELETE_KEYS_BY_TABLE.items():
            if not (none_expired and tables[name].exists()):
                tables[name].replace(
                    _purge_rows(snapshots[name], ids_to_delete, delete_keys), label
                )
            purged = tables[name].read()
            dangling_references += [
                lookup(purged, ids, [key], "semi").select(
                    F.lit(f"{name}:{key}").alias("reason")
                )
                for key, ids in ids_to_delete.items()
                if key in purged.columns
            ]
        require_no_violations(reduce(DataFrame.union, dangling_references), "the purge")
    superseded_folders = [
        (name, folder)
        for name, table in tables.items()
        for folder in table.superseded()
    ]
    report = warehouse.report("folders_to_remove")
    report.replace(
        create_literal_df(spark, superseded_folders, "table_name string, folder string")
    )
    if superseded_folders:
        _log.warning(
            "%d older folders may hold purged rows; see %s",
            len(superseded_folders),
            report.path,
        )
    return deletion_log.append(expired, label)


def _build_deletion_log(
    tables: dict[str, DataFrame], applicants: DataFrame, retention_date: date
) -> DataFrame:
    """Build the deletion log from one aggregation over every table's references to each student."""
    records = tables["registry_records"]
    staging = tables["registry_staging"]
    owners = records.selectExpr("registry_id", "student_id AS owner").dropna()
    versions = lookup(
        staging.select("registry_id", "student_id", "exported_at"),
        owners,
        ["registry_id"],
    )
    reviews = lookup(tables["match_reviews"], owners, ["registry_id"])
    student_references = (
        tables["students"].selectExpr("student_id", "true AS is_stored"),
        applicants.selectExpr("school_id AS student_id", "true AS is_live"),
        tables["applications"].selectExpr(
            "student_id",
            "application_submitted_date AS day",
            "1 AS deleted_applications",
        ),
        records.selectExpr(
            "student_id",
            "greatest(program_end_date, last_status_change) AS day",
            "current_status = 'Active' AS is_live",
            "1 AS deleted_records",
        ),
        versions.selectExpr(
            "stack(2, owner, 1, student_id, NULL) AS (student_id, deleted_versions)",
            "date(exported_at) AS day",
        ),
        reviews.selectExpr(
            "explode(array_distinct(array(student_id, owner))) AS student_id",
            "1 AS deleted_reviews",
        ),
    )
    expired = (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), student_references
        )
        .groupBy("student_id")
        .agg(
            F.max("day").alias("last_activity"),
            *(F.count(name).alias(name) for name in _COUNT_COLUMNS[:-1]),
            F.expr("bool_or(is_stored) AND bool_or(is_live) IS NOT TRUE AS may_expire"),
        )
        .filter(F.col("may_expire") & (F.col("last_activity") < retention_date))
    )
    staged_id_counts = (
        versions.dropna(subset="student_id").groupBy("student_id", "owner").count()
    )
    retained_counts = lookup(
        staged_id_counts, expired.selectExpr("student_id AS owner"), ["owner"], "anti"
    )
    cleared_counts = retained_counts.groupBy("student_id").agg(
        F.sum("count").alias("cleared_references")
    )
    return (
        expired.join(cleared_counts, "student_id", "left")
        .fillna({"cleared_references": 0})
        .select("student_id", "last_activity", *_COUNT_COLUMNS)
    )


def _purge_rows(
    df: DataFrame, ids_to_delete: dict[str, DataFrame], delete_keys: tuple[str, ...]
) -> DataFrame:
    """Drop rows matching ``ids_to_delete`` on ``delete_keys``; null those ids in other columns."""
    retained = df
    for key, ids in ids_to_delete.items():
        if key in delete_keys:
            retained = lookup(retained, ids, [key], "anti")
        elif key in df.columns:
            flagged = lookup(retained, ids.withColumn("_doomed", F.lit(True)), [key])
            retained = flagged.withColumn(
                key, F.expr(f"if(_doomed, NULL, {key})")
            ).drop("_doomed")
    return retained.select(*df.columns)
