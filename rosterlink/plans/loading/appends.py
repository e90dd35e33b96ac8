"""Append staged rows to the keyed tables. Existing rows are never modified."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.admissions import (
    APPLICATIONS_STAGING_MAP,
    REGISTRY_RECORDS_STAGING_MAP,
    STUDENTS_STAGING_MAP,
    STUDENTS,
)
from rosterlink.catalog import job
from rosterlink.functions.literals import create_literal_df
from rosterlink.operators.constraints import (
    accepted,
    explode_violations,
    refused,
    validate_constraints,
)
from rosterlink.operators.loading import AppendRule
from rosterlink.operators.skew import lookup
from rosterlink.session import run_concurrently
from rosterlink.sources.inputs import read_input
from rosterlink.sources.quarantine import Quarantine, ValidatedWrite
from rosterlink.sources.scratch import ScratchScope, materialize
from rosterlink.sources.tables import KeyedTable
from rosterlink.sources.warehouse import Warehouse

STUDENT_RULE = AppendRule(STUDENTS_STAGING_MAP, extract_entities=True, skip_stored=True)
APPLICATION_RULE = AppendRule(APPLICATIONS_STAGING_MAP)
REGISTRY_RULE = AppendRule(REGISTRY_RECORDS_STAGING_MAP, skip_stored=True)

# Load students first, because the other two tables reference them.
APPEND_RULES = (STUDENT_RULE, APPLICATION_RULE, REGISTRY_RULE)


class AppendResult(NamedTuple):
    offered_rows: int
    bad_rows: int


def append_staged(
    warehouse: Warehouse,
    data_dir: str,
    rule: AppendRule,
    strict: bool = False,
    label: str | None = None,
) -> AppendResult:
    """Validate the incoming rows, quarantine the invalid ones and append the rest, in one pass.

    If ``strict``, any invalid row rejects the entire append. The quarantine is append-only and
    keeps a row's first validation result: rows that an earlier run rejected or appended are not
    added to it on a rerun.
    """
    spark, spec = warehouse.spark, rule.target
    table = warehouse.seeded(spec, data_dir)
    existing = table.read(before=label)
    lineage_columns = () if rule.extract_entities else ("source_row", "batch_id")
    staging = read_input(spark, data_dir, rule.staged.source)
    parents = {STUDENTS.name: warehouse.keyed(STUDENTS).read()}
    quarantine = warehouse.quarantine(spec.name)
    with ScratchScope(spark):
        incoming = rule.offered(staging, existing, *lineage_columns)
        hot_keys = rule.hot_keys(staging)
        validated = validate_constraints(
            incoming, spec, existing, parents, keys_first=True, hot=hot_keys
        )
        quarantine_entry = F.when(
            F.col("reason").isNotNull(), F.struct(*validated.columns)
        )
        flagged = _flag_processed_rows(validated, table, quarantine, label)
        with ValidatedWrite(
            flagged, quarantine_entry, table, lineage_columns, F.col("_judged")
        ) as writer:
            valid_count, invalid_count = writer.counts()
            writer.refuse(quarantine, "append", label)
            if not (strict and invalid_count):
                writer.accept("append", label)
    return AppendResult(valid_count + invalid_count, invalid_count)


def loadable_students(staging: DataFrame, students: DataFrame) -> DataFrame:
    """Return the students that :func:`load_students` would append."""
    return accepted(
        validate_constraints(STUDENT_RULE.offered(staging, students), STUDENTS)
    )


@job
def load_students(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new students from staging, and return the students table.

    If a new id has conflicting rows, all of them are quarantined, as are students with a value
    that exceeds its length limit.
    """
    warehouse = Warehouse(spark, output_dir)
    append_staged(warehouse, data_dir, STUDENT_RULE)
    return warehouse.keyed(STUDENTS).read()


@job
def load_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the students, then append the staged applications, and return the applications table.

    Rows whose key is incomplete, already exists or is duplicated in staging are quarantined, as
    are rows that exceed a length limit or reference an unknown student.
    """
    return _load_after_students(
        Warehouse(spark, output_dir), data_dir, APPLICATION_RULE
    )


@job
def load_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the students, then append staged registry rows with new ids, and return that table.

    A new id with multiple staged versions is quarantined; use ``merge_registry_versions`` to load
    the latest version instead.
    """
    return _load_after_students(Warehouse(spark, output_dir), data_dir, REGISTRY_RULE)


@job
def staged_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all three appends in strict mode, and return the outcome of each.

    An invalid row is quarantined and rejects its entire append; later appends still run.
    """
    warehouse = Warehouse(spark, output_dir)

    def load_table(rule: AppendRule) -> tuple:
        result = append_staged(warehouse, data_dir, rule, strict=True)
        outcome = "rejected" if result.bad_rows else "loaded"
        return (
            rule.target.name,
            *result,
            outcome,
            warehouse.keyed(rule.target).read().count(),
        )

    # The other two appends depend on the students, but not on each other.
    seed_tasks = (
        partial(warehouse.seeded, rule.target, data_dir) for rule in APPEND_RULES[1:]
    )
    outcomes = run_concurrently(spark, partial(load_table, STUDENT_RULE), *seed_tasks)[
        :1
    ]
    outcomes += run_concurrently(
        spark, partial(load_table, APPLICATION_RULE), partial(load_table, REGISTRY_RULE)
    )
    return create_literal_df(
        spark,
        outcomes,
        "target_table string, offered_rows bigint, bad_rows bigint, outcome string, "
        "rows_after bigint",
    )


@job
def batch_load_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether ``staged_load`` would accept each batch in isolation. Nothing is loaded."""
    parents = {STUDENTS.name: read_input(spark, data_dir, STUDENTS.name)}

    def count_by_batch(rule: AppendRule, *extra_aggs: Column) -> DataFrame:
        staging = read_input(spark, data_dir, rule.staged.source)
        existing = read_input(spark, data_dir, rule.target.name)
        incoming = rule.offered(staging, existing, "batch_id")
        hot_keys = rule.hot_keys(staging, "batch_id")
        validated = validate_constraints(
            incoming, rule.target, existing, parents, scope=["batch_id"], hot=hot_keys
        )
        counts = validated.groupBy("batch_id").agg(
            F.count("*").alias("offered_rows"),
            F.count("reason").alias("bad_rows"),
            *extra_aggs,
        )
        if rule.skip_stored:
            batch_ids = staging.select("batch_id").distinct()
            counts = batch_ids.join(counts, "batch_id", "left").fillna(0)
        return materialize(counts.withColumn("target_table", F.lit(rule.target.name)))

    other_violation_count = F.count_if(
        F.col("reason") != "unknown_reference:student_id"
    )
    student_counts, application_counts, record_counts = run_concurrently(
        spark,
        partial(count_by_batch, STUDENT_RULE),
        partial(
            count_by_batch,
            APPLICATION_RULE,
            other_violation_count.alias("otherwise_bad"),
        ),
        partial(count_by_batch, REGISTRY_RULE),
    )
    # If a batch's students are accepted, all of its applications satisfy the student foreign key.
    application_counts = (
        application_counts.join(
            student_counts.selectExpr("batch_id", "bad_rows = 0 AS known"), "batch_id"
        )
        .withColumn("bad_rows", F.expr("if(known, otherwise_bad, bad_rows)"))
        .select(*student_counts.columns)
    )
    return reduce(
        DataFrame.unionByName, [student_counts, application_counts, record_counts]
    ).selectExpr(
        "target_table",
        "batch_id",
        "offered_rows",
        "bad_rows",
        "if(bad_rows = 0, 'accepted', 'rejected') AS outcome",
    )


@job
def load_refusal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the three appends, and count the rows that each would quarantine, by violation.

    ``sole_fault_rows`` counts rows with no other violation, which would load if this one were
    fixed at the source.
    """
    students = read_input(spark, data_dir, STUDENTS.name)
    new_students = loadable_students(
        read_input(spark, data_dir, "applicant_staging"), students
    )
    parents = {
        STUDENTS.name: materialize(
            students.unionByName(new_students).select(*STUDENTS.key)
        )
    }

    def count_by_reason(rule: AppendRule) -> DataFrame:
        existing = read_input(spark, data_dir, rule.target.name)
        incoming = rule.offered(
            read_input(spark, data_dir, rule.staged.source), existing
        )
        invalid_rows = refused(
            validate_constraints(incoming, rule.target, existing, parents)
        )
        return invalid_rows.groupBy(
            F.lit(rule.target.name).alias("target_table"), "reason"
        ).count()

    single_violation_count = F.when(F.col("faults") == 1, F.col("count")).otherwise(0)
    return (
        explode_violations(
            reduce(DataFrame.unionByName, map(count_by_reason, APPEND_RULES))
        )
        .groupBy("target_table", "column_name", "problem")
        .agg(
            F.sum("count").alias("refused_rows"),
            F.sum(single_violation_count).alias("sole_fault_rows"),
        )
    )


def _flag_processed_rows(
    df: DataFrame, table: KeyedTable, quarantine: Quarantine, label: str | None
) -> DataFrame:
    """Add ``_judged``, which is true for the rows that an earlier run rejected or appended."""
    processed_dfs = (
        [quarantine.read(before=label).drop("reason")]
        if quarantine.exists(label)
        else []
    )
    append_folders = table.folders(before=label)[:-1]
    if append_folders and "source_row" in df.columns:
        lineage_schema = df.select(*table.spec.key, "source_row", "batch_id").schema
        processed_dfs.append(
            table.spark.read.schema(lineage_schema).parquet(*append_folders)
        )
    df = df.withColumn("_judged", F.lit(False))
    for processed_df in processed_dfs:
        join_key = F.struct(*processed_df.columns).alias("_identity")
        processed_keys = processed_df.select(
            join_key, F.lit(True).alias("_found")
        ).distinct()
        df = (
            lookup(df.select("*", join_key), processed_keys, ["_identity"])
            .withColumn("_judged", F.coalesce("_found", "_judged"))
            .drop("_identity", "_found")
        )
    return df


def _load_after_students(
    warehouse: Warehouse, data_dir: str, rule: AppendRule
) -> DataFrame:
    _, table = run_concurrently(
        warehouse.spark,
        partial(append_staged, warehouse, data_dir, STUDENT_RULE),
        partial(warehouse.seeded, rule.target, data_dir),
    )
    append_staged(warehouse, data_dir, rule)
    return table.read()
