"""Reports on constraint violations in staged data."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.admissions import (
    APPLICATIONS_STAGING_MAP,
    REGISTRY_RECORDS_STAGING_MAP,
    STUDENTS_STAGING_MAP,
    LATEST_REGISTRY_STAGING_MAP,
)
from rosterlink.catalog import job
from rosterlink.functions.text import utf16_length
from rosterlink.operators.constraints import (
    ConstraintCheck,
    find_orphan_values,
    find_duplicate_keys,
    build_staging_checks,
)
from rosterlink.operators.loading import AppendRule
from rosterlink.plans.loading.appends import (
    APPLICATION_RULE,
    REGISTRY_RULE,
    STUDENT_RULE,
    loadable_students,
)
from rosterlink.sources.inputs import read_input

# The column mappings from each staging table to its target tables.
_STAGING_MAPS = {
    "applicant_staging": (STUDENTS_STAGING_MAP, APPLICATIONS_STAGING_MAP),
    "registry_staging": (REGISTRY_RECORDS_STAGING_MAP, LATEST_REGISTRY_STAGING_MAP),
}

# The foreign key column of each table that references students.
_STUDENT_REFERENCES = {
    "applicant_staging": "school_id",
    "registry_staging": "student_id",
    "applications": "student_id",
    "registry_records": "student_id",
}


@job
def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys an append would duplicate, and students linked to multiple stored records."""

    def format_report(check_name: str, duplicates: DataFrame) -> DataFrame:
        id_column, *term_columns = duplicates.columns[:-2]
        return duplicates.select(
            F.lit(check_name).alias("check_name"),
            F.col(id_column).alias("key_id"),
            F.concat_ws("", *term_columns).alias("key_term"),
            "offered_rows",
            "stored_rows",
        )

    def find_append_duplicates(rule: AppendRule) -> DataFrame:
        existing = read_input(spark, data_dir, rule.target.name)
        incoming = rule.offered(
            read_input(spark, data_dir, rule.staged.source), existing
        )
        return find_duplicate_keys(incoming, existing, rule.target.key)

    records = read_input(spark, data_dir, "registry_records")
    reports = [
        format_report("student_key", find_append_duplicates(STUDENT_RULE)),
        format_report("application_key", find_append_duplicates(APPLICATION_RULE)),
        format_report("registry_key", find_append_duplicates(REGISTRY_RULE)),
        format_report(
            "linked_student",
            find_duplicate_keys(records.limit(0), records, ["student_id"]),
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


@job
def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned student references and whether the next load will resolve them."""
    students = read_input(spark, data_dir, "students")
    references = (
        read_input(spark, data_dir, table).select(
            F.lit(table).alias("source_table"), F.col(column).alias("student_id")
        )
        for table, column in _STUDENT_REFERENCES.items()
    )
    orphans = find_orphan_values(
        reduce(DataFrame.unionByName, references),
        "student_id",
        students,
        "source_table",
    )
    incoming = loadable_students(
        read_input(spark, data_dir, "applicant_staging"), students
    )
    flagged = orphans.join(
        incoming.selectExpr("student_id", "true AS fixed"), "student_id", "left"
    )
    return flagged.selectExpr(
        "source_table", "student_id", "row_count", "fixed IS TRUE AS fixed_by_load"
    )


@job
def missing_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls in staged primary key columns, one row per null value."""
    violations = _find_violations(
        spark, data_dir, lambda check: check.problem == "missing"
    )
    return violations.select(
        "source_table", "source_row", "column_name", "batch_id"
    ).distinct()


@job
def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged values that exceed their column's max length or fail to parse as dates."""
    violations = _find_violations(
        spark, data_dir, lambda check: check.problem != "missing"
    )
    return violations.drop("batch_id").distinct()


def _find_violations(
    spark: SparkSession, data_dir: str, check_filter: Callable[[ConstraintCheck], bool]
) -> DataFrame:
    """Return one row per violation of the selected checks, scanning each staging table once."""

    def build_violation(check: ConstraintCheck) -> Column:
        length = (
            utf16_length(check.value) if check.problem == "too_long" else F.lit(None)
        )
        violation = F.struct(
            F.lit(check.column).alias("column_name"),
            F.lit(check.problem).alias("problem"),
            F.col(check.column).cast("string").alias("staged_value"),
            length.cast("int").alias("measured_length"),
        )
        return F.when(check.test, violation)

    def check_table(table: str) -> DataFrame:
        staging = read_input(spark, data_dir, table)
        checks = filter(
            check_filter, build_staging_checks(staging, *_STAGING_MAPS[table])
        )
        return (
            staging.withColumn(
                "found", F.explode(F.array(*map(build_violation, checks)))
            )
            .filter("found IS NOT NULL")
            .select(
                F.lit(table).alias("source_table"), "source_row", "batch_id", "found.*"
            )
        )

    return reduce(DataFrame.unionByName, map(check_table, _STAGING_MAPS))
