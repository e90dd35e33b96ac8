"""Pseudonymized exports of the three keyed tables for analysts, with joins preserved."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.admissions import APPLICATIONS, KEYED_TABLES, REGISTRY_RECORDS, STUDENTS
from rosterlink.catalog import job
from rosterlink.functions.literals import create_literal_df
from rosterlink.operators.skew import lookup
from rosterlink.session import run_concurrently
from rosterlink.sources.inputs import read_input
from rosterlink.sources.scratch import measure
from rosterlink.sources.warehouse import Warehouse
from rosterlink.specs import TableSpec

_log = logging.getLogger(__name__)

# This default secret is visible in the source code, so it provides no protection.
TRIAL_SECRET = "release"

# Maps each id column to its pseudonym column and a hash namespace, so that equal ids of different
# types hash differently.
_PSEUDONYM_KEYS = {
    "student_id": ("student_key", "student"),
    "registry_id": ("record_key", "registry"),
}

# A rare combination of these could re-identify a student, so small groups get the last two masked.
_QUASI_IDENTIFIERS = ("application_term", "application_major", "country_of_citizenship")


class ReleaseMismatch(Exception):
    """Raised when released and stored tables differ in row counts or referential integrity."""


@job
def pseudonymized_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str = TRIAL_SECRET,
    min_group: int = 5,
) -> DataFrame:
    """Export the three stored tables to ``released`` without names, contact details or raw ids.

    Ids are hashed with ``secret``, so the tables still join, and dates are truncated to the month.
    Anyone with the secret can brute-force the ids, so supply your own and share neither it nor this
    run's Spark logs with recipients. Major and country are masked where fewer than ``min_group``
    applications share a term, major and country.

    The written tables are read back, and their counts and references are reconciled against the
    stored tables. Results go to the ``release_checks`` report, and any difference raises
    :class:`ReleaseMismatch`. Returns the released applications, each with its student's registry
    record count and lowest record key.
    """
    if secret in (TRIAL_SECRET, ""):
        _log.warning(
            "this secret protects no id; give another before releasing real data"
        )
    warehouse = Warehouse(spark, output_dir)
    stored = {
        spec.name: read_input(spark, data_dir, spec.name) for spec in KEYED_TABLES
    }
    exports = {
        spec.name: pseudonymize(stored[spec.name], spec, secret)
        for spec in KEYED_TABLES
    }
    exports[APPLICATIONS.name] = mask_rare_groups(exports[APPLICATIONS.name], min_group)
    expected, *written = run_concurrently(
        spark,
        partial(_compute_integrity_counts, stored, "student_id"),
        *(
            partial(warehouse.table(f"released/{name}").replace, df)
            for name, df in exports.items()
        ),
    )
    released = dict(zip(exports, written))
    actual = _compute_integrity_counts(released, "student_key")
    checks = [(name, expected[name], actual[name]) for name in expected]
    warehouse.report("release_checks").replace(
        create_literal_df(
            spark, checks, "measure string, stored bigint, released bigint"
        )
    )
    if actual != expected:
        raise ReleaseMismatch(
            f"the stored tables have {expected}, but the released ones {actual}"
        )

    aggregates = F.count("*").alias("record_count"), F.min("record_key").alias(
        "first_record_key"
    )
    record_stats = (
        released[REGISTRY_RECORDS.name].groupBy("student_key").agg(*aggregates)
    )
    return lookup(released[APPLICATIONS.name], record_stats, ["student_key"]).fillna(
        {"record_count": 0}
    )


def pseudonymize(df: DataFrame, spec: TableSpec, secret: str) -> DataFrame:
    """Hash ids, truncate dates to the month and drop the student's personal attributes."""

    def pseudonymize_column(name: str, data_type: str) -> Column:
        if name in _PSEUDONYM_KEYS:
            key_column, namespace = _PSEUDONYM_KEYS[name]
            return F.sha2(F.concat(F.lit(f"{secret}|{namespace}|"), name), 256).alias(
                key_column
            )
        return (
            F.trunc(name, "month").alias(name) if data_type == "date" else F.col(name)
        )

    columns = (
        column for column in spec.columns if column.name not in STUDENTS.value_names
    )
    return df.select(
        *(pseudonymize_column(column.name, column.data_type) for column in columns)
    )


def mask_rare_groups(applications: DataFrame, min_group: int) -> DataFrame:
    """Null out major and country in quasi-identifier groups smaller than ``min_group``.

    Affected rows are flagged with ``is_masked``. Nulls compare as equal when grouping.
    """
    keyed = applications.withColumn("group", F.struct(*_QUASI_IDENTIFIERS))
    rare_groups = keyed.groupBy("group").count().filter(F.col("count") < min_group)
    is_masked = F.col("count").isNotNull()
    return (
        lookup(keyed, rare_groups, ["group"])
        .withColumns(
            {name: F.when(~is_masked, F.col(name)) for name in _QUASI_IDENTIFIERS[1:]}
        )
        .select(*applications.columns, is_masked.alias("is_masked"))
    )


def _compute_integrity_counts(tables: dict[str, DataFrame], key: str) -> dict[str, int]:
    """Compute counts that detect broken references but are unaffected by re-keying students."""
    references = (
        df.select(key, F.lit(name).alias("source")) for name, df in tables.items()
    )
    student_counts = (
        reduce(DataFrame.union, references)
        .groupBy(key)
        .agg(*(F.count_if(F.col("source") == name).alias(name) for name in tables))
    )
    metrics = {}
    for name in tables:
        metrics[f"{name}.rows"] = F.sum(name)
        metrics[f"{name}.students_named"] = F.count(F.when(F.col(name) > 0, F.col(key)))
        metrics[f"{name}.rows_with_a_student"] = F.sum(
            F.col(name) * F.col(STUDENTS.name)
        )
    pair_count = F.col(APPLICATIONS.name) * F.col(REGISTRY_RECORDS.name)
    metrics["pairs_of_application_and_record"] = F.sum(pair_count)
    return measure(
        student_counts, **{name: F.zeroifnull(value) for name, value in metrics.items()}
    )
