"""Apply manual review verdicts to the registry table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.admissions import REGISTRY_RECORDS
from rosterlink.catalog import job
from rosterlink.operators.constraints import (
    ConstraintCheck,
    accepted,
    refused,
    with_reason,
)
from rosterlink.operators.ranking import max_row_per_key
from rosterlink.operators.skew import lookup
from rosterlink.plans.linking.pairs import read_students_and_records
from rosterlink.plans.review.verdicts import PAIR
from rosterlink.session import run_concurrently
from rosterlink.sources.inputs import read_input
from rosterlink.sources.scratch import ScratchScope, materialize
from rosterlink.sources.warehouse import Warehouse

_AUDIT_COLUMNS = ("previous_student_id", "is_confirmed", "is_disputed", "merge_action")


@job
def apply_review_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert links that reviewers confirmed, clear those they rejected, and return the table.

    The latest non-null verdict for each pair is used. A record with one confirmed student is linked
    to that student, and is inserted from its latest version if not yet stored. A record with
    several is disputed: it keeps its current link, unless that link was rejected, and is written to
    the ``disputed_records`` report. Verdicts that reference unknown students or records are
    quarantined. Link updates are idempotent.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.seeded(REGISTRY_RECORDS, data_dir)
    students, latest = read_students_and_records(spark, data_dir)
    new_records = latest.drop("last_name", "first_name").join(
        table.read(), "registry_id", "anti"
    )
    with ScratchScope(spark) as scope:
        records = materialize(
            table.read()
            .withColumn("stored", F.lit(True))
            .unionByName(new_records, True)
        )
        reviews = read_input(spark, data_dir, "match_reviews").dropna(subset="is_match")
        verdicts = materialize(
            _validate_reviews(reviews, student_id=students, registry_id=records)
        )
        labels = materialize(
            max_row_per_key(accepted(verdicts), PAIR, ["reviewed_at", "review_id"])
        )
        confirmed = labels.filter("is_match")
        confirmed_counts = confirmed.groupBy("registry_id").agg(
            F.count("*").alias("claims"), F.min("student_id").alias("claimant")
        )
        disputed = lookup(
            confirmed, confirmed_counts.filter("claims > 1"), ["registry_id"], "semi"
        )
        relinked = scope.keep(_relink_records(records, labels, confirmed_counts))
        run_concurrently(
            spark,
            lambda: table.upsert(relinked.filter("merge_action != 'unchanged'")),
            lambda: warehouse.quarantine("match_reviews").replace(refused(verdicts)),
            lambda: warehouse.report("disputed_records").replace(
                disputed.drop("is_match")
            ),
        )
    return relinked


def _validate_reviews(reviews: DataFrame, **parent_tables: DataFrame) -> DataFrame:
    joined, checks = reviews, []
    for key, parent in parent_tables.items():
        joined = lookup(joined, parent.selectExpr(key, f"true AS known_{key}"), [key])
        checks.append(
            ConstraintCheck("unknown_reference", key, F.col(f"known_{key}").isNull())
        )
    return with_reason(joined, checks).select(*reviews.columns, "reason")


def _relink_records(
    records: DataFrame, labels: DataFrame, confirmed_counts: DataFrame
) -> DataFrame:
    has_unique_match = F.col("claims").eqNullSafe(1)
    new_student_id = F.when(has_unique_match, F.col("claimant")).when(
        F.expr("is_match IS NOT FALSE"), F.col("student_id")
    )
    merge_action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(new_student_id.eqNullSafe(F.col("student_id")), "unchanged")
        .otherwise("updated")
    )
    return (
        records.join(labels.select(*PAIR, "is_match"), PAIR, "left")
        .join(confirmed_counts, "registry_id", "left")
        .filter(F.col("stored") | has_unique_match)
        .withColumns(
            {
                "student_id": new_student_id,
                "previous_student_id": F.col("student_id"),
                "is_confirmed": has_unique_match | F.expr("is_match IS TRUE"),
                "is_disputed": F.expr("(claims > 1) IS TRUE"),
                "merge_action": merge_action,
            }
        )
        .select(*REGISTRY_RECORDS.column_names, *_AUDIT_COLUMNS)
    )
