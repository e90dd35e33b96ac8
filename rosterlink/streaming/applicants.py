"""Streaming jobs for applicant staging rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.admissions import (
    PLACEHOLDER_REGISTRY_ID,
    STUDENTS_STAGING_MAP,
    STUDENTS,
)
from rosterlink.catalog import job
from rosterlink.operators.constraints import (
    accepted,
    conform_to_spec,
    refused,
    validate_staging,
)
from rosterlink.operators.ranking import min_row_per_key
from rosterlink.operators.skew import lookup
from rosterlink.operators.temporal import find_events_in_window
from rosterlink.sources.inputs import stream_input
from rosterlink.sources.scratch import materialize
from rosterlink.sources.warehouse import Warehouse
from rosterlink.streaming.current_table import MergeOnReadTable
from rosterlink.streaming.ordering import ordered_flow
from rosterlink.streaming.runner import (
    MicroBatch,
    Flow,
    run_flows,
    with_first_seen_flag,
)

INTAKE_SCHEMA = (
    "export_day date, application_term string, row_count bigint, admitted_count bigint, "
    "missing_transcript_count bigint, missing_id_count bigint"
)
ADMISSIONS_SCHEMA = (
    "source_row bigint, student_id string, application_term string, answer_count bigint, "
    "registry_id string"
)


@job
def stream_load_students(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Insert each new student from their first valid row. Existing students are never updated.

    Rows are applied in ``source_row`` order, and a new row that arrives out of order fails the
    stream. Returns the students table with the ``source_row`` that inserted each student, or null
    for pre-existing students.
    """
    warehouse = Warehouse(spark, output_dir)
    students = warehouse.seeded(STUDENTS, data_dir)
    quarantine = warehouse.quarantine("stream_students")

    def insert_new_students(batch: MicroBatch) -> None:
        validated = validate_staging(batch.rows, STUDENTS_STAGING_MAP)
        quarantine.accumulate(refused(validated).distinct(), batch.label)
        valid_rows = STUDENTS_STAGING_MAP.project(accepted(validated), "source_row")
        first_rows = min_row_per_key(valid_rows, STUDENTS.key, ["source_row"])
        # Filter the table to the batch's ids first, so a small batch avoids shuffling it.
        existing = students.read(before=batch.label).join(
            first_rows, "student_id", "semi"
        )
        inserts = conform_to_spec(
            first_rows.join(existing, "student_id", "anti"), STUDENTS, "source_row"
        )
        students.accumulate(inserts, batch.label)

    flow = ordered_flow(
        warehouse,
        "students",
        data_dir,
        "applicant_staging",
        insert_new_students,
        files_per_batch,
    )
    run_flows(warehouse, [flow], poll_every)
    return warehouse.table(
        STUDENTS.name, STUDENTS.schema.add("source_row", "long")
    ).read()


@job
def stream_application_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Maintain application row counts per export day and term, deduplicating redelivered rows."""
    warehouse = Warehouse(spark, output_dir)
    key = ["export_day", "application_term"]
    intake = MergeOnReadTable(warehouse, "application_intake", INTAKE_SCHEMA, key)
    predicates = {
        "row_count": "true",
        "admitted_count": "decision_status_guid <=> 'Admitted'",
        "missing_transcript_count": "all_transcripts_received IS NOT TRUE",
        "missing_id_count": "school_id IS NULL",
    }

    def update_counts(batch: MicroBatch) -> None:
        new_rows = batch.rows.filter("is_new")
        counts = new_rows.groupBy(*key).agg(
            *(F.count_if(name).alias(name) for name in predicates)
        )
        previous = intake.before(batch).join(counts, key, "semi")
        totals = (
            counts.unionByName(previous)
            .groupBy(*key)
            .agg(*(F.sum(c).alias(c) for c in predicates))
        )
        intake.upsert(totals, batch)

    applicants = (
        stream_input(spark, data_dir, "applicant_staging", files_per_batch)
        .dropna(subset="application_term")
        .selectExpr(
            "source_row",
            "date(exported_at) AS export_day",
            "application_term",
            *(f"{predicate} AS {name}" for name, predicate in predicates.items()),
        )
    )
    flagged = with_first_seen_flag(applicants, "is_new")
    run_flows(
        warehouse, [Flow("application_intake", flagged, update_counts)], poll_every
    )
    return intake.read()


@job
def stream_admissions_awaiting_record(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
    within_days: int = 90,
) -> DataFrame:
    """Match each international admission to its student's registry rows within a time window.

    ``answer_count`` counts the rows exported at most ``within_days`` before or after the admission,
    and ``registry_id`` comes from the earliest. Either feed may be arbitrarily late, so both are
    persisted in a table, and results are recomputed for every student in a batch.
    """
    warehouse = Warehouse(spark, output_dir)
    event_log = warehouse.table("student_mentions")
    results = MergeOnReadTable(
        warehouse, "admission_answers", ADMISSIONS_SCHEMA, ["source_row"]
    )

    def match_admissions(batch: MicroBatch) -> None:
        affected_rows = materialize(batch.rows.distinct())
        event_log.accumulate(affected_rows, batch.label)
        if event_log.exists(before=batch.label):
            student_ids = affected_rows.select("student_id").distinct()
            student_history = lookup(
                event_log.read(), student_ids, ["student_id"], "semi"
            )
            affected_rows = materialize(student_history.distinct())
        events = affected_rows.selectExpr(
            "*",
            "student_id AS key",
            "exported_at AS time",
            "source_row AS id",
            "registry_id AS value",
        )
        admissions = events.filter("value IS NULL")
        registry_events = events.filter("value IS NOT NULL")
        matches = find_events_in_window(
            admissions, registry_events, F.make_dt_interval(F.lit(within_days))
        )
        updates = admissions.join(matches, "id").selectExpr(
            "source_row",
            "student_id",
            "application_term",
            "event_count AS answer_count",
            "first_value AS registry_id",
        )
        results.upsert(updates, batch)

    admitted = (
        stream_input(spark, data_dir, "applicant_staging", files_per_batch)
        .filter(
            "decision_status_guid = 'Admitted' AND citizenship_status = 'International'"
        )
        .selectExpr(
            "school_id AS student_id", "exported_at", "source_row", "application_term"
        )
    )
    registered = (
        stream_input(spark, data_dir, "registry_staging", files_per_batch)
        .filter(F.col("registry_id") != PLACEHOLDER_REGISTRY_ID)
        .select("student_id", "exported_at", "source_row", "registry_id")
    )
    combined = admitted.unionByName(registered, allowMissingColumns=True).dropna(
        subset="student_id"
    )
    run_flows(
        warehouse, [Flow("admission_answers", combined, match_admissions)], poll_every
    )
    return results.read()
