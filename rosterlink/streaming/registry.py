"""Streaming jobs for registry record versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.admissions import LATEST_REGISTRY
from rosterlink.catalog import job
from rosterlink.operators.matching import (
    NameMatcher,
    best_pair_per_key,
    name_terms,
    build_term_index,
    filter_with_candidates,
)
from rosterlink.operators.skew import lookup
from rosterlink.plans.linking.pairs import with_match_type
from rosterlink.plans.registry.versions import (
    VERSIONING,
    invalid_versions,
    valid_versions,
)
from rosterlink.session import run_concurrently
from rosterlink.sources.inputs import read_input, stream_input
from rosterlink.sources.scratch import materialize
from rosterlink.sources.warehouse import Warehouse
from rosterlink.streaming.current_table import MergeOnReadTable
from rosterlink.streaming.ordering import ordered_flow
from rosterlink.streaming.runner import MicroBatch, Flow, run_flows

SNAPSHOT_SCHEMA = f"{LATEST_REGISTRY.ddl}, source_row bigint, version_count bigint"
NAMES_SCHEMA = "registry_id string, last_name string, first_name string"
PAIRS_SCHEMA = "student_id string, registry_id string, match_score int"
STATUS_SCHEMA = (
    "registry_id string, source_row bigint, current_status string, last_status_change date, "
    "program_start_date date"
)
ALERTS_SCHEMA = (
    "source_row bigint, registry_id string, old_status string, new_status string, "
    "last_status_change date"
)


@job
def stream_latest_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Maintain the latest valid version and the version count of every record.

    Versions may arrive in any order; an older one never replaces a newer one.
    """
    warehouse = Warehouse(spark, output_dir)
    snapshot = MergeOnReadTable(
        warehouse, "current_registry", SNAPSHOT_SCHEMA, ["registry_id"]
    )
    staging = stream_input(spark, data_dir, "registry_staging", files_per_batch)
    flows = [
        Flow(
            "current_registry",
            _aggregate_latest_versions(staging),
            lambda b: snapshot.upsert(b.rows, b),
        ),
        _quarantine(warehouse, "current_registry", staging),
    ]
    run_flows(warehouse, flows, poll_every)
    return snapshot.read()


@job
def stream_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Incrementally maintain the result of ``link_students`` for the versions read so far.

    Students are tokenized and indexed once, and each student's best match is persisted. A batch
    compares students only with the records that it adds or renames; only students whose best match
    was renamed are rematched against all records. Links are reassigned only for the previous and
    new best matches of the affected students.
    """
    warehouse = Warehouse(spark, output_dir)
    tokenized = name_terms(read_input(spark, data_dir, "students"), "student_id")
    students = warehouse.table("student_terms").replace(tokenized, "once")
    sorted_index = build_term_index(students).sortWithinPartitions("term")
    index = warehouse.table("student_term_index").replace(sorted_index, "once")
    names = MergeOnReadTable(warehouse, "current_names", NAMES_SCHEMA, ["registry_id"])
    best_matches = MergeOnReadTable(
        warehouse, "current_picks", PAIRS_SCHEMA, ["student_id"]
    )
    links = MergeOnReadTable(warehouse, "current_links", PAIRS_SCHEMA, ["registry_id"])

    def update_links(batch: MicroBatch) -> None:
        existing = names.before(batch).join(batch.rows, "registry_id", "semi")
        changed = names.upsert(
            batch.rows.select(*existing.columns).subtract(existing), batch
        )
        if not best_matches.existed_before(batch):
            initial_matches = best_matches.upsert(
                NameMatcher(students, changed).picks(), batch
            )
            links.upsert(
                best_pair_per_key(initial_matches, "registry_id", "student_id"), batch
            )
            return
        old, new = _recompute_best_matches(
            students, index, names.read(), changed, best_matches.before(batch)
        )
        best_matches.exchange(old, new, batch)
        affected_ids = materialize(
            old.unionByName(new).select("registry_id").distinct()
        )
        candidate_pairs = lookup(
            best_matches.read(), affected_ids, ["registry_id"], "semi"
        )
        links.exchange(
            links.before(batch).join(affected_ids, "registry_id", "semi"),
            best_pair_per_key(candidate_pairs, "registry_id", "student_id"),
            batch,
        )

    staging = stream_input(spark, data_dir, "registry_staging", files_per_batch)
    flows = [
        Flow("current_links", _aggregate_latest_versions(staging), update_links),
        _quarantine(warehouse, "current_links", staging),
    ]
    run_flows(warehouse, flows, poll_every)
    return with_match_type(links.read())


@job
def stream_status_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Append an alert whenever a strictly newer version changes a record's status.

    Stale and tied versions are ignored. Rows are applied in ``source_row`` order, and a new row
    that arrives out of order fails the stream.
    """
    warehouse = Warehouse(spark, output_dir)
    statuses = MergeOnReadTable(
        warehouse, "current_statuses", STATUS_SCHEMA, ["registry_id"]
    )
    alerts = warehouse.table("status_alerts", ALERTS_SCHEMA)

    def emit_alerts(batch: MicroBatch) -> None:
        valid_rows = materialize(
            valid_versions(batch.rows).select(*statuses.read().columns)
        )
        affected_ids = valid_rows.select("registry_id").distinct()
        existing = statuses.before(batch).join(affected_ids, "registry_id", "semi")
        versions = valid_rows.withColumn("arrived", F.lit(True)).unionByName(
            existing, True
        )
        changes = VERSIONING.changes_on_arrival(
            versions, "current_status", "old_status"
        )
        new_alerts = changes.filter("arrived").selectExpr(
            "source_row",
            "registry_id",
            "old_status",
            "current_status AS new_status",
            "last_status_change",
        )
        run_concurrently(
            spark,
            lambda: alerts.accumulate(new_alerts, batch.label),
            lambda: statuses.upsert(VERSIONING.latest(versions.drop("arrived")), batch),
        )

    flow = ordered_flow(
        warehouse,
        "status_alerts",
        data_dir,
        "registry_staging",
        emit_alerts,
        files_per_batch,
    )
    run_flows(warehouse, [flow], poll_every)
    return alerts.read_or_empty()


def _recompute_best_matches(
    students: DataFrame,
    index: DataFrame,
    records: DataFrame,
    changed: DataFrame,
    best_matches: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the old and new best matches of students affected by added or renamed records."""
    stale_matches = lookup(
        best_matches, changed.select("registry_id"), ["registry_id"], "semi"
    )
    to_rematch = materialize(students.join(stale_matches, "student_id", "semi"))
    changed = name_terms(changed, "registry_id")
    new_pairs = NameMatcher(filter_with_candidates(index, changed), changed).picks()
    if not to_rematch.isEmpty():
        candidates = filter_with_candidates(
            build_term_index(name_terms(records, "registry_id")), to_rematch
        )
        new_pairs = new_pairs.unionByName(NameMatcher(to_rematch, candidates).picks())
    new_pairs = materialize(new_pairs)
    affected_ids = new_pairs.select("student_id").unionByName(
        to_rematch.select("student_id")
    )
    old = materialize(best_matches.join(affected_ids, "student_id", "semi"))
    still_valid = old.join(to_rematch, "student_id", "anti")
    return old, materialize(
        best_pair_per_key(
            new_pairs.unionByName(still_valid), "student_id", "registry_id"
        )
    )


def _aggregate_latest_versions(staging: DataFrame) -> DataFrame:
    """Return the latest version so far and the version count for each record a batch updates."""
    latest = F.max_by(
        F.struct(*LATEST_REGISTRY.value_names, "source_row"), VERSIONING.rank()
    )
    return (
        valid_versions(staging)
        .groupBy("registry_id")
        .agg(latest.alias("newest"), F.count("*").alias("version_count"))
        .select("registry_id", "newest.*", "version_count")
    )


def _quarantine(warehouse: Warehouse, name: str, staging: DataFrame) -> Flow:
    table = warehouse.quarantine(name)
    return Flow(
        f"{name}_quarantine",
        invalid_versions(staging),
        lambda batch: table.accumulate(batch.rows, batch.label),
    )
