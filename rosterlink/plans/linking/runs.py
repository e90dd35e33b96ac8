"""End-to-end pipelines: name matching from staging to saved links, with or without a prior load."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.admissions import (
    APPLICATIONS,
    KEYED_TABLES,
    LATEST_REGISTRY,
    REGISTRY_RECORDS,
    STUDENTS,
)
from rosterlink.catalog import job
from rosterlink.functions.literals import create_literal_df
from rosterlink.operators.constraints import require_no_violations
from rosterlink.operators.loading import AppendRule
from rosterlink.operators.matching import NameMatcher
from rosterlink.operators.skew import lookup
from rosterlink.plans.linking.pairs import with_match_type
from rosterlink.plans.linking.reports import Linkage
from rosterlink.plans.linking.saving import build_validated_registry_rows, replace_links
from rosterlink.plans.loading.appends import APPEND_RULES, append_staged
from rosterlink.plans.registry.versions import invalid_versions, write_snapshot
from rosterlink.session import run_concurrently
from rosterlink.sources.inputs import read_input
from rosterlink.sources.scratch import ScratchScope
from rosterlink.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

LINKS_SCHEMA = (
    "student_id string, registry_id string, match_score int, match_type string"
)
STAGE_COUNTS_SCHEMA = "stage string, row_count bigint"
RUN_LOG_SCHEMA = (
    "run_id string, stage string, outcome string, row_count bigint, error string"
)


class StageFailed(Exception):
    """Raised when a run fails at ``stage``. The original error is chained as ``__cause__``."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage


@job
def link_students(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Link students one-to-one to registry records by name, then report and save the links.

    Selects the best-scoring record per student, then the best of those students per record; ties
    go to the lowest id. Writes ``latest_registry``, ``links``, three reports, the registry table
    ``linked_records`` with only this run's links, and ``stage_counts``. Invalid rows are
    quarantined or, if ``strict``, fail the run before anything is written.
    """
    warehouse = Warehouse(spark, output_dir)
    _link_and_save(warehouse, data_dir, strict, with_reports=True)
    return warehouse.table("links", LINKS_SCHEMA).read()


@job
def link_stage_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``link_students`` without its reports, and return the row count of each stage.

    ``loaded`` counts latest records, ``potential`` candidate pairs, ``resolved`` links and
    ``imported`` the rows written.
    """
    return _link_and_save(
        Warehouse(spark, output_dir), data_dir, strict=False, with_reports=False
    )


@job
def load_and_link(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str = "first",
) -> DataFrame:
    """Create the tables, load staging, link all students by name and upsert the links.

    Every stage is recorded in ``run_log``. Rerunning with the same ``output_dir`` and ``run_id``
    resumes after the last completed write; a new ``run_id`` reruns every stage. Returns the
    registry table with this run's ``match_score`` and each student's ``application_count``.
    """
    warehouse = Warehouse(spark, output_dir)
    registry_table = warehouse.keyed(REGISTRY_RECORDS)
    links_table = warehouse.table("links", LINKS_SCHEMA)

    def read_match_inputs() -> list[DataFrame]:
        return [warehouse.keyed(spec).read() for spec in (STUDENTS, LATEST_REGISTRY)]

    def create_tables() -> int:
        return sum(
            warehouse.seeded(spec, data_dir).read().count() for spec in KEYED_TABLES
        )

    def load_table(rule: AppendRule) -> int:
        result = append_staged(warehouse, data_dir, rule, label=run_id)
        return result.offered_rows - result.bad_rows

    def cleanse_registry() -> int:
        staging = read_input(spark, data_dir, "registry_staging")
        return write_snapshot(warehouse, staging, run_id).count()

    def match_names() -> int:
        return links_table.replace(
            with_match_type(NameMatcher(*read_match_inputs()).links()), run_id
        ).count()

    def generate_reports() -> int:
        reports = _write_reports(
            warehouse, Linkage(*read_match_inputs(), links_table.read()), run_id
        )
        return sum(report.count() for report in reports)

    def save_links() -> int:
        return replace_links(
            registry_table,
            Linkage(*read_match_inputs(), links_table.read()),
            f"{run_id}.links",
        ).count()

    stages = {
        "create_tables": create_tables,
        **{
            f"load_{rule.target.name}": partial(load_table, rule)
            for rule in APPEND_RULES
        },
        "cleanse": cleanse_registry,
        "match": match_names,
        "report": generate_reports,
        "save": save_links,
    }
    _run_pending_stages(warehouse, run_id, stages)

    records = registry_table.read()
    application_counts = (
        warehouse.keyed(APPLICATIONS).read().groupBy("student_id").count()
    )
    with_scores = records.join(
        links_table.read().select("registry_id", "match_score"), "registry_id", "left"
    )
    with_counts = lookup(with_scores, application_counts, ["student_id"])
    return with_counts.select(
        *REGISTRY_RECORDS.column_names,
        "match_score",
        F.zeroifnull("count").alias("application_count"),
    )


def _link_and_save(
    warehouse: Warehouse, data_dir: str, strict: bool, with_reports: bool
) -> DataFrame:
    """Run the stages of ``link_students``, and return the saved ``stage_counts``."""
    spark = warehouse.spark
    with ScratchScope(spark):
        with _wrap_stage_errors("cleanse"):
            staging = read_input(spark, data_dir, "registry_staging")
            if strict:
                require_no_violations(invalid_versions(staging), LATEST_REGISTRY.name)
            records = write_snapshot(warehouse, staging)
        with _wrap_stage_errors("match"):
            students = read_input(spark, data_dir, "students")
            matcher = NameMatcher(students, records)
            # A materialized summary must be reshuffled, so only materialize it when a hot term
            # requires that shuffle anyway.
            if matcher.blocks.has_hot_term:
                matcher.blocks.summarize_once()
            links, candidate_count = run_concurrently(
                spark,
                lambda: warehouse.table("links").replace(
                    with_match_type(matcher.links())
                ),
                lambda: matcher.pair_counts().agg(F.sum("pairs")).first()[0] or 0,
            )
        linkage = Linkage(students, records, links)
        if with_reports:
            with _wrap_stage_errors("report"):
                _write_reports(warehouse, linkage)
        with _wrap_stage_errors("save"):
            target = warehouse.keyed(REGISTRY_RECORDS, "linked_records")
            saved = target.replace(build_validated_registry_rows(linkage))
            record_count, link_count, saved_count = run_concurrently(
                spark, records.count, links.count, saved.count
            )
            counts = dict(
                loaded=record_count,
                potential=candidate_count,
                resolved=link_count,
                imported=saved_count,
            )
            _log.info("row counts: %s", counts)
            counts_df = create_literal_df(spark, counts.items(), STAGE_COUNTS_SCHEMA)
            return warehouse.table("stage_counts").replace(counts_df)


def _write_reports(
    warehouse: Warehouse, linkage: Linkage, label: str | None = None
) -> list[DataFrame]:
    return run_concurrently(
        warehouse.spark,
        lambda: warehouse.report("matched").replace(linkage.matched_report(), label),
        lambda: warehouse.report("unmatched").replace(
            linkage.unmatched_report(), label
        ),
        lambda: warehouse.report("unassigned").replace(
            linkage.unassigned_report(), label
        ),
    )


def _run_pending_stages(
    warehouse: Warehouse, run_id: str, stages: dict[str, Callable[[], int]]
) -> None:
    """Run, in order, the stages that ``run_log`` does not show as finished for this run."""
    spark = warehouse.spark
    run_log = warehouse.table("run_log", RUN_LOG_SCHEMA)
    finished_stages = set()
    if run_log.exists():
        entries = (
            run_log.read()
            .filter(F.col("run_id") == run_id)
            .filter("outcome = 'finished'")
        )
        finished_stages = {entry.stage for entry in entries.collect()}

    def append_log_entry(*values: object) -> None:
        run_log.append(create_literal_df(spark, [(run_id, *values)], RUN_LOG_SCHEMA))

    for name, run_stage in stages.items():
        if name in finished_stages:
            continue
        try:
            with _wrap_stage_errors(name), ScratchScope(spark):
                row_count = run_stage()
        except StageFailed as error:
            append_log_entry(name, "failed", None, str(error.__cause__))
            raise
        append_log_entry(name, "finished", row_count, None)


@contextmanager
def _wrap_stage_errors(name: str) -> Iterator[None]:
    _log.info("stage %s", name)
    try:
        yield
    except Exception as error:
        raise StageFailed(name, error) from error
