"""Tests for linking job outputs, failure handling and recovery."""

from pathlib import Path

import pytest

from rosterlink.admissions import APPLICATIONS, REGISTRY_RECORDS
from rosterlink.operators.constraints import ConstraintViolation
from rosterlink.plans.linking.reports import Linkage, read_linkage
from rosterlink.plans.linking.runs import StageFailed, link_students, load_and_link
from rosterlink.plans.linking.saving import (
    append_links,
    incremental_links,
    replace_links,
)
from rosterlink.sources import filesystem
from rosterlink.sources.inputs import read_input
from rosterlink.sources.scratch import get_scratch_dir
from rosterlink.sources.warehouse import Warehouse
from tests.support import Interrupted, to_multiset, interrupted_at, get_reference_rows


@pytest.fixture(scope="module")
def linkage(spark, sample_dir):
    return read_linkage(spark, sample_dir)


def test_run_writes_tables_and_cleans_up_scratch(spark, sample_dir, output_dir):
    scratch_before = set(filesystem.list_child_names(spark, get_scratch_dir(spark)))
    links_df = link_students(spark, sample_dir, output_dir)
    assert (
        set(filesystem.list_child_names(spark, get_scratch_dir(spark)))
        <= scratch_before
    )
    assert to_multiset(links_df) == to_multiset(
        get_reference_rows(sample_dir, "link_students")
    )
    for table_name, job_name in {
        "latest_registry": "latest_registry",
        "reports/matched": "matched_report",
        "reports/unmatched": "unmatched_students_report",
        "reports/unassigned": "unassigned_records_report",
        "linked_records": "write_links",
        "stage_counts": "link_stage_counts",
    }.items():
        written_df = Warehouse(spark, output_dir).table(table_name).read()
        assert to_multiset(written_df) == to_multiset(
            get_reference_rows(sample_dir, job_name)
        ), table_name


def test_strict_run_reports_failed_stage_and_writes_nothing(
    spark, awkward_dir, output_dir
):
    with pytest.raises(StageFailed) as exc_info:
        link_students(spark, awkward_dir, output_dir, strict=True)
    assert exc_info.value.stage == "cleanse"
    assert "missing:registry_id" in exc_info.value.__cause__.rows_by_reason
    assert not Path(output_dir).exists()


@pytest.mark.parametrize(
    "report",
    [Linkage.matched_report, Linkage.unmatched_report, Linkage.unassigned_report],
)
def test_reports_are_sorted_by_report_line(linkage, report):
    line_numbers = [row.report_line for row in report(linkage).collect()]
    assert line_numbers == list(range(1, len(line_numbers) + 1))


def test_appending_duplicate_links_is_rejected(spark, linkage, output_dir):
    table = Warehouse(spark, output_dir).keyed(REGISTRY_RECORDS)
    written_rows = to_multiset(append_links(table, linkage))
    with pytest.raises(ConstraintViolation, match="stored_key"):
        append_links(table, linkage)
    assert to_multiset(table.read()) == written_rows

    files_before = set(Path(output_dir).rglob("*"))
    actions = {row.merge_action for row in replace_links(table, linkage).collect()}
    assert actions == {"replaced"}
    assert to_multiset(table.read()) == written_rows
    assert set(Path(output_dir).rglob("*")) == files_before


@pytest.mark.parametrize("save", [append_links, replace_links])
def test_links_to_unknown_students_are_rejected(spark, linkage, output_dir, save):
    table = Warehouse(spark, output_dir).keyed(REGISTRY_RECORDS)
    table.create()
    with pytest.raises(ConstraintViolation, match="unknown_reference"):
        save(table, Linkage(linkage.students.limit(3), linkage.records, linkage.links))
    assert table.read().isEmpty()


def test_incremental_links_preserve_existing_links(spark, sample_dir, output_dir):
    new_df = incremental_links(spark, sample_dir, output_dir).select(
        "registry_id", "student_id"
    )
    existing_df = read_input(spark, sample_dir, "registry_records").dropna(
        subset="student_id"
    )
    linked_df = (
        Warehouse(spark, output_dir)
        .keyed(REGISTRY_RECORDS)
        .read()
        .dropna(subset="student_id")
    )
    assert not to_multiset(existing_df) - to_multiset(linked_df)
    assert to_multiset(
        linked_df.exceptAll(existing_df).select(*new_df.columns)
    ) == to_multiset(new_df)

    files_before = set(Path(output_dir).rglob("*"))
    assert to_multiset(
        incremental_links(spark, sample_dir, output_dir).select(*new_df.columns)
    ) == to_multiset(new_df)
    assert set(Path(output_dir).rglob("*")) == files_before


def test_interrupted_run_resumes_without_duplicate_writes(
    spark, sample_dir, output_dir
):
    # Each failure is injected after an earlier write in the same stage has completed.
    for table_name, stage in (
        ("quarantine/applications", "load_applications"),
        ("reports/unmatched", "report"),
    ):
        with interrupted_at(f"{output_dir}/{table_name}"), pytest.raises(
            StageFailed
        ) as exc_info:
            load_and_link(spark, sample_dir, output_dir)
        assert exc_info.value.stage == stage
        assert isinstance(exc_info.value.__cause__, Interrupted)

    expected = to_multiset(get_reference_rows(sample_dir, "load_and_link"))
    assert to_multiset(load_and_link(spark, sample_dir, output_dir)) == expected
    warehouse = Warehouse(spark, output_dir)
    applications_df = warehouse.keyed(APPLICATIONS).read()
    assert to_multiset(applications_df) == to_multiset(
        get_reference_rows(sample_dir, "load_applications")
    )
    assert len(list(Path(output_dir, "reports/matched").iterdir())) == 1
    outcomes = to_multiset(warehouse.table("run_log").read().select("outcome"))
    assert outcomes == {("finished",): 8, ("failed",): 2}

    files_before = set(Path(output_dir).rglob("*"))
    assert to_multiset(load_and_link(spark, sample_dir, output_dir)) == expected
    assert set(Path(output_dir).rglob("*")) == files_before
