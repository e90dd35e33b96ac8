"""Tests for the output and idempotency of applying review verdicts and purging students."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rosterlink.plans.loading.create import create_admissions_tables
from rosterlink.plans.loading.purge import purge_expired_students
from rosterlink.plans.review.applying import apply_review_verdicts
from rosterlink.sources.inputs import read_input
from rosterlink.sources.warehouse import Warehouse
from tests.support import (
    Interrupted,
    to_multiset,
    interrupted_at,
    staged,
    get_reference_rows,
    student,
    make_registry_version,
    write_tables,
)

PURGED_TABLES = (
    "students",
    "applications",
    "registry_records",
    "registry_staging",
    "match_reviews",
)


def find_dirs_containing_students(student_ids, output_dir):
    files = (
        file
        for name in PURGED_TABLES
        for file in Path(output_dir, name).rglob("*.parquet")
    )
    ids_by_file = {
        file: pq.read_table(file)["student_id"].to_pylist() for file in files
    }
    return {
        str(file.parent)
        for file in ids_by_file
        if student_ids.intersection(ids_by_file[file])
    }


def test_apply_verdicts_is_idempotent_and_excludes_disputed_or_invalid_reviews(
    spark, tmp_path, output_dir
):
    verdicts = (
        "S1 V1 no, S2 V2 yes, S1 V3 yes, S1 V4 yes, S2 V4 yes, S9 V1 yes, S1 V9 no"
    )
    reviews = [
        dict(
            review_id=i,
            student_id=student_id,
            registry_id=registry_id,
            is_match=verdict == "yes",
            reviewed_at=datetime.max,
        )
        for i, (student_id, registry_id, verdict) in enumerate(
            map(str.split, verdicts.split(","))
        )
    ]
    input_dir = write_tables(
        tmp_path,
        students=[student("S1", None, None), student("S2", None, None)],
        registry_records=[
            {"registry_id": registry_id, "student_id": "S1"}
            for registry_id in ("V1", "V2")
        ],
        registry_staging=staged(
            make_registry_version("V3"), make_registry_version("V4")
        ),
        match_reviews=reviews,
    )
    first_run_rows, rerun_rows = (
        apply_review_verdicts(spark, input_dir, output_dir).collect() for _ in range(2)
    )
    expected_links = [("V1", None), ("V2", "S2"), ("V3", "S1")]
    assert (
        sorted(row[:2] for row in first_run_rows)
        == sorted(row[:2] for row in rerun_rows)
        == expected_links
    )
    assert {row.merge_action for row in rerun_rows} == {"unchanged"}

    warehouse = Warehouse(spark, output_dir)
    disputed_df = (
        warehouse.report("disputed_records").read().select("registry_id", "student_id")
    )
    assert to_multiset(disputed_df) == to_multiset([("V4", "S1"), ("V4", "S2")])
    quarantined_df = (
        warehouse.quarantine("match_reviews").read().select("review_id", "reason")
    )
    assert dict(quarantined_df.collect()) == {
        5: "unknown_reference:student_id",
        6: "unknown_reference:registry_id",
    }


def test_purge_resumes_after_interruption_and_is_idempotent(
    spark, awkward_dir, output_dir
):
    with interrupted_at(f"{output_dir}/students"), pytest.raises(Interrupted):
        purge_expired_students(spark, awkward_dir, output_dir)
    expected = get_reference_rows(awkward_dir, "purge_expired_students")
    assert all(any(column_values) for column_values in zip(*expected))
    assert to_multiset(
        purge_expired_students(spark, awkward_dir, output_dir)
    ) == to_multiset(expected)
    assert purge_expired_students(spark, awkward_dir, output_dir).isEmpty()

    warehouse = Warehouse(spark, output_dir)
    assert to_multiset(warehouse.table("deletion_log").read()) == to_multiset(expected)
    purged_student_ids = {row[0] for row in expected}
    registry_rows = read_input(spark, awkward_dir, "registry_records").collect()
    purged_registry_ids = {
        row.registry_id for row in registry_rows if row.student_id in purged_student_ids
    }
    for table_name in PURGED_TABLES:
        rows = [
            row.asDict() for row in read_input(spark, awkward_dir, table_name).collect()
        ]
        for row in rows:
            if (
                table_name == "registry_staging"
                and row["student_id"] in purged_student_ids
            ):
                row["student_id"] = None
        retained_rows = [
            row
            for row in rows
            if row["student_id"] not in purged_student_ids
            and row.get("registry_id") not in purged_registry_ids
        ]
        assert to_multiset(warehouse.table(table_name).read()) == to_multiset(
            row.values() for row in retained_rows
        ), table_name
    assert find_dirs_containing_students(purged_student_ids, output_dir) == set()
    interrupted_write = ("students", f"{output_dir}/students/00000001-snapshot-purge.1")
    assert warehouse.report("folders_to_remove").read().collect() == [interrupted_write]


def test_purge_reports_previous_run_dirs_without_deleting_them(
    spark, awkward_dir, output_dir
):
    create_admissions_tables(spark, awkward_dir, output_dir)
    purged_student_ids = {
        row[0]
        for row in purge_expired_students(spark, awkward_dir, output_dir).collect()
    }
    report_rows = (
        Warehouse(spark, output_dir).report("folders_to_remove").read().collect()
    )
    assert len(report_rows) == 3
    assert find_dirs_containing_students(purged_student_ids, output_dir) == {
        row.folder for row in report_rows
    }
