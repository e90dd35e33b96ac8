"""Tests for load and merge jobs: their output and their behavior on reruns."""

from datetime import datetime
from pathlib import Path

import pytest

from rosterlink.admissions import APPLICATIONS, STUDENTS
from rosterlink.plans.loading.appends import (
    load_applications,
    load_registry,
    staged_load,
)
from rosterlink.plans.loading.merges import (
    merge_applications,
    merge_registry_versions,
    merge_students,
)
from rosterlink.plans.registry.ingest import ingest_registry_exports
from rosterlink.plans.registry.versions import invalid_versions, latest_registry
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


def make_applicant(school_id, term, **columns):
    return {"school_id": school_id, "application_term": term, **columns}


def read_quarantine_reasons(spark, output_dir, table, *key_cols):
    return to_multiset(
        Warehouse(spark, output_dir)
        .quarantine(table)
        .read()
        .select(*key_cols, "reason")
    )


def test_valid_upload_is_loaded_only_once(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path,
        students=[student("S1", "Old", "Name")],
        applicant_staging=staged(
            make_applicant("S1", "Fall", last_name="New"),
            make_applicant("S2", "Fall"),
            make_applicant("S2", ""),
        ),
        registry_staging=staged(
            make_registry_version("V1", student_id="S2"), make_registry_version("V2")
        ),
    )
    assert staged_load(spark, data_dir, output_dir).collect() == [
        ("students", 1, 0, "loaded", 2),
        ("applications", 3, 0, "loaded", 3),
        ("registry_records", 2, 0, "loaded", 2),
    ]
    assert staged_load(spark, data_dir, output_dir).collect() == [
        ("students", 0, 0, "loaded", 2),
        ("applications", 3, 3, "rejected", 3),
        ("registry_records", 0, 0, "loaded", 2),
    ]
    students_df = Warehouse(spark, output_dir).keyed(STUDENTS).read()
    assert to_multiset(students_df.select("student_id", "last_name")) == to_multiset(
        [("S1", "Old"), ("S2", None)]
    )


def test_invalid_row_rejects_entire_append_and_is_quarantined(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(
        tmp_path,
        applicant_staging=staged(
            make_applicant("S1", "Fall"),
            make_applicant("S2", "Fall", first_name="Ana"),
            make_applicant("S2", "Spring", first_name="ana"),
            make_applicant(None, "Fall"),
        ),
        registry_staging=staged(make_registry_version("V1")),
    )
    assert staged_load(spark, data_dir, output_dir).collect() == [
        ("students", 3, 2, "rejected", 0),
        ("applications", 4, 4, "rejected", 0),
        ("registry_records", 1, 0, "loaded", 1),
    ]
    conflict = ("S2", "repeated_key:student_id")
    assert read_quarantine_reasons(
        spark, output_dir, "students", "student_id"
    ) == to_multiset([conflict, conflict])
    assert read_quarantine_reasons(spark, output_dir, "applications") == {
        ("unknown_reference:student_id",): 3,
        ("missing:student_id",): 1,
    }


def test_registry_rows_are_quarantined_with_all_violations(spark, tmp_path, output_dir):
    rows = staged(
        make_registry_version("V1"),
        make_registry_version("V2"),
        make_registry_version(
            "V2", student_id="S123456789", program_end_date="2024-02-30"
        ),
        make_registry_version(None),
    )
    loaded_df = load_registry(
        spark, write_tables(tmp_path, registry_staging=rows), output_dir
    )
    assert [row.registry_id for row in loaded_df.collect()] == ["V1"]
    reasons = "too_long:student_id;bad_date:program_end_date;repeated_key:registry_id"
    assert dict(
        read_quarantine_reasons(
            spark, output_dir, "registry_records", "source_row"
        ).elements()
    ) == {
        2: "repeated_key:registry_id",
        3: f"{reasons};unknown_reference:student_id",
        4: "missing:registry_id",
    }


def test_interrupted_load_reruns_without_data_loss_or_duplicates(
    spark, awkward_dir, output_dir
):
    with interrupted_at(f"{output_dir}/applications", occurrence=2), pytest.raises(
        Interrupted
    ):
        load_applications(spark, awkward_dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    existing_df = read_input(spark, awkward_dir, "applications")
    assert to_multiset(warehouse.keyed(APPLICATIONS).read()) == to_multiset(existing_df)

    loaded_rows = to_multiset(load_applications(spark, awkward_dir, output_dir))
    assert loaded_rows == to_multiset(
        get_reference_rows(awkward_dir, "load_applications")
    )
    output_count = (
        loaded_rows.total() + warehouse.quarantine("applications").read().count()
    )
    staging_df = read_input(spark, awkward_dir, "applicant_staging")
    assert output_count == existing_df.count() + staging_df.count()

    quarantined_rows = to_multiset(warehouse.quarantine("applications").read())
    assert to_multiset(load_applications(spark, awkward_dir, output_dir)) == loaded_rows
    assert to_multiset(warehouse.quarantine("applications").read()) == quarantined_rows
    assert to_multiset(warehouse.keyed(STUDENTS).read()) == to_multiset(
        get_reference_rows(awkward_dir, "load_students")
    )


def test_quarantined_rows_persist_across_uploads(spark, tmp_path, output_dir):
    for i, rows in enumerate(
        [
            (make_registry_version(None), make_registry_version("V1")),
            (make_registry_version("V2"), make_registry_version("V2")),
        ]
    ):
        upload_dir = write_tables(
            tmp_path / str(i), registry_staging=staged(*rows, start=10 * i)
        )
        load_registry(spark, upload_dir, output_dir)
    assert dict(
        read_quarantine_reasons(
            spark, output_dir, "registry_records", "source_row"
        ).elements()
    ) == {
        0: "missing:registry_id",
        10: "repeated_key:registry_id",
        11: "repeated_key:registry_id",
    }


@pytest.mark.parametrize(
    "merge", [merge_students, merge_applications, merge_registry_versions]
)
def test_merge_is_idempotent(spark, awkward_dir, output_dir, merge):
    first_df, second_df = (merge(spark, awkward_dir, output_dir) for _ in range(2))
    assert to_multiset(first_df.drop("merge_action")) == to_multiset(
        second_df.drop("merge_action")
    )
    assert {row.merge_action for row in first_df.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert {row.merge_action for row in second_df.collect()} == {"unchanged"}


def test_merge_uses_latest_known_value_per_column(spark, tmp_path):
    existing_row = {
        **student("S1", "Old", "Ana"),
        "phone_cell_country_code": 1,
        "phone_cell_number": 10,
    }
    rows = staged(
        make_applicant(
            "S1",
            None,
            last_name="",
            phone_cell_number=20,
            exported_at=datetime(2025, 1, 1),
        ),
        make_applicant(
            "S1",
            None,
            last_name="Late",
            phone_cell_country_code=3,
            phone_cell_number=30,
        ),
    )
    data_dir = write_tables(tmp_path, students=[existing_row], applicant_staging=rows)
    assert merge_students(spark, data_dir).collect() == [
        ("S1", "Ana", "", None, None, 20, "updated")
    ]


def test_keeps_latest_version_and_quarantines_invalid_versions(
    spark, tmp_path, output_dir
):
    # Each case: status change and program start dates for A, the same for B, the expected version.
    cases = {
        "change": ("2024-01-01", "2024-09-01", "2024-02-01", "2023-09-01", "B"),
        "start": ("2024-02-01", "2023-09-01", "2024-02-01", "2024-09-01", "B"),
        "null": (None, "2025-09-01", "2020-01-01", "2020-09-01", "B"),
        "time": (
            "2024-02-01 23:00:00",
            "2023-09-01",
            "2024-02-01 01:00:00",
            "2024-09-01",
            "B",
        ),
        "tie": (None, None, "", " ", "A"),
        "invalid": ("2020-01-01", None, "2024-01-01", "pending", "A"),
    }
    rows = [
        make_registry_version(
            case, name, last_status_change=change_date, program_start_date=start_date
        )
        for case, dates in cases.items()
        for name, change_date, start_date in (("A", *dates[:2]), ("B", *dates[2:4]))
    ]
    data_dir = write_tables(tmp_path, registry_staging=staged(*rows))
    latest_df = latest_registry(spark, data_dir, output_dir)
    selected_versions = dict(latest_df.select("registry_id", "last_name").collect())
    assert selected_versions == {case: dates[-1] for case, dates in cases.items()}
    assert read_quarantine_reasons(
        spark, output_dir, "registry_versions", "program_start_date"
    ) == to_multiset([("pending", "bad_date:program_start_date")])


def test_snapshot_quarantines_raw_staged_rows_and_removes_temp_dirs(
    spark, awkward_dir, output_dir
):
    with interrupted_at(f"{output_dir}/latest_registry"), pytest.raises(Interrupted):
        latest_registry(spark, awkward_dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    assert not warehouse.table("latest_registry").exists()
    latest_registry(spark, awkward_dir, output_dir)
    expected_df = invalid_versions(read_input(spark, awkward_dir, "registry_staging"))
    quarantined_df = warehouse.quarantine("registry_versions").read()
    assert quarantined_df.dtypes == expected_df.dtypes and to_multiset(
        quarantined_df
    ) == to_multiset(expected_df)
    assert not list(Path(output_dir).rglob("screening-*"))


def test_export_ingestion_is_idempotent(spark, tmp_path, output_dir):
    # Synthetic export files; most lines are deliberately malformed.
    files = [
        ["Given_Name,CURRENT_STATUS", '"Ana, ""A""",', 'A"na,Active', "Ana", ""],
        ['"Status', "Active"],
        [None, "Active"],
    ]
    lines = [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, file_lines in enumerate(files)
        for line_no, line in enumerate(file_lines, start=1)
    ]
    data_dir = write_tables(tmp_path, registry_export_lines=lines * 2)
    for _ in range(2):
        ingested_df = ingest_registry_exports(spark, data_dir, output_dir)
        assert ingested_df.select("line_no", "given_name", "status").collect() == [
            (2, 'Ana, "A"', None)
        ]
        assert read_quarantine_reasons(
            spark, output_dir, "registry_exports", "file_id", "line_no"
        ) == to_multiset(
            [
                (0, 3, "malformed_line"),
                (0, 4, "wrong_field_count"),
                (1, 2, "malformed_header"),
                (2, 2, "missing_header"),
            ]
        )
