"""Tests for the contents and privacy guarantees of the pseudonymized export."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rosterlink.plans.release import pseudonyms
from rosterlink.plans.release.pseudonyms import ReleaseMismatch, pseudonymized_export
from rosterlink.sources.warehouse import Warehouse
from tests.support import to_multiset, run_sql, write_tables

# Dummy secret, used only in tests.
SECRET = "correct horse"


def test_exported_files_contain_no_pii_or_secret(spark, sample_dir, output_dir):
    export_df = pseudonymized_export(spark, sample_dir, output_dir, SECRET)
    _, student_rows = run_sql(
        sample_dir, "SELECT student_id, email_address, last_name FROM students"
    )
    _, registry_rows = run_sql(sample_dir, "SELECT registry_id FROM registry_records")
    pii_values = {
        value for row in student_rows + registry_rows for value in row if value
    }
    for file in Path(output_dir).rglob("*.parquet"):
        assert SECRET.encode() not in file.read_bytes()
        for column, values in pq.read_table(file).to_pydict().items():
            assert not column.endswith(("_id", "_name")) and "phone" not in column
            assert pii_values.isdisjoint(values)
            assert all(value.day == 1 for value in values if hasattr(value, "day"))

    warehouse = Warehouse(spark, output_dir)
    students_df = warehouse.table("released/students").read()
    assert students_df.columns == [
        "student_key"
    ] and students_df.distinct().count() == len(student_rows)
    assert export_df.join(students_df, "student_key", "anti").isEmpty()
    checks = warehouse.report("release_checks").read().collect()
    assert len(checks) == 10 and all(row.stored == row.released > 0 for row in checks)


def test_small_groups_are_masked_and_nulls_form_a_group(spark, tmp_path):
    majors = [None, None, "Art", "Art", "art"]
    applications = [
        {"student_id": f"S{n}", "application_term": "Fall", "application_major": major}
        for n, major in enumerate(majors)
    ]
    data_dir = write_tables(tmp_path, applications=applications)
    export_df = pseudonymized_export(spark, data_dir, secret=SECRET, min_group=2)
    assert to_multiset(
        export_df.select("application_major", "is_masked", "record_count")
    ) == {
        (None, False, 0): 2,
        ("Art", False, 0): 2,
        (None, True, 0): 1,
    }


def test_export_with_mismatched_join_keys_is_rejected(spark, sample_dir, monkeypatch):
    def corrupt_join_keys(df, _):
        return df.withColumn("student_key", F.reverse("student_key"))

    monkeypatch.setattr(pseudonyms, "mask_rare_groups", corrupt_join_keys)
    with pytest.raises(ReleaseMismatch):
        pseudonymized_export(spark, sample_dir, secret=SECRET)
