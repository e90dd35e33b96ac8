from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from rosterlink.admissions import KEYED_TABLES, REGISTRY_RECORDS, STUDENTS
from rosterlink.operators.constraints import conform_to_spec, validate_constraints
from rosterlink.plans.loading.create import create_admissions_tables
from rosterlink.sources import filesystem, tables
from rosterlink.sources.inputs import read_input
from rosterlink.sources.scratch import (
    IterationCheckpointer,
    ScratchScope,
    materialize_all,
    get_scratch_dir,
)
from rosterlink.sources.tables import Table, TableExistsError
from rosterlink.sources.warehouse import Warehouse
from rosterlink.specs import ColumnSpec, TableSpec
from tests.support import Interrupted, to_multiset, create_df, interrupted_at

READINGS = TableSpec(
    "readings",
    (
        ColumnSpec("id", "string", 2),
        ColumnSpec("amount", "int"),
        ColumnSpec("day", "date"),
    ),
    key=("id",),
)
COUNTERS = TableSpec(
    "counters", (ColumnSpec("id", "bigint"), ColumnSpec("n", "bigint")), ("id",)
)


def count_parquet_rows(directory):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(directory).rglob("*.parquet")
    )


def counters(spark, start, stop, value):
    return spark.range(start, stop, numPartitions=1).selectExpr(
        "id", f"bigint({value}) AS n"
    )


def ids(df):
    return sorted(row.id for row in df.collect())


def test_append_adds_rows_and_replace_overwrites_them(spark, output_dir):
    table = Table(spark, output_dir)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(2))
    table.append(spark.range(5, 6))
    before_replace_df = table.read()
    table.replace(spark.range(8, 9))
    assert ids(table.read()) == [8]
    assert ids(before_replace_df) == [0, 1, 5]


def test_labelled_write_is_idempotent(spark, output_dir):
    table = Table(spark, output_dir)
    table.append(spark.range(1))
    for start in (1, 2):
        assert ids(table.append(spark.range(start, start + 1), "batch-1")) == [1]
    assert ids(table.read()) == [0, 1]
    assert ids(table.read(before="batch-1")) == [0]
    with pytest.raises(ValueError):
        table.append(spark.range(1), "../elsewhere")


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_interrupted_write_leaves_table_unchanged(spark, output_dir, write):
    table = Table(spark, output_dir)
    table.replace(spark.range(1))
    with interrupted_at(output_dir), pytest.raises(Interrupted):
        write(table, spark.range(5, 6), "next")
    assert ids(table.read()) == [0]
    write(table, spark.range(5, 6), "next")
    assert ids(table.read()) == ([0, 5] if write is Table.append else [5])


def test_repeated_upserts_do_not_rewrite_full_table(spark, output_dir):
    Warehouse(spark, output_dir).keyed(COUNTERS).create(counters(spark, 0, 20_000, 0))
    expected = dict.fromkeys(range(20_000), 0)
    for run in range(1, 21):
        table = Warehouse(spark, output_dir).keyed(COUNTERS)
        start = 19_980 + 2 * run
        table.upsert(counters(spark, start, start + 5, run))
        table.upsert(table.read().limit(0))
        expected |= dict.fromkeys(range(start, start + 5), run)
        assert len(table.folders()) <= tables.MAX_PARTS
    assert (
        to_multiset(table.read())
        == to_multiset(Table(spark, table.path).read())
        == to_multiset(expected.items())
    )
    assert len(list(Path(table.path).iterdir())) == 21
    assert count_parquet_rows(table.path) < 20_200


def test_compaction_preserves_append_and_upsert_order(spark, output_dir, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    table = Warehouse(spark, output_dir).keyed(COUNTERS)
    expected = dict.fromkeys(range(900), 0)
    table.create(counters(spark, 0, 900, 0))
    for step in range(1, 10):
        start = len(expected) - (250 if step % 3 else 0)
        write = table.upsert if step % 3 else table.accumulate
        write(
            conform_to_spec(counters(spark, start, start + 300, step), COUNTERS),
            f"step.{step}",
        )
        expected |= dict.fromkeys(range(start, start + 300), step)
        table.remove_superseded()
        assert to_multiset(table.read()) == to_multiset(expected.items())
        assert len(list(Path(table.path).iterdir())) <= 3
    assert table.stored_spec() == COUNTERS


def test_interrupted_upsert_leaves_table_unchanged_even_during_compaction(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    table = Warehouse(spark, output_dir).keyed(COUNTERS)
    table.create(counters(spark, 0, 2, 0))
    for value in (1, 2):
        with interrupted_at(table.path), pytest.raises(Interrupted):
            table.upsert(counters(spark, 1, 2, value))
        table.remove_superseded()
        assert dict(table.read().collect()) == {0: 0, 1: value - 1}
        table.upsert(counters(spark, 1, 2, value))
    assert dict(table.read().collect()) == {0: 0, 1: 2}


def test_remove_superseded_only_deletes_dirs_from_current_run(spark, output_dir):
    previous_run_table, current_run_table = (
        Warehouse(spark, output_dir).table("numbers") for _ in range(2)
    )
    for i, table in enumerate(
        [previous_run_table, current_run_table, current_run_table, current_run_table]
    ):
        table.replace(spark.range(i, i + 1))
    previous_run_dir, partially_deleted_dir, _ = sorted(current_run_table.superseded())
    Path(partially_deleted_dir, "_SUCCESS").unlink()
    assert ids(current_run_table.read()) == [3]
    orphaned_dir = Path(current_run_table.path, f"{tables.VALIDATION_PREFIX}1")
    orphaned_dir.mkdir()
    current_run_table.remove_superseded()
    assert (
        current_run_table.superseded() == [previous_run_dir, str(orphaned_dir)]
        and count_parquet_rows(current_run_table.path) == 2
    )
    assert ids(current_run_table.read()) == [3]


def test_py4j_call_count_does_not_grow_with_snapshot_history(spark, output_dir):
    for version in range(1, 2_001):
        Path(output_dir, f"{version:08d}-snapshot").mkdir(parents=True)
    table = Table(spark, output_dir)
    client = spark.sparkContext._gateway._gateway_client
    table.replace(spark.range(1))
    with patch.object(
        client, "send_command", wraps=client.send_command
    ) as send_command_spy:
        assert table.folders() == [f"{output_dir}/00002001-snapshot"]
    assert send_command_spy.call_count < 500
    assert len(table.superseded()) == 2_000


def test_list_child_names_preserves_special_characters(spark, tmp_path):
    names = ["a, b", "100%20", "line\nbreak", " padded ", "back\\slash"]
    assert filesystem.list_child_names(spark, str(tmp_path)) == []
    assert filesystem.list_child_names(spark, str(tmp_path / "missing")) == []
    for name in names:
        (tmp_path / name).mkdir()
    assert sorted(filesystem.list_child_names(spark, str(tmp_path))) == sorted(names)


def test_create_tables_persists_rows_and_specs(spark, awkward_dir, output_dir):
    column_summary = create_admissions_tables(spark, awkward_dir, output_dir).collect()
    expected = []
    for spec in KEYED_TABLES:
        table = Warehouse(spark, output_dir).keyed(spec)
        input_rows = read_input(spark, awkward_dir, spec.name).collect()
        assert table.stored_spec() == spec
        assert to_multiset(table.read()) == to_multiset(input_rows)
        for position, column in enumerate(spec.columns, start=1):
            key_position = (
                spec.key.index(column.name) + 1 if column.name in spec.key else None
            )
            column_metadata = (
                position,
                column.data_type,
                column.max_length,
                key_position,
                column.refers_to,
            )
            null_count = sum(row[column.name] is None for row in input_rows)
            expected.append(
                (spec.name, column.name, *column_metadata, len(input_rows), null_count)
            )
    assert to_multiset(column_summary) == to_multiset(expected)


def test_create_tables_writes_nothing_if_any_table_exists(
    spark, awkward_dir, output_dir
):
    warehouse = Warehouse(spark, output_dir)
    warehouse.keyed(REGISTRY_RECORDS).create()
    with pytest.raises(TableExistsError):
        create_admissions_tables(spark, awkward_dir, output_dir)
    assert not warehouse.keyed(STUDENTS).exists()
    assert warehouse.keyed(REGISTRY_RECORDS).read().isEmpty()


def test_create_tables_resumes_after_interruption_then_rejects_rerun(
    spark, sample_dir, output_dir
):
    with interrupted_at(f"{output_dir}/applications"), pytest.raises(Interrupted):
        create_admissions_tables(spark, sample_dir, output_dir)
    resumed_df = create_admissions_tables(spark, sample_dir, output_dir)
    assert to_multiset(resumed_df) == to_multiset(
        create_admissions_tables(spark, sample_dir)
    )
    with pytest.raises(TableExistsError):
        create_admissions_tables(spark, sample_dir, output_dir)


def test_custom_spec_supports_validation_and_casting(spark):
    rows = [
        ("20240105", "7", "a"),
        ("", None, "b"),
        ("soon", "x", "abc"),
        (None, "9" * 12, None),
    ]
    raw_df = create_df(spark, rows, "day string, amount string, id string")
    validated_df = validate_constraints(raw_df, READINGS)
    assert dict(validated_df.select("id", "reason").collect()) == {
        "a": None,
        "b": None,
        "abc": "too_long:id;bad_value:amount;bad_date:day",
        None: "missing:id;bad_value:amount",
    }
    typed_df = conform_to_spec(validated_df.filter("reason IS NULL"), READINGS)
    assert to_multiset(typed_df) == to_multiset(
        [("a", 7, date(2024, 1, 5)), ("b", None, None)]
    )
    with pytest.raises(Exception, match="unreadable readings.amount"):
        conform_to_spec(raw_df, READINGS).collect()


def test_missing_columns_use_default_values(spark, output_dir):
    columns = ColumnSpec("id", "int"), ColumnSpec("confirmed", "boolean", default=False)
    table = Warehouse(spark, output_dir).keyed(TableSpec("flags", columns, key=("id",)))
    table.create(spark.range(1))
    assert table.read().collect() == [(0, False)]
    assert table.stored_spec() == table.spec


def test_table_spec_rejects_unknown_key_column():
    with pytest.raises(ValueError):
        TableSpec("readings", READINGS.columns, key=("name",))


def test_scratch_scope_deletes_temp_files_and_preserves_retained_data(spark):
    with ScratchScope(spark) as scope:
        first_df, second_df = materialize_all(spark.range(2), spark.range(2, 3))
        scratch_files = first_df.inputFiles() + second_df.inputFiles()
        retained_df = scope.keep(first_df.union(second_df))
    assert scratch_files and not any(
        filesystem.exists(spark, path) for path in scratch_files
    )
    assert all(
        get_scratch_dir(spark).removeprefix("file:") in path for path in scratch_files
    )
    assert ids(retained_df) == [0, 1, 2]


def test_checkpointer_deletes_previous_checkpoint_after_advance(spark):
    checkpointer = IterationCheckpointer(spark)
    first_df = checkpointer.advance(spark.range(2))
    checkpoint_files = first_df.inputFiles()
    assert ids(checkpointer.advance(first_df.selectExpr("id + 1 AS id"))) == [1, 2]
    assert checkpoint_files and not any(
        filesystem.exists(spark, path) for path in checkpoint_files
    )


def test_get_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_scratch_dir(configured_spark) == "hdfs:///shared"
