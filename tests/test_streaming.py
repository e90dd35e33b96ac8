"""Tests that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rosterlink.catalog import get_all_jobs
from rosterlink.sources import tables
from rosterlink.sources.inputs import stream_input
from rosterlink.sources.warehouse import Warehouse
from rosterlink.streaming.current_table import MergeOnReadTable
from rosterlink.streaming.runner import MicroBatch, Flow, run_flows
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_input_file,
    to_multiset,
    create_df,
    interrupted_at,
    run_sql,
    staged,
    get_reference_rows,
    student,
    make_registry_version,
    write_tables,
)

STAGING_TABLES = ("applicant_staging", "registry_staging")

# Job name -> (whether it requires ordered input, table whose write is interrupted).
STREAMS = {
    "stream_load_students": (True, "students"),
    "stream_status_alerts": (True, "status_alerts"),
    "stream_latest_registry": (False, "current_registry"),
    "stream_links": (False, "current_links"),
    "stream_application_intake": (False, "application_intake"),
    "stream_admissions_awaiting_record": (False, "admission_answers"),
}


class IncrementalSource:
    """An input directory whose staging tables are delivered in three chunks."""

    def __init__(self, data_dir, in_order):
        self.folder = str(data_dir)
        self._tables = {
            "overseas_students": [],
            "overseas_reviews": [],
            **generate_edge_case_tables(),
        }
        for name, rows in self._tables.items():
            if name not in STAGING_TABLES:
                add_input_file(data_dir, name, rows)
            elif in_order:
                rows.sort(key=lambda row: row["source_row"])
            else:
                random.Random(1).shuffle(rows)

    def deliver(self, chunk_index):
        for name in STAGING_TABLES:
            rows = self._tables[name]
            start, end = (
                len(rows) * boundary // 3 for boundary in (chunk_index, chunk_index + 1)
            )
            add_input_file(self.folder, name, rows[start:end])


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_incremental_input_and_recovers_from_interrupted_write(
    spark, tmp_path, output_dir, name
):
    in_order, table = STREAMS[name]
    source = IncrementalSource(tmp_path / "data", in_order)

    def run():
        return to_multiset(
            get_all_jobs()[name](spark, source.folder, output_dir, files_per_batch=1)
        )

    source.deliver(0)
    assert run() == to_multiset(get_reference_rows(source.folder, name))
    source.deliver(1)
    source.deliver(2)
    with interrupted_at(f"{output_dir}/{table}"):
        with pytest.raises(StreamingQueryException, match="Interrupted"):
            run()
    expected = to_multiset(get_reference_rows(source.folder, name))
    assert run() == expected
    assert run() == expected


@pytest.mark.parametrize("name", ["stream_load_students", "stream_status_alerts"])
def test_backlog_is_applied_in_row_order_regardless_of_file_timestamps(
    spark, tmp_path, name
):
    source = IncrementalSource(tmp_path, in_order=True)
    for chunk_index in (2, 1, 0):
        source.deliver(chunk_index)
    result_df = get_all_jobs()[name](spark, source.folder, files_per_batch=1)
    assert to_multiset(result_df) == to_multiset(
        get_reference_rows(source.folder, name)
    )


@pytest.mark.parametrize("name", ["stream_load_students", "stream_status_alerts"])
def test_stream_tolerates_redelivery_but_fails_on_out_of_order_rows(
    spark, tmp_path, name
):
    source = IncrementalSource(tmp_path / "data", in_order=True)

    def deliver_and_run(chunk_index):
        source.deliver(chunk_index)
        return to_multiset(
            get_all_jobs()[name](spark, source.folder, str(tmp_path / "output"))
        )

    assert deliver_and_run(1) == deliver_and_run(1)
    with pytest.raises(StreamingQueryException, match="OutOfOrderError"):
        deliver_and_run(0)


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_load_students", "students"),
        ("stream_admissions_awaiting_record", "student_mentions"),
    ],
)
def test_compaction_limits_directories_read_per_batch(
    spark, monkeypatch, tmp_path, name, table
):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    source = IncrementalSource(tmp_path / "data", in_order=True)
    warehouse = Warehouse(spark)
    for chunk_index in range(3):
        source.deliver(chunk_index)
    result_df = get_all_jobs()[name](
        spark, source.folder, warehouse.root, files_per_batch=1
    )
    assert to_multiset(result_df) == to_multiset(
        get_reference_rows(source.folder, name)
    )
    assert len(warehouse.table(table).folders()) <= 2


def test_appends_are_compacted_and_replays_are_idempotent(spark, output_dir):
    table = Warehouse(spark, output_dir).table("numbers", "id bigint")
    for batch_id in range(40):
        for _ in range(2):
            table.accumulate(
                spark.range(batch_id, batch_id + 1, numPartitions=1),
                f"batch.{batch_id}",
            )
        assert len(table.folders()) <= tables.MAX_PARTS
    assert to_multiset(table.read()) == to_multiset(spark.range(40))


def test_directory_count_stays_bounded_over_fifty_batches(spark, tmp_path, output_dir):
    for index in range(50):
        add_input_file(
            tmp_path,
            "registry_staging",
            staged(make_registry_version("V1"), start=index),
        )
    warehouse = Warehouse(spark, output_dir)
    dir_counts = []
    append_table, overwrite_table = (
        warehouse.table(name, "source_row bigint") for name in ("every", "last")
    )

    def write_batch(batch):
        append_table.accumulate(batch.rows, batch.label)
        overwrite_table.replace(batch.rows, batch.label)
        dir_counts.append(
            [
                len(list(Path(table.path).iterdir()))
                for table in (append_table, overwrite_table)
            ]
        )

    stream_df = stream_input(spark, str(tmp_path), "registry_staging", 1).select(
        "source_row"
    )
    run_flows(warehouse, [Flow("rows", stream_df, write_batch)])
    assert len(dir_counts) == 50 and list(map(max, *dir_counts)) == [
        tables.MAX_PARTS + 1,
        2,
    ]
    assert append_table.superseded() == overwrite_table.superseded() == []
    assert to_multiset(append_table.read()) == to_multiset(
        spark.range(50)
    ) and overwrite_table.read().collect() == [(49,)]


def test_batch_written_before_checkpoint_commit_is_applied_exactly_once(
    spark, tmp_path, output_dir
):
    name = "stream_application_intake"
    source = IncrementalSource(tmp_path / "data", in_order=False)
    for chunk_index in range(3):
        source.deliver(chunk_index)
    original_upsert = MergeOnReadTable.upsert

    def upsert_then_fail_on_second_batch(table, df, batch):
        original_upsert(table, df, batch)
        assert batch.number != 1

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MergeOnReadTable, "upsert", upsert_then_fail_on_second_batch)
        get_all_jobs()[name](spark, source.folder, output_dir, files_per_batch=1)
    resumed_df = get_all_jobs()[name](
        spark, source.folder, output_dir, files_per_batch=1
    )
    assert to_multiset(resumed_df) == to_multiset(
        get_reference_rows(source.folder, name)
    )


def test_links_are_retracted_and_reassigned(spark, tmp_path, output_dir):
    students = [
        student("S1", "Ko", "Ana"),
        student("S2", "Ko", "Li"),
        student("S3", "Rao", "Sri"),
    ]
    data_dir = write_tables(tmp_path / "data", students=students)

    def deliver_and_link(*versions, start):
        add_input_file(data_dir, "registry_staging", staged(*versions, start=start))
        return to_multiset(
            get_all_jobs()["stream_links"](spark, data_dir, output_dir).drop(
                "match_type"
            )
        )

    initial_links = deliver_and_link(
        make_registry_version("V1", "Ko", "Jo"),
        make_registry_version("V3", "Rao", "Sri"),
        start=1,
    )
    assert initial_links == to_multiset([("S1", "V1", 90), ("S3", "V3", 100)])
    renamed_version = make_registry_version(
        "V3", "Weber", "Jan", last_status_change="2024-01-01"
    )
    updated_links = deliver_and_link(
        make_registry_version("V2", "Ko", "Ana"), renamed_version, start=3
    )
    assert updated_links == to_multiset([("S1", "V2", 100), ("S2", "V1", 90)])
    assert len(list(Path(output_dir, "student_terms").iterdir())) == 1


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path, output_dir):
    name = "stream_load_students"
    source = IncrementalSource(tmp_path / "data", in_order=True)
    source.deliver(0)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            get_all_jobs()[name], spark, source.folder, output_dir, None, "1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for chunk_index in (1, 2):
                query.processAllAvailable()
                source.deliver(chunk_index)
            # The first call may return for a trigger that started before the last files arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert to_multiset(future.result()) == to_multiset(
        get_reference_rows(source.folder, name)
    )


def test_every_streamed_row_is_either_accepted_or_quarantined(
    spark, awkward_dir, output_dir
):
    snapshot = get_all_jobs()["stream_latest_registry"](
        spark, awkward_dir, output_dir
    ).collect()
    quarantined_rows = (
        Warehouse(spark, output_dir).quarantine("current_registry").read().collect()
    )
    _, staging_rows = run_sql(awkward_dir, "SELECT source_row FROM registry_staging")
    assert sum(row.version_count for row in snapshot) + len(quarantined_rows) == len(
        staging_rows
    )
    assert quarantined_rows and all(row.reason for row in quarantined_rows)


def test_merge_on_read_table_deletes_rows_and_compacts_changes(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    schema = "key int, value string"
    table = MergeOnReadTable(warehouse, "kept", schema, ["key"], max_parts=2)
    states = [[(1, "a"), (2, "b")], [(2, None), (3, "c")], [(1, "d"), (3, "c")], []]
    for batch_id, state in enumerate(states):
        df = create_df(spark, state, schema)
        table.exchange(table.read(), df, MicroBatch(df, batch_id, f"batch.{batch_id}"))
        assert to_multiset(table.read()) == to_multiset(state)
        assert len(warehouse.table("kept").folders()) <= 2
