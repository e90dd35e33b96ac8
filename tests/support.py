"""Test helpers for building input directories and comparing results."""

import os
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from rosterlink.admissions import INPUT_SCHEMAS
from rosterlink.operators.matching import LinkSpec, NameMatcher
from rosterlink.plain_sql import build_sql_query
from rosterlink.session import run_concurrently
from rosterlink.sources import filesystem

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_schema(ddl):
    fields = (field.split() for field in ddl.split(","))
    return pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])


def create_df(spark, rows, ddl):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = arrow_schema(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def add_input_file(data_dir, table, rows):
    """Append dict rows to an input table as a new Parquet file. Omitted columns are null."""
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    part_number = len(list(path.iterdir()))
    temp_path = path / "_arriving"
    pq.write_table(
        pa.Table.from_pylist(rows, arrow_schema(INPUT_SCHEMAS[table])), temp_path
    )
    # Streaming sources order files by modification time and must not see a partial write.
    os.utime(temp_path, (1_700_000_000 + part_number,) * 2)
    temp_path.rename(path / f"part-{part_number:05d}.parquet")


def write_tables(data_dir, **tables):
    """Write the input tables to a directory and return its path. Omitted tables are empty."""
    for table in INPUT_SCHEMAS:
        add_input_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def staged(*rows, start=1):
    """Add default staging metadata and a sequential ``source_row`` to each row."""
    defaults = {"batch_id": 1, "exported_at": datetime(2024, 1, 1)}
    return [
        {"source_row": row_num, **defaults, **row}
        for row_num, row in enumerate(rows, start)
    ]


def student(student_id, last_name, first_name):
    return {"student_id": student_id, "last_name": last_name, "first_name": first_name}


def make_registry_version(registry_id, last_name=None, first_name=None, **columns):
    names = {"surname_primary_name": last_name, "given_name": first_name}
    return {"registry_id": registry_id, **names, **columns}


def run_sql(data_dir, query):
    """Run a DuckDB query against a data directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def get_reference_rows(data_dir, query_name):
    """Return the expected rows from the named brute-force SQL query."""
    return run_sql(data_dir, build_sql_query(query_name))[1]


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset for unordered comparison, rounding doubles."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(f"{value:.9f}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def collect_job_results(spark, data_dir, *jobs):
    """Run jobs concurrently and return their collected rows, keyed by job."""
    tasks = (lambda job=job: job(spark, data_dir).collect() for job in jobs)
    return dict(zip(jobs, run_concurrently(spark, *tasks)))


def assert_one_to_one(links):
    assert (
        len({link[0] for link in links})
        == len({link[1] for link in links})
        == len(links)
    )


def make_name_matcher(spark, left, right, **spec):
    """Build a NameMatcher from two lists of (id, last name, first name) tuples."""
    name_ddl = "last_name string, first_name string"
    return NameMatcher(
        create_df(spark, left, f"student_id string, {name_ddl}"),
        create_df(spark, right, f"registry_id string, {name_ddl}"),
        LinkSpec(**spec),
    )


def count_jobs(spark, action):
    """Count the Spark jobs triggered by an action."""
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setJobGroup(group_id, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group_id))


def count_rows_moved(df):
    """Return a DataFrame's row count plus the shuffle records written by its plan."""
    total = len(df.collect())
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        shuffle_metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        total += shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
        is_stage = node.nodeName().endswith("QueryStage")
        nodes += (
            [node.plan()] if is_stage else map(children.apply, range(children.size()))
        )
    return total


def count_rows_moved_by_action(action):
    """Sum :func:`count_rows_moved` over every DataFrame an action writes and the one it returns."""
    row_counts = []
    original_init = DataFrameWriter.__init__

    def record_rows_moved(df):
        is_adaptive = (
            df._jdf.queryExecution().executedPlan().nodeName() == "AdaptiveSparkPlan"
        )
        row_counts.append(count_rows_moved(df) if is_adaptive else df.count())

    def recording_init(writer, df):
        record_rows_moved(df)
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", recording_init):
        record_rows_moved(action())
    return sum(row_counts)


class Interrupted(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def interrupted_at(table_path, occurrence=1):
    """Interrupt a table write after its data files are written but before its success marker."""
    write = DataFrameWriter.parquet
    mark_finished = filesystem.mark_finished
    counter = count(1)

    def should_interrupt(path):
        parent_dir, _, name = path.rpartition("/")
        return (
            parent_dir == table_path
            and name[0].isdigit()
            and next(counter) == occurrence
        )

    def failing_write(writer, path):
        if not should_interrupt(path):
            return write(writer, path)
        write(writer.option(filesystem.SUCCESS_MARKER_OPTION, False), path)
        raise Interrupted(path)

    def failing_mark_finished(spark, path):
        if should_interrupt(path):
            raise Interrupted(path)
        mark_finished(spark, path)

    with (
        patch.object(DataFrameWriter, "parquet", failing_write),
        patch.object(filesystem, "mark_finished", failing_mark_finished),
    ):
        yield
