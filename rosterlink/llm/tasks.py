"""Helpers for running this package's Arrow functions in Spark tasks."""

from __future__ import annotations

import gc
import io
import zipfile
from collections.abc import Callable
from functools import cache
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

import rosterlink
from rosterlink.llm.texts import SLICE_BYTES, slice_by_bytes
from rosterlink.sources import filesystem
from rosterlink.sources.scratch import new_scratch_path

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to executors as a zip archive in the shared scratch directory.

    Skipped if the library was loaded from an archive, since ``--py-files`` already distributed it.
    """
    context = spark.sparkContext
    package_dir = Path(rosterlink.__file__).parent
    if context in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    fs, archive_path = filesystem.resolve_path(
        spark, new_scratch_path(spark, "library") + ".zip"
    )
    stream = fs.create(archive_path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    fs.deleteOnExit(archive_path)
    context.addPyFile(fs.makeQualified(archive_path).toString())
    _shipped_contexts.add(context)


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def build_arrow_table(schema: pa.Schema, *columns: object) -> pa.Table:
    """Build a table from lists, NumPy arrays or Arrow arrays, using the schema's order and types."""
    return pa.Table.from_arrays(list(columns), schema=schema)


def with_text_columns(
    df: DataFrame,
    text_column: str,
    compute: Callable[[pa.Array], pa.Table],
    schema: pa.Schema,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``compute`` derives from the text column, without a shuffle.

    Only the text column is serialized to Python. New columns replace input columns of the same name.
    """
    ship_library(df.sparkSession)

    @F.arrow_udf(from_arrow_schema(schema))
    def derive_columns(texts: pa.Array) -> pa.Array:
        tables = [
            schema.empty_table(),
            *map(compute, slice_by_bytes(texts, slice_bytes)),
        ]
        columns = [
            values.combine_chunks() for values in pa.concat_tables(tables).columns
        ]
        return pa.StructArray.from_arrays(columns, fields=list(schema))

    derived = derive_columns(column(text_column).cast("string"))
    return df.withColumns({name: derived[name] for name in schema.names})


def release_memory() -> None:
    """Release unused memory to the OS, so a reused worker does not stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@cache
def prepare_for_short_tasks() -> None:
    """Freeze the worker's current objects so the garbage collection after each task skips them.

    Scanning the loaded modules takes longer than a short task. Reference cycles that are alive at
    this point will never be freed, so they must not include large objects.
    """
    if TaskContext.get():
        gc.collect()
        gc.freeze()


def get_unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    return "_" * (1 + max(map(len, df.columns)))
