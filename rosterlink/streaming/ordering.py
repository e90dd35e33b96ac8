"""Streams whose rows must be applied in ``source_row`` order, regardless of file arrival order."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlink.functions.literals import create_literal_df
from rosterlink.operators.skew import lookup
from rosterlink.sources.inputs import stream_input
from rosterlink.sources.scratch import measure
from rosterlink.sources.warehouse import Warehouse
from rosterlink.streaming.runner import MicroBatch, Flow

_CHUNK_BITS = 32


class OutOfOrderError(Exception):
    """A new row arrived after rows with a higher ``source_row`` had been applied."""


def ordered_flow(
    warehouse: Warehouse,
    name: str,
    data_dir: str,
    table: str,
    on_batch: Callable[[MicroBatch], object],
    files_per_batch: int | None = None,
) -> Flow:
    """Build a flow whose batches cover ascending, non-overlapping ranges of ``source_row``.

    File timestamps do not reflect row order, so all pending files are read together and split
    into ranges, one for every ``files_per_batch`` files. A row at or below the high-water mark is
    skipped if it is a redelivery. Otherwise it would have changed output that is already written,
    so the stream fails with :class:`OutOfOrderError` before the backlog is applied.
    """
    spark = warehouse.spark
    seen_table = warehouse.table(f"progress/{name}/seen", "source_row bigint")
    high_water_table = warehouse.table(f"progress/{name}/highest", "source_row bigint")
    source_row = F.col("source_row")

    def process_backlog(backlog: MicroBatch) -> None:
        df = backlog.rows
        if high_water_table.exists(before=backlog.label):
            high_water_mark = (
                high_water_table.read(before=backlog.label).first().source_row
            )
            _require_late_rows_seen(
                df.filter(source_row <= high_water_mark),
                seen_table.read(before=backlog.label),
                high_water_mark,
            )
            df = df.filter(source_row > high_water_mark)
        min_row, max_row, num_files = measure(
            df,
            first=F.min(source_row),
            last=F.max(source_row),
            files=F.count_distinct("_file"),
        ).values()
        if not num_files:
            return
        num_chunks = math.ceil(num_files / (files_per_batch or num_files))
        bounds = [
            min_row + (max_row - min_row + 1) * i // num_chunks
            for i in range(num_chunks + 1)
        ]
        for i in range(num_chunks):
            chunk = df.filter(source_row.between(bounds[i], bounds[i + 1] - 1)).drop(
                "_file"
            )
            on_batch(
                MicroBatch(
                    chunk, (backlog.number << _CHUNK_BITS) + i, f"{backlog.label}.{i}"
                )
            )
        seen_table.accumulate(df.select(source_row).distinct(), backlog.label)
        high_water_table.replace(
            create_literal_df(spark, [(max_row,)], "source_row bigint"), backlog.label
        )

    stream = stream_input(spark, data_dir, table)
    return Flow(
        name,
        stream.withColumn("_file", F.xxhash64("_metadata.file_path")),
        process_backlog,
    )


def _require_late_rows_seen(
    late_rows: DataFrame, seen_rows: DataFrame, high_water_mark: int
) -> None:
    min_late_row = measure(late_rows, first=F.min("source_row"))["first"]
    if min_late_row is not None:
        seen_in_range = seen_rows.filter(F.col("source_row") >= min_late_row)
        unseen = lookup(
            late_rows.select("source_row"), seen_in_range, ["source_row"], "anti"
        ).first()
        if unseen:
            raise OutOfOrderError(
                f"source_row {unseen.source_row} arrived after the rows up to {high_water_mark} took effect; "
                "run the stream into a new output folder to apply all files in order"
            )
