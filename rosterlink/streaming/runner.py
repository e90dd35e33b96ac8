"""Run streaming queries with exactly-once semantics for each batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rosterlink.sources import filesystem
from rosterlink.sources.scratch import ScratchScope, materialize
from rosterlink.sources.warehouse import Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream. If interrupted, it is replayed with the same rows and ``label``,
    so writes tagged with the label are idempotent."""

    rows: DataFrame
    number: int
    label: str


@dataclass(frozen=True)
class Flow:
    """A named stream and its micro-batch handler."""

    name: str
    stream: DataFrame
    on_batch: Callable[[MicroBatch], object]


def run_flows(
    warehouse: Warehouse, flows: Sequence[Flow], poll_every: str | None = None
) -> None:
    """Run the flows concurrently until all available input is processed.

    Given an interval such as ``5 minutes``, they poll for new input until stopped.
    If one fails, all are stopped. Directories written by this run are removed once the batch that
    superseded them is committed and can no longer be replayed.
    """
    trigger = {"processingTime": poll_every} if poll_every else {"availableNow": True}
    with ExitStack() as stack:
        queries = []
        for flow in flows:
            queries.append(
                _build_stream_writer(warehouse, flow).trigger(**trigger).start()
            )
            stack.callback(queries[-1].stop)
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]
    for flow in flows:
        _remove_superseded(warehouse, flow)


def with_first_seen_flag(stream: DataFrame, flag_col: str) -> DataFrame:
    """Deduplicate each batch and add a column that is true if no earlier batch had the row.

    ``dropDuplicates`` would send all duplicates of a row to one task, while an aggregate combines
    them before the shuffle. There is no watermark, so arbitrarily late duplicates are detected.
    """
    # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
    timestamped = stream.withColumn("_arrived", F.current_timestamp())
    is_first_seen = F.min("_arrived") == F.max("_arrived")
    return timestamped.groupBy(*stream.columns).agg(is_first_seen.alias(flag_col))


def _build_stream_writer(warehouse: Warehouse, flow: Flow) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _remove_superseded(warehouse, flow)
        with ScratchScope(warehouse.spark):
            # Fully evaluate a stateful stream's batch once, even if every write is then skipped.
            materialized = materialize(batch_df, warehouse.spark)
            flow.on_batch(MicroBatch(materialized, batch_id, f"{flow.name}.{batch_id}"))

    return (
        flow.stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", _get_checkpoint_path(warehouse, flow))
    )


def _get_checkpoint_path(warehouse: Warehouse, flow: Flow) -> str:
    return f"{warehouse.root}/streams/{flow.name}"


def _remove_superseded(warehouse: Warehouse, flow: Flow) -> None:
    """Remove superseded data from tables last written by a committed batch of this flow."""
    for table in warehouse.written_tables():
        flow_name, batch_id, *_ = f"{table.last_label()}.".split(".")
        commit_path = f"{_get_checkpoint_path(warehouse, flow)}/commits/{batch_id}"
        if flow_name == flow.name and filesystem.exists(warehouse.spark, commit_path):
            table.remove_superseded()
