"""A keyed merge-on-read table, maintained by a single stream that writes per-batch deltas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlink.operators.ranking import max_row_per_key
from rosterlink.sources.warehouse import Warehouse
from rosterlink.streaming.runner import MicroBatch


class MergeOnReadTable:
    """Changes are appended, and reads resolve the latest row per key. Once there are ``max_parts``
    parts, the next write compacts the newer ones to one row per key."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        key: list[str],
        max_parts: int | None = None,
    ):
        self._table = warehouse.table(
            name, f"{schema}, _removed boolean, _batch bigint"
        )
        self._key = key
        self._max_parts = max_parts

    def read(self) -> DataFrame:
        """Return the current snapshot, which is empty before the first batch."""
        return self._current(None)

    def before(self, batch: MicroBatch) -> DataFrame:
        """Return the snapshot from before this batch, even when the batch is replayed."""
        return self._current(batch.label)

    def existed_before(self, batch: MicroBatch) -> bool:
        return self._table.exists(batch.label)

    def upsert(self, df: DataFrame, batch: MicroBatch) -> DataFrame:
        """Insert or replace these rows, and return them as written."""
        written = self._write(df.withColumn("_removed", F.lit(False)), batch)
        return written.filter(F.col("_batch") == batch.number).select(*df.columns)

    def exchange(self, old: DataFrame, new: DataFrame, batch: MicroBatch) -> None:
        """Replace the table's ``old`` rows with ``new``, writing only changes and tombstones."""
        row_struct = F.struct(*new.columns)
        differences = (
            new.withColumn("_new", row_struct)
            .join(old.select(*self._key, row_struct.alias("_old")), self._key, "full")
            .filter("_new IS DISTINCT FROM _old")
        )
        self._write(
            differences.selectExpr(*new.columns, "_new IS NULL AS _removed"), batch
        )

    def _write(self, changes: DataFrame, batch: MicroBatch) -> DataFrame:
        changes = changes.withColumn("_batch", F.lit(batch.number).cast("bigint"))
        return self._table.accumulate(
            changes, batch.label, self._max_parts, self._latest
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        return max_row_per_key(changes, self._key, ["_batch"])

    def _current(self, before: str | None) -> DataFrame:
        """Merge the deltas into the base part, which is not shuffled while they are small."""
        *deltas, snapshot = self._table.parts(before) or [
            self._table.read_or_empty(before)
        ]
        if deltas:
            latest = self._latest(reduce(DataFrame.unionByName, deltas))
            snapshot = (
                snapshot.join(latest, self._key, "anti")
                .unionByName(latest)
                .select(*snapshot.columns)
            )
        return snapshot.filter("NOT _removed").drop("_removed", "_batch")
