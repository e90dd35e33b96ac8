"""Single-pass writes of validated rows to a table and its quarantine.

Rows are written once, partitioned by validation status, and each partition is then moved into its
table. Accepted and rejected rows therefore share a schema: the table's columns, which are null for
rejected rows, and a struct that holds a rejected row's original staging values.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlink.operators.constraints import conform_to_spec
from rosterlink.sources import filesystem
from rosterlink.sources.tables import REJECTED, VALIDATION_PREFIX, KeyedTable, Table


class Quarantine(Table):
    """A table of rejected rows, each with its rejection ``reason``."""

    def _read(self, paths: Sequence[str], schema: StructType | str | None) -> DataFrame:
        df = self.spark.read.parquet(*paths)
        return df.select(f"{REJECTED}.*") if REJECTED in df.columns else df


class ValidatedWrite:
    """Context manager that holds validated rows in a temporary directory until they are committed.

    A row is accepted if its ``rejection`` struct is null. Its ``audit_cols`` are stored in the
    files but are not part of the table schema. Rejected rows flagged as ``already_processed`` are
    only counted. Uncommitted rows are discarded on exit.
    """

    def __init__(
        self,
        df: DataFrame,
        rejection: Column,
        table: KeyedTable,
        audit_cols: Sequence[str] = (),
        already_processed: Column | None = None,
    ):
        already_processed = (
            F.lit(False) if already_processed is None else already_processed
        )
        status = (
            F.when(rejection.isNull(), "accepted")
            .when(already_processed, "known")
            .otherwise("refused")
        )
        is_accepted, is_rejected = (
            F.col("_verdict") == name for name in ("accepted", "refused")
        )
        classified_df = df.withColumn("_verdict", status).select(
            *(
                F.when(is_accepted, F.col(c)).alias(c)
                for c in (*table.spec.column_names, *audit_cols)
            ),
            F.when(is_rejected, rejection).alias(REJECTED),
            "_verdict",
        )
        self._rows = conform_to_spec(
            classified_df, table.spec, *audit_cols, REJECTED, "_verdict"
        )
        self._table, self._spark = table, table.spark
        self._folder = f"{table.path}/{VALIDATION_PREFIX}{uuid.uuid4().hex}"

    def __enter__(self) -> ValidatedWrite:
        try:
            self._rows.write.partitionBy("_verdict").parquet(self._folder)
        except BaseException:
            self.__exit__()
            raise
        return self

    def __exit__(self, *exc_info: object) -> None:
        filesystem.remove(self._spark, self._folder)

    def counts(self) -> tuple[int, int]:
        """Return the accepted and non-accepted row counts. Call this before committing either."""
        written_df = self._spark.read.schema(self._rows.schema).parquet(self._folder)
        is_accepted = F.col("_verdict") == "accepted"
        return tuple(
            written_df.agg(F.count_if(is_accepted), F.count_if(~is_accepted)).collect()[
                0
            ]
        )

    def accept(self, kind: str, label: str | None = None) -> DataFrame:
        """Commit the accepted rows as an ``append`` or a ``snapshot``, and return them."""
        path = self._add("accepted", self._table, kind, label)
        return self._spark.read.schema(self._table.spec.schema).parquet(path)

    def refuse(
        self, quarantine: Quarantine, kind: str, label: str | None = None
    ) -> None:
        """Commit the rejected rows to ``quarantine`` as an ``append`` or a ``snapshot``."""
        self._add("refused", quarantine, kind, label)

    def _add(self, status: str, table: Table, kind: str, label: str | None) -> str:
        partition_path = f"{self._folder}/_verdict={status}"

        def move_partition(path: str) -> None:
            if not filesystem.exists(self._spark, partition_path):
                self._rows.drop("_verdict").limit(0).write.option(
                    filesystem.SUCCESS_MARKER_OPTION, False
                ).parquet(partition_path)
            filesystem.move(self._spark, partition_path, path)
            filesystem.mark_finished(self._spark, path)

        return table.commit(kind, label, move_partition)
