"""The layout of a job's output directory."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rosterlink.sources.inputs import read_input
from rosterlink.sources.quarantine import Quarantine
from rosterlink.sources.scratch import new_scratch_path
from rosterlink.sources.tables import KeyedTable, Table
from rosterlink.specs import TableSpec

_log = logging.getLogger(__name__)


class Warehouse:
    """Provides access to the tables under ``root``, which defaults to a new scratch path.

    Each instance represents one run and tracks the directories written by that run.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "output")).rstrip("/")
        self._made: set[str] = set()
        _log.info("tables are under %s", self.root)

    def keyed(self, spec: TableSpec, name: str | None = None) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/{name or spec.name}", spec, self._made
        )

    def seeded(self, spec: TableSpec, data_dir: str) -> KeyedTable:
        """Return the keyed table, seeding it from ``data_dir`` if it does not exist yet."""
        table = self.keyed(spec)
        if not table.exists():
            table.create(read_input(self.spark, data_dir, spec.name))
        return table

    def table(self, name: str, schema: StructType | str | None = None) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, self._made)

    def quarantine(self, name: str) -> Quarantine:
        """Return the quarantine of rows rejected from table ``name``, each with its ``reason``."""
        return Quarantine(self.spark, f"{self.root}/quarantine/{name}", made=self._made)

    def report(self, name: str) -> Table:
        return self.table(f"reports/{name}")

    def written_tables(self) -> list[Table]:
        """Return the tables that this run has written to."""
        table_paths = {
            write_path.rpartition("/")[0] for write_path in self._made.copy()
        }
        return [
            Table(self.spark, path, made=self._made) for path in sorted(table_paths)
        ]
