"""Parquet tables with atomic writes.

Each write goes to a new numbered directory and is committed once its ``_SUCCESS`` marker exists, so
interrupted writes are ignored. A ``snapshot`` holds the whole table, an ``append`` adds rows, and
``changes`` upserts rows by key. A name such as ``00000019-append.4`` means that the writes from
number 4 onward were compacted into this one. A table supports only one writer at a time.

Files are never overwritten, so previously read DataFrames remain valid. Superseded directories are
deleted only on request, and only by the run that wrote them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlink.functions.literals import create_empty_df
from rosterlink.operators.constraints import conform_to_spec
from rosterlink.operators.ranking import max_row_per_key
from rosterlink.sources import filesystem
from rosterlink.specs import TableSpec

# The part count at which an incrementally written table has its newest parts compacted.
MAX_PARTS = 16

# For single-pass writes to a table and its quarantine: the column that holds rejected rows,
# and the prefix of the temporary directory that holds all rows until they are committed.
REJECTED = "_refused"
VALIDATION_PREFIX = "screening-"

_LABEL_PATTERN = r"[A-Za-z0-9_.-]+"
_FOLDER_NAME_PATTERN = re.compile(
    rf"(\d+)-(snapshot|append|changes)(?:\.(\d+))?(?:-({_LABEL_PATTERN}))?"
)


class TableExistsError(Exception):
    """Raised when creating a table that already exists."""


class _Write(NamedTuple):
    number: int
    kind: str
    since: int
    label: str | None
    path: str


class Table:
    """A table at ``path``. Its schema is inferred from the files unless provided.

    A write's optional label is an idempotency key: repeating the write is a no-op that returns the
    originally written rows, so interrupted jobs can be rerun. Directories created by this instance
    are tracked in ``made``, which is shared by all tables in a run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        made: set[str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._made = set() if made is None else made

    def exists(self, before: str | None = None) -> bool:
        """Return whether any write was committed, optionally prior to the label ``before``."""
        return bool(self._current(before))

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table, or its state prior to the write labelled ``before``."""
        writes = self._current(before)
        if not writes:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._combined(writes, self._schema)

    def read_or_empty(self, before: str | None = None) -> DataFrame:
        """Read the table, or return an empty DataFrame with the provided schema if it is absent."""
        return (
            self.read(before)
            if self.exists(before)
            else create_empty_df(self.spark, self._schema)
        )

    def parts(self, before: str | None = None) -> list[DataFrame]:
        """Return one DataFrame per directory in :meth:`folders`."""
        return [self._read([path], self._schema) for path in self.folders(before)]

    def folders(self, before: str | None = None) -> list[str]:
        """Return the directories that :meth:`read` scans, newest first."""
        return [write.path for write in self._current(before)]

    def last_label(self) -> str | None:
        """Return the label of the latest committed write."""
        return next(
            (write.label for write in self._writes() if self._is_finished(write)), None
        )

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        return self._write(df, "append", label)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        return self._write(df, "snapshot", label)

    def accumulate(
        self,
        df: DataFrame,
        label: str,
        max_parts: int | None = None,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Append with periodic compaction to limit the number of parts to read.

        ``compact_fn`` is applied to the combined rows during compaction. Returns all rows written.
        """
        to_compact, kind = self._to_fold("append", label, max_parts or MAX_PARTS)
        if to_compact:
            df = compact_fn(df.union(self._combined(to_compact, df.schema)))
        return self._write(df, kind, label)

    def commit(
        self, kind: str, label: str | None, write_fn: Callable[[str], None]
    ) -> str:
        """Commit a write and return its directory.

        ``write_fn`` must create the directory and its success marker. It is skipped if ``label``
        is already committed.
        """
        if label is not None and not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        writes = self._writes()
        if committed_write := self._finished_with(label, writes):
            return committed_write.path
        number = writes[0].number + 1 if writes else 1
        path = f"{self.path}/{number:08d}-{kind}" + (f"-{label}" if label else "")
        write_fn(path)
        self._made.add(path)
        return path

    def superseded(self) -> list[str]:
        """Return the directories of superseded writes and those orphaned by killed loads."""
        active_writes = self._current()
        names = filesystem.list_child_names(self.spark, self.path)
        older_writes = (
            w
            for w in self._writes()
            if active_writes and w.number < active_writes[0].number
        )
        orphaned_paths = [
            f"{self.path}/{name}"
            for name in names
            if name.startswith(VALIDATION_PREFIX)
        ]
        return [w.path for w in older_writes if w not in active_writes] + orphaned_paths

    def remove_superseded(self) -> None:
        """Delete only the :meth:`superseded` directories that this run created.

        Call this only when no previously read DataFrame is in use and no write will be retried.
        """
        for path in self._made.intersection(self.superseded()):
            filesystem.remove(self.spark, path)
            self._made.discard(path)

    def stored_spec(self) -> TableSpec:
        """Read a keyed table's spec from its Parquet schema metadata."""
        schema = self.spark.read.parquet(self.folders()[-1]).schema
        return TableSpec.from_schema(self.path.rpartition("/")[2], schema)

    def _key(self) -> list[str]:
        return list(self.stored_spec().key)

    def _read(self, paths: Sequence[str], schema: StructType | str | None) -> DataFrame:
        if schema:
            return self.spark.read.schema(schema).parquet(*paths)
        return self.spark.read.parquet(*paths).drop(REJECTED)

    def _combined(
        self, writes: Sequence[_Write], schema: StructType | str | None
    ) -> DataFrame:
        """Merge the writes on read. Base rows are not shuffled as long as the changes are small."""
        base_paths = [write.path for write in writes if write.kind != "changes"]
        change_dfs = [
            self._read([write.path], schema).withColumn("_write", F.lit(write.number))
            for write in writes
            if write.kind == "changes"
        ]
        if not change_dfs:
            return self._read(base_paths, schema)
        key = self._key()
        updates_df = reduce(DataFrame.union, change_dfs)
        if len(change_dfs) > 1:
            updates_df = max_row_per_key(updates_df, key, ["_write"])
        updates_df = updates_df.drop("_write")
        return (
            _upsert(self._read(base_paths, schema), updates_df, key)
            if base_paths
            else updates_df
        )

    def _to_fold(
        self, kind: str, label: str | None, max_parts: int
    ) -> tuple[list[_Write], str]:
        """Return the parts to compact into the next write, and that write's resulting kind.

        A part is skipped while it is larger than all newer parts combined. A row is therefore
        rewritten only when its part roughly doubles, and small writes never rewrite a large table.
        """
        active_writes = self._current(label)
        if len(active_writes) < max_parts:
            return [], kind
        sizes = [filesystem.size(self.spark, write.path) for write in active_writes]
        cutoffs = range(math.ceil(max_parts / 2), len(active_writes))
        to_compact = active_writes[
            : next((i for i in cutoffs if sizes[i] > sum(sizes[:i])), None)
        ]
        if to_compact == active_writes:
            return to_compact, "snapshot"
        kind = (
            "changes" if any(write.kind == "changes" for write in to_compact) else kind
        )
        return to_compact, f"{kind}.{to_compact[-1].since}"

    def _write(self, df: DataFrame, kind: str, label: str | None) -> DataFrame:
        writer = df.write.option(filesystem.SUCCESS_MARKER_OPTION, True)
        return self.spark.read.schema(df.schema).parquet(
            self.commit(kind, label, writer.parquet)
        )

    def _current(self, before: str | None = None) -> list[_Write]:
        writes = self._writes()
        cutoff_write = self._finished_with(before, writes)
        active_writes = []
        upper_bound = cutoff_write.number if cutoff_write else math.inf
        for write in writes:
            if write.number < upper_bound and self._is_finished(write):
                active_writes.append(write)
                upper_bound = write.since
        return active_writes

    def _writes(self) -> list[_Write]:
        """List all writes, including uncommitted ones, newest first."""
        writes = []
        for name in filesystem.list_child_names(self.spark, self.path):
            if match := _FOLDER_NAME_PATTERN.fullmatch(name):
                number, kind, since, label = match.groups()
                since = 0 if kind == "snapshot" else int(since or number)
                writes.append(
                    _Write(int(number), kind, since, label, f"{self.path}/{name}")
                )
        return sorted(writes, key=lambda write: -write.number)

    def _is_finished(self, write: _Write) -> bool:
        return filesystem.exists(
            self.spark, f"{write.path}/{filesystem.SUCCESS_MARKER}"
        )

    def _finished_with(
        self, label: str | None, writes: Sequence[_Write]
    ) -> _Write | None:
        matching_writes = (write for write in writes if label and write.label == label)
        return next(filter(self._is_finished, matching_writes), None)


class KeyedTable(Table):
    """A table that stores its spec and conforms writes to the spec's column order and types."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        made: set[str] | None = None,
    ):
        super().__init__(spark, path, spec.schema, made)
        self.spec = spec

    def create(self, df: DataFrame | None = None, label: str | None = None) -> None:
        """Create the table, empty or from ``df``. An existing table is never replaced."""
        self.require_absent(label)
        self.replace(self.read_or_empty() if df is None else df, label)

    def require_absent(self, but_for: str | None = None) -> None:
        """Raise if the table exists, unless it was created by the write labelled ``but_for``."""
        if self.exists(before=but_for):
            raise TableExistsError(
                f"table {self.spec.name} already exists at {self.path}"
            )

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        return super().append(conform_to_spec(df, self.spec), label)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        return super().replace(conform_to_spec(df, self.spec), label)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert rows by primary key. Keys in ``df`` must be unique.

        Apart from compaction, only these rows are written. An empty, unlabelled upsert is a no-op.
        """
        if label is None and df.isEmpty():
            return
        df = conform_to_spec(df, self.spec)
        to_compact, kind = self._to_fold("changes", label, MAX_PARTS)
        if to_compact:
            df = _upsert(self._combined(to_compact, self._schema), df, self._key())
        self._write(df, kind, label)

    def _key(self) -> list[str]:
        return list(self.spec.key)


def _upsert(base_df: DataFrame, updates_df: DataFrame, key: list[str]) -> DataFrame:
    return updates_df.union(
        base_df.join(updates_df, key, "anti").select(*updates_df.columns)
    )
