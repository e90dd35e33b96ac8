"""Materialization of intermediate results to shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from contextvars import ContextVar
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from rosterlink.session import run_concurrently
from rosterlink.sources import filesystem

# Disable dictionary encoding so that file size is a better estimate of broadcast size.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    filesystem.SUCCESS_MARKER_OPTION: False,
}

_active_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="rosterlink-")
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/rosterlink-{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write a DataFrame to the scratch directory as Parquet and read it back.

    This truncates the lineage, allows column pruning downstream, and gives Spark accurate sizes
    for broadcast decisions. The files are deleted when the active :class:`ScratchScope` exits, or
    at application exit if there is none. They are read with ``spark``, which defaults to the
    DataFrame's session. ``options`` are passed to the Parquet writer.
    """
    spark = spark or rows.sparkSession
    return _write(rows, spark, new_scratch_path(spark, "scratch"), **options)


def materialize_in_order(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but use a checkpoint to preserve partitioning and ordering."""
    sc = rows.sparkSession.sparkContext
    scratch_dir = get_scratch_dir(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    checkpoint_df = rows.checkpoint()
    _register_for_cleanup(
        rows.sparkSession,
        checkpoint_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    )
    return checkpoint_df


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def materialize_measured(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with aggregate metrics over all written rows."""
    materialized_df = materialize(rows)
    return materialized_df, measure(materialized_df, **metrics)


def measure(rows: DataFrame, **metrics: Column) -> dict:
    """Compute aggregate metrics over all rows and return them by name."""
    # Avoid DataFrame.observe: in Spark 4.1 it leaves the session unable to apply MLlib models.
    return dict(zip(metrics, rows.agg(*metrics.values()).collect()[0]))


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.count()


class ScratchScope:
    """Context manager that cleans up the files written by :func:`materialize` in its scope.

    DataFrames materialized in the scope are invalid after exit. Use :meth:`keep` to retain a copy.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.made: list[str] = []

    def __enter__(self) -> ScratchScope:
        self._outer = _active_scope.get()
        self._token = _active_scope.set(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _active_scope.reset(self._token)
        for path in self.made:
            filesystem.remove(self._spark, path)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame in the enclosing scope, so the result outlives this one."""
        token = _active_scope.set(self._outer)
        try:
            return materialize(rows)
        finally:
            _active_scope.reset(token)


class IterationCheckpointer:
    """Materializes each iteration's state, then deletes the previous iteration's files."""

    def __init__(self, spark: SparkSession, **options: str):
        self._spark, self._options = spark, options
        self._path: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state, invalidating the previously returned DataFrame."""
        previous_path, self._path = self._path, new_scratch_path(self._spark, "scratch")
        materialized_df = _write(rows, self._spark, self._path, **self._options)
        if previous_path:
            filesystem.remove(self._spark, previous_path)
        return materialized_df


def _write(
    rows: DataFrame, spark: SparkSession, path: str, **options: str
) -> DataFrame:
    try:
        rows.write.options(**_WRITE_OPTIONS, **options).parquet(path)
    finally:
        _register_for_cleanup(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


def _register_for_cleanup(spark: SparkSession, path: str) -> None:
    scope = _active_scope.get()
    if scope is None:
        fs, hadoop_path = filesystem.resolve_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    else:
        scope.made.append(path)
