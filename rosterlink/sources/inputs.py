"""Batch and streaming readers that apply the declared schemas to the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlink.admissions import INPUT_SCHEMAS


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest file first."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
