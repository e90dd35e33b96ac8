"""Create the keyed tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.admissions import KEYED_TABLES
from rosterlink.catalog import job
from rosterlink.session import run_concurrently
from rosterlink.sources.inputs import read_input
from rosterlink.sources.tables import KeyedTable
from rosterlink.sources.warehouse import Warehouse

_CREATION_LABEL = "creation"


@job
def create_admissions_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the three keyed tables from the input data, and describe their columns as written.

    Nothing is written if any of the three already exists, unless an interrupted run of this job
    created it. In that case the missing tables are created.
    """
    warehouse = Warehouse(spark, output_dir)
    parent, *children = tables = [warehouse.keyed(spec) for spec in KEYED_TABLES]
    all_exist = all(table.exists() for table in tables)
    for table in tables:
        table.require_absent(but_for=None if all_exist else _CREATION_LABEL)

    def create_table(table: KeyedTable) -> None:
        table.create(read_input(spark, data_dir, table.spec.name), _CREATION_LABEL)

    create_table(parent)
    run_concurrently(spark, *(partial(create_table, table) for table in children))
    return reduce(DataFrame.unionByName, map(describe_table, tables))


def describe_table(table: KeyedTable) -> DataFrame:
    """Return one row per column with its persisted definition, row count and null count."""
    spec = table.stored_spec()
    key_positions = {name: position for position, name in enumerate(spec.key, start=1)}
    column_summaries = (
        F.struct(
            F.lit(spec.name).alias("table_name"),
            F.lit(column.name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(column.data_type).alias("data_type"),
            F.lit(column.max_length).cast("int").alias("max_length"),
            F.lit(key_positions.get(column.name)).cast("int").alias("key_position"),
            F.lit(column.refers_to).cast("string").alias("refers_to"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(column.name).isNull()).alias("null_count"),
        )
        for position, column in enumerate(spec.columns, start=1)
    )
    return (
        table.read()
        .agg(F.array(*column_summaries).alias("columns"))
        .select(F.inline("columns"))
    )
