"""Small literal columns and DataFrames, built without a Python worker."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def array_literal(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal from one JSON string, avoiding a JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def to_sql_in_list(values: Iterable[str]) -> str:
    """Format strings as a SQL ``IN`` list. Values are hex-encoded, so they need no escaping."""
    return (
        "(" + ", ".join(f"string(X'{value.encode().hex()}')" for value in values) + ")"
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of strings, numbers and booleans, such as the results of a run."""
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(array_literal(records, row_type.simpleString()))
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(0).select(*null_cols).limit(0)
