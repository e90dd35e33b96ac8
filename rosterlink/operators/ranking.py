"""Row selection, ranking and running totals that avoid sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlink.functions.literals import array_literal
from rosterlink.operators.skew import has_hot_key, lookup
from rosterlink.sources.scratch import materialize, materialize_in_order

Order = Sequence[Column | str]

# monotonically_increasing_id() stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def min_row_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the row with the smallest ``order_by`` values for each key. Nulls sort lowest.

    Partial aggregation lets each task reduce its own rows for a hot key before the shuffle.
    """
    return _select_row_per_key(df, keys, F.min_by, order_by)


def max_row_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the row with the largest ``order_by`` values per key. See :func:`min_row_per_key`."""
    return _select_row_per_key(df, keys, F.max_by, order_by)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows for each key, numbered from 1 in ``rank_col``."""
    # Up to this threshold, Spark applies the per-key limit within each task before the shuffle.
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n <= int(threshold):
        ranked = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked = number_within(df, keys, order_by, rank_col)
    return ranked.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def number_rows(
    df: DataFrame, order_by: Order, out_col: str, in_order: bool = False
) -> DataFrame:
    """Add consecutive row numbers starting at 1, returning the rows sorted if ``in_order`` is set.

    Rows are range-partitioned and sorted. A row's number is its position in its partition plus the
    row count of all preceding partitions. Ties on ``order_by`` are broken arbitrarily.
    """
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK) + 1
    materialize_fn = materialize_in_order if in_order else materialize
    sorted_df = materialize_fn(
        _range_partition_and_sort(df, order_by).withColumn(out_col, position)
    )
    return sorted_df.withColumn(
        out_col, F.col(out_col) + _compute_partition_offset(sorted_df, F.lit(1))
    ).drop("_range")


def number_within(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    out_col: str,
    hot: bool | None = None,
) -> DataFrame:
    """Number the rows within each key from 1, distributing hot keys across multiple tasks.

    If it is already known whether any key is hot, pass ``hot`` to skip sampling for skew.
    """
    if not (has_hot_key(df, keys) if hot is None else hot):
        return df.withColumn(
            out_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    numbered = number_rows(df, [*keys, *order_by], out_col).withColumn(
        "_key", F.struct(*keys)
    )
    group_starts = numbered.groupBy("_key").agg(F.min(out_col).alias("_start"))
    return (
        lookup(numbered, group_starts, ["_key"], "inner")
        .withColumn(out_col, F.col(out_col) - F.col("_start") + 1)
        .drop("_key", "_start")
    )


def running_total(
    df: DataFrame, order_by: Order, amount: Column, out_col: str
) -> DataFrame:
    """Add a global cumulative sum of the integer column ``amount``, including the current row."""
    sorted_df = materialize(_range_partition_and_sort(df, order_by))
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum(amount).over(window) + _compute_partition_offset(sorted_df, amount)
    return sorted_df.withColumn(out_col, total).drop("_range")


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_fn, order_by: Order
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected = df.groupBy(*keys).agg(
        agg_fn(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return selected.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def _range_partition_and_sort(df: DataFrame, order_by: Order) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("_range", F.spark_partition_id())


def _compute_partition_offset(sorted_df: DataFrame, amount: Column) -> Column:
    """Sum ``amount`` over all preceding partitions. Collects one value per partition."""
    partition_sums = dict(sorted_df.groupBy("_range").agg(F.sum(amount)).collect())
    ordered_sums = (
        partition_sums.get(i) or 0 for i in range(max(partition_sums, default=0))
    )
    return array_literal(accumulate(ordered_sums, initial=0), "bigint")[F.col("_range")]
