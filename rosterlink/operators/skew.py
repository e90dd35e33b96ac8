"""Skew-resistant joins for data in which one key accounts for a large share of the rows.

Lookups rely on adaptive query execution (AQE) to split skewed partitions, since it knows the actual
partition sizes and needs no extra job. Many-to-many joins are skewed in their output, which AQE
cannot detect, so they sample for hot keys and join each row to the salt bucket count for its key.
Sampling affects only the partitioning, never the join result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlink.functions.literals import create_literal_df
from rosterlink.session import shuffle_partitions
from rosterlink.sources.scratch import materialize, materialize_counted

# A key with more rows than this setting is split into salt buckets (pieces) of about that size.
ROWS_PER_PIECE_SETTING = "spark.rosterlink.rowsPerPiece"
_DEFAULT_ROWS_PER_PIECE = 100_000

# Many-to-many joins fan out, so their salt buckets are smaller by this factor.
_PAIRING_FACTOR = 100

# Broadcast thresholds for hot keys and filter keys. Larger sets use a regular join.
_BROADCAST_HOT_KEYS = 5_000
_BROADCAST_NUMBERS = 1_000_000

_SAMPLED_ROWS_PER_PIECE = 40


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot: Column | None = None,
) -> DataFrame:
    """Join the possibly skewed ``rows`` to a lookup ``table`` that has few rows per key.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. AQE, enabled by default, splits a skewed
    join only if both inputs come directly from a shuffle and nothing downstream relies on its
    partitioning. An aggregation on the join key, before or after the join, would prevent that.
    Adding one bit of the key's hash to the join keys gives the join its own partitioning, so it
    can always be split.

    AQE splits a partition only once it reaches hundreds of megabytes. Rows whose keys satisfy the
    ``hot`` condition roughly keep their input distribution, regardless of row count.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if rows.select(*on).dtypes != table.select(*on).dtypes:
        raise TypeError(
            f"the keys {list(on)} of a lookup must have the same types on both sides"
        )
    if hot is None:
        rows, table = (df.withColumn("_route", F.hash(*on) > 0) for df in (rows, table))
    else:
        num_salts = F.when(hot, 4 * shuffle_partitions(rows.sparkSession)).otherwise(1)
        rows = rows.withColumn("_route", F.spark_partition_id() % num_salts)
        table = table.withColumn(
            "_route", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
    return rows.join(table, [*on, "_route"], how).drop("_route")


def filter_by_integer_keys(
    rows: DataFrame, keys_df: DataFrame, how: str = "semi"
) -> DataFrame:
    """Filter ``rows`` with a ``semi`` or ``anti`` join on the single integer column of ``keys_df``.

    The keys are counted first and broadcast if there are few enough, to avoid shuffling wide rows.
    """
    keys_df, key_count = materialize_counted(keys_df)
    if key_count <= _BROADCAST_NUMBERS:
        return rows.join(F.broadcast(keys_df), keys_df.columns, how)
    return lookup(rows, keys_df, keys_df.columns, how)


def skew_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys on both sides.

    Each side of a hot key is split into salt buckets, and every combination of a left and a right
    bucket gets its own salted join key. This works for any number of hot keys.
    Neither side is broadcast.
    """
    left, right, join_keys = salt_join_sides(left, right, on)
    return left.join(right.hint("merge"), join_keys).drop(*join_keys[len(on) :])


def salt_join_sides(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of a :func:`skew_join`, salted if needed, and the columns to join on."""
    spark = left.sparkSession
    bucket_size = max(1, _get_rows_per_piece(left) // _PAIRING_FACTOR)
    hot_keys = _find_hot_keys(
        {"_left_pieces": left, "_right_pieces": right}, on, bucket_size
    )
    hot_key_rows = hot_keys.orderBy("_key").limit(_BROADCAST_HOT_KEYS + 1).collect()
    if not hot_key_rows:
        return left, right, list(on)
    if len(hot_key_rows) <= _BROADCAST_HOT_KEYS:
        hot_keys = F.broadcast(
            create_literal_df(spark, hot_key_rows, hot_keys.schema.simpleString())
        )
    else:
        hot_keys = materialize(hot_keys)
    join_keys = [*on, "_left_pieces", "_right_pieces"]

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        # The partition id spreads duplicate rows. Unlike rand(), it is stable across task retries.
        salt = F.xxhash64(F.spark_partition_id(), *df.columns)
        keyed = df.select("*", F.xxhash64(*on).alias("_key"), salt.alias("_salt"))
        salted = lookup(keyed, hot_keys, ["_key"]).select(
            *df.columns,
            F.expr(f"int(pmod(_salt, coalesce({salt_col}, 1))) AS {salt_col}"),
            F.expr(
                f"explode(sequence(0, coalesce({other_salt_col}, 1) - 1)) AS {other_salt_col}"
            ),
        )
        # Small partitions produce many pairs, so AQE must not coalesce them by input size.
        return salted.repartition(shuffle_partitions(spark), *join_keys)

    return (
        add_salt(left, *join_keys[-2:]),
        add_salt(right, *reversed(join_keys[-2:])),
        join_keys,
    )


def has_hot_key(rows: DataFrame, on: Sequence[str]) -> bool:
    """Estimate from a sample whether any key has too many rows for a single task."""
    hot_keys = _find_hot_keys({"pieces": rows}, on, _get_rows_per_piece(rows))
    return bool(hot_keys.orderBy("_key").limit(1).collect())


def build_hot_key_condition(
    rows: DataFrame, on: Sequence[str], if_too_many: bool
) -> Column | None:
    """Build a predicate matching the hot keys found by sampling, or return None if there are none.

    If there are too many hot keys to inline, the predicate is the literal ``if_too_many``.
    """
    hot_keys = _find_hot_keys({"pieces": rows}, on, _get_rows_per_piece(rows))
    hot_key_rows = hot_keys.orderBy("_key").limit(_BROADCAST_HOT_KEYS + 1).collect()
    if len(hot_key_rows) > _BROADCAST_HOT_KEYS:
        return F.lit(if_too_many)
    hashes = ", ".join(f"{key}L" for key, _ in hot_key_rows)
    return F.expr(f"xxhash64({', '.join(on)}) IN ({hashes})") if hot_key_rows else None


def _get_rows_per_piece(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(ROWS_PER_PIECE_SETTING, str(_DEFAULT_ROWS_PER_PIECE))
    )


def _find_hot_keys(
    sides: dict[str, DataFrame], on: Sequence[str], bucket_size: int
) -> DataFrame:
    """Return the hash (``_key``) and per-side salt bucket counts of keys hot on any side."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_PIECE / bucket_size)
    samples = [
        df.select(F.xxhash64(*on).alias("_key"), F.lit(name).alias("side")).sample(
            fraction, 0
        )
        for name, df in sides.items()
    ]
    max_buckets = 4 * shuffle_partitions(samples[0].sparkSession)

    def estimate_buckets(name: str) -> Column:
        num_buckets = f"ceil(count_if(side = '{name}') / {bucket_size * fraction}D)"
        return F.expr(
            f"int(least({max_buckets}, greatest(1, {num_buckets}))) AS {name}"
        )

    bucket_counts = (
        reduce(DataFrame.union, samples)
        .groupBy("_key")
        .agg(*map(estimate_buckets, sides))
    )
    return bucket_counts.filter(" OR ".join(f"{name} > 1" for name in sides))
