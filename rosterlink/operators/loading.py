"""Compute the changes that an append or an upsert makes to a keyed table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlink.operators.sieve import FEW_KEYS, bloom_prefilter
from rosterlink.operators.skew import build_hot_key_condition, lookup
from rosterlink.sources.scratch import materialize_counted
from rosterlink.specs import StagingMap, TableSpec

# Takes the existing and incoming values for a key, as structs, and returns the values to keep.
# The existing struct is null for a new key.
ConflictResolver = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class AppendRule:
    """Defines which staged rows are selected for appending to the target table.

    Use ``extract_entities`` when staging repeats an entity across rows: null keys are dropped and
    identical rows are deduplicated. Rows that share a key but differ in any column are kept, to be
    rejected as duplicate keys. With ``skip_stored``, rows whose key already exists are skipped
    instead of rejected.
    """

    staged: StagingMap
    extract_entities: bool = False
    skip_stored: bool = False

    @property
    def target(self) -> TableSpec:
        return self.staged.target

    def offered(
        self, staging_df: DataFrame, existing_df: DataFrame, *keep_cols: str
    ) -> DataFrame:
        key_cols = list(self.target.key)
        incoming_df = projected_df = self.staged.project(staging_df, *keep_cols)
        if self.skip_stored and existing_df.count() > FEW_KEYS:
            # Anti-join on the keys alone to avoid shuffling full rows that already exist.
            new_keys_df, count = materialize_counted(
                projected_df.select(*key_cols)
                .distinct()
                .join(existing_df, key_cols, "anti")
            )
            incoming_df = bloom_prefilter(projected_df, new_keys_df, key_cols, count)
        if self.extract_entities:
            incoming_df = incoming_df.dropna(subset=key_cols).distinct()
        if self.skip_stored:
            incoming_df = lookup(
                incoming_df,
                existing_df.select(*key_cols),
                key_cols,
                "anti",
                self.hot_keys(staging_df),
            )
        return incoming_df.select(*projected_df.columns)

    def hot_keys(self, staging_df: DataFrame, *scope: str) -> Column | None:
        """Return a condition matching heavily skewed staging keys within a ``scope``, if any."""
        projected_df = self.staged.project(staging_df, *scope)
        return build_hot_key_condition(
            projected_df, [*scope, *self.target.key], if_too_many=False
        )


def merge_rows(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    spec: TableSpec,
    resolver: ConflictResolver | None = None,
) -> DataFrame:
    """Return the upserted row for each incoming key, with ``merge_action`` and ``is_changed``.

    Expects at most one incoming row per key. It overwrites the entire existing row unless
    ``resolver`` decides otherwise. A row is ``inserted``, ``updated`` if any value differs, or
    else ``unchanged``.
    """
    old, new = F.col("_stored"), F.col("_incoming")
    action = F.when(F.col("is_changed"), "updated").otherwise("unchanged")
    return _merge_by_key(
        existing_df, incoming_df, spec, resolver(old, new) if resolver else new, action
    )


def replace_rows(
    existing_df: DataFrame, incoming_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Like :func:`merge_rows`, but rows are ``inserted`` or ``replaced`` by key alone."""
    return _merge_by_key(
        existing_df, incoming_df, spec, F.col("_incoming"), F.lit("replaced")
    )


def with_merge_actions(
    table_df: DataFrame, merged_df: DataFrame, spec: TableSpec, default_action: str
) -> DataFrame:
    """Add ``merge_action`` to the table, using ``default_action`` for rows not in ``merged_df``."""
    actions_df = merged_df.select(*spec.key, "merge_action")
    return table_df.join(actions_df, list(spec.key), "left").select(
        *spec.column_names,
        F.coalesce("merge_action", F.lit(default_action)).alias("merge_action"),
    )


def _merge_by_key(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    spec: TableSpec,
    resolved_values: Column,
    matched_action: Column,
) -> DataFrame:
    values = F.struct(*spec.value_names)
    old = F.col("_stored")
    output_cols = (
        name if name in spec.key else f"_kept.{name}" for name in spec.column_names
    )
    return (
        incoming_df.select(*spec.key, values.alias("_incoming"))
        .join(
            existing_df.select(*spec.key, values.alias("_stored")),
            list(spec.key),
            "left",
        )
        .withColumn("_kept", resolved_values)
        .withColumn("is_changed", ~old.eqNullSafe(F.col("_kept")))
        .withColumn(
            "merge_action", F.when(old.isNull(), "inserted").otherwise(matched_action)
        )
        .select(*output_cols, "merge_action", "is_changed")
    )
