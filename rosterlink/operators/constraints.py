"""Validate rows against a table spec, using queries that return the violations.

Rows are validated as staged, before any cast, so that an invalid value is reported instead of
failing the job. ``reason`` lists a row's violations as ``problem:column``, separated by ``;``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlink.functions.dates import parse_date
from rosterlink.functions.text import exceeds_length
from rosterlink.operators.skew import lookup
from rosterlink.sources.scratch import materialize_all
from rosterlink.specs import ColumnSpec, StagingMap, TableSpec


class ConstraintViolation(Exception):
    """Raised when rows violate a table's constraints. Nothing has been written."""

    def __init__(self, table: str, rows_by_reason: Mapping[str, int]):
        self.table = table
        self.rows_by_reason = dict(rows_by_reason)
        summary = ", ".join(
            f"{n} x {reason}" for reason, n in sorted(rows_by_reason.items())
        )
        super().__init__(f"rows refused by {table}: {summary}")


class ConstraintCheck(NamedTuple):
    """A violation type for a column, the condition that detects it, and the value checked."""

    problem: str
    column: str
    test: Column
    value: Column | None = None

    @property
    def label(self) -> str:
        return f"{self.problem}:{self.column}"


def conform_to_spec(df: DataFrame, spec: TableSpec, *keep_cols: str) -> DataFrame:
    """Select the spec's columns in their declared order and types, followed by ``keep_cols``.

    Missing columns get their default, if they have one. Validate the rows first: a value that
    cannot be cast fails the job.
    """
    for column in spec.columns:
        if column.default is not None and column.name not in df.columns:
            df = df.withColumn(column.name, F.lit(column.default))
    conversions = _build_conversions(df, spec)
    typed_cols = []
    for column, field in zip(spec.columns, spec.schema):
        value = staged = F.col(column.name)
        if column.name in conversions:
            value = conversions[column.name]
            error_message = F.concat(
                F.lit(f"unreadable {spec.name}.{column.name}: "), staged
            )
            cast_failed = value.isNull() & (F.trim(staged) != "")
            value = F.when(cast_failed, F.raise_error(error_message)).otherwise(value)
        typed_cols.append(value.alias(column.name, metadata=field.metadata))
    return df.select(*typed_cols, *keep_cols)


def filter_valid_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that pass :func:`build_row_checks`, cast to the declared types."""
    return accepted(cast_and_validate_rows(df, spec))


def cast_and_validate_rows(
    df: DataFrame, spec: TableSpec, staged_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Cast all rows to the declared types and add a ``reason`` per :func:`build_row_checks`.

    A value that cannot be cast becomes null. Reasons refer to columns by their ``staged_names``.
    """
    conversions = _build_conversions(df, spec)
    converted = {name: F.col(f"_converted.{name}") for name in conversions}
    checks = [
        ConstraintCheck(problem, (staged_names or {}).get(name, name), condition)
        for name, column in zip(spec.column_names, spec.columns)
        for problem, condition in _build_violation_conditions(
            spec, column, F.col(name), converted.get(name)
        ).items()
    ]
    # A filter cannot be pushed below a generator, so each string is parsed once instead of twice.
    converted_struct = F.struct(
        *(value.alias(name) for name, value in conversions.items())
    )
    parsed_df = df.withColumn("_converted", F.explode_outer(F.array(converted_struct)))
    return with_reason(parsed_df, checks).withColumns(converted).drop("_converted")


def build_row_checks(df: DataFrame, spec: TableSpec) -> list[ConstraintCheck]:
    """Build the row-level checks, which do not depend on other rows.

    ``missing`` is a null in the primary key. ``too_long``, ``bad_date`` and ``bad_value`` are
    values that do not fit their column.
    """
    return build_staging_checks(df, StagingMap(spec.name, spec))


def build_staging_checks(
    staging_df: DataFrame, *mappings: StagingMap
) -> list[ConstraintCheck]:
    """Build the row-level checks for all targets, deduplicated by problem and staging column."""
    staged_types = dict(staging_df.dtypes)
    checks = {}
    for mapping in mappings:
        for column in mapping.target.columns:
            name = mapping.staged_name(column.name)
            value = mapping.staged_value(column.name)
            if name not in staged_types and column.default is not None:
                continue
            converted = _converted(column, value, staged_types[name])
            for problem, condition in _build_violation_conditions(
                mapping.target, column, value, converted
            ).items():
                checks.setdefault(
                    (problem, name), ConstraintCheck(problem, name, condition, value)
                )
    return list(checks.values())


def validate_staging(staging_df: DataFrame, *mappings: StagingMap) -> DataFrame:
    """Return the staged rows, unchanged, with a ``reason`` from :func:`build_staging_checks`."""
    return with_reason(staging_df, build_staging_checks(staging_df, *mappings))


def with_reason(df: DataFrame, checks: Sequence[ConstraintCheck]) -> DataFrame:
    """Add a ``reason`` column listing the failed checks, or null if the row passes all of them."""
    reason = F.concat_ws(";", *(F.when(check.test, check.label) for check in checks))
    has_violation = reduce(or_, (check.test for check in checks))
    return df.withColumn("reason", F.when(has_violation, reason))


def accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NULL").drop("reason")


def refused(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NOT NULL")


def explode_violations(df: DataFrame) -> DataFrame:
    """Explode ``reason`` into ``problem`` and ``column_name``, with the count in ``faults``."""
    labels = F.split("reason", ";")
    df = df.withColumn("faults", F.array_size(labels))
    return df.withColumn("reason", F.explode(labels)).select(
        *df.drop("reason").columns,
        F.substring_index("reason", ":", 1).alias("problem"),
        F.substring_index("reason", ":", -1).alias("column_name"),
    )


def require_no_violations(validated_df: DataFrame, table: str) -> None:
    """Raise :class:`ConstraintViolation` if any row has a non-null ``reason``."""
    # Safe to collect: each distinct reason is a combination of the table's few checks.
    rows_by_reason = dict(refused(validated_df).groupBy("reason").count().collect())
    if rows_by_reason:
        raise ConstraintViolation(table, rows_by_reason)


def find_duplicate_keys(
    incoming_df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return duplicate keys with ``offered_rows`` and ``stored_rows``, ignoring keys with nulls."""
    combined_df = incoming_df.selectExpr(*key_cols, "true AS offered").unionByName(
        existing_df.selectExpr(*key_cols, "false AS offered")
    )
    return (
        combined_df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(
            F.count_if("offered").alias("offered_rows"),
            F.count_if(~F.col("offered")).alias("stored_rows"),
        )
        .filter("offered_rows + stored_rows > 1")
    )


def find_orphan_values(
    child_df: DataFrame, column: str, parent_df: DataFrame, *group_cols: str
) -> DataFrame:
    """Return non-null ``column`` values missing from the parent table, with their ``row_count``."""
    grouped = child_df.dropna(subset=column).groupBy(*group_cols, column)
    counts_df = grouped.agg(F.count("*").alias("row_count"))
    return counts_df.join(parent_df.select(column), column, "anti")


def validate_constraints(
    incoming_df: DataFrame,
    spec: TableSpec,
    existing_df: DataFrame | None = None,
    parents: Mapping[str, DataFrame] | None = None,
    scope: Sequence[str] = (),
    keys_first: bool = False,
    hot: Column | None = None,
) -> DataFrame:
    """Return the incoming rows with a rejection ``reason``, which is null for valid rows.

    In addition to :func:`build_row_checks`, this reports ``repeated_key`` for duplicate incoming
    keys, ``stored_key`` for keys already in ``existing_df``, and ``unknown_reference`` for foreign
    keys missing from the referenced table in ``parents``. Rows that differ in the ``scope``
    columns are validated independently.

    With ``keys_first``, the violating keys are materialized first. Spark then knows their size and,
    if there are few, does not shuffle the incoming rows. Rows with a ``hot`` key stay distributed
    across tasks.
    """
    foreign_keys = [column for column in spec.columns if column.refers_to]
    violation_dfs = [
        _find_key_conflicts(incoming_df, spec, existing_df, scope),
        *(
            find_orphan_values(incoming_df, c.name, (parents or {})[c.refers_to])
            for c in foreign_keys
        ),
    ]
    conflicts_df, *orphan_dfs = (
        materialize_all(*violation_dfs) if keys_first else violation_dfs
    )
    flagged_df = lookup(incoming_df, conflicts_df, [*scope, *spec.key], hot=hot)
    key_name = "+".join(spec.key)
    checks = [
        *build_row_checks(incoming_df, spec),
        ConstraintCheck("repeated_key", key_name, F.col("_repeated")),
        ConstraintCheck("stored_key", key_name, F.col("_stored")),
    ]
    for column, orphan_df in zip(foreign_keys, orphan_dfs):
        flag_col = f"_orphan_{column.name}"
        orphan_flags_df = orphan_df.select(column.name, F.lit(True).alias(flag_col))
        # The foreign key may be mostly null, so treat null as a hot key to avoid skew.
        flagged_df = lookup(
            flagged_df, orphan_flags_df, [column.name], hot=F.col(column.name).isNull()
        )
        checks.append(
            ConstraintCheck("unknown_reference", column.name, F.col(flag_col))
        )
    return with_reason(flagged_df, checks).select(*incoming_df.columns, "reason")


def _find_key_conflicts(
    incoming_df: DataFrame,
    spec: TableSpec,
    existing_df: DataFrame | None,
    scope: Sequence[str],
) -> DataFrame:
    """Return only the keys flagged ``_repeated`` or ``_stored``, to keep the later join small."""
    keys_df = (
        incoming_df.dropna(subset=list(spec.key))
        .groupBy(*scope, *spec.key)
        .agg((F.count("*") > 1).alias("_repeated"))
    )
    if existing_df is None:
        return keys_df.filter("_repeated").withColumn("_stored", F.lit(False))
    existing_keys_df = existing_df.selectExpr(*spec.key, "true AS _stored")
    if scope:
        keys_df = lookup(keys_df, existing_keys_df, spec.key)
    else:
        keys_df = keys_df.join(existing_keys_df, list(spec.key), "left")
    return keys_df.filter("_repeated OR _stored")


def _build_violation_conditions(
    spec: TableSpec, column: ColumnSpec, staged: Column, converted: Column | None
) -> dict[str, Column]:
    """Map each applicable violation type to a condition on the staged and converted values."""
    conditions = {}
    if column.name in spec.key:
        conditions["missing"] = staged.isNull()
    if column.max_length is not None:
        conditions["too_long"] = exceeds_length(staged, column.max_length)
    elif converted is not None and column.data_type == "date":
        conditions["bad_date"] = converted.isNull() & (F.trim(staged) != "")
    elif converted is not None:
        conditions["bad_value"] = converted.isNull() & staged.isNotNull()
    return conditions


def _converted(column: ColumnSpec, staged: Column, staged_type: str) -> Column | None:
    """Cast to the declared type (null on failure), or return None if the type already matches."""
    if staged_type == column.data_type:
        return None
    if (staged_type, column.data_type) == ("string", "date"):
        return parse_date(staged)
    return staged.try_cast(column.data_type)


def _build_conversions(df: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Return the :func:`_converted` expression for each column that needs a cast."""
    staged_types = dict(df.dtypes)
    casts = {
        c.name: _converted(c, F.col(c.name), staged_types[c.name]) for c in spec.columns
    }
    return {name: value for name, value in casts.items() if value is not None}
