"""Latest-version selection and change history for versioned records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlink.operators.ranking import max_row_per_key, min_row_per_key
from rosterlink.operators.skew import has_hot_key


@dataclass(frozen=True)
class Versioning:
    """Defines how the versions of a ``key`` are ordered.

    The latest version has the greatest ``recency`` values, with nulls sorting lowest.
    Ties are broken by the lowest ``arrival``, an integer that is unique across all versions.
    """

    key: str
    recency: tuple[str, ...]
    arrival: str

    def rank(self) -> Column:
        """Return a sort key that is greatest for the latest version."""
        return F.struct(*self.recency, F.bitwise_not(self.arrival).alias("earliness"))

    def is_newer(self, left: Column, right: Column) -> Column:
        """Check whether struct ``left`` has strictly greater recency fields than ``right``."""
        left_key, right_key = (
            F.struct(*(v[c].alias(c) for c in self.recency)) for v in (left, right)
        )
        return left_key > right_key

    def latest(self, versions: DataFrame) -> DataFrame:
        """Return the latest version of each key."""
        return max_row_per_key(versions, [self.key], [self.rank()])

    def flag_latest(self, versions: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` that is true for the latest version of each key."""
        version_keys = versions.select(self.key, *self.recency, self.arrival)
        latest_flags = self.latest(version_keys).select(
            self.arrival, F.lit(True).alias(flag_col)
        )
        # Join on the unique arrival number instead of the key to avoid skew from hot keys.
        return versions.join(latest_flags, self.arrival, "left").fillna(
            {flag_col: False}
        )

    def changes_on_arrival(
        self, versions: DataFrame, value_col: str, prev_col: str
    ) -> DataFrame:
        """Return versions that, on arrival, superseded a version with a different ``value_col``.

        The superseded value is added as ``prev_col``.
        """
        if has_hot_key(versions, [self.key]):
            # A version that is stale within a subset of its key's versions is stale overall.
            # Pre-filtering leaves a few versions per day, however many rows the key has.
            deduped = min_row_per_key(
                versions, [self.key, *self.recency], [self.arrival]
            )
            versions = self._unbeaten(deduped, self.recency[0])
        prev_value = F.lag(F.struct(value_col)).over(
            Window.partitionBy(self.key).orderBy(self.arrival)
        )
        return (
            self._unbeaten(versions)
            .withColumn("_before", prev_value)
            .withColumn(prev_col, F.col("_before")[value_col])
            .filter(
                F.col("_before").isNotNull()
                & ~F.col(prev_col).eqNullSafe(F.col(value_col))
            )
            .drop("_before")
        )

    def periods(self, versions: DataFrame, value_col: str, prev_col: str) -> DataFrame:
        """Build SCD Type 2 periods of ``value_col`` per key, with the prior value in ``prev_col``.

        The first recency column is the version's effective date. ``valid_to`` is exclusive, and
        null for the last period. Only the latest version per day is used, so each key's window
        size is bounded by the number of calendar days.
        """
        date_col = self.recency[0]
        dated = versions.dropna(subset=date_col).select(
            self.key, *self.recency, self.arrival, value_col
        )
        daily_latest = max_row_per_key(dated, [self.key, date_col], [self.rank()])
        window = Window.partitionBy(self.key).orderBy(date_col)
        value = F.struct(value_col)
        return (
            daily_latest.withColumn(
                "_continues", F.lag(value).over(window).eqNullSafe(value)
            )
            .filter("NOT _continues")
            .select(
                self.key,
                F.col(date_col).alias("valid_from"),
                F.lead(date_col).over(window).alias("valid_to"),
                value_col,
                F.lag(value_col).over(window).alias(prev_col),
            )
        )

    def _unbeaten(self, versions: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(self.key, *partition_cols).orderBy(self.arrival)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        is_latest_on_arrival = F.max(self.rank()).over(window) == self.rank()
        return (
            versions.withColumn("_leads", is_latest_on_arrival)
            .filter("_leads")
            .drop("_leads")
        )
