"""Temporal joins and aggregations that avoid a per-key Cartesian product."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlink.functions.dates import month_end, month_index
from rosterlink.operators.ranking import running_total
from rosterlink.operators.skew import lookup, skew_join
from rosterlink.sources.scratch import materialize


def period_as_of(
    df: DataFrame, periods: DataFrame, key: str, date_col: str
) -> DataFrame:
    """As-of join each row to its key's latest period with ``valid_from <= date_col``.

    Adds the struct ``period``, which is null if there is no match. Periods and distinct lookup
    dates form one timeline per key, so the window size is bounded by the number of calendar days.
    """
    starts = periods.select(
        key, F.col("valid_from").alias(date_col), F.struct("*").alias("period")
    )
    lookup_dates = (
        df.select(key, date_col).dropna().distinct().withColumn("_asked", F.lit(True))
    )
    window = Window.partitionBy(key).orderBy(date_col, F.asc_nulls_first("_asked"))
    periods_by_date = (
        starts.unionByName(lookup_dates, allowMissingColumns=True)
        .withColumn("period", F.last("period", ignorenulls=True).over(window))
        .filter("_asked")
        .drop("_asked")
    )
    return lookup(df, periods_by_date, [key, date_col])


def count_at_month_ends(
    periods: DataFrame,
    group_col: str,
    first_month: datetime.date,
    last_month: datetime.date,
) -> DataFrame:
    """Count the active periods (``record_count``) per ``month_end`` and ``group_col``, and how
    many of them started in that month (``entered_count``)."""
    first_index, last_index = (
        month_index(F.lit(month)) for month in (first_month, last_month)
    )
    # Pre-aggregate periods with the same start and end months before exploding them by month.
    spans = periods.groupBy(
        group_col,
        month_index(F.col("valid_from")).alias("_entered"),
        F.least(month_index(F.col("valid_to")) - 1, last_index).alias("_last"),
    ).count()
    start_index = F.greatest("_entered", first_index)
    entered_count = F.when(
        F.col("_month") == F.col("_entered"), F.col("count")
    ).otherwise(0)
    return (
        spans.filter(start_index <= F.col("_last"))
        .withColumn("_month", F.explode(F.sequence(start_index, "_last")))
        .groupBy(month_end(F.col("_month")).alias("month_end"), group_col)
        .agg(
            F.sum("count").alias("record_count"),
            F.sum(entered_count).alias("entered_count"),
        )
    )


def overlapping_periods(
    df: DataFrame, key: str, id_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Find pairs of rows with the same key whose periods overlap. End dates are inclusive.

    Returns the key, the lower id, the higher id as ``other_<id_col>``, ``overlap_start`` and
    ``overlap_end``. Two periods overlap if the later start falls within the other period. A period
    shorter than 2^n days spans at most two bins of that width, so each start date is joined to one
    bin per width used by its key, and distant periods are never compared.
    """
    periods = (
        df.filter(F.col(key).isNotNull() & (F.col(start_col) <= F.col(end_col)))
        .selectExpr(
            key, f"{id_col} AS id", f"{start_col} AS start", f"{end_col} AS end"
        )
        .withColumn("width", F.length(F.bin(F.date_diff("end", "start"))))
    )
    bin_widths = (
        periods.groupBy(key)
        .agg(F.collect_set("width").alias("widths"), F.count("*").alias("periods"))
        .filter("periods > 1")
    )
    candidates = materialize(lookup(periods, bin_widths, [key], "inner"))
    first_bin, last_bin = (
        f"shiftright(unix_date({bound}), width)" for bound in ("start", "end")
    )
    earlier = candidates.selectExpr(
        key,
        "width",
        f"explode(sequence({first_bin}, {last_bin})) AS cell",
        "struct(start, id, end) AS earlier",
    )
    later = candidates.withColumn("width", F.explode("widths")).selectExpr(
        key, "width", f"{first_bin} AS cell", "struct(start, id, end) AS later"
    )
    return (
        skew_join(earlier, later, [key, "width", "cell"])
        .filter("earlier < later AND later.start <= earlier.end")
        .selectExpr(
            key,
            f"least(earlier.id, later.id) AS {id_col}",
            f"greatest(earlier.id, later.id) AS other_{id_col}",
            "later.start AS overlap_start",
            "least(earlier.end, later.end) AS overlap_end",
        )
    )


def find_events_in_window(
    probes: DataFrame, events: DataFrame, tolerance: Column
) -> DataFrame:
    """For each probe, count the events with the same ``key`` within ``tolerance`` of its ``time``.

    Both inputs have ``key``, ``time`` and a unique ``id``; events also have a ``value``. The result
    has the probe's ``id``, its ``event_count`` and the ``first_value`` ordered by time, then id.

    Events and the inclusive bounds of each probe's window are sorted into one timeline with a
    running event count. Subtracting the counts at the two bounds avoids a range join.
    """

    def to_markers(df: DataFrame, time: Column, marker_type: int) -> DataFrame:
        return df.withColumns({"time": time, "kind": F.lit(marker_type)})

    start_marker, event_marker, end_marker = range(3)
    time, marker_type = F.col("time"), F.col("kind")
    probes = probes.select("key", "time", "id")
    timeline = (
        to_markers(probes, time - tolerance, start_marker)
        .unionByName(to_markers(probes, time + tolerance, end_marker))
        .unionByName(
            to_markers(events.select(*probes.columns, "value"), time, event_marker),
            True,
        )
    )
    order_by = ["key", "time", "kind", "id"]
    cumulative = running_total(
        timeline, order_by, (marker_type == event_marker).cast("int"), "seen"
    )
    window_counts = (
        cumulative.filter(marker_type != event_marker)
        .groupBy("id")
        .agg(
            (F.max("seen") - F.min("seen")).alias("event_count"),
            F.min("seen").alias("passed"),
        )
    )
    event_values = cumulative.filter(marker_type == event_marker).select(
        (F.col("seen") - 1).alias("passed"), "value"
    )
    start_offsets = cumulative.filter(marker_type == start_marker).select(
        F.col("seen").alias("passed")
    )
    return lookup(window_counts, event_values, ["passed"]).select(
        "id",
        "event_count",
        F.when(F.col("event_count") > 0, F.col("value")).alias("first_value"),
    )
