"""Parsing of CSV files stored as a table of lines, each file with its own header.

Spark's CSV reader assumes one column order for all files and is lenient with unescaped quotes.
This parser maps columns by each file's header and reports malformed lines without repairing them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlink.operators.skew import lookup

# A field is either fully quoted with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers match a line of any length without backtracking.
_FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^",]*+'


def parse_csv_lines(
    lines_df: DataFrame, header_aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Parse ``(file_id, line_no, line)`` rows into the columns of ``header_aliases``.

    ``header_aliases`` maps each column to its accepted lowercase header names. Line 1 is the
    header. Empty lines and duplicate rows are dropped, and unparseable lines get a ``reason``.
    """
    non_empty_df = lines_df.filter("line != ''").distinct()
    headers_df = non_empty_df.filter("line_no = 1").select(
        "file_id", _split_fields(F.lower("line")).alias("raw")
    )
    layouts_df = headers_df.withColumn("titles", F.transform("raw", _unquote)).select(
        "file_id",
        F.lit(True).alias("has_header"),
        F.array_size("titles").alias("width"),
        F.struct(
            *(
                _find_header_position(aliases).alias(column)
                for column, aliases in header_aliases.items()
            )
        ).alias("at"),
    )
    data_df = lookup(non_empty_df.filter("line_no != 1"), layouts_df, ["file_id"])
    reason = (
        F.when(F.col("has_header").isNull(), "missing_header")
        .when(F.col("width").isNull(), "malformed_header")
        .when(F.col("raw").isNull(), "malformed_line")
        .when(F.array_size("raw") != F.col("width"), "wrong_field_count")
    )
    value_cols = (
        F.nullif(_unquote(F.get("raw", F.col("at")[column] - 1)), F.lit("")).alias(
            column
        )
        for column in header_aliases
    )
    return data_df.withColumn("raw", _split_fields(F.col("line"))).select(
        "file_id", "line_no", "line", *value_cols, reason.alias("reason")
    )


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the line is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD_PATTERN}),"))
    return F.when(terminated_line.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)++\z"), fields)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _find_header_position(aliases: Sequence[str]) -> Column:
    """Return the 1-based position of the first header field matching an alias, or null."""
    positions = (F.nullifzero(F.array_position("titles", alias)) for alias in aliases)
    return F.array_min(F.array(*positions)).cast("int")
