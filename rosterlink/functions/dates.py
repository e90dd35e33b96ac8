"""Parsing for the date formats used in registry exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Accepted formats: 2024-01-15 with an optional time, 01/15/2024 and 20240115.
_DASHED_DATE_PATTERN = (
    rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}(?: {_TIME_PATTERN})?\z"
)
_SLASHED_DATE_PATTERN = rf"\A[0-9]{{2}}/[0-9]{{2}}/{_YEAR_PATTERN}\z"
_COMPACT_DATE_PATTERN = rf"\A{_YEAR_PATTERN}[0-9]{{4}}\z"


def parse_date(text: Column) -> Column:
    """Parse a string as a date, dropping any time component. Return null if blank or invalid.

    Spark's cast would also accept ``2024-1-5`` or a bare year, so the format is validated first.
    """
    trimmed = F.trim(text)
    from_slashed = F.concat_ws(
        "-", trimmed.substr(7, 4), trimmed.substr(1, 2), trimmed.substr(4, 2)
    )
    from_compact = F.concat_ws(
        "-", trimmed.substr(1, 4), trimmed.substr(5, 2), trimmed.substr(7, 2)
    )
    iso_date = (
        F.when(trimmed.rlike(_DASHED_DATE_PATTERN), trimmed.substr(1, 10))
        .when(trimmed.rlike(_SLASHED_DATE_PATTERN), from_slashed)
        .when(trimmed.rlike(_COMPACT_DATE_PATTERN), from_compact)
    )
    return iso_date.try_cast("date")


def month_index(date_col: Column) -> Column:
    """Return months since January of year 0, so consecutive months have consecutive indexes."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_end(index: Column) -> Column:
    """Return the last day of the month with the given :func:`month_index`."""
    return F.last_day(F.make_date(F.floor(index / 12), index % 12 + 1, F.lit(1)))
