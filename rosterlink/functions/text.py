"""Column expressions for strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units, the unit used by declared length limits.

    A supplementary character counts as 2.
    """
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16LE")), 1)


def exceeds_length(text: Column, limit: int) -> Column:
    """Check whether the string exceeds ``limit`` UTF-16 code units. Return null for null input."""
    # The UTF-8 byte count is an upper bound on UTF-16 length, so most values skip re-encoding.
    return (F.octet_length(text) > limit) & (utf16_length(text) > limit)


def normalize_email(email: Column) -> Column:
    """Trim and lowercase an email address. Return null if the result is empty."""
    return F.nullif(F.lower(F.trim(email)), F.lit(""))
