"""Normalization of GPAs, which applicants report on several scales."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum value of each supported scale, in ascending order.
_GPA_SCALES = (4, 10, 100)


def four_point_gpa_or_null(gpa: Column) -> Column:
    """Return the GPA if it is in (0, 4], or null for unknown values and other scales."""
    return F.when((gpa > 0) & (gpa <= 4), gpa)


def rescaled_to_four_points(gpa: Column) -> Column:
    """Rescale the GPA to 4 points from the smallest scale it fits. Return null if none fits."""
    return F.coalesce(
        *(F.when((gpa > 0) & (gpa <= scale), gpa * 4 / scale) for scale in _GPA_SCALES)
    )
