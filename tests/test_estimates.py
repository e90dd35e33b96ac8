"""Tests that approximate aggregates stay within their documented tolerance."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from rosterlink.admissions import GPA_COLUMNS
from rosterlink.plans.tracking.applications import (
    approx_applicant_counts,
    approx_gpa_quantiles,
)
from rosterlink.sources.inputs import read_input
from tests.support import get_reference_rows


@pytest.fixture(params=["sf0.1", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else f"{data_root}/{request.param}"


def test_approx_applicant_counts_are_within_tolerance(spark, data_dir):
    exact_counts = {
        row[:3]: row[3]
        for row in get_reference_rows(data_dir, "exact_applicant_counts")
    }
    estimates = approx_applicant_counts(spark, data_dir).collect()
    assert sorted(map(str, exact_counts)) == sorted(str(row[:3]) for row in estimates)
    for row in estimates:
        assert row.applicant_estimate == pytest.approx(
            exact_counts[row[:3]], rel=0.05, abs=2
        )


def test_approx_gpa_quartiles_are_within_rank_tolerance(spark, data_dir):
    grades = defaultdict(list)
    for row in read_input(spark, data_dir, "applications").collect():
        if row.application_major is not None and row.decision_status in (
            "Admitted",
            "Denied",
        ):
            for gpa_col in GPA_COLUMNS:
                if 0 < (row[gpa_col] or 0) <= 4:
                    grades[row.application_major, row.decision_status, gpa_col].append(
                        row[gpa_col]
                    )
    estimates = approx_gpa_quantiles(spark, data_dir).collect()
    assert sorted(grades) == sorted(row[:3] for row in estimates)
    for row in estimates:
        values = sorted(grades[row[:3]])
        assert row.value_count == len(values)
        tolerance = 0.01 * len(values) + 1
        for fraction, quartile in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            min_rank = bisect_left(values, quartile) + 1
            max_rank = bisect_right(values, quartile)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= fraction * len(values) <= max_rank + tolerance
            )
