"""Unsupervised estimation of match probabilities from agreement pattern frequencies.

See Fellegi and Sunter, "A Theory for Record Linkage", JASA 64, 1969, and Winkler, "Using the EM
Algorithm for Weight Computation in the Fellegi-Sunter Model of Record Linkage", 1988.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlink.catalog import job
from rosterlink.functions.literals import create_literal_df
from rosterlink.operators.matching import NameMatcher
from rosterlink.plans.linking.pairs import read_matcher

# Initial probabilities of no, partial and full agreement on a field.
_INITIAL_M_PROBABILITIES = (0.1, 0.2, 0.7)
_INITIAL_U_PROBABILITIES = (0.998, 0.001, 0.001)


@job
def unsupervised_match_weights(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Return the pair count and estimated match probability for each name agreement pattern.

    A field's agreement level is 2 if the student's name is fully matched, 1 if partially matched,
    and 0 otherwise. Counts cover the cross join of students and records without materializing it.
    """
    matcher = read_matcher(spark, data_dir)
    num_students = matcher.left.count()
    num_records = matcher.right.count()
    pair_counts = _count_pairs_by_pattern(matcher)
    pair_counts[0, 0] = num_students * num_records - sum(pair_counts.values())
    counts = np.array(
        [[float(pair_counts.get((i, j), 0)) for j in range(3)] for i in range(3)]
    )
    posterior = estimate_match_posterior(
        counts, 1 / max(num_students + num_records, 1), iterations
    )
    return create_literal_df(
        spark,
        [
            (*pattern, n, float(posterior[pattern]))
            for pattern, n in sorted(pair_counts.items())
            if n
        ],
        "last_level int, first_level int, pair_count bigint, match_probability double",
    )


def estimate_match_posterior(
    counts: np.ndarray, match_prior: float, iterations: int
) -> np.ndarray:
    """Estimate match probabilities from a 3x3 table of pair counts by expectation-maximization."""

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.divide(
            numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
        )

    def fit_independence_model(table: np.ndarray) -> np.ndarray:
        return np.outer(table.sum(axis=1), safe_divide(table.sum(axis=0), table.sum()))

    matches = match_prior * np.outer(_INITIAL_M_PROBABILITIES, _INITIAL_M_PROBABILITIES)
    non_matches = (1 - match_prior) * np.outer(
        _INITIAL_U_PROBABILITIES, _INITIAL_U_PROBABILITIES
    )
    for _ in range(iterations):
        total = matches + non_matches
        matches = fit_independence_model(counts * safe_divide(matches, total))
        non_matches = fit_independence_model(counts * safe_divide(non_matches, total))
    return safe_divide(matches, matches + non_matches)


def _count_pairs_by_pattern(matcher: NameMatcher) -> dict[tuple[int, int], int]:
    """Count candidate pairs by (last, first) agreement level. Collects at most eight rows."""

    def get_level(ratio_col: str) -> Column:
        return (
            F.when(F.col(ratio_col) == 1, 2).when(F.col(ratio_col) > 0, 1).otherwise(0)
        )

    totals_df = (
        matcher.pair_counts()
        .groupBy(get_level("last_ratio"), get_level("first_ratio"))
        .sum("pairs")
    )
    return {
        (last, first): pair_count for last, first, pair_count in totals_df.collect()
    }
