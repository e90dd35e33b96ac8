"""The seven match scores, based on the fraction of a name's tokens found in its candidate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match scores in descending order, mapped to their report labels.
MATCH_TYPES = {
    100: "Perfect match",
    90: "Perfect last name match",
    85: "Perfect first name match",
    80: "Strong match",
    70: "Good match",
    60: "Partial match",
    50: "Weak match",
}
PERFECT_SCORE = max(MATCH_TYPES)
LOWEST_SCORE = min(MATCH_TYPES)


@dataclass(frozen=True)
class Scoring:
    """Weights for the two name fields, and the weighted-ratio thresholds for strong, good and
    partial matches.

    Scores are monotonic: an additional shared token never lowers a score. The matcher relies on
    this to find the best candidates without enumerating pairs.
    """

    last_weight: float = 0.6
    first_weight: float = 0.4
    strong: float = 0.9
    good: float = 0.7
    partial: float = 0.5

    def __post_init__(self) -> None:
        if min(self.last_weight, self.first_weight) < 0:
            raise ValueError("field weights must not be negative")
        if not self.strong >= self.good >= self.partial:
            raise ValueError("thresholds must fall from strong to good to partial")

    def score(self, last_ratio: Column, first_ratio: Column) -> Column:
        """Compute the match score from the two fields' containment ratios.

        A fully matched field outranks any weighted ratio. A null ratio meets no threshold.
        """
        last_matches = last_ratio == 1
        first_matches = first_ratio == 1
        weighted_ratio = last_ratio * self.last_weight + first_ratio * self.first_weight
        return (
            F.when(last_matches & first_matches, 100)
            .when(last_matches, 90)
            .when(first_matches, 85)
            .when(weighted_ratio >= self.strong, 80)
            .when(weighted_ratio >= self.good, 70)
            .when(weighted_ratio >= self.partial, 60)
            .otherwise(50)
        )


def containment(shared_count: Column, token_count: Column) -> Column:
    """Return the ratio of distinct shared tokens to a name's total tokens; null if it has none."""
    return F.try_divide(shared_count, token_count)


def match_type(score: Column) -> Column:
    """Return the label for a match score."""
    return F.create_map(
        *(F.lit(item) for entry in MATCH_TYPES.items() for item in entry)
    )[score]
