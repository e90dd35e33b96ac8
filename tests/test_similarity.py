import math
import random

import pytest
from rosterlink.operators.trigram_similarity import similar_trigram_pairs
from rosterlink.plans.candidates.similar_names import approx_similar_names
from tests.support import to_multiset, create_df, get_reference_rows


def texts(spark, values):
    return create_df(spark, [(value,) for value in sorted(set(values))], "value string")


def add_typos(text, rng):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "é", "𠕢"])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("tables", ["sf0.01", "awkward"])
def test_similar_names_have_perfect_precision_and_high_recall(
    spark, data_root, awkward_dir, tables
):
    data_dir = awkward_dir if tables == "awkward" else f"{data_root}/{tables}"
    expected = get_reference_rows(data_dir, "all_similar_names")
    actual = to_multiset(approx_similar_names(spark, data_dir))
    exact_matches = to_multiset(pair for pair in expected if pair[2] == 1)
    assert not actual - to_multiset(expected)
    assert not exact_matches - actual
    assert (to_multiset(expected) - actual).total() <= math.ceil(
        0.1 * (len(expected) - exact_matches.total())
    )


def test_splitting_oversized_buckets_preserves_results(spark):
    rng = random.Random(2)
    names = [f"{''.join(rng.choices('abcdef', k=5))} kowalski" for _ in range(60)]
    left_df = texts(spark, names)
    right_df = texts(
        spark, [" ".join(add_typos(name, rng).split()) for name in names * 2]
    )
    unsplit_pairs = to_multiset(
        similar_trigram_pairs(left_df, right_df, 0.7, comparisons_per_member=10**6)
    )
    assert unsplit_pairs.total() > 30
    assert (
        to_multiset(
            similar_trigram_pairs(left_df, right_df, 0.7, comparisons_per_member=0)
        )
        == unsplit_pairs
    )
