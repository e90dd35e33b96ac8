import math

import numpy as np
import pytest

from rosterlink.llm.negatives import top_k_in_windows, mine_hard_negatives
from rosterlink.llm.queries import hard_negatives
from rosterlink.llm.residues import NO_SCORE, PRIMES, ResidueMatrix, select_primes
from rosterlink.llm.vector_search import quantize
from tests.llm.support import stored, table, with_conflicting_columns
from tests.support import to_multiset

LABELLED_SCHEMA = "vec_id long, embedding array<long>, label int"


def brute_force(rows, anchors, max_positives=5, max_negatives=10, window=(30, 90)):
    for anchor_id, anchor, anchor_label in anchors:
        scored = sorted(
            (-sum(a * b for a, b in zip(anchor, vector)), vec_id, label == anchor_label)
            for vec_id, vector, label in rows
            if vec_id != anchor_id
        )
        positives = [
            (vec_id, -negated_score)
            for negated_score, vec_id, same_label in scored
            if same_label
        ]
        for positive_id, positive_score in positives[:max_positives]:
            negatives = [
                (vec_id, positive_score, -negated_score)
                for negated_score, vec_id, same_label in scored
                if not same_label
                and window[0] * positive_score
                <= -100 * negated_score
                <= window[1] * positive_score
            ]
            for rank, negative in enumerate(negatives[:max_negatives], 1):
                yield anchor_id, positive_id, rank, *negative


@pytest.mark.parametrize(
    "largest, width", [(0, 3), (1, 1), (256, 64), (1 << 29, 8), (999, 2_500)]
)
def test_dot_products_are_exact_beyond_float_precision(largest, width):
    left, right = np.random.default_rng(width).integers(
        -largest, largest + 1, (2, 30, width)
    )
    assert ResidueMatrix(right).products(left).tolist() == (left @ right.T).tolist()


def test_max_residues_sum_exactly_in_long_vectors():
    rows = np.array(
        [[sign * (prime // 2)] * 5_001 for prime in PRIMES[:4] for sign in (1, -1)]
    )
    assert ResidueMatrix(rows).products(rows).tolist() == (rows @ rows.T).tolist()


def test_preserves_sign_at_modulus_range_boundary():
    for num_primes in range(1, 9):
        boundary = math.prod(PRIMES[:num_primes]) // 2
        assert (len(select_primes(boundary)), len(select_primes(boundary + 1))) == (
            num_primes,
            num_primes + 1,
        )
        for value in (boundary - 1, boundary, boundary + 1):
            products = ResidueMatrix(np.array([[value]])).products(
                np.array([[1], [-1]])
            )
            assert products.tolist() == [[value], [-value]]


def test_raises_only_when_final_dot_product_overflows():
    matrix = ResidueMatrix(np.array([[1 << 62, 1 << 62, 5]]))
    assert matrix.products(np.array([[1 << 62, -1 << 62, 3]])).tolist() == [[15]]
    with pytest.raises(OverflowError):
        matrix.products(np.array([[1, 1, 0]]))


@pytest.mark.parametrize("width, largest", [(1, 1), (3, 2), (200, 3), (200, 1 << 62)])
def test_selects_top_k_per_window_and_breaks_ties_by_lowest_column(width, largest):
    rng = np.random.default_rng(width)
    scores = rng.integers(-largest, largest + 1, (6, width))
    scores[rng.random(scores.shape) < 0.3] = NO_SCORE
    rows = rng.integers(0, 6, 100)
    lower_bounds, upper_bounds = rng.integers(-largest - 1, largest + 2, (2, 100))
    expected = []
    for window, (row_scores, low, high) in enumerate(
        zip(scores[rows].tolist(), lower_bounds, upper_bounds)
    ):
        candidates = sorted(
            (-score, column)
            for column, score in enumerate(row_scores)
            if low <= score <= high
        )
        expected += [(window, column) for _, column in candidates[:4]]
    assert (
        list(zip(*top_k_in_windows(scores, rows, lower_bounds, upper_bounds, 4)))
        == expected
    )


@pytest.mark.parametrize(
    "largest, window", [(2, (30, 90)), (300, (0, 100)), (1 << 30, (30, 90))]
)
def test_handles_multiple_bands_with_ties_duplicates_and_label_skew(
    spark, largest, window
):
    rng = np.random.default_rng(largest)
    vectors = rng.integers(-largest, largest + 1, (300, 4))
    vectors[::3] = vectors[0]
    labels = rng.geometric(0.5, 300)
    rows = list(zip(range(-150, 150), vectors.tolist(), labels.tolist()))
    embeddings = table(spark, rows, LABELLED_SCHEMA)
    actual = mine_hard_negatives(
        embeddings,
        embeddings.filter("vec_id % 2 = 0"),
        3,
        4,
        window,
        band_components=4 * 60,
    )
    assert to_multiset(actual) == to_multiset(
        brute_force(rows, rows[::2], 3, 4, window)
    )


def test_handles_edge_case_and_duplicate_rows(spark):
    valid_rows = [
        *[(0, [1, 0], 0), (1, [100], 0), (2, [0, 1], 0), (3, [-5, 0], 0), (4, [], 1)],
        *((n, [n, 0], 1) for n in (29, 30, 90, 91)),
        (200, [1, 1], 2),
    ]
    invalid_vectors = [None, [50, None], [math.nan, 0], [math.inf, 0]]
    rows = [
        *[
            *valid_rows,
            valid_rows[0],
            (30, [31, 0], 1),
            (None, [50, 0], 1),
            (400, [50, 0], None),
        ],
        *((500 + 100 * n, vector, 1) for n, vector in enumerate(invalid_vectors)),
    ]
    embeddings = table(
        spark, rows, LABELLED_SCHEMA.replace("array<long>", "array<float>")
    )
    vectors = quantize(
        with_conflicting_columns(embeddings, "id", "rank", "band", "windows"), scale=1
    )
    assert to_multiset(
        mine_hard_negatives(vectors, vectors.filter("vec_id % 100 = 0"))
    ) == to_multiset(
        [(0, 1, 1, 90, 100, 90), (0, 1, 2, 30, 100, 30), (0, 2, 1, 4, 0, 0)]
    )
    assert mine_hard_negatives(vectors.limit(0), vectors).collect() == []
    assert mine_hard_negatives(vectors, vectors.limit(0)).collect() == []


@pytest.mark.parametrize(
    "options", [{"positives": 0}, {"negatives": 0}, {"window": (90, 30)}]
)
def test_rejects_invalid_options(spark, options):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    with pytest.raises(ValueError):
        mine_hard_negatives(empty_df, empty_df, **options)


def test_query_matches_brute_force(spark, sample_dir):
    embeddings = stored(sample_dir, "embeddings", "vec_id", "embedding", "label")
    rows = [
        (i, [math.floor(256 * x) for x in vector], label)
        for i, vector, label in embeddings
    ]
    expected = to_multiset(
        brute_force(rows, [row for row in rows if row[0] % 100 == 0])
    )
    assert expected and to_multiset(hard_negatives(spark, sample_dir)) == expected
