import math

import duckdb
import numpy as np
import pytest

from rosterlink.llm.bucket_scan import BucketScan
from rosterlink.llm.queries import TOP_K_SEARCH_SQL, top_k_search
from rosterlink.llm.vector_search import quantize, top_inner_products
from tests.llm.support import table, with_conflicting_columns
from tests.support import to_multiset

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force(vectors, query_ids, k):
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids[:k], 1)
        )


def make_vectors(kind, count):
    rng = np.random.default_rng(count)
    noise = rng.normal(size=(count, 6))
    return {
        "equal lengths": 1000 * noise / np.linalg.norm(noise, axis=1, keepdims=True),
        "unequal lengths": noise * rng.lognormal(3, 2, (count, 1)),
        "ties and zeros": noise * 0.8,
        "beyond floats": 2**29 + noise,
    }[kind].astype(np.int64)


@pytest.mark.parametrize(
    "kind, strategy",
    [
        ("equal lengths", "coordinates"),
        ("unequal lengths", "skipped"),
        ("ties and zeros", "length"),
        ("beyond floats", "length"),
    ],
)
def test_pruning_strategies_match_brute_force(kind, strategy):
    vectors = make_vectors(kind, 9_000)
    query_ids = np.arange(0, 9_000, 20)
    thresholds = np.full(len(query_ids), np.iinfo(np.int64).min), np.zeros(
        len(query_ids), np.int64
    )
    scan = BucketScan(query_ids, vectors[query_ids], thresholds, k=3)
    scan.scan(np.arange(len(vectors)), vectors)
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force(vectors, query_ids, 3)
    ]
    assert list(zip(*scan.results())) == expected
    assert scan.strategies[strategy] > 0


@pytest.mark.parametrize("kind", ["unequal lengths", "ties and zeros"])
def test_thresholds_propagate_across_bands(spark, kind):
    vectors = make_vectors(kind, 300)
    vectors[::3] = vectors[0]
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    result_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id % 7 = 0"), k=5, band_components=6 * 25
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force(vectors, range(0, 300, 7), 5)
    )


def test_handles_edge_case_and_duplicate_rows(spark):
    invalid_embeddings = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    rows = [
        *[(0, [1.0, -0.01])] * 2,
        *[(1, [-1.0, 0.5]), (1, [2.0, 0.0]), (2, [0.5]), (3, []), (None, [1.0, 1.0])],
        *enumerate(invalid_embeddings, 10),
    ]
    input_df = table(spark, rows, "vec_id long, embedding array<float>")
    vectors_df = quantize(
        with_conflicting_columns(input_df, "id", "length", "score", "place")
    )
    result_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert to_multiset(result_df) == to_multiset(
        [(0, 1, 2, 64 * 32), (0, 2, 3, 0), (0, 3, 1, -64 * 64 - 32)]
    )
    assert top_inner_products(vectors_df.limit(0), vectors_df).collect() == []
    assert top_inner_products(vectors_df, vectors_df.limit(0)).collect() == []


def test_large_norm_vectors_raise_only_on_int64_overflow(spark):
    def search_top_two(*vectors):
        vectors_df = quantize(
            table(spark, enumerate(vectors), "vec_id long, embedding array<float>")
        )
        return sorted(
            top_inner_products(
                vectors_df, vectors_df.filter("vec_id = 0"), k=2
            ).collect()
        )

    actual = search_top_two([1.0, 0.0], [1e8, 0.0], [2.0, 1e16], [1.0, 1.0])
    assert actual == [(0, 1, 1, 64 * 64 * 10**8), (0, 2, 2, 64 * 128)]
    for overflow_value in (1e16, 1e30):
        with pytest.raises(Exception, match="does not fit into 64 bits"):
            search_top_two([1.0, 0.0], [overflow_value, 0.0])


def test_top_k_search_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
        )
        expected = connection.sql(TOP_K_SEARCH_SQL).fetchall()
    assert expected and to_multiset(top_k_search(spark, sample_dir)) == to_multiset(
        expected
    )
