import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterlink.llm.arrays import lengths_to_offsets, mix64
from rosterlink.llm.jaccard import _CandidateVerifier, group_similar_documents
from rosterlink.llm.part_enum import PartEnum
from rosterlink.llm.queries import JACCARD_GROUPS_SQL, jaccard_groups
from rosterlink.llm.shingles import ShingleSets, count_overlaps
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_prose,
    query_duckdb,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset


def get_shingles(text, size):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def brute_force(rows, size, threshold):
    shingle_sets = [get_shingles(text, size) for _, text in rows]
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if a and i != j and len(a & b) >= threshold * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = {
                neighbor for j in frontier for neighbor in neighbors[j]
            } - visited
        component_id = min(
            (rows[j][0] for j in visited if rows[j][0] is not None), default=None
        )
        yield doc_id, len(shingle_sets[i]), component_id, len(neighbors[i])


def apply_random_edits(text, num_edits, seed):
    rng, tokens = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randint(0, 1)] = rng.choice([[], ["x"], ["y"]])
    return " ".join(tokens)


def compute_signatures(scheme, *sets):
    hashes = mix64(
        np.array([element for elements in sets for element in elements], np.uint64)
    )
    signatures, offsets = scheme.signatures(
        hashes, lengths_to_offsets(list(map(len, sets)))
    )
    return [set(segment.tolist()) for segment in np.split(signatures, offsets[1:-1])]


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(
    st.sampled_from([Fraction(9, 10), Fraction(4, 5), Fraction(1, 3), Fraction(1)]),
    st.sampled_from([(3, 1), (4, 2), (1, 0)]),
    st.integers(1, 600),
    st.floats(0, 1),
    st.integers(1, 1 << 40),
)
def test_sets_at_threshold_share_a_signature(
    threshold, scheme_params, overlap, left_fraction, start
):
    diff_size = int(overlap / threshold) - overlap
    left_only = round(left_fraction * diff_size)
    left = range(start, start + left_only + overlap)
    right = range(start + left_only, start + overlap + diff_size)
    assert set.intersection(
        *compute_signatures(PartEnum(threshold, *scheme_params), left, right)
    )


def test_sets_with_adversarial_differences_share_a_signature():
    scheme = PartEnum(Fraction(9, 10))
    for size in range(9, 160):
        base = superset = list(range(1, size + 1))
        for step in range(size // 9):
            candidates = [[*superset, 1_000 * (step + 1) + n] for n in range(60)]
            base_sigs, *candidate_sigs = compute_signatures(scheme, base, *candidates)
            num_shared, superset = min(
                zip((len(base_sigs & sigs) for sigs in candidate_sigs), candidates)
            )
            assert num_shared > 0


def test_half_overlapping_sets_rarely_share_a_signature():
    sets = [[*range(1, 101), *range(1_000 * n, 1_000 * n + 100)] for n in range(1, 300)]
    base_sigs, *other_sigs = compute_signatures(PartEnum(Fraction(9, 10)), *sets, [])
    assert (
        sum(bool(base_sigs & sigs) for sigs in other_sigs) < 3
        and other_sigs[-1] == set()
    )


@pytest.mark.parametrize("size", [1, 3, 13])
def test_overlap_counts_match_exact_shingle_intersections(size):
    texts = [
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(make_prose(60, n % 20), 2, n) for n in range(60)),
        make_prose(9_000, 1),
    ]
    shingle_sets = ShingleSets(pa.array(texts), size)
    expected = [get_shingles(t, size) for t in texts]
    actual = count_overlaps(
        shingle_sets.numbers, shingle_sets.offsets, slice(0, 40), slice(5, len(texts))
    )
    assert actual.tolist() == [
        [len(a & b) for b in expected[5:]] for a in expected[:40]
    ]


@pytest.mark.parametrize(
    "size, threshold, crowded", [(3, "0.9", False), (5, "0.8", True)]
)
def test_chains_duplicates_and_large_group_match_brute_force(
    spark, crowded_spark, monkeypatch, size, threshold, crowded
):
    chain = words(260, 1)
    texts = [
        *(" ".join(chain[start : start + 150]) for start in range(0, 110, 7)),
        *(apply_random_edits(make_prose(120, 2), n % 5, n) for n in range(90)),
        *[make_prose(120, 2)] * 30,
        *(
            make_prose(60, 4) + "".join(f" w{n % 50}x{k}" for k in range(n % 10))
            for n in range(70)
        ),
        *(f"{make_prose(80, 3)} {make_prose(n, n)}" for n in range(1, 25)),
    ]
    rows = list(zip(random.Random(0).sample(range(1_000), len(texts)), texts))
    if crowded:
        monkeypatch.setattr("rosterlink.operators.skew._BROADCAST_NUMBERS", 0)
    docs = table(crowded_spark if crowded else spark, rows)
    actual = group_similar_documents(docs, size, float(threshold), piece_texts=25)
    assert to_multiset(actual) == to_multiset(
        brute_force(rows, size, Fraction(threshold))
    )


def test_many_templated_documents_avoid_pairwise_comparison(spark):
    text = F.concat_ws(" ", F.lit(make_prose(50, 1)), "id", F.lit(make_prose(50, 2)))
    docs = spark.range(50_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    actual = group_similar_documents(docs, 3, 0.9, piece_texts=25)
    assert actual.groupBy("component_id", "n_links").count().collect() == [
        (0, 49_999, 50_000)
    ]


@pytest.fixture
def compared_pairs(monkeypatch):
    """Record an upper bound on the number of profile pairs in each join's tiles."""

    def record_pair_count(verifier, profiles):
        tiles = original_tiled(verifier, profiles)
        pairs_per_tile = tiles.groupBy("leader", "tile").agg(
            F.expr("count_if(piece = tile[0]) * count_if(piece = tile[1]) AS pairs")
        )
        counts.append(sum(tile.pairs for tile in pairs_per_tile.collect()))
        return tiles

    original_tiled = _CandidateVerifier._tiled
    counts = []
    monkeypatch.setattr(_CandidateVerifier, "_tiled", record_pair_count)
    return counts


def test_near_duplicates_with_scattered_edits_avoid_pairwise_comparison(
    spark, compared_pairs
):
    template = make_prose(300, 1)
    rows = [(n, apply_random_edits(template, 2, n)) for n in range(6_000)]
    actual = group_similar_documents(table(spark, rows), 3, 0.9)
    assert actual.groupBy("component_id", "n_links").count().collect() == [
        (0, 5_999, 6_000)
    ]
    assert compared_pairs[0] < len(rows)


def test_dense_cluster_with_outliers_matches_brute_force(spark):
    # The first text is the group leader but is itself far from the group's consensus.
    edit_counts = [4, *[1] * 150, *(2 + n % 6 for n in range(120))]
    rows = [
        (n, apply_random_edits(make_prose(200, 5), count, n))
        for n, count in enumerate(edit_counts)
    ]
    actual = group_similar_documents(table(spark, rows), 3, 0.9, piece_texts=40)
    assert to_multiset(actual) == to_multiset(brute_force(rows, 3, Fraction(9, 10)))


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_text = make_prose(40_000, 1)
    tokens = [f"w{n}" for n in range(12)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\n",
        "école",
        "École",
        long_text,
        apply_random_edits(long_text, 99, 1),
    ]
    rows = [
        *enumerate([*texts, *(" ".join(tokens[:n]) for n in (12, 11, 10))]),
        *[(50, "said twice")] * 2,
        *[(50, "one"), (None, "Said twice"), (None, "without any id")],
    ]
    docs = with_conflicting_columns(
        table(spark, rows), "class", "digest", "n_shingles", "component_id"
    )
    assert to_multiset(group_similar_documents(docs, 3, 0.9)) == to_multiset(
        brute_force(rows, 3, Fraction(9, 10))
    )
    assert group_similar_documents(docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    "options", [{"shingle_words": 0}, {"threshold": 0}, {"threshold": 1.1}]
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        group_similar_documents(table(spark, []), **options)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = query_duckdb(sample_dir, "documents", JACCARD_GROUPS_SQL)
    assert any(n_links for *_, n_links in expected)
    assert to_multiset(jaccard_groups(spark, sample_dir)) == to_multiset(expected)
