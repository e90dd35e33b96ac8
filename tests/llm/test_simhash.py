import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rosterlink.llm.hamming import find_hamming_edges, cluster_within_buckets
from rosterlink.llm.queries import simhash_near_dedup
from rosterlink.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_prose,
    stored,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset


def fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def make_fingerprint_cluster(seed, count):
    """Generate fingerprints a few bit flips from a random centre, some only in the low bits."""
    rng = random.Random(seed)
    centre = rng.getrandbits(63)
    flips = (
        rng.sample(range(rng.choice((12, 63))), rng.randint(0, 6)) for _ in range(count)
    )
    return sorted({centre ^ sum(1 << bit for bit in bits) for bits in flips})


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_hamming_edges_yield_same_components_as_brute_force(spark, distance):
    fingerprints = {
        value: value
        for value in make_fingerprint_cluster(1, 500) + make_fingerprint_cluster(2, 40)
    }
    fingerprints_df = table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_hamming_edges(fingerprints_df, len(fingerprints), distance).collect()
    expected = brute_force_components(fingerprints, close_pairs(fingerprints, distance))
    assert brute_force_components(fingerprints, edges) == expected


@pytest.mark.parametrize("distance", [1, 2, 7])
def test_large_bucket_clustering_matches_brute_force(distance):
    fingerprints = dict(
        enumerate(make_fingerprint_cluster(distance, 700 if distance < 7 else 45))
    )
    bucket = np.array(list(fingerprints.values()), np.uint64)
    roots = cluster_within_buckets(bucket, np.array([0, len(bucket)]), distance)
    assert dict(enumerate(roots)) == brute_force_components(
        fingerprints, close_pairs(fingerprints, distance)
    )


def test_groups_duplicate_edited_and_edge_case_texts(spark):
    edited_words, texts = words(600, 1), []
    for step in range(40):
        edited_words[step * 15] = f"edit{step}"
        texts.append(" ".join(edited_words))
    texts += [
        *EDGE_CASE_TEXTS,
        texts[3].upper(),
        make_prose(50_000, 2),
        *["same old text"] * 50,
    ]
    rows = list(zip(random.Random(0).sample(range(-9, 999), len(texts)), texts))
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    component_ids = brute_force_components(fingerprints, close_pairs(fingerprints, 2))
    assert len(set(component_ids.values())) < len(set(fingerprints.values()))

    docs_df = with_conflicting_columns(
        table(spark, [*rows, rows[0], (None, "nameless")]), "fingerprint", "root"
    )
    actual = [
        (i, value % 2**64, group)
        for i, value, group in group_near_duplicates(docs_df).collect()
    ]
    expected = [
        (doc_id, fingerprints[doc_id], component_ids[doc_id])
        for doc_id, _ in [*rows, rows[0]]
    ]
    assert to_multiset(actual) == to_multiset(
        [*expected, (None, fingerprint("nameless"), None)]
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (2, "A b c d"),
        (1, "a b c d"),
        (1, "a b c d"),
        (3, None),
        (4, ""),
        (None, "other"),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(table(spark, rows), "component_id")
    )
    assert to_multiset(deduped_df) == to_multiset(
        [(1, "a b c d", "given", "given"), (3, None, "given", "given")]
    )
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_simhash_near_dedup_query_matches_brute_force(spark, sample_dir):
    fingerprints = {
        i: fingerprint(text)
        for i, text in stored(sample_dir, "documents", "doc_id", "text")
    }
    component_ids = brute_force_components(fingerprints, close_pairs(fingerprints, 2))
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert to_multiset(simhash_near_dedup(spark, sample_dir)) == to_multiset(expected)
