import random
from collections import Counter
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterlink.functions.scoring import MATCH_TYPES, Scoring
from rosterlink.operators import blocking, long_names, overlaps
from rosterlink.operators.matching import LinkSpec, NameMatcher, resolve_one_to_one
from rosterlink.plans.linking.pairs import (
    best_candidate_per_student,
    candidate_pair_features,
    scored_pairs,
)
from rosterlink.plans.linking.runs import link_stage_counts
from rosterlink.sources.scratch import materialize_all
from tests import brute_force
from tests.support import (
    to_multiset,
    create_df,
    make_name_matcher,
    count_rows_moved,
    collect_job_results,
    staged,
    get_reference_rows,
    student,
    make_registry_version,
    write_tables,
)

# Student last and first name, registry last and first name, and the expected
# (last_ratio, first_ratio, match_score), or None if the pair is not a candidate.
SCORING_CASES = {
    "identical": ("Okafor", "Ada", "Okafor", "Ada", (1, 1, 100)),
    "case and order": (
        "Garcia Lopez",
        "Maria",
        " LOPEZ GARCIA ",
        "maria elena",
        (1, 1, 100),
    ),
    "last name alone": ("Patel", "Ravi", "Patel", "Nina", (1, 0, 90)),
    "first name alone": ("Chen", "Wei", "Zhang", "Wei", (0, 1, 85)),
    "smallest strong match": (
        *(
            "a b c d e f g h i j",
            "k l m n o p q r s t",
            "a b c d e f g h i",
            "k l m n o p q r s",
        ),
        (0.9, 0.9, 80),
    ),
    "just good": ("a b c", "p q r s", "a b", "p q r", (2 / 3, 3 / 4, 70)),
    "just partial": ("Silva Costa", "Ana Paula", "Silva", "Ana", (0.5, 0.5, 60)),
    "weak": ("Silva Costa", "Ana", "Silva", "Rui", (0.5, 0, 50)),
    "a hair short in doubles": (
        "a b c d",
        "p q r s t u v w",
        "a b c",
        "p",
        (3 / 4, 1 / 8, 50),
    ),
    "repeated token": ("Ali Ali", "Omar", "Ali Ali", "Omar", (0.5, 1, 85)),
    "student is not trimmed": ("Kim ", "Min", "Kim ", "Min", (0.5, 1, 85)),
    "null ratio": (None, "Sri Devi", "Rao", "Sri", (None, 0.5, 50)),
    "null is not null": (None, "Sri", None, "Sri", (None, 1, 85)),
    "empty is empty": ("Novak", "", "Weber", "", (0, 1, 85)),
    "hyphens matter": ("Smith-Jones", "Jo", "Smith Jones", "Joe", None),
    "accents matter": ("Muñoz", "José", "Munoz", "Jose", None),
    "fields matter": ("Li", "Na", "Na", "Li", None),
    "double spaces match": ("De  Wit", "Jan", "Le  Roux", "Luc", (1 / 3, 0, 50)),
    "null on the record": ("Rao", "Sri", None, "Sri", (0, 1, 85)),
    "null is not zero": ("a b c d e f g", None, "a b c d e f", "p", (6 / 7, None, 50)),
    "tokens that look like tags": ("f:x l:", "l:x", "x l:", "x", (0.5, 0, 50)),
}

RESOLUTION_CASES = {
    "best record": ("S1 N1 100, S1 N2 90", "S1 N1"),
    "ids compare as text": ("S1 N2 90, S1 N10 90", "S1 N10"),
    "lowest student": ("S2 N1 90, S1 N1 90", "S1 N1"),
    "no second choice": ("S1 N1 100, S2 N1 90, S2 N2 85", "S1 N1"),
    "not mutually best": ("S1 N1 100, S1 N2 90, S2 N2 60", "S1 N1, S2 N2"),
    "no minimum score": ("S1 N1 50", "S1 N1"),
}


@pytest.fixture(scope="module")
def scored_cases(spark, tmp_path_factory):
    cases = list(enumerate(SCORING_CASES.values()))
    data_dir = write_tables(
        tmp_path_factory.mktemp("scoring"),
        students=[student(str(index), *case[:2]) for index, case in cases],
        registry_staging=staged(
            *(make_registry_version(str(index), *case[2:4]) for index, case in cases)
        ),
    )
    pairs_df = candidate_pair_features(spark, data_dir).join(
        scored_pairs(spark, data_dir), ["student_id", "registry_id"]
    )
    return {
        list(SCORING_CASES)[int(row.student_id)]: (
            row.last_ratio,
            row.first_ratio,
            row.match_score,
        )
        for row in pairs_df.filter("student_id = registry_id").collect()
    }


@pytest.mark.parametrize("case", SCORING_CASES)
def test_scoring(scored_cases, case):
    assert scored_cases.get(case) == SCORING_CASES[case][-1]


@pytest.mark.parametrize("case", RESOLUTION_CASES)
def test_resolution(spark, case):
    pairs, links = (
        [entry.split() for entry in part.split(",")] for part in RESOLUTION_CASES[case]
    )
    scored_df = create_df(
        spark, [(a, b, int(s)) for a, b, s in pairs], "a string, b string, score int"
    )
    assert to_multiset(
        resolve_one_to_one(scored_df, "a", "b", "score").drop("score")
    ) == to_multiset(links)


@pytest.mark.parametrize(
    "head_terms, ranked_terms, crowded_from",
    [(1, 99, 999), (2, 7, 1), (3, 99, 12), (8, 99, 32)],
)
def test_blocking_matches_brute_force(
    spark, monkeypatch, head_terms, ranked_terms, crowded_from
):
    monkeypatch.setattr(long_names, "RANKED_TERMS", ranked_terms)
    monkeypatch.setattr(overlaps, "CROWDED_FROM", crowded_from)
    left = brute_force.random_people("S", 90, seed=head_terms)
    right = brute_force.random_people("V", 70, seed=10) + [
        (f"W{i}", *n) for i, *n in left[::3]
    ]
    matcher = make_name_matcher(spark, left, right, head_terms=head_terms)
    pairs = brute_force.scored_pairs(left, right)

    assert to_multiset(matcher.scored_pairs()) == to_multiset(pairs)
    assert to_multiset(matcher.picks()) == to_multiset(
        brute_force.best_pairs_by_side(pairs, 0)
    )
    assert to_multiset(matcher.right_picks()) == to_multiset(
        brute_force.best_pairs_by_side(pairs, 1)
    )

    counts_df = (
        matcher.pair_counts("student_id")
        .groupBy("student_id", "match_score")
        .sum("pairs")
    )
    assert {(s, score): n for s, score, n in counts_df.collect()} == Counter(
        p[::2] for p in pairs
    )

    ranked = []
    for student_id, *_ in left:
        candidates = sorted(
            (p for p in pairs if p[0] == student_id), key=lambda p: (-p[2], p[1])
        )
        ranked += [(*pair, rank) for rank, pair in enumerate(candidates[:4], start=1)]
    assert to_multiset(matcher.top_candidates(4)) == to_multiset(ranked)


def test_links_with_duplicate_names_match_brute_force(spark):
    left = brute_force.random_people("S", 40, seed=1) + [
        ("U1", "Ko Ko", "Li"),
        ("U2", "Ko", "Li"),
    ]
    left += [(f"{prefix}{i}", *name) for prefix in "RT" for i, *name in left[:30:2]]
    right = brute_force.random_people("V", 50, seed=2) + [("W", "Ko", "Li")]
    best_pairs = brute_force.best_pairs_by_side(
        brute_force.scored_pairs(left, right), 0
    )
    links_df = make_name_matcher(spark, left, right, head_terms=3).links()
    assert to_multiset(links_df) == to_multiset(
        brute_force.best_pairs_by_side(best_pairs, 1)
    )


def test_name_probes_only_minimal_blocks_for_each_score(spark):
    names = {"1+1": ("a", "p"), "2+1": ("a b", "p"), "4+4": ("a b c d", "p q r s")}
    names |= {"no first name": ("a b c d", None), "repeated": ("a a b", "p")}
    people = [(key, *name) for key, name in names.items()]
    matcher = make_name_matcher(spark, people, people)
    candidates_df = matcher.blocks.offers(matcher.left, matcher.spec.score)
    probe_counts = dict(candidates_df.groupBy("student_id").count().collect())
    assert probe_counts == {
        "1+1": 3,
        "2+1": 5,
        "4+4": 79,
        "no first name": 5,
        "repeated": 3,
    }


@pytest.mark.parametrize(
    "scoring",
    [Scoring(), Scoring(0.1, 0.9, 0.6, 0.3, 0.05), Scoring(1.0, 0.0, 0.5, 0.5, 0.0)],
)
def test_block_pruning_preserves_best_candidates(spark, scoring):
    rng = random.Random(0)
    tokens = list("abcdefghijklmnopqrstuvwxyz")

    def make_name():
        return " ".join(rng.choices(tokens, k=rng.choice([0, 2, 3, 4, 4, 4]))) or None

    left, right = (
        [(f"{side}{n}", make_name(), make_name()) for n in range(150)] for side in "SV"
    )
    matcher = make_name_matcher(spark, left, right, scoring=scoring)
    assert to_multiset(matcher.picks()) == to_multiset(
        brute_force.best_pairs_by_side(matcher.scored_pairs().collect(), 0)
    )


def make_ten_word_names(prefix, count, vocabulary_size=200):
    rng = random.Random(prefix)
    tokens = [f"t{index}" for index in range(vocabulary_size)]
    names = (rng.sample(tokens, 10) for _ in range(count))
    return [
        (f"{prefix}{n}", " ".join(w[:8]), " ".join(w[8:])) for n, w in enumerate(names)
    ]


def assert_links_and_counts_are_exact(matcher, left, right):
    pairs = brute_force.scored_pairs(left, right)
    counts_df = matcher.pair_counts().groupBy("match_score").sum("pairs")
    assert to_multiset(matcher.links()) == to_multiset(brute_force.links(pairs))
    assert dict(counts_df.collect()) == Counter(score for *_, score in pairs)


def test_long_names_are_linked_without_shuffling_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(long_names, "_BROADCAST_BYTES", 0)
    rows_moved = []
    for count in (2000, 500):
        left = make_ten_word_names("S", count)
        right = make_ten_word_names("V", count)
        matcher = make_name_matcher(spark, left, right)
        rows_moved.append(
            count_rows_moved(matcher.links()) + count_rows_moved(matcher.pair_counts())
        )
    # With 4x the names, quadratic growth would be 16x.
    assert rows_moved[0] < 5 * rows_moved[1]
    assert_links_and_counts_are_exact(matcher, left, right)


def test_long_names_with_common_tokens_scale_near_linearly(spark, monkeypatch):
    def materialize_and_count(*dfs):
        materialized_dfs = materialize_all(*dfs)
        row_counts[-1] += sum(df.count() for df in materialized_dfs)
        return materialized_dfs

    def make_names_df(count, seed):
        token_exprs = (
            f"concat('l:', pmod(xxhash64(id, {seed}, {n}), 40))" for n in range(5)
        )
        terms_expr = (
            f"sort_array(array_distinct(array({', '.join(token_exprs)}))) AS terms"
        )
        return spark.range(count).selectExpr("id", terms_expr)

    monkeypatch.setattr(overlaps, "materialize_all", materialize_and_count)
    row_counts = []
    for count in (2_000, 16_000):
        row_counts.append(0)
        left_df = make_names_df(count, 1)
        right_df = make_names_df(count, 2)
        overlaps_df = long_names.LongNames(left_df, right_df, head_terms=3).meetings(
            left_df, right_df
        )
        row_counts[-1] += overlaps_df.count()
    # With 8x the names, quadratic growth would be 64x.
    assert row_counts[1] < 14 * row_counts[0]


def make_long_name_records(prefix, count):
    """Generate long names from a small vocabulary, including repeated tokens and null fields."""
    rng = random.Random(prefix)
    tokens = [f"t{index}" for index in range(28)]

    def make_name():
        sampled = rng.sample(tokens, rng.choice([0, 2, 5, 6, 7, 8, 10]))
        return " ".join(sampled + sampled[: rng.random() < 0.1]) or None

    return [(f"{prefix}{index}", make_name(), make_name()) for index in range(count)]


@pytest.mark.parametrize("head_terms, crowded_from", [(2, 999), (8, 32)])
def test_score_bound_preserves_best_candidates_in_every_tier(
    spark, monkeypatch, head_terms, crowded_from
):
    monkeypatch.setattr(overlaps, "CROWDED_FROM", crowded_from)
    monkeypatch.setattr(blocking, "LARGE_CROWD", 0)
    left = make_long_name_records("S", 250)
    right = make_long_name_records("V", 250)
    right += [(f"W{i}", *name) for i, *name in left[::20]]
    for index, case in enumerate(SCORING_CASES.values()):
        left.append((f"T{index}", *case[:2]))
        right.append((f"X{index}", *case[2:4]))
    matcher = make_name_matcher(spark, left, right, head_terms=head_terms)
    best_pairs = brute_force.best_pairs_by_side(
        brute_force.scored_pairs(left, right), 0
    )
    assert {pair[2] for pair in best_pairs} == set(MATCH_TYPES)
    assert to_multiset(matcher.picks()) == to_multiset(best_pairs)


def test_score_bound_respects_custom_weights_and_thresholds(spark, monkeypatch):
    monkeypatch.setattr(blocking, "LARGE_CROWD", 0)
    scoring = Scoring(
        last_weight=0.1, first_weight=0.9, strong=0.6, good=0.3, partial=0.05
    )
    matcher = make_name_matcher(
        spark,
        make_long_name_records("S", 150),
        make_long_name_records("V", 150),
        scoring=scoring,
    )
    assert to_multiset(matcher.picks()) == to_multiset(
        brute_force.best_pairs_by_side(matcher.scored_pairs().collect(), 0)
    )


def test_score_bound_preserves_links_in_split_buckets(spark, monkeypatch):
    monkeypatch.setattr(overlaps, "CROWDED_FROM", 4)
    monkeypatch.setattr(blocking, "LARGE_CROWD", 0)
    rng = random.Random(0)
    tokens = list("abcdefghijklmnopqrst")
    left, right = (
        [
            (f"{side}{n}", *(" ".join(rng.sample(tokens, 3)) for _ in "lf"))
            for n in range(600)
        ]
        for side in "SV"
    )
    expected = brute_force.links(brute_force.scored_pairs(left, right))
    with patch.object(overlaps, "_narrowed", wraps=overlaps._narrowed) as split_spy:
        assert to_multiset(
            make_name_matcher(spark, left, right, head_terms=2).links()
        ) == to_multiset(expected)
    assert split_spy.called


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_jobs_with_tiered_candidate_selection_match_reference_sql(
    spark, monkeypatch, request, tables
):
    monkeypatch.setattr(blocking, "LARGE_CROWD", 0)
    data_dir = request.getfixturevalue(tables)
    results = collect_job_results(
        spark, data_dir, best_candidate_per_student, link_stage_counts
    )
    for job, rows in results.items():
        assert to_multiset(rows) == to_multiset(
            get_reference_rows(data_dir, job.__name__)
        )


def test_bucket_join_output_for_long_names_scales_near_linearly(spark, monkeypatch):
    def join_and_count(*args):
        overlaps_df = original_join(*args)
        row_counts[-1] += overlaps_df.count()
        return overlaps_df

    original_join = overlaps.meet_in_buckets
    row_counts = []
    monkeypatch.setattr(overlaps, "meet_in_buckets", join_and_count)
    monkeypatch.setattr(blocking, "LARGE_CROWD", 0)
    for count in (1_000, 16_000):
        row_counts.append(0)
        make_name_matcher(
            spark, make_ten_word_names("S", count), make_ten_word_names("V", count)
        ).links()
    # With 16x the names, quadratic growth would be 256x.
    assert row_counts[1] < 24 * row_counts[0]


def test_tokens_shared_by_entire_bucket_do_not_multiply_splits(spark):
    shared_tokens = [f"l:{n}" for n in range(30)]
    rng = random.Random(0)
    first_name_tokens = [f"f:{letter}" for letter in "abcdefghijklmnopqrst"]
    token_lists = [
        [*shared_tokens, *sorted(rng.sample(first_name_tokens, 2))] for _ in range(300)
    ]
    df = create_df(
        spark, list(enumerate(map(" ".join, token_lists))), "id bigint, words string"
    )
    left_df = df.selectExpr(
        "id", "true AS lane", "'l:x' AS path", "split(words, ' ') AS rest"
    )
    right_df = left_df.withColumnRenamed("id", "lowest").withColumn(
        "partners", F.lit(1)
    )
    groups = overlaps.meet_in_buckets(left_df, right_df).collect()
    assert len(groups) < 30 * len(token_lists)
    subset_counts = Counter()
    for group in groups:
        subset_counts[group.id] += group.partners * 2 ** len(group.extra)
    assert [subset_counts[n] for n in range(len(token_lists))] == [
        sum(2 ** len({*tokens} & {*other}) for other in token_lists)
        for tokens in token_lists
    ]


_name_strategy = st.none() | st.text("abB é", max_size=7)
_name_records_strategy = st.lists(
    st.tuples(_name_strategy, _name_strategy), max_size=12
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(_name_records_strategy, _name_records_strategy)
def test_links_match_brute_force_for_arbitrary_names(spark, left_names, right_names):
    left, right = (
        [(str(i), *n) for i, n in enumerate(side)] for side in (left_names, right_names)
    )
    expected = brute_force.links(brute_force.scored_pairs(left, right))
    assert to_multiset(make_name_matcher(spark, left, right).links()) == to_multiset(
        expected
    )


@pytest.mark.parametrize("surname", ["Ko", "longer than a head"])
def test_matches_and_counts_ten_billion_candidates_without_materializing_pairs(
    spark, surname
):
    people_df = spark.range(100_000).withColumns(
        {"last_name": F.lit(surname), "first_name": F.col("id").cast("string")}
    )
    spec = LinkSpec("id", "other_id", head_terms=2)
    matcher = NameMatcher(
        people_df, people_df.withColumnRenamed("id", "other_id"), spec
    )
    assert (
        matcher.links().filter("id = other_id AND match_score = 100").count() == 100_000
    )
    assert matcher.pair_counts().agg(F.sum("pairs")).first()[0] == 10**10


def test_weights_are_configurable(spark):
    sides = [("S", "a b c", "p q")], [("V", "a b", "x")]
    last_name_only = Scoring(last_weight=1.0, first_weight=0.0)
    assert make_name_matcher(spark, *sides).links().first().match_score == 50
    assert (
        make_name_matcher(spark, *sides, scoring=last_name_only)
        .links()
        .first()
        .match_score
        == 60
    )
