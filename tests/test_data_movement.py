"""Tests that linking and loading shuffle and write few rows per person. All names are synthetic."""

import random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from rosterlink.admissions import INPUT_SCHEMAS
from rosterlink.learning import match_model
from rosterlink.learning.name_features import NameProfiles
from rosterlink.operators import blocking, loading, long_names, sieve
from rosterlink.operators.constraints import validate_constraints
from rosterlink.operators.skew import ROWS_PER_PIECE_SETTING, lookup
from rosterlink.operators.trigram_similarity import similar_trigram_pairs
from rosterlink.plans.linking.runs import link_stage_counts
from rosterlink.plans.loading.appends import REGISTRY_RULE
from tests import brute_force
from tests.support import (
    to_multiset,
    create_df,
    make_name_matcher,
    count_rows_moved_by_action,
    staged,
    student,
    make_registry_version,
    write_tables,
)

NUM_PEOPLE = 300


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    return session


def make_people(id_prefix, seed=0):
    """Generate (id, two-word last name, first name) tuples. Names are deterministic per seed."""
    rng = random.Random(seed)

    def make_word():
        return "".join(
            rng.choice("bdfjklmnrstz") + rng.choice("aeiou") for _ in range(4)
        )

    return [
        (f"{id_prefix}{n}", f"{make_word()} {make_word()}", make_word())
        for n in range(NUM_PEOPLE)
    ]


def make_mostly_unmatched_people(id_prefix):
    """Generate people with just one matching name, as an empty result would count no rows moved."""
    return make_people(id_prefix)[:1] + make_people(id_prefix, seed=1)[1:]


def create_student_and_record_dfs(session, students, records):
    name_ddl = "last_name string, first_name string"
    return (
        create_df(session, students, f"student_id string, {name_ddl}"),
        create_df(session, records, f"registry_id string, {name_ddl}"),
    )


def texts(session, values):
    return create_df(
        session, [(value,) for value in sorted(set(values))], "value string"
    )


@pytest.mark.parametrize("count", [None, 0, 10**12])
def test_bloom_prefilter_has_no_false_negatives_at_any_size(session, count):
    df = session.range(20_000).selectExpr("id", "nullif(string(id), '0') AS key")
    passed_ids = {
        row.id
        for row in sieve.bloom_prefilter(
            df, df.filter("id < 900"), ["key"], count
        ).collect()
    }
    assert passed_ids >= set(range(900))
    assert count == 0 or len(passed_ids) < 1_000


def test_related_names_does_not_materialize_or_count_buckets(session):
    dfs = create_student_and_record_dfs(
        session, make_people("S"), make_mostly_unmatched_people("V")
    )
    assert (
        count_rows_moved_by_action(lambda: NameProfiles.of(*dfs).related_names())
        < 60 * NUM_PEOPLE
    )


def test_block_member_lookup_shuffles_only_duplicate_names(session):
    students = [*make_people("S"), ("T0", *make_people("S")[0][1:])]
    profiles_df = NameProfiles.of(
        *create_student_and_record_dfs(session, students, [])
    ).students
    candidates_df = profiles_df.filter("student_id != 'T0'").withColumn(
        "block", F.struct("student_id")
    )
    members_df = match_model._get_block_members(profiles_df, candidates_df)
    assert count_rows_moved_by_action(lambda: members_df) < 1.1 * NUM_PEOPLE
    assert to_multiset(members_df) == to_multiset(
        (i, (i.replace("T", "S"),)) for i, *_ in students
    )


@pytest.mark.parametrize("head_terms", [2, 8])
def test_perfect_score_links_match_full_resolution(session, head_terms):
    left = brute_force.random_people("S", 90, seed=head_terms)
    right = brute_force.random_people("V", 70, seed=10) + [
        (f"W{i}", *n) for i, *n in left[::2]
    ]
    expected = [
        p
        for p in brute_force.links(brute_force.scored_pairs(left, right))
        if p[2] == 100
    ]
    matcher = make_name_matcher(session, left, right, head_terms=head_terms)
    assert expected and to_multiset(matcher.links(min_score=100)) == to_multiset(
        expected
    )


def test_perfect_score_links_do_not_shuffle_partial_names(session):
    matcher = make_name_matcher(session, make_people("S"), make_people("V"))
    assert (
        count_rows_moved_by_action(lambda: matcher.links(min_score=100))
        < 8 * NUM_PEOPLE
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_with_hot_keys_matches_regular_join(session, how):
    df = session.range(0, 200, 1, 20).selectExpr("nullif(int(id % 5), 4) AS key", "id")
    lookup_df = create_df(
        session, [(0, 1), (0, 2), (2, 3), (None, 4)], "key int, b int"
    )
    is_hot = F.expr("key IS NULL OR key < 2")
    assert to_multiset(lookup(df, lookup_df, ["key"], how, is_hot)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def make_staged_versions(session, num_rows, registry_id_expr):
    df = session.range(0, num_rows, 1, 24).selectExpr(
        f"{registry_id_expr} AS registry_id"
    )
    return df.unionByName(
        create_df(session, [], INPUT_SCHEMAS["registry_staging"]), True
    )


def test_placeholder_id_and_null_foreign_keys_do_not_skew_partitions(session):
    session = session.newSession()
    session.conf.set(ROWS_PER_PIECE_SETTING, 100)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    staging_df = make_staged_versions(
        session, 2_400, "if(id % 10 > 0, 'V0', 'W' || id)"
    )
    staging_df = staging_df.withColumn(
        "student_id", F.expr("if(registry_id = 'W10', 'S9', NULL)")
    )
    existing_df = create_df(session, [("W0",)], "registry_id string")
    parents = {"students": create_df(session, [("S1",)], "student_id string")}
    incoming_df = REGISTRY_RULE.offered(staging_df, existing_df)
    hot_keys = REGISTRY_RULE.hot_keys(staging_df)
    for df in (
        incoming_df,
        validate_constraints(
            incoming_df, REGISTRY_RULE.target, existing_df, parents, hot=hot_keys
        ),
    ):
        partition_sizes = to_multiset(
            (row[0],) for row in df.select(F.spark_partition_id(), "*").collect()
        )
        assert (
            partition_sizes.total() == 2_399 and max(partition_sizes.values()) < 1_000
        )


def test_staged_rows_with_existing_keys_are_not_shuffled(session, monkeypatch):
    monkeypatch.setattr(loading, "FEW_KEYS", 0)
    staging_df = make_staged_versions(
        session, 2_400, "nullif('V' || (id div 100), 'V23')"
    )
    existing_df = session.range(22).selectExpr("'V' || id AS registry_id")
    assert (
        count_rows_moved_by_action(
            lambda: REGISTRY_RULE.offered(staging_df, existing_df)
        )
        < 700
    )
    incoming_df = REGISTRY_RULE.offered(staging_df, existing_df).select("registry_id")
    assert to_multiset(incoming_df) == {("V22",): 100, (None,): 100}


def test_long_names_do_not_force_per_term_shuffle_of_other_names(session, monkeypatch):
    monkeypatch.setattr(long_names, "_BROADCAST_BYTES", 0)
    long_name = ("a b c d e f g h", "i j")
    matcher = make_name_matcher(
        session,
        [*make_people("S"), ("A", *long_name)],
        [*make_people("V"), ("X", *long_name)],
    )
    matches_df = long_names.LongNames(matcher.left, matcher.right, 8).meetings(
        matcher.left, matcher.right
    )
    assert count_rows_moved_by_action(lambda: matches_df) < NUM_PEOPLE
    assert {(row.student_id, row.lowest) for row in matches_df.collect()} == {
        ("A", "X")
    }


def test_top_candidates_and_pair_counts_shuffle_blocks_once(session):
    matcher = make_name_matcher(
        session, make_people("S"), make_mostly_unmatched_people("V")
    )
    assert (
        count_rows_moved_by_action(lambda: matcher.top_candidates(2)) // NUM_PEOPLE
        == 2 * 7
    )
    assert (
        count_rows_moved_by_action(lambda: matcher.pair_counts("student_id"))
        < 18 * NUM_PEOPLE
    )


@pytest.mark.parametrize("namesakes", [1, 40])
def test_right_side_blocks_are_materialized_only_for_hot_terms(
    crowded_spark, tmp_path, namesakes
):
    data_dir = write_tables(
        tmp_path,
        students=[student(f"S{n}", "Ko", f"n{n}") for n in range(namesakes)],
        registry_staging=staged(
            make_registry_version("V0", "Ko", "n0"),
            make_registry_version("V1", "Ko", "Jo"),
        ),
    )
    with patch.object(
        blocking, "materialize", wraps=blocking.materialize
    ) as materialize_spy:
        counts = dict(link_stage_counts(crowded_spark, data_dir).collect())
    assert counts == {
        "loaded": 2,
        "potential": 2 * namesakes,
        "resolved": 1,
        "imported": 1,
    }
    assert materialize_spy.called == (namesakes > 1)


def test_lsh_bands_are_moved_once_per_name(session):
    sides = make_people("S"), make_mostly_unmatched_people("V")
    left_df, right_df = (
        texts(session, (" ".join(name) for _, *name in side)) for side in sides
    )
    # Each side has 22 bands per name.
    assert (
        count_rows_moved_by_action(
            lambda: similar_trigram_pairs(left_df, right_df, 0.7)
        )
        < 55 * NUM_PEOPLE
    )
