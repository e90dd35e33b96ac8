"""Tests for generic operators, using a session that treats keys with more than a few rows as skewed."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from rosterlink.operators.components import connected_components
from rosterlink.operators.ranking import (
    number_rows,
    number_within,
    running_total,
    top_per_key,
)
from rosterlink.operators.skew import (
    filter_by_integer_keys,
    salt_join_sides,
    lookup,
    skew_join,
)
from rosterlink.operators.temporal import find_events_in_window, overlapping_periods
from tests.support import to_multiset, create_df


def make_skewed_df(spark, value_col, num_rows):
    """Build a DataFrame with repeated keys, where a third are 0 and up to a tenth are null."""
    keys = [
        0 if n % 3 == 0 else None if n % 10 == 1 else n % 50 for n in range(num_rows)
    ]
    return create_df(
        spark,
        [(key, n % 97) for n, key in enumerate(keys)],
        f"key int, {value_col} int",
    )


def max_partition_fraction(df):
    sizes = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_plain_join(crowded_spark, how):
    df = make_skewed_df(crowded_spark, "a", 600)
    lookup_df = create_df(
        crowded_spark, [(0, 1), (0, 2), (7, 3), (None, 4), (99, 5)], "key int, b int"
    )
    assert to_multiset(lookup(df, lookup_df, ["key"], how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_lookup_rejects_join_types_that_would_duplicate_lookup_rows(crowded_spark):
    df = make_skewed_df(crowded_spark, "a", 3)
    with pytest.raises(ValueError):
        lookup(df, df, ["key"], "full")


def test_skew_join_matches_plain_join(crowded_spark):
    left_df = make_skewed_df(crowded_spark, "a", 200)
    right_df = make_skewed_df(crowded_spark, "b", 90)
    assert to_multiset(skew_join(left_df, right_df, ["key"])) == to_multiset(
        left_df.join(right_df, "key")
    )


@pytest.mark.parametrize("keys", [10, 5_200])
def test_all_hot_keys_are_salted_regardless_of_key_count(crowded_spark, keys):
    left_df = crowded_spark.range(40 * keys).selectExpr("id AS a", "id div 40 AS key")
    right_df = crowded_spark.range(2 * keys).selectExpr("id AS b", "id div 2 AS key")
    salted_df, _, join_keys = salt_join_sides(left_df, right_df, ["key"])
    assert (
        salted_df.select(*join_keys)
        .distinct()
        .groupBy("key")
        .count()
        .filter("count > 1")
        .count()
        == keys
    )
    agg_exprs = F.count("*"), F.bit_xor(F.xxhash64("a", "b"))
    joined_dfs = skew_join(left_df, right_df, ["key"]), left_df.join(right_df, "key")
    assert len({df.agg(*agg_exprs).first() for df in joined_dfs}) == 1


@pytest.mark.parametrize("how", ["semi", "anti"])
def test_integer_keys_are_broadcast_only_up_to_threshold(
    crowded_spark, monkeypatch, capsys, how
):
    monkeypatch.setattr("rosterlink.operators.skew._BROADCAST_NUMBERS", 5)
    df = make_skewed_df(crowded_spark, "a", 200)
    for count in (5, 6):
        keys_df = crowded_spark.range(count).selectExpr("int(id) AS key")
        filtered_df = filter_by_integer_keys(df, keys_df, how)
        assert to_multiset(filtered_df) == to_multiset(df.join(keys_df, "key", how))
        filtered_df.explain()
        assert ("Broadcast" in capsys.readouterr().out) == (count == 5)


def test_hot_key_is_spread_across_partitions(crowded_spark):
    df = crowded_spark.range(300).selectExpr("id", "id div 1000 AS key")
    assert max_partition_fraction(lookup(df, df.groupBy("key").count(), ["key"])) < 0.7
    assert max_partition_fraction(skew_join(df, df.toDF("other", "key"), ["key"])) < 0.7


def test_lookup_between_aggregations_on_join_key_uses_aqe_skew_join(
    crowded_spark, capsys
):
    df = crowded_spark.range(3000).selectExpr("id", "id div 10000 AS key")
    totals_df = (
        lookup(df, df.groupBy("key").count(), ["key"]).groupBy("key").sum("id", "count")
    )
    assert totals_df.collect() == [(0, 2999 * 1500, 3000 * 3000)]
    totals_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_row_numbers_and_running_totals(crowded_spark):
    values = random.Random(0).sample(range(-500, 500), 300)
    df = create_df(crowded_spark, [(value,) for value in values], "value int")
    values.sort(reverse=True)
    assert to_multiset(number_rows(df, [F.desc("value")], "n")) == to_multiset(
        zip(values, range(1, 301))
    )
    totals_df = running_total(df, [F.desc("value")], F.col("value"), "total")
    assert to_multiset(totals_df) == to_multiset(zip(values, accumulate(values)))


def test_row_numbers_within_hot_and_null_keys(crowded_spark):
    keys = random.Random(0).choices(["hot"] * 5 + [None, None, "a", "b"], k=2500)
    df = create_df(crowded_spark, list(zip(keys, range(2500))), "key string, value int")
    key_counts, expected = Counter(), []
    for value, key in enumerate(keys):
        key_counts[key] += 1
        expected.append((key, value, key_counts[key]))
    assert to_multiset(number_within(df, ["key"], ["value"], "n")) == to_multiset(
        expected
    )
    for limit in (3, 1100):
        top_df = top_per_key(df, ["key"], ["value"], limit, "n")
        assert to_multiset(top_df) == to_multiset(
            row for row in expected if row[2] <= limit
        )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 260)),
        (500, 500),
    ]
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in [*range(201, 260), 300]
    ]
    assert to_multiset(
        connected_components(create_df(spark, edges, "a int, b int"))
    ) == to_multiset(expected)


def test_overlapping_periods_of_all_lengths(crowded_spark):
    rng = random.Random(0)
    starts = [date(1969, 6, 1) + timedelta(rng.randrange(400)) for _ in range(120)]
    lengths = [-1, 0, 0, 1, 2, 3, 4, 15, 16, 17, 300, 2_000_000]
    rows = [
        ("k", n, day, day + timedelta(rng.choice(lengths)))
        for n, day in enumerate(starts)
    ]
    periods_df = create_df(
        crowded_spark, rows, "owner string, n int, since date, until date"
    )
    intersections = [
        ("k", a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
        for a, b in combinations(rows, 2)
    ]
    actual_df = overlapping_periods(periods_df, "owner", "n", "since", "until")
    assert to_multiset(actual_df) == to_multiset(
        pair for pair in intersections if pair[3] <= pair[4]
    )


def test_find_events_in_window_has_inclusive_bounds(crowded_spark):
    rng = random.Random(0)
    probes = [(rng.choice("aaabcd"), rng.randrange(60), n) for n in range(80)]
    events = [(rng.choice("aaabce"), rng.randrange(50), n, -n) for n in range(60)]
    expected = []
    for key, time, probe_id in probes:
        in_window = sorted(
            event for event in events if event[0] == key and abs(event[1] - time) <= 3
        )
        expected.append(
            (probe_id, len(in_window), in_window[0][3] if in_window else None)
        )
    actual_df = find_events_in_window(
        create_df(crowded_spark, probes, "key string, time int, id int"),
        create_df(crowded_spark, events, "key string, time int, id int, value int"),
        F.lit(3),
    )
    assert to_multiset(actual_df) == to_multiset(expected)
