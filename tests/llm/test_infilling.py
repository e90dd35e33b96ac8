import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterlink.llm.fenwick import FenwickTree, UnitIndex
from rosterlink.llm.infilling import Sentinels, rearrange_for_infilling, restore_text
from rosterlink.llm.queries import FILL_IN_MIDDLE_SQL, fill_in_middle
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_prose,
    query_duckdb,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset

UNIT_PATTERNS = {
    "word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": r"(?s:.)",
}
ADDED_COLUMNS = ["output", "form", "n_units", "prefix_chars", "middle_chars"]


def brute_force(doc_id, text, unit):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = sha256(f"42:{doc_id}".encode()).hexdigest()
    *split_draws, fim_draw, form_draw = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if doc_id is None or not text or re.search("<[PSM]>", text) or fim_draw % 100 >= 50:
        return text, "plain", len(units), None, None
    start, end = sorted(draw % (len(units) + 1) for draw in split_draws)
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if form_draw % 100 < 80:
        return (
            f"<S>{suffix}<P>{prefix}<M>{middle}",
            "spm",
            len(units),
            len(prefix),
            len(middle),
        )
    return (
        f"<P>{prefix}<S>{suffix}<M>{middle}",
        "psm",
        len(units),
        len(prefix),
        len(middle),
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9)), min_size=1, max_size=70)
)
def test_fenwick_prefix_sums_and_search_match_linear_scan(counts):
    tree = FenwickTree(np.array(counts))
    prefix_sums = np.cumsum([(0, 0), *counts], axis=0)
    assert (
        tree.sums_before(np.arange(len(prefix_sums))).tolist() == prefix_sums.tolist()
    )
    targets = np.arange(prefix_sums[-1, 0] + 1)
    rows, actual_sums = tree.descend(targets)
    assert (
        rows.tolist()
        == (np.searchsorted(prefix_sums[:, 0], targets, "right") - 1).tolist()
    )
    assert actual_sums.tolist() == prefix_sums[rows].tolist()


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.sampled_from([1, 3, 8, 256]))
def test_unit_index_finds_offsets_for_any_block_size(byte_kinds, block_size):
    starts_unit = np.array(byte_kinds) == 2
    starts_char = np.array(byte_kinds) > 0
    expected = np.append(np.flatnonzero(starts_unit), len(byte_kinds))
    byte_offsets, char_offsets = UnitIndex(
        starts_unit, starts_char, block_size
    ).unit_starts(np.arange(len(expected)))
    assert byte_offsets.tolist() == expected.tolist()
    assert char_offsets.tolist() == [starts_char[:offset].sum() for offset in expected]


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_edge_case_long_and_duplicate_rows_match_brute_force_and_round_trip(
    spark, unit
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <S> b",
        "<P M> < S>\n<<M",
        "漢" * 700 + " " * 700 + "😀\n\n",
    ] * 12
    long_text = make_prose(60_000, 1).replace("ka ", "ké\n")
    rows = [
        *enumerate([*texts, *[long_text] * 4], -3),
        *[(7, "same row")] * 2,
        (None, "no id"),
    ]
    docs = with_conflicting_columns(table(spark, rows), "form", "output", "n", "cuts")
    result = rearrange_for_infilling(docs, unit=unit)
    assert set(result.columns) == {*docs.columns, *ADDED_COLUMNS}
    actual = result.select(
        "doc_id", *ADDED_COLUMNS, restore_text(F.col("output"), F.col("form"))
    )
    assert to_multiset(actual) == to_multiset(
        (i, *brute_force(i, text, unit), text or "") for i, text in rows
    )
    assert rearrange_for_infilling(docs.limit(0), unit=unit).collect() == []


def test_round_trip_with_custom_sentinels_and_invalid_utf8(spark):
    sentinels = Sentinels("<|before|>", "<|after|>", "<|between|>")
    # The bytes are synthetic test data and are not valid UTF-8.
    docs = spark.range(40).selectExpr(
        "id AS doc_id", "string(X'61F0203C503E80FF20C3') AS text"
    )
    result = rearrange_for_infilling(docs, 100, 50, "character", sentinels=sentinels)
    is_restored = restore_text(F.col("output"), F.col("form"), sentinels) == F.col(
        "text"
    )
    assert set(result.select("form", is_restored).collect()) == {
        ("psm", True),
        ("spm", True),
    }


@pytest.mark.parametrize(
    "marks", [("a", "a", "b"), ("ab", "bc", "x"), ("##", "s", "m"), ("",)]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError):
        Sentinels(*marks)


def test_query_matches_reference_sql_with_one_udf_call_and_no_shuffle(
    spark, sample_dir, capsys
):
    result = fill_in_middle(spark, sample_dir)
    assert to_multiset(result) == to_multiset(
        query_duckdb(sample_dir, "documents", FILL_IN_MIDDLE_SQL)
    )
    result.explain()
    plan = capsys.readouterr().out
    assert plan.count("locate(") == 1 and "Exchange" not in plan
