import random
import re
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from rosterlink.llm.arrays import mix64
from rosterlink.llm.count_min import CountMinSketch, RepeatLookup
from rosterlink.llm.queries import SUBSTRING_DEDUP_SQL, substring_dedup
from rosterlink.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_prose,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(rows, window):
    def get_ngrams(doc_id, text):
        words = split(text) if doc_id is not None else []
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(doc_id, text):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        duplicate_starts = [
            i
            for i, ngram in enumerate(get_ngrams(doc_id, text))
            if min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(window)
        }
        remaining_words = tuple(
            word for i, word in enumerate(split(text)) if i not in removed_positions
        )
        yield doc_id, len(split(text)), len(removed_positions), remaining_words


def outcome(df):
    return to_multiset(
        (r.doc_id, r.n_words, r.n_removed, tuple(split(r.text))) for r in df.collect()
    )


@pytest.mark.parametrize("window, width_bits", [(13, 22), (4, 1), (1, 22)])
def test_matches_brute_force_even_with_saturated_sketch(spark, window, width_bits):
    rng = random.Random(window)
    passages = [make_prose(rng.randint(3, 150), seed) for seed in range(12)]
    texts = [
        "\n".join(rng.choice(passages + [make_prose(9, 100 + n)] * 6) for _ in range(4))
        for n in range(60)
    ]
    long_text = make_prose(60_000, 7)
    texts += EDGE_CASE_TEXTS * 2 + [
        "a " * 500,
        "a " * 20,
        "a b " * 90,
        long_text,
        f"x {long_text} y",
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    rows += [rows[0], (rows[1][0], passages[3]), (None, passages[0]), (None, None)]
    deduped_df = remove_repeated_passages(
        table(spark, rows), window=window, sketch_width_bits=width_bits
    )
    assert outcome(deduped_df) == to_multiset(brute_force(rows, window))


def test_distinguishes_words_with_colliding_hashes(spark):
    # The two halves of the Thue-Morse word collide in every polynomial hash modulo 2 ** 64.
    word_a, word_b = (
        "".join(pair[n.bit_count() % 2] for n in range(2048)) for pair in ("ab", "ba")
    )
    deduped_df = remove_repeated_passages(
        table(spark, [(1, word_a), (2, word_b), (3, word_b)]), window=1
    )
    assert to_multiset(deduped_df.select("doc_id", "n_removed")) == to_multiset(
        [(1, 0), (2, 0), (3, 1)]
    )


def test_preserves_whitespace_and_extra_columns(spark):
    rows = [(1, " a b c\n"), (2, "x\ty a b\nc z\n\nw"), (3, "a  b c"), (4, None)]
    docs_df = with_conflicting_columns(
        table(spark, rows), "block", "id", "others", "n_words"
    )
    deduped_rows = (
        remove_repeated_passages(docs_df, window=3).orderBy("doc_id").collect()
    )
    assert [row.text for row in deduped_rows] == [" a b c\n", "x\ty z\n\nw", "", None]
    assert [row.removed for row in deduped_rows] == [[], [(2, 5)], [(0, 3)], []]
    assert [row.n_words for row in deduped_rows] == [3, 7, 3, 0]
    assert {
        row[name]
        for row in deduped_rows
        for name in ("block", "id", "others", "odd.name")
    } == {"given"}


def test_handles_empty_input(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []


def test_merged_sketches_never_underestimate(spark):
    sketch = CountMinSketch(shards=3, width_bits=12)
    items = np.random.default_rng(0).zipf(1.3, 6_000).astype(np.uint64)
    keys = sketch.keys(mix64(items))
    sketch_dfs = [spark.createDataFrame(sketch.of_block(n, keys[n::2])) for n in (0, 1)]
    repeats = (
        sketch.repeats(sketch_dfs[0].union(sketch_dfs[1])).filter("block = 0").toArrow()
    )
    matches, repeat_counts = RepeatLookup(repeats).among(keys[::2])
    estimated_counts = np.ones(len(keys[::2]), int)
    estimated_counts[matches] = repeat_counts
    exact_counts = (items[::2, None] == items).sum(axis=1)
    assert (estimated_counts >= exact_counts).all() and (
        estimated_counts == exact_counts
    ).mean() > 0.95


def test_sketch_uses_five_bytes_per_window_and_keeps_large_counts_exact(spark):
    sketch = CountMinSketch(shards=2)
    distinct_keys = sketch.keys(mix64(np.arange(1, 10_001, dtype=np.uint64)))
    assert sketch.of_block(0, distinct_keys).nbytes < 5.1 * len(distinct_keys)

    counts = np.array([1, 127, 128, 254, 255, 256, 70_000])
    keys = np.append(np.repeat(distinct_keys[:7], counts), distinct_keys[7:])
    sketch_dfs = [
        spark.createDataFrame(sketch.of_block(block, keys)) for block in (0, 1)
    ]
    repeats = (
        sketch.repeats(sketch_dfs[0].union(sketch_dfs[1])).filter("block = 1").toArrow()
    )
    assert (
        RepeatLookup(repeats).among(distinct_keys[:7])[1].tolist()
        == (2 * counts).tolist()
    )


def test_two_level_merge_shuffles_fewer_rows_and_never_underestimates(spark):
    sketch = CountMinSketch(shards=50, fan=8)
    items = np.random.default_rng(1).zipf(1.2, 6_000).astype(np.uint64)
    keys = sketch.keys(mix64(items))
    sketch_rows = pa.concat_tables(sketch.of_block(n, keys[n::20]) for n in range(20))
    assert len(sketch_rows) <= 20 * 7
    repeats = sketch.repeats(
        spark.createDataFrame(sketch_rows.combine_chunks())
    ).toArrow()
    for block in range(20):
        block_repeats = repeats.filter(repeats["block"].to_numpy() == block)
        matches, repeat_counts = RepeatLookup(block_repeats, sketch.address_type).among(
            keys[block::20]
        )
        estimated_counts = np.ones(300, int)
        estimated_counts[matches] = repeat_counts
        exact_counts = (items[block::20, None] == items).sum(axis=1)
        assert (estimated_counts >= exact_counts).all() and (
            estimated_counts == exact_counts
        ).mean() > 0.95


def test_small_blocks_use_two_level_merge_and_match_brute_force(spark):
    rows = [
        (
            n,
            f"{make_prose(40, n)} {make_prose(30, 500 + n % 9)} {make_prose(5, 900 + n)}",
        )
        for n in range(60)
    ]
    rows += list(enumerate(EDGE_CASE_TEXTS * 2, 100))
    original_merge = CountMinSketch._repeats_by_team
    with patch.object(
        CountMinSketch, "_repeats_by_team", autospec=True, side_effect=original_merge
    ) as merge_spy:
        deduped_df = remove_repeated_passages(table(spark, rows), block_bytes=3_000)
    assert merge_spy.called
    assert outcome(deduped_df) == to_multiset(brute_force(rows, 13))


def test_substring_dedup_query_matches_reference_sql_and_shuffles_texts_once(
    spark, sample_dir
):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(SUBSTRING_DEDUP_SQL).fetchall()
    result_df = substring_dedup(spark, sample_dir)
    assert to_multiset(result_df) == to_multiset(expected)
    assert any(row[2] for row in expected)
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    # Texts, repeats and first occurrences are each shuffled by block exactly once.
    assert plan.count("- Exchange hashpartitioning(block") == 3
