import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlink.llm.cgk import RandomWalks
from rosterlink.llm.decontamination import (
    find_closest_span,
    drop_contaminated,
    find_benchmark_items,
    with_excerpts,
)
from rosterlink.llm.queries import benchmark_decontamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_prose,
    stored,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset

ITEMS_SCHEMA = "item_id long, text string"


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_random_edits(item, num_edits, rng):
    edited = list(item)
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(edited)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        edited[pos : pos + num_deleted] = ["changed"] * num_inserted
    return edited


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.text("abc", min_size=1, max_size=6), st.text("abcd", min_size=1, max_size=10))
def test_find_closest_span_minimizes_edit_distance(item, text):
    spans = (text[i:j] for j in range(len(text) + 1) for i in range(j + 1))
    min_distance = min(edit_distance(item, span) for span in spans)
    edits, start, end = find_closest_span(list(item), list(text), min_distance)
    assert edits == min_distance == edit_distance(item, text[start:end])
    assert find_closest_span(list(item), list(text), min_distance - 1) is None


def test_random_walks_resynchronize_after_shift():
    rng = np.random.default_rng(0)
    symbols = rng.integers(1, 1 << 32, size=81, dtype=np.uint32)
    keys = RandomWalks.draw(40, 400, 4, rng).keys(
        np.array([symbols[s : s + 40] for s in (0, 1, 41)])
    )
    assert (keys[:, 0] == keys[:, 1]).mean() > 0.3 and not (
        keys[:, 0] == keys[:, 2]
    ).any()


def min_edit_distance(item, text):
    """Return the minimum edit distance from the item to any span of the text, using a full scan."""
    column = list(range(len(item) + 1))
    min_distance = column[-1]
    for word in text:
        prev_column, column = column, [0]
        for i, item_word in enumerate(item):
            column.append(
                min(
                    prev_column[i] + (item_word != word),
                    prev_column[i + 1] + 1,
                    column[i] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def test_recall_at_max_edits_meets_target_regardless_of_other_benchmark_items(spark):
    rng = random.Random(0)
    length_ranges = [(5, 12), (13, 64), (65, 200)]
    items = [words(rng.randint(*length_ranges[n % 3]), n) for n in range(450)]
    copies = [" ".join(apply_random_edits(item, len(item) // 5, rng)) for item in items]
    texts = [
        f"{make_prose(n % 150, 500 + n)} {c} {make_prose(n % 7, 999 + n)}"
        for n, c in enumerate(copies)
    ]
    docs = table(spark, list(enumerate(texts)))
    benchmark = table(spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA)
    matches = find_benchmark_items(docs, benchmark).collect()
    assert all(
        sum(row.doc_id % 3 == bucket for row in matches) >= 0.95 * 150
        for bucket in range(3)
    )
    for doc_id, item_id, edits, start, end in matches:
        assert item_id == doc_id and edits <= len(items[doc_id]) / 5
        assert edits == edit_distance(items[doc_id], texts[doc_id][start:end].split())
    subset_matches = find_benchmark_items(docs, benchmark.filter("item_id % 3 = 1"))
    assert to_multiset(subset_matches) == to_multiset(
        row for row in matches if row.item_id % 3 == 1
    )


def test_search_matches_full_scan_and_reads_documents_once(spark):
    rows_read = spark.sparkContext.accumulator(0)
    rng = random.Random(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    template = words(6, 99)
    items = [
        [*template[: n % 7], *words(1 + n % 15, n, syllables="ka ri")]
        for n in range(90)
    ]
    texts = [
        [
            *words(9, 100 + n, syllables="ka ri"),
            *apply_random_edits(item, min(n % 4, len(item) - 1), rng),
        ]
        for n, item in enumerate(items)
    ]
    texts.append(sum(items, []))
    expected = {
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := min_edit_distance(item, text)) <= len(item) // 5
    }
    docs = table(spark, list(enumerate(map(" ".join, texts))))
    benchmark = table(spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA)
    matches = find_benchmark_items(
        docs.mapInArrow(count_rows, docs.schema), benchmark
    ).collect()
    assert rows_read.value == len(texts)
    assert not to_multiset(row[:2] for row in matches) - to_multiset(
        match[:2] for match in expected
    )
    missed = expected - {row[:3] for row in matches}
    assert all(edits for *_, edits in missed)
    assert len(missed) <= 0.05 * sum(edits > 0 for *_, edits in expected)


def test_handles_short_items_cjk_text_and_ties(spark):
    # The questions are synthetic test data.
    question = "中国最长的河流是哪一条？长江"
    items = [(1, "Who wrote Hamlet? Shakespeare"), (2, question), (3, "Quokka")]
    rows = [
        (1, "who wrote hamlet: Shakespeare. Who wrote Hamlet? Shakespeare!"),
        (2, "Who wrote Macbeth? Shakespeare"),
        (3, f"第3题{question}，对吗"),
        (4, question.replace("河流", "河")),
        (5, "quokkas, a quokka"),
    ]
    assert to_multiset(
        find_benchmark_items(table(spark, rows), table(spark, items, ITEMS_SCHEMA))
    ) == to_multiset(
        [(1, 1, 0, 0, 29), (3, 2, 0, 3, 17), (4, 2, 1, 0, 13), (5, 3, 0, 11, 17)]
    )


def test_excerpts_cover_end_of_item(spark):
    items = [(1, "a b, c d e"), (2, "a b c"), (3, None)]
    expected = [*items, (1, "a b c"), (1, "c d e")]
    assert to_multiset(
        with_excerpts(table(spark, items, ITEMS_SCHEMA), words=3, step=5)
    ) == to_multiset(expected)


def test_handles_edge_case_long_and_duplicate_rows(spark):
    first_item = make_prose(20, 1)
    second_item = make_prose(30, 2)
    filler = make_prose(200_000, 3)
    items = [
        (1, first_item),
        (1, first_item),
        (None, second_item),
        (3, None),
        (4, ""),
        (5, "two spaced words"),
    ]
    reformatted = first_item.upper().replace(" ", ",\n")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, f"😀 {reformatted}!")] * 2,
        (21, f"{filler} {second_item}"),
        (None, first_item),
        (22, " ".join(first_item.split()[:12])),
        (23, " ".join(first_item.split()[12:])),
        (24, " ".join(reversed(first_item.split()))),
    ]
    docs = with_conflicting_columns(table(spark, rows), "matches", "item_id")
    benchmark = with_conflicting_columns(table(spark, items, ITEMS_SCHEMA), "doc_id")
    assert to_multiset(find_benchmark_items(docs, benchmark)) == to_multiset(
        [
            *[(20, 1, 0, 2, 2 + len(reformatted))] * 2,
            (21, None, 0, len(filler) + 1, len(filler) + 1 + len(second_item)),
            (None, 1, 0, 0, len(first_item)),
            (4, 5, 0, 2, 18),
        ]
    )


def test_drop_contaminated_removes_matches_and_handles_empty_inputs(spark):
    benchmark = table(spark, [(1, make_prose(20, 1))], ITEMS_SCHEMA)
    docs = table(
        spark,
        [(1, make_prose(25, 1)), (2, make_prose(25, 2)), (3, None), (None, "nameless")],
    )
    assert to_multiset(drop_contaminated(docs, benchmark)) == to_multiset(
        [(2, make_prose(25, 2)), (3, None)]
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 3
    assert drop_contaminated(docs.limit(0), benchmark).collect() == []


def test_query_flags_only_documents_containing_benchmark_items(spark, data_root):
    def normalize_texts(rows):
        return [
            (key, re.sub(r"[\W_]+", " ", f" {text.lower()} ")) for key, text in rows
        ]

    data_dir = f"{data_root}/sf0.01"
    items = normalize_texts(stored(data_dir, "benchmark", "item_id", "text"))
    docs = normalize_texts(stored(data_dir, "documents", "doc_id", "text"))
    expected = {
        doc_id: [i for i, item in items if item in text] for doc_id, text in docs
    }
    actual = benchmark_decontamination(spark, data_dir).collect()
    assert {
        row.doc_id: [match.item_id for match in row.matches] for row in actual
    } == expected
    assert any(row.contaminated for row in actual)
    assert all(
        row.contaminated == (row.n_items > 0) == bool(row.matches) for row in actual
    )
