import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rosterlink.llm.queries import token_counts
from rosterlink.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    longest_prefix_within,
    tokens_in_prefix,
    truncate,
    with_prefix_tokens,
)
from rosterlink.llm.vocabulary import read_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_prose,
    stored,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset

MODEL = read_tokenizer("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL)


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(MODEL)


def encoded_anew(text):
    return [
        len(REFERENCE_TOKENIZER.encode((text or "")[:end]))
        for end in range(len(text or "") + 1)
    ]


def test_prefix_counts_match_reference_tokenizer(counter):
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(60, 1),
        "internationalization();\r\n        return représentation",
    ]
    counts, offsets = counter.tables(pa.array(texts))
    prefix_counts = [
        counts[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ]
    assert prefix_counts == list(map(encoded_anew, texts))
    assert prefix_counts[-1] != sorted(prefix_counts[-1])


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.text(max_size=30) | st.text("aeinrst ▁\n.=é漢", max_size=60))
def test_prefix_counts_match_reference_for_arbitrary_text(counter, text):
    assert counter.tables(pa.array([text]))[0].tolist() == encoded_anew(text)


def test_precomputed_prefix_counts_support_any_token_budget(spark):
    text = "The internationalization of " + make_prose(10, 2)
    expected = encoded_anew(text)
    counts_col = F.col("prefix_tokens")
    result_df = with_prefix_tokens(table(spark, [(1, text)]), MODEL).select(
        F.array(*(longest_prefix_within(counts_col, budget) for budget in range(12))),
        F.array(*(tokens_in_prefix(counts_col, length) for length in (0, 9, 10_000))),
    )
    max_lengths = [
        max(i for i, n in enumerate(expected) if n <= budget) for budget in range(12)
    ]
    assert result_df.first() == (max_lengths, [0, expected[9], expected[-1]])


def test_truncate_keeps_longest_prefix_within_token_limit(spark):
    for row in truncate(
        table(spark, list(enumerate(EDGE_CASE_TEXTS))), MODEL, 5
    ).collect():
        max_length = max(i for i, n in enumerate(encoded_anew(row.text)) if n <= 5)
        assert row.truncated == (row.text and row.text[:max_length])


def test_handles_edge_case_long_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, make_prose(400_000, 3), "ab" * 50_000]
    rows = [*enumerate(texts), (3, "one"), (None, "one")]
    counts_df = count_tokens(
        with_conflicting_columns(table(spark, rows), "n_tokens"), MODEL, limit=1
    )
    sizes = [
        (doc_id, len(REFERENCE_TOKENIZER.encode(text or ""))) for doc_id, text in rows
    ]
    expected = [(doc_id, size, size > 1) for doc_id, size in sizes]
    assert to_multiset(
        counts_df.select("doc_id", "n_tokens", "over_limit")
    ) == to_multiset(expected)
    assert count_tokens(table(spark, []), MODEL).collect() == []


def test_token_counts_query_matches_reference_tokenizer(spark, sample_dir):
    docs = stored(sample_dir, "documents", "doc_id", "text")
    sizes = [
        (doc_id, len(text.encode()), len(REFERENCE_TOKENIZER.encode(text)))
        for doc_id, text in docs
    ]
    result_df = token_counts(spark, sample_dir).drop("fitting_chars")
    assert to_multiset(result_df) == to_multiset((*row, row[2] > 4096) for row in sizes)
