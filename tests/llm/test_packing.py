import gc
import json
import math
import re
import weakref
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from statistics import mean

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from rosterlink.llm import neighbours
from rosterlink.llm.bm25 import K1, B, ShardIndex, deserialize_indexes, with_corpus_idf
from rosterlink.llm.memo import ChunkCache
from rosterlink.llm.packing import assemble_sequences, pack_by_retrieval
from rosterlink.llm.queries import retrieval_packing
from rosterlink.llm.tasks import prepare_for_short_tasks, ship_library
from rosterlink.llm.vocabulary import Encoder, encoder_for, read_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_prose,
    stored,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset

TOKENIZER_DEFINITION = read_tokenizer("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_buffer(TOKENIZER_DEFINITION)


def ids_of(text, library=REFERENCE_TOKENIZER):
    return library.encode(text or "", add_special_tokens=False).ids


def packed_ids(text):
    return np.array([*ids_of(text), 0], "<u4").tobytes()


def group_contiguous_pieces(pieces, key_col, offset_col):
    """Group pieces by ``key_col``, asserting each group is contiguous from 0 in ``offset_col``."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        group = groups[piece[key_col]]
        assert piece[offset_col] == (
            group[-1][offset_col] + group[-1].length if group else 0
        )
        group.append(piece)
    return groups


def build_shard_index(texts, keys):
    return ShardIndex.of(0, keys, np.ones_like(keys), pa.array(texts).take(keys))


def score_texts(spark, texts, query, shards):
    """Return the BM25 score of each text for ``query``, computed from its own shard's index."""
    ship_library(spark)
    indexes = [
        build_shard_index(texts, np.arange(shard, len(texts), shards))
        for shard in range(shards)
    ]
    index_df = spark.createDataFrame(
        pa.Table.from_batches([idx.as_row() for idx in indexes])
    )
    mean_length = np.concatenate([idx.lengths for idx in indexes]).mean()
    scores = np.zeros(len(texts))
    for index in deserialize_indexes(
        [with_corpus_idf(index_df, index_df, len(texts)).toArrow()]
    ):
        weights = index.weights(mean_length)
        scores[index.keys] = index.scores(
            build_shard_index([query], np.arange(1)), weights
        )[0]
    return scores


def verify_bm25_order(texts, pieces, sequence_length):
    """Check each packing turn against brute-force BM25 scores and return the number of turns."""
    docs = {doc_id: Counter(text.split()) for doc_id, text in texts.items()}
    doc_freqs = Counter(word for doc in docs.values() for word in doc)
    idf = {
        word: math.log1p((len(docs) - n + 0.5) / (n + 0.5))
        for word, n in doc_freqs.items()
    }
    mean_length = mean(doc.total() for doc in docs.values())

    def score(seed, candidate):
        doc = docs[candidate]
        length_norm = K1 * (1 - B + B * docs[candidate].total() / mean_length)
        return sum(
            idf[w] * doc[w] * (K1 + 1) / (doc[w] + length_norm)
            for w in docs[seed] & doc
        )

    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    turns, capacities = {}, {}
    for piece in sorted_pieces:
        if piece.turn is None:
            seed = piece
        else:
            turns.setdefault(piece.turn, [seed.doc_id, piece.doc_id, 0])[
                2
            ] += piece.length
            capacities.setdefault(seed.doc_id, -seed.doc_tokens % sequence_length)
    unused_tokens = Counter(
        {piece.doc_id: piece.doc_tokens % sequence_length for piece in pieces}
    )
    candidates = {piece.doc_id for piece in pieces if not piece.is_seed}
    for _, (seed, selected, length) in sorted(turns.items()):
        scores = {
            doc_id: score(seed, doc_id)
            for doc_id in candidates
            if unused_tokens[doc_id]
        }
        assert scores[selected] == pytest.approx(max(scores.values()), rel=1e-5)
        assert scores[selected] > 0 and length == min(
            capacities[seed], unused_tokens[selected]
        )
        capacities[seed] -= length
        unused_tokens[selected] -= length
    unfilled_seeds = [
        seed for seed in docs.keys() - candidates if capacities.get(seed, 1)
    ]
    assert not any(
        score(seed, doc_id)
        for seed in unfilled_seeds
        for doc_id in candidates
        if unused_tokens[doc_id]
    )
    return len(turns)


def pack_texts(spark, texts, sequence_length, kinds=1):
    """Pack a ``{doc_id: text}`` mapping and collect the pieces with an added ``is_seed`` flag."""
    docs_df = table(spark, list(texts.items())).selectExpr(
        "*", f"doc_id % {kinds} AS kind"
    )
    pieces_df = pack_by_retrieval(
        docs_df, TOKENIZER_DEFINITION, sequence_length, kind_column="kind"
    )
    seed_expr = f"pmod(xxhash64(doc_id, text), {sequence_length}) < doc_tokens % {sequence_length}"
    return (
        pieces_df.join(docs_df, "doc_id")
        .selectExpr(*pieces_df.columns, f"{seed_expr} AS is_seed")
        .collect()
    )


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoding_matches_per_text_encoding(file):
    definition = read_tokenizer(file)
    texts = [*EDGE_CASE_TEXTS, make_prose(5_000, 1)]
    ids, offsets = Encoder(definition).encode(pa.array(texts))
    tokenizer = Tokenizer.from_buffer(definition)
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        ids_of(text, tokenizer) for text in texts
    ]


_EDGE_CASE_FRAGMENTS = [*"aZ1.,!'s \n\n\t\ré  　\x85\x1c", "<|endoftext|>", "ll"]


@settings(max_examples=2000, deadline=None, derandomize=True, database=None)
@given(
    st.text(max_size=20)
    | st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
)
def test_chunking_preserves_token_ids(text):
    assert encoder_for(TOKENIZER_DEFINITION).encode(pa.array([text]))[
        0
    ].tolist() == ids_of(text)


_UNICODE_CHARS = "aésßàÅ×÷Ωяҁ҂’漢'.,1 \n\xa0\x85\u2003\u0301"


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(_UNICODE_CHARS, max_size=25), min_size=1))
def test_chunking_next_to_non_ascii_letters_preserves_token_ids(texts):
    ids, offsets = encoder_for(TOKENIZER_DEFINITION).encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_non_ascii_word_is_encoded_once_regardless_of_trailing_punctuation(monkeypatch):
    seen_chunks = []
    original_encode = Encoder._encode_chunks
    monkeypatch.setattr(
        Encoder,
        "_encode_chunks",
        lambda *args: seen_chunks.extend(args[1].to_pylist()) or original_encode(*args),
    )
    text = " été, été. été! мир, мир."
    assert Encoder(TOKENIZER_DEFINITION).encode(pa.array([text]))[0].tolist() == ids_of(
        text
    )
    assert sorted(map(bytes.decode, seen_chunks)) == [" été", " мир", "!", ",", "."]


def test_bpe_merges_do_not_cross_word_boundaries():
    definition = json.loads(TOKENIZER_DEFINITION)
    definition["model"]["vocab"]["aĠ"] = len(definition["model"]["vocab"])
    definition["model"]["merges"].insert(0, ["a", "Ġ"])
    definition = json.dumps(definition).encode()
    text = make_prose(500, 1)
    ids, _ = Encoder(definition).encode(pa.array([text]))
    assert ids.tolist() == ids_of(text, Tokenizer.from_buffer(definition))


def test_encoder_is_freed_without_garbage_collection():
    encoder = Encoder(TOKENIZER_DEFINITION)
    encoder_ref = weakref.ref(encoder)
    del encoder
    assert encoder_ref() is None


def test_chunk_cache_returns_correct_values_under_eviction():
    cache = ChunkCache(pc.binary_reverse, np.uint8, slot_bits=6)
    for seed in range(30):
        # The longer chunks share a prefix that fills all the bytes a cache entry can store.
        chunks = [
            b"\0" * (seed % 4 * 8) + word.encode() for word in words(60, seed % 3)
        ]
        boundaries = np.cumsum([0, *map(len, chunks)])
        values, offsets = cache(np.frombuffer(b"".join(chunks), np.uint8), boundaries)
        assert values.tobytes() == b"".join(chunk[::-1] for chunk in chunks)
        assert offsets.tolist() == boundaries.tolist()


def test_shard_scores_use_corpus_wide_statistics(spark):
    docs = [words(5 + n % 20, n, syllables="ka ri to") for n in range(60)]
    doc_freqs = Counter(word for doc in docs for word in set(doc))

    def term_weight(word, doc):
        idf = math.log1p((len(docs) - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5))
        length_norm = K1 * (1 - B + B * len(doc) / mean(map(len, docs)))
        return idf * doc.count(word) * (K1 + 1) / (doc.count(word) + length_norm)

    scores = score_texts(spark, list(map(" ".join, docs)), " ".join(docs[19]), shards=3)
    expected = [
        sum(term_weight(word, doc) for word in set(docs[19])) for doc in docs[:19]
    ]
    assert scores[:19] == pytest.approx(expected, rel=1e-5)


def test_rare_terms_keep_their_idf_in_large_vocabulary(spark):
    texts = [" ".join(f"t{n}x{w}" for w in range(20_000)) for n in range(10)]
    expected = [20_000 * math.log1p(9.5 / 1.5), *[0] * 9]
    assert score_texts(spark, texts, texts[0], shards=3) == pytest.approx(
        expected, rel=1e-5
    )


def test_corpus_idf_is_computed_without_joins_or_aggregates(spark, capsys):
    ship_library(spark)
    texts = [" ".join(f"t{w}" for w in range(500 * n)) for n in range(6)]
    batches = [build_shard_index(texts, np.array([n])).as_row() for n in range(6)]
    index_df = spark.createDataFrame(pa.Table.from_batches(batches))
    idf_df = with_corpus_idf(
        index_df.filter("first_key IN (0, 2)"), index_df, len(texts)
    )
    idf_df.explain()
    assert not re.search("Join|Aggregate", capsys.readouterr().out)
    empty_index, index = deserialize_indexes([idf_df.toArrow().sort_by("first_key")])
    doc_freqs = 4 + np.isin(index.terms, build_shard_index(texts, np.array([1])).terms)
    assert index.idf == pytest.approx(np.log1p((6.5 - doc_freqs) / (doc_freqs + 0.5)))
    assert not len(empty_index.idf)


def test_posting_lists_of_any_length_count_each_document_once():
    texts = [" ".join(f"t{w}" for w in range(n, 70)) for n in range(300)]
    index = build_shard_index(texts, np.arange(300))
    queries = build_shard_index([f"t{w} unknown" for w in range(70)], np.arange(70))
    length_norm = K1 * (1 - B + B * index.lengths / 20)
    expected = np.tri(70, 300) * (K1 + 1) / (1 + length_norm)
    assert index.scores(queries, index.weights(20)) == pytest.approx(expected, rel=1e-5)


def test_merged_and_filtered_index_scores_match_rebuilt_index():
    texts = [make_prose(5 + n % 40, n, syllables="ka ri to mu") for n in range(700)]
    keys = np.arange(len(texts))
    merged = ShardIndex.merged(
        [
            build_shard_index(texts, block_keys)
            for block_keys in np.split(keys, [3, 200])
        ]
    )
    filtered = merged.with_tokens(keys % 3)
    rebuilt = build_shard_index(texts, keys[keys % 3 > 0])
    queries = build_shard_index(texts, keys[:50])
    actual, expected = (
        index.scores(queries, index.weights(20)) for index in (filtered, rebuilt)
    )
    assert np.array_equal(actual, expected) and actual.any()


def test_many_low_weight_terms_outscore_one_high_weight_term(spark):
    high_weight = [f"heavy{n}" for n in range(32)]
    low_weight = [f"light{n}" for n in range(20)]
    texts = dict(
        enumerate(
            [" ".join(high_weight * 3 + low_weight), *high_weight, " ".join(low_weight)]
        )
    )
    pieces = pack_texts(spark, texts, len(ids_of(texts[0])) + 2)
    assert [
        piece.doc_id
        for piece in group_contiguous_pieces(pieces, "sequence_id", "offset")[0]
    ] == [0, 33]


@pytest.mark.parametrize("in_many_waves", [False, True])
def test_seeds_claim_top_scoring_unused_documents_across_shards(
    spark, monkeypatch, in_many_waves
):
    waves = []
    original_run = neighbours._QueryWave.run
    monkeypatch.setattr(
        neighbours._QueryWave,
        "run",
        lambda *args: waves.append(1) or original_run(*args),
    )
    if in_many_waves:
        for name, value in {
            "_WAVE_SEEDS": 60,
            "_DEPTHS": (4, 32),
            "_PENDING_CLAIMS": 150,
        }.items():
            monkeypatch.setattr(neighbours, name, value)
    texts = [
        *(make_prose(1 + n % 30, n, syllables="ka ri to mu") for n in range(300)),
        *["kari tomu"] * 100,
        *(f"alone{n}" for n in range(20)),
        *(f"kari tomu near{n}" for n in range(200)),
    ]
    texts = dict(enumerate(texts))
    assert verify_bm25_order(texts, pack_texts(spark, texts, 48, kinds=3), 48) > 200
    assert (len(waves) > 3) == in_many_waves


def test_seeds_with_same_terms_share_one_query_with_greater_depth():
    texts = ["a b", "c", "B a a", "", *["a b"] * 15, "c c", "a b c", None]
    blocks = [
        build_shard_index(texts, keys) for keys in np.split(np.arange(len(texts)), [3])
    ]
    queries, seed_groups = neighbours._build_distinct_queries(blocks, depth=5)
    depths = [depth for block in queries for depth in block.tokens]
    assert sorted(
        ([key for key, _ in group], depth) for group, depth in zip(seed_groups, depths)
    ) == [
        ([0, 2, *range(4, 19)], 80),
        ([1, 19], 5),
        ([3, 21], 5),
        ([20], 5),
    ]


def test_large_duplicate_group_completes_in_one_wave(spark, monkeypatch):
    waves = []
    original_run = neighbours._QueryWave.run
    monkeypatch.setattr(
        neighbours._QueryWave,
        "run",
        lambda *args: waves.append(1) or original_run(*args),
    )
    monkeypatch.setattr(neighbours, "_DEPTHS", (16, 16))
    texts = {n: "one two three" if n % 3 else f"alone{n}" for n in range(900)}
    # If all duplicates shared a single top-16 list, these turns would take over twenty waves.
    assert verify_bm25_order(texts, pack_texts(spark, texts, 16, kinds=2), 16) > 350
    assert len(waves) == 1


def test_seeds_with_few_terms_and_high_capacity_are_scheduled_first(spark, monkeypatch):
    waves = []
    original_run = neighbours._QueryWave.run
    monkeypatch.setattr(
        neighbours._QueryWave,
        "run",
        lambda *args: waves.append(args[0]) or original_run(*args),
    )
    monkeypatch.setattr(neighbours, "_WAVE_SEEDS", 40)
    texts = {n: make_prose(1 + n % 30, n, syllables="ka ri to mu") for n in range(300)}
    assert verify_bm25_order(texts, pack_texts(spark, texts, 48, kinds=3), 48) > 100
    first, *_, last = (
        [capacity for group in wave.seeds for _, capacity in group] for wave in waves
    )
    assert min(first) > max(last)


def test_multi_index_shard_returns_one_hit_list_per_query():
    texts = ["a b" if n % 7 == 0 else "a c" for n in range(200)]
    batches = [
        build_shard_index(texts, np.arange(start, 200, 20)).as_row()
        for start in reversed(range(20))
    ]
    queries = neighbours._build_distinct_queries(
        [build_shard_index(["a b", "c", "d"], np.arange(3))], depth=5
    )
    claims = pa.table({"key": [14, 2], "length": [1, 1]})
    hits = pa.Table.from_batches(
        neighbours._QueryWave(*queries, claims, 0, 2.0).search(iter(batches))
    )
    hit_keys = [
        np.frombuffer(keys, np.int64).tolist() for keys in hits["keys"].to_pylist()
    ]
    assert hit_keys == [[0, 7, 21, 28, 35], [1, 3, 4, 5, 6], []]


def test_other_kind_hits_are_ranked_only_if_they_outscore_same_kind_hits(monkeypatch):
    ranked_keys = []
    original_offer = neighbours._TopKHits.offer
    monkeypatch.setattr(
        neighbours._TopKHits,
        "offer",
        lambda *args: ranked_keys.extend(args[3]) or original_offer(*args),
    )
    texts = [*["a x x"] * 50, "a b c", *["a b x"] * 3]
    other_kind, same_kind = (
        build_shard_index(texts, keys) for keys in np.split(np.arange(len(texts)), [51])
    )
    batches = [replace(other_kind, kind=1).as_row(), same_kind.as_row()]
    queries = neighbours._build_distinct_queries(
        [build_shard_index(["d", "e", "a b c"], np.arange(3))], depth=3
    )
    wave = neighbours._QueryWave(
        *queries, neighbours._CLAIMS_SCHEMA.empty_table(), 0, 3.0
    )
    hits = pa.Table.from_batches(wave.search(iter(batches)))
    hit_keys = [
        np.frombuffer(keys, np.int64).tolist() for keys in hits["keys"].to_pylist()
    ]
    assert hit_keys == [[], [], [50, 51, 52]]
    assert sorted(ranked_keys) == [50, 51, 52, 53]


def test_gc_freeze_applies_only_to_workers(spark):
    def prepare_and_count_frozen(_):
        prepare_for_short_tasks()
        return gc.get_freeze_count()

    ship_library(spark)
    before = gc.get_freeze_count()
    assert (
        prepare_and_count_frozen(None)
        == before
        < spark.sparkContext.parallelize([0], 1).map(prepare_and_count_frozen).first()
    )


def test_each_kind_is_balanced_across_wave_partitions(spark, monkeypatch):
    sizes_by_wave = []
    original_run = neighbours._QueryWave.run

    def record_sizes_and_run(wave, index_df, shards):
        partitioned_df = index_df.coalesce(shards).selectExpr(
            "index", "spark_partition_id() AS task"
        )
        sizes = defaultdict(lambda: [0] * shards)
        for index_bytes, partition_id in partitioned_df.collect():
            index = ShardIndex.from_bytes(index_bytes)
            sizes[index.kind][partition_id] += len(index.keys)
        sizes_by_wave.append(list(sizes.values()))
        return original_run(wave, index_df, shards)

    def make_index_df(first_keys):
        blocks = [
            build_shard_index(["a"] * 4_224, np.arange(start, start + 128))
            for start in first_keys
        ]
        batches = [
            replace(block, kind=n % 2).as_row() for n, block in enumerate(blocks)
        ]
        return spark.createDataFrame(pa.Table.from_batches(batches))

    ship_library(spark)
    monkeypatch.setattr(neighbours._QueryWave, "run", record_sizes_and_run)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    seeds_df = make_index_df([0])
    candidates_df = make_index_df(range(128, 4_224, 128))
    neighbours.claim_neighbours(
        neighbours.Corpus(seeds_df, candidates_df, 128, 4_096, 4_224, 1.0)
    )
    assert sizes_by_wave[0] == [[512] * 4] * 2


def test_same_topic_documents_are_packed_together(spark):
    texts = {n: f"topic{n % 30} topic{n % 30} the word{n}" for n in range(6_000)}
    sequences = group_contiguous_pieces(
        pack_texts(spark, texts, 32, kinds=7), "sequence_id", "offset"
    ).values()
    assert (
        mean(
            len({piece.doc_id % 30 for piece in sequence}) == 1
            for sequence in sequences
        )
        > 0.8
    )


def test_packs_each_token_once_for_edge_case_long_and_duplicate_texts(spark):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, make_prose(30_000, 1), *["the same text"] * 400])
    )
    docs_df = with_conflicting_columns(
        table(spark, list(texts.items())), "key", "kind", "start", "draw"
    )
    pieces = pack_by_retrieval(docs_df, TOKENIZER_DEFINITION, 64).collect()
    for doc_id, doc_pieces in group_contiguous_pieces(
        pieces, "doc_id", "start"
    ).items():
        assert b"".join(piece.ids for piece in doc_pieces) == packed_ids(
            texts.pop(doc_id)
        )
        assert {piece.doc_tokens for piece in doc_pieces} == {
            sum(piece.length for piece in doc_pieces)
        }
    assert not texts
    sizes = [
        sum(p.length for p in sequence)
        for sequence in group_contiguous_pieces(
            pieces, "sequence_id", "offset"
        ).values()
    ]
    assert max(sizes) == 64 and sum(size < 64 for size in sizes) <= 1
    tied_claims = sorted(
        (p.turn, p.doc_id) for p in pieces if p.turn is not None and p.doc_id > 20
    )
    assert len(tied_claims) > 200 and tied_claims == sorted(
        tied_claims, key=lambda claim: claim[1]
    )
    assert to_multiset(
        pack_by_retrieval(docs_df, TOKENIZER_DEFINITION, 64)
    ) == to_multiset(pieces)


def test_plans_have_no_cross_joins_or_shuffles_of_texts_or_full_sequences(
    spark, monkeypatch, capsys
):
    original_init = DataFrameWriter.__init__

    def explain_and_init(writer, df):
        df.explain()
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", explain_and_init)
    pieces_df = pack_by_retrieval(
        table(spark, [(n, make_prose(n, n)) for n in range(99)]),
        TOKENIZER_DEFINITION,
        64,
    )
    first_plan, *later_plans = capsys.readouterr().out.split("== Physical Plan ==")[1:]
    assert "text#" in first_plan and "Exchange" not in first_plan
    assert not re.search("Cartesian|NestedLoop|text#|body#", "".join(later_plans))
    pieces_df.explain()
    assert "Exchange" not in capsys.readouterr().out.partition("body#")[2]


def test_handles_duplicate_rows_null_ids_and_padding(spark):
    pieces_df = pack_by_retrieval(
        table(spark, [(1, "a"), (1, "a"), (None, None)]), TOKENIZER_DEFINITION, 8
    )
    (sequence,) = assemble_sequences(pieces_df, 8, pad_id=9).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [64, 0, 64, 0, 0, 9, 9, 9]
    assert (sequence.n_tokens, sequence.boundaries) == (5, [0, 2, 4])
    eos_piece = pack_by_retrieval(
        table(spark, [(1, None)]), TOKENIZER_DEFINITION, 1, end_id=70_000
    ).first()
    assert (eos_piece.doc_tokens, eos_piece.ids) == (1, (70_000).to_bytes(4, "little"))
    assert (
        assemble_sequences(
            pack_by_retrieval(table(spark, []), TOKENIZER_DEFINITION)
        ).collect()
        == []
    )


def test_retrieval_packing_query_packs_all_tokens(spark, sample_dir):
    ids = {
        i: packed_ids(text)
        for i, text in stored(sample_dir, "documents", "doc_id", "text")
    }
    pieces = retrieval_packing(spark, sample_dir).collect()
    for piece in pieces:
        expected_bytes = ids[piece.doc_id][
            4 * piece.start : 4 * (piece.start + piece.length)
        ]
        assert piece.ids_crc32 == zlib.crc32(expected_bytes)
    total_tokens = sum(map(len, ids.values())) // 4
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len(group_contiguous_pieces(pieces, "sequence_id", "offset")) == math.ceil(
        total_tokens / 1024
    )
