import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rosterlink.llm.inputs import SCHEMAS
from rosterlink.llm.vocabulary import read_tokenizer
from tests.llm.support import make_prose, table, with_conflicting_columns

ITEM = make_prose(25, 1)
PASSAGE = make_prose(60, 2)
TEXTS = {
    1: f"{make_prose(300, 3)}\n{PASSAGE}",
    2: f"{make_prose(300, 4)}\n{PASSAGE}",
    3: f"{make_prose(300, 3)}\n{PASSAGE}".upper(),
    4: f"{make_prose(100, 5)} {ITEM}",
    5: None,
    6: "",
    7: "12 + 34",
    8: "только кириллица",
    9: make_prose(40_000, 6),
    10: PASSAGE,
    11: make_prose(30, 7),
}

# Expected doc IDs when each stage runs alone on the full input. Document 11 appears twice.
EXPECTED_KEPT_IDS = {
    "language_id": [1, 2, 3, 4, 9, 10, 11, 11],
    "simhash_near_dedup": [1, 2, 4, 5, 7, 8, 9, 10, 11],
    "substring_dedup": [1, 2, 3, 4, 5, 6, 7, 8, 9, 11, 11],
    "benchmark_decontamination": [1, 2, 3, 5, 6, 7, 8, 9, 10, 11, 11],
    "packing": [*TEXTS, 11],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = [*TEXTS.items(), (11, TEXTS[11]), (None, make_prose(30, 8))]
    rows = [
        (i, text, "en" if i in (1, 2, 4) else None, None, None) for i, text in texts
    ]
    table(spark, rows, SCHEMAS["documents"]).write.parquet(f"{path}/documents.parquet")
    table(spark, [(1, ITEM)], SCHEMAS["benchmark"]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    result_df = stage(
        spark,
        with_conflicting_columns(docs_df, "score", "fingerprint", "n_words", "start"),
        folder,
    )
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in result_df.collect()) == EXPECTED_KEPT_IDS[name]
    assert stage(spark, docs_df.limit(0), folder).collect() == []


def test_language_filter_without_labels_drops_only_texts_without_letters(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").filter("lang IS NULL")
    filtered_df = corpus_pipeline.keep_identified_languages(spark, docs_df, folder)
    assert {row.doc_id for row in filtered_df.collect()} == {3, 8, 9, 10, 11}


def test_detects_partial_benchmark_item_after_substring_dedup(spark, tmp_path):
    item = make_prose(40, 9)
    texts = [
        f"{make_prose(50, 3)} {make_prose(14, 9)}",
        f"{make_prose(50, 4)} {item}",
        make_prose(50, 5),
    ]
    rows = [(n, text, None, None, None) for n, text in enumerate(texts, 1)]
    table(spark, [(1, item)], SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, table(spark, rows, SCHEMAS["documents"]), ""
    )
    assert len(deduped_df.filter("doc_id = 2").first().text.split()) == 50 + 26
    decontaminated_df = corpus_pipeline.drop_benchmark_leaks(
        spark, deduped_df, str(tmp_path)
    )
    assert [row.doc_id for row in decontaminated_df.collect()] == [3]


def test_packed_output_reflects_all_pipeline_stages(spark, folder):
    tokenizer = Tokenizer.from_buffer(read_tokenizer("byte_bpe_50k.json"))
    ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    decoded_texts = {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    }
    assert decoded_texts == {
        1: TEXTS[1],
        2: make_prose(300, 4),
        9: TEXTS[9],
        11: TEXTS[11],
    }
