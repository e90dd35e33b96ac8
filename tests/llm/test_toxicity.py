import math
import random
import re
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rosterlink.llm.arrays import HashSet
from rosterlink.llm.inputs import read_table
from rosterlink.llm.queries import toxicity
from rosterlink.llm.sampling import held_out
from rosterlink.llm.texts import Terms
from rosterlink.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_prose,
    stored,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# Nonsense words stand in for insults.
INSULT = "Such a Grobnak snarfle!"


def sentences(count, seed):
    return [make_prose(8, seed * 1_000 + i) + "." for i in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (n, " ".join(sentences(3 + n % 9, n) + [INSULT] * (n % 5 == 0)))
        for n in range(200)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(200)]
    docs += [docs[0], (None, INSULT), (300, None), (301, INSULT)]
    labels += [labels[0], (None, 0), (300, 0), (301, None), (302, 1)]
    return train_toxicity_model(
        with_conflicting_columns(table(spark, docs), "label", "toxic"),
        with_conflicting_columns(
            table(spark, labels, LABELS_SCHEMA), "text", "example"
        ),
    )


def test_model_trained_on_document_labels_locates_toxic_sentence(spark, model):
    text = "Éé 😀. " + " ".join([*sentences(4, 900), INSULT, *sentences(4, 901)])
    docs_df = table(spark, [(1, text), (2, text.replace(INSULT, ""))])
    toxic_row, clean_row = score_toxicity(docs_df, model).orderBy("doc_id").collect()
    assert [text[span.start : span.end] for span in toxic_row.offending] == [INSULT]
    assert (toxic_row.predicted, clean_row.predicted, clean_row.offending) == (1, 0, [])


def test_sentence_scores_combine_by_noisy_or(spark, model):
    docs_df = table(
        spark, [(n, "grobnak. " * n + "calm. " * (2 - n)) for n in range(3)]
    )
    p_clean_0, p_clean_1, p_clean_2 = (
        1 - row.score
        for row in score_toxicity(docs_df, model).orderBy("doc_id").collect()
    )
    assert p_clean_2 < p_clean_1 < p_clean_0 and p_clean_2 / p_clean_1 == pytest.approx(
        p_clean_1 / p_clean_0
    )


def test_scores_match_brute_force_noisy_or():
    feature_weights = {"grobnak": 4.0, "kari": 0.7, "snarf": 1.5}
    word_hash_a, word_hash_b, stem_hash = Terms(pa.array(feature_weights)).hashes
    hashes = np.array([word_hash_a, word_hash_b, ~stem_hash])
    weights = np.array(list(feature_weights.values()))[np.argsort(hashes)]
    model = ToxicityModel(HashSet(np.sort(hashes)), weights, leak=-4.0)

    def brute_force_score(text):
        p_clean = 1 / (1 + math.exp(-4.0))
        for sentence in re.split(r"[.!?]\s|\n", text.lower()):
            features = set(re.findall(r"\b(?:grobnak\b|kari\b|snarf(?=\w))", sentence))
            p_clean /= 1 + bool(features) * math.exp(
                sum(map(feature_weights.get, features)) - 3.0
            )
        return 1 - p_clean

    fragments = ["Grobnak", "kari", "snarf", "snarfle", "calm", *" " * 5, *".!?\n"]
    texts = ["".join(random.Random(n).choices(fragments, k=n)) for n in range(200)]
    scores = model.judge(0.3, pa.array(texts))["score"].to_pylist()
    assert scores == pytest.approx(list(map(brute_force_score, texts)))


def test_detects_toxic_sentence_in_long_document(spark, model):
    text = " ".join([*sentences(999, 5) * 8, INSULT])
    row = score_toxicity(table(spark, [(1, text)]), model).first()
    assert [text[span.start : span.end] for span in row.offending] == [INSULT]
    assert row.predicted == 1 and row.score >= row.offending[0].score


def test_handles_edge_case_long_and_duplicate_rows(spark, model):
    clean_text = " ".join(sentences(999, 5) * 8)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, clean_text]),
        *[(None, f"{clean_text} {INSULT}")] * 2,
    ]
    scored_rows = score_toxicity(
        with_conflicting_columns(table(spark, rows), "score", "predicted"), model
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [row.doc_id for row in scored_rows if row.predicted] == [None, None]
    assert score_toxicity(table(spark, []), model).collect() == []


@pytest.mark.parametrize("labels, predicted", [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_handles_empty_or_single_class_training_data(spark, labels, predicted):
    docs_df = table(spark, [(1, INSULT)])
    model = train_toxicity_model(docs_df, table(spark, labels, LABELS_SCHEMA))
    assert score_toxicity(docs_df, model).first().predicted == predicted


def test_toxicity_query_is_accurate_on_holdout_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.1"
    flipped_holdout_label = F.when(held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = read_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped_holdout_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    predictions = dict(
        toxicity(spark, str(tmp_path))
        .filter("held_out")["doc_id", "predicted"]
        .collect()
    )
    true_labels = [
        row
        for row in stored(data_dir, "labels", "doc_id", "toxic")
        if row[0] in predictions
    ]
    assert mean(predictions[doc_id] for doc_id, toxic in true_labels if toxic) > 0.9
    assert (
        mean(predictions[doc_id] for doc_id, toxic in true_labels if not toxic) < 0.02
    )
