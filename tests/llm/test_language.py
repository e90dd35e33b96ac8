import math
import random
import zlib
from dataclasses import replace
from itertools import combinations, product
from statistics import mean

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rosterlink.llm.inputs import read_table
from rosterlink.llm.language import identify_languages, train_language_model
from rosterlink.llm.queries import language_id
from rosterlink.llm.sampling import held_out, sample_per_label
from tests.llm.support import make_prose, stored, table, with_conflicting_columns
from tests.support import to_multiset

# Synthetic languages with real language codes. The three Germanic ones share most syllables.
SYLLABLES = {
    "da": "en er det og af øj",
    "no": "en er det og av kk",
    "sv": "en er det och av ä",
    "it": "zio gli che la no tti",
    "xx": "qu wy ph xo ju",
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, make_prose(80, seed, syllables=syllables), code)
        for code, syllables in SYLLABLES.items()
        for seed in range(8)
    ]
    edge_case_rows = [
        (None, None, "da"),
        (1, "", "it"),
        (2, "unlabelled", None),
        rows[0],
    ]
    return train_language_model(
        with_conflicting_columns(
            table(spark, rows + edge_case_rows, LABELLED_SCHEMA), "label", "example"
        )
    )


def test_distinguishes_languages_within_a_family(spark, model):
    assert {
        family: len(classifier.weights) for family, classifier in model.members.items()
    } == {
        "germanic": 3,
        "romance": 0,
        "xx": 0,
    }
    rows = [
        (seed, make_prose(20, seed, syllables=syllables), code)
        for code, syllables in SYLLABLES.items()
        for seed in range(100, 120)
    ]
    predictions = identify_languages(
        table(spark, rows, LABELLED_SCHEMA), model
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )
    assert {row.family for row in predictions if row.lang == "sv"} == {"germanic"}


def brute_force(model, text):
    """Compute the expected prediction by processing the text one n-gram at a time."""
    code_points = [0, *(ord(c.lower()) * c.isalpha() for c in text), 0]
    features = []
    for start in range(len(code_points)):
        ngram_hash = 0
        for code_point in [*code_points, 0, 0, 0][start : start + 4]:
            ngram_hash = (ngram_hash + code_point + 1) * 0x9E3779B1 % 2**32
            features.append(ngram_hash >> 15)

    def compute_margins(classifier):
        scale = math.sqrt(max(1, len(code_points) / 16))
        return [
            sum(float(weights[f]) for f in features) / scale
            for weights in classifier.weights
        ]

    (second_best, _), (best, family) = sorted(
        zip(compute_margins(model.family), model.family.labels)
    )[-2:]
    one_vs_one = model.members[family]
    pair_margins = dict(
        zip(combinations(one_vs_one.labels, 2), compute_margins(one_vs_one))
    )
    pair_margins |= {
        (right, left): -margin for (left, right), margin in pair_margins.items()
    }
    margins = {
        label: [m for (left, _), m in pair_margins.items() if left == label]
        for label in one_vs_one.labels
    }
    _, min_margin, language = max(
        (
            sum(m > 0 for m in margins[label]),
            min(margins[label], default=math.inf),
            label,
        )
        for label in margins
    )
    score = 1 / (1 + math.exp(second_best - best)) / (1 + math.exp(-2 * min_margin))
    return {
        "lang_pred": language,
        "family": family,
        "score": pytest.approx(score, abs=1e-4),
    }


def test_predictions_match_brute_force_and_break_ties_by_first_label(model):
    all_syllables = " ".join(SYLLABLES.values())
    texts = pa.array(
        [
            f"{make_prose(1 + n % 9, n, syllables=all_syllables).title()}, {n}!"
            for n in range(100)
        ]
    )
    assert model.predict(texts).to_pylist() == [
        brute_force(model, t) for t in texts.to_pylist()
    ]
    zero_weight_model = replace(
        model,
        family=replace(model.family, weights=0 * model.family.weights),
        members={
            name: replace(v, weights=0 * v.weights) for name, v in model.members.items()
        },
    )
    expected = {"lang_pred": "da", "family": "germanic", "score": 0.25}
    assert zero_weight_model.predict(pa.array(["zio"])).to_pylist() == [expected]


def test_learns_100_unrelated_languages(spark):
    syllables = list(map("".join, product("bdfgklmnprstvz", "aeiou")))
    lang_syllables = {
        f"x{n}": " ".join(random.Random(n).sample(syllables, 5)) for n in range(100)
    }
    train_docs, test_docs = (
        table(
            spark,
            [
                (0, make_prose(60, seed, syllables=lang_syllables[code]), code)
                for code in lang_syllables
            ],
            LABELLED_SCHEMA,
        )
        for seed in (1, 2)
    )
    predictions = identify_languages(
        test_docs, train_language_model(train_docs)
    ).collect()
    assert mean(row.lang_pred == row.lang for row in predictions) > 0.98
    with pytest.raises(ValueError, match="more than 99"):
        train_language_model(train_docs, max_languages=99)


def test_handles_edge_case_long_and_duplicate_rows(spark, model):
    prefix, body = (
        make_prose(n, 1, syllables=SYLLABLES[c])
        for n, c in ((2_000, "it"), (90_000, "sv"))
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (4, "привет"),
        (None, "zio"),
        (None, "zio"),
    ]
    docs = with_conflicting_columns(
        table(spark, [*rows, (5, f"{prefix} {body}")]), "score", "lang_pred"
    )
    predictions = identify_languages(docs, model).select(
        "doc_id", "lang_pred", F.col("score") > 0.5
    )
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (None, "it"),
        (None, "it"),
        (5, "sv"),
    ]
    assert to_multiset(predictions.filter("doc_id IS DISTINCT FROM 4")) == to_multiset(
        (*e, e[1] != "und") for e in expected
    )
    assert identify_languages(docs.filter("doc_id = 4"), model).first().score == 0
    assert identify_languages(table(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], "und"),
        ([(1, "abc", "en")], "en"),
        ([(1, "abc", "en"), (2, None, "fr")], "en"),
    ],
)
def test_handles_insufficient_training_data(spark, rows, expected):
    model = train_language_model(table(spark, rows, LABELLED_SCHEMA))
    assert (
        identify_languages(table(spark, [(1, "abc")]), model).first().lang_pred
        == expected
    )


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    label = F.when(F.col("id") < 3, "rare").otherwise("common")
    samples = [
        sample_per_label(spark.range(0, 900, 1, n), label, F.col("id"), 40)
        for n in (1, 7)
    ]
    assert samples[0][1] == {"rare": 3, "common": 897}
    assert dict(samples[0][0].groupBy("label").count().collect()) == {
        "rare": 3,
        "common": 40,
    }
    assert to_multiset(samples[0][0]) == to_multiset(samples[1][0])


def test_duplicates_do_not_reduce_sample_size(spark):
    example = F.least("id", F.lit(300))
    sample, counts = sample_per_label(spark.range(30_000), F.lit("es"), example, 100)
    assert (sample.distinct().count(), counts) == (100, {"es": 30_000})


def test_query_is_accurate_on_held_out_rows(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    corrupted_label = F.when(held_out(), "zz").otherwise(F.col("lang"))
    docs = read_table(spark, data_dir, "documents").withColumn("lang", corrupted_label)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    predictions = language_id(spark, str(tmp_path)).collect()
    true_labels = dict(stored(data_dir, "documents", "doc_id", "lang"))
    expected_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in true_labels
    }
    assert {row.doc_id: row.held_out for row in predictions} == expected_held_out
    assert (
        mean(
            row.lang_pred == true_labels[row.doc_id]
            for row in predictions
            if row.held_out
        )
        > 0.98
    )
