"""Two-stage language identification: predict the family, then the language within it.

Both stages use linear support vector machines (SVMs) over hashed character n-grams. Families are
classified one-vs-rest. Languages within a family are classified one-vs-one, since an SVM trained on
only two related languages concentrates its weights on the features that distinguish them. Each SVM
is trained in its own task, on a bounded sample.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlink.llm.sampling import sample_per_label
from rosterlink.llm.tasks import (
    column,
    ship_library,
    build_arrow_table,
    with_text_columns,
)
from rosterlink.llm.texts import to_code_points, fold_code_points, slice_by_bytes
from rosterlink.sources.scratch import ScratchScope, materialize

UNDETERMINED = "und"

# Language families and their members, by ISO 639-1 code.
FAMILIES = {
    "baltic": "lt lv".split(),
    "celtic": "br cy ga gd".split(),
    "finnic": "et fi".split(),
    "germanic": "af da de en fo fy is lb nb nl nn no sv".split(),
    "indo-aryan": "bn gu hi mr ne pa ur".split(),
    "malayic": "id ms".split(),
    "romance": "ca es fr gl it oc pt ro".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "turkic": "az kk ky tk tr tt uz".split(),
}

_FEATURE_BITS = 17
_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_MULTIPLIER = 0x9E3779B1

# Cap an SVM's positive and negative classes at this multiple of the per-language sample size.
_LANGUAGES_PER_SIDE = 4

# Train on snippets so that the SVMs are accurate on short texts as well as on whole pages.
_SNIPPET_CHARACTERS = 16
_SNIPPETS_PER_STEP = 256
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1
_REGULARISATION = 1e-4
_LOG_ODDS_PER_MARGIN = 2.0

_PREDICTION_SCHEMA = pa.schema(
    {"lang_pred": pa.string(), "family": pa.string(), "score": pa.float64()}
)


@dataclass(frozen=True)
class OneVsRestClassifier:
    """A one-vs-rest classifier over ``labels``, with one row of ``weights`` per label.

    With only two labels, just the first label's row is needed.
    """

    labels: Sequence[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[str, float]:
        """Return the label with the largest margin and its probability against the runner-up."""
        if len(self.labels) == 1:
            return self.labels[0], 1.0
        margins = _compute_margins(self.weights, features)
        if len(margins) == 1:
            margins.append(-margins[0])
        second_best, best = sorted(margins)[-2:]
        return self.labels[margins.index(best)], _margin_to_probability(
            (best - second_best) / 2
        )


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A one-vs-one classifier over ``labels``, with one row of ``weights`` per label pair."""

    labels: Sequence[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[str, float]:
        """Return the label with the most votes and its lowest pairwise probability."""
        if len(self.labels) == 1:
            return self.labels[0], 1.0
        margins = [[] for _ in self.labels]
        for (positive, negative), margin in zip(
            combinations(margins, 2), _compute_margins(self.weights, features)
        ):
            positive.append(margin)
            negative.append(-margin)
        scores = [(sum(margin > 0 for margin in row), min(row)) for row in margins]
        best = max(scores)
        return self.labels[scores.index(best)], _margin_to_probability(best[1])


@dataclass(frozen=True)
class LanguageModel:
    """The family classifier, per-family language classifiers, and the letters seen in training."""

    family: OneVsRestClassifier
    members: Mapping[str, OneVsOneClassifier]
    alphabet: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Table:
        code_points, offsets = to_code_points(texts)
        letters = np.append(np.uint32(0), fold_code_points(code_points, "L"))
        in_alphabet = np.isin(letters, self.alphabet, kind="table")
        results = []
        for start, end in zip(offsets[:-1].tolist(), (offsets[1:] + 1).tolist()):
            n_letters = np.count_nonzero(letters[start:end])
            if not n_letters or not self.members:
                results.append((UNDETERMINED, UNDETERMINED, 0.0))
                continue
            features = _hash_ngrams(letters[start:end])
            family, family_prob = self.family.decide(features)
            language, language_prob = self.members[family].decide(features)
            coverage = np.count_nonzero(in_alphabet[start:end]) / n_letters
            results.append((language, family, family_prob * language_prob * coverage))
        return build_arrow_table(_PREDICTION_SCHEMA, *map(list, zip(*results)))


def train_language_model(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    texts_per_language: int = 500,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_languages: int = 1_000,
) -> LanguageModel:
    """Train on at most ``texts_per_language`` distinct, untruncated texts per language.

    Unlabelled rows are ignored, and null texts are treated as empty. A language not listed in
    ``families`` forms its own family. With no labelled rows, the model has no languages.

    Each SVM adds half a megabyte to the model, which is broadcast. To keep a noisy label column
    from silently inflating it, more than ``max_languages`` labels raise ``ValueError``.
    """
    ship_library(docs.sparkSession)
    text = F.coalesce(column(text_column).cast("string"), F.lit(""))
    language = column(language_column).cast("string")
    sample, counts = sample_per_label(
        docs, language, text, texts_per_language, max_languages
    )
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    labels_by_family = defaultdict(list)
    for label in sorted(counts):
        labels_by_family[
            family_by_code.get(re.split("[-_]", label.lower())[0], label)
        ].append(label)

    labels_by_family = dict(sorted(labels_by_family.items()))
    n_family_svms = (
        len(labels_by_family)
        if len(labels_by_family) > 2
        else len(labels_by_family) // 2
    )
    problems = [
        (langs, sorted(counts.keys() - langs)) for langs in labels_by_family.values()
    ][:n_family_svms]
    for labels in labels_by_family.values():
        problems += [
            ([positive], [negative]) for positive, negative in combinations(labels, 2)
        ]
    with ScratchScope(docs.sparkSession):
        sample = materialize(sample)
        svm_weights = iter(
            _fit_svms(sample, problems, _LANGUAGES_PER_SIDE * texts_per_language)
        )
        alphabet = _build_alphabet(sample)

    def take_weights(count: int) -> np.ndarray:
        return np.array(list(islice(svm_weights, count)))

    family_classifier = OneVsRestClassifier(
        list(labels_by_family), take_weights(n_family_svms)
    )
    language_classifiers = {
        name: OneVsOneClassifier(langs, take_weights(math.comb(len(langs), 2)))
        for name, langs in labels_by_family.items()
    }
    return LanguageModel(family_classifier, language_classifiers, alphabet)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``family`` and a 0-1 ``score``, classifying each full text independently.

    The score is the product of both stages' confidence and the fraction of the text's letters seen
    in training, so an unknown script scores near 0. Null texts and texts without letters get
    ``und`` with score 0, as do all texts if the model has no languages. Ties are broken
    alphabetically, first by family and then by language. Every row is returned, so empty input
    gives an empty result. Input columns with these names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        docs,
        text_column,
        lambda texts: broadcast_model.value.predict(texts),
        _PREDICTION_SCHEMA,
    )


def _compute_margins(svm_weights: np.ndarray, features: np.ndarray) -> list[float]:
    n_snippets = max(1.0, features.shape[1] / _SNIPPET_CHARACTERS)
    return [
        float(weights.take(features).sum()) / n_snippets**0.5 for weights in svm_weights
    ]


def _margin_to_probability(margin: float) -> float:
    return (1 + math.tanh(_LOG_ODDS_PER_MARGIN * margin / 2)) / 2


def _hash_ngrams(letters: np.ndarray) -> np.ndarray:
    """Return the feature index for each n-gram length and start position along the last axis."""
    features = np.empty((_MAX_NGRAM_LENGTH, *letters.shape), np.intp)
    hashes = np.zeros_like(letters)
    for shift in range(_MAX_NGRAM_LENGTH):
        shifted = letters[..., shift:]
        hashes[..., : shifted.shape[-1]] += shifted
        hashes += 1
        hashes *= _NGRAM_HASH_MULTIPLIER
        features[shift] = hashes >> (32 - _FEATURE_BITS)
    return features


def _build_alphabet(sample: DataFrame) -> np.ndarray:
    characters = F.explode(F.array_distinct(F.split("example", "")))
    distinct_chars = (
        sample.select(characters.alias("character")).distinct().toArrow()["character"]
    )
    letters = fold_code_points(to_code_points(distinct_chars.combine_chunks())[0], "L")
    return np.unique(letters[letters != 0])


def _fit_svms(
    sample: DataFrame, problems: list[tuple[list, list]], texts_per_class: int
) -> list[np.ndarray]:
    """Fit one binary SVM per (positive labels, negative labels) pair and return the weights."""
    if not problems:
        return []
    label_assignments = pa.Table.from_pylist(
        [
            {
                "contest": problem_id,
                "first": labels is problem[0],
                "label": label,
                "peers": len(labels),
            }
            for problem_id, problem in enumerate(problems)
            for labels in problem
            for label in labels
        ]
    )
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(F.xxhash64("example"))
    )
    fitted = (
        sample.withColumn("place", row_number - 1)
        .join(
            F.broadcast(sample.sparkSession.createDataFrame(label_assignments)), "label"
        )
        .filter(F.col("place") * F.col("peers") < texts_per_class)
        .repartitionById(len(problems), F.col("contest").cast("int"))
        .mapInArrow(_fit_svm, "contest long, weights binary")
        .collect()
    )
    return [np.frombuffer(weights, np.float32) for _, weights in sorted(fitted)]


def _fit_svm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Minimise the regularised hinge loss with AdaGrad on class-balanced mini-batches of snippets.

    Each step updates only the features of snippets that violate the margin.
    """
    texts = pa.Table.from_batches(list(batches)).sort_by("example")
    is_positive = texts["first"].to_numpy()
    letters_by_class = [
        _concat_letters(texts["example"].filter(mask))
        for mask in (is_positive, ~is_positive)
    ]
    targets = np.repeat([1.0, -1.0], _SNIPPETS_PER_STEP)
    weights = np.zeros(1 << _FEATURE_BITS)
    grad_sq_sum = np.full(1 << _FEATURE_BITS, 1e-6)
    neg_hinge_grad = np.zeros(1 << _FEATURE_BITS)
    rng = np.random.default_rng(0)
    offsets = np.arange(_SNIPPET_CHARACTERS)
    for _ in range(_TRAINING_STEPS):
        snippets = [
            letters.take(
                rng.integers(len(letters), size=(_SNIPPETS_PER_STEP, 1)) + offsets,
                mode="wrap",
            )
            for letters in letters_by_class
        ]
        features = _hash_ngrams(np.vstack(snippets))
        violates_margin = targets * weights.take(features).sum(axis=(0, 2)) < 1
        features = features[:, violates_margin]
        indices = features.ravel()
        contributions = np.broadcast_to(
            targets[violates_margin, None] / len(targets), features.shape
        )
        np.add.at(neg_hinge_grad, indices, contributions.ravel())
        gradient = _REGULARISATION * weights[indices] - neg_hinge_grad[indices]
        grad_sq_sum[indices] += gradient * gradient
        weights[indices] -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[indices])
        neg_hinge_grad[indices] = 0
    problem_id = texts["contest"][0].as_py()
    yield pa.record_batch(
        {"contest": [problem_id], "weights": [weights.astype(np.float32).tobytes()]}
    )


def _concat_letters(texts: pa.ChunkedArray) -> np.ndarray:
    parts = (
        fold_code_points(to_code_points(batch)[0], "L")
        for batch in slice_by_bytes(texts)
    )
    return np.concatenate([np.zeros(1, np.uint32), *parts])
