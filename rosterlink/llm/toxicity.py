"""Sentence-level toxicity scoring, trained on document-level labels.

Uses multiple-instance learning with a noisy-or (Maron and Lozano-Perez, "A Framework for
Multiple-Instance Learning", 1998). A logistic model assigns a toxicity probability to each sentence
containing a cue (a feature associated with toxic text), and a document is clean only if none of its
sentences is toxic. A learned leak term accounts for toxic labels that no sentence explains.
Training and scoring use the same formula, in which sentences without cues contribute nothing, so
length alone does not raise a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlink.llm.arrays import (
    HashSet,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from rosterlink.llm.sampling import sample_per_label
from rosterlink.llm.tasks import (
    column,
    ship_library,
    build_arrow_table,
    with_text_columns,
)
from rosterlink.llm.texts import SPACE, Terms, slice_by_bytes
from rosterlink.sources.scratch import ScratchScope, materialize

# A terminator ends a sentence only when followed by whitespace; a hard break always does.
_SENTENCE_TERMINATORS = [ord(char) for char in ".!?"]
_HARD_BREAKS = [ord(char) for char in "\n。！？"]

# Word prefixes of these lengths are used as features alongside whole words, to cover inflections.
_STEM_LENGTHS = (3, 4, 5, 6, 7)

# The log-odds that a sentence is toxic before its cue weights are added.
_PRIOR_LOG_ODDS = -3.0

# Report a toxic document's sentence if its probability exceeds this fraction of the document's max.
_MIN_REPORTED_SHARE = 0.1

_COUNT_SLICE_BYTES = 4 << 20
_MIN_RATE_RATIO = 16.0
_MIN_LOG_LIKELIHOOD_RATIO = 10.0
_TRAINING_STEPS = 500
_LEARNING_RATE = 0.1
_REGULARIZATION = 0.3

_SENTENCE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_PREDICTION_SCHEMA = pa.schema(
    {
        "score": pa.float64(),
        "predicted": pa.int32(),
        "offending": pa.list_(_SENTENCE_TYPE),
    }
)
_BAG_SCHEMA = pa.schema(
    {"sentences": pa.list_(pa.int64()), "cues": pa.list_(pa.int64())}
)


class _Sentences:
    """A batch of texts split into sentences. Those of text ``t`` start at index ``offsets[t]``."""

    def __init__(self, texts: pa.Array):
        terms = Terms(texts)
        is_end = np.isin(terms.codes, _HARD_BREAKS, kind="sort")
        is_end[:-1] |= np.isin(terms.codes[:-1], _SENTENCE_TERMINATORS, kind="sort") & (
            terms.codes[1:] <= SPACE
        )
        ends = np.flatnonzero(is_end)
        term_offsets, end_indices = np.unique(
            np.searchsorted(terms.starts, ends), return_index=True
        )
        ends = ends[end_indices[term_offsets > 0]]
        term_offsets = np.union1d(0, term_offsets)
        self.offsets = np.searchsorted(term_offsets, terms.offsets)
        self.texts = offsets_to_row_indices(self.offsets)
        self.starts = terms.starts[term_offsets[:-1]] - terms.text_starts[self.texts]
        self.ends = ends + (terms.codes[ends] > SPACE) - terms.text_starts[self.texts]
        self._terms = terms
        self._sentence_of_term = offsets_to_row_indices(term_offsets)

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sentence indices and feature hashes for whole terms, then for each stem length."""
        yield self._sentence_of_term, self._terms.hashes
        lengths = self._terms.ends - self._terms.starts
        for length in _STEM_LENGTHS:
            longer_terms = np.flatnonzero(lengths > length)
            starts = self._terms.starts[longer_terms]
            yield self._sentence_of_term[longer_terms], ~self._terms.hash_spans(
                starts, starts + length
            )

    def holding(self, cues: HashSet) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence index, cue index) matches as two parallel arrays."""
        stride, pairs = len(cues.hashes) + 1, []
        for sentence_indices, hashes in self.features():
            matches, cue_indices = cues.find(hashes)
            pairs.append(sentence_indices[matches] * stride + cue_indices)
        return np.divmod(np.unique(np.concatenate(pairs)), stride)


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-or model in which each cue in a sentence adds its weight to the toxicity log-odds."""

    cues: HashSet
    weights: np.ndarray
    leak: float

    def judge(self, threshold: float, texts: pa.Array) -> pa.Table:
        sentences = _Sentences(texts)
        sentence_indices, cue_indices = sentences.holding(self.cues)
        weight_sums = np.bincount(
            sentence_indices, self.weights[cue_indices], len(sentences.texts)
        )
        log_odds = np.where(weight_sums > 0, _PRIOR_LOG_ODDS + weight_sums, -np.inf)
        hazards = np.bincount(
            sentences.texts, _softplus(log_odds), len(texts)
        ) + _softplus(self.leak)
        scores = -np.expm1(-hazards)
        sentence_probs = _sigmoid(log_odds)
        max_probs = np.zeros(len(texts))
        np.maximum.at(max_probs, sentences.texts, sentence_probs)
        report_thresholds = np.where(
            scores >= threshold, _MIN_REPORTED_SHARE * max_probs, np.inf
        )
        reported = np.flatnonzero(sentence_probs > report_thresholds[sentences.texts])
        spans = pa.StructArray.from_arrays(
            [
                sentences.starts[reported],
                sentences.ends[reported],
                sentence_probs[reported],
            ],
            fields=list(_SENTENCE_TYPE),
        )
        offsets = np.searchsorted(reported, sentences.offsets).astype(np.int32)
        predicted = (scores >= threshold).astype(np.int32)
        return build_arrow_table(
            _PREDICTION_SCHEMA,
            scores,
            predicted,
            pa.ListArray.from_arrays(offsets, spans),
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    documents_per_label: int = 5_000,
) -> ToxicityModel:
    """Train on at most ``documents_per_label`` full documents from each class (toxic and clean).

    The samples are reweighted to match the original label distribution. Every feature strongly
    associated with the toxic class is a candidate. Null labels and null ids are ignored, duplicate
    rows count once, and a document with both labels counts in both classes. With no toxic examples,
    the model scores everything near 0.
    """
    ship_library(docs.sparkSession)
    is_toxic = column(label_column).cast("boolean")
    sampled_labels, label_counts = sample_per_label(
        labels, is_toxic, column(id_column), documents_per_label
    )
    texts = docs.select(
        column(id_column).alias("example"), column(text_column).alias("text")
    )
    with ScratchScope(docs.sparkSession):
        sample = materialize(
            texts.join(F.broadcast(sampled_labels), "example")
            .groupBy("example", "label")
            .agg(F.min(F.col("text").cast("string")).alias("text"))
        )
        cues, initial_weights = _select_toxic_features(sample)
        bags = (
            with_text_columns(
                sample, "text", partial(_build_feature_bags, cues), _BAG_SCHEMA
            )
            .drop("text")
            .toArrow()
        )
    bags = bags.sort_by([("example", "ascending"), ("label", "ascending")])
    weights, leak = _fit_noisy_or(bags, label_counts, initial_weights)
    return ToxicityModel(HashSet(cues.hashes[weights > 0]), weights[weights > 0], leak)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = 0.3,
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if ``score >= threshold``) and ``offending`` from text alone.

    ``offending`` lists the sentences behind a positive prediction, as half-open character spans
    with their own scores. Long texts are scored in full. Null or empty text gets the leak
    probability as its score. All rows are returned, and empty input produces an empty result.
    Input columns with these names are replaced.
    """
    return with_text_columns(
        docs, text_column, partial(model.judge, threshold), _PREDICTION_SCHEMA
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _softplus(log_odds: np.ndarray) -> np.ndarray:
    """Return the negative log-probability of being non-toxic, which is additive under noisy-or."""
    return np.logaddexp(0, log_odds)


def _select_toxic_features(sample: DataFrame) -> tuple[HashSet, np.ndarray]:
    """Return the features that are much more frequent in toxic text, and their log rate ratios.

    Significance is measured by the log-likelihood ratio against equal rates in both classes.
    """
    chars_by_label = dict(
        sample.groupBy("label").agg(F.sum(F.length("text"))).collect()
    )
    toxic_chars, clean_chars = (
        chars_by_label.get(label) or 1 for label in (True, False)
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    pooled_rate = (toxic + clean) / (toxic_chars + clean_chars)
    log_likelihood_ratio = toxic * F.log(
        toxic / pooled_rate / toxic_chars
    ) + clean * F.log(F.greatest(clean, F.lit(1)) / pooled_rate / clean_chars)
    selected_features = (
        sample.select("text", "label")
        .mapInArrow(_count_features, "feature long, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("ratio", toxic / (clean + 1) * (clean_chars / toxic_chars))
        .filter(
            (F.col("ratio") >= _MIN_RATE_RATIO)
            & (log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO)
        )
        .toArrow()
    )
    hashes = selected_features["feature"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return HashSet(hashes[order]), np.log(selected_features["ratio"].to_numpy()[order])


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_toxic = batch["label"].to_numpy(zero_copy_only=False)
        for toxic in (True, False):
            for texts in slice_by_bytes(
                batch["text"].filter(is_toxic == toxic), _COUNT_SLICE_BYTES
            ):
                chunks = map(_Sentences, slice_by_bytes(texts))
                all_hashes = np.concatenate(
                    [hashes for chunk in chunks for _, hashes in chunk.features()]
                )
                features, counts = np.unique(
                    all_hashes.view(np.int64), return_counts=True
                )
                yield pa.record_batch(
                    {
                        "feature": features,
                        "toxic": counts * toxic,
                        "clean": counts * (not toxic),
                    }
                )


def _build_feature_bags(cues: HashSet, texts: pa.Array) -> pa.Table:
    """Reduce each document to the (sentence index, cue index) pairs needed for training."""
    sentences = _Sentences(texts)
    sentence_indices, cue_indices = sentences.holding(cues)
    offsets = np.searchsorted(sentence_indices, sentences.offsets).astype(np.int32)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (sentence_indices, cue_indices)
    )
    return build_arrow_table(_BAG_SCHEMA, *list_arrays)


def _fit_noisy_or(
    bags: pa.Table, label_counts: dict[bool, int], initial_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Maximize the label likelihood with Adam, using L2-regularized, non-negative weights.

    Returns the weights and the leak term.
    """
    is_toxic = bags["label"].to_numpy()
    class_weights = [
        label_counts.get(label, 0) / max(1, np.sum(is_toxic == label))
        for label in (0, 1)
    ]
    sample_weights = np.where(is_toxic, class_weights[1], class_weights[0]) / (
        class_weights[1] or 1
    )
    entries = bags["sentences"].combine_chunks()
    cue_indices = bags["cues"].combine_chunks().flatten().to_numpy()
    entry_to_bag = offsets_to_row_indices(
        lengths_to_offsets(entries.value_lengths().to_numpy())
    )
    runs = run_offsets(entry_to_bag, entries.flatten().to_numpy())
    sentence_indices = offsets_to_row_indices(runs)
    sentence_to_bag = entry_to_bag[runs[:-1]]

    params = np.append(initial_weights, -4.0)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        weights, leak = params[:-1], params[-1]
        log_odds = _PRIOR_LOG_ODDS + np.bincount(
            sentence_indices, weights[cue_indices], len(sentence_to_bag)
        )
        hazards = np.bincount(
            sentence_to_bag, _softplus(log_odds), len(bags)
        ) + _softplus(leak)
        hazard_grads = sample_weights * np.where(
            is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0
        )
        log_odds_grads = hazard_grads[sentence_to_bag] * _sigmoid(log_odds)
        gradient = np.append(
            np.bincount(cue_indices, log_odds_grads[sentence_indices], len(weights))
            + _REGULARIZATION * weights,
            hazard_grads.sum() * _sigmoid(leak),
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient * gradient - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
        )
        params -= _LEARNING_RATE * min(1, 4 * (1 - step / _TRAINING_STEPS)) * direction
        np.maximum(weights, 0, out=weights)
    return params[:-1], float(params[-1])
