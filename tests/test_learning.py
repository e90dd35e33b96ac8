"""Tests that the ML jobs outperform simple baselines on held-out data, without data leakage."""

from collections import Counter
from datetime import date
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from rosterlink.learning.agreement_weights import unsupervised_match_weights
from rosterlink.learning.forecast import (
    MODEL_NAME,
    admission_forecast,
    score_applications,
)
from rosterlink.learning.logistic import load_model
from rosterlink.learning.match_model import (
    ReviewedPairs,
    learned_links,
    match_classifier,
    score_pairs,
)
from rosterlink.learning.name_features import FEATURES
from rosterlink.learning.review_selection import (
    active_review_selection,
    most_informative,
)
from rosterlink.plans.linking.pairs import read_matcher
from rosterlink.sources.inputs import read_input
from rosterlink.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_one_to_one,
    to_multiset,
    create_df,
    collect_job_results,
    run_sql,
    get_reference_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def matcher(spark, large_dir):
    return read_matcher(spark, large_dir)


@pytest.fixture(scope="module")
def learned(spark, large_dir):
    return collect_job_results(
        spark, large_dir, match_classifier, learned_links, admission_forecast
    )


@pytest.fixture(scope="module")
def held_out(large_dir):
    labels = get_reference_rows(large_dir, "labelled_pairs")
    return {
        (student, record): label
        for student, record, label in labels
        if student[-1] in "01"
    }


def area_under_curve(predictions):
    """Compute ROC AUC from (score, label) rows: the probability a positive outscores a negative."""
    positives, negatives = (
        np.array([s for s, label in predictions if label is cls])
        for cls in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def collect_probabilities(df):
    return {tuple(row[:2]): row[-1] for row in df.collect()}


def test_match_classifier_auc_exceeds_match_score_baseline(learned, matcher, held_out):
    rows = learned[match_classifier]
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (*pair, label) for pair, label in held_out.items()
    )
    scores = collect_probabilities(
        matcher.scored_pairs().where("student_id RLIKE '[01]$'")
    )
    baseline_auc = area_under_curve(
        [(scores.get(pair, 0), label) for pair, label in held_out.items()]
    )
    assert (
        area_under_curve([(row.match_probability, row.is_match) for row in rows])
        > baseline_auc
    )
    assert (
        abs(mean(row.match_probability for row in rows) - mean(held_out.values()))
        < 0.05
    )


def test_learned_links_f1_exceeds_rule_based_baseline(learned, matcher, held_out):
    def f1_score(links):
        linked_pairs = {link[:2] for link in links}
        true_positives = sum(
            label and pair in linked_pairs for pair, label in held_out.items()
        )
        errors = sum(
            label != (pair in linked_pairs) for pair, label in held_out.items()
        )
        return 2 * true_positives / (2 * true_positives + errors)

    links = learned[learned_links]
    assert_one_to_one(links)
    assert all(0.5 <= link.match_probability <= 1 for link in links)
    assert f1_score(links) > f1_score(matcher.links().collect())


def test_held_out_labels_do_not_leak_into_saved_model(
    spark, awkward_dir, tmp_path, output_dir
):
    tables = generate_edge_case_tables()
    for review in tables["match_reviews"]:
        if review["student_id"][-1] in "01" and review["is_match"] is not None:
            review["is_match"] = not review["is_match"]
    flipped_df = match_classifier(spark, write_tables(tmp_path, **tables), output_dir)
    rescored_df = score_pairs(
        spark, awkward_dir, output_dir, flipped_df.select(*flipped_df.columns[:2])
    )
    expected = collect_probabilities(match_classifier(spark, awkward_dir))
    assert expected and all(0 <= probability <= 1 for probability in expected.values())
    assert collect_probabilities(rescored_df) == pytest.approx(expected, abs=1e-6)


def test_forecast_auc_exceeds_gpa_baseline(spark, large_dir, learned):
    applications_df = read_input(spark, large_dir, "applications")
    held_out_df = applications_df.where("application_submitted_date >= '2023-01-01'")
    grades = collect_probabilities(
        held_out_df.select("student_id", "application_term", "cumulative_gpa")
    )
    rows = learned[admission_forecast]
    assert sorted(row[:2] for row in rows) == sorted(grades)
    imputed_grades = {
        key: grade if 0 < (grade or 0) <= 4 else 3 for key, grade in grades.items()
    }
    baseline_auc = area_under_curve(
        [(imputed_grades[row[:2]], row.admitted) for row in rows]
    )
    assert (
        area_under_curve([(row.admit_probability, row.admitted) for row in rows])
        > baseline_auc
    )


def test_held_out_decisions_do_not_leak_into_saved_forecast(
    spark, awkward_dir, tmp_path, output_dir
):
    tables = generate_edge_case_tables()
    for row in tables["applications"]:
        if (row["application_submitted_date"] or date.max) >= date(2023, 1, 1):
            row["decision_status"] = "Denied"
    admission_forecast(spark, write_tables(tmp_path, **tables), output_dir)
    model = load_model(Warehouse(spark, output_dir), MODEL_NAME)
    scored_df = score_applications(
        model, read_input(spark, awkward_dir, "applications")
    )
    actual = collect_probabilities(
        scored_df.select("student_id", "application_term", "admit_probability")
    )
    expected = collect_probabilities(admission_forecast(spark, awkward_dir))
    assert expected and all(0 <= probability <= 1 for probability in expected.values())
    assert {key: actual[key] for key in expected} == pytest.approx(expected, abs=1e-6)


def test_agreement_weights_match_reference_em_over_all_pairs(spark, sample_dir):
    num_students = len(run_sql(sample_dir, "SELECT * FROM students")[1])
    num_records = len(get_reference_rows(sample_dir, "latest_registry"))
    counts = Counter(
        tuple(2 if ratio == 1 else 1 if ratio else 0 for ratio in row[4:6])
        for row in get_reference_rows(sample_dir, "candidate_pair_features")
    )
    counts[0, 0] = num_students * num_records - counts.total()
    priors = [1 / (num_students + num_records), 1 - 1 / (num_students + num_records)]
    level_probs = [[[0.1, 0.2, 0.7]] * 2, [[0.998, 0.001, 0.001]] * 2]

    def posterior(pattern):
        i, j = pattern
        joint = [
            prior * last[i] * first[j]
            for prior, (last, first) in zip(priors, level_probs)
        ]
        return [value / sum(joint) for value in joint]

    for _ in range(20):
        masses = [
            {p: n * posterior(p)[cls] for p, n in counts.items()} for cls in (0, 1)
        ]
        for cls, mass in enumerate(masses):
            total = sum(mass.values())
            priors[cls] = total / counts.total()
            level_probs[cls] = [
                [
                    sum(m for p, m in mass.items() if p[field] == level) / total
                    for level in range(3)
                ]
                for field in (0, 1)
            ]

    fitted_df = unsupervised_match_weights(spark, sample_dir)
    assert {row[:2]: row.pair_count for row in fitted_df.collect()} == counts
    assert collect_probabilities(fitted_df) == pytest.approx(
        {p: posterior(p)[0] for p in counts}, rel=1e-9
    )


def test_selected_pairs_are_unreviewed_distinct_and_ranked(spark, sample_dir):
    rows = active_review_selection(spark, sample_dir, batches=3, batch_size=4).collect()
    _, reviewed = run_sql(
        sample_dir, "SELECT student_id, registry_id FROM match_reviews"
    )
    assert [row[:2] for row in rows] == [
        (b, rank) for b in (1, 2, 3) for rank in (1, 2, 3, 4)
    ]
    assert len({row[2:4] for row in rows} - set(reviewed)) == 12
    gains = [row.information_gain for row in rows]
    assert gains == sorted(gains, reverse=True)


def test_candidate_pool_includes_best_matches_and_related_names(
    spark, sample_dir, monkeypatch
):
    def collect_pairs(df):
        return set(df.select("student_id", "registry_id").collect())

    monkeypatch.setattr(
        "rosterlink.learning.review_selection.most_informative",
        lambda labelled_df, pool_df, *_: to_multiset(
            pool_df.select("student_id", "registry_id")
        ),
    )
    best_matches = collect_pairs(read_matcher(spark, sample_dir).picks())
    related = collect_pairs(
        ReviewedPairs.read(spark, sample_dir).profiles.related_names()
    )
    reviewed = collect_pairs(read_input(spark, sample_dir, "match_reviews"))
    assert best_matches - related - reviewed
    assert active_review_selection(spark, sample_dir) == to_multiset(
        [*(best_matches | related) - reviewed]
    )


def test_selection_prefers_uncertain_pairs_then_diversifies(spark):
    ddl = "student_id string, registry_id string, match_probability double, x double, y double"
    pool = [
        ("sure", "V", 0.999, 3.0, 3.0),
        ("familiar", "V", 0.5, 0.0, 0.0),
        ("new kind", "V", 0.5, 3.0, 0.0),
        ("new kind again", "V", 0.5, 3.0, 0.0),
        ("other kind", "V", 0.5, 0.0, 2.5),
    ]
    labelled_df = create_df(spark, [("S", "V", 0.5, 0.0, 0.0)] * 100, ddl)
    selected_df = most_informative(
        labelled_df, create_df(spark, pool, ddl), ("x", "y"), batches=3, batch_size=1
    )
    selected_ids = [row.student_id for row in selected_df.collect()]
    assert selected_ids == ["new kind", "other kind", "new kind again"]


def test_duplicate_features_do_not_fill_batch_at_any_shortlist_size(spark):
    ddl = "student_id string, registry_id string, match_probability double, x double, y double"
    duplicates = [(f"same {i}", "V", 0.5, 3.0, 0.0) for i in range(30)]
    pool_df = create_df(spark, [*duplicates, ("other", "V", 0.5, 0.0, 2.5)], ddl)
    labelled_df = create_df(spark, [("S", "V", 0.5, 0.0, 0.0)] * 100, ddl)
    shortlist_batch, full_batch = (
        most_informative(labelled_df, pool_df, ("x", "y"), 1, 20, n).collect()
        for n in (25, 99)
    )
    assert (
        shortlist_batch == full_batch
        and len({row.student_id for row in full_batch}) == 20
    )
    assert full_batch[1].student_id == "other"


def test_active_learning_has_lower_error_rate_than_random_sampling(spark, large_dir):
    reviewed = ReviewedPairs.read(spark, large_dir)
    train_pdf, test_pdf = (
        pairs_df.orderBy("student_id", "registry_id").toPandas()
        for pairs_df in (reviewed.training, reviewed.held_out)
    )

    def fit_and_predict(labelled_mask, pairs_pdf):
        x_train, x_eval = (
            np.c_[np.ones(len(pdf)), pdf[list(FEATURES)]]
            for pdf in (train_pdf[labelled_mask], pairs_pdf)
        )
        weights = np.zeros(x_train.shape[1])
        for _ in range(15):
            p = 1 / (1 + np.exp(-x_train @ weights))
            hessian = x_train.T * (p * (1 - p)) @ x_train + np.eye(len(weights))
            gradient = x_train.T @ (train_pdf.is_match[labelled_mask] - p) - weights
            weights += np.linalg.solve(hessian, gradient)
        return 1 / (1 + np.exp(-x_eval @ weights))

    def held_out_error_rate(labelled_mask):
        return np.mean(
            (fit_and_predict(labelled_mask, test_pdf) >= 0.5) != test_pdf.is_match
        )

    rng = np.random.default_rng(0)
    initial_mask = rng.permutation(len(train_pdf)) < 40
    labelled_mask = initial_mask.copy()
    for _ in range(5):
        scored_pdf = train_pdf.assign(
            match_probability=fit_and_predict(labelled_mask, train_pdf)
        ).drop(columns="is_match")
        scored_pdf["student_id"] = scored_pdf.index.astype(str)
        labelled_df, pool_df = (
            spark.createDataFrame(pa.Table.from_pandas(scored_pdf[mask]))
            for mask in (labelled_mask, ~labelled_mask)
        )
        selected = most_informative(
            labelled_df, pool_df, FEATURES, batches=1, batch_size=20
        ).collect()
        labelled_mask[[int(row.student_id) for row in selected]] = True

    pool_indices = np.flatnonzero(~initial_mask)
    random_masks = [
        initial_mask
        | train_pdf.index.isin(rng.choice(pool_indices, 100, replace=False))
        for _ in range(20)
    ]
    assert held_out_error_rate(labelled_mask) < np.quantile(
        list(map(held_out_error_rate, random_masks)), 0.1
    )
