import pytest
from rosterlink.plans.linking.variants import (
    max_score_assignment,
    second_choice_links,
    stable_links,
)
from tests import brute_force
from tests.support import (
    assert_one_to_one,
    to_multiset,
    count_jobs,
    collect_job_results,
    get_reference_rows,
)


@pytest.fixture(scope="module")
def sample_pairs(sample_dir):
    return [row[:3] for row in get_reference_rows(sample_dir, "scored_pairs")]


@pytest.fixture(scope="module")
def assigned(spark, sample_dir):
    return collect_job_results(
        spark, sample_dir, second_choice_links, stable_links, max_score_assignment
    )


def assert_maximal_links(links, pairs):
    assert_one_to_one(links)
    assert set(map(tuple, links)) <= set(pairs)
    assert not brute_force.unmatched_pairs(pairs, links)


def assert_stable(links, pairs):
    assert_maximal_links(links, pairs)
    left, right = ({link[side]: link[2] for link in links} for side in (0, 1))
    assert not [
        (a, b) for a, b, score in pairs if score > max(left.get(a, 0), right.get(b, 0))
    ]


def test_second_choice_links_match_brute_force(assigned, sample_pairs):
    expected = []
    for link_round in range(1, 6):
        new_links = brute_force.links(
            brute_force.unmatched_pairs(sample_pairs, expected)
        )
        expected += [(*link, link_round) for link in new_links]
    assert to_multiset(assigned[second_choice_links]) == to_multiset(expected)


def test_stable_links(assigned, sample_pairs):
    assert_stable(assigned[stable_links], sample_pairs)


def test_max_score_assignment_is_near_optimal(assigned, sample_pairs):
    links = assigned[max_score_assignment]
    assert_maximal_links(links, sample_pairs)
    total_score = sum(link.match_score for link in links)
    assert total_score >= 0.95 * brute_force.max_total_score(sample_pairs)
    assert total_score >= sum(link[2] for link in brute_force.links(sample_pairs))


def test_max_score_assignment_job_count_is_bounded(spark, data_root):
    num_jobs = count_jobs(
        spark, lambda: max_score_assignment(spark, f"{data_root}/sf0.01").collect()
    )
    assert 0 < num_jobs <= 112
