"""Test search algorithms and graph scores against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from jobgauge.operators import dashboard
from jobgauge.operators.linking import group_company_names
from jobgauge.operators.similarity import score_candidate_pairs, similar_postings
from jobgauge.queries import associations
from tests.comparison import assert_same_rows
from tests.tables import make_df, read_rows, read_skill_sets, build_tag_and_posting_dfs


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_data):
    if request.param == "awkward":
        return awkward_data
    return str(request.getfixturevalue("sample_data") / "sf0.01")


def group_skill_sets_by(data_dir, column):
    skill_sets = read_skill_sets(data_dir)
    groups = defaultdict(list)
    for posting in read_rows(data_dir, "job_postings"):
        if posting["id"] in skill_sets and posting[column] is not None:
            groups[posting[column]].append(skill_sets[posting["id"]])
    return groups


def test_learning_path(spark, data_dir):
    expected = []
    for role, skill_sets in group_skill_sets_by(data_dir, "search_query").items():
        demand, learned, covered = (
            Counter(skill for required in skill_sets for skill in required),
            set(),
            0,
        )
        for step in range(1, min(10, len(demand)) + 1):
            remaining = set(demand) - learned
            coverage = {
                skill: sum(required <= learned | {skill} for required in skill_sets)
                for skill in remaining
            }
            best = min(
                coverage, key=lambda skill: (-coverage[skill], -demand[skill], skill)
            )
            gain = coverage[best] - covered
            covered = coverage[best]
            expected.append(
                (role, step, best, gain, covered, covered / len(skill_sets))
            )
            learned.add(best)
    assert_same_rows(
        associations.skill_learning_path(spark, data_dir).collect(), expected
    )


def test_centrality_matches_pagerank_on_full_graph(spark, data_dir):
    stacks = [
        frozenset().union(*skill_sets)
        for skill_sets in group_skill_sets_by(data_dir, "company").values()
    ]
    skills = sorted(frozenset().union(*stacks))
    adjacency = np.zeros((len(skills) + len(stacks),) * 2)
    adjacency[len(skills) :, : len(skills)] = [
        [skill in stack for skill in skills] for stack in stacks
    ]
    adjacency += adjacency.T
    coefficients = np.eye(len(adjacency)) - 0.85 * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(adjacency), 0.15 / len(adjacency))
    )[: len(skills)]
    expected = zip(
        skills, map(int, adjacency.sum(axis=0)), (scores / scores.sum()).tolist()
    )
    assert_same_rows(associations.skill_centrality(spark, data_dir).collect(), expected)


def assert_near_optimal_neighbours(result, skill_sets, limit=5, min_similarity=0.6):
    """Assert that Jaccard scores are exact, ranked correctly and total at least 95% of optimal."""
    neighbours = defaultdict(list)
    for row in sorted(result.collect()):
        neighbours[row.posting_id].append(row)
    for posting_id, rows in neighbours.items():
        for rank, row in enumerate(rows, 1):
            skills, other_skills = skill_sets[posting_id], skill_sets[row.similar_id]
            assert row.similar_id != posting_id and row.rank == rank
            assert (
                min_similarity
                <= row.similarity
                == len(skills & other_skills) / len(skills | other_skills)
            )
        sort_keys = [(-row.similarity, row.similar_id) for row in rows]
        assert sort_keys == sorted(set(sort_keys))

    skill_names = sorted(frozenset().union(*skill_sets.values()))
    skill_matrix = np.array(
        [[name in skills for name in skill_names] for skills in skill_sets.values()],
        float,
    )
    sizes = skill_matrix.sum(axis=1)
    optimal_total = 0.0
    for index, skills in enumerate(skill_matrix):
        overlap = skill_matrix @ skills
        scores = np.delete(overlap / (sizes + sizes[index] - overlap), index)
        optimal_total += np.sort(scores[scores >= min_similarity])[-limit:].sum()
    assert (
        sum(row.similarity for rows in neighbours.values() for row in rows)
        >= 0.95 * optimal_total
        > 0
    )


def test_similar_postings_come_near_brute_force(spark, data_dir):
    result = associations.similar_postings(spark, data_dir)
    assert_near_optimal_neighbours(result, read_skill_sets(data_dir))


def test_similar_postings_on_larger_dataset(spark, sample_data):
    test_similar_postings_come_near_brute_force(spark, str(sample_data / "sf0.1"))


@pytest.mark.parametrize("count", [500, 2_000])
def test_candidate_pairs_scale_linearly_with_set_count(spark, count):
    codes_expr = "concat(sequence(-20L, -1L), array(id)) AS codes"
    sets_df = spark.range(count).selectExpr(
        "id AS set_id", "array(id) AS ids", codes_expr
    )
    assert score_candidate_pairs(sets_df, bands=3, reach=2).count() == count * 3 * 2 - 3


@pytest.mark.parametrize("floor", [Fraction(3, 5), Fraction(1, 2)])
def test_similar_postings_with_large_and_duplicate_skill_sets(
    spark, as_at_scale, floor
):
    rng = random.Random(2)
    skill_names = [f"skill {i}" for i in range(70)]
    samples = [frozenset(skill_names[:3])] * 60
    for size in [2, 4, 6, 9, 13, 15, 16, 22, 40, 68]:
        base = frozenset(rng.sample(skill_names, size))
        samples += [
            base ^ set(rng.sample(skill_names, rng.randint(0, size // 2)))
            for _ in range(9)
        ]
        samples.append(frozenset(sorted(base)[: round(size * floor)]))
    skill_sets = dict(enumerate(samples))
    result = similar_postings(*build_tag_and_posting_dfs(spark, skill_sets), 3, floor)
    assert_near_optimal_neighbours(result, skill_sets, 3, float(floor))


def test_company_groups_match_pairwise_comparison(spark):
    rng = random.Random(3)
    names = {"".join(rng.choices("a🚀", k=rng.randint(9, 12))) for _ in range(350)}

    def is_one_edit_away(left, right):
        shorter, longer = sorted([left, right], key=len)
        offset = 1 - (len(longer) - len(shorter))
        return len(shorter) >= 10 and any(
            offset >= 0
            and shorter[:i] == longer[:i]
            and shorter[i + offset :] == longer[i + 1 :]
            for i in range(len(longer))
        )

    groups = []
    for name in names:
        linked = [
            group
            for group in groups
            if any(is_one_edit_away(name, member) for member in group)
        ]
        groups = [group for group in groups if group not in linked] + [
            {name}.union(*linked)
        ]
    assert max(map(len, groups)) > 10

    rows = [
        {"id": posting_id, "company": name} for posting_id, name in enumerate(names)
    ]
    expected = [(name, min(group), 1, len(group)) for group in groups for name in group]
    assert_same_rows(
        group_company_names(make_df(spark, "job_postings", rows)).collect(), expected
    )


def test_long_company_names_are_compared_without_truncation(spark):
    # These very long names are synthetic test data.
    long_name = "abcdefghij" * 1_000
    groups = [
        [long_name, long_name + "x", long_name + "y"],
        [long_name + "zzz"],
        [long_name[:63], long_name[:64], long_name[:65]],
    ]
    rows = [{"id": 0, "company": name} for group in groups for name in group]
    expected = [(name, group[0], 1, len(group)) for group in groups for name in group]
    assert_same_rows(
        group_company_names(make_df(spark, "job_postings", rows)).collect(), expected
    )


def test_wide_matrix_handles_dotted_and_colliding_column_names(spark):
    counts_df = dashboard.count_postings_by_tag(
        *build_tag_and_posting_dfs(spark, {1: ["Node.js", "Role", "SQL", "sql"]})
    )
    wide_df = dashboard.role_skill_matrix_wide(counts_df)
    assert wide_df.columns == ["role", "role_label", "Node.js", "Role_", "SQL", "sql_"]
    assert wide_df.collect() == [("analyst", "Analyst", 1, 1, 1, 1)]
