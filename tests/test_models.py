"""Evaluate the models on held-out postings and check their output on edge-case data."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from jobgauge.models.hidden_skills import suggest_missing_skills
from jobgauge.models.related_terms import find_related_skill_terms
from jobgauge.models.roles import predict_role
from jobgauge.models.salaries import estimate_salary
from jobgauge.models.segments import cluster_postings
from jobgauge.queries.inputs import (
    read_postings,
    read_skills_and_postings,
    read_vocabulary,
)
from jobgauge.vocabulary import Skill, Vocabulary
from tests.comparison import assert_same_rows
from tests.tables import (
    MONDAY,
    make_df,
    read_rows,
    read_skill_sets,
    build_tag_and_posting_dfs,
)


@pytest.fixture(params=["awkward", "sample"])
def market(request, awkward_data):
    """Return a data directory and whether its postings contain a learnable signal."""
    if request.param == "awkward":
        return awkward_data, False
    return str(request.getfixturevalue("sample_data") / "sf0.1"), True


def split(data_dir, is_labelled):
    """Split postings into a list of training rows and a dict of holdout rows keyed by id."""
    rows = read_rows(data_dir, "job_postings")
    cutoff = max(row["pulled_date"] for row in rows if row["pulled_date"]) - timedelta(
        56
    )
    training, holdout = [], {}
    for row in rows:
        if row["pulled_date"] and row["pulled_date"] <= cutoff and is_labelled(row):
            training.append(row)
        else:
            holdout[row["id"]] = row
    return training, holdout


def pay_of(row):
    bounds = [row["salary_min"], row["salary_max"]]
    return (
        sum(bounds) / 2
        if all(bound and 10_000 <= bound <= 500_000 for bound in bounds)
        else None
    )


def test_predict_role(spark, market):
    data_dir, learnable = market
    training, holdout = split(data_dir, lambda row: row["search_query"] is not None)
    labels = Counter(row["search_query"] for row in training)
    predictions_df, evaluation = predict_role(read_postings(spark, data_dir))
    rows = predictions_df.collect()
    assert sorted(row.id for row in rows) == sorted(holdout)
    assert all(
        row.predicted_role in labels and 0 <= row.confidence <= 1 for row in rows
    )

    labelled = [row for row in rows if row.search_query is not None]
    accuracy = statistics.mean(
        row.predicted_role == row.search_query for row in labelled
    )
    baseline = statistics.mean(
        row.search_query == max(labels, key=labels.get) for row in labelled
    )
    assert evaluation[1:] == pytest.approx((len(labelled), accuracy, baseline))
    assert accuracy >= baseline + 0.2 or not learnable


def test_estimate_salary(spark, market):
    data_dir, learnable = market
    training, holdout = split(data_dir, pay_of)
    estimates_df, evaluation = estimate_salary(
        *read_skills_and_postings(spark, data_dir)
    )
    rows = estimates_df.collect()
    assert_same_rows(
        [row[:2] for row in rows], [(key, pay_of(row)) for key, row in holdout.items()]
    )
    assert all(0 < row.estimated_pay < math.inf for row in rows)

    median = statistics.median(map(pay_of, training))
    mae = statistics.mean(abs(row.pay - row.estimated_pay) for row in rows if row.pay)
    baseline_mae = statistics.mean(abs(row.pay - median) for row in rows if row.pay)
    assert evaluation[2:] == pytest.approx((mae, baseline_mae), rel=0.02)
    assert mae <= 0.75 * baseline_mae or not learnable


def test_rare_feature_affects_salary_estimate(spark):
    def make_posting(title, pay):
        return {
            "title": title,
            "salary_min": pay,
            "salary_max": pay,
            "pulled_date": MONDAY,
        }

    rows = [make_posting(f"common{i % 1_200}", 50_000) for i in range(4_800)]
    rows += [make_posting("rare", 150_000)] * 3
    rows += [
        {"title": name, "pulled_date": MONDAY + timedelta(99)}
        for name in ("common1", "rare")
    ]
    postings_df = make_df(
        spark, "job_postings", [row | {"id": key} for key, row in enumerate(rows)]
    )
    common, rare = sorted(
        estimate_salary(make_df(spark, "job_skills", []), postings_df)[0].collect()
    )
    assert rare.estimated_pay > 1.05 * common.estimated_pay


def test_role_limit_is_configurable(spark):
    rows = [
        {"search_query": str(n), "title": f"w{n}", "pulled_date": MONDAY}
        for n in range(501)
    ]
    rows.append({"id": 1, "title": "w77", "pulled_date": MONDAY + timedelta(99)})
    postings_df = make_df(spark, "job_postings", rows)
    with pytest.raises(ValueError, match="at most 500 roles"):
        predict_role(postings_df)
    assert (
        predict_role(postings_df, 501, buckets=2**13).predictions.first().predicted_role
        == "77"
    )


def test_models_train_on_single_minimal_posting(spark):
    training_row = {
        "id": 1,
        "search_query": "analyst",
        "salary_min": 4e4,
        "salary_max": 6e4,
    }
    rows = [
        training_row | {"pulled_date": MONDAY},
        {"id": 2, "pulled_date": MONDAY + timedelta(56)},
    ]
    postings_df = make_df(spark, "job_postings", rows)
    assert predict_role(postings_df).predictions.collect() == [
        (2, None, "analyst", 1.0)
    ]
    estimates_df = estimate_salary(
        make_df(spark, "job_skills", []), postings_df
    ).predictions
    assert_same_rows(estimates_df.collect(), [(2, None, 50_000.0)])


def assert_segment_quality(result_df, skill_sets):
    rows = result_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (key, len(skills)) for key, skills in skill_sets.items()
    )
    all_skills = sorted(frozenset().union(*skill_sets.values()))
    vectors = np.array(
        [[skill in skill_sets[row.id] for skill in all_skills] for row in rows], float
    )
    segment_ids, assignments = np.unique(
        [row.segment for row in rows], return_inverse=True
    )
    distinct_count = len(set(skill_sets.values()))
    assert len(segment_ids) == min(8, distinct_count) and set(segment_ids) <= set(
        range(8)
    )
    assert len({(skill_sets[row.id], row.segment) for row in rows}) == distinct_count

    centroids = np.array(
        [vectors[assignments == i].mean(axis=0) for i in range(len(segment_ids))]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), assignments]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (
        assigned_distances.sum() <= 0.9 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


def test_cluster_postings(spark, market):
    assert_segment_quality(
        cluster_postings(*read_skills_and_postings(spark, market[0])),
        read_skill_sets(market[0]),
    )


@pytest.mark.parametrize("distinct", [1, 3, 8, 9])
def test_segment_count_matches_distinct_skill_sets_up_to_limit(spark, distinct):
    skill_sets = {
        key: frozenset(["SQL", f"tool {min(key, distinct - 1)}"]) for key in range(30)
    }
    assert_segment_quality(
        cluster_postings(*build_tag_and_posting_dfs(spark, skill_sets)), skill_sets
    )


def test_suggest_missing_skills(spark, market):
    data_dir, learnable = market
    vocabulary = read_vocabulary(spark, data_dir)
    postings_df = read_postings(spark, data_dir)
    matches = postings_df.select(
        "id",
        *[
            vocabulary.find_in(col(name))
            for name in ("description", "full_description")
        ],
    ).collect()
    snippet_skills = {key: set(snippet) for key, snippet, _ in matches}
    missing_skills = {key: set(page) - snippet_skills[key] for key, _, page in matches}
    training, holdout = split(
        data_dir, lambda row: None not in (row["description"], row["full_description"])
    )

    rows = suggest_missing_skills(postings_df, vocabulary).collect()
    suggestions_by_id = defaultdict(list)
    for row in sorted(rows):
        suggestions_by_id[row.id].append(row)
    assert set(suggestions_by_id) == {
        key for key, row in holdout.items() if row["description"] is not None
    }

    missing_counts = Counter(
        skill for row in training for skill in missing_skills[row["id"]]
    )
    baseline_ranking = sorted(
        vocabulary.names, key=lambda skill: (-missing_counts[skill], skill)
    )
    hits = baseline_hits = 0
    for key, suggestions in suggestions_by_id.items():
        _, ranks, skills, scores = zip(*suggestions)
        assert ranks == (1, 2, 3) and len(set(skills) - snippet_skills[key]) == 3
        assert math.inf > scores[0] >= scores[1] >= scores[2] > 0
        hits += len(missing_skills[key].intersection(skills))
        baseline_hits += len(
            missing_skills[key].intersection(
                [s for s in baseline_ranking if s not in snippet_skills[key]][:3]
            )
        )
    assert hits > 1.05 * baseline_hits or not learnable

    masked_description = when(~col("id").isin(list(holdout)), col("full_description"))
    masked_result_df = suggest_missing_skills(
        postings_df.withColumn("full_description", masked_description), vocabulary
    )
    assert_same_rows(masked_result_df.collect(), rows)


def test_suggestions_are_limited_to_remaining_skills(spark):
    vocabulary = Vocabulary([Skill(name, "Language", [name]) for name in ("go", "sql")])
    rows = [{"id": 1, "description": "SQL"}, {"id": 2, "description": "Go, SQL"}]
    result_df = suggest_missing_skills(make_df(spark, "job_postings", rows), vocabulary)
    assert [row[:3] for row in result_df.collect()] == [(1, 1, "go")]


def test_held_out_skills_are_recovered_as_related_terms(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    skills = list(read_vocabulary(spark, data_dir))
    held_out = [skill for skill in skills if skill.aliases == [skill.name.lower()]][
        5::5
    ]
    remaining = Vocabulary(skill for skill in skills if skill not in held_out)
    rows = find_related_skill_terms(read_postings(spark, data_dir), remaining).collect()

    related_terms = {row.term for row in rows}
    assert held_out and {skill.aliases[0] for skill in held_out} <= related_terms
    assert not related_terms & {alias for skill in remaining for alias in skill.aliases}
    assert all(0 < row.similarity <= 1 + 1e-9 and row.rank <= 5 for row in rows)
