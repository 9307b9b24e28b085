import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from jobgauge.llm.quality_rules import evaluate_quality
from jobgauge.llm.robust_distance import (
    chi_square_quantile,
    consistency_factor,
    compute_robust_distances,
)
from jobgauge.llm.text_statistics import compute_text_statistics
from jobgauge.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    make_corpus_df,
    with_conflicting_columns,
    words,
)


def counted_by_hand(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(char.isupper() for char in text or ""),
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def brute_force_mcd_distances(points, min_std, support_fraction):
    """Return reweighted minimum covariance determinant (MCD) distances, using an exhaustive subset search."""

    def estimate_covariance(subset, fraction):
        return np.cov(subset.T, bias=True) * consistency_factor(
            fraction, 2
        ) + min_std**2 * np.eye(2)

    def squared_mahalanobis(subset, fraction):
        centered = points - subset.mean(axis=0)
        return (
            centered @ np.linalg.inv(estimate_covariance(subset, fraction)) * centered
        ).sum(axis=1)

    subsets = map(np.array, combinations(points, round(support_fraction * len(points))))
    support = min(
        subsets,
        key=lambda subset: np.linalg.det(estimate_covariance(subset, support_fraction)),
    )
    return np.sqrt(
        squared_mahalanobis(
            points[
                squared_mahalanobis(support, support_fraction)
                <= chi_square_quantile(0.975, 2)
            ],
            0.975,
        )
    )


def test_text_statistics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "Ab",
        "#<",
        "😀",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\v",
        "\f",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 300))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "a a a", "a a a a", "ab c d a bc d", prose(rng, 60_000)]
    counts = sorted(
        compute_text_statistics(documents(spark, texts), "doc_id").collect()
    )
    assert [tuple(row)[1:] for row in counts] == list(map(counted_by_hand, texts))


def test_robust_distances_match_brute_force_per_group(spark, as_at_scale):
    rng = np.random.default_rng(0)
    groups = {}
    for name, mixing_matrix in {
        "rising": [[1, 1], [0, 0.3]],
        "falling": [[2, -1], [0, 0.5]],
    }.items():
        points = np.vstack(
            [rng.normal(size=(9, 2)) @ mixing_matrix, rng.normal(20, 1, (3, 2))]
        )
        groups[name] = np.round(points * 512) / 512
    rows = [
        (name, n, point)
        for name in groups
        for n, point in enumerate(groups[name].tolist())
    ]
    input_df = spark.createDataFrame(
        rows, "group string, n int, vector array<double>"
    ).coalesce(2)
    results = (
        compute_robust_distances(materialize(input_df), [0.1, 0.1])
        .orderBy("n")
        .collect()
    )
    for name, points in groups.items():
        distances = [row.distance for row in results if row.group == name]
        assert distances == pytest.approx(
            brute_force_mcd_distances(points, 0.1, 0.75), abs=1e-4
        )


def test_evaluates_quality_per_group_without_python_udfs(spark, executed_plans):
    rng = random.Random(1)

    def make_uppercase_text():
        return prose(rng, 80).upper()

    # The uppercase and symbol-heavy texts are intentionally corrupted.
    cases = [(prose(rng, rng.randint(60, 400)), "en", "web", True) for _ in range(60)]
    cases += [(make_uppercase_text(), "en", "web", False) for _ in range(12)]
    cases += [(prose(rng, 80).replace(" ", "### "), "en", "web", False)] * 2
    cases += [(make_uppercase_text(), "en", "telegrams", True) for _ in range(20)]
    cases += [
        (make_uppercase_text(), None, "web", True),
        (prose(rng, 80), "web", None, True),
    ]
    cases += [(prose(rng, 20_000), "en", "web", True)]
    failing_texts = [*EDGE_CASE_TEXTS, prose(rng, 49), "over and over " * 30]
    cases += [(text, "en", "web", False) for text in failing_texts]
    rows = [{"doc_id": None, "text": prose(rng, 50)}] * 2 + [
        {"doc_id": doc_id, "text": text, "lang": lang, "source": source}
        for doc_id, (text, lang, source, _) in enumerate(cases)
    ]
    quality_df = materialize(
        evaluate_quality(
            with_conflicting_columns(make_corpus_df(spark, "documents", rows))
        )
    )
    results = quality_df.orderBy("doc_id").collect()
    assert [row.kept for row in results] == [True, True] + [
        is_kept for *_, is_kept in cases
    ]
    assert [row.base_failed for row in results] == [
        row["text"] in failing_texts for row in rows
    ]
    assert all(row.base_failed == (row.distance is None) for row in results)
    assert not re.search("Python|Arrow|Pandas", "".join(executed_plans))
