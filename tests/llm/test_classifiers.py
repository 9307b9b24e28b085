"""Tests for the toxicity and quality classifiers. All insults and corrupted texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from jobgauge.llm.compression import fit_compression_classifier
from jobgauge.llm.lexicon import ToxicityLexicon
from jobgauge.llm.supervision import Calibration, sample_labelled_examples
from jobgauge.llm.toxicity import (
    PRIOR_WORDS,
    compute_dense_features,
    fit_toxicity_classifier,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_random_words,
    make_labels_df,
    prose,
    make_corpus_df,
    with_conflicting_columns,
)


def insulting(chance, count):
    tokens = generate_random_words(chance, count)
    for index in chance.sample(range(count), 2 + count // 40):
        tokens[index] = chance.choice(
            ["blockhead", "nitwit", "grox" + chance.choice(SYLLABLES)]
        )
    return " ".join(tokens)


def corrupted(chance, count):
    text = prose(chance, count)
    return chance.choice([text.upper().replace(" ", "!! "), text.replace(" ", "### ")])


def fit_classifier(spark, fit, make_positive, make_negative):
    rng = random.Random(0)
    labels = [int(i % 3 == 0) for i in range(450)]
    texts = [
        (make_positive if label else make_negative)(rng, rng.randint(30, 300))
        for label in labels
    ]
    corpus_df = with_conflicting_columns(documents(spark, texts + EDGE_CASE_TEXTS))
    labels_df = make_labels_df(spark, labels + [0, 0, None, 7])
    return fit(corpus_df.union(corpus_df.limit(5)), labels_df.union(labels_df.limit(5)))


@pytest.fixture(scope="module")
def toxicity(spark):
    return fit_classifier(spark, fit_toxicity_classifier, insulting, prose)


@pytest.fixture(scope="module")
def quality(spark):
    return fit_classifier(spark, fit_compression_classifier, prose, corrupted)


def score_texts(spark, classifier, texts):
    df = with_conflicting_columns(documents(spark, texts))
    return [score for _, score in sorted(classifier.score(df).collect())]


def test_toxicity_detects_unseen_obfuscated_and_trailing_insults(spark, toxicity):
    rng = random.Random(1)
    toxic_texts = [insulting(rng, rng.randint(20, 900)) for _ in range(40)]
    toxic_texts += [f"{prose(rng, 40)} BL0CKH3AD!! n.i.t.w.i.t groxunheard"]
    toxic_texts += [prose(rng, 20_000) + " nitwit blockhead" * 500]
    clean_texts = [
        prose(rng, rng.randint(20, 900)) for _ in range(40)
    ] + EDGE_CASE_TEXTS
    assert min(score_texts(spark, toxicity, toxic_texts)) > 0.7
    assert max(score_texts(spark, toxicity, clean_texts)) < 0.3


def test_computes_dense_features_for_short_text():
    lexicon = ToxicityLexicon(
        pa.array(["nitwit", "grox-"]), np.array([4.0, 2.5]), np.array([50.0, 9.0])
    )
    texts = pa.array(["a b c you", "n1twit a b c d e f grox GROXY!! you", ""])
    features = compute_dense_features(texts, lexicon)
    rate_per_hit = 1 / (10 + PRIOR_WORDS)
    assert {name: values[1] for name, values in features.items()} == pytest.approx(
        {
            "weighted_density": 6.5 * rate_per_hit,
            "listed_density": 2 * rate_per_hit,
            "strong_density": rate_per_hit,
            "attested_density": rate_per_hit,
            "listed_hits": 2,
            "strong_hits": 1,
            "attested_hits": 1,
            "densest_passage": 2,
            "second_person_rate": rate_per_hit,
            "second_person_proximity": 0.5,
            "capitals_rate": rate_per_hit,
            "emphasis_rate": rate_per_hit,
            "punctuation_run_rate": rate_per_hit,
            "obfuscation_rate": rate_per_hit,
            "log_words": np.log(11),
        }
    )
    assert not any(values[2] for values in features.values())


def test_quality_separates_clean_and_corrupted_text_at_any_length(spark, quality):
    rng = random.Random(2)
    lengths = [20, 50, 200, 1_000, 30_000] * 3
    clean_scores = score_texts(spark, quality, [prose(rng, count) for count in lengths])
    # Most training examples are negative, so scores for the shortest texts shrink towards that prior.
    assert all(
        score > (0.5 if count == 20 else 0.9)
        for count, score in zip(lengths, clean_scores)
    )
    corrupted_texts = [corrupted(rng, count) for count in lengths]
    corrupted_texts.append(f"{prose(rng, 500)} {corrupted(rng, 20_000)}")
    assert max(score_texts(spark, quality, corrupted_texts)) < 0.3
    assert score_texts(spark, quality, [None, ""]) == [0, 0]


@pytest.mark.parametrize("name", ["toxicity", "quality"])
def test_edge_case_rows_are_scored_and_filtered_by_text_only(spark, request, name):
    classifier = request.getfixturevalue(name)
    scores = score_texts(spark, classifier, EDGE_CASE_TEXTS * 2)
    assert all(0 <= score <= 1 for score in scores)
    assert (
        scores[0] == scores[1]
        and scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    )
    assert score_texts(spark, classifier, []) == []
    df = with_conflicting_columns(
        make_corpus_df(spark, "documents", [{"text": "twice, without an id"}] * 2)
    )
    assert classifier.filter(df, lambda score: score >= 0).collect() == df.collect()
    assert classifier.filter(df, lambda score: score < 0).collect() == []


@pytest.mark.parametrize("fit", [fit_toxicity_classifier, fit_compression_classifier])
def test_single_class_training_set_predicts_smoothed_prior(spark, fit):
    classifier = fit(
        documents(spark, ["a", "b", "c"]), make_labels_df(spark, [1, 1, 1])
    )
    assert score_texts(spark, classifier, ["d", None]) == pytest.approx([0.875, 0.875])


@pytest.mark.parametrize("fit", [fit_toxicity_classifier, fit_compression_classifier])
def test_fits_on_small_training_set(spark, fit):
    classifier = fit(
        documents(spark, list("abcdefgh")), make_labels_df(spark, [0, 1] * 4)
    )
    assert all(
        0 <= score <= 1 for score in score_texts(spark, classifier, ["a", "z", None])
    )


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    corpus_df = documents(spark, [f"text {i}" for i in range(100)] + ["a copy"] * 100)
    assert (
        sample_labelled_examples(
            corpus_df, make_labels_df(spark, [1] * 200), 500
        ).count()
        == 101
    )
    assert (
        sample_labelled_examples(
            corpus_df, make_labels_df(spark, [1] * 100), 10
        ).count()
        == 10
    )


def test_calibration_pools_adjacent_violators(spark):
    examples = [(0.2, 0), (0.4, 1), (0.5, 0), (0.6, 0), (0.8, 1)]
    calibration = Calibration.fit(
        spark.createDataFrame(examples, "raw double, label int")
    )
    raw_df = spark.createDataFrame([[0.1], [0.3], [0.45], [0.55], [0.9]], "raw double")
    scores = [score for (score,) in raw_df.select(calibration(col("raw"))).collect()]
    assert scores == pytest.approx([0, 1 / 6, 1 / 3, 1 / 3, 1], abs=0.001)
    assert scores[2] < scores[3]
