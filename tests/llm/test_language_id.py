"""Tests for language identification. All pages and URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, isnull

from jobgauge.llm.language_id import extract_page_features, identify_languages
from jobgauge.llm.language_model import LanguageModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_corpus_df,
    with_conflicting_columns,
)

TRAINING_TEXTS = {
    "en": "the weather was fine and they walked through the fields with their children all day",
    "de": "das wetter war schön und sie gingen den ganzen tag mit ihren kindern durch die felder",
    "fr": "il faisait beau et ils ont marché dans les champs avec leurs enfants toute la journée",
}
HELD_OUT_TEXTS = {
    "en": "They all thought that the other children were in the field.",
    "de": "Die Kinder und ihre Eltern gingen durch den schönen Garten.",
    "fr": "Les enfants ont fait leurs devoirs dans la chambre avec tous les amis.",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        {"lang": lang.upper(), "text": text} for lang, text in TRAINING_TEXTS.items()
    ]
    rows += [{"lang": None, "text": "unlabelled"}, {"lang": "en", "text": None}]
    return LanguageModel.fit(
        with_conflicting_columns(make_corpus_df(spark, "documents", rows))
    )


def make_page(url, text="", declared=None):
    return {
        "url": url,
        "html": (f'<html lang="{declared}">' if declared else "") + f"<p>{text}",
    }


def predict_languages(spark, model, target_pages, background_pages=()):
    rows = [
        row | {"page_id": page_id} for page_id, row in enumerate(target_pages)
    ] + list(background_pages)
    features_df = extract_page_features(
        with_conflicting_columns(make_corpus_df(spark, "pages", rows))
    )
    predictions = identify_languages(
        features_df.selectExpr("*", "1 AS lang", "2 AS vote"), model
    ).collect()
    assert len(predictions) == len(rows)
    return sorted(row for row in predictions if row.page_id is not None)


def test_each_signal_determines_language_when_others_are_absent(
    spark, model, as_at_scale
):
    crawl = [
        make_page("https://blatt.zeitung.example/a", HELD_OUT_TEXTS["de"], "de")
    ] * 40
    crawl += [
        make_page(f"http://site{i}.example/", HELD_OUT_TEXTS["en"], "en")
        for i in range(60)
    ]
    crawl += [
        make_page(f"http://lieu{i}.example/", HELD_OUT_TEXTS["fr"], "fr")
        for i in range(20)
    ]
    meta_tag_page = {"html": "<meta content='de' http-equiv='Content-Language'>"}
    cases = [
        (
            make_page(
                "https://blatt.zeitung.example/b", HELD_OUT_TEXTS["fr"] * 5, "en"
            ),
            "fr",
        ),
        (make_page("https://new.example/", declared="FR-ca"), "fr"),
        (meta_tag_page, "de"),
        (make_page("https://exemple.fr./"), "fr"),
        (make_page("HTTP://user@Blatt.Zeitung.example:8080/c"), "de"),
        (make_page("neu.zeitung.example/d"), "de"),
        (make_page("https://other.example/", declared="xx"), "en"),
        ({}, "en"),
    ]
    predictions = predict_languages(spark, model, [row for row, _ in cases], crawl)
    assert [row.lang for row in predictions] == [lang for _, lang in cases]
    assert [row.text_lang for row in predictions] == ["fr"] + [None] * 7
    assert predictions[4].host == "blatt.zeitung.example"
    assert predictions[4].probability > predictions[5].probability


def test_ignores_declared_language_shared_by_all_pages(spark, model):
    crawl = [make_page(None, HELD_OUT_TEXTS["de"], "en")] * 200 + [
        make_page(None, HELD_OUT_TEXTS["en"], "en")
    ] * 20
    assert (
        predict_languages(spark, model, [make_page(None, declared="en")], crawl)[0].lang
        == "de"
    )


def test_prior_is_smoothed_hierarchically(spark, model):
    crawl = [make_page("http://a.b.example/", HELD_OUT_TEXTS["de"] * 20)] * 5
    expected = (5 + 1) / (5 + 3)
    for _ in ("suffix", "domain", "host"):
        expected = (5 + 10 * expected) / (5 + 10)
    (prediction,) = predict_languages(
        spark, model, [make_page("http://a.b.example/")], crawl
    )
    assert (prediction.lang, prediction.probability) == ("de", pytest.approx(expected))


def test_likelihoods_do_not_depend_on_neighbouring_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, *HELD_OUT_TEXTS.values(), *reversed(EDGE_CASE_TEXTS)]
    log_likelihoods = model.log_likelihoods(col("text")).alias("logs")
    df = documents(spark, texts).select("text", log_likelihoods)
    assert df.distinct().count() == len(set(texts))
    assert df.filter(isnull("text")).first().logs == [0, 0, 0]


def test_handles_ties_and_empty_model(spark, model):
    (tied_prediction,) = predict_languages(spark, model, [{}])
    assert (tied_prediction.lang, tied_prediction.probability) == (
        "de",
        pytest.approx(1 / 3),
    )
    empty_model = LanguageModel.fit(documents(spark, []))
    assert (
        predict_languages(spark, empty_model, [make_page("::", "text")])[0].lang
        == "und"
    )
