"""End-to-end tests for the corpus queries and pipeline on full sample tables and empty tables."""

import html
import re
import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from jobgauge.llm import queries
from jobgauge.llm.tables import read_corpus
from jobgauge.llm.tokens import build_encoding, read_ranks
from jobgauge.session import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.llm.test_quality_rules import counted_by_hand
from tests.tables import read_rows


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    text_by_id = {row["doc_id"]: row["text"] for row in read_rows(folder, "documents")}
    return [text_by_id[doc_id] for doc_id in range(len(text_by_id))]


@pytest.fixture(scope="module")
def marks(folder):
    return {row["doc_id"]: row for row in read_rows(folder, "labels")}


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"))


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_sequences,
        queries.page_main_texts,
        queries.source_mixture,
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.nearest_embeddings,
        queries.quality_scores,
        queries.text_languages,
        queries.near_duplicate_groups,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_nearest_embeddings_match_reference_sql(spark, folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert expected
    assert_same_rows(queries.nearest_embeddings(spark, folder).collect(), expected)


def test_near_duplicate_groups_match_brute_force(spark, folder, texts):
    results = queries.near_duplicate_groups(spark, folder).collect()
    assert sorted(map(tuple, results)) == brute_force_near_duplicates(texts, 4)


def test_main_texts_match_article_elements(spark, folder):
    pages = {row["page_id"]: row["html"] for row in read_rows(folder, "pages")}
    articles = {
        page_id: re.search("(?s)<article>.*</article>", page)[0]
        for page_id, page in pages.items()
    }
    assert dict(
        queries.page_main_texts(spark, folder).select("page_id", "text").collect()
    ) == {
        page_id: " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for page_id, article in articles.items()
    }


def test_detects_language_of_pages_and_unlabelled_documents(spark, folder, tmp_path):
    docs = read_rows(folder, "documents")
    pages = read_rows(folder, "pages")
    expected_langs = {row["doc_id"]: row.pop("lang") for row in docs[::2]}
    half_labelled_dir = write_corpus(spark, tmp_path, documents=docs, pages=pages)
    results = queries.text_languages(spark, half_labelled_dir).collect()
    assert len(results) == len(docs) + len(pages)
    assert sum(
        row.lang == row.text_lang == row.declared for row in results
    ) >= 0.98 * len(pages)
    assert sum(
        row.lang == expected_langs.get(row.doc_id) for row in results
    ) >= 0.96 * len(expected_langs)


def test_source_mixture_meets_targets(spark, folder, texts):
    results = sorted(queries.source_mixture(spark, folder).collect())
    assert [row.size for row in results] == [len(words(text)) for text in texts]
    assert all(0 <= row.taken <= 3 * row.size for row in results)
    sampled_tokens = Counter()
    for row in results:
        sampled_tokens[row.source, row.target] += row.taken
    assert all(
        abs(actual - target) <= 128 for (_, target), actual in sampled_tokens.items()
    )


def test_quality_verdicts_match_labels(spark, folder, texts, marks):
    results = sorted(queries.quality_verdicts(spark, folder).collect())
    expected_counts = [
        (*stats[:3], *stats[5:]) for stats in map(counted_by_hand, texts)
    ]
    assert [tuple(row)[1:6] for row in results] == expected_counts
    evaluated_rows = [
        row for row in results if row.doc_id in marks and not row.base_failed
    ]
    assert sum(
        row.kept == marks[row.doc_id]["quality"] for row in evaluated_rows
    ) >= 0.98 * len(evaluated_rows)


@pytest.mark.parametrize(
    ("query", "label", "folds", "held_out"),
    [
        (queries.toxicity_scores, "toxic", 4, 2),
        (queries.quality_scores, "quality", 5, 0),
    ],
)
def test_held_out_accuracy(spark, folder, texts, marks, query, label, folds, held_out):
    results = sorted(query(spark, folder).collect())
    assert [row.held_out for row in results] == [
        zlib.crc32(str(doc_id).encode()) % folds == held_out
        for doc_id in range(len(texts))
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in results
    )
    held_out_rows = [row for row in results if row.held_out and row.doc_id in marks]
    confusion_matrix = Counter(
        (marks[row.doc_id][label], row.predicted) for row in held_out_rows
    )
    assert confusion_matrix[0, 0] + confusion_matrix[1, 1] >= 0.94 * len(held_out_rows)
    assert all(
        confusion_matrix[actual, actual] > 2 * confusion_matrix[actual, 1 - actual]
        for actual in (0, 1)
    )


def test_each_pipeline_stage_produces_expected_output(spark, folder, marks):
    input_df = read_corpus(spark, folder, "documents")
    edge_cases = [
        {"doc_id": -i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS, 1)
    ] + [{}]
    docs_df = input_df.union(input_df.filter("doc_id < 20")).union(
        make_corpus_df(spark, "documents", edge_cases)
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, with_conflicting_columns(docs_df), folder))
        stage_outputs[name] = docs_df.collect()

    def retention_rate(stage_name, **label_filter):
        matching_ids = {
            doc_id
            for doc_id, labels in marks.items()
            if label_filter.items() <= labels.items()
        }
        return len(
            matching_ids & {row.doc_id for row in stage_outputs[stage_name]}
        ) / len(matching_ids)

    assert retention_rate("toxicity", toxic=1) < 0.25
    assert retention_rate("quality", quality=0) < 0.1
    assert retention_rate("quality", quality=1, toxic=0) > 0.95

    dedup_input = sorted({(row.doc_id, row.text) for row in stage_outputs["quality"]})
    expected_groups = brute_force_near_duplicates([text for _, text in dedup_input], 5)
    expected_ids = [
        doc_id
        for (doc_id, _), (*_, is_kept) in zip(dedup_input, expected_groups)
        if is_kept
    ]
    assert (
        sorted(row.doc_id for row in stage_outputs["near_duplicates"]) == expected_ids
    )

    copy_counts = Counter(stage_outputs["mixing"])
    assert (
        set(copy_counts) < set(stage_outputs["near_duplicates"])
        and 1 < max(copy_counts.values()) <= 3
    )

    encode = build_encoding(read_ranks()).encode_ordinary
    packed_tokens = Counter()
    for chunk in stage_outputs["packing"]:
        packed_tokens[chunk.doc_id] += chunk.length
    assert packed_tokens == {
        row.doc_id: count * len(encode(row.text)) for row, count in copy_counts.items()
    }


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.source_mixture]
)
def test_results_are_unchanged_when_shuffle_output_is_lost_after_checkpoints(
    spark, folder, monkeypatch, query
):
    expected = query(spark, folder).collect()
    spark_env = spark._jsc.sc().env()
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_drop_shuffle_output(df):
        checkpointed_df = original_checkpoint(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_drop_shuffle_output)
    assert_same_rows(query(spark, folder).collect(), expected)
