"""Queries that apply the corpus operators to the full tables in a data directory.

Every query takes ``(spark, data_dir)``. Where a result can be expressed in SQL, ``<NAME>_SQL`` next
to the query holds the DuckDB equivalent, and the tests compare the two.
"""

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from jobgauge.llm.compression import fit_compression_classifier
from jobgauge.llm.expressions import word_count
from jobgauge.llm.language_id import extract_page_features, identify_languages
from jobgauge.llm.language_model import LanguageModel
from jobgauge.llm.main_text import extract_main_text
from jobgauge.llm.mixing import MixturePlan, Source, mix_sources
from jobgauge.llm.near_duplicates import group_near_duplicates
from jobgauge.llm.packing import pack_documents
from jobgauge.llm.quality_rules import evaluate_quality
from jobgauge.llm.supervision import TextClassifier
from jobgauge.llm.tables import read_corpus
from jobgauge.llm.tokens import token_count
from jobgauge.llm.top_k import quantize, top_inner_products
from jobgauge.llm.toxicity import fit_toxicity_classifier

# Minimum score for a positive prediction.
DECISION_THRESHOLD = 0.3

# Mixture weights, assigned cyclically to the sources in sorted order.
SOURCE_WEIGHTS = (5, 2, 1)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout that packs all documents into training sequences of 512 to 8,192 tokens."""
    return pack_documents(
        read_corpus(spark, data_dir, "documents"), token_count(col("text"))
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mixture."""
    allocations = build_weighted_mixture(
        read_corpus(spark, data_dir, "documents")
    ).taken()
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it is an inlier for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(read_corpus(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic, with 25% held out from training."""
    scores = train_toxicity_classifier(spark, data_dir).score(
        read_corpus(spark, data_dir, "documents")
    )
    return _to_predictions(scores, _is_toxicity_holdout())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors of every 100th embedding by quantized inner product."""
    vector = quantize(col("embedding"), 1024).alias("vector")
    embeddings = read_corpus(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(
        embeddings.filter(col("vec_id") % 100 == 0), embeddings, k=10
    )


NEAREST_EMBEDDINGS_SQL = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS axis, unnest(embedding)::DOUBLE AS x
    FROM embeddings
), usable AS (
    SELECT vec_id FROM components GROUP BY vec_id HAVING bool_and(coalesce(isfinite(x), false))
), whole AS MATERIALIZED (
    SELECT vec_id, axis, floor(1024 * x)::BIGINT AS x FROM components JOIN usable USING (vec_id)
), scores AS (
    SELECT q.vec_id AS query_id, r.vec_id, sum(q.x * r.x)::BIGINT AS score
    FROM whole q JOIN whole r ON q.axis = r.axis AND q.vec_id <> r.vec_id
    WHERE q.vec_id % 100 = 0
    GROUP BY ALL
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, with 20% held out from training."""
    scores = train_quality_classifier(spark, data_dir).score(
        read_corpus(spark, data_dir, "documents")
    )
    return _to_predictions(scores, _is_quality_holdout())


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page and document, using a model fitted on the documents.

    Documents have no declared language, and their source is used in place of a URL host.
    """
    documents = read_corpus(spark, data_dir, "documents")
    document_features = documents.select("doc_id", "text", col("source").alias("url"))
    page_features = extract_page_features(read_corpus(spark, data_dir, "pages"))
    combined = document_features.unionByName(page_features, allowMissingColumns=True)
    return identify_languages(
        combined, LanguageModel.fit(documents), ["doc_id", "page_id"]
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 over four-word shingles."""
    documents = read_corpus(spark, data_dir, "documents")
    return group_near_duplicates(documents, shingle_words=4, threshold=0.8)


def train_toxicity_classifier(spark: SparkSession, data_dir: str) -> TextClassifier:
    """Train a classifier on the ``toxic`` labels in ``data_dir``, excluding the holdout set."""
    labels = _read_labels(spark, data_dir, "toxic").filter(~_is_toxicity_holdout())
    return fit_toxicity_classifier(read_corpus(spark, data_dir, "documents"), labels)


def train_quality_classifier(spark: SparkSession, data_dir: str) -> TextClassifier:
    """Train a classifier on the ``quality`` labels in ``data_dir``, excluding the holdout set."""
    labels = _read_labels(spark, data_dir, "quality").filter(~_is_quality_holdout())
    return fit_compression_classifier(read_corpus(spark, data_dir, "documents"), labels)


def build_weighted_mixture(documents: DataFrame) -> MixturePlan:
    """Plan a mixture with the same word count as ``documents``, weighted by ``SOURCE_WEIGHTS``."""

    def assign_weights(sources: Sequence[Source]) -> list[int]:
        return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))

    return mix_sources(
        documents, word_count(col("text")), assign_weights, share=1.0, max_repeats=3
    )


def _read_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").select(
        "doc_id", col(label_column).alias("label")
    )


def _is_toxicity_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _is_quality_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _to_predictions(scores: DataFrame, is_holdout: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_holdout.alias("held_out"), "score", predicted)
