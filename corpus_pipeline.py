"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with the
documents and labels used to train the classifiers. All stages but the last return the ``documents``
schema and drop any extra columns. Every stage returns an empty output for an empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobgauge.llm import queries
from jobgauge.llm.near_duplicates import drop_near_duplicates
from jobgauge.llm.packing import pack_documents
from jobgauge.llm.tables import get_column_names, read_corpus
from jobgauge.llm.tokens import token_count
from jobgauge.session import new_scratch_location

COLUMNS = get_column_names("documents")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text the boosted-tree model classifies as toxic. Null is scored as empty."""
    classifier = queries.train_toxicity_classifier(spark, sf_dir)
    return classifier.filter(
        docs.select(COLUMNS), lambda score: score < queries.DECISION_THRESHOLD
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality texts. The compression classifier scores each row alone."""
    classifier = queries.train_quality_classifier(spark, sf_dir)
    return classifier.filter(
        docs.select(COLUMNS), lambda score: score >= queries.DECISION_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Rows with no words or a null id are never treated as duplicates and are kept, as are dissimilar
    texts that share an id. Rows with the same id and text count as one.
    """
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the target weight of each source.

    A document appears up to three times and keeps its id. A null source forms its own group,
    documents with no words are dropped, and rows with the same id and source are sampled together.
    """
    documents = docs.select(COLUMNS)
    return queries.build_weighted_mixture(documents).whole_documents(documents)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including duplicates, into sequences. Null and empty texts have no tokens."""
    return pack_documents(docs, token_count(col("text")))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequence segments.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back, so
    losing an executor recomputes at most part of one stage.
    """
    location = new_scratch_location(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{location}/{name}")
        docs = spark.read.parquet(f"{location}/{name}")
    return docs
