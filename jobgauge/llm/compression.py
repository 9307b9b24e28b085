"""Text quality classifier based on Zstandard dictionary compression.

Separate dictionaries are trained on good and bad text, and each text is compressed with both.
Compression is chunked so that a long text cannot act as its own dictionary and all parts of it
carry equal weight. The bytes saved by the good dictionaries relative to the bad ones, per byte of
text, are calibrated to a probability on held-out examples.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    median,
    octet_length,
    pmod,
    substring,
    tanh,
    try_divide,
    when,
)

from jobgauge.llm.batches import Kernel, map_texts
from jobgauge.llm.supervision import (
    Calibration,
    TextClassifier,
    sample_labelled_examples,
)
from jobgauge.session import materialize

CHUNK_BYTES = 1_024
COMPRESSION_LEVEL = 3

# Smoothing prior: add this many bytes at the median saving rate to stabilise short texts' scores.
_PRIOR_BYTES = 96

Dictionaries = Sequence[tuple[bytes, bytes]]


def fit_compression_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    chunks_per_label: int = 4_096,
    dictionary_pairs: int = 3,
    dictionary_bytes: int = 65_536,
) -> TextClassifier:
    """Train a classifier that separates good text (label 1) from bad text (label 0).

    Args:
        documents: DataFrame with ``doc_id`` and ``text``.
        labels: DataFrame with the ``doc_id`` and ``label`` of the training documents.
        max_examples: Maximum number of labelled documents to use; see
            ``supervision.sample_labelled_examples``. Three quarters are used to train the
            dictionaries and one quarter is held out for calibration.
        chunks_per_label: Maximum number of roughly 1 KB training chunks collected per label.
        dictionary_pairs: Number of pairs to average savings over, each trained on different chunks.
        dictionary_bytes: Size of each dictionary in bytes.

    Null labels and ids are ignored, and duplicate examples count once. If either label has no
    training text, every document is scored with the base rate of label 1. Otherwise null and empty
    texts get the lowest score, and long texts are compressed without truncation.
    """
    examples_df = sample_labelled_examples(documents, labels, max_examples)
    bad_chunks, good_chunks = _sample_training_chunks(
        examples_df.filter(col("fold") > 0), chunks_per_label
    )
    if not bad_chunks or not good_chunks:
        return TextClassifier.from_base_rate(examples_df)
    num_pairs = min(dictionary_pairs, len(bad_chunks), len(good_chunks))
    dictionaries = [
        (
            _train_dictionary(bad_chunks[i::num_pairs], dictionary_bytes),
            _train_dictionary(good_chunks[i::num_pairs], dictionary_bytes),
        )
        for i in range(num_pairs)
    ]

    def add_compression_features(df: DataFrame) -> DataFrame:
        size = coalesce(octet_length("text"), lit(0))
        return df.withColumns(
            {"saved": saved_bytes(col("text"), dictionaries), "size": size}
        )

    holdout_df = materialize(
        add_compression_features(examples_df.filter(col("fold") == 0)).drop("text")
    )
    median_rate = holdout_df.agg(median(try_divide("saved", "size"))).first()[0] or 0.0
    smoothed_rate = (col("saved") + median_rate * _PRIOR_BYTES) / (
        col("size") + _PRIOR_BYTES
    )
    raw_score = when(col("size") > 0, (1 + tanh(smoothed_rate)) / 2).otherwise(0.0)
    calibration = Calibration.fit(holdout_df.withColumn("raw", raw_score))
    return TextClassifier(
        lambda df: add_compression_features(df).withColumn("raw", raw_score),
        calibration,
    )


def saved_bytes(text: Column, dictionaries: Dictionaries) -> Column:
    """Return the compressed size with the bad dictionary minus the good, averaged over pairs."""

    def build_kernel() -> Kernel:
        zstd_dicts = [
            zstandard.ZstdCompressionDict(data)
            for pair in dictionaries
            for data in pair
        ]
        compressors = [
            zstandard.ZstdCompressor(COMPRESSION_LEVEL, zstd_dict, write_dict_id=False)
            for zstd_dict in zstd_dicts
        ]

        def compute_savings(texts: pa.Array) -> pa.Array:
            chunked_texts = [
                _split_into_chunks(text_bytes)
                for text_bytes in texts.cast(pa.binary()).to_pylist()
            ]
            compressed_sizes = np.array(
                [
                    [
                        sum(map(len, map(compressor.compress, chunks)))
                        for chunks in chunked_texts
                    ]
                    for compressor in compressors
                ]
            )
            return pa.array(
                (compressed_sizes[0::2] - compressed_sizes[1::2]).mean(axis=0)
            )

        return compute_savings

    return map_texts(text, build_kernel, "double")


def _split_into_chunks(data: bytes) -> list[bytes]:
    """Split ``data`` into the fewest near-equal chunks of at most ``CHUNK_BYTES`` each."""
    if not data:
        return []
    chunk_size = math.ceil(len(data) / math.ceil(len(data) / CHUNK_BYTES))
    return [
        data[start : start + chunk_size] for start in range(0, len(data), chunk_size)
    ]


def _sample_training_chunks(examples_df: DataFrame, limit: int) -> list[list[bytes]]:
    """Sample up to ``limit`` chunks per label, taking one chunk per text at a random offset."""
    text_bytes = col("text").cast("binary")
    start = (
        pmod("lot", greatest(length(text_bytes) - CHUNK_BYTES, lit(1))).cast("int") + 1
    )
    chunks_df = examples_df.filter(col("text") != "").select(
        "label", "lot", substring(text_bytes, start, CHUNK_BYTES).alias("chunk")
    )
    label_dfs = [
        chunks_df.filter(col("label") == label).orderBy("lot") for label in (0, 1)
    ]
    return [
        [bytes(row.chunk) for row in label_df.take(limit)] for label_df in label_dfs
    ]


def _train_dictionary(chunks: list[bytes], dictionary_bytes: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw text if there is too little data."""
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, chunks, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(chunks)[:dictionary_bytes]
