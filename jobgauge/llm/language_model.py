"""Naive Bayes language model that scores texts using hashed byte n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from jobgauge.llm.batches import to_list_array, iter_slices, map_texts
from jobgauge.session import collect_bounded

NGRAM_ORDERS = (2, 4)
BUCKET_BITS = 16

# Weight of the uniform distribution interpolated with each language's n-gram frequencies.
_SMOOTHING = 0.02
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted ``languages`` and the log probability of each n-gram bucket per language."""

    languages: tuple[str, ...]
    log_shares: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, max_languages: int = 256) -> "LanguageModel":
        """Fit the model by counting ``text`` n-grams per ``lang``. Only counts are shuffled.

        Rows with a null language are skipped. Raises if there are more than ``max_languages``.
        """
        labelled = documents.select(lower("lang").alias("lang"), "text").dropna(
            subset="lang"
        )
        language_rows = collect_bounded(
            labelled.select("lang").distinct(), max_languages, "languages"
        )
        languages = tuple(sorted(name for (name,) in language_rows))
        shape = len(languages), 1 << BUCKET_BITS

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_counts = np.zeros(shape, np.int64)
            for batch in batches:
                for lang in batch["lang"].unique().to_pylist():
                    for chunk in iter_slices(
                        batch["text"].filter(pc.equal(batch["lang"], lang))
                    ):
                        for buckets in _ngram_buckets(chunk)[0]:
                            partition_counts[languages.index(lang)] += np.bincount(
                                buckets, minlength=shape[1]
                            )
            cells = np.flatnonzero(partition_counts)
            yield pa.record_batch({"cell": cells, "n": partition_counts.ravel()[cells]})

        cells = labelled.mapInArrow(count_ngrams, "cell long, n long").groupBy("cell")
        cell_totals = cells.agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(shape)
        counts.ravel()[cell_totals["cell"].to_numpy()] = cell_totals["n"].to_numpy()
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING / shape[1]
        return cls(languages, np.log(smoothed).astype(np.float32))

    def log_likelihoods(self, text: Column) -> Column:
        """Return the text's log-likelihood per language minus the maximum; all 0 without text.

        Each byte occurs in several n-grams, so the sums are divided by that number.
        """
        log_probs = self.log_shares

        def score(texts: pa.Array) -> pa.Array:
            buckets_by_order, boundaries = _ngram_buckets(texts)
            sums = np.zeros((len(texts), len(log_probs)))
            for lang_index, lang_log_probs in enumerate(log_probs):
                per_byte = sum(
                    lang_log_probs.take(buckets) for buckets in buckets_by_order
                )
                sums[:, lang_index] = np.add.reduceat(
                    per_byte, boundaries, dtype=float
                )[::2]
            sums[pc.binary_length(texts).to_numpy() == 0] = 0
            return to_list_array(
                (sums - sums.max(axis=1, keepdims=True)) / sum(NGRAM_ORDERS)
            )

        return map_texts(text, lambda: score, "array<double>")


def _ngram_buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each byte's n-gram hash bucket per order, and each text's start and stop offsets."""
    separator = b" " * max(NGRAM_ORDERS)
    encoded = pc.utf8_lower(texts).cast(pa.binary())
    data = np.frombuffer(separator.join([*encoded.to_pylist(), separator]), np.uint8)
    count = len(data) - len(separator)
    buckets_by_order = []
    ngrams = np.zeros(count, np.uint32)
    for order in range(1, max(NGRAM_ORDERS) + 1):
        ngrams = ngrams << 8 | data[order - 1 : order - 1 + count]
        if order in NGRAM_ORDERS:
            buckets_by_order.append(
                (ngrams * _HASH_MULTIPLIER >> (32 - BUCKET_BITS)).astype(np.intp)
            )
    sizes = pc.binary_length(encoded).to_numpy().astype(np.int64)
    stops = np.cumsum(sizes + len(separator)) - len(separator)
    return buckets_by_order, np.column_stack([stops - sizes, stops]).ravel()
