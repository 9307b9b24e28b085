"""Toxicity classification using gradient-boosted trees on dense features, with isotonic calibration.

The features measure the density of terms from a learned lexicon, their proximity to second-person
words, and the rates of all-caps words, emphatic punctuation and obfuscated spelling. Training
features are cross-fitted: each example uses a lexicon learned from the other folds, so the trees
see the lexicon's out-of-sample behaviour. One fold is held out from the trees for calibration.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobgauge.llm.batches import (
    Kernel,
    to_list_array,
    iter_slices,
    map_texts,
    split_words,
)
from jobgauge.llm.lexicon import ToxicityLexicon, TermCounts, normalize_words
from jobgauge.llm.supervision import (
    NUM_FOLDS,
    Calibration,
    TextClassifier,
    sample_labelled_examples,
)
from jobgauge.session import materialize

# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your yours yourself yourselves youre u ur "
    "du dich dir dein deine euch euer "
    "tu toi ton ta tes vous votre "
    "tú ti tus usted ustedes vosotros"
).split()

# Word-level patterns: emphatic punctuation, punctuation runs, and digits or symbols between letters.
EMPHASIS_PATTERN = r"[!?]"
PUNCTUATION_RUN_PATTERN = r"[[:punct:]]{2}"
OBFUSCATION_PATTERN = r"[A-Za-z][0-9@$*#!_.]+[A-Za-z]"

# Pseudocount added to rate denominators so that a single word cannot dominate a short text.
PRIOR_WORDS = 100

_SECOND_PERSON_WINDOW = 5
_BURST_WINDOW = 100
_STRONG_RATIO = 30.0
_STRONG_EVIDENCE = 20.0
_EXAMPLES_PER_TASK = 20_000


def fit_toxicity_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    trees: int = 16,
    depth: int = 3,
) -> TextClassifier:
    """Train a binary classifier for toxic (label 1) versus non-toxic (label 0) text.

    Args:
        documents: ``doc_id`` and ``text``.
        labels: ``doc_id`` and ``label`` of the training documents.
        max_examples: Maximum number of examples; see ``supervision.sample_labelled_examples``.
        trees: Number of boosting iterations.
        depth: Maximum depth of each tree.

    Null labels and ids are ignored, and examples are deduplicated. If the training folds lack
    either class, every document gets the base rate of label 1. Null and empty texts are scored
    with all-zero features, and long texts are never truncated.
    """
    examples = sample_labelled_examples(documents, labels, max_examples)
    is_train = col("fold") > 0
    if examples.filter(is_train).select("label").distinct().count() < 2:
        return TextClassifier.from_base_rate(examples)

    term_counts = TermCounts.gather(examples)
    num_partitions = math.ceil(max_examples / _EXAMPLES_PER_TASK)
    featurized = (
        _cross_fit_features(examples, term_counts)
        .repartition(num_partitions)
        .sortWithinPartitions("lot")
    )
    featurized = materialize(
        featurized.withColumn("features", array_to_vector("features"))
    )
    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=0.3,
        maxBins=128,
        minInstancesPerNode=2,
        seed=0,
    )
    model = gbt.fit(featurized.filter(is_train))

    def add_raw_score(df: DataFrame) -> DataFrame:
        return model.transform(df).withColumn("raw", vector_to_array("probability")[1])

    lexicon = term_counts.lexicon(range(NUM_FOLDS))

    def build_kernel() -> Kernel:
        return lambda texts: _compute_feature_arrays(texts, lexicon)

    features = array_to_vector(
        map_texts(col("text"), build_kernel, "array<double>", 4 << 20)
    )
    calibration = Calibration.fit(add_raw_score(featurized.filter(~is_train)))
    return TextClassifier(
        lambda df: add_raw_score(df.withColumn("features", features)), calibration
    )


def compute_dense_features(
    texts: pa.Array, lexicon: ToxicityLexicon
) -> dict[str, np.ndarray]:
    """Compute each text's features, keyed by name. Each distinct word is evaluated once per batch."""
    words = split_words(texts)
    normalized = normalize_words(words.distinct)
    smoothed_lengths = words.counts + PRIOR_WORDS

    def find_positions(mask: pa.Array | np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.asarray(mask)[words.codes])

    def sum_per_text(
        positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(words.owners[positions], weights, len(texts)).astype(float)

    def compute_rate(mask: pa.Array) -> np.ndarray:
        return sum_per_text(find_positions(mask)) / smoothed_lengths

    def count_nearby(
        positions: np.ndarray, targets: np.ndarray, radius: int
    ) -> np.ndarray:
        """For each position, count the ``targets`` within ``radius`` words in the same text."""
        offsets, target_offsets = (
            indices + (radius + 1) * words.owners[indices]
            for indices in (positions, targets)
        )
        return np.searchsorted(
            target_offsets, offsets + radius, "right"
        ) - np.searchsorted(target_offsets, offsets - radius)

    log_ratios, evidence = lexicon.rate(normalized)
    hits = find_positions(evidence > 0)
    hits_by_tier = {
        "listed": hits,
        "strong": find_positions(log_ratios >= math.log(_STRONG_RATIO)),
        "attested": find_positions(evidence >= _STRONG_EVIDENCE),
    }
    second_person_positions = find_positions(
        pc.is_in(normalized, pa.array(SECOND_PERSON_WORDS))
    )
    max_window_hits = np.zeros(len(texts))
    np.maximum.at(
        max_window_hits,
        words.owners[hits],
        count_nearby(hits, hits, _BURST_WINDOW // 2),
    )
    hits_near_second_person = sum_per_text(
        hits[count_nearby(hits, second_person_positions, _SECOND_PERSON_WINDOW) > 0]
    )
    return {
        "weighted_density": sum_per_text(hits, log_ratios[words.codes[hits]])
        / smoothed_lengths,
        **{
            f"{tier}_density": sum_per_text(positions) / smoothed_lengths
            for tier, positions in hits_by_tier.items()
        },
        **{
            f"{tier}_hits": sum_per_text(positions)
            for tier, positions in hits_by_tier.items()
        },
        "densest_passage": max_window_hits,
        "second_person_rate": sum_per_text(second_person_positions) / smoothed_lengths,
        "second_person_proximity": hits_near_second_person
        / np.maximum(sum_per_text(hits), 1),
        "capitals_rate": compute_rate(pc.utf8_is_upper(words.distinct)),
        "emphasis_rate": compute_rate(
            pc.match_substring_regex(words.distinct, EMPHASIS_PATTERN)
        ),
        "punctuation_run_rate": compute_rate(
            pc.match_substring_regex(words.distinct, PUNCTUATION_RUN_PATTERN)
        ),
        "obfuscation_rate": compute_rate(
            pc.match_substring_regex(words.distinct, OBFUSCATION_PATTERN)
        ),
        "log_words": np.log1p(words.counts),
    }


def _compute_feature_arrays(texts: pa.Array, lexicon: ToxicityLexicon) -> pa.Array:
    return to_list_array(
        np.column_stack(list(compute_dense_features(texts, lexicon).values()))
    )


def _cross_fit_features(examples: DataFrame, term_counts: TermCounts) -> DataFrame:
    """Compute out-of-fold ``features`` for each example, using a lexicon learned from the other folds."""
    folds = range(NUM_FOLDS)
    lexicons = [
        term_counts.lexicon([other for other in folds if other != fold])
        for fold in folds
    ]

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold in batch["fold"].unique().to_pylist():
                fold_rows = batch.filter(pc.equal(batch["fold"], fold))
                feature_arrays = [
                    _compute_feature_arrays(chunk, lexicons[fold])
                    for chunk in iter_slices(fold_rows["text"])
                ]
                output_batch = fold_rows.select(["lot", "label", "fold"])
                yield output_batch.append_column(
                    "features", pa.concat_arrays(feature_arrays)
                )

    return examples.mapInArrow(
        featurize, "lot long, label int, fold int, features array<double>"
    )
