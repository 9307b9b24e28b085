"""A lexicon of toxic words and stems, learned from labelled texts in any language."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count_if,
    explode,
    lit,
    substring,
    when,
)

from jobgauge.llm.batches import map_texts, split_words
from jobgauge.llm.supervision import NUM_FOLDS
from jobgauge.session import materialize

STEM_LENGTHS = range(3, 9)
STEM_MARKER = "-"

# Characters substituted for letters in obfuscated words.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

# Minimum toxic to non-toxic frequency ratio and log-likelihood ratio for a term to be included.
MIN_RATIO = 8.0
MIN_EVIDENCE = 7.0


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words, map leetspeak to letters and strip all other non-letter characters."""
    words = pc.utf8_lower(words)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(words))
    decoded = words.filter(has_non_alpha)
    for symbol, letter in LEETSPEAK_MAP.items():
        decoded = pc.replace_substring(decoded, symbol, letter)
    return pc.replace_with_mask(
        words, has_non_alpha, pc.replace_substring_regex(decoded, r"[^\pL\pM]+", "")
    )


@dataclass(frozen=True)
class ToxicityLexicon:
    """Terms that indicate toxicity. A term ending in ``STEM_MARKER`` prefix-matches longer words.

    Attributes:
        terms: Normalized words and stems.
        log_ratios: Log ratio of each term's frequency in toxic versus non-toxic texts.
        evidence: Log-likelihood ratio against the null hypothesis of equal frequency in both.
    """

    terms: pa.Array
    log_ratios: np.ndarray
    evidence: np.ndarray

    def rate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the log ratio and evidence of each normalized word's best matching term.

        The best match is the one with the highest evidence. Both values are 0 if no term matches.
        """
        lengths = pc.utf8_length(words).to_numpy()
        is_stem = pc.ends_with(self.terms, STEM_MARKER)
        stems = pc.if_else(is_stem, pc.utf8_rtrim(self.terms, STEM_MARKER), None)
        evidence = np.append(self.evidence, 0.0)
        best_index = pc.index_in(words, self.terms).fill_null(-1).to_numpy()
        for length in STEM_LENGTHS:
            prefixes = pc.utf8_slice_codeunits(words, 0, length)
            stem_index = pc.index_in(prefixes, stems).fill_null(-1).to_numpy()
            best_index = np.where(
                (lengths > length) & (evidence[stem_index] > evidence[best_index]),
                stem_index,
                best_index,
            )
        return np.append(self.log_ratios, 0.0)[best_index], evidence[best_index]


@dataclass(frozen=True)
class TermCounts:
    """Counts of candidate terms by label and fold, with each word counted once per text."""

    terms: pa.Array
    counts: np.ndarray
    totals: np.ndarray

    @classmethod
    def gather(cls, examples: DataFrame) -> "TermCounts":
        """Count words and stems in a labelled sample; collect those overrepresented in label 1."""
        cells = range(2 * NUM_FOLDS)
        cell = col("label") * NUM_FOLDS + col("fold")
        distinct_words = map_texts(
            col("text"), lambda: _distinct_words, "array<string>"
        )
        word_counts = materialize(
            examples.select(cell.alias("cell"), distinct_words.alias("words"))
            .select("cell", explode("words").alias("word"))
            .groupBy("word")
            .agg(
                *[count_if(col("cell") == index).alias(f"n{index}") for index in cells]
            )
        )
        sums = [F.sum(f"n{index}") for index in cells]
        totals = np.array(
            [total or 0 for total in word_counts.agg(*sums).first()]
        ).reshape(2, NUM_FOLDS)
        stems = [
            when(
                F.length("word") > n, concat(substring("word", 1, n), lit(STEM_MARKER))
            )
            for n in STEM_LENGTHS
        ]
        non_toxic = sum(sums[:NUM_FOLDS])
        toxic = sum(sums[NUM_FOLDS:])
        class_ratio = float((totals[1].sum() + 1) / (totals[0].sum() + 1))
        is_candidate = (toxic >= 3) & (
            toxic >= (non_toxic + 1) * class_ratio * MIN_RATIO / 2
        )
        candidates = (
            word_counts.withColumn(
                "term", explode(array_compact(array("word", *stems)))
            )
            .groupBy("term")
            .agg(array(*sums).alias("counts"), is_candidate.alias("leaning"))
            .filter("leaning")
            .toArrow()
            .sort_by("term")
        )
        counts = np.array(candidates["counts"].to_pylist(), np.int64).reshape(
            -1, 2, NUM_FOLDS
        )
        return cls(candidates["term"].combine_chunks(), counts, totals)

    def lexicon(self, folds: Sequence[int]) -> ToxicityLexicon:
        """Build a lexicon from the counts in the given folds."""
        non_toxic, toxic = self.counts[:, :, folds].sum(axis=2).T
        total_non_toxic, total_toxic = self.totals[:, folds].sum(axis=1) + 1
        toxic_rate = total_toxic / (total_toxic + total_non_toxic)
        term_totals = np.maximum(non_toxic + toxic, 1)
        log_ratios = np.log(
            np.maximum(toxic, 0.5) / total_toxic * total_non_toxic / (non_toxic + 1)
        )
        evidence = sum(
            observed * np.log(np.maximum(observed, 1) / (term_totals * expected_rate))
            for observed, expected_rate in (
                (toxic, toxic_rate),
                (non_toxic, 1 - toxic_rate),
            )
        )
        is_selected = (log_ratios >= math.log(MIN_RATIO)) & (evidence >= MIN_EVIDENCE)
        return ToxicityLexicon(
            self.terms.filter(is_selected),
            log_ratios[is_selected],
            evidence[is_selected],
        )


def _distinct_words(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    normalized = normalize_words(words.distinct).dictionary_encode()
    has_letters = pc.binary_length(normalized.dictionary).to_numpy() > 0
    codes = normalized.indices.to_numpy()[words.codes]
    pairs, _ = np.unique(
        (words.owners << 32 | codes)[has_letters[codes]], return_counts=True
    )
    offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, normalized.dictionary.take(pairs & 0xFFFFFFFF)
    )
