"""Multi-alias matching over a batch of texts in a single pass over its tokens."""

import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobgauge.functions.kernels.words import (
    TokenizedBatch,
    EncodedWords,
    to_numpy_mask,
    group_by_row,
    sorted_distinct,
)

_PREFIX_BYTES = 3


class Alias(NamedTuple):
    """A compiled alias.

    Every match starts with the literal prefix ``stem`` at the start of a word. ``pattern`` is the
    alias in RE2 syntax, or ``None`` if the stem is the entire alias.
    """

    stem: str
    pattern: str | None


def find_labels(
    texts: pa.Array,
    aliases: Sequence[Alias],
    alias_label_ids: Sequence[int],
    labels: Sequence[str],
) -> pa.Array:
    """Return each text's matching labels. ``alias_label_ids`` maps each alias to a label index."""
    rows_per_alias = _iter_matching_rows(texts, TokenizedBatch(texts), aliases)
    pair_keys = [
        rows * len(labels) + label_id
        for rows, label_id in zip(rows_per_alias, alias_label_ids)
    ]
    rows, label_ids = np.divmod(sorted_distinct(np.concatenate(pair_keys)), len(labels))
    return group_by_row(rows, pa.array(labels, pa.string()).take(label_ids), len(texts))


def count_mentions(texts: pa.Array, aliases: Sequence[Alias]) -> pa.Array:
    """Return each text's matching alias indices and mention counts (null for regex aliases)."""
    rows_per_alias = _iter_matching_rows(texts, TokenizedBatch(texts), aliases)
    pair_keys = [
        rows * len(aliases) + alias_id for alias_id, rows in enumerate(rows_per_alias)
    ]
    unique_keys, mention_counts = np.unique(
        np.concatenate(pair_keys), return_counts=True
    )
    rows, alias_ids = np.divmod(unique_keys, len(aliases))
    is_regex = np.array([alias.pattern is not None for alias in aliases])[alias_ids]
    fields = {
        "number": pa.array(alias_ids),
        "mentions": pa.array(mention_counts, mask=is_regex),
    }
    return group_by_row(
        rows, pa.StructArray.from_arrays(fields.values(), fields), len(texts)
    )


def merge_aliases(texts: pa.Array, replacements: Mapping[Alias, str]) -> EncodedWords:
    """Tokenize the texts, substituting each alias mention with its replacement word."""
    tokenized = TokenizedBatch(texts)
    regex_aliases = [alias for alias in replacements if alias.pattern]
    for alias, rows in zip(
        regex_aliases, _iter_matching_rows(texts, tokenized, regex_aliases)
    ):
        pattern, word = tokenized.between_words(alias.pattern), replacements[alias]
        rewritten = pc.replace_substring_regex(texts.take(rows), pattern, f" {word} ")
        texts = pc.replace_with_mask(
            texts, np.isin(np.arange(len(texts)), rows), rewritten
        )
    rows, codes, vocab = TokenizedBatch(texts).words()

    word_map = {
        key.stem.lower(): word for key, word in replacements.items() if not key.pattern
    }
    indices = pc.index_in(vocab, pa.array(list(word_map), vocab.type))
    mapped_vocab = pa.array(list(word_map.values()), vocab.type).take(indices)
    return EncodedWords(rows, codes, pc.coalesce(mapped_vocab, vocab))


def _iter_matching_rows(
    texts: pa.Array, tokenized: TokenizedBatch, aliases: Sequence[Alias]
) -> Iterator[np.ndarray]:
    """Yield the matching row indices per alias; a single-word alias repeats a row per mention.

    Single-word aliases are resolved by token lookup alone. For regex aliases, the lookup acts as a
    prefilter, so the regex only runs on the few texts that contain the stem.
    """
    folded_vocab = _fold_case(tokenized.spellings)
    stems = _fold_case(
        pa.array([alias.stem for alias in aliases], pa.string())
    ).to_pylist()
    candidate_codes = _find_prefix_matches(folded_vocab, stems)
    sorted_codes = candidate_codes[
        pc.sort_indices(folded_vocab.take(candidate_codes)).to_numpy()
    ]
    sorted_words = folded_vocab.take(sorted_codes).to_pylist()

    # Once sorted, the candidate words for an alias form a contiguous range.
    ranges = []
    rank_by_code = np.full(len(folded_vocab), -1)
    for alias, stem in zip(aliases, stems):
        upper_bound = stem + chr(sys.maxunicode) if stem and alias.pattern else stem
        start = bisect_left(sorted_words, stem)
        stop = bisect_right(sorted_words, upper_bound)
        ranges.append((start, stop))
        rank_by_code[sorted_codes[start:stop]] = np.arange(start, stop)
    rows, codes, _ = tokenized.words(rank_by_code >= 0)
    ranks = rank_by_code[codes]
    order = np.argsort(ranks)
    rows, ranks = rows[order], ranks[order]

    for alias, bounds in zip(aliases, ranges):
        matches = (
            rows[slice(*ranks.searchsorted(bounds))]
            if alias.stem
            else np.arange(len(texts))
        )
        if alias.pattern and len(matches):
            matches = sorted_distinct(matches)
            pattern = tokenized.between_words(alias.pattern)
            matches = matches[
                to_numpy_mask(pc.match_substring_regex(texts.take(matches), pattern))
            ]
        yield matches


def _find_prefix_matches(words: pa.Array, stems: Sequence[str]) -> np.ndarray:
    """Return the indices of words that start with the first ``_PREFIX_BYTES`` bytes of any stem."""
    stem_prefixes = {stem.encode()[:_PREFIX_BYTES] for stem in stems if stem}
    is_candidate = np.zeros(len(words), bool)
    for length in set(map(len, stem_prefixes)):
        word_prefixes = pc.binary_slice(words.cast(pa.binary()), 0, length)
        is_candidate |= to_numpy_mask(pc.is_in(word_prefixes, pa.array(stem_prefixes)))
    return np.flatnonzero(is_candidate)


def _fold_case(words: pa.Array) -> pa.Array:
    """Case-fold words. Uppercasing first also unifies letters that have two lowercase forms."""
    return pc.utf8_lower(pc.utf8_upper(words))
