"""Tokenization and per-batch word counts for Arrow batches of text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NON_WORD_PATTERN = r"[^\p{L}\p{N}_]"

# Up to this many non-ASCII letters, listing them is cheaper than using the Unicode classes.
_MAX_ALPHABET_SIZE = 500


class EncodedWords(NamedTuple):
    """A batch's dictionary-encoded words in text order: word ``i`` is ``spellings[codes[i]]``."""

    rows: np.ndarray
    codes: np.ndarray
    spellings: pa.Array


class TokenizedBatch:
    """A batch of texts tokenized into lowercase runs of letters, numbers and underscores.

    Texts are first split on ASCII whitespace, which is cheap. Unicode-aware processing then runs
    once per distinct chunk rather than once per occurrence.
    """

    def __init__(self, texts: pa.Array):
        chunks = pc.ascii_split_whitespace(texts)
        encoded_chunks = chunks.flatten().dictionary_encode()
        chunk_tokens = pc.split_pattern_regex(
            encoded_chunks.dictionary, NON_WORD_PATTERN + "+"
        )
        encoded_words = pc.utf8_lower(chunk_tokens.flatten()).dictionary_encode()
        self._chunk_rows = pc.list_parent_indices(chunks).to_numpy()
        self._chunk_codes = encoded_chunks.indices.to_numpy()
        self._pieces = chunk_tokens
        self._piece_codes = encoded_words.indices.to_numpy()
        self._separator = _build_separator_pattern(chunk_tokens.flatten())
        self.spellings = encoded_words.dictionary

    def words(self, vocab_mask: np.ndarray | bool = True) -> EncodedWords:
        """Return all word occurrences, optionally filtered by a boolean mask over ``spellings``."""
        token_mask = (vocab_mask & to_numpy_mask(pc.not_equal(self.spellings, "")))[
            self._piece_codes
        ]
        chunk_indices = pc.list_parent_indices(self._pieces).to_numpy()[token_mask]
        codes_per_chunk = group_by_row(
            chunk_indices, pa.array(self._piece_codes[token_mask]), len(self._pieces)
        )
        lengths = codes_per_chunk.value_lengths().to_numpy()[self._chunk_codes]
        non_empty = np.flatnonzero(lengths)
        codes = codes_per_chunk.take(self._chunk_codes[non_empty]).flatten().to_numpy()
        return EncodedWords(
            self._chunk_rows[non_empty].repeat(lengths[non_empty]),
            codes,
            self.spellings,
        )

    def between_words(self, pattern: str) -> str:
        """Make ``pattern`` case-insensitive and wrap it in word boundaries valid for this batch."""
        return f"(?:^|{self._separator})(?i:{pattern})(?:$|{self._separator})"


def word_lists(texts: pa.Array) -> pa.Array:
    """Tokenize each text into an ordered list of words."""
    rows, codes, vocab = TokenizedBatch(texts).words()
    return group_by_row(rows, vocab.take(codes), len(texts))


def count_document_frequencies(texts: pa.Array) -> pa.RecordBatch:
    """Count the texts that contain each word in the batch."""
    words = TokenizedBatch(texts).words()
    return pa.record_batch(
        [words.spellings, _document_frequencies(words)], ["word", "texts"]
    )


def count_neighbours(
    texts: pa.Array, anchor_pattern: str, reach: int
) -> pa.RecordBatch:
    """Count the texts with each non-anchor word, overall and within ``reach`` of an anchor."""
    rows, codes, vocab = words = TokenizedBatch(texts).words()
    anchor_mask = pc.match_substring_regex(vocab, anchor_pattern)
    is_anchor = to_numpy_mask(anchor_mask)[codes]
    is_near_anchor = np.zeros(len(codes), bool)
    for offset in range(1, reach + 1):
        same_text = rows[offset:] == rows[:-offset]
        is_near_anchor[offset:] |= same_text & is_anchor[:-offset]
        is_near_anchor[:-offset] |= same_text & is_anchor[offset:]
    neighbours = EncodedWords(rows[is_near_anchor], codes[is_near_anchor], vocab)
    columns = [vocab, _document_frequencies(words), _document_frequencies(neighbours)]
    return pa.record_batch(columns, ["word", "texts", "near_texts"]).filter(
        pc.invert(anchor_mask)
    )


def count_cooccurrences(words: EncodedWords, reach: int) -> pa.RecordBatch:
    """Count the ordered word pairs that occur at most ``reach`` words apart in the same text."""
    rows, codes, vocab = words
    vocab_size = np.int64(len(vocab))
    pair_keys = []
    for offset in range(1, reach + 1):
        same_text = rows[offset:] == rows[:-offset]
        left_codes = codes[:-offset][same_text]
        right_codes = codes[offset:][same_text]
        pair_keys.append(left_codes * vocab_size + right_codes)
    unique_keys, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    columns = [
        vocab.take(unique_keys // vocab_size),
        vocab.take(unique_keys % vocab_size),
        counts,
    ]
    return pa.record_batch(columns, ["earlier", "later", "times"])


def group_by_row(row_indices: np.ndarray, values: pa.Array, num_rows: int) -> pa.Array:
    """Group ``values`` into one list per row. ``row_indices`` must be sorted."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.fill_null(False).to_numpy(zero_copy_only=False)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate non-negative integers by sorting, which beats hashing on large arrays."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


def _document_frequencies(words: EncodedWords) -> np.ndarray:
    vocab_size = len(words.spellings)
    return np.bincount(
        sorted_distinct(words.rows * vocab_size + words.codes) % vocab_size,
        minlength=vocab_size,
    )


def _build_separator_pattern(words: pa.Array) -> str:
    """Build a regex character class that matches any separator between these words."""
    non_ascii_words = words.filter(pc.invert(pc.string_is_ascii(words))).cast(
        pa.string()
    )
    (joined,) = pc.binary_join(
        pa.ListArray.from_arrays([0, len(non_ascii_words)], non_ascii_words), ""
    )
    letters = set(joined.as_py())
    return (
        rf"[^\w{''.join(letters)}]"
        if len(letters) <= _MAX_ALPHABET_SIZE
        else NON_WORD_PATTERN
    )
