"""Helpers for running vectorised kernels over text in size-bounded slices on the executors."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20

Kernel = Callable[[pa.Array], pa.Array]


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: word ``i`` is ``distinct[codes[i]]`` in text ``owners[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace. A null text has no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    word_counts = (
        pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    )
    encoded = word_lists.flatten().dictionary_encode()
    row_indices = np.repeat(np.arange(len(texts)), word_counts)
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), row_indices, word_counts
    )


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_bytes``. Texts stay whole; nulls become empty."""
    texts = texts.fill_null("")
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // slice_bytes
    )
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(texts)]
    ):
        yield texts[start:stop]


def map_texts(
    text: Column,
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Map each text to one value using a kernel that ``kernel_factory`` builds once per task."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in batches:
            yield pa.concat_arrays(
                [kernel(text_slice) for text_slice in iter_slices(texts, slice_bytes)]
            )

    # Mark the UDF non-deterministic so the optimizer does not copy it into a filter and run it twice.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()(text)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )
