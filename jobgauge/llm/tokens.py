"""Tokenization and token counting with a published byte-level BPE vocabulary."""

import base64
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column

from jobgauge.llm.batches import Kernel, map_texts

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern used with the byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SEGMENT_CHARS = 16_384
_UP_TO_LAST_WORD = re.compile(r".+(?=\s\S)", re.DOTALL)


def read_ranks(ranks_file: str | None = None) -> dict[bytes, int]:
    """Read a ``.tiktoken`` rank file, defaulting to ``DEFAULT_RANKS_FILE`` in ``$TOKENIZER_DIR``."""
    path = (
        Path(ranks_file)
        if ranks_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    )
    entries = map(bytes.split, path.read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def token_count(text: Column, ranks_file: str | None = None) -> Column:
    """Count the tokens in ``text``, returning 0 for null. Only the driver needs the rank file.

    Long texts are encoded in segments split at word boundaries, which does not affect the tokens.
    A run of over 16,384 characters with no boundary is split anyway, as it would stall the tokenizer.
    """
    ranks = read_ranks(ranks_file)

    def build_kernel() -> Kernel:
        encode = build_encoding(ranks).encode_ordinary

        def count_tokens(document: str) -> int:
            return sum(len(encode(segment)) for segment in _iter_segments(document))

        return lambda texts: pa.array(map(count_tokens, texts.to_pylist()), pa.int64())

    return map_texts(text, build_kernel, "long")


def token_ids(text: Column, ranks_file: str | None = None) -> Column:
    """Return the ids of the tokens counted by :func:`token_count`, or an empty array for null."""
    ranks = read_ranks(ranks_file)

    def build_kernel() -> Kernel:
        encode = build_encoding(ranks).encode_ordinary

        def tokenize(document: str) -> list[int]:
            return list(chain.from_iterable(map(encode, _iter_segments(document))))

        return lambda texts: pa.array(
            map(tokenize, texts.to_pylist()), pa.list_(pa.int32())
        )

    return map_texts(text, build_kernel, "array<int>")


def _iter_segments(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > _SEGMENT_CHARS:
        boundary_match = _UP_TO_LAST_WORD.match(text, start, start + _SEGMENT_CHARS)
        stop = boundary_match.end() if boundary_match else start + _SEGMENT_CHARS
        yield text[start:stop]
        start = stop
    if text:
        yield text[start:]
