"""Text cleaning: HTML stripping, tokenization, normalisation and display labels."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    initcap,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    transform,
    trim,
)
from pyspark.sql.types import ArrayType, DataType

from jobgauge.functions.kernels.markup import (
    NON_STANDARD_WHITESPACE,
    TAG_PATTERN,
    strip_html,
)
from jobgauge.functions.kernels.words import word_lists
from jobgauge.schemas import LONG, TEXT, struct

_WHITESPACE_PATTERN = f"[ {NON_STANDARD_WHITESPACE}]+"
_AFTER_UNCASED = r"(?<=[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}])"


def apply_arrow_kernel(
    kernel: Callable[[pa.Array], pa.Array], return_type: DataType, text: Column
) -> Column:
    """Apply an Arrow kernel to a text column, exactly once per row.

    The UDF is marked non-deterministic only to stop the optimizer from duplicating it in every
    filter on its result.
    """
    return arrow_udf(kernel, return_type).asNondeterministic()(text)


def aggregate_batch_counts(
    texts_df: DataFrame,
    kernel: Callable[[pa.Array], pa.RecordBatch],
    key_cols: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Compute partial counts for each batch of the ``text`` column, then sum them by key.

    The kernel emits only one row per key per batch, regardless of how many words the texts have.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (kernel(batch["text"]) for batch in batches)

    schema = struct(**dict.fromkeys(key_cols, TEXT), **dict.fromkeys(count_cols, LONG))
    partial_counts_df = texts_df.select("text").mapInArrow(count_batches, schema)
    return partial_counts_df.groupBy(*key_cols).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )


def html_text(html: Column) -> Column:
    """Extract plain text from HTML using regexes only. HTML entities are not decoded."""
    return apply_arrow_kernel(strip_html, TEXT, html)


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of letters, numbers and underscores."""
    return apply_arrow_kernel(word_lists, ArrayType(TEXT), text)


def strip_tags(text: Column) -> Column:
    """Replace each markup tag with a space."""
    return regexp_replace(text, TAG_PATTERN, " ")


def tidy(text: Column) -> Column:
    """Lowercase, collapse whitespace and trim; null if the result is empty."""
    return nullif(trim(regexp_replace(lower(text), _WHITESPACE_PATTERN, " ")), lit(""))


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(text, rf"\A{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}\z", "")


def title_case(text: Column) -> Column:
    """Capitalise each run of cased letters, so that ``bi/etl`` becomes ``Bi/Etl``."""
    return array_join(transform(split(text, _AFTER_UNCASED), initcap), "")
