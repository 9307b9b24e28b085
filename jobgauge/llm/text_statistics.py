"""Document-level text statistics for the quality rules, computed entirely in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from jobgauge.llm.expressions import bind_once, shingle_hashes, split_on_whitespace

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3


def compute_text_statistics(
    documents: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``passthrough_cols`` and the following counts for each ``text`` (all 0 for null).

    - ``n_words``: words delimited by ASCII whitespace.
    - ``word_chars``: code points in those words.
    - ``n_symbols`` and ``n_capitals``: characters in ``SYMBOLS`` and uppercase letters.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    tokenized = documents.select(
        struct(*passthrough_cols).alias("carried"),
        text.alias("text"),
        split_on_whitespace(text).alias("words"),
        lines.alias("lines"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": _count_characters(SYMBOLS),
        "n_capitals": _count_characters(r"\p{Lu}"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
    return tokenized.select("carried.*", *count_cols)


def _count_characters(char_class: str) -> Column:
    return length(regexp_replace("text", f"[^{char_class}]+", ""))


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated shingles in ``O(n log n)`` by sorting to make duplicates adjacent."""

    def find_duplicate_starts(sorted_shingles: Column) -> Column:
        def is_duplicate(shingle: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_shingles, index + offset)["hash"] for offset in (-1, 1)
            )
            return (shingle["hash"] == prev_hash) | (shingle["hash"] == next_hash)

        return sort_array(F.filter(sorted_shingles, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(lit(REPEAT_WINDOW), start - get(starts, index - 1))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, n: acc + n
        )

    shingles = transform(
        shingle_hashes(words, REPEAT_WINDOW),
        lambda shingle_hash, start: struct(
            shingle_hash.alias("hash"), start.alias("start")
        ),
    )
    return bind_once(
        bind_once(sort_array(shingles), find_duplicate_starts), count_covered_words
    )
