"""Column expressions shared by the corpus operators. All of them run natively in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    call_function,
    coalesce,
    lit,
    replace,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def split_on_whitespace(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    normalised = coalesce(text, lit(""))
    for whitespace_char in "\t\n\v\f\r":
        normalised = replace(normalised, lit(whitespace_char), lit(" "))
    return array_remove(split(normalised, " "), "")


def word_count(text: Column) -> Column:
    return size(split_on_whitespace(text)).cast("long")


def shingle_hashes(words: Column, shingle_size: int) -> Column:
    """Return a 64-bit hash of each shingle of ``shingle_size`` consecutive words, in text order."""

    def hash_all_shingles(tokens: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return xxhash64(*[tokens[start + offset] for offset in range(shingle_size)])

        hashes = transform(sequence(lit(0), size(tokens) - shingle_size), hash_shingle)
        return when(size(tokens) >= shingle_size, hashes).otherwise(array())

    return bind_once(words, hash_all_shingles)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that is exact over the full range of a long."""
    return call_function("div", dividend, lit(divisor))
