"""Whole-word, case-insensitive matching of many aliases at once.

An alias is a regular expression in which ``\\s`` matches any Unicode whitespace. A match must not
be directly preceded or followed by a letter, number or underscore.
"""

import re
from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, regexp_count, transform
from pyspark.sql.types import ArrayType

from jobgauge.functions.kernels.aliases import Alias, count_mentions, find_labels
from jobgauge.functions.kernels.markup import NON_STANDARD_WHITESPACE
from jobgauge.functions.literals import typed_literal
from jobgauge.functions.text import apply_arrow_kernel
from jobgauge.schemas import LONG, TEXT, struct

_LABELS_TYPE = ArrayType(TEXT)
_MENTIONS_TYPE = ArrayType(struct(number=LONG, mentions=LONG))

_MENTION_TEMPLATE = r"(?iu)(?<![\pL\pN_])(?:{})(?![\pL\pN_])"
_REQUIRED_PREFIX = re.compile(r"(?:\w(?![?*{]))*")
_ESCAPE = re.compile(r"\\.")
_ESCAPE_OR_CLASS = re.compile(r"\\.|\[\^?\]?(?:\\.|[^\]])*\]")


def matching_labels(
    text: Column, aliases_by_label: Mapping[str, Sequence[str]]
) -> Column:
    """Return the labels with an alias in ``text``, in mapping order; empty for null text."""
    labels = list(aliases_by_label)
    aliases = [
        compile_alias(alias) for group in aliases_by_label.values() for alias in group
    ]
    alias_label_ids = [
        label_id
        for label_id, group in enumerate(aliases_by_label.values())
        for _ in group
    ]
    if not aliases:
        return array().cast(_LABELS_TYPE)

    def find_batch_labels(texts: pa.Array) -> pa.Array:
        return find_labels(texts, aliases, alias_label_ids, labels)

    return apply_arrow_kernel(find_batch_labels, _LABELS_TYPE, text)


def alias_mentions(text: Column, aliases: Sequence[str]) -> Column:
    """Return the index (``number``) and match count (``mentions``) of each alias in ``text``."""
    compiled_aliases = [compile_alias(alias) for alias in aliases]
    if not compiled_aliases:
        return array().cast(_MENTIONS_TYPE)

    def count_batch_mentions(texts: pa.Array) -> pa.Array:
        return count_mentions(texts, compiled_aliases)

    # Counting regex matches requires lookaround, which the JVM's engine supports but RE2 does not.
    patterns = typed_literal(
        [_MENTION_TEMPLATE.format(widen_spaces(alias)) for alias in aliases],
        _LABELS_TYPE,
    )

    def fill_mention_count(match: Column) -> Column:
        match_count = regexp_count(text, patterns[match["number"]])
        return match.withField("mentions", coalesce(match["mentions"], match_count))

    return transform(
        apply_arrow_kernel(count_batch_mentions, _MENTIONS_TYPE, text),
        fill_mention_count,
    )


def whole_word_pattern(aliases: Sequence[str]) -> str:
    """Build a case-insensitive regex for words that fully match one of the aliases."""
    return f"(?i)^(?:{'|'.join(map(widen_spaces, aliases))})$"


def widen_spaces(alias: str) -> str:
    """Expand ``\\s`` to all Unicode whitespace, since by default it only matches ASCII."""
    whitespace = rf"{NON_STANDARD_WHITESPACE}\x20-\x20"

    def expand_token(token: re.Match) -> str:
        if token[0].startswith("["):
            return _ESCAPE.sub(
                lambda escape: whitespace if escape[0] == r"\s" else escape[0], token[0]
            )
        return f"[{whitespace}]" if token[0] == r"\s" else token[0]

    return _ESCAPE_OR_CLASS.sub(expand_token, alias)


def compile_alias(alias: str) -> Alias:
    """Validate an alias and extract the literal prefix that every match must start with."""
    stem = "" if "|" in alias else _REQUIRED_PREFIX.match(alias)[0]
    if stem and stem == alias:
        return Alias(stem, None)
    pattern = widen_spaces(alias)
    try:
        pc.match_substring_regex(pa.array([""]), pattern)
    except pa.ArrowInvalid as error:
        raise ValueError(
            f"alias {alias!r} is not a supported regular expression"
        ) from error
    return Alias(stem, pattern)
