"""Reconstruct conversation threads from quoted text using only DataFrame operations.

Lines that begin with ``>`` are quotes, and the number of markers is the quote level. Quoted
paragraphs are normalised, hashed and joined to the latest earlier message that contains them as
unquoted text. A message's parent is the best match at its shallowest quote level that has a match.
The first level resolves most messages. The rest fall back to deeper levels and to sentence-level
matching, in case a quote was trimmed to part of a paragraph.

The as-of join is implemented as a sort and produces one row per quote. Hot keys (very common
passages and very large conversations) are range-partitioned to avoid skew. Thread roots are
resolved by pointer jumping in a logarithmic number of iterations.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    explode_outer,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    nvl,
    regexp_extract,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_divide,
    when,
    xxhash64,
)

from jobgauge.llm.expressions import bind_once
from jobgauge.operators.ordering import (
    RANGE_PARTITION_COLUMN,
    range_partition,
    add_running_total,
)
from jobgauge.operators.skew import (
    find_hot_keys,
    is_hot_key,
    prefilter_by_keys,
    broadcast_or_salted_join,
)
from jobgauge.session import materialize

QUOTE_PREFIX_PATTERN = r"^[ \t]*>[ \t>]*"

# Matches the end of an attribution line ("On Monday, Kim wrote:") in English, German, French or Spanish.
ATTRIBUTION_PATTERN = (
    r"(?iu)(?:wrote|writes|schrieb[^:]{0,100}|a écrit|escribió)\s?:\s*$"
)

_PARAGRAPH, _SENTENCE = _GRAINS = range(2)


def link_quotations(messages: DataFrame, min_share: float = 0.25) -> DataFrame:
    """Group messages into conversations in reply order and strip their quotes.

    Args:
        messages: ``message_id``, ``sent_at`` (any orderable type), ``role`` and ``text``.
        min_share: Minimum fraction of a quote level's characters that must match a single message.

    Returns:
        One row per message: ``conversation_id`` (the root message's id), zero-based ``turn``,
        ``message_id``, ``parent_id``, ``quote_level`` (above 1 if the direct parent is missing and
        the message is linked to an earlier ancestor), ``depth`` in the reply tree, ``role``, and
        ``text`` without quotes, attribution lines or surrounding whitespace. Turns are ordered by
        depth and then by time, so every reply follows its parent.

    A message with no matching quote starts a new conversation. Null text is treated as empty. Null
    timestamps sort first, and ties are broken by id. Rows are deduplicated by id, keeping the
    earliest; null is treated like any other id. Empty input returns an empty result.
    """
    parsed = _deduplicate_messages(materialize(_parse_messages(messages)))
    with_quotes = parsed.filter(size("quotes") > 0)
    shallowest_quotes = _extract_quoted_passages(
        with_quotes.withColumn("quotes", F.slice("quotes", 1, 1)), _PARAGRAPH
    )
    parents = _resolve_parents(
        shallowest_quotes, _extract_authored_passages(parsed, _PARAGRAPH), min_share
    )

    unmatched_keys = parents.filter(isnull("parent")).select("at")
    if not unmatched_keys.isEmpty():
        unmatched = materialize(
            prefilter_by_keys(with_quotes, unmatched_keys, ["at"])
            .drop("text")
            .join(unmatched_keys, "at")
        )
        quoted = reduce(
            DataFrame.union,
            [_extract_quoted_passages(unmatched, grain) for grain in _GRAINS],
        )
        authored = reduce(
            DataFrame.union,
            [_extract_authored_passages(parsed, grain) for grain in _GRAINS],
        )
        parents = parents.union(
            _resolve_parents(
                quoted, prefilter_by_keys(authored, quoted, ["key"]), min_share
            )
        )

    links = parents.dropna(subset="parent")
    parent_ids = links.select(
        "at", col("parent.message_id").alias("parent_id"), "quote_level"
    )
    replies = _number_turns(_resolve_thread_roots(links)).join(parent_ids, "at")
    conversation_id = when(isnull("turn"), col("at.message_id")).otherwise(
        col("root_id")
    )
    return parsed.join(replies, "at", "left").select(
        conversation_id.alias("conversation_id"),
        coalesce("turn", lit(0)).alias("turn"),
        "at.message_id",
        "parent_id",
        "quote_level",
        coalesce("depth", lit(0)).alias("depth"),
        "role",
        "text",
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into a sort key ``at``, its unquoted ``text`` and its ``quotes`` by level."""

    def parse_line(line: Column) -> Column:
        def split_prefix(prefix: Column) -> Column:
            level = length(prefix) - length(replace(prefix, lit(">")))
            return struct(
                level.alias("level"), substr(line, length(prefix) + 1).alias("text")
            )

        return bind_once(regexp_extract(line, QUOTE_PREFIX_PATTERN, 0), split_prefix)

    def extract_level_text(level: Column) -> Column:
        """Join the lines at ``level``, collapsing each run of other lines into a paragraph break."""

        def mask_line(line: Column) -> Column:
            is_attribution = (level < element_at("levels", -1)) & line["text"].contains(
                ":"
            )
            is_attribution &= line["text"].rlike(ATTRIBUTION_PATTERN)
            return when((line["level"] == level) & ~is_attribution, line["text"])

        def join_lines(lines: Column) -> Column:
            collapsed = F.filter(
                lines, lambda line, i: isnotnull(nvl(line, get(lines, i - 1)))
            )
            return btrim(array_join(collapsed, "\n", ""), lit(string.whitespace))

        return bind_once(transform("lines", mask_line), join_lines)

    def build_quote(level: Column) -> Column:
        return struct(level.alias("level"), extract_level_text(level).alias("text"))

    body = replace(coalesce("text", lit("")), lit("\r\n"), lit("\n"))
    with_lines = messages.select(
        struct("sent_at", "message_id").alias("at"),
        "role",
        transform(split(body, "\n"), parse_line).alias("lines"),
    )
    levels = sort_array(array_distinct("lines.level"))
    quotes = transform(array_remove("levels", 0), build_quote)
    return with_lines.withColumn("levels", levels).select(
        "at",
        "role",
        extract_level_text(lit(0)).alias("text"),
        F.filter(quotes, lambda quote: quote["text"] != "").alias("quotes"),
        monotonically_increasing_id().alias("serial"),
    )


def _deduplicate_messages(parsed: DataFrame) -> DataFrame:
    """Keep the earliest row per message id, aggregating narrow columns to avoid shuffling text."""
    keyed = parsed.withColumn("identity", struct("at.message_id"))
    sort_key = struct("at", xxhash64("role", "text", "quotes"), "serial")
    aggregations = count("*").alias("rows"), min_by("serial", sort_key).alias(
        "earliest"
    )
    duplicates = materialize(
        keyed.groupBy("identity").agg(*aggregations).filter(col("rows") > 1)
    )
    if duplicates.isEmpty():
        return parsed
    joined = broadcast_or_salted_join(keyed, duplicates, ["identity"], "left", width=4)
    is_earliest = coalesce("earliest", "serial") == col("serial")
    return materialize(joined.filter(is_earliest).select(*parsed.columns))


def _normalize_paragraphs(text: Column) -> Column:
    """Split text into lowercase paragraphs without whitespace, so rewrapped quotes still match."""
    normalized = lower(text)
    for whitespace_char in " \t\r\xa0":
        normalized = replace(normalized, lit(whitespace_char))
    paragraphs = transform(
        split(normalized, "\n\n"), lambda paragraph: replace(paragraph, lit("\n"))
    )
    return array_remove(paragraphs, "")


def _split_passages(text: Column, grain: int) -> Column:
    if grain == _PARAGRAPH:
        return _normalize_paragraphs(text)
    sentences = transform(
        _normalize_paragraphs(text), lambda paragraph: split(paragraph, "[.!?]+")
    )
    return array_remove(flatten(sentences), "")


def _extract_authored_passages(parsed: DataFrame, grain: int) -> DataFrame:
    """Return the hashed join ``key`` of each distinct passage in a message's unquoted text."""
    keys = transform(
        _split_passages(col("text"), grain),
        lambda passage: xxhash64(lit(grain), passage),
    )
    exploded = parsed.select("at", explode_outer(array_distinct(keys)).alias("key"))
    return exploded.dropna(subset="key")


def _extract_quoted_passages(parsed: DataFrame, grain: int) -> DataFrame:
    """Return each quoted passage's join ``key`` and its ``share`` of its quote level's characters.

    A level with no passages produces a single row that matches nothing.
    """
    levels = parsed.select("at", inline("quotes"))
    levels = levels.select(
        "at", "level", _split_passages(col("text"), grain).alias("passages")
    )
    with_totals = levels.withColumn("total", length(concat_ws("", "passages")))
    return with_totals.withColumn("passage", explode_outer("passages")).select(
        "at",
        col("level").alias("quote_level"),
        lit(grain).alias("grain"),
        xxhash64(lit(grain), "passage").alias("key"),
        try_divide(length("passage"), "total").alias("share"),
    )


def _resolve_parents(
    quoted: DataFrame, authored: DataFrame, min_share: float
) -> DataFrame:
    """Return one row per quoting message with its ``parent``, or null if no candidate qualifies.

    Candidates are ranked by shallowest quote level, then largest share, then latest message.
    """
    originals = authored.withColumn("own", lit(True))
    events = quoted.withColumn("own", lit(False)).unionByName(
        originals, allowMissingColumns=True
    )
    candidates = (
        _with_last_author(materialize(events))
        .filter(~col("own"))
        .repartition("at")
        .groupBy("at", "quote_level", "grain", "author")
        .agg(F.round(F.sum("share"), 9).alias("share"))
        .withColumn("parent", when(col("share") >= min_share, col("author")))
    )
    priority = struct(isnotnull("parent"), -col("quote_level"), "share", "parent")
    best_match = max_by(struct("quote_level", "parent"), priority).alias("best")
    return materialize(candidates.groupBy("at").agg(best_match).select("at", "best.*"))


def _with_last_author(events: DataFrame) -> DataFrame:
    """Add ``author``: the latest message so far that contains the row's passage as unquoted text."""
    # A message's quotes sort before its unquoted text, which prevents self-matches.
    order_by = ["at", "own"]
    authored_at = when(col("own"), col("at"))

    def last_author_over(*partition_keys: str) -> Column:
        return F.max(authored_at).over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )

    hot_keys = find_hot_keys(events, ["key"])
    non_skewed = events.filter(~is_hot_key(hot_keys, ["key"])).withColumn(
        "author", last_author_over("key")
    )
    if not hot_keys:
        return non_skewed

    skewed = range_partition(
        events.filter(is_hot_key(hot_keys, ["key"])), ["key", *order_by]
    )
    last_authored = F.max(when(col("own"), struct("key", "at")))
    preceding_partitions = Window.orderBy(RANGE_PARTITION_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_partition = skewed.groupBy(RANGE_PARTITION_COLUMN).agg(
        last_authored.alias("last")
    )
    carryover = per_partition.select(
        RANGE_PARTITION_COLUMN,
        F.max("last").over(preceding_partitions).alias("carried"),
    )
    carryover_author = when(col("carried.key") == col("key"), col("carried.at"))
    author = coalesce(last_author_over(RANGE_PARTITION_COLUMN, "key"), carryover_author)
    return non_skewed.union(
        skewed.join(broadcast(carryover), RANGE_PARTITION_COLUMN).select(
            *events.columns, author
        )
    )


def _number_turns(replies: DataFrame) -> DataFrame:
    """Return each reply's ``root_id`` and one-based ``turn``, ordered by depth and then by time."""
    order_by = ["depth", "at"]
    columns = (
        "at",
        "depth",
        col("root.message_id").alias("root_id"),
        col("turn").cast("long"),
    )
    hot_keys = find_hot_keys(replies, ["root"])
    turn = row_number().over(Window.partitionBy("root").orderBy(*order_by))
    non_skewed = (
        replies.filter(~is_hot_key(hot_keys, ["root"]))
        .withColumn("turn", turn)
        .select(*columns)
    )
    if not hot_keys:
        return non_skewed
    skewed = replies.filter(is_hot_key(hot_keys, ["root"])).withColumn("one", lit(1))
    return non_skewed.union(
        add_running_total(skewed, ["root"], order_by, "one", "turn").select(*columns)
    )


def _resolve_thread_roots(links: DataFrame) -> DataFrame:
    """Find each reply's ``root`` and ``depth`` by pointer jumping, doubling the hop each iteration.

    Neither side of the join is an aggregate, so Spark can split the skewed partition of a message
    with many replies. A resolved reply is reshuffled only if a pending reply points to it.
    """
    pending = links.select("at", "parent", lit(1).cast("long")).toDF(
        "at", "root", "depth"
    )
    resolved = [pending.limit(0)]
    while not pending.isEmpty():
        ancestor_keys = pending.select(col("root").alias("at"))
        pointers = prefilter_by_keys(
            reduce(DataFrame.union, resolved), ancestor_keys, ["at"]
        )
        pointers = pointers.select("*", lit(True)).union(
            pending.select("*", lit(False))
        )
        ancestors = pointers.toDF("root", "higher", "further", "done")
        updated = materialize(
            pending.join(ancestors, "root", "left").select(
                "at",
                coalesce("higher", "root").alias("root"),
                (col("depth") + coalesce("further", lit(0))).alias("depth"),
                coalesce("done", lit(True)).alias("done"),
            )
        )
        resolved.append(updated.filter("done").drop("done"))
        pending = updated.filter(~col("done")).drop("done")
    return reduce(DataFrame.union, resolved)
