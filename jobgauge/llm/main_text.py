"""Extract the main text of web pages using the line-block distribution function.

With markup removed, a page is a sequence of lines with blank gaps where its layout changes.
Summing text lengths over a sliding window of lines gives a density curve. The main text starts
where the curve rises sharply and ends where it drops back to zero (Chen, "General web page text
extraction based on the line-block distribution function", 2010). Lines come from block elements
rather than source line breaks, so minified and indented pages produce the same text.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from jobgauge.llm.batches import Kernel, map_texts
from jobgauge.llm.page_lines import PROSE_TAGS, Line, ElementContext, parse_page_lines

# Weight of text outside the article, on pages that mark one up.
_OUTSIDE_ARTICLE_WEIGHT = 0.05

# Weight of text whose element path differs from the headline's.
_AWAY_FROM_HEADLINE_WEIGHT = 0.5

# Lines with at least this link density are treated as menus, unless they are headings or prose.
_MENU_LINK_DENSITY = 0.7


def extract_main_text(
    pages: DataFrame, window: int = 3, threshold_ratio: float = 0.4
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of ``html`` and ``n_chars``, with no shuffle.

    Args:
        pages: Input pages. Each row yields one row, including duplicates and null ids or URLs.
        window: Number of lines in the sliding window.
        threshold_ratio: Fraction of the page's peak density at which text counts as content.

    Blocks are joined with a single space. Null, empty and boilerplate-only pages yield empty text.
    Pages are never truncated, and malformed markup is parsed on a best-effort basis.
    """
    text = main_text(col("html"), window, threshold_ratio)
    extracted = pages.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: Column, window: int = 3, threshold_ratio: float = 0.4) -> Column:
    """Return the main text as a column expression. See :func:`extract_main_text`."""

    def extract_text(page: str) -> str:
        texts, lengths = _build_weighted_lines(parse_page_lines(page), window)
        start, stop = find_content_bounds(lengths, window, threshold_ratio)
        return " ".join(filter(None, texts[start:stop]))

    def make_kernel() -> Kernel:
        return lambda pages: pa.array(map(extract_text, pages.to_pylist()), pa.string())

    return map_texts(html, make_kernel, "string")


def find_content_bounds(
    lengths: Sequence[float], window: int, threshold_ratio: float
) -> tuple[int, int]:
    """Return the line range covering all dense windows, extended to zero density on each side."""
    densities = [
        sum(lengths[start : start + window]) for start in range(len(lengths) + 1)
    ]
    threshold = threshold_ratio * max(densities)
    dense_starts = [
        start
        for start, density in enumerate(densities)
        if density and density >= threshold
    ]
    if not dense_starts:
        return 0, 0
    content_start = next(
        (start for start in range(dense_starts[0], 0, -1) if not densities[start - 1]),
        0,
    )
    return content_start, densities.index(0, dense_starts[-1])


def _build_weighted_lines(
    lines: list[Line], window: int
) -> tuple[list[str], list[float]]:
    """Return line texts and weighted lengths, inserting a blank window at each layout change."""
    has_article = any(line.place.in_article for line in lines)
    headline_paths = {line.place.path for line in lines if line.place.block == "h1"}
    texts, lengths, previous = [], [], None
    for text, length, link_length, context in lines:
        is_prose = context.block in PROSE_TAGS and (
            context.in_article or context.block != "p"
        )
        if link_length >= _MENU_LINK_DENSITY * length and not is_prose:
            continue
        if previous and not _is_continuation(previous, context):
            texts += [""] * window
            lengths += [0] * window
        weight = (
            _OUTSIDE_ARTICLE_WEIGHT if has_article and not context.in_article else 1
        )
        weight *= 1 if context.path in headline_paths else _AWAY_FROM_HEADLINE_WEIGHT
        texts.append(text)
        lengths.append(max(length - link_length, 1) * weight)
        previous = context
    return texts, lengths


def _is_continuation(previous: ElementContext, current: ElementContext) -> bool:
    """Return whether two lines share a region, or are both prose with the same element path."""
    same_layout = (
        previous.path == current.path and {previous.block, current.block} <= PROSE_TAGS
    )
    return previous.region == current.region or same_layout
