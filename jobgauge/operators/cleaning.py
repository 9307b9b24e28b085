"""Normalise titles and locations, and flag postings for exclusion by title keyword."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, size

from jobgauge.functions.fields import region_of, town_of
from jobgauge.functions.matching import matching_labels
from jobgauge.functions.text import tidy, strip_tags
from jobgauge.session import MAX_KEYWORDS, collect_bounded


def clean_titles_locations(postings: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Normalise title and location case and whitespace, strip title markup, and add town and region."""
    location = col("location")
    return postings.select(
        "id",
        tidy(strip_tags(col("title"))).alias("clean_title"),
        tidy(location).alias("clean_location"),
        town_of(location).alias("town"),
        region_of(location).alias("region"),
        *extra_cols,
    )


def flag_excluded(postings: DataFrame, keywords: DataFrame) -> DataFrame:
    """Add an ``excluded`` flag and the exclusion ``keywords`` found in each posting's title.

    Matching is literal, whole-word and case-insensitive, so ``lead`` does not match ``Leadership``.
    """
    keyword_rows = collect_bounded(
        keywords.filter(col("keyword") != ""), MAX_KEYWORDS, "keywords"
    )
    patterns = {row.keyword.lower(): [re.escape(row.keyword)] for row in keyword_rows}
    matches = matching_labels(col("title"), dict(sorted(patterns.items())))
    return postings.withColumn("hits", matches).select(
        *postings.columns,
        (size("hits") > 0).alias("excluded"),
        array_join("hits", "|").alias("keywords"),
    )
