"""Derived columns for adverts, postings and page fetches."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lower,
    regexp_extract,
    regexp_replace,
    substring_index,
    trunc,
    when,
)

from jobgauge.functions.text import tidy, title_case, trim_whitespace

# Sentinel source id for adverts that arrive from the provider without one.
MISSING_ID = "None"

# Salaries outside this range are placeholders, hourly rates or typos.
PLAUSIBLE_SALARY_RANGE = (10_000, 500_000)

# Phrases stripped from a role to build its display label, in removal order.
SENIORITY_PHRASES = ("entry level", "junior")

# Company name suffixes that do not distinguish employers.
LEGAL_SUFFIXES = ("inc", "llc", "ltd", "corp")


def request_failure_reason() -> Column:
    """Map the HTTP ``status`` to ``no_reply`` or ``http_error``; null if the request succeeded."""
    status = col("status")
    return when(status.isNull(), "no_reply").when(
        status.between(400, 599), "http_error"
    )


def has_valid_source_id() -> Column:
    """Return whether a sighting has a real advert id and can therefore be tracked over time."""
    return col("source_id") != MISSING_ID


def page_text_or_snippet() -> Column:
    """Return the page text, or the snippet if it is null. An empty string does not fall back."""
    return coalesce("full_description", "description")


def salary_midpoint() -> Column:
    """Return the salary range midpoint, or null unless both bounds are plausible annual pay."""
    salary_min = col("salary_min")
    salary_max = col("salary_max")
    is_plausible = salary_min.between(*PLAUSIBLE_SALARY_RANGE) & salary_max.between(
        *PLAUSIBLE_SALARY_RANGE
    )
    return when(is_plausible, (salary_min + salary_max) / 2)


def pull_week() -> Column:
    """Truncate ``pulled_date`` to the Monday of its week, aliased as ``week``."""
    return trunc("pulled_date", "week").alias("week")


def pull_month() -> Column:
    """Truncate ``pulled_date`` to the first day of its month, aliased as ``month``."""
    return trunc("pulled_date", "month").alias("month")


def iso_date(text: Column) -> Column:
    """Parse ``text`` strictly as a ``yyyy-MM-dd`` date; null if it is malformed or invalid."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def role_label(role: Column) -> Column:
    """A role's short display name: ``entry level data analyst`` becomes ``Data Analyst``."""
    for phrase in SENIORITY_PHRASES:
        role = regexp_replace(role, f"(?iu){phrase}", "")
    return title_case(trim_whitespace(role))


def region_of(location: Column) -> Column:
    """Extract and normalise the last comma-separated part of a location."""
    return tidy(substring_index(location, ",", -1))


def town_of(location: Column) -> Column:
    """Extract and normalise the text before a location's last comma; null if there is no comma."""
    return tidy(regexp_extract(location, r"(?s)\A(.*),", 1))


def host_of(url: Column) -> Column:
    """Extract the lowercase host from a URL; null if the URL has no scheme."""
    return when(url.contains("://"), lower(regexp_extract(url, "://([^/:?#]*)", 1)))


def company_stem(company: Column) -> Column:
    """Normalise case and whitespace and strip periods, commas and legal suffix; null if empty."""
    normalised = tidy(regexp_replace(company, "[.,]", ""))
    return regexp_replace(normalised, rf" (?:{'|'.join(LEGAL_SUFFIXES)})\z", "")
