"""Language identification for pages and other texts by Bayesian fusion of four signals.

    P(language | page) ~ P(text | language) P(declared | language) P(language | URL)

The text likelihood comes from a ``LanguageModel``. The reliability of a declared language is
estimated from how often each declaration co-occurs with each text language in the crawl. The URL
prior is also estimated from the crawl, hierarchically: whole crawl, suffix, domain, host. Each
level is smoothed towards its parent, so a host with few pages backs off to its domain and suffix.
A page is excluded from its own prior (leave-one-out). Pages are scanned once; after that only
narrow rows are aggregated, and map-side partial aggregation handles hosts of any size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    element_at,
    exp,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_substr,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from jobgauge.functions.literals import typed_literal
from jobgauge.llm.expressions import bind_once
from jobgauge.llm.language_model import LanguageModel
from jobgauge.llm.main_text import main_text
from jobgauge.operators.skew import broadcast_or_salted_join
from jobgauge.session import materialize

UNDETERMINED_LANGUAGE = "und"

# Country-code TLDs where each language is dominant.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

# Read the declared language from the <html> element, falling back to a <meta> element.
LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?\s*+([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]{1,253})"
DOMAIN_PATTERN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
SUFFIX_PATTERN = r"\.([^.]+)$"

_URL_LEVELS = ("suffix", "domain", "host")

# Prior probability that a declaration or country suffix is correct, before observing the crawl.
_TRUST = 0.8


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the ``declared`` language and the main ``text`` of each page."""
    declarations = [
        nullif(regexp_extract("html", pattern, 1), lit(""))
        for pattern in LANGUAGE_DECLARATION_PATTERNS
    ]
    text = main_text(col("html")).alias("text")
    return pages.select(
        "page_id", "url", coalesce(*declarations).alias("declared"), text
    )


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    id_cols: Sequence[str] = ("page_id",),
    smoothing: float = 10.0,
    country_suffixes: Mapping[str, Sequence[str]] = COUNTRY_SUFFIXES,
) -> DataFrame:
    """Predict the most probable language of each row.

    Args:
        df: Rows with ``id_cols``, ``text``, ``declared`` and ``url``, as returned by
            :func:`extract_page_features`. For other texts, the source name can serve as the URL.
        model: Provides the text likelihoods. Only its languages can be predicted.
        id_cols: Columns that identify a row.
        smoothing: Pseudo-count, in rows, given to the parent prior at each URL level.
        country_suffixes: For each language, the suffixes whose initial prior favors it.

    Returns:
        The ``id_cols``, ``url``, ``host``, the ``declared`` language, ``text_lang`` from the text
        alone (null without text), the fused ``lang`` and its posterior ``probability``.

    Missing signals are ignored: a null or empty text is classified by declaration and URL, falling
    back to the crawl-wide prior. Duplicate rows each count. Ties go to the language that sorts
    first. A model without languages yields ``und``; empty input yields no rows.
    """
    if not model.languages:
        model = LanguageModel(
            (UNDETERMINED_LANGUAGE,), model.log_shares.sum(axis=0, keepdims=True)
        )
    languages = model.languages
    signals = materialize(_compute_language_signals(df, model, id_cols))
    votes = array(*[F.sum(col("vote")[i]) for i in range(len(languages))]).alias(
        "votes"
    )

    # Declarations have at most three letters, which bounds the number of rows collected.
    votes_by_declaration = dict(signals.groupBy("declared").agg(votes).collect())
    totals = [
        1 + sum(row[i] for row in votes_by_declaration.values())
        for i in range(len(languages))
    ]
    global_prior = [total / sum(totals) for total in totals]
    country_priors = {
        suffix: [
            _TRUST * (lang == dominant_lang) + (1 - _TRUST) * p
            for lang, p in zip(languages, global_prior)
        ]
        for dominant_lang in languages
        for suffix in country_suffixes.get(dominant_lang, ())
    }
    with_prior = signals.withColumn(
        "prior", _lookup_or_default(country_priors, "suffix", global_prior)
    )
    for level in _URL_LEVELS:
        level_votes = materialize(
            signals.filter(col(level) != "").groupBy(level).agg(votes)
        )
        other_votes = zip_with(
            "votes", "vote", lambda total, own: greatest(total - own, lit(0.0))
        )
        level_prior = _normalize_weights(
            zip_with(other_votes, "prior", lambda n, parent: n + smoothing * parent)
        )
        with_prior = broadcast_or_salted_join(
            with_prior, level_votes, [level], "left", width=4 + len(languages)
        )
        with_prior = with_prior.withColumn(
            "prior", coalesce(level_prior, "prior")
        ).drop("votes")

    likelihood_table = _estimate_declaration_likelihoods(
        votes_by_declaration, languages, smoothing
    )
    declared_likelihood = _lookup_or_default(
        likelihood_table, "declared", [1.0] * len(languages)
    )
    metadata_prior = zip_with(
        "prior", declared_likelihood, lambda prior, likelihood: prior * likelihood
    )
    posterior = _normalize_weights(
        zip_with(
            metadata_prior, "likelihood", lambda prior, likelihood: prior * likelihood
        )
    )
    return with_prior.withColumn("posterior", posterior).select(
        "ids.*",
        "url",
        nullif("host", lit("")).alias("host"),
        "declared",
        when(array_max("vote") > 0, _most_likely_language("vote", languages)).alias(
            "text_lang"
        ),
        _most_likely_language("posterior", languages).alias("lang"),
        F.round(array_max("posterior"), 9).alias("probability"),
    )


def _compute_language_signals(
    df: DataFrame, model: LanguageModel, id_cols: Sequence[str]
) -> DataFrame:
    """Compute per-row signals. ``vote`` is the text-only posterior, or all zeros without text."""
    host = regexp_extract(lower(coalesce("url", lit(""))), HOST_PATTERN, 1)
    scored = df.select(
        struct(*id_cols).alias("ids"),
        "url",
        btrim(host, lit(".")).alias("host"),
        regexp_substr(lower("declared"), lit("^[a-z]{2,3}(?![a-z])")).alias("declared"),
        model.log_likelihoods(col("text")).alias("logs"),
    )
    likelihood = transform("logs", lambda value: exp(value))
    columns = {
        "suffix": regexp_extract("host", SUFFIX_PATTERN, 1),
        "domain": regexp_extract("host", DOMAIN_PATTERN, 1),
        "likelihood": likelihood,
        "vote": when(array_min("logs") < 0, _normalize_weights(likelihood)).otherwise(
            col("logs")
        ),
    }
    return scored.withColumns(columns).drop("logs")


def _estimate_declaration_likelihoods(
    votes: Mapping[str | None, Sequence[float]],
    languages: Sequence[str],
    smoothing: float,
) -> dict[str, list[float]]:
    """Estimate P(declared | language) over the pages that declare a known language."""
    zero_votes = [0.0] * len(languages)
    counts = {
        declared: [
            observed
            + smoothing * (_TRUST * (lang == declared) + (1 - _TRUST) / len(languages))
            for lang, observed in zip(languages, votes.get(declared, zero_votes))
        ]
        for declared in languages
    }
    totals = [sum(column) for column in zip(*counts.values())]
    return {
        lang: [n / total for n, total in zip(row, totals)]
        for lang, row in counts.items()
    }


def _lookup_or_default(
    table: dict[str, list[float]], key_col: str, default: list[float]
) -> Column:
    value = try_element_at(
        typed_literal(table, "map<string, array<double>>"), col(key_col)
    )
    return coalesce(value, typed_literal(default, "array<double>"))


def _normalize_weights(weights: Column) -> Column:
    def normalize(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, weight: acc + weight)
        return bind_once(
            total,
            lambda denominator: transform(values, lambda weight: weight / denominator),
        )

    return bind_once(weights, normalize)


def _most_likely_language(weights_col: str, languages: Sequence[str]) -> Column:
    position = array_position(weights_col, array_max(weights_col)).cast("int")
    return element_at(typed_literal(list(languages), "array<string>"), position)
