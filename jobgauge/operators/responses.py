"""Parse raw search API responses and flatten them into advert rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    from_json,
    get,
    inline,
    isnull,
    json_object_keys,
    lit,
    posexplode,
    size,
    to_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, VariantType

from jobgauge import schemas
from jobgauge.functions.fields import MISSING_ID, request_failure_reason
from jobgauge.schemas import TEXT, struct

FAILED_OUTCOMES = ("no_reply", "http_error", "malformed")

# The provider's advert schema. String and variant fields accept any JSON value, so an unexpected
# value inside an advert never causes a parse error.
_RESULT_SCHEMA = struct(
    id=TEXT,
    title=TEXT,
    company=VariantType(),
    location=VariantType(),
    description=TEXT,
    redirect_url=TEXT,
    salary_min=VariantType(),
    salary_max=VariantType(),
    category=VariantType(),
    created=TEXT,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_ENVELOPE_SCHEMA = struct(
    replies=ArrayType(struct(results=ArrayType(_RESULT_SCHEMA), mark=TEXT)),
    unreadable=TEXT,
)


def union_pulls(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union the responses of all searches and filter out failed requests."""
    for other_df in other_dfs:
        df = df.unionByName(other_df)
    return df.filter(request_failure_reason().isNull())


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``outcome`` and, if it is ``ok``, the parsed ``results``.

    Only failed responses keep their ``body``. Already parsed input is returned unchanged, so a job
    that needs both outcomes and adverts can parse once and pass the result to each step.

    JSON allows duplicate keys, with the last value taking precedence. Spark's variant parser only
    supports this with a session config, which this function enables as a side effect.
    """
    if "outcome" in responses.columns and "results" in responses.columns:
        return responses
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    # The JSON parser ignores trailing content after the first value. To detect it, wrap the body in
    # two hash-based sentinels that it cannot forge, and require exactly one value between them.
    body_hash = xxhash64("body").cast("string")
    sentinel = concat(lit('{"mark":"'), body_hash, lit('"}'))
    envelope = concat(
        lit('{"replies":['), concat_ws(",", sentinel, "body", sentinel), lit("]}")
    )
    # A generator keeps the optimizer from repeating the parse in every downstream filter.
    parsed_df = responses.select(
        "*", inline(array(from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)))
    )

    start_sentinel, payload, end_sentinel = (
        get("replies", index) for index in range(3)
    )
    is_single_value = (
        (size("replies") == 3)
        & (start_sentinel["mark"] == body_hash)
        & (end_sentinel["mark"] == body_hash)
    )
    is_object = is_single_value & isnull("unreadable") & payload.isNotNull()
    results = payload["results"]
    has_results_key = array_contains(json_object_keys("body"), "results")
    content_outcome = (
        when(~is_object.eqNullSafe(True), "malformed")
        .when(results.isNull(), when(has_results_key, "malformed").otherwise("empty"))
        .when(exists(results, isnull), "malformed")
        .when(size(results) == 0, "empty")
        .otherwise("ok")
    )
    corrupt_record_outcome = when(isnull("response_id"), "malformed")
    return (
        parsed_df.withColumn(
            "outcome",
            coalesce(corrupt_record_outcome, request_failure_reason(), content_outcome),
        )
        .withColumn("results", when(col("outcome") == "ok", results))
        .withColumn("body", when(is_failed_response(), col("body")))
        .drop(*_ENVELOPE_SCHEMA.names)
    )


def explode_search_results(responses: DataFrame) -> DataFrame:
    """Explode valid responses into one row per nested ``result``, with its ``result_pos``."""
    parsed_df = parse_responses(union_pulls(responses)).drop(
        "status", "body", "outcome"
    )
    return parsed_df.select(
        "*", posexplode("results").alias("result_pos", "result")
    ).drop("results")


def flatten_postings(results: DataFrame) -> DataFrame:
    """Flatten the nested ``result`` into typed advert columns.

    Missing fields become null, except for a missing id, which becomes ``MISSING_ID``.
    """
    result = col("result")
    return results.withColumns(
        {
            "source_id": coalesce(result["id"], lit(MISSING_ID)),
            "title": result["title"],
            "company": try_variant_get(result["company"], "$.display_name", "string"),
            "location": try_variant_get(result["location"], "$.display_name", "string"),
            "description": result["description"],
            "redirect_url": result["redirect_url"],
            "salary_min": _json_number(result["salary_min"]),
            "salary_max": _json_number(result["salary_max"]),
            "category": try_variant_get(result["category"], "$.label", "string"),
            "posted_date": result["created"],
        }
    ).drop("result")


def add_arrival_key(results: DataFrame) -> DataFrame:
    """Add an ``arrival`` struct that identifies each result's source and sorts in arrival order."""
    return results.withColumn(
        "arrival", F.struct("pulled_date", "query_ord", "response_id", "result_pos")
    )


def extract_adverts(responses: DataFrame) -> DataFrame:
    """Extract the adverts of all valid responses with their ``arrival`` key, without a shuffle.

    Duplicate responses produce duplicate adverts, which the first-sighting logic deduplicates.
    """
    adverts_df = add_arrival_key(flatten_postings(explode_search_results(responses)))
    return adverts_df.select("arrival", *schemas.ADVERT.names)


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and flatten them into one row per advert."""
    adverts_df = extract_adverts(union_pulls(responses).dropDuplicates(["response_id"]))
    return adverts_df.select(
        "arrival.response_id",
        "arrival.result_pos",
        "arrival.query_ord",
        *schemas.ADVERT.names
    )


def inspect_responses(responses: DataFrame) -> DataFrame:
    """Return one row per distinct response with its ``outcome`` and advert ``ids``.

    Only failed responses keep their ``body``, so the result is much smaller than the input.
    """
    ids = coalesce("results.id", array())
    return parse_responses(responses).withColumn("ids", ids).drop("results").distinct()


def is_failed_response() -> Column:
    """Return whether an inspected response has a failure outcome."""
    return col("outcome").isin(*FAILED_OUTCOMES)


def summarize_responses(inspected_df: DataFrame) -> DataFrame:
    """Return each inspected response's outcome, advert count and count of missing advert ids."""
    return inspected_df.select(
        "response_id",
        "pulled_date",
        "search_query",
        "outcome",
        size("ids").alias("adverts"),
        size(F.filter("ids", isnull)).alias("missing_ids"),
    )


def get_failed_responses(inspected_df: DataFrame) -> DataFrame:
    """Return the inspected responses to quarantine, with their body and failure ``reason``."""
    return (
        inspected_df.filter(is_failed_response())
        .withColumnRenamed("outcome", "reason")
        .drop("ids")
    )


def _json_number(value: Column) -> Column:
    """Cast a variant to a double. Strings keep their quotes as JSON text, so they become null."""
    return to_json(value).try_cast("double")
