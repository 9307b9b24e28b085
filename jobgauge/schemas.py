"""Explicit schemas for the feeds and stored tables. Schema inference is not used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


POSTINGS = struct(
    id=LONG,
    source_id=TEXT,
    title=TEXT,
    company=TEXT,
    location=TEXT,
    description=TEXT,
    full_description=TEXT,
    redirect_url=TEXT,
    salary_min=DOUBLE,
    salary_max=DOUBLE,
    category=TEXT,
    posted_date=TEXT,
    pulled_date=DATE,
    search_query=TEXT,
)

# An advert is a search result: a posting that has no id or page text yet.
ADVERT = StructType(
    [field for field in POSTINGS if field.name not in ("id", "full_description")]
)

# Legacy stores had no page columns and stored the pull date as a string.
LEGACY_POSTINGS = StructType(
    [
        StructField(field.name, TEXT) if field.name == "pulled_date" else field
        for field in POSTINGS
        if field.name not in ("full_description", "redirect_url")
    ]
)

SKILLS = struct(posting_id=LONG, skill=TEXT, category=TEXT, extracted_date=DATE)

RESPONSES = struct(
    response_id=LONG,
    pulled_date=DATE,
    query_ord=INT,
    search_query=TEXT,
    status=INT,
    body=TEXT,
)
SIGHTINGS = StructType([StructField("sighting_id", LONG), *ADVERT])
SNAPSHOTS = struct(
    fetch_id=LONG, url=TEXT, fetched_at=TIMESTAMP_NTZ, status=INT, html=TEXT
)
DESCRIPTION_UPDATES = struct(update_id=LONG, posting_id=LONG, full_description=TEXT)
SKILL_BATCHES = StructType([StructField("batch_id", LONG), *SKILLS])

VOCABULARY = struct(skill=TEXT, ord=INT, category=TEXT, aliases=ArrayType(TEXT))
VOCABULARY_EDITS = struct(skill=TEXT, category=TEXT, aliases=ArrayType(TEXT))
KEYWORDS = struct(keyword=TEXT)

SCHEMAS_BY_TABLE = {
    "search_responses": RESPONSES,
    "sightings": SIGHTINGS,
    "job_postings": POSTINGS,
    "job_skills": SKILLS,
    "legacy_postings": LEGACY_POSTINGS,
    "page_snapshots": SNAPSHOTS,
    "description_updates": DESCRIPTION_UPDATES,
    "skill_batches": SKILL_BATCHES,
    "skill_vocabulary": VOCABULARY,
    "vocabulary_edits": VOCABULARY_EDITS,
    "excluded_keywords": KEYWORDS,
}
