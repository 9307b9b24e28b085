"""Schema evolution and column updates for the postings table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, max_by, struct, when

from jobgauge import schemas
from jobgauge.functions.fields import iso_date

# Migrated postings may share an id, so the key also includes the source id.
POSTING_KEY = ("id", "source_id")


def find_missing_columns(postings: DataFrame) -> list[str]:
    """Return the columns of the current schema that are missing from ``postings``."""
    return [name for name in schemas.POSTINGS.names if name not in postings.columns]


def coerce_pull_date(postings: DataFrame) -> DataFrame:
    """Convert a string ``pulled_date`` to a date. Values that are not valid ISO dates become null."""
    if postings.schema["pulled_date"].dataType != schemas.TEXT:
        return postings
    return postings.withColumn("pulled_date", iso_date(col("pulled_date")))


def evolve_schema(postings: DataFrame) -> DataFrame:
    """Conform postings to the current schema, filling missing columns with null."""
    return coerce_pull_date(postings).to(schemas.POSTINGS)


def join_on_posting(
    left_df: DataFrame,
    right_df: DataFrame,
    how: str = "inner",
    key: Sequence[str] = POSTING_KEY,
) -> DataFrame:
    """Inner or left join on the posting key, using null-safe equality so null source ids match."""
    right_aliases = {name: f"_other_{name}" for name in key}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def overwrite_column(
    postings: DataFrame,
    updates: DataFrame,
    column: str,
    key: Sequence[str] = POSTING_KEY,
) -> DataFrame:
    """Overwrite ``column`` with the matching value from ``updates``, even if that value is null.

    ``updates`` must have at most one row per key.
    """
    wrapped_df = updates.select(*key, struct(column).alias("newer"))
    updated_value = when(col("newer").isNull(), col(column)).otherwise(
        col("newer")[column]
    )
    return (
        join_on_posting(postings, wrapped_df, "left", key)
        .withColumn(column, updated_value)
        .drop("newer")
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the ``full_description`` with the highest ``update_id`` per updated posting ``id``."""
    return _group_by_posting(updates).agg(
        max_by("full_description", "update_id").alias("full_description")
    )


def count_updates(updates: DataFrame) -> DataFrame:
    """Count the distinct ``updates`` per updated posting ``id``."""
    return _group_by_posting(updates).agg(count_distinct("update_id").alias("updates"))


def set_full_descriptions(postings: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the latest page text update to each posting, ignoring updates for unknown ids."""
    return overwrite_column(
        postings, get_latest_updates(updates), "full_description", ["id"]
    )


def _group_by_posting(updates: DataFrame):
    posting_id = col("posting_id")
    return updates.filter(posting_id.isNotNull()).groupBy(posting_id.alias("id"))
