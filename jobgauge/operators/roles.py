"""Role filtering and aggregation. A posting's role is the search query that first returned it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, row_number, upper, when

from jobgauge.functions.fields import role_label
from jobgauge.functions.literals import create_literal_df
from jobgauge.schemas import TEXT, struct

ALL_ROLES = "All roles"


def filter_role(df: DataFrame, role: str | None = None) -> DataFrame:
    """Return the rows that match ``role`` exactly, or all rows for ``All roles`` or ``None``."""
    return df if role in (None, ALL_ROLES) else df.filter(col("search_query") == role)


def explode_role_options(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``role`` option that matches its ``search_query``.

    A posting has one role, so posting counts are additive across roles. Aggregate before calling
    this so that only the few aggregated rows are duplicated.
    """
    all_roles = lit(ALL_ROLES)
    row_role = col("search_query")
    options = when(row_role != ALL_ROLES, array(all_roles, row_role)).otherwise(
        array(all_roles)
    )
    return df.withColumn("role", explode(options))


def sum_postings_by_role_option(
    counts_df: DataFrame, *keys: Column | str, role: str | None = None
) -> DataFrame:
    """Roll up ``postings`` per search query and keys into ``postings`` per role option and keys.

    If ``role`` is given, only that option is computed and its filter is pushed down to the scan.
    """
    if role is None:
        options_df = explode_role_options(counts_df)
    else:
        options_df = filter_role(counts_df, role).withColumn("role", lit(role))
    return options_df.groupBy("role", *keys).agg(F.sum("postings").alias("postings"))


def add_role_placeholder_row(df: DataFrame, role: str | None = None) -> DataFrame:
    """Append an otherwise null row for ``role`` (default ``All roles``) so it is always present."""
    option = ALL_ROLES if role is None else role
    placeholder_df = create_literal_df(df.sparkSession, [[option]], struct(role=TEXT))
    return df.unionByName(placeholder_df, allowMissingColumns=True)


def role_options(postings: DataFrame) -> DataFrame:
    """Return the role filter options with their display position, short label and heading."""
    role = col("role")
    options_df = add_role_placeholder_row(
        postings.select(col("search_query").alias("role")).dropna()
    )
    return options_df.distinct().select(
        role,
        (row_number().over(Window.orderBy(role != ALL_ROLES, role)) - 1).alias(
            "position"
        ),
        when(role == ALL_ROLES, role).otherwise(role_label(role)).alias("label"),
        upper(role).alias("heading"),
    )
