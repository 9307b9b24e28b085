"""Streaming jobs that maintain exact weekly distinct counts over sightings.

Late rows must be counted, so deduplication state can never be expired by a watermark. Facts that
have been counted are stored in a Parquet table instead. Each micro-batch is deduplicated, checked
against only the weeks it affects, and its new facts are added to the totals in a single commit.
Results do not depend on batch boundaries, and replaying a batch is idempotent.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from jobgauge import schemas
from jobgauge.functions.fields import has_valid_source_id, pull_week
from jobgauge.functions.literals import create_literal_df
from jobgauge.operators.skew import find_hot_keys, is_hot_key, get_shuffle_partitions
from jobgauge.session import collect_distinct_dates, materialize
from jobgauge.sources.feeds import FeedLike, stream_feed
from jobgauge.sources.table_set import Table, TableSet
from jobgauge.streaming.runner import get_checkpoint_path, process_available_batches
from jobgauge.vocabulary import DEFAULT_VOCABULARY, Vocabulary

PERIOD_WEEKS = 4

# Target number of facts per task, and therefore per output file, in a batch.
_FACTS_PER_TASK = 100_000


def skill_demand_stream(
    spark: SparkSession,
    sightings: FeedLike,
    output: str,
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Update ``skill_demand``: the weekly count of distinct adverts whose snippet has a skill."""
    vocabulary = vocabulary or DEFAULT_VOCABULARY
    mentions = (
        stream_feed(spark, sightings, schemas.SIGHTINGS)
        .filter(has_valid_source_id())
        .select(
            "source_id",
            pull_week(),
            vocabulary.find_in(col("description")).alias("skills"),
        )
        .select("week", explode("skills").alias("skill"), "source_id")
    )

    def compute_deltas(new_facts: DataFrame) -> DataFrame:
        category = vocabulary.category_of(col("skill")).alias("category")
        return new_facts.groupBy("week", "skill").agg(
            category, count("*").alias("adverts")
        )

    return _maintain_streaming_counts(
        mentions, compute_deltas, output, "skill_demand", ["week", "skill", "category"]
    )


def active_adverts_stream(
    spark: SparkSession, sightings: FeedLike, output: str
) -> DataFrame:
    """Update ``active_adverts``: rolling four-week sighting, advert and employer counts by role."""
    metrics = {
        "sightings": col("sighting_id").cast("string"),
        "adverts": when(has_valid_source_id(), col("source_id")),
        "companies": col("company"),
    }
    facts = (
        stream_feed(spark, sightings, schemas.SIGHTINGS)
        .withColumns({"week": pull_week(), **metrics})
        .unpivot(["week", "search_query"], list(metrics), "kind", "value")
        .dropna()
    )
    key_columns = ["period_start", "search_query"]

    def sum_metric(metric: str) -> Column:
        return F.sum(when(col("kind") == metric, col("count")).otherwise(0)).alias(
            metric
        )

    def compute_deltas(new_facts: DataFrame) -> DataFrame:
        return (
            _distinct_count_deltas(new_facts)
            .groupBy(*key_columns)
            .agg(*map(sum_metric, metrics))
        )

    return _maintain_streaming_counts(
        facts,
        compute_deltas,
        output,
        "active_adverts",
        key_columns,
        PERIOD_WEEKS - 1,
        _find_new_weekly_facts,
    )


def _find_new_weekly_facts(batch: DataFrame, known: DataFrame) -> DataFrame:
    """Return the batch's distinct facts that are not in ``known``, using one shuffle by value.

    Adds ``since``, the number of weeks since the value's previous occurrence, and ``until``, the
    number of weeks until its next known occurrence. Both are capped at ``PERIOD_WEEKS``. Duplicates
    have ``since == 0`` and known facts have ``until == 0``.
    """
    partition_columns = ["value", "kind", "search_query"]
    # Deduplicate hot keys first to limit skew: a frequent advert or employer keeps one row per week.
    is_hot = is_hot_key(find_hot_keys(batch, partition_columns), partition_columns)
    reduced_batch = batch.filter(~is_hot).union(batch.filter(is_hot).distinct())
    known_facts = known.withColumn("known_week", col("week"))
    facts = reduced_batch.unionByName(known_facts, allowMissingColumns=True)

    # Each task sorts twice, by value and then by week, so allow twice the usual partition count.
    target_partitions = 1 + batch.unionByName(known).count() // _FACTS_PER_TASK
    num_partitions = min(
        target_partitions, 2 * get_shuffle_partitions(batch.sparkSession)
    )

    latest_first = Window.partitionBy(*partition_columns).orderBy(desc("week"))
    weeks_since = _weeks_between(lead("week").over(latest_first), col("week"))
    weeks_until = _weeks_between(col("week"), F.min("known_week").over(latest_first))
    return (
        facts.repartition(num_partitions, *partition_columns)
        .select(*batch.columns, weeks_since.alias("since"), weeks_until.alias("until"))
        .filter((col("since") > 0) & (col("until") > 0))
    )


def _weeks_between(earlier: Column, later: Column) -> Column:
    """Return the gap in weeks, or ``PERIOD_WEEKS`` if it is longer or either date is null."""
    return least((datediff(later, earlier) / 7).cast("int"), lit(PERIOD_WEEKS))


def _distinct_count_deltas(new_facts: DataFrame) -> DataFrame:
    """Convert the output of :func:`_find_new_weekly_facts` to additive deltas for each period.

    An occurrence of a value increments the distinct count only for periods that start after its
    previous occurrence and end before its next known one.
    """
    return (
        new_facts.groupBy("week", "since", "until", "search_query", "kind")
        .count()
        .withColumn("back", explode(sequence(lit(0), col("since") - 1)))
        .filter(col("back") + col("until") >= PERIOD_WEEKS)
        .withColumn("period_start", date_sub("week", 7 * col("back")))
    )


def _maintain_streaming_counts(
    facts: DataFrame,
    compute_deltas: Callable[[DataFrame], DataFrame],
    output: str,
    table_name: str,
    key_columns: list[str],
    margin_weeks: int = 0,
    find_new_facts: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Incrementally update ``table_name`` from a stream of facts with a ``week`` column.

    ``compute_deltas`` aggregates a batch's new facts into count increments. ``find_new_facts``
    optionally replaces the default deduplication and anti join, and may add columns for
    ``compute_deltas``. It receives the batch and the previously stored facts for the batch's weeks
    plus ``margin_weeks`` on either side.
    """
    facts_table = f"{table_name}_facts"

    def exclude_known(df: DataFrame, known: DataFrame) -> DataFrame:
        return (
            find_new_facts(df, known)
            if find_new_facts
            else df.join(known, facts.columns, "left_anti")
        )

    def process_batch(batch: DataFrame) -> None:
        tables = TableSet(batch.sparkSession, output)
        new_facts = batch if find_new_facts else batch.distinct()
        known = tables.read(facts_table)
        if tables.has_data(facts_table):
            new_facts = materialize(new_facts)
            offsets = [
                timedelta(weeks=offset)
                for offset in range(-margin_weeks, margin_weeks + 1)
            ]
            weeks = {
                week + offset
                for week in collect_distinct_dates(new_facts, "week")
                for offset in offsets
            }
            known = known.filter(col("week").isin(weeks))
        new_facts = exclude_known(new_facts, known)
        extra_columns = [
            column for column in new_facts.columns if column not in facts.columns
        ]
        # Sort by week so that later batches can skip the data for weeks they do not affect.
        deltas = compute_deltas(
            tables.stage(
                facts_table, new_facts.sortWithinPartitions("week"), extra_columns
            )
        )
        sum_exprs = [
            F.sum(column).alias(column)
            for column in deltas.columns
            if column not in key_columns
        ]
        totals = (
            tables.read(table_name)
            .unionByName(deltas)
            .groupBy(*key_columns)
            .agg(*sum_exprs)
        )
        tables.commit(replace={table_name: totals})

    spark = facts.sparkSession
    empty_df = create_literal_df(spark, [], facts.schema)
    TableSet(spark, output).create(
        {
            facts_table: Table(facts.schema),
            table_name: Table(compute_deltas(exclude_known(empty_df, empty_df)).schema),
        }
    )
    process_available_batches(
        facts, get_checkpoint_path(output, table_name), process_batch
    )
    return TableSet(spark, output).read(table_name)
