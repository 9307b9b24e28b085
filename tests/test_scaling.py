"""Test the utilities that distribute large and skewed inputs across tasks."""

import random
from itertools import accumulate
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from jobgauge.operators.components import connected_components
from jobgauge.operators.ordering import add_global_row_number, add_running_total
from jobgauge.operators.skew import (
    BROADCAST_ROWS_CONF,
    HOT_KEY_ROWS_CONF,
    find_hot_keys,
    salted_join,
    prefilter_by_keys,
    make_semi_join_filter,
)
from jobgauge.queries import get_catalog
from jobgauge.session import collect_bounded, get_shared_dir
from tests.comparison import assert_matches_sql, collect_sorted_rows


def make_skewed_df(spark, num_rows=30_000):
    """Return a DataFrame in which a third of the rows are duplicates with key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(num_rows, numPartitions=24).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_at_scale, how):
    df = make_skewed_df(spark, 300).union(spark.range(40).select(lit(None)))
    lookup_df = spark.range(0, 300, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    assert len(find_hot_keys(df, ["key"])) == 2
    assert collect_sorted_rows(
        salted_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, as_at_scale, configure):
    configure({HOT_KEY_ROWS_CONF: "500"})
    df = make_skewed_df(spark)
    joined_df = salted_join(df, df.groupBy("key").count(), ["key"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 5


@pytest.mark.parametrize(
    ("words", "most_passing"), [(0, 10_000), (100, 1_800), (5_000, 1_010)]
)
def test_prefilter_has_no_false_negatives_at_any_size(
    spark, configure, words, most_passing
):
    configure({BROADCAST_ROWS_CONF: str(words)})
    df = spark.range(10_000)
    keys_df = spark.range(1_000).selectExpr("int(id * 10) AS id")
    filtered_rows = set(collect_sorted_rows(prefilter_by_keys(df, keys_df, ["id"])))
    assert (
        set(collect_sorted_rows(keys_df)) <= filtered_rows
        and len(filtered_rows) <= most_passing
    )
    assert collect_sorted_rows(
        make_semi_join_filter(keys_df)(df)
    ) == collect_sorted_rows(keys_df)


def test_row_numbers_are_consecutive_across_partitions(spark, as_at_scale):
    df = spark.range(1_000).select(xxhash64("id").alias("value"))
    numbered_rows = sorted(add_global_row_number(df, ["value"], "number").collect())
    assert [row.number for row in numbered_rows] == list(range(1, 1_001))


def test_running_totals_accumulate_across_partitions(spark, as_at_scale):
    df = spark.range(200).withColumn("group", col("id") % 20 == 0)
    totals = sorted(add_running_total(df, ["group"], ["id"], "id", "so_far").collect())
    for group in (True, False):
        group_rows = [row for row in totals if row.group == group]
        assert [row.so_far for row in group_rows] == list(
            accumulate(row.id for row in group_rows)
        )
        assert {row.group_total for row in group_rows} == {group_rows[-1].so_far}


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_on_chain_star_and_triangles(
    spark, as_at_scale, edges_per_task
):
    nodes = [f"n{i}" for i in random.Random(1).sample(range(900), 900)]
    chain = nodes[:400]
    star = nodes[400:750]
    rest = nodes[750:]
    triangles = [rest[start : start + 3] for start in range(0, len(rest), 3)]
    edges = [*zip(chain, chain[1:]), *[(star[0], leaf) for leaf in star]]
    edges += [
        (triangle[i], triangle[i - 1]) for triangle in triangles for i in range(3)
    ]

    edges_df = spark.createDataFrame(edges * 2, "a string, b string")
    grouped = connected_components(edges_df, edges_per_task).groupBy("component")
    components = [row[1] for row in grouped.agg(collect_list("node")).collect()]
    assert sorted(map(sorted, components)) == sorted(
        map(sorted, [chain, star, *triangles])
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "skills")) == 5
    with pytest.raises(ValueError, match="at most 4 skills"):
        collect_bounded(spark.range(5), 4, "skills")


@pytest.mark.parametrize(
    "name", ["upsert_sightings", "salary_by_role", "repost_groups"]
)
def test_results_are_unaffected_by_shuffle_output_loss_after_checkpoints(
    spark, awkward_data, as_at_scale, monkeypatch, name
):
    spark_env = spark._jsc.sc().env()
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    lost_executor_ids = []

    def checkpoint_and_simulate_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        lost_executor_ids.append(spark_env.executorId())
        spark_env.mapOutputTracker().removeOutputsOnExecutor(lost_executor_ids[-1])
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_simulate_executor_loss)
    query = get_catalog()[name]
    assert_matches_sql(query.run(spark, awkward_data), query.sql, awkward_data)
    assert lost_executor_ids


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = (
        session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)

    session.conf.get.return_value = "hdfs:///shared"
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
