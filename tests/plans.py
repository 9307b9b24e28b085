"""Helpers for inspecting physical plans, including those executed by a checkpoint or write."""

import contextlib
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Operators that compute a Cartesian product or run a row-at-a-time Python UDF.
SLOW_OPERATORS = ("Cartesian", "NestedLoopJoin", "BatchEvalPython")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextlib.contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Record the physical plan of every DataFrame checkpointed or written to Parquet within the context."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    original_parquet = DataFrameWriter.parquet

    def record_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    def record_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", record_checkpoint)
        patch.setattr(DataFrameWriter, "parquet", record_write)
        yield plans
