"""Helpers for embedding small Python values in a query plan as literals."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, DataType, StructType


def typed_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Convert a list or dict, which may be nested or empty, to a single typed literal."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame that the optimizer knows is small and that needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(records, ArrayType(schema)))
    )
