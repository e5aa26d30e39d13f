"""Small DataFrames built from literals. Unlike `createDataFrame` on a list, no Python workers start."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from `rows` and a DDL schema such as 'name string, total bigint'."""
    structs = array(*(struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(structs.cast(f"array<struct<{schema}>>"))
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    return create_literal_table(spark, [], schema).limit(0)
