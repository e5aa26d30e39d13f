"""Aggregation and counting helpers for hot keys that occur in every partition."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, log2, spark_partition_id

from reelmill.operators.sizing import get_shuffle_partitions


def aggregate_in_two_stages(
    input_df: DataFrame, keys: Sequence[str], **agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Group by `keys` and aggregate each named column with its function, such as `F.sum` or `F.min`.

    In a regular aggregation, one reducer receives a partial result from every task for each hot key.
    Pre-aggregating buckets of tasks limits this fan-in to about the square root of the task count.
    """
    bucket = spark_partition_id() % math.ceil(
        math.sqrt(get_shuffle_partitions(input_df))
    )
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    partial_df = (
        input_df.withColumn("_team", bucket).groupBy(*keys, "_team").agg(*agg_exprs)
    )
    return partial_df.groupBy(*keys).agg(*agg_exprs)


def find_heavy_hitters(
    counts_df: DataFrame, weight_col: str, max_rows: int
) -> DataFrame:
    """Return all rows whose weight reaches the lowest power of two that selects at most `max_rows`.

    Weights must be positive. The size limit allows the result to be broadcast, which keeps hot keys
    out of a shuffle of the remaining rows. The input is scanned twice and never sorted.
    """
    log2_bucket = floor(log2(weight_col))
    for bucket, row_count in sorted(
        counts_df.groupBy(log2_bucket).count().collect(), reverse=True
    ):
        max_rows -= row_count
        if max_rows < 0:
            return counts_df.filter(log2_bucket > bucket)
    return counts_df
