"""Partitioning and size-estimation helpers based on session configuration and query plans."""

import math
import re

from pyspark.sql import DataFrame, Row

ROWS_PER_TASK = 1 << 19


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across the whole cluster before a row-expanding or compute-heavy step.

    The explicit partition count stops adaptive query execution from coalescing partitions that are
    small but expensive to process.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def repartition_by_row_count(
    df: DataFrame, rows: int, *keys: str, steps: int = 1
) -> DataFrame:
    """Repartition a DataFrame of at most `rows` rows to limit the number of rows per task.

    For a stage that buffers its rows for several `steps` at once, the partition count is multiplied
    by `steps`.
    """
    if rows <= ROWS_PER_TASK:
        return df.repartition(*keys)
    num_partitions = max(get_shuffle_partitions(df), math.ceil(rows / ROWS_PER_TASK))
    return df.repartition(steps * num_partitions, *keys)


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes, negative if disabled."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= get_broadcast_threshold(df)


def requires_shuffle(df: DataFrame) -> bool:
    """Return whether the physical plan contains a shuffle exchange."""
    return bool(
        re.search(
            r"[-:] Exchange ", df._jdf.queryExecution().executedPlan().treeString()
        )
    )


def collect_pivot_values(labels_df: DataFrame) -> list[Row]:
    """Collect pivot values to the driver, raising if they exceed `spark.sql.pivotMaxValues`."""
    max_values = int(labels_df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    pivot_values = labels_df.limit(max_values + 1).collect()
    if len(pivot_values) > max_values:
        raise ValueError(
            f"over {max_values} labels would each need a column (spark.sql.pivotMaxValues)"
        )
    return pivot_values
