"""Ranking and window operations that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnull,
    lit,
    row_number,
    spark_partition_id,
)

from reelmill.operators.joins import lookup_join
from reelmill.operators.sizing import get_shuffle_partitions
from reelmill.sources.scratch import materialize


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based rank in `place`.

    For `k` up to 1,000, Spark also applies the limit before the shuffle, so each task shuffles at
    most `k` rows per group regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= k)


def add_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the cumulative sum of `amount` within each group, including the current row.

    The input is range-partitioned into evenly sized slices. Each slice sums its own rows, offset by
    the group's total over the preceding slices. Group keys must not be null, and `order` must have
    no ties within a group.
    """
    sliced_df = materialize(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    keys = [*group_cols, "_slice"]
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    amounts_df = sliced_df.withColumn("_amount", amount)
    offsets_df = (
        amounts_df.groupBy(*keys)
        .agg(F.sum("_amount").alias("_amount"))
        .withColumn("_amount", coalesce(F.sum("_amount").over(offset_window), lit(0)))
        .withColumn("_is_start", lit(True))
    )
    # Add each offset as an extra row that sorts first in its slice, and give each slice its own task.
    combined_df = amounts_df.unionByName(
        offsets_df, allowMissingColumns=True
    ).repartitionById(get_shuffle_partitions(df), "_slice")
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(isnull("_is_start"), *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals_df = combined_df.withColumn(
        "_total", F.sum("_amount").over(running_window)
    ).filter(isnull("_is_start"))
    return totals_df.select(*df.columns, col("_total").alias(output_col))


def add_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a `row_number` for groups of any size. The preconditions of `add_running_total` apply."""
    return add_running_total(df, group_cols, order, lit(1), output_col)


def add_lead_columns(
    numbered_df: DataFrame,
    group_cols: Sequence[str],
    row_number_col: str,
    offset: int,
    **columns: str
) -> DataFrame:
    """Compute `lead` for row-numbered groups of any size.

    Each `name=column` argument adds `name` with the value of `column` from `offset` rows ahead.
    """
    lead_df = numbered_df.select(
        *group_cols,
        (col(row_number_col) - offset).alias(row_number_col),
        *(col(column).alias(name) for name, column in columns.items()),
    )
    return numbered_df.join(lead_df, [*group_cols, row_number_col], "left")


def exact_median(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Return each group's median of a non-null column, averaging the middle two for an even count."""
    histogram_df = materialize(
        df.groupBy(group_col, value_col).agg(count("*").alias("_rows"))
    )
    sizes_df = histogram_df.groupBy(group_col).agg(F.sum("_rows").alias("_size"))
    cumulative_df = add_running_total(
        histogram_df, [group_col], [value_col], col("_rows"), "_last"
    )
    rows_before = col("_last") - col("_rows")
    last_rank = col("_last")
    group_size = col("_size")
    joined_df = lookup_join(cumulative_df, sizes_df, group_col, weight="_size")
    middle_df = joined_df.filter(
        (2 * rows_before <= group_size) & (2 * last_rank >= group_size)
    )
    return middle_df.groupBy(group_col).agg(avg(value_col).alias(output_col))
