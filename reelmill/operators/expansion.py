"""Row-expanding transformations that distribute large groups across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelmill.operators.sizing import spread

ROWS_PER_CHUNK = 1 << 16
MEMBERS_PER_BLOCK = 512
TILE_COLUMNS = ("_low", "_high")


def repeat_rows(df: DataFrame, last: Column, name: str) -> DataFrame:
    """Repeat each row `last` times, numbering the copies from 1 in the column `name`."""
    chunks_df = (
        df.withColumn("_last", last.cast("bigint"))
        .filter(col("_last") > 0)
        .withColumn("_first", explode(sequence(lit(1), "_last", lit(ROWS_PER_CHUNK))))
    )
    chunk_end = least(col("_first") + (ROWS_PER_CHUNK - 1), "_last")
    return spread(chunks_df, *df.columns, "_first").select(
        *df.columns, explode(sequence("_first", chunk_end)).alias(name)
    )


def generate_tiled_pairs(
    df: DataFrame,
    group: Sequence[str],
    member_cols: Sequence[str],
    group_size_col: str,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Return all unordered member pairs per group, as the group columns plus structs `a` and `b`.

    The first of `member_cols` must be unique within a group, and `a` has the smaller value in it.
    `group_size_col` holds an upper bound on the group's size and must be constant within the group.

    Large groups are split into blocks and each pair of blocks forms a separate tile, so no task holds
    more than two blocks of a group. The output is still quadratic in the group size, so callers should
    first filter out groups, or merge members, that can be handled more cheaply.

    `partition_cols` is an optional subset of `group`. Groups with the same values in these columns must
    have the same `group_size_col` value, so they are tiled identically. The result then also includes
    `TILE_COLUMNS` and is partitioned by `partition_cols` and tile, so a pair can be counted across
    those groups without a shuffle.
    """
    id_col = member_cols[0]
    num_blocks = ceil(col(group_size_col) / MEMBERS_PER_BLOCK)
    replicated_df = df.select(
        *group,
        struct(*member_cols).alias("_member"),
        pmod(xxhash64(id_col), num_blocks).alias("_block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("_partner"),
    )
    replicated_df = replicated_df.withColumns(
        {"_low": least("_block", "_partner"), "_high": greatest("_block", "_partner")}
    )
    tiles_df = (
        spread(replicated_df, *(partition_cols or group), *TILE_COLUMNS)
        .groupBy(*group, *TILE_COLUMNS)
        .agg(
            collect_list(when(col("_block") == col("_low"), col("_member"))).alias(
                "_xs"
            ),
            collect_list(when(col("_block") == col("_high"), col("_member"))).alias(
                "_ys"
            ),
        )
    )
    x, y = col("_x"), col("_y")
    is_ordered = x[id_col] < y[id_col]
    return (
        tiles_df.withColumn("_x", explode("_xs"))
        .withColumn("_y", explode("_ys"))
        .filter(is_ordered | (col("_low") < col("_high")))
        .select(
            *group,
            *(TILE_COLUMNS if partition_cols else ()),
            when(is_ordered, x).otherwise(y).alias("a"),
            when(is_ordered, y).otherwise(x).alias("b"),
        )
    )
