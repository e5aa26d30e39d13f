"""Equi-joins that handle skewed join keys."""

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from reelmill.operators.sizing import (
    requires_shuffle,
    get_shuffle_partitions,
    is_broadcastable,
    spread,
)
from reelmill.sources.scratch import materialize

SPLITS_PER_PARTITION = 8
HOT_KEY_MIN_ROWS = 1000
UNHASHABLE_TYPE = re.compile(r"\bmap<|\bvariant\b")


class Salt:
    """Splits hot join keys into salt buckets of about one eighth of an average partition.

    A key is salted only if it exceeds one bucket, so there are fewer than eight hot keys per
    partition regardless of data size. This bound makes the hot keys safe to broadcast.
    """

    def __init__(self, hot_keys_df: DataFrame, keys: Sequence[str]):
        self.hot = broadcast(hot_keys_df)
        self.keys = list(keys)

    @classmethod
    def if_needed(
        cls,
        key_weights_df: DataFrame,
        keys: Sequence[str],
        weight: str,
        num_partitions: int | None = None,
    ) -> "Salt | None":
        """Return a `Salt` for the hot keys, or None if there are none.

        `key_weights_df` has one row per key, with a `weight` proportional to the key's row count.
        """
        fraction = try_divide(weight, key_weights_df.agg(F.sum(weight)).scalar())
        num_salts = ceil(
            fraction
            * (num_partitions or get_shuffle_partitions(key_weights_df))
            * SPLITS_PER_PARTITION
        )
        hot_df = key_weights_df.select(*keys, num_salts.alias("_parts")).filter(
            col("_parts") > 1
        )
        hot_keys = hot_df.toArrow()
        return (
            cls(hot_df.sparkSession.createDataFrame(hot_keys, hot_df.schema), keys)
            if len(hot_keys)
            else None
        )

    def _with_parts(self, df: DataFrame) -> DataFrame:
        return df.join(self.hot, self.keys, "left")

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add the salt column `_part`. Rows with a null key never match, so they can take any salt.

        Hashing the partition ID spreads out exact duplicates. Unlike a random number or a row
        counter, it is deterministic across task retries.
        """
        hashable_cols = [
            name for name, dtype in df.dtypes if not UNHASHABLE_TYPE.search(dtype)
        ]
        row_hash = xxhash64(spark_partition_id(), *hashable_cols)
        has_null_key = reduce(operator.or_, map(isnull, self.keys))
        salt = when(has_null_key, row_hash).when(
            isnotnull("_parts"), pmod(row_hash, "_parts")
        )
        return self._with_parts(df).select(
            *df.columns, salt.otherwise(0).alias("_part")
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt value (`_part`) of its key."""
        salts = sequence(lit(0), coalesce("_parts", lit(1)) - 1)
        return self._with_parts(lookup_df).select(
            *lookup_df.columns, explode(salts).alias("_part")
        )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    weight: str | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join `df` to `lookup_df`, which has at most one row per key. `how` is 'inner' or 'left'.

    A lookup within the session's broadcast threshold uses a regular Spark join. A larger one uses a
    shuffle join with hot keys salted.

    If the lookup contains every potential hot key and a column with key frequencies, pass that column
    as `weight` to skip the counting pass. Without `weight`, `df` is materialized first if it requires
    a shuffle, to avoid recomputing it, and the lookup may have multiple rows per key.

    Set `hashed` to use a shuffle hash join instead of a sort-merge join. Each task then holds its
    partition of the lookup in memory.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not is_broadcastable(lookup_df):
        lookup_df = materialize(lookup_df)
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, keys, how)
    if not weight and requires_shuffle(df):
        df = materialize(df)
    salt = Salt.if_needed(
        lookup_df if weight else df.groupBy(keys).count(), keys, weight or "count"
    )
    if salt:
        df = salt.scatter(df)
        lookup_df = salt.replicate(lookup_df)
        keys = [*keys, "_part"]
    joined_df = df.join(
        lookup_df.hint("shuffle_hash") if hashed else lookup_df, keys, how
    )
    return joined_df.drop("_part") if salt else joined_df


def selective_join(
    df: DataFrame,
    key_counts_df: DataFrame,
    on: str | Sequence[str],
    predicate: Column,
    *,
    weight: str,
) -> DataFrame:
    """Inner join `df` to the rows of `key_counts_df` that satisfy `predicate`.

    `key_counts_df` has one row per key, with its row count in `weight`. Unmatched rows are still
    shuffled, so an excluded key can cause skew. Keys with more than `HOT_KEY_MIN_ROWS` rows therefore
    stay in the lookup to be salted, and are filtered after the join.
    """
    is_hot_key = col(weight) > HOT_KEY_MIN_ROWS
    lookup_df = key_counts_df.withColumn("_wanted", predicate).filter(
        col("_wanted") | is_hot_key
    )
    return (
        lookup_join(df, lookup_df, on, weight=weight).filter("_wanted").drop("_wanted")
    )


def join_group_members(
    df: DataFrame,
    members_df: DataFrame,
    on: str,
    member_col: str,
    group_size_col: str,
    block_size: int,
) -> DataFrame:
    """Join each row to all members of its group, for groups that may be large on both sides.

    Both inputs must hold the group's member count in `group_size_col`. Members are hashed into
    blocks of about `block_size`, and the group's rows in `df` are replicated to every block.
    """
    num_blocks = ceil(col(group_size_col) / block_size)
    df = df.withColumn("_block", explode(sequence(lit(0), num_blocks - 1)))
    members_df = members_df.withColumn(
        "_block", pmod(xxhash64(member_col), num_blocks)
    ).drop(group_size_col)
    return spread(df, on, "_block").join(members_df, [on, "_block"]).drop("_block")
