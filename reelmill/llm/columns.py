"""Helpers for deriving columns from text and adding them to DataFrames with arbitrary schemas."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    md5,
    struct,
    unhex,
)
from pyspark.sql.types import StructType

from reelmill.llm.arrays import BATCH_BYTES, balanced_slices, byte_sizes, release_memory
from reelmill.operators.joins import lookup_join

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_text_udf(
    make_batch_fn: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Build an Arrow UDF over a text column and optional extra columns, batched evenly by text bytes.

    `make_batch_fn` runs once per task and returns the function to apply to each batch. The UDF is
    marked nondeterministic only to stop the optimizer from duplicating the call into a filter.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            columns = batch.flatten()
            for row_slice in balanced_slices(byte_sizes(columns[0]), batch_bytes):
                release_memory()
                yield batch_fn(*(column[row_slice] for column in columns))
        release_memory()

    udf = arrow_udf(process_batches, return_type).asNondeterministic()
    return lambda *columns: udf(struct(*columns))


def use_small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit, since both the JVM and Python buffer whole batches."""
    spark.conf.set(ARROW_BATCH_BYTES_KEY, str(2 * BATCH_BYTES))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Apply `use_small_batches` to actions in the `with` block, then restore the previous limit."""
    previous_limit = spark.conf.get(ARROW_BATCH_BYTES_KEY)
    use_small_batches(spark)
    try:
        yield
    finally:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, previous_limit)


def sanitize_utf8(name: str) -> Column:
    """Cast the column to string and replace invalid UTF-8, which Python would fail to decode."""
    return make_valid_utf8(col(name).cast("string"))


def text_digest(name: str) -> Column:
    """Return the 16-byte MD5 digest used to match duplicate texts. Null is hashed as an empty string."""
    return unhex(md5(coalesce(col(name).cast("string"), lit(""))))


def quoted(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into one struct so their names can't collide with a job's internal columns."""
    return struct(*map(quoted, df.columns))


def expand_row_struct(
    packed_df: DataFrame, row_col: str, new_columns: dict[str, Column]
) -> DataFrame:
    """Flatten the struct `row_col` and append `new_columns`, replacing same-named fields in place."""
    schema: StructType = packed_df.schema[row_col].dataType
    existing = {
        name.lower(): col(row_col).getField(name).alias(name) for name in schema.names
    }
    added = {name.lower(): column.alias(name) for name, column in new_columns.items()}
    return packed_df.select(*(existing | added).values())


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any existing column of the same name."""
    packed_df = df.select(row_struct(df).alias("row"), struct_col.alias("computed"))
    names = packed_df.schema["computed"].dataType.names
    return expand_row_struct(
        packed_df, "row", {name: col("computed").getField(name) for name in names}
    )


def join_by_text_digest(df: DataFrame, text_col: str, per_text: DataFrame) -> DataFrame:
    """Pack each row into a `row` struct and left join it to `per_text` on the text's `digest`.

    Heavily duplicated texts are salted whether or not they have a match in `per_text`.
    """
    packed_df = df.select(
        row_struct(df).alias("row"), text_digest(text_col).alias("digest")
    )
    return lookup_join(packed_df, per_text, "digest", "left")
