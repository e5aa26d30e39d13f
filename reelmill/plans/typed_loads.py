"""Load raw string data into typed tables, quarantining rejected rows."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    lit,
    nullif,
    timestamp_seconds,
    trim,
    when,
)

from reelmill.functions.list_cells import genre_names
from reelmill.functions.stars import (
    POINTS_PER_STAR,
    is_valid_rating,
    to_points,
    parse_rating,
)
from reelmill.functions.text import (
    is_blank,
    number,
    positive_or_null,
    valid_date,
    whole_number,
)
from reelmill.functions.times import is_valid_timestamp, parse_unix_seconds, utc_month
from reelmill.operators.expansion import repeat_rows
from reelmill.sources.columns import RATING_COLUMNS, require_columns
from reelmill.sources.folders import join_path
from reelmill.sources.parallel import run_concurrently
from reelmill.sources.scratch import materialize, store

TYPED_FOLDER = "typed"
QUARANTINE_FOLDER = "quarantine"


def cast_film_columns(films_df: DataFrame) -> DataFrame:
    """Cast raw catalog columns to their target types. Invalid values become null."""
    film_id = whole_number("id")
    return films_df.select(
        col("id").alias("raw_id"),
        film_id.alias("film_id"),
        film_id.isNotNull().alias("accepted"),
        nullif(trim("title"), lit("")).alias("title"),
        valid_date("release_date").alias("release_date"),
        coalesce(array_compact(genre_names()), array()).alias("genre_names"),
        positive_or_null(whole_number("budget")).alias("budget"),
        positive_or_null(whole_number("revenue")).alias("revenue"),
        positive_or_null(number("runtime")).alias("runtime"),
    )


def load_catalog(films_df: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the typed catalog and its quarantine table, which holds rows without an integer ID.

    Exact duplicates are dropped. Returns all written rows, with the quarantined rows also cast.
    """
    has_valid_id = whole_number("id").isNotNull()
    accepted_df, rejected_df = run_concurrently(
        [
            partial(
                store,
                cast_film_columns(films_df.filter(has_valid_id).distinct()),
                join_path(output_path, TYPED_FOLDER),
            ),
            partial(
                store,
                films_df.filter(~has_valid_id).distinct(),
                join_path(output_path, QUARANTINE_FOLDER),
            ),
        ]
    )
    return accepted_df.unionByName(cast_film_columns(rejected_df))


def rating_validation_error() -> Column:
    """Return the first validation error for a raw rating, or null if it is valid."""
    return (
        when(is_blank("userId"), "no_user")
        .when(is_blank("movieId"), "no_film")
        .when(~is_valid_rating("rating").eqNullSafe(True), "bad_rating")
        .when(~is_valid_timestamp("timestamp").eqNullSafe(True), "bad_time")
    )


def typed_rating_columns() -> list[Column]:
    """Return the typed `userId`, `movieId`, `rating`, `rated_at` and `month` of a valid raw rating."""
    epoch_seconds = col("timestamp").cast("bigint")
    return [
        col("userId"),
        col("movieId"),
        col("rating").cast("double"),
        timestamp_seconds(epoch_seconds).alias("rated_at"),
        utc_month(epoch_seconds).alias("month"),
    ]


def _write_partitioned_by_month(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with Parquet partitioned by month, and read it back.

    Rebalancing writes a single file for a small month and splits a large month across tasks.
    """
    rows.hint("rebalance", "month").write.option(
        "partitionOverwriteMode", "static"
    ).parquet(path, mode="overwrite", partitionBy="month")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def load_ratings(ratings_df: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the typed ratings, partitioned by month, and their quarantine of invalid and duplicate rows.

    Returns `row_count` and `rating_sum` per `outcome` and `month`, computed from the written files.
    """
    raw_df = require_columns(ratings_df, RATING_COLUMNS, "ratings").select(
        *RATING_COLUMNS
    )
    deduplicated_df = materialize(
        raw_df.groupBy(*RATING_COLUMNS)
        .count()
        .withColumn("outcome", rating_validation_error())
    )
    is_valid = col("outcome").isNull()
    rejected_count = col("count") - is_valid.cast("int")
    rejected_df = repeat_rows(deduplicated_df, rejected_count, "copy").select(
        *RATING_COLUMNS, coalesce("outcome", lit("repeat")).alias("outcome")
    )
    valid_df = deduplicated_df.filter(is_valid).select(*typed_rating_columns())
    loaded_df, quarantined_df = run_concurrently(
        [
            partial(
                _write_partitioned_by_month,
                valid_df,
                join_path(output_path, TYPED_FOLDER),
            ),
            partial(store, rejected_df, join_path(output_path, QUARANTINE_FOLDER)),
        ]
    )

    written_df = loaded_df.select(
        lit("loaded").alias("outcome"), "month", "rating"
    ).union(
        quarantined_df.select(
            "outcome",
            utc_month(parse_unix_seconds("timestamp")),
            when(col("outcome") == "repeat", parse_rating("rating")),
        )
    )
    return written_df.groupBy("outcome", "month").agg(
        count("*").alias("row_count"),
        (F.sum(to_points("rating")) / POINTS_PER_STAR).alias("rating_sum"),
    )
