"""The cleaned views of the catalog and the ratings that most analyses start from.

Ids are compared as exact strings everywhere: '7', '007' and '7 ' are three films. A film is a distinct
non-null id, regardless of how many catalog rows share it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode_outer,
    lit,
    size,
    sort_array,
)

from reelmill.functions.list_cells import genre_names
from reelmill.functions.stars import (
    is_liked_rating,
    is_valid_rating,
    mean_stars,
    to_points,
)
from reelmill.functions.text import (
    has_letter,
    positive_or_null,
    valid_date,
    whole_number,
    words,
)
from reelmill.functions.times import is_valid_timestamp


def min_title() -> Column:
    """Return the lexicographically smallest title across a film's rows."""
    return F.min("title").alias("title")


def earliest_release_date() -> Column:
    """Return the earliest valid release date across a film's rows."""
    return F.min(valid_date("release_date")).alias("release_date")


def max_amount(column: str) -> Column:
    """Return the highest positive budget or revenue across a film's rows."""
    return F.max(positive_or_null(whole_number(column))).alias(column)


def drop_null_ids(films: DataFrame) -> DataFrame:
    return films.filter(col("id").isNotNull())


def aggregate_per_film(films: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return one row per film, with the given aggregates over its catalog rows."""
    return drop_null_ids(films).groupBy("id").agg(*agg_exprs)


def aggregate_per_film_with_genres(films: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Like `aggregate_per_film`, plus `genres`, a sorted and possibly empty array of distinct genres.

    Rows are exploded by genre first, so `agg_exprs` must be insensitive to duplicate rows.
    """
    exploded_df = drop_null_ids(films).withColumn(
        "_genre", explode_outer(genre_names())
    )
    return exploded_df.groupBy("id").agg(
        sort_array(collect_set("_genre")).alias("genres"), *agg_exprs
    )


def genre_sets(films: DataFrame) -> DataFrame:
    """Return `movieId` and `genres` for films with at least one genre, for joining to ratings."""
    genres_df = aggregate_per_film_with_genres(films).filter(size("genres") > 0)
    return genres_df.withColumnRenamed("id", "movieId")


def tokenize_overviews(films: DataFrame) -> DataFrame:
    """Return `id` and the overview's `words` for films whose overview contains a letter.

    If a film has several such overviews, the lexicographically smallest is used.
    """
    overviews_df = aggregate_per_film(
        films.filter(has_letter("overview")), F.min("overview").alias("overview")
    )
    return overviews_df.select("id", words("overview").alias("words"))


def drop_null_rating_keys(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null `userId` or `movieId`."""
    return ratings.filter(col("userId").isNotNull() & col("movieId").isNotNull())


def scored(ratings: DataFrame) -> DataFrame:
    """Keep rows with a valid rating and add it as the `stars` and `points` columns."""
    stars = col("rating").try_cast("double")
    return ratings.filter(is_valid_rating("rating")).withColumns(
        {"stars": stars, "points": to_points(stars)}
    )


def filter_valid_timestamps(ratings: DataFrame) -> DataFrame:
    """Keep rows with a valid timestamp and add it as the `seconds` column."""
    seconds = col("timestamp").try_cast("bigint")
    return ratings.filter(is_valid_timestamp("timestamp")).withColumn(
        "seconds", seconds
    )


def aggregate_rating_totals(scored_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return `rating_count` and the sum of `points` per key. The totals can be rolled up further."""
    return scored_df.groupBy(*keys).agg(
        count("*").alias("rating_count"), F.sum("points").alias("points")
    )


def film_rating_totals(ratings: DataFrame) -> DataFrame:
    """Return the totals of each film's valid ratings, keyed by `id` like the catalog."""
    valid_df = scored(ratings).filter(col("movieId").isNotNull())
    return aggregate_rating_totals(valid_df, col("movieId").alias("id"))


def mean_from_totals() -> Column:
    """Compute the mean rating from a single row of totals."""
    return mean_stars("points", "rating_count")


def pooled_count() -> Column:
    """Sum `rating_count` over a group of totals, treating nulls as zero."""
    return coalesce(F.sum("rating_count"), lit(0)).alias("rating_count")


def pooled_mean() -> Column:
    """Compute `mean_rating` over a group of totals, weighted by rating count."""
    return mean_stars(F.sum("points"), F.sum("rating_count")).alias("mean_rating")


def distinct_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct (`userId`, `movieId`) pairs, regardless of the rating value."""
    return drop_null_rating_keys(ratings).select("userId", "movieId").distinct()


def likes(ratings: DataFrame) -> DataFrame:
    """Return the distinct (`userId`, `movieId`) pairs rated four stars or more."""
    return distinct_rated_pairs(ratings.filter(is_liked_rating("rating")))
