"""User-level rating analytics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    avg,
    col,
    collect_set,
    count_distinct,
    desc,
    explode,
    lag,
    max_by,
    min_by,
    split,
    timestamp_seconds,
    transform,
    url_decode,
    url_encode,
    when,
)

from reelmill import views
from reelmill.functions.stars import is_liked_rating, recency
from reelmill.functions.times import (
    SECONDS_PER_DAY,
    month_number,
    parse_unix_seconds,
    utc_day,
    utc_month,
)
from reelmill.operators.joins import lookup_join
from reelmill.operators.ordering import top_k_per_group
from reelmill.operators.sizing import ROWS_PER_TASK, repartition_by_row_count
from reelmill.sources.scratch import materialize

HEAVY_USER_ROWS = ROWS_PER_TASK // 8


def rater_profile(ratings: DataFrame) -> DataFrame:
    """Summarize each user's rating volume, activity period and mean rating.

    `crowd_mean` averages all users' ratings of the same films, so a higher `mean_rating` indicates a
    lenient rater.
    """
    valid_ratings = views.drop_null_rating_keys(views.scored(ratings))
    user_film_totals = materialize(
        views.aggregate_rating_totals(valid_ratings, "userId", "movieId")
    )
    film_stats = user_film_totals.groupBy("movieId").agg(
        views.pooled_mean().alias("film_mean"), F.count("*").alias("raters")
    )
    count = col("rating_count")
    user_stats = (
        lookup_join(user_film_totals, film_stats, "movieId", weight="raters")
        .groupBy("userId")
        .agg(
            views.pooled_count(),
            F.count("*").alias("film_count"),
            views.pooled_mean(),
            (F.sum(count * col("film_mean")) / F.sum(count)).alias("crowd_mean"),
        )
    )
    seconds = parse_unix_seconds("timestamp")
    activity = (
        valid_ratings.select("userId", seconds.alias("seconds"))
        .groupBy("userId")
        .agg(
            timestamp_seconds(F.min("seconds")).alias("first_rated_at"),
            timestamp_seconds(F.max("seconds")).alias("last_rated_at"),
            count_distinct(utc_day("seconds")).alias("active_days"),
        )
    )
    return user_stats.join(activity, "userId")


def _count_by_genre_combination(with_genres: DataFrame, rows: int) -> DataFrame:
    """Count distinct films per user and `genres` combination, and partition the result by user."""
    combinations = (
        repartition_by_row_count(with_genres, rows, "userId", "genres")
        .groupBy("userId", "genres")
        .agg(count_distinct("movieId").alias("count"))
    )
    return repartition_by_row_count(combinations, rows, "userId")


def _flag_distinct_user_films(with_genres: DataFrame, rows: int) -> DataFrame:
    """Partition by user and set `count` to 1 for the first row of each film and 0 for duplicates."""
    previous_movie_id = lag("movieId").over(
        Window.partitionBy("userId").orderBy("movieId")
    )
    count = when(col("movieId") == previous_movie_id, 0).otherwise(1)
    by_user = repartition_by_row_count(with_genres, rows, "userId", steps=2)
    return by_user.select("userId", "genres", count.alias("count"))


def _per_genre(film_counts: DataFrame, genres: Column) -> DataFrame:
    return (
        film_counts.withColumn(
            "film_count", F.sum("count").over(Window.partitionBy("userId"))
        )
        .withColumn("genre", explode(genres))
        .groupBy("userId", "film_count", "genre")
        .agg(F.sum("count").alias("genre_films"))
    )


def _count_with_encoded_genres(
    user_films: DataFrame, genre_sets: DataFrame
) -> DataFrame:
    """Count films per genre, shuffling URL-encoded strings to avoid array offsets and padding.

    Pre-aggregating by genre combination costs an extra shuffle, so it is only used when a heavy user
    would skew a task.
    """
    rows_per_user = user_films.groupBy("userId").count()
    rows, max_user_rows = (
        rows_per_user.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    count_films = (
        _count_by_genre_combination
        if max_user_rows > HEAVY_USER_ROWS
        else _flag_distinct_user_films
    )
    encoded_genres = genre_sets.withColumn(
        "genres", array_join(transform("genres", url_encode), ",")
    )
    with_genres = lookup_join(user_films, encoded_genres, "movieId", hashed=True)
    film_counts = count_films(with_genres, rows)
    return _per_genre(film_counts, split("genres", ",")).withColumn(
        "genre", url_decode("genre")
    )


def count_films_per_genre(
    user_films: DataFrame, films: DataFrame, compact: bool = False
) -> DataFrame:
    """Count distinct films per user and genre (`genre_films`) and per user (`film_count`).

    Films without a genre are excluded from both counts. Films are pre-aggregated by genre
    combination, which bounds the rows per user, and genres are exploded after the last shuffle.
    Both shuffles scale their partition count with the row count, so memory per task stays constant.

    `compact` returns the same rows with less shuffle. Row order may differ, which would change the
    output of a seeded model such as k-means.
    """
    user_film_ids = user_films.select("userId", "movieId")
    genre_sets = views.genre_sets(films)
    if compact:
        return _count_with_encoded_genres(user_film_ids, genre_sets)
    with_genres = lookup_join(user_film_ids, genre_sets, "movieId", hashed=True)
    return _per_genre(
        _count_by_genre_combination(with_genres, user_film_ids.count()), col("genres")
    )


def favourite_genres(films: DataFrame, ratings: DataFrame, k: int = 3) -> DataFrame:
    """Return each user's top `k` genres by liked films, with each genre's share of those films."""
    liked_counts = count_films_per_genre(
        views.drop_null_rating_keys(ratings.filter(is_liked_rating("rating"))),
        films,
        compact=True,
    )
    return top_k_per_group(
        liked_counts, ["userId"], [desc("genre_films"), "genre"], k
    ).select(
        "userId",
        "place",
        "genre",
        col("genre_films").alias("liked_films"),
        (col("genre_films") / col("film_count")).alias("share"),
    )


def cohort_retention(ratings: DataFrame) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the month of their first rating."""
    active_months = (
        views.filter_valid_timestamps(ratings)
        .filter(col("userId").isNotNull())
        .groupBy("userId")
        .agg(collect_set(utc_month("seconds")).alias("months"))
        .select(array_min("months").alias("cohort"), "months")
        .select("cohort", explode("months").alias("month"))
    )
    months_since = (month_number("month") - month_number("cohort")).alias(
        "months_since"
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort"))
    return (
        active_months.groupBy("cohort", months_since)
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def rating_revisions(ratings: DataFrame) -> DataFrame:
    """Count user-film pairs re-rated at a later time, grouped by first and last whole-star rating."""
    recency_key = recency("seconds", "stars")
    days_between = (F.max("seconds") - F.min("seconds")) / SECONDS_PER_DAY
    return (
        views.filter_valid_timestamps(
            views.scored(views.drop_null_rating_keys(ratings))
        )
        .groupBy("userId", "movieId")
        .agg(
            min_by("stars", recency_key).cast("int").alias("first_stars"),
            max_by("stars", recency_key).cast("int").alias("last_stars"),
            days_between.alias("days"),
        )
        .filter(col("days") > 0)
        .groupBy("first_stars", "last_stars")
        .agg(
            F.count("*").alias("revision_count"), avg("days").alias("mean_days_between")
        )
    )
