"""Film-level rating distributions and trends over time.

Ratings are pre-aggregated to one row per film and value, day or month before any window function
runs, so window partition size is bounded by the rating scale or date range, not by film popularity.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    covar_pop,
    floor,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    unix_date,
    when,
)

from reelmill import views
from reelmill.functions.stars import POINTS_PER_STAR, mean_stars
from reelmill.functions.text import number
from reelmill.functions.times import month_number, utc_day, utc_month
from reelmill.operators.joins import lookup_join
from reelmill.sources.scratch import materialize


def _select_film_ratings(ratings: DataFrame) -> DataFrame:
    return views.scored(ratings).filter(col("movieId").isNotNull())


def _count_over(window: WindowSpec) -> Column:
    return F.sum("rating_count").over(window)


def _mean_over(window: WindowSpec) -> Column:
    return mean_stars(F.sum("points").over(window), _count_over(window))


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Compute each film's whole-star histogram, exact median rating and standard deviation."""
    value = col("value")
    count = col("rating_count")
    histogram = views.aggregate_rating_totals(
        _select_film_ratings(ratings), "movieId", col("points").alias("value")
    )
    film_window = Window.partitionBy("movieId")
    with_film_stats = histogram.withColumns(
        {
            "size": _count_over(film_window),
            "centre": F.sum("points").over(film_window) / _count_over(film_window),
            "last": _count_over(film_window.orderBy("value")),
        }
    )
    total_count = col("size")
    cumulative_count = col("last")
    is_median_bin = (2 * (cumulative_count - count) <= total_count) & (
        2 * cumulative_count >= total_count
    )
    variance = F.sum(count * F.pow(value - col("centre"), 2)) / F.sum(count)
    whole_stars = floor(value / POINTS_PER_STAR)
    return with_film_stats.groupBy("movieId").agg(
        views.pooled_count(),
        *(
            F.sum(when(whole_stars == n, count).otherwise(0)).alias(f"stars_{n}")
            for n in range(6)
        ),
        (avg(when(is_median_bin, value)) / POINTS_PER_STAR).alias("median_rating"),
        when(F.count("*") > 1, sqrt(variance) / POINTS_PER_STAR)
        .otherwise(0.0)
        .alias("spread"),
    )


def monthly_trend(ratings: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Aggregate each film's ratings by UTC month, with cumulative and trailing calendar-month stats."""
    month = utc_month("seconds").alias("month")
    monthly_totals = views.aggregate_rating_totals(
        views.filter_valid_timestamps(_select_film_ratings(ratings)), "movieId", month
    )
    month_window = Window.partitionBy("movieId").orderBy(month_number("month"))
    cumulative_window = month_window.rowsBetween(Window.unboundedPreceding, 0)
    return monthly_totals.select(
        "movieId",
        "month",
        "rating_count",
        views.mean_from_totals().alias("mean_rating"),
        _count_over(cumulative_window).alias("running_count"),
        _mean_over(cumulative_window).alias("running_mean"),
        _mean_over(month_window.rangeBetween(1 - trailing_months, 0)).alias(
            "trailing_mean"
        ),
    )


def rating_bursts(
    ratings: DataFrame, min_ratings: int = 20, factor: int = 5, prior_days: int = 28
) -> DataFrame:
    """Find days when a film got at least `min_ratings` and `factor` times its trailing daily average."""
    day = utc_day("seconds").alias("day")
    daily_totals = materialize(
        views.aggregate_rating_totals(
            views.filter_valid_timestamps(_select_film_ratings(ratings)), "movieId", day
        )
    )
    has_min_ratings = col("rating_count") >= min_ratings
    candidate_films = materialize(
        daily_totals.filter(has_min_ratings).select("movieId").distinct()
    )
    prior_window = (
        Window.partitionBy("movieId")
        .orderBy(unix_date("day"))
        .rangeBetween(-prior_days, -1)
    )
    return (
        daily_totals.join(candidate_films, "movieId")
        .select(
            "movieId",
            "day",
            "rating_count",
            views.mean_from_totals().alias("mean_rating"),
            coalesce(_count_over(prior_window), lit(0)).alias("prior_count"),
            _mean_over(prior_window).alias("prior_mean"),
        )
        .filter(
            has_min_ratings
            & (col("rating_count") * prior_days >= col("prior_count") * factor)
        )
    )


def burst_newcomers(ratings: DataFrame) -> DataFrame:
    """Compute the share of ratings in each of the `rating_bursts` from users first seen that day.

    A premiere attracts existing users, while vote stuffing uses new accounts whose mean rating differs.
    """
    dated_ratings = views.filter_valid_timestamps(ratings).withColumn(
        "day", utc_day("seconds")
    )
    first_seen = dated_ratings.groupBy("userId").agg(
        F.min("day").alias("first_day"), F.count("*").alias("rows")
    )
    film_ratings = _select_film_ratings(dated_ratings).select(
        "movieId", "day", "userId", "points"
    )
    burst_ratings = lookup_join(
        film_ratings,
        rating_bursts(ratings).select("movieId", "day"),
        ["movieId", "day"],
    )
    is_new_user = col("day").eqNullSafe(col("first_day"))

    def mean_where(condition: Column) -> Column:
        return mean_stars(F.sum(when(condition, col("points"))), count_if(condition))

    return (
        lookup_join(burst_ratings, first_seen, "userId", "left", weight="rows")
        .groupBy("movieId", "day")
        .agg(
            F.count("*").alias("rating_count"),
            (count_if(is_new_user) / F.count("*")).alias("newcomer_share"),
            mean_where(is_new_user).alias("newcomer_mean"),
            mean_where(~is_new_user).alias("others_mean"),
        )
    )


def rating_by_film_age(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate ratings by calendar years since release; pre-release ratings have an age of -1."""
    releases = (
        views.aggregate_per_film(films, views.earliest_release_date())
        .dropna()
        .toDF("movieId", "released")
    )
    film_ratings = views.filter_valid_timestamps(_select_film_ratings(ratings)).select(
        "movieId", "points", utc_day("seconds").alias("day")
    )
    age = when(col("day") < col("released"), -1).otherwise(
        F.year("day") - F.year("released")
    )
    film_age_totals = views.aggregate_rating_totals(
        lookup_join(film_ratings, releases, "movieId"),
        "movieId",
        age.alias("age_years"),
    )
    return film_age_totals.groupBy("age_years").agg(
        views.pooled_count(), F.count("*").alias("film_count"), views.pooled_mean()
    )


def vote_agreement(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Correlate mean user ratings with the catalog's external score for each release decade."""
    vote_average = number("vote_average")
    external_score = F.max(
        when((vote_average > 0) & (vote_average <= 10), vote_average)
    ).alias("outside")
    year = F.year("release_date")
    film_scores = (
        views.aggregate_per_film(films, external_score, views.earliest_release_date())
        .dropna(subset="outside")
        .join(views.film_rating_totals(ratings), "id")
        .select(
            (year - year % 10).alias("decade"),
            "outside",
            views.mean_from_totals().alias("users"),
        )
    )
    both_have_variance = (F.min("outside") < F.max("outside")) & (
        F.min("users") < F.max("users")
    )
    correlation = try_divide(
        covar_pop("outside", "users"), stddev_pop("outside") * stddev_pop("users")
    )
    return film_scores.groupBy("decade").agg(
        F.count("*").alias("film_count"),
        avg("outside").alias("mean_outside_score"),
        avg("users").alias("mean_user_score"),
        when((F.count("*") >= 3) & both_have_variance, correlation).alias(
            "correlation"
        ),
    )
