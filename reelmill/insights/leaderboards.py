"""Film rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    when,
    year,
)

from reelmill import views
from reelmill.functions.stars import POINTS_PER_STAR
from reelmill.operators.joins import lookup_join
from reelmill.operators.ordering import add_running_total, top_k_per_group
from reelmill.reports.ratings import (
    add_totals,
    ranking_order,
    rating_summary,
    rating_totals,
    summarize_totals,
)
from reelmill.sources.scratch import materialize


def _filter_rated_films(summary: DataFrame) -> DataFrame:
    return summary.filter(col("avg_rating").isNotNull()).withColumnRenamed(
        "movieId", "id"
    )


def _top_films_per_group(rated_films: DataFrame, group_col: str, k: int) -> DataFrame:
    return top_k_per_group(rated_films, [group_col], ranking_order(), k).select(
        group_col, "place", "id", "title", "avg_rating", "count_of_ratings"
    )


def top_rated_per_genre(films: DataFrame, ratings: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` films per genre, ranked by the averages from `rating_summary`."""
    films_with_genres = views.aggregate_per_film_with_genres(films, views.min_title())
    rated_films = films_with_genres.join(
        _filter_rated_films(rating_summary(ratings)), "id"
    )
    return _top_films_per_group(
        rated_films.withColumn("genre", explode("genres")), "genre", k
    )


def top_rated_per_year(films: DataFrame, ratings: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` films per release year, ranked by the averages from `rating_summary`."""
    films_with_dates = views.aggregate_per_film(
        films, views.min_title(), views.earliest_release_date()
    ).dropna(subset="release_date")
    rated_films = films_with_dates.join(
        _filter_rated_films(rating_summary(ratings)), "id"
    )
    return _top_films_per_group(
        rated_films.withColumn("release_year", year("release_date")), "release_year", k
    )


def weighted_top_rated(
    films: DataFrame, ratings: DataFrame, k: int = 100, prior_votes: int = 25
) -> DataFrame:
    """Return the top `k` films by Bayesian average, adding `prior_votes` votes at the global mean.

    Films with few ratings shrink toward the global mean, so one high rating can't top the ranking.
    """
    film_totals = materialize(
        views.aggregate_rating_totals(views.scored(ratings), col("movieId").alias("id"))
    )
    global_mean = lit(film_totals.agg(views.pooled_mean()).first()[0]).cast("double")
    film_mean = views.mean_from_totals()
    bayesian_mean = (col("points") / POINTS_PER_STAR + prior_votes * global_mean) / (
        col("rating_count") + prior_votes
    )
    # Clamp the score between the film and global means so floating-point error can't break ties.
    score = greatest(
        least(film_mean, global_mean),
        least(greatest(film_mean, global_mean), bayesian_mean),
    )

    candidates = views.aggregate_per_film(films, views.min_title()).join(
        film_totals, "id"
    )
    sort_order = [desc("score"), desc("rating_count"), asc("id")]
    top_films = (
        candidates.select(
            "id",
            "title",
            "rating_count",
            film_mean.alias("mean_rating"),
            score.alias("score"),
        )
        .orderBy(*sort_order)
        .limit(k)
    )
    return top_films.select(
        row_number().over(Window.orderBy(*sort_order)).alias("place"),
        *top_films.columns
    )


def leaderboard_moves(
    films: DataFrame, existing_ratings: DataFrame, new_ratings: DataFrame
) -> DataFrame:
    """Return each rated catalog film's average and rank before and after adding `new_ratings`.

    Ties share a rank. Tied films are grouped first, so only distinct rank keys need to be sorted.
    """
    catalog_ids = (
        views.drop_null_ids(films).select(col("id").alias("movieId")).distinct()
    )
    totals_before = materialize(rating_totals(existing_ratings))
    totals_after = add_totals(totals_before.unionByName(rating_totals(new_ratings)))
    combined_totals = totals_before.withColumn("board", lit("before")).unionByName(
        totals_after.withColumn("board", lit("after"))
    )
    entries = materialize(
        _filter_rated_films(
            summarize_totals(combined_totals.join(catalog_ids, "movieId"), "board")
        )
    )

    rank_keys = ["board", "avg_rating", "count_of_ratings"]
    tie_counts = entries.groupBy(*rank_keys).agg(count("*").alias("tied"))
    sort_order = [desc("avg_rating"), desc("count_of_ratings")]
    ranks = add_running_total(
        tie_counts, ["board"], sort_order, col("tied"), "last_place"
    ).withColumn("rank", col("last_place") - col("tied") + 1)

    def pivot_value(board: str, column: str):
        return F.max(when(col("board") == board, col(column)))

    return (
        lookup_join(entries, ranks, rank_keys, weight="tied")
        .groupBy("id")
        .agg(
            pivot_value("before", "avg_rating").alias("avg_before"),
            pivot_value("after", "avg_rating").alias("avg_after"),
            pivot_value("before", "rank").alias("rank_before"),
            pivot_value("after", "rank").alias("rank_after"),
        )
        .withColumn("places_gained", col("rank_before") - col("rank_after"))
    )
