"""Query entry points that run the analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.insights import genres, leaderboards, production, raters, reception
from reelmill.sources.tables import films, rating_feed, ratings


def top_rated_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five top-rated films per genre."""
    return leaderboards.top_rated_per_genre(
        films(spark, data_dir), ratings(spark, data_dir)
    )


def top_rated_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five top-rated films per release year."""
    return leaderboards.top_rated_per_year(
        films(spark, data_dir), ratings(spark, data_dir)
    )


def weighted_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 films by Bayesian average rating."""
    return leaderboards.weighted_top_rated(
        films(spark, data_dir), ratings(spark, data_dir)
    )


def leaderboard_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's rank before and after applying the rating feed."""
    return leaderboards.leaderboard_moves(
        films(spark, data_dir), ratings(spark, data_dir), rating_feed(spark, data_dir)
    )


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute film, rating and distinct rater counts and mean ratings per genre."""
    return genres.genre_rating_summary(films(spark, data_dir), ratings(spark, data_dir))


def genre_year_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate films and ratings by release year and genre, counting each film once in totals."""
    return genres.genre_year_cube(films(spark, data_dir), ratings(spark, data_dir))


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of genres."""
    return genres.genre_pairs(films(spark, data_dir))


def genre_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total budget, total revenue and median return per genre."""
    return genres.genre_box_office(films(spark, data_dir))


def film_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's rating histogram, median and spread."""
    return reception.rating_distribution(ratings(spark, data_dir))


def film_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's monthly, cumulative and rolling twelve-month mean rating."""
    return reception.monthly_trend(ratings(spark, data_dir))


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a film's rating volume spiked."""
    return reception.rating_bursts(ratings(spark, data_dir))


def burst_newcomers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each rating burst came from accounts first seen that day."""
    return reception.burst_newcomers(ratings(spark, data_dir))


def rating_by_film_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by the film's age at the time of rating."""
    return reception.rating_by_film_age(
        films(spark, data_dir), ratings(spark, data_dir)
    )


def vote_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare user ratings with the catalog's external score, by release decade."""
    return reception.vote_agreement(films(spark, data_dir), ratings(spark, data_dir))


def company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate films, revenue and ratings per production company."""
    return production.company_scorecard(
        films(spark, data_dir), ratings(spark, data_dir)
    )


def collection_sequels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each film's mean rating with that of the previous release in its collection."""
    return production.collection_sequels(
        films(spark, data_dir), ratings(spark, data_dir)
    )


def country_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films per production country and per spoken language."""
    return production.country_language_counts(films(spark, data_dir))


def rater_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's rating volume, active period and rating tendency."""
    return raters.rater_profile(ratings(spark, data_dir))


def rater_favourite_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's three favourite genres."""
    return raters.favourite_genres(films(spark, data_dir), ratings(spark, data_dir))


def rater_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new raters."""
    return raters.cohort_retention(ratings(spark, data_dir))


def rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how ratings change when a user rates the same film again."""
    return raters.rating_revisions(ratings(spark, data_dir))
