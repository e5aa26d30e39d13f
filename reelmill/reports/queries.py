"""Entry points that build the reports from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.reports import genres, ratings, titles
from reelmill.reports.names import DEFAULT_NOUN
from reelmill.sources import tables

FEATURED_GENRES = ("Melodrama", "Farce", "Suspense", "Caper", "Fable", "Opera")


def distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's distinct (title, id) pairs."""
    return titles.distinct_titles(tables.films(spark, data_dir))


def distinct_title_count(
    spark: SparkSession, data_dir: str, noun: str = DEFAULT_NOUN
) -> DataFrame:
    """Count the distinct (title, id) pairs."""
    return titles.distinct_title_count(tables.films(spark, data_dir), noun)


def releases_by_date(
    spark: SparkSession, data_dir: str, noun: str = DEFAULT_NOUN
) -> DataFrame:
    """Count releases per raw release date string."""
    return titles.releases_by_date(tables.films(spark, data_dir), noun)


def releases_by_year(
    spark: SparkSession, data_dir: str, noun: str = DEFAULT_NOUN
) -> DataFrame:
    """Count releases per calendar year."""
    return titles.releases_by_year(tables.films(spark, data_dir), noun)


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's average rating and rating count, truncating ratings to whole stars."""
    return ratings.rating_summary(tables.ratings(spark, data_dir))


def rating_summary_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's average rating and rating count, without truncating ratings."""
    return ratings.rating_summary(tables.ratings(spark, data_dir), exact=True)


def catalog_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every catalog row with its average rating and rating count."""
    films = tables.films(spark, data_dir)
    return ratings.catalog_with_ratings(films, rating_summary(spark, data_dir))


def top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five top-rated catalog rows, truncating ratings to whole stars."""
    return ratings.top_rated(
        tables.films(spark, data_dir), rating_summary(spark, data_dir)
    )


def top_rated_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five top-rated catalog rows, without truncating ratings."""
    return ratings.top_rated(
        tables.films(spark, data_dir), rating_summary_exact(spark, data_dir)
    )


def genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per film and listed genre."""
    return genres.explode_genres(tables.films(spark, data_dir))


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog entries per genre."""
    return genres.genre_counts(tables.films(spark, data_dir))


def genre_counts_wide(
    spark: SparkSession, data_dir: str, noun: str = DEFAULT_NOUN
) -> DataFrame:
    """Return the single-row genre report, unpivoted because its schema depends on the data."""
    return genres.unpivot_report(
        genres.genre_counts_wide(tables.films(spark, data_dir), noun=noun)
    )


def genre_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a film-by-genre count matrix for the featured genres."""
    return genres.build_genre_matrix(tables.films(spark, data_dir), FEATURED_GENRES)
