"""Entry points that run the data quality audits on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.quality import audits, duplicates
from reelmill.sources import tables


def catalog_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each catalog column: null, blank and distinct counts, maximum length and mode."""
    return audits.profile_columns(tables.films(spark, data_dir))


def repeated_catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate catalog ids and the columns in which their rows differ."""
    return audits.find_duplicate_ids(tables.films(spark, data_dir))


def genre_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog rows that the genre reports skip or miscount, by reason."""
    return audits.genre_cell_audit(tables.films(spark, data_dir))


def unmatched_film_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated films missing from the catalog, and catalog films with no ratings."""
    return audits.find_unmatched_ids(
        tables.films(spark, data_dir), tables.ratings(spark, data_dir)
    )


def duplicate_film_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalog ids that refer to the same film."""
    return duplicates.duplicate_groups(tables.films(spark, data_dir))


def merged_film_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's mean rating, merging duplicate ids and keeping one rating per user."""
    films = tables.films(spark, data_dir)
    ratings = tables.ratings(spark, data_dir)
    return duplicates.merged_film_ratings(films, ratings)


def truncation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much truncating ratings to whole stars understates each film's average."""
    return audits.truncation_loss(tables.ratings(spark, data_dir))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rating feed's invalid, duplicate, late and early records per day."""
    return audits.feed_health(tables.rating_feed(spark, data_dir))
