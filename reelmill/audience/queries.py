"""Entry points that run the audience analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.audience import influence, lookalikes, neighbours, stuffing
from reelmill.sources.scratch import new_scratch_path
from reelmill.sources.tables import ratings


def similar_films_by_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's ten nearest neighbours by shared fans."""
    return neighbours.similar_films(ratings(spark, data_dir))


def liked_film_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules from one or two liked films to another liked film."""
    return neighbours.liked_film_rules(ratings(spark, data_dir))


def approx_lookalike_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of accounts that rated nearly the same films."""
    return lookalikes.lookalike_raters(ratings(spark, data_dir))


def film_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score films by influence. A film scores highly if its fans also like other influential films."""
    return influence.walk_rank(ratings(spark, data_dir))


def vote_stuffing_cleanup(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Return average ratings excluding suspect accounts, and store those accounts and their quarantined rows."""
    return stuffing.clean_ratings(
        ratings(spark, data_dir), store_path or new_scratch_path(spark, "cleanup")
    )
