"""Readers for the Parquet tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.sources.columns import validate_catalog, validate_ratings
from reelmill.sources.folders import join_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog and validate its required columns."""
    return validate_catalog(table(spark, data_dir, "films"))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating history and validate its required columns."""
    return validate_ratings(table(spark, data_dir, "ratings"))


def rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings received after the historical load, with `delivery_id` and `received_at`."""
    return validate_ratings(table(spark, data_dir, "rating_feed"), "rating feed")


def film_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog's change log of updates and deletes."""
    return table(spark, data_dir, "film_changes")
