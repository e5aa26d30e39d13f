"""Queries that read and validate the raw CSV files in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    lit,
    size,
    when,
)

from reelmill.sources.columns import (
    CATALOG_COLUMNS,
    RATING_COLUMNS,
    REQUIRED_CATALOG_COLUMNS,
    REQUIRED_RATING_COLUMNS,
)
from reelmill.sources.deliveries import CsvDelivery
from reelmill.sources.tables import table


def csv_scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the catalog files as one record per line, using each file's own header."""
    return CsvDelivery(table(spark, data_dir, "film_file_lines")).rows(CATALOG_COLUMNS)


def csv_scan_catalog_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the catalog files as standard CSV, allowing quotes and line breaks in quoted fields."""
    return CsvDelivery(table(spark, data_dir, "film_file_lines"), standard=True).rows(
        CATALOG_COLUMNS
    )


def csv_scan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rating files, using each file's own header."""
    return CsvDelivery(table(spark, data_dir, "rating_file_lines")).rows(RATING_COLUMNS)


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input file's missing required columns and whether the file is accepted."""
    catalog_checks = CsvDelivery(table(spark, data_dir, "film_file_lines")).check(
        REQUIRED_CATALOG_COLUMNS
    )
    rating_checks = CsvDelivery(table(spark, data_dir, "rating_file_lines")).check(
        REQUIRED_RATING_COLUMNS
    )
    file_checks = catalog_checks.withColumn("source", lit("catalog")).unionByName(
        rating_checks.withColumn("source", lit("ratings"))
    )
    has_user_id = coalesce(array_contains("names", "userId"), lit(False))
    return file_checks.select(
        "source",
        "file_id",
        array_join("missing", ",").alias("missing"),
        (size("missing") == 0).alias("accepted"),
        when(col("source") == "ratings", has_user_id).alias("has_user_id"),
    )
