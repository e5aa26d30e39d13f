"""Batch job entry points for the tables in a data directory. Output defaults to a scratch path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelmill.plans import extracts, relational, report_job, typed_loads, upserts
from reelmill.plans.editions import VersionedReports, validate_changes
from reelmill.reports.names import DEFAULT_NOUN
from reelmill.sources import tables
from reelmill.sources.scratch import new_scratch_path


def report_job_from_files(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    noun: str = DEFAULT_NOUN,
) -> DataFrame:
    """Build the five reports from the delivered CSV files, skipping files missing a required column."""
    store_path = store_path or new_scratch_path(spark, "reports")
    film_lines_df = tables.table(spark, data_dir, "film_file_lines")
    rating_lines_df = tables.table(spark, data_dir, "rating_file_lines")
    report_job.run_delivery_job(film_lines_df, rating_lines_df, store_path, noun=noun)
    return report_job.read_reports(spark, store_path, noun)


def typed_catalog_load(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Load the catalog into a typed table, quarantining rows without a valid ID."""
    store_path = store_path or new_scratch_path(spark, "catalog")
    return typed_loads.load_catalog(tables.films(spark, data_dir), store_path)


def typed_ratings_load(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Load ratings into a typed table partitioned by month, quarantining invalid and duplicate rows."""
    store_path = store_path or new_scratch_path(spark, "ratings")
    return typed_loads.load_ratings(tables.ratings(spark, data_dir), store_path)


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each changed film, with validity intervals."""
    return upserts.catalog_history(tables.film_changes(spark, data_dir))


def catalog_relational_load(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Normalize the catalog into film, genre, company, country, language and link tables."""
    store_path = store_path or new_scratch_path(spark, "relational")
    return relational.load_relational(tables.films(spark, data_dir), store_path)


def report_change_feed(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    noun: str = DEFAULT_NOUN,
) -> DataFrame:
    """Return the report rows that change after applying the catalog changes and the rating feed.

    The columns of all four inputs are validated before anything is written.
    """
    initial_inputs = tables.films(spark, data_dir), tables.ratings(spark, data_dir)
    updates = validate_changes(
        tables.film_changes(spark, data_dir)
    ), tables.rating_feed(spark, data_dir)
    editions = VersionedReports(
        spark, store_path or new_scratch_path(spark, "editions"), noun
    )
    editions.load(*initial_inputs)
    editions.update("updated", *updates)
    return editions.changed_rows("updated")


def small_input_extract(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Write CSV extracts with a 10% sample of users for test runs, and return the written rows."""
    inputs = tables.films(spark, data_dir), tables.ratings(spark, data_dir)
    films_df, ratings_df = extracts.write_extract(
        *inputs, store_path or new_scratch_path(spark, "extract")
    )
    catalog_rows_df = films_df.select(
        lit("catalog").alias("source"), col("id").alias("film_id"), "title"
    )
    tagged_df = ratings_df.withColumns(
        {"source": lit("ratings"), "film_id": col("movieId")}
    )
    rating_rows_df = tagged_df.select(
        "source", "film_id", "userId", "rating", "timestamp"
    )
    return catalog_rows_df.unionByName(rating_rows_df, allowMissingColumns=True)
