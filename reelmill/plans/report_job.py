"""The report job: validate both inputs, compute five reports and write each as a JSON folder."""

import logging
import time
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, explode, from_json, lit

from reelmill.reports.genres import genre_counts_wide
from reelmill.reports.names import DEFAULT_NOUN, ReportNames
from reelmill.reports.ratings import (
    RATED_CATALOG_SCHEMA,
    SUMMARY_SCHEMA,
    rating_summary,
    top_rated,
)
from reelmill.reports.titles import distinct_title_count, releases_by_date
from reelmill.sources.columns import (
    RATING_COLUMNS,
    REQUIRED_CATALOG_COLUMNS,
    REQUIRED_RATING_COLUMNS,
    validate_catalog,
)
from reelmill.sources.csv_files import read_catalog, read_ratings
from reelmill.sources.deliveries import CsvDelivery
from reelmill.sources.json_folders import (
    read_json_folder,
    get_table_folder,
    write_json_folder,
)
from reelmill.sources.literals import create_literal_table
from reelmill.sources.parallel import run_concurrently

log = logging.getLogger(__name__)

REJECTED_FILES_FOLDER = "refused_files"


def build_reports(
    films_df: DataFrame, summary_df: DataFrame, noun: str = DEFAULT_NOUN
) -> dict[str, DataFrame]:
    """Build the five reports from the catalog and a rating summary, keyed by names based on `noun`."""
    names = ReportNames(noun)
    return {
        names.title_count: distinct_title_count(films_df, noun),
        names.averages: summary_df,
        names.top_five: top_rated(films_df, summary_df),
        names.releases: releases_by_date(films_df, noun),
        names.genres: genre_counts_wide(films_df, noun=noun),
    }


def _materialize_report(
    name: str, report: DataFrame, output_path: str, dry_run: bool
) -> tuple[str, int, int]:
    """Write a report, or only compute it in a dry run. Return its name, row count and column count."""
    start_time = time.monotonic()
    observation = Observation()
    observed_df = (
        report.observe(observation, count("*").alias("rows"))
        if report.columns
        else report
    )
    if dry_run:
        observed_df.write.format("noop").mode("overwrite").save()
    else:
        write_json_folder(observed_df, output_path, name)
    row_count = observation.get["rows"] if report.columns else 0
    log.info("%s: %d rows in %.2f s", name, row_count, time.monotonic() - start_time)
    return name, row_count, len(report.columns)


def run_reports(
    films_df: DataFrame,
    ratings_df: DataFrame,
    output_path: str,
    dry_run: bool = False,
    exact: bool = False,
    noun: str = DEFAULT_NOUN,
) -> DataFrame:
    """Overwrite the five report folders and return each `report`'s `row_count` and `column_count`.

    A dry run computes every report to surface data errors, but leaves the output path untouched.
    Each input is read once: four reports share the cached catalog and two the cached rating summary.
    """
    films_df = validate_catalog(films_df).select(*REQUIRED_CATALOG_COLUMNS)
    summary_df = rating_summary(ratings_df, exact)
    cached_dfs = [films_df.persist(), summary_df.persist()]
    try:
        run_concurrently(df.count for df in cached_dfs)
        stats = run_concurrently(
            partial(_materialize_report, name, report, output_path, dry_run)
            for name, report in build_reports(films_df, summary_df, noun).items()
        )
    finally:
        for df in cached_dfs:
            df.unpersist()
    return create_literal_table(
        films_df.sparkSession,
        stats,
        "report string, row_count bigint, column_count int",
    )


def run_report_job(
    spark: SparkSession,
    catalog_path: str,
    ratings_path: str,
    output_path: str,
    dry_run: bool = False,
    *,
    exact: bool = False,
    noun: str = DEFAULT_NOUN,
    catalog_options: Mapping[str, str] | None = None,
    ratings_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Call `run_reports` on two CSV inputs with headers. Options are passed to Spark's CSV reader."""
    films_df = read_catalog(spark, catalog_path, catalog_options)
    ratings_df = read_ratings(spark, ratings_path, ratings_options)
    return run_reports(films_df, ratings_df, output_path, dry_run, exact, noun)


def run_delivery_job(
    film_lines_df: DataFrame,
    rating_lines_df: DataFrame,
    output_path: str,
    dry_run: bool = False,
    *,
    exact: bool = False,
    noun: str = DEFAULT_NOUN,
) -> DataFrame:
    """Call `run_reports` on two deliveries of CSV files whose headers may differ.

    Files missing a required column are rejected and listed, with their missing columns, in the
    `refused_files` folder alongside the reports.
    """
    catalog, ratings = run_concurrently(
        [
            partial(CsvDelivery, film_lines_df, standard=True),
            partial(CsvDelivery, rating_lines_df),
        ]
    )
    rejected_files_df = (
        catalog.refused(REQUIRED_CATALOG_COLUMNS)
        .withColumn("source", lit("catalog"))
        .unionByName(
            ratings.refused(REQUIRED_RATING_COLUMNS).withColumn(
                "source", lit("ratings")
            )
        )
    )
    _materialize_report(REJECTED_FILES_FOLDER, rejected_files_df, output_path, dry_run)
    return run_reports(
        catalog.rows(REQUIRED_CATALOG_COLUMNS, REQUIRED_CATALOG_COLUMNS),
        ratings.rows(RATING_COLUMNS, REQUIRED_RATING_COLUMNS),
        output_path,
        dry_run,
        exact,
        noun,
    )


def read_reports(
    spark: SparkSession, output_path: str, noun: str = DEFAULT_NOUN
) -> DataFrame:
    """Read the five reports into one DataFrame: `report`, `item`, `title`, `avg_rating` and `total`."""

    def normalize_report(name: str, df: DataFrame, **column_mapping: str) -> DataFrame:
        output_cols = {target: col(source) for target, source in column_mapping.items()}
        return df.withColumns(output_cols).select(
            lit(name).alias("report"), *output_cols
        )

    names = ReportNames(noun)
    read_report = partial(read_json_folder, spark, output_path)
    genre_counts_df = spark.read.text(
        get_table_folder(output_path, names.genres)
    ).select(
        explode(from_json("value", "map<string, bigint>")).alias("column", "count")
    )
    report_dfs = [
        normalize_report(
            names.top_five,
            read_report(names.top_five, RATED_CATALOG_SCHEMA),
            item="id",
            title="title",
            avg_rating="avg_rating",
            total="count_of_ratings",
        ),
        normalize_report(
            names.averages,
            read_report(names.averages, SUMMARY_SCHEMA),
            item="movieId",
            avg_rating="avg_rating",
            total="count_of_ratings",
        ),
        normalize_report(
            names.title_count,
            read_report(names.title_count, f"`{names.title_count}` bigint"),
            total=names.title_count,
        ),
        normalize_report(
            names.releases,
            read_report(
                names.releases, f"release_date string, `{names.released_column}` bigint"
            ),
            item="release_date",
            total=names.released_column,
        ),
        normalize_report(names.genres, genre_counts_df, item="column", total="count"),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )
