"""Incremental updates of the five reports, published atomically as versioned editions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, left, length, lit, when

from reelmill.plans.report_job import build_reports, read_reports
from reelmill.plans.upserts import (
    CHANGE_FIELDS,
    FILM_FIELDS,
    INITIAL_LOAD_BATCH,
    StoredCatalog,
    open_totals_table,
)
from reelmill.reports.names import DEFAULT_NOUN, ReportNames
from reelmill.reports.ratings import rating_totals, summarize_totals
from reelmill.sources.columns import validate_catalog, validate_ratings, require_columns
from reelmill.sources.folders import join_path
from reelmill.sources.json_folders import read_json_folder, write_json_folder
from reelmill.sources.parallel import run_concurrently
from reelmill.sources.scratch import materialize, scratch_scope
from reelmill.sources.stored import MergeTable

REPORT_ROW_SCHEMA = (
    "report_no int, item string, title string, avg_rating double, total bigint"
)
CHANGED_ROWS_FOLDER = "changed_rows"


def validate_changes(changes_df: DataFrame) -> DataFrame:
    return require_columns(
        changes_df, ["id", *FILM_FIELDS, *CHANGE_FIELDS], "catalog changes"
    )


class VersionedReports:
    """Publishes one edition per run: a folder with the five reports and their changed rows.

    An edition is committed atomically after all its folders are written, and is immutable from then
    on. Readers that use `current_path` therefore see a consistent snapshot even if a run fails.
    Retries are idempotent: they complete the run without applying its changes or ratings twice.
    """

    def __init__(self, spark: SparkSession, path: str, noun: str = DEFAULT_NOUN):
        self.spark = spark
        self.path = path
        self.names = ReportNames(noun)
        self.catalog = StoredCatalog(spark, join_path(path, "state", "catalog"))
        self.totals = open_totals_table(spark, join_path(path, "state", "totals"))
        self.published = MergeTable(
            spark, join_path(path, "state", "published"), REPORT_ROW_SCHEMA
        )

    def edition_path(self, run_id: str) -> str:
        return join_path(self.path, "editions", run_id)

    def current_path(self) -> str | None:
        """Return the path of the latest committed edition, or None if there is none."""
        run_id = self.published.last_batch()
        return run_id and self.edition_path(run_id)

    def _rows(self, run_id: str) -> DataFrame:
        """Read an edition's reports, numbered from 1, with the noun suffix stripped from genres."""
        names = self.names
        report = col("report")
        item = col("item")
        report_order = [
            names.title_count,
            names.averages,
            names.top_five,
            names.releases,
            names.genres,
        ]
        genre = left(item, length(item) - len(f" {names.noun}"))
        return read_reports(self.spark, self.edition_path(run_id), names.noun).select(
            array_position(lit(report_order), report).cast("int").alias("report_no"),
            when(report == names.genres, genre).otherwise(item).alias("item"),
            "title",
            "avg_rating",
            "total",
        )

    def _publish(self, run_id: str) -> None:
        if self.published.has(run_id):
            return
        output_path = self.edition_path(run_id)
        with scratch_scope(self.spark):
            films_df = materialize(self.catalog.read())
            summary_df = materialize(summarize_totals(self.totals.read()))
            reports = build_reports(films_df, summary_df, self.names.noun)
            run_concurrently(
                partial(write_json_folder, df, output_path, name)
                for name, df in reports.items()
            )
            edition_df = materialize(self._rows(run_id))
            deltas_df = edition_df.withColumn("delta", lit(1)).union(
                self.published.read().withColumn("delta", lit(-1))
            )
            changed_df = (
                deltas_df.groupBy(edition_df.columns)
                .agg(F.sum("delta").alias("delta"))
                .filter("delta != 0")
            )
            write_json_folder(changed_df, output_path, CHANGED_ROWS_FOLDER)
            self.published.replace(run_id, edition_df)

    def load(self, films_df: DataFrame, ratings_df: DataFrame) -> None:
        """Publish the initial edition from the catalog and historical ratings. Later calls are no-ops."""
        films_df = validate_catalog(films_df)
        ratings_df = validate_ratings(ratings_df)
        self.catalog.load(films_df)
        self.totals.apply(INITIAL_LOAD_BATCH, rating_totals(ratings_df))
        self._publish(INITIAL_LOAD_BATCH)

    def update(self, run_id: str, changes_df: DataFrame, ratings_df: DataFrame) -> None:
        """Apply catalog changes and new ratings, then publish the edition for `run_id`."""
        changes_df = validate_changes(changes_df)
        ratings_df = validate_ratings(ratings_df)
        self.catalog.merge(run_id, changes_df)
        self.totals.apply(run_id, rating_totals(ratings_df))
        self._publish(run_id)

    def changed_rows(self, run_id: str) -> DataFrame:
        """Return the diff from the previous edition; `delta` is the net change in each row's count."""
        schema = f"{REPORT_ROW_SCHEMA}, delta bigint"
        return read_json_folder(
            self.spark, self.edition_path(run_id), CHANGED_ROWS_FOLDER, schema
        )
