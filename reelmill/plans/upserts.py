"""Persisted tables that are maintained by incremental batch merges.

Merges are idempotent: a batch ID that was already applied is skipped, so an interrupted job can be
rerun safely. The result is independent of batch boundaries and row order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from reelmill import views
from reelmill.functions.stars import recency
from reelmill.operators.joins import lookup_join
from reelmill.operators.ordering import add_row_number, add_lead_columns
from reelmill.reports.names import ReportNames
from reelmill.reports.ratings import (
    SUMMARY_SCHEMA,
    TOTALS_SCHEMA,
    add_totals,
    rating_totals,
    summarize_totals,
)
from reelmill.sources.columns import validate_catalog
from reelmill.sources.folders import join_path
from reelmill.sources.json_folders import read_json_folder, write_json_folder
from reelmill.sources.stored import SMALL_PAGE_ROWS, KeyedTable, MergeTable

INITIAL_LOAD_BATCH = "first-load"

FILM_FIELDS = ("title", "release_date", "genres")
CHANGE_FIELDS = ("changed_at", "change_id", "is_delete")


def _get_latest_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("userId", "movieId").agg(
        max_by("rating", recency(unix_seconds("rated_at"), "rating")).alias("rating"),
        F.max("rated_at").alias("rated_at"),
    )


class CurrentRatings:
    """The latest rating per user and film. Timestamp ties go to the highest rating."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "userId string, movieId string, rating double, rated_at timestamp"
        self.table = MergeTable(spark, path, schema, _get_latest_ratings)

    def merge(self, batch_id: str | int, ratings: DataFrame) -> None:
        """Upsert raw ratings, ignoring rows with a null key or an invalid rating or timestamp."""
        valid_ratings = views.filter_valid_timestamps(
            views.scored(views.drop_null_rating_keys(ratings))
        ).select(
            "userId",
            "movieId",
            col("stars").alias("rating"),
            timestamp_seconds("seconds").alias("rated_at"),
        )
        self.table.apply(batch_id, valid_ratings)

    def read(self) -> DataFrame:
        return self.table.read()


def settle_catalog(rows: DataFrame) -> DataFrame:
    """Return the latest change record for each id, or its original rows if it has no changes."""
    is_change = col("change_id").isNotNull()
    latest_change = F.max(struct(*CHANGE_FIELDS, *FILM_FIELDS)).alias("last")
    latest_changes = (
        rows.filter(is_change).groupBy("id").agg(latest_change).select("id", "last.*")
    )
    changed_ids = latest_changes.select("id", lit(True).alias("changed"))
    original_rows = lookup_join(rows.filter(~is_change), changed_ids, "id", "left")
    return (
        original_rows.filter(col("changed").isNull())
        .drop("changed")
        .unionByName(latest_changes)
    )


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    return views.drop_null_ids(changes).select("id", *FILM_FIELDS, *CHANGE_FIELDS)


def drop_tombstones(rows: DataFrame) -> DataFrame:
    """Filter out delete markers from the merged catalog rows."""
    return rows.filter(~col("is_delete")).select("id", *FILM_FIELDS, "change_id")


def catalog_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a `version`, `valid_from` and `valid_to` for each change.

    The latest version has a null `valid_to`. A version superseded at the same timestamp has an
    empty validity interval.
    """
    distinct_changes = filter_valid_changes(changes).distinct()
    versions = add_row_number(
        distinct_changes, ["id"], ["changed_at", "change_id"], "version"
    )
    return add_lead_columns(
        versions, ["id"], "version", 1, valid_to="changed_at"
    ).select(
        "id",
        "version",
        "change_id",
        col("changed_at").alias("valid_from"),
        "valid_to",
        "is_delete",
        *FILM_FIELDS,
    )


class StoredCatalog:
    """A persisted catalog that supports inserts, updates and deletes.

    Deletes are retained as tombstones so that a late-arriving older update can't restore the film.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "id string, title string, release_date string, genres string, "
            "changed_at timestamp, change_id bigint, is_delete boolean"
        )
        self.table = KeyedTable(
            spark, path, schema, "id", settle_catalog, page_rows=SMALL_PAGE_ROWS
        )

    def load(self, films: DataFrame) -> None:
        """Load the initial catalog snapshot. Subsequent calls have no effect."""
        snapshot = validate_catalog(films).select(
            "id",
            *FILM_FIELDS,
            lit(None).cast("timestamp").alias("changed_at"),
            lit(None).cast("bigint").alias("change_id"),
            lit(False).alias("is_delete"),
        )
        self.table.apply(INITIAL_LOAD_BATCH, snapshot)

    def merge(self, batch_id: str | int, changes: DataFrame) -> None:
        self.table.apply(batch_id, filter_valid_changes(changes))

    def read(self) -> DataFrame:
        """Return each current row's `id`, `title`, `release_date`, `genres` and source `change_id`."""
        return drop_tombstones(self.table.read())


def open_totals_table(spark: SparkSession, path: str) -> MergeTable:
    """Open the table of rating totals, stored unrounded so that rounding errors don't accumulate."""
    return MergeTable(spark, path, TOTALS_SCHEMA, add_totals)


class IncrementalRatingSummary:
    """The average ratings report, refreshed from stored totals without rescanning past ratings."""

    def __init__(self, spark: SparkSession, state_path: str, output_path: str):
        self.spark = spark
        self.totals = open_totals_table(spark, join_path(state_path, "totals"))
        self.output_path = output_path

    def refresh(self, batch_id: str | int, ratings: DataFrame) -> None:
        """Merge raw ratings into the totals and overwrite the JSON report, even on a retried batch."""
        self.totals.apply(batch_id, rating_totals(ratings))
        write_json_folder(
            summarize_totals(self.totals.read()), self.output_path, ReportNames.averages
        )

    def read(self) -> DataFrame:
        return read_json_folder(
            self.spark, self.output_path, ReportNames.averages, SUMMARY_SCHEMA
        )
