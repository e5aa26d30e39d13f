"""Enrich streaming ratings with the catalog version in effect at their arrival time."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_seconds,
    when,
)

from reelmill import views
from reelmill.functions.times import SECONDS_PER_DAY
from reelmill.operators.joins import lookup_join
from reelmill.operators.ordering import add_running_total
from reelmill.plans.upserts import INITIAL_LOAD_BATCH
from reelmill.sources.columns import require_columns
from reelmill.sources.scratch import materialize
from reelmill.sources.stored import SMALL_PAGE_ROWS, KeyedTable
from reelmill.streaming.job import StreamJob

DELIVERY_COLUMNS = ["delivery_id", "movieId", "received_at"]
VERSION_COLUMNS = ["changed_at", "change_id", "state", "title", "genres"]
VERSION_SCHEMA = (
    "changed_at timestamp, change_id bigint, state string, title string, genres string"
)
ENRICHED_SCHEMA = f"delivery_id bigint, movieId string, received_at timestamp, day bigint, {VERSION_SCHEMA}"


def _epoch_day(timestamp_col: str) -> Column:
    """Return UTC days since the epoch. Parquet keeps statistics for integers but not Spark's timestamps."""
    return floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY)


def _get_latest_enrichments(labels: DataFrame) -> DataFrame:
    """Keep each delivery's latest enrichment, since a late change can only move it to a newer version."""
    return (
        labels.groupBy(*DELIVERY_COLUMNS, "day")
        .agg(F.max(struct(*VERSION_COLUMNS)).alias("entry"))
        .select(*DELIVERY_COLUMNS, "day", "entry.*")
    )


def _build_initial_versions(films: DataFrame) -> DataFrame:
    """Use each film's first row, ordered by title then genres, as a version that predates all changes."""
    films = require_columns(films, ["id", "title", "genres"], "catalog")
    first_row = F.min(
        struct(isnull("title"), "title", isnull("genres"), "genres")
    ).alias("first")
    return views.aggregate_per_film(films, first_row).select(
        col("id").alias("movieId"),
        lit(None).cast("timestamp").alias("changed_at"),
        lit(None).cast("bigint").alias("change_id"),
        lit("listed").alias("state"),
        "first.title",
        "first.genres",
    )


def _changes_to_versions(changes: DataFrame) -> DataFrame:
    is_upsert = ~col("is_delete")
    return views.drop_null_ids(changes).select(
        col("id").alias("movieId"),
        "changed_at",
        "change_id",
        when(is_upsert, "listed").otherwise("deleted").alias("state"),
        *(when(is_upsert, col(name)).alias(name) for name in ("title", "genres")),
    )


def join_as_of(deliveries: DataFrame, versions: DataFrame) -> DataFrame:
    """Left join each delivery to its film's latest version as of its arrival. Versions must be distinct.

    Both inputs are unioned into one timeline, where a running count of versions gives each delivery
    the version number to join on. So neither a film's deliveries nor its versions must fit in one task.
    """
    has_movie_id = isnotnull("movieId")
    is_version = isnull("delivery_id")
    timeline = deliveries.filter(has_movie_id).unionByName(
        versions, allowMissingColumns=True
    )
    order_by = [
        coalesce("received_at", "changed_at"),
        ~is_version,
        "change_id",
        "delivery_id",
    ]
    numbered = materialize(
        add_running_total(
            timeline, ["movieId"], order_by, is_version.cast("int"), "number"
        )
    )
    join_keys = ["movieId", "number"]
    delivery_rows = numbered.filter(~is_version)
    version_rows = numbered.filter(is_version)
    enriched = lookup_join(
        delivery_rows.drop(*VERSION_COLUMNS),
        version_rows.select(*join_keys, *VERSION_COLUMNS),
        join_keys,
        "left",
    )
    all_deliveries = enriched.unionByName(
        deliveries.filter(~has_movie_id), allowMissingColumns=True
    )
    return all_deliveries.fillna("unknown", "state").select(
        *DELIVERY_COLUMNS, *VERSION_COLUMNS
    )


class EnrichedRatings(StreamJob):
    """Enrich each delivery with its film's `state`, title and genres as of its arrival time.

    The state is 'listed', 'deleted' or 'unknown'. Each batch enriches its own deliveries and
    reprocesses stored ones that its changes may affect, so either stream can run ahead of the other.
    Start the job on the combined stream returned by `both`.

    Versions are sorted by film, and enriched rows by arrival day and film. A batch therefore reads only
    its own films' versions, plus the changed films' enriched rows from the day of its earliest change.
    """

    def __init__(self, spark: SparkSession, path: str, films: DataFrame):
        super().__init__(spark, path)
        make_keyed_table = partial(
            KeyedTable, spark, key="movieId", page_rows=SMALL_PAGE_ROWS
        )
        self.labels = make_keyed_table(
            self.folder("labels"),
            ENRICHED_SCHEMA,
            merge=_get_latest_enrichments,
            period="day",
        )
        film_version_schema = f"movieId string, {VERSION_SCHEMA}"
        self.entries = make_keyed_table(
            self.folder("entries"), film_version_schema, merge=DataFrame.dropDuplicates
        )
        self.entries.apply(INITIAL_LOAD_BATCH, _build_initial_versions(films))

    @staticmethod
    def both(feed: DataFrame, changes: DataFrame) -> DataFrame:
        """Union the two streams so that a single checkpoint tracks the offsets of both."""
        return feed.select(DELIVERY_COLUMNS).unionByName(
            changes, allowMissingColumns=True
        )

    def _covered(self, new_versions: DataFrame) -> DataFrame:
        """Return the stored enriched rows for deliveries received at or after a change to their film."""
        earliest_changes = new_versions.groupBy("movieId").agg(
            F.min("changed_at").alias("since")
        )
        first_day = new_versions.agg(F.min(_epoch_day("changed_at"))).first()[0]
        is_recent = isnull("day") | (col("day") >= first_day)
        candidates = self.labels.lookup(
            earliest_changes.select("movieId"), lambda df: df.filter(is_recent)
        )
        return lookup_join(candidates, earliest_changes, "movieId").filter(
            "received_at >= since"
        )

    def absorb(self, batch_id: int, batch_df: DataFrame) -> None:
        if self.labels.has(batch_id):
            return
        new_versions = materialize(_changes_to_versions(batch_df))
        self.entries.apply(batch_id, new_versions)
        new_deliveries = batch_df.filter(isnotnull("delivery_id")).select(
            DELIVERY_COLUMNS
        )
        deliveries = materialize(
            new_deliveries.union(self._covered(new_versions).select(DELIVERY_COLUMNS))
        )
        versions = materialize(self.entries.lookup(deliveries.select("movieId")))
        self.labels.apply(
            batch_id,
            join_as_of(deliveries, versions).withColumn(
                "day", _epoch_day("received_at")
            ),
        )

    def read(self) -> DataFrame:
        return self.labels.read().select(
            "delivery_id", "movieId", "state", "change_id", "title", "genres"
        )
