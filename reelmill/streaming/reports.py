"""Streaming jobs that incrementally maintain the standard reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, max_by

from reelmill.plans.upserts import (
    INITIAL_LOAD_BATCH,
    StoredCatalog,
    drop_tombstones,
    settle_catalog,
    filter_valid_changes,
)
from reelmill.reports.genres import genre_counts
from reelmill.reports.ratings import (
    RATED_CATALOG_SCHEMA,
    SUMMARY_SCHEMA,
    TOTALS_SCHEMA,
    add_totals,
    ranking_order,
    select_top_k_candidates,
    rating_summary,
    rating_totals,
    summarize_totals,
    top_rated,
)
from reelmill.sources.scratch import materialize
from reelmill.sources.stored import KeyedTable, MergeTable
from reelmill.streaming.job import StreamJob


def _get_latest_summaries(lines: DataFrame) -> DataFrame:
    latest_values = [
        max_by(name, "batch").alias(name) for name in lines.columns if name != "movieId"
    ]
    return lines.groupBy("movieId").agg(*latest_values)


class LiveRatingSummary(StreamJob):
    """Maintain the rating summary over a stream of ratings.

    Spark's state store holds the per-film totals, and each batch upserts only the rows that changed.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = f"{SUMMARY_SCHEMA}, batch bigint"
        self.report = MergeTable(
            spark, self.folder("report"), schema, _get_latest_summaries
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return rating_summary(stream)

    def absorb(self, batch_id: int, batch_df: DataFrame) -> None:
        if self.report.has(batch_id):
            # Force evaluation, because the state store only advances when the batch is computed.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            self.report.apply(
                batch_id, batch_df.withColumn("batch", lit(batch_id).cast("bigint"))
            )

    def read(self) -> DataFrame:
        return self.report.read().drop("batch")


def _sort_by_rank(df: DataFrame, *tiebreakers: str) -> DataFrame:
    return df.orderBy(*ranking_order(), asc_nulls_last("title"), *tiebreakers)


class LiveTopRated(StreamJob):
    """Maintain the `k` top-rated catalog rows over the rating history and a stream of new ratings.

    A top film whose average drops can be overtaken by one with no new ratings. The job therefore
    buffers the top `reserve_size` rows of the full ranking, and each batch re-ranks only those and the
    films it affects. Rows that fall below the buffer's previous last row are evicted. The full ranking
    is recomputed only when fewer than `k` remain. The catalog and history are read only on initial load.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        films: DataFrame,
        history: DataFrame,
        k: int = 5,
        reserve_size: int = 1000,
    ):
        super().__init__(spark, path)
        self.k = k
        self.reserve_size = max(k, reserve_size)
        self.catalog = KeyedTable(
            spark, self.folder("catalog"), "id string, title string", "id"
        )
        self.totals = KeyedTable(
            spark, self.folder("totals"), TOTALS_SCHEMA, "movieId", add_totals
        )
        self.reserve = MergeTable(spark, self.folder("reserve"), RATED_CATALOG_SCHEMA)
        self.catalog.apply(INITIAL_LOAD_BATCH, select_top_k_candidates(films, k))
        self.totals.apply(INITIAL_LOAD_BATCH, rating_totals(history))
        self.reserve.replace(INITIAL_LOAD_BATCH, self._refilled())

    def _refilled(self) -> DataFrame:
        return top_rated(
            self.catalog.read(), summarize_totals(self.totals.read()), self.reserve_size
        )

    def _reranked(self, affected_ids: DataFrame) -> DataFrame:
        """Re-rank the buffer with the affected films, truncating it at its previous last row."""
        ids = affected_ids.toDF("id")
        previous = self.reserve.read()
        films = self.catalog.lookup(affected_ids)
        totals = self.totals.lookup(affected_ids)
        updated = top_rated(films, summarize_totals(totals), self.reserve_size)
        candidates = (
            previous.join(ids, "id", "left_anti")
            .unionByName(updated)
            .withColumn("is_edge", lit(False))
        )
        cutoff_row = (
            _sort_by_rank(previous)
            .offset(max(previous.count() - 1, 0))
            .withColumn("is_edge", lit(True))
        )
        ranked = (
            _sort_by_rank(candidates.unionByName(cutoff_row), "is_edge")
            .limit(self.reserve_size)
            .toArrow()
        )
        cutoff_index = [*ranked["is_edge"].to_pylist(), True].index(True)
        return self.spark.createDataFrame(
            ranked[:cutoff_index].select(previous.columns), RATED_CATALOG_SCHEMA
        )

    def absorb(self, batch_id: int, batch_df: DataFrame) -> None:
        batch_totals = materialize(rating_totals(batch_df))
        self.totals.apply(batch_id, batch_totals)
        if not self.reserve.has(batch_id):
            reranked = self._reranked(batch_totals.select("movieId"))
            self.reserve.replace(
                batch_id, reranked if reranked.count() >= self.k else self._refilled()
            )

    def read(self) -> DataFrame:
        return _sort_by_rank(self.reserve.read()).limit(self.k)


def _merge_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("genre").agg(F.sum("movie_count").alias("movie_count"))
    return totals.filter(col("movie_count") != 0)


class LiveGenreCounts(StreamJob):
    """Maintain the catalog's genre counts over a stream of updates and deletes.

    Each batch looks up only the affected films, retracts their old counts and adds their new ones.
    The counts are committed before the catalog, so a retry can still read the rows to retract.
    """

    def __init__(self, spark: SparkSession, path: str, films: DataFrame):
        super().__init__(spark, path)
        schema = "genre string, movie_count bigint"
        self.counts = MergeTable(spark, self.folder("counts"), schema, _merge_counts)
        self.catalog = StoredCatalog(spark, self.folder("catalog"))
        self.counts.apply(INITIAL_LOAD_BATCH, genre_counts(films))
        self.catalog.load(films)

    def _difference(self, changes: DataFrame) -> DataFrame:
        before = materialize(self.catalog.table.lookup(changes.select("id")))
        after = settle_catalog(before.unionByName(changes))
        retractions = genre_counts(drop_tombstones(before)).withColumn(
            "movie_count", -col("movie_count")
        )
        return genre_counts(drop_tombstones(after)).union(retractions)

    def absorb(self, batch_id: int, batch_df: DataFrame) -> None:
        changes = materialize(filter_valid_changes(batch_df))
        if not self.counts.has(batch_id):
            self.counts.apply(batch_id, self._difference(changes))
        self.catalog.merge(batch_id, changes)

    def read(self) -> DataFrame:
        return self.counts.read()
