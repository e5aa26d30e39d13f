"""Streaming aggregations of the rating feed: daily totals, weekly trends and user sessions."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    explode_outer,
    floor,
    lit,
    sequence,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from reelmill import views
from reelmill.functions.stars import to_points, parse_rating
from reelmill.functions.times import SECONDS_PER_DAY, utc_day
from reelmill.operators.ordering import top_k_per_group
from reelmill.sources.scratch import materialize
from reelmill.sources.stored import MergeTable, DatePartitionedLog
from reelmill.streaming.ingest import received_month
from reelmill.streaming.job import FEED_SCHEMA, StreamJob

MICROS_PER_SECOND = 1_000_000
USER_FILM_KEY = ["userId", "movieId"]


def _merge_daily_totals(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("day", "genre").agg(
        views.pooled_count(), F.sum("points").alias("points")
    )


class DailyGenreRatings(StreamJob):
    """Aggregate ratings by genre and UTC event date. Films with no known genre are grouped under null.

    A delivery whose arrival time differs from its event time by more than `tolerance_seconds` is
    quarantined. Unlike a watermark, this check does not depend on previously received data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        films: DataFrame,
        tolerance_seconds: int = SECONDS_PER_DAY,
    ):
        super().__init__(spark, path)
        self.tolerance = tolerance_seconds
        self.genre_sets = materialize(views.genre_sets(films))
        schema = "day date, genre string, rating_count bigint, points double"
        self.totals = MergeTable(
            spark, self.folder("totals"), schema, _merge_daily_totals
        )
        self.untimely = DatePartitionedLog(spark, self.folder("untimely"), FEED_SCHEMA)

    def absorb(self, batch_id: int, batch_df: DataFrame) -> None:
        timestamped = views.filter_valid_timestamps(batch_df)
        delay_micros = unix_micros("received_at") - col("seconds") * MICROS_PER_SECOND
        is_on_time = F.abs(delay_micros) <= self.tolerance * MICROS_PER_SECOND
        self.untimely.append(
            batch_id,
            timestamped.filter(~is_on_time).select(*batch_df.columns, received_month()),
        )

        day = utc_day("seconds").alias("day")
        film_totals = views.aggregate_rating_totals(
            views.scored(timestamped.filter(is_on_time)), "movieId", day
        )
        genre_totals = film_totals.join(self.genre_sets, "movieId", "left").select(
            "day", explode_outer("genres").alias("genre"), "rating_count", "points"
        )
        self.totals.apply(batch_id, genre_totals)

    def read(self) -> DataFrame:
        return self.totals.read().select(
            "day",
            "genre",
            "rating_count",
            views.mean_from_totals().alias("mean_rating"),
        )


def _top_k_films(counts: DataFrame, k: int) -> DataFrame:
    """Return the top `k` films per window.

    Counts never decrease, so a film's maximum is its latest count and lower-ranked films can be dropped.
    """
    max_counts = counts.groupBy("last_day", "movieId").agg(
        F.max("rater_count").alias("rater_count")
    )
    return top_k_per_group(
        max_counts, ["last_day"], [desc("rater_count"), "movieId"], k
    )


class TrendingFilms(StreamJob):
    """Track each day's top `k` films by distinct raters over a trailing window of `days` days.

    User-film pairs are logged by arrival date. Each batch looks up its pairs in the surrounding date
    partitions and increments a window's counts only for raters who are new to that window.
    """

    def __init__(self, spark: SparkSession, path: str, k: int = 5, days: int = 7):
        super().__init__(spark, path)
        self.days = days
        self.visits = DatePartitionedLog(
            spark, self.folder("visits"), "userId string, movieId string", "day"
        )
        self.tallies = DatePartitionedLog(
            spark, self.folder("tallies"), "movieId string, count bigint", "last_day"
        )
        schema = "last_day date, movieId string, rater_count bigint, place int"
        self.lists = MergeTable(
            spark, self.folder("lists"), schema, partial(_top_k_films, k=k)
        )

    def _new_raters(self, visits: DataFrame, previous_visits: DataFrame) -> DataFrame:
        """Count the users in `visits` who are new to each window, per `last_day` and film."""
        matching_visits = previous_visits.join(
            visits, USER_FILM_KEY, "left_semi"
        ).select(*visits.columns, lit(True).alias("is_old"))
        window_end = explode(sequence("day", date_add("day", self.days - 1))).alias(
            "last_day"
        )
        return (
            visits.withColumn("is_old", lit(False))
            .union(matching_visits)
            .select(*USER_FILM_KEY, "is_old", window_end)
            .groupBy(*USER_FILM_KEY, "last_day")
            .agg(bool_or("is_old").alias("is_old"))
            .filter(~col("is_old"))
            .groupBy("last_day", "movieId")
            .count()
        )

    def absorb(self, batch_id: int, batch_df: DataFrame) -> None:
        day = utc_day(unix_seconds("received_at")).alias("day")
        visits = materialize(
            views.drop_null_rating_keys(batch_df)
            .select(*USER_FILM_KEY, day)
            .dropna()
            .distinct()
        )
        self.visits.append(batch_id, visits)

        offsets = [timedelta(days=offset) for offset in range(self.days)]
        batch_days = [row.day for row in visits.select("day").distinct().collect()]
        window_ends = {day + offset for day in batch_days for offset in offsets}
        window_visits = self.visits.read(
            day - offset for day in window_ends for offset in offsets
        )
        deltas = materialize(
            self._new_raters(
                visits, window_visits.filter(col("batch") != str(batch_id))
            )
        )
        self.tallies.append(batch_id, deltas)

        affected_counts = self.tallies.read(window_ends).join(
            deltas, ["last_day", "movieId"], "left_semi"
        )
        counts = affected_counts.groupBy("last_day", "movieId").agg(
            F.sum("count").alias("rater_count")
        )
        self.lists.apply(batch_id, counts.withColumn("place", lit(None).cast("int")))

    def read(self) -> DataFrame:
        return self.lists.read().select("last_day", "place", "movieId", "rater_count")


def _merge_sessions(pieces: DataFrame, gap: int) -> DataFrame:
    """Merge each user's partial sessions that overlap or are at most `gap` seconds apart."""
    user_window = Window.partitionBy("userId").orderBy("started", "ended")
    max_previous_end = F.max("ended").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn(
            "is_first", coalesce(col("started") > max_previous_end + gap, lit(True))
        )
        .withColumn("session", count_if("is_first").over(user_window))
        .groupBy("userId", "session")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            *(
                F.sum(name).alias(name)
                for name in ("delivery_count", "rating_count", "points")
            ),
        )
        .drop("session")
    )


class RatingSessions(StreamJob):
    """Sessionize each user's ratings, grouping consecutive ratings at most `gap` seconds apart.

    A late rating can extend a stored session or merge two into one that replaces them. Deliveries are
    pre-aggregated into buckets of `gap` seconds, so the number of partial sessions per user is bounded
    by the time span, not by the event volume.
    """

    def __init__(self, spark: SparkSession, path: str, gap: int = 1_800):
        super().__init__(spark, path)
        self.gap = gap
        schema = (
            "userId string, started bigint, ended bigint, "
            "delivery_count bigint, rating_count bigint, points double"
        )
        merge = partial(_merge_sessions, gap=gap)
        self.sessions = MergeTable(spark, self.folder("sessions"), schema, merge)

    def absorb(self, batch_id: int, batch_df: DataFrame) -> None:
        partial_sessions = (
            views.filter_valid_timestamps(batch_df)
            .filter(col("userId").isNotNull())
            .withColumn("points", to_points(parse_rating("rating")))
            .groupBy("userId", floor(col("seconds") / self.gap).alias("slot"))
            .agg(
                F.min("seconds").alias("started"),
                F.max("seconds").alias("ended"),
                count("*").alias("delivery_count"),
                count("points").alias("rating_count"),
                F.sum("points").alias("points"),
            )
        )
        self.sessions.apply(batch_id, partial_sessions.drop("slot"))

    def read(self) -> DataFrame:
        return self.sessions.read().select(
            "userId",
            timestamp_seconds("started").alias("started_at"),
            timestamp_seconds("ended").alias("ended_at"),
            "delivery_count",
            views.mean_from_totals().alias("mean_rating"),
        )
