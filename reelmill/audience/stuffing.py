"""Detect rating stuffing (burst-only or lookalike accounts) and recompute averages without it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from reelmill.audience.lookalikes import MIN_FILMS, accounts_with_lookalikes
from reelmill.functions.stars import is_valid_rating, rounded_mean
from reelmill.functions.times import parse_unix_seconds, utc_day
from reelmill.insights.reception import rating_bursts
from reelmill.operators.joins import lookup_join, selective_join
from reelmill.operators.sizing import is_broadcastable
from reelmill.reports.ratings import rating_totals
from reelmill.sources.folders import join_path
from reelmill.sources.json_folders import read_json_folder, write_json_folder
from reelmill.sources.scratch import materialize, scratch_scope, store

SUSPECTS = "suspects"
QUARANTINE = "quarantine"
CLEANED = "cleaned_averages"
CLEANED_SCHEMA = "movieId string, removed_count bigint, avg_before double, avg_rating double, count_of_ratings bigint"


def _count_account_activity(ratings: DataFrame) -> DataFrame:
    """Materialize the total (`row_count`) and in-burst (`burst_rows`) row counts per `userId`."""
    day = when(is_valid_rating("rating"), utc_day(parse_unix_seconds("timestamp")))
    user_ratings = ratings.filter(isnotnull("userId")).select(
        "userId", "movieId", day.alias("day")
    )
    bursts = rating_bursts(ratings).select(
        "movieId", "day", lit(True).alias("in_burst")
    )
    return materialize(
        lookup_join(user_ratings, bursts, ["movieId", "day"], "left")
        .groupBy("userId")
        .agg(count("*").alias("row_count"), count("in_burst").alias("burst_rows"))
    )


def find_suspect_accounts(
    ratings: DataFrame, activity_counts: DataFrame | None = None
) -> DataFrame:
    """Return each suspect `userId` with its `row_count`, `has_lookalike` and `only_floods` flags.

    `only_floods` is true when all of an account's rows fall within `rating_bursts`. Accounts with
    fewer than `MIN_FILMS` rows are excluded from lookalike detection. Pass precomputed
    `activity_counts` to avoid aggregating the ratings again.
    """
    if activity_counts is None:
        activity_counts = _count_account_activity(ratings)
    active_users = activity_counts.filter(col("row_count") >= MIN_FILMS).select(
        "userId", "row_count"
    )
    user_films = ratings.select("userId", "movieId")
    active_user_films = lookup_join(
        user_films, active_users, "userId", weight="row_count", hashed=True
    )
    lookalikes = accounts_with_lookalikes(active_user_films).withColumn(
        "has_lookalike", lit(True)
    )
    return (
        activity_counts.join(lookalikes, "userId", "left")
        .select(
            "userId",
            "row_count",
            isnotnull("has_lookalike").alias("has_lookalike"),
            col("burst_rows").eqNullSafe(col("row_count")).alias("only_floods"),
        )
        .filter("has_lookalike OR only_floods")
    )


def _select_suspect_ratings(
    suspects: DataFrame, ratings: DataFrame, activity_counts: DataFrame
) -> DataFrame:
    """Return the suspects' ratings. A shuffle join reuses `activity_counts` to pick keys to salt."""
    suspect_ids = suspects.select("userId")
    if is_broadcastable(suspect_ids):
        return lookup_join(ratings, suspect_ids, "userId").select(ratings.columns)
    accounts = activity_counts.select("userId", col("row_count").alias("_rows"))
    flagged_accounts = accounts.join(
        suspect_ids.withColumn("_suspect", lit(True)), "userId", "left"
    )
    suspect_ratings = selective_join(
        ratings, flagged_accounts, "userId", isnotnull("_suspect"), weight="_rows"
    )
    return suspect_ratings.select(ratings.columns)


def _compute_cleaned_averages(
    ratings: DataFrame, removed_ratings: DataFrame
) -> DataFrame:
    """Compute per-film averages by subtracting the removed ratings' totals, which avoids a join."""
    is_removed = col("is_removed")
    totals = rating_totals(ratings).withColumn("is_removed", lit(False))
    totals = totals.union(
        rating_totals(removed_ratings).withColumn("is_removed", lit(True))
    )

    def sum_before(column: str) -> Column:
        return F.sum(when(~is_removed, col(column)))

    def sum_after(column: str) -> Column:
        return F.sum(when(is_removed, -col(column)).otherwise(col(column)))

    return totals.groupBy("movieId").agg(
        (sum_before("count_of_ratings") - sum_after("count_of_ratings")).alias(
            "removed_count"
        ),
        rounded_mean(sum_before("star_total"), sum_before("scored_count")).alias(
            "avg_before"
        ),
        rounded_mean(sum_after("star_total"), sum_after("scored_count")).alias(
            "avg_rating"
        ),
        sum_after("count_of_ratings").alias("count_of_ratings"),
    )


def clean_ratings(ratings: DataFrame, output_path: str) -> DataFrame:
    """Write the suspects, their quarantined ratings and the cleaned averages, overwriting each.

    Returns the written averages: `removed_count`, `avg_before` and a summary of the remaining
    ratings for each film. Rows with a null `userId` are never removed.
    """
    spark = ratings.sparkSession
    with scratch_scope(spark):
        activity_counts = _count_account_activity(ratings)
        suspects = store(
            find_suspect_accounts(ratings, activity_counts),
            join_path(output_path, SUSPECTS),
        )
        quarantined = store(
            _select_suspect_ratings(suspects, ratings, activity_counts),
            join_path(output_path, QUARANTINE),
        )
        write_json_folder(
            _compute_cleaned_averages(ratings, quarantined), output_path, CLEANED
        )
    return read_json_folder(spark, output_path, CLEANED, CLEANED_SCHEMA)
