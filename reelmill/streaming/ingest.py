"""Ingest the rating feed into a validated, deduplicated table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from reelmill.functions.times import utc_day, utc_month
from reelmill.plans.typed_loads import rating_validation_error, typed_rating_columns
from reelmill.sources.scratch import materialize
from reelmill.sources.stored import DatePartitionedLog
from reelmill.streaming.job import FEED_SCHEMA, StreamJob

DEDUP_KEY = ["userId", "movieId", "raw_rating", "raw_timestamp"]


def received_month() -> Column:
    """Return the UTC `month` in which a delivery was received."""
    return utc_month(unix_seconds("received_at")).alias("month")


class RatingIngest(StreamJob):
    """Deduplicate and append valid ratings, and quarantine invalid deliveries unchanged.

    Deliveries with the same raw user, film, rating and timestamp strings are duplicates, however far
    apart they arrive. A duplicate has the same event date as the original, so only the partitions that
    a batch touches are scanned, and no state is kept outside the table itself.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = (
            "userId string, movieId string, rating double, rated_at timestamp, "
            "raw_rating string, raw_timestamp string"
        )
        self.landed = DatePartitionedLog(spark, self.folder("ratings"), schema, "day")
        self.quarantine = DatePartitionedLog(
            spark, self.folder("quarantine"), f"{FEED_SCHEMA}, fault string"
        )

    def absorb(self, batch_id: int, batch_df: DataFrame) -> None:
        checked = batch_df.withColumn("fault", rating_validation_error())
        is_valid = col("fault").isNull()
        self.quarantine.append(
            batch_id, checked.filter(~is_valid).select("*", received_month())
        )

        valid_ratings = materialize(
            checked.filter(is_valid)
            .select(
                *typed_rating_columns(),
                col("rating").alias("raw_rating"),
                col("timestamp").alias("raw_timestamp"),
            )
            .withColumn("day", utc_day(unix_seconds("rated_at")))
            .drop("month")
            .distinct()
        )
        batch_days = [
            row.day for row in valid_ratings.select("day").distinct().collect()
        ]
        existing_ratings = self.landed.read(batch_days).filter(
            col("batch") != str(batch_id)
        )
        # Semi-join first so that Spark can broadcast a small batch instead of shuffling the large table.
        duplicate_keys = existing_ratings.select(DEDUP_KEY).join(
            valid_ratings, DEDUP_KEY, "left_semi"
        )
        self.landed.append(
            batch_id, valid_ratings.join(duplicate_keys, DEDUP_KEY, "left_anti")
        )

    def read(self) -> DataFrame:
        return self.landed.read().select("userId", "movieId", "rating", "rated_at")
