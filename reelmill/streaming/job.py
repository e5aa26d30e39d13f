"""Shared streaming sources and a base class for exactly-once micro-batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmill.sources.folders import join_path
from reelmill.sources.scratch import scratch_scope

RATINGS_SCHEMA = "userId string, movieId string, rating string, timestamp string"
FEED_SCHEMA = f"delivery_id bigint, received_at timestamp, {RATINGS_SCHEMA}"
CHANGES_SCHEMA = (
    "change_id bigint, changed_at timestamp, is_delete boolean, "
    "id string, title string, release_date string, genres string"
)


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: str | int,
) -> DataFrame:
    """Read the files that arrive under `path` as a stream with an explicit schema.

    Options are passed to Spark's file source, such as `maxBytesPerTrigger` or `header`.
    """
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(path)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that merge micro-batches into tables under one folder.

    On restart, Spark replays the unfinished batch with the same batch ID, and the tables commit each
    ID only once. The checkpoint is stored in the same folder because batch IDs are meaningless
    without it. No job uses a watermark, so late rows are never dropped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def folder(self, name: str) -> str:
        return join_path(self.path, name)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before `absorb`."""
        return stream

    @abstractmethod
    def absorb(self, batch_id: int, batch_df: DataFrame) -> None:
        """Apply a micro-batch to the stored tables. Must be idempotent, even after a partial failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.absorb(batch_id, batch_df)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every `interval`, or process all available data and stop if it is omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", self.folder("checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream).awaitTermination()
        return self.read()
