"""Collect shuffle metrics from the executed plans of the tables that a job materializes."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from reelmill.sources import scratch


@dataclass(frozen=True)
class Shuffle:
    columns: frozenset[str]
    rows: int
    size: int
    partitions: int


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(n) for n in range(sequence.size())]


def _iter_shuffles(plan) -> Iterator[Shuffle]:
    node_name = plan.nodeName()
    if node_name == "Exchange":
        columns = frozenset(
            column.name() for column in _scala_seq_to_list(plan.output())
        )
        rows, size = (
            plan.metrics().apply(metric).value()
            for metric in ("shuffleRecordsWritten", "dataSize")
        )
        yield Shuffle(columns, rows, size, plan.numPartitions())
    if node_name == "AdaptiveSparkPlan":
        yield from _iter_shuffles(plan.executedPlan())
    for child in (
        [plan.plan()]
        if node_name.endswith("QueryStage")
        else _scala_seq_to_list(plan.children())
    ):
        if child.nodeName() != "InMemoryTableScan":
            yield from _iter_shuffles(child)


def capture_shuffles(job: Callable[[], object]) -> list[Shuffle]:
    """Run `job` and return the shuffles executed for each scratch table it writes."""
    shuffles, original_store = [], scratch.store

    def store_spy(table: DataFrame, path: str) -> DataFrame:
        table.collect()
        shuffles.extend(_iter_shuffles(table._jdf.queryExecution().executedPlan()))
        return original_store(table, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scratch, "store", store_spy)
        job()
    return shuffles


def generate_random_ratings(spark, users: int, films: int, each: int) -> DataFrame:
    """Generate `each` synthetic five-star ratings per user, sampling films with replacement."""
    user_id = col("id") % users
    film_id = pmod(xxhash64("id"), films)
    columns = {
        "userId": user_id,
        "movieId": film_id,
        "rating": lit(5),
        "timestamp": lit(None),
    }
    df = spark.range(users * each, numPartitions=4)
    return df.select(
        *(column.cast("string").alias(name) for name, column in columns.items())
    )
