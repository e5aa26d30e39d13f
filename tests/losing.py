"""Simulate executor loss by dropping the shuffle output of a running job."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Use more tasks than cores so some read a shuffle before it is lost and others after it is recomputed.
MULTI_WAVE_SHUFFLE_CONF = {
    "spark.sql.shuffle.partitions": "9",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Drop all shuffle output once per job and assert that at least one stage was retried."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    affected_jobs = set()
    affected_stages = set()
    stop_event = threading.Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.005):
            stages = status_tracker.getActiveStageIds()
            jobs = set(status_tracker.getActiveJobsIds())
            if stages and jobs - affected_jobs:
                map_output_tracker.removeOutputsOnExecutor("driver")
                affected_jobs.update(jobs)
                affected_stages.update(stages)

    original_conf = {name: spark.conf.get(name) for name in MULTI_WAVE_SHUFFLE_CONF}
    for name, value in MULTI_WAVE_SHUFFLE_CONF.items():
        spark.conf.set(name, value)
    injector_thread = threading.Thread(target=inject_shuffle_loss)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()
        for name, value in original_conf.items():
            spark.conf.set(name, value)
    stages = filter(None, map(status_tracker.getStageInfo, affected_stages))
    assert any(
        stage.currentAttemptId for stage in stages
    ), "no stage missed a lost shuffle"
