"""Intermediate tables written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from reelmill.sources.folders import join_path, resolve_hadoop_path

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to a temporary one in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmill-"))
    return sc.getCheckpointDir()


def _make_unique_path(parent: str, label: str) -> str:
    return join_path(parent, f"{label}-{uuid.uuid4().hex}")


def _get_application_folder(spark: SparkSession) -> str:
    """Get or create this application's scratch folder, which is deleted on exit."""
    parent = get_checkpoint_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    if cache_key not in _application_folders:
        folder = _make_unique_path(parent, "reelmill")
        file_system, path = resolve_hadoop_path(spark, folder)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        _application_folders[cache_key] = folder
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage, valid until the current scope or application ends."""
    return _make_unique_path(
        _scope_folder.get() or _get_application_folder(spark), label
    )


def _delete_scratch_path(spark: SparkSession, own_path: str) -> None:
    """Recursively delete a path, which must come from `new_scratch_path` in this application."""
    file_system, path = resolve_hadoop_path(spark, own_path)
    file_system.delete(path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit so that long-running jobs don't accumulate them."""
    folder = new_scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        _delete_scratch_path(spark, folder)


def store(table: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def materialize(table: DataFrame) -> DataFrame:
    """Write a table to scratch storage and return a DataFrame that reads it back.

    This truncates the lineage like `checkpoint()`. Downstream reads also get column pruning, and the
    planner sees the table's actual size instead of an estimate that grows with every join.
    """
    return store(table, new_scratch_path(table.sparkSession, "table"))


def materialized(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its intermediate scratch tables."""

    @wraps(build)
    def wrapper(table: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_scratch_path(table.sparkSession, "table")
        with scratch_scope(table.sparkSession):
            return store(build(table, *args, **kwargs), path)

    return wrapper


class RollingCheckpoint:
    """Checkpoint for loop state. Each write deletes the previous state, which must no longer be read."""

    def __init__(self, first: DataFrame):
        self.state = first
        self._path: str | None = None

    def advance(
        self, step: Callable[[DataFrame], DataFrame] = lambda state: state
    ) -> DataFrame:
        """Checkpoint the result of `step` as the new state and delete any scratch tables it creates."""
        spark = self.state.sparkSession
        path = new_scratch_path(spark, "table")
        with scratch_scope(spark):
            self.state = store(step(self.state), path)
        if self._path:
            _delete_scratch_path(spark, self._path)
        self._path = path
        return self.state


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each action in the block as soon as it completes.

    Otherwise they remain until the JVM runs garbage collection, and a multi-pass job needs enough
    disk space for all of its passes at once.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
