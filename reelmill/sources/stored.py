"""Parquet tables with idempotent, exactly-once batch writes.

All table types assume a single writer and need no file system guarantees beyond those that Spark's
own writer requires.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit

from reelmill.operators.joins import lookup_join
from reelmill.sources.folders import (
    exists,
    finished_folders,
    get_folder_size,
    join_path,
    read_text,
    write_text,
)
from reelmill.sources.literals import empty_table

Transform = Callable[[DataFrame], DataFrame]

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
SMALL_FOLDER_BYTES = 4 << 20
FEW_KEYS, MOST_KEYS = 1000, 50_000

# Parquet's default rows per page, a lower limit for tables with per-batch lookups, and estimated row size.
PAGE_ROWS = 20_000
SMALL_PAGE_ROWS = 1000
ROW_BYTES = 32

# Parquet prunes pages by each value for IN lists up to this size, and only by min/max for longer ones.
MAX_IN_LIST_SIZE = 10


def _validate_batch_name(batch_id: str | int) -> str:
    """Check that the batch ID is safe to use in a folder name and return it as a string."""
    if not re.fullmatch(r"[\w.-]+", str(batch_id), re.ASCII):
        raise ValueError(
            f"a batch name takes letters, digits, '_', '.' and '-', not {batch_id!r}"
        )
    return str(batch_id)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _is_in(column: str, values: Sequence) -> Column:
    if len(values) <= MAX_IN_LIST_SIZE:
        return col(column).isin(*values)
    middle = len(values) // 2
    return _is_in(column, values[:middle]) | _is_in(column, values[middle:])


class _Version(NamedTuple):
    """A version folder containing the batches of versions `since` through `number`."""

    number: int
    since: int
    batch: str

    @classmethod
    def parse(cls, folder: str) -> "_Version":
        number, since, batch_id = folder.split("-", 2)
        return cls(int(number), int(since), batch_id)

    @property
    def folder(self) -> str:
        return f"{self.number:010d}-{self.since:010d}-{self.batch}"


class MergeTable:
    """A merge-on-read table whose content is `merge` applied to all rows written to it.

    `merge` must be associative, like a sum or a maximum per key. Each batch adds one folder, which
    is committed only once Spark writes its `_SUCCESS` marker, so a failed write leaves the previous
    state intact. Reads merge the live folders. Each write also compacts folders that are small, or no
    larger than all later ones combined. So n batches leave about log n folders to read, and a large
    history is rewritten only after an equal amount of new data has arrived.

    Two manifests are written before each folder: one lists the folders in that version, and the
    other identifies the folder containing the batch. A batch therefore needs only a few lookups by
    path, regardless of how many batches preceded it.

    Nothing is deleted here, because readers may still be active; `superseded` lists the folders that
    a cleanup job may empty.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, merge: Transform = _identity
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.merge = merge
        self._last_seen: list[_Version] = []

    def _finished(self, manifest: str) -> list[_Version]:
        """Return a manifest's versions if it is complete and its last version is committed, else []."""
        text = read_text(self.spark, join_path(self.path, manifest))
        versions = (
            list(map(_Version.parse, text.split())) if text.endswith("\n") else []
        )
        is_committed = versions and exists(
            self.spark, join_path(self._path(versions[-1]), "_SUCCESS")
        )
        return versions if is_committed else []

    def _live(self) -> list[_Version]:
        """Return the live versions, finding the latest by exponential search from the last one seen."""
        step = 1
        while step:
            number = self._last_seen[-1].number if self._last_seen else 0
            newer_versions = self._finished(f"_versions/{number + step}")
            self._last_seen, step = (
                (newer_versions, step * 2)
                if newer_versions
                else (self._last_seen, step // 2)
            )
        return self._last_seen

    def _path(self, version: _Version) -> str:
        return join_path(self.path, version.folder)

    def _scan(self, versions: list[_Version]) -> DataFrame:
        if not versions:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._path, versions))

    def _worth_taking_in(self, live: list[_Version]) -> list[_Version]:
        sizes = [get_folder_size(self.spark, self._path(version)) for version in live]
        for index, size in enumerate(sizes):
            if size <= max(SMALL_FOLDER_BYTES, sum(sizes[index + 1 :])):
                return live[index:]
        return []

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write

    def _commit(
        self,
        live: list[_Version],
        compacted: list[_Version],
        batch_id: str,
        rows: DataFrame,
    ):
        number = live[-1].number + 1 if live else 1
        new_version = _Version(
            number, compacted[0].since if compacted else number, batch_id
        )
        folders = " ".join(
            version.folder
            for version in [*live[: len(live) - len(compacted)], new_version]
        )
        for manifest in (f"_versions/{number}", f"_batches/{batch_id}.txt"):
            write_text(self.spark, join_path(self.path, manifest), f"{folders}\n")
        self._writer(rows).options(**SUCCESS_MARKER_OPTIONS).parquet(
            self._path(new_version), mode="overwrite"
        )

    def has(self, batch_id: str | int) -> bool:
        return bool(self._finished(f"_batches/{_validate_batch_name(batch_id)}.txt"))

    def last_batch(self) -> str | None:
        live = self._live()
        return live[-1].batch if live else None

    def superseded(self) -> list[str]:
        """List the folders superseded by later versions. Only their `_SUCCESS` markers are still needed."""
        versions = set(map(_Version.parse, finished_folders(self.spark, self.path)))
        return [self._path(version) for version in sorted(versions - set(self._live()))]

    def read(self, prefilter: Transform = _identity) -> DataFrame:
        """Read the current content.

        `prefilter` runs before the merge to reduce its cost, and must keep all or none of a key's rows.
        """
        live = self._live()
        rows = prefilter(self._scan(live))
        return self.merge(rows) if len(live) > 1 else rows

    def apply(self, batch_id: str | int, rows: DataFrame) -> None:
        """Merge a batch into the table, unless its ID is already committed."""
        if not self.has(batch_id):
            live = self._live()
            to_compact = self._worth_taking_in(live)
            self._commit(
                live,
                to_compact,
                str(batch_id),
                self.merge(self._scan(to_compact).unionByName(rows)),
            )

    def replace(self, batch_id: str | int, rows: DataFrame) -> None:
        """Atomically overwrite the table with `rows`, unless the batch is already committed."""
        if not self.has(batch_id):
            live = self._live()
            self._commit(live, live, str(batch_id), rows)


class KeyedTable(MergeTable):
    """A `MergeTable` whose folders are sorted by `key`, so a lookup reads about one Parquet page per key.

    If a `period` column is given, such as the row's day, folders are sorted by that column first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        merge: Transform = _identity,
        period: str | None = None,
        page_rows: int = PAGE_ROWS,
    ):
        super().__init__(spark, path, schema, merge)
        self.key = key
        self.order = [period, key] if period else [key]
        self.page_rows = page_rows

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.orderBy(*self.order).write.option(
            "parquet.page.row.count.limit", self.page_rows
        )

    def lookup(self, keys: DataFrame, prefilter: Transform = _identity) -> DataFrame:
        """Return the rows matching the non-null `keys`, applying `prefilter` as in `read`.

        `keys` should be a single materialized column. Its values are pushed down as filters, `FEW_KEYS`
        per scan. If they would hit most pages anyway, or there are more than `MOST_KEYS`, they are
        joined against one full scan instead.
        """
        keys, live = keys.toDF(self.key).dropna().distinct(), self._live()
        table_bytes = sum(
            get_folder_size(self.spark, self._path(version)) for version in live
        )
        max_keys = max(
            FEW_KEYS, min(table_bytes // (self.page_rows * ROW_BYTES), MOST_KEYS)
        )
        key_values = sorted(key for (key,) in keys.limit(max_keys + 1).collect())
        if len(key_values) > max_keys:
            return self.read(
                lambda rows: lookup_join(prefilter(rows), keys, self.key).select(
                    rows.columns
                )
            )
        chunks = [
            key_values[start : start + FEW_KEYS]
            for start in range(0, max(len(key_values), 1), FEW_KEYS)
        ]

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            scans = (
                prefilter(rows).filter(_is_in(self.key, chunk)) for chunk in chunks
            )
            return reduce(DataFrame.union, scans)

        return self.read(filter_by_keys)


class DatePartitionedLog:
    """An append-only table partitioned by the `period` date and `batch`, for data too large to rewrite.

    Appending a batch again overwrites that batch's partitions, which repairs a partial write.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, period: str = "month"
    ):
        self.spark = spark
        self.path = path
        self.period = period
        self.schema = f"{schema}, {period} date, batch string"

    def append(self, batch_id: str | int, rows: DataFrame) -> None:
        """Append a batch. `rows` must contain the table's columns and the `period` column."""
        rows = rows.withColumn("batch", lit(_validate_batch_name(batch_id))).hint(
            "rebalance", self.period
        )
        rows.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite", partitionBy=[self.period, "batch"]
        )

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read all rows, or only the partitions for `dates` without listing the other partitions' files."""
        if dates is None:
            paths = [self.path]
        else:
            paths = [
                join_path(self.path, f"{self.period}={partition_date}")
                for partition_date in sorted(set(dates))
            ]
        paths = [path for path in paths if exists(self.spark, path)]
        if not paths:
            return empty_table(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
