"""Count 64-bit keys, such as n-grams, across a corpus and join the counts back to the source texts.

The corpus is stored as blocks of a few megabytes of text. Each block sends a request, holding its
distinct keys and their local counts, to the hash partition (shard) that owns those keys. The shard
either aggregates the requests into its partition of a count table or receives its partition of a
stored one, then looks up each request's keys. The responses are joined back to their blocks.

Requests are shuffled as one packed array per sender and shard, at eight bytes per key, and responses
omit the keys. Large corpora use two-stage aggregation: blocks first combine their keys in groups
(`teams`), and each group's partitions (`desk`) then send requests just as blocks do. This keeps the
arrays long and prevents any one task from receiving a hot key from every block.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from reelmill.llm.arrays import (
    BATCH_BYTES,
    balanced_slices,
    byte_sizes,
    unique_with_inverse,
    lengths_to_offsets,
    pack_segments,
    release_memory,
    to_byte_buffer,
)
from reelmill.operators.sizing import get_shuffle_partitions
from reelmill.sources.scratch import materialize, releasing_shuffles

TEXT_BYTES_PER_SHARD = 8 << 20
TABLE_ROWS_PER_SHARD = 1 << 19
BLOCKS_PER_TEAM = 4096
GROUPS_PER_TASK = 8
ROWS_PER_BLOCK = 1 << 18
OVERFLOW_COUNT = 255

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
ROWS_PER_TASK_ID = 1 << 33

COUNTS_SCHEMA = "block bigint, shard int, counts binary, overflow binary"
REQUESTS_SCHEMA = f"{COUNTS_SCHEMA}, keys binary"

KeyCounter = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Pack segments of counts at one byte each, storing the rare larger values in order in `overflow`."""
    clipped = counts.astype(np.uint8)
    overflow_idx = np.flatnonzero(counts >= OVERFLOW_COUNT)
    clipped[overflow_idx] = OVERFLOW_COUNT
    overflow = pack_segments(
        counts[overflow_idx], np.searchsorted(overflow_idx, offsets)
    )
    return {"counts": pack_segments(clipped, offsets), "overflow": overflow}


def _concat_bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return to_byte_buffer(column.combine_chunks())


def _unpack_counts(packed: pa.Table) -> np.ndarray:
    counts = _concat_bytes(packed["counts"])[0].astype(np.int64)
    counts[counts == OVERFLOW_COUNT] = _concat_bytes(packed["overflow"])[0].view(
        np.int64
    )
    return counts


def _serialize_batch(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(packed: bytes) -> pa.RecordBatch:
    release_memory()
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(packed, options=options).read_next_batch()


def _build_shard_requests(
    block: int, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Split ascending keys into one request row per non-empty shard. Shards cover equal key ranges."""
    shard_ids = ((keys >> 32) * num_shards >> 32).astype(np.int32)
    offsets = np.r_[np.flatnonzero(np.diff(shard_ids, prepend=-1)), len(keys)]
    return pa.record_batch(
        {
            "block": np.full(len(offsets) - 1, block),
            "shard": shard_ids[offsets[:-1]],
            **_pack_counts(counts, offsets),
            "keys": pack_segments(keys, offsets),
        }
    )


def _unpack_keys(asked: pa.Table) -> np.ndarray:
    release_memory()
    return _concat_bytes(asked["keys"])[0].view(np.uint64)


def _build_responses(asked: pa.Table, totals: np.ndarray) -> pa.Table:
    packed = _pack_counts(totals, lengths_to_offsets(byte_sizes(asked["keys"]) // 8))
    return pa.table({"block": asked["block"], "shard": asked["shard"], **packed})


def _sum_by_key(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their summed counts and each requested key's index into them.

    A hash table would use far more memory.
    """
    keys, inverse = unique_with_inverse(_unpack_keys(asked))
    sums = np.zeros(len(keys), np.int64)
    np.add.at(sums, inverse, _unpack_counts(asked))
    return keys, sums, inverse


def _aggregate_and_lookup(asked: pa.Table) -> pa.Table:
    """Aggregate one shard's counts and look up the total for every requested key."""
    sums, inverse = _sum_by_key(asked)[1:]
    return _build_responses(asked, sums[inverse])


def _build_count_partition(asked: pa.Table) -> pa.Table:
    """Aggregate one shard's requests into its partition of the count table."""
    keys, sums, _ = _sum_by_key(asked)
    return pa.table({"key": keys.view(np.int64), "count": sums})


def _lookup_counts(asked: pa.Table, count_table: pa.Table) -> pa.Table:
    """Look up one shard's requested keys in its partition of a stored count table."""
    indices = pc.index_in(
        pa.array(_unpack_keys(asked).view(np.int64)), count_table["key"]
    )
    return _build_responses(
        asked, count_table["count"].take(indices).fill_null(0).to_numpy()
    )


def _combine_requests(asked: pa.Table, num_shards: int) -> pa.Table:
    """Pre-aggregate one combiner partition (`desk`) so that each distinct key is requested once."""
    keys, sums, _ = _sum_by_key(asked)
    return pa.table(
        _build_shard_requests(asked["desk"][0].as_py(), keys, sums, num_shards)
    )


def _relay_responses(at_desk: pa.Table) -> pa.Table:
    """Fan out a combiner partition's responses (the rows with null `keys`) to the requesting blocks."""
    is_response = pc.field("keys").is_null()
    requests = at_desk.filter(~is_response)
    responses = at_desk.filter(is_response)
    totals = _unpack_counts(responses.sort_by("shard"))
    return _build_responses(
        requests, totals[unique_with_inverse(_unpack_keys(requests))[1]]
    )


def _partition_round_robin(rows: DataFrame, group_col: str, groups: int) -> DataFrame:
    """Assign groups to partitions round-robin, using enough partitions that each gets only a few.

    Hash partitioning would give some partitions twice as many groups as others.
    """
    num_partitions = max(
        1,
        min(groups, get_shuffle_partitions(rows)),
        math.ceil(groups / GROUPS_PER_TASK),
    )
    assigned_df = rows.withColumn("task", (col(group_col) % num_partitions).cast("int"))
    return assigned_df.repartitionById(num_partitions, "task")


def _group_round_robin(rows: DataFrame, group_col: str, groups: int) -> GroupedData:
    return _partition_round_robin(rows, group_col, groups).groupBy("task", group_col)


@dataclass(frozen=True)
class CountRequests:
    """Count requests split across `shards` shards. `hand_on` routes responses back to the blocks."""

    rows: DataFrame
    shards: int
    hand_on: Callable[[DataFrame], DataFrame]

    def by_shard(self) -> GroupedData:
        return self.rows.groupBy("task", "shard")


class TextBlocks:
    """Rows with a `text` column, materialized as compressed blocks whose ids are stable across passes.

    `preprocess` transforms each block's rows before they are stored.
    """

    def __init__(
        self,
        rows: DataFrame,
        block_bytes: int = BATCH_BYTES,
        preprocess: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
    ):
        row_overhead = math.ceil(block_bytes / ROWS_PER_BLOCK)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = byte_sizes(batch["text"])
                for row_slice in balanced_slices(sizes + row_overhead, block_bytes):
                    packed = _serialize_batch(preprocess(batch[row_slice]))
                    yield pa.record_batch(
                        {"size": [int(sizes[row_slice].sum())], "rows": [packed]}
                    )

        packed_df = (
            rows.mapInArrow(pack_blocks, "size bigint, rows binary")
            .withColumn("source", spark_partition_id())
            .withColumn("serial", monotonically_increasing_id() % ROWS_PER_TASK_ID)
        )
        with releasing_shuffles(rows.sparkSession):
            stored_df = materialize(packed_df)
        self.blocks, total_bytes, max_serial = stored_df.agg(
            count("*"), F.sum("size"), F.max("serial")
        ).first()
        self.shards = max(1, math.ceil((total_bytes or 0) / TEXT_BYTES_PER_SHARD))
        self.teams = max(1, math.ceil(self.blocks / BLOCKS_PER_TEAM))
        # A stride coprime with the partition count spreads the sources' first blocks evenly, avoiding skew.
        num_partitions = max(1, min(self.blocks, get_shuffle_partitions(rows)))
        stride = next(
            n
            for n in itertools.count((max_serial or 0) + 1)
            if math.gcd(n, num_partitions) == 1
        )
        block_id = col("source").cast("bigint") * stride + col("serial")
        self.table = stored_df.select(block_id.alias("block"), "rows")

    def each(
        self, func: Callable[[int, pa.RecordBatch], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply `func(block_id, rows)` to every block and return the results as a DataFrame."""

        def process_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, packed in zip(batch["block"].to_pylist(), batch["rows"]):
                    yield func(block_id, _deserialize_batch(packed.as_py()))
            release_memory()

        return self.table.mapInArrow(process_blocks, schema)

    def _asked(self, count_keys: KeyCounter, num_shards: int) -> CountRequests:
        group_shards = (
            num_shards if self.teams == 1 else math.ceil(self.shards / self.teams)
        )
        requests = self.each(
            lambda n, rows: _build_shard_requests(n, *count_keys(rows), group_shards),
            REQUESTS_SCHEMA,
        )
        if self.teams == 1:
            return CountRequests(
                _partition_round_robin(requests, "shard", num_shards),
                num_shards,
                materialize,
            )
        combiner_id = pmod(xxhash64("block"), self.teams) * group_shards + col("shard")
        requests, num_combiners = (
            materialize(requests.withColumn("desk", combiner_id)),
            self.teams * group_shards,
        )

        def combine(at_desk: pa.Table) -> pa.Table:
            return _combine_requests(at_desk, num_shards)

        def route_responses(responses: DataFrame) -> DataFrame:
            responses = responses.withColumn("desk", col("block"))
            union_df = requests.unionByName(responses, allowMissingColumns=True)
            return materialize(
                _group_round_robin(union_df, "desk", num_combiners).applyInArrow(
                    _relay_responses, COUNTS_SCHEMA
                )
            )

        combined_df = _group_round_robin(requests, "desk", num_combiners).applyInArrow(
            combine, REQUESTS_SCHEMA
        )
        return CountRequests(
            _partition_round_robin(combined_df, "shard", num_shards),
            num_shards,
            route_responses,
        )

    @contextmanager
    def asking_once(self, count_keys: KeyCounter) -> Iterator[CountRequests]:
        """Persist the partitioned requests to disk so that `count_table` and `joined_to` can reuse them."""
        requests = self._asked(count_keys, self.shards)
        requests.rows.persist(StorageLevel.DISK_ONLY)
        try:
            yield requests
        finally:
            requests.rows.unpersist(blocking=True)

    def count_table(
        self,
        count_keys: KeyCounter,
        least_count: int = 1,
        asked: CountRequests | None = None,
    ) -> DataFrame:
        """Return each `key` and its total `count` across all blocks, dropping counts below `least_count`.

        `count_keys` returns a block's sorted keys and their counts.
        """

        def aggregate_shard(shard_requests: pa.Table) -> pa.Table:
            return _build_count_partition(shard_requests).filter(
                pc.field("count") >= least_count
            )

        asked = asked or self._asked(count_keys, self.shards)
        return asked.by_shard().applyInArrow(
            aggregate_shard, "key bigint, count bigint"
        )

    def joined_to(
        self,
        count_keys: KeyCounter,
        count_table: DataFrame,
        asked: CountRequests | None = None,
    ) -> DataFrame:
        """Look up each block's keys in a stored count table and materialize the responses.

        Missing keys get a count of 0. Requests passed as `asked` are reused without another shuffle,
        unless the table needs more shards.
        """
        num_shards = max(
            self.shards, math.ceil(count_table.count() / TABLE_ROWS_PER_SHARD)
        )
        shard_id = shiftright(shiftrightunsigned("key", 32) * num_shards, 32).cast(
            "int"
        )
        if not asked or asked.shards != num_shards:
            asked = self._asked(count_keys, num_shards)
        counts = _group_round_robin(
            count_table.withColumn("shard", shard_id), "shard", num_shards
        )
        return asked.hand_on(
            asked.by_shard().cogroup(counts).applyInArrow(_lookup_counts, COUNTS_SCHEMA)
        )

    def joined_to_own_counts(self, count_keys: KeyCounter) -> DataFrame:
        """Like `joined_to` with the blocks' own `count_table`, but aggregate and join in one shuffle."""
        requests = self._asked(count_keys, self.shards)
        return requests.hand_on(
            requests.by_shard().applyInArrow(_aggregate_and_lookup, COUNTS_SCHEMA)
        )

    def with_answers(
        self,
        response_dfs: Sequence[DataFrame],
        func: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func(rows, *counts)` to every block, with one count array per response DataFrame.

        Each array is aligned with the keys that the `KeyCounter` returned for that block.
        """
        kinds = range(len(response_dfs))
        tagged_dfs = (
            response_dfs[kind].withColumn("kind", lit(kind)) for kind in kinds
        )
        union_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            tagged_dfs,
            self.table,
        )

        def process_block(group: pa.Table) -> pa.Table:
            responses = (
                group.filter(pc.field("kind") == kind).sort_by("shard")
                for kind in kinds
            )
            rows = _deserialize_batch(group["rows"].drop_null()[0].as_py())
            result = func(rows, *map(_unpack_counts, responses))
            release_memory()
            return result

        return _group_round_robin(union_df, "block", self.blocks).applyInArrow(
            process_block, schema
        )
