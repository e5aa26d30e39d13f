"""Exact top-k inner-product search over an impact-ordered index, using score-at-a-time traversal.

The index is sharded by row. Within a shard, every non-zero component is quantised to a small signed
impact. Rows with the same impact in the same dimension form a posting segment, which stores the minimum
and maximum of their components. A query reads segments in descending order of their potential effect on
a score, and updates only the accumulators of their rows. The unread segments give an upper bound on what
any row can still gain. The query terminates early once that bound puts all but a few rows below k known
exact scores, and the remaining candidates are rescored from their unquantised components.

Shards are never shuffled. Queries are broadcast in blocks of bounded size and carry their top-k scores
from shard to shard, so the pruning threshold rises and later shards terminate sooner.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    size,
    transform,
    when,
    xxhash64,
)

from reelmill.llm.arrays import (
    list_array,
    lengths_to_offsets,
    segment_positions,
    concat_ranges,
    struct_array,
)
from reelmill.llm.columns import small_batches
from reelmill.operators.ordering import top_k_per_group
from reelmill.sources.scratch import materialize, materialized, new_scratch_path

SHARD_ROWS = 4096
MAX_SHARD_ROWS = 1 << 16
QUERIES_PER_BLOCK = 1 << 14
COMPONENTS_PER_BLOCK = 1 << 21

MAX_IMPACT = 127
# Priority weight for segments that lower scores, which prune less than ones that raise them equally.
LOSS_WEIGHT = 0.25
# Pruning runs after each of up to STEPS equal slices of a query's postings, subject to a minimum slice size.
STEPS, LEAST_STEP_POSTINGS = 16, 256
# A query terminates once the candidates number at most k plus this fraction of the shard.
RESCORED_SHARE = 1 / 40
# A loaded shard stores its segments in fixed-size pages of postings, which are always fetched whole.
PAGE_POSTINGS, SPARE_ROWS = 8, 61
# Sentinel lower than any possible score.
NO_SCORE_THRESHOLD = -(1 << 63)

INDEX_SCHEMA = (
    "ids array<bigint>, width int, components binary, postings binary, "
    "segments array<struct<dimension: bigint, least: bigint, greatest: bigint, size: bigint>>"
)
RESULT_SCHEMA = "query_id bigint, variant bigint, vec_id bigint, score bigint"


class SearchMetrics:
    """Search cost accumulators, summed over queries. A re-executed task is counted again in all of them."""

    def __init__(self, spark: SparkSession):
        self.postings_read, self.postings, self.rows_rescored, self.rows = (
            spark.sparkContext.accumulator(0) for _ in range(4)
        )

    @property
    def share_read(self) -> float:
        return self.postings_read.value / max(self.postings.value, 1)

    @property
    def share_rescored(self) -> float:
        return self.rows_rescored.value / max(self.rows.value, 1)


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Multiply each component by `scale` and round down. Return null if any is null or not finite."""
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def _validate_vectors(vectors: np.ndarray) -> np.ndarray:
    if np.square(vectors, dtype=np.float64).sum(axis=-1).max() >= 2.0**62:
        raise ValueError("a vector is so long that its scores may not fit in 64 bits")
    return vectors


def _build_shard(rows: pa.Table) -> pa.RecordBatch:
    """Build one shard, zero-padding vectors to a common width and storing them in the narrowest dtype."""
    vector_lists = rows["vector"].combine_chunks()
    lengths = vector_lists.value_lengths().to_numpy()
    vectors = np.zeros((len(rows), max(lengths.max(), 1)), np.int64)
    vectors[np.repeat(np.arange(len(rows)), lengths), segment_positions(lengths)] = (
        vector_lists.flatten()
    )
    max_abs = int(np.abs(_validate_vectors(vectors)).max())
    row_indices, dimensions = np.nonzero(vectors)
    values = vectors[row_indices, dimensions]
    impacts = np.sign(values) * -(-np.abs(values) * MAX_IMPACT // max(max_abs, 1))
    order = np.lexsort((dimensions, impacts, -np.abs(impacts)))
    values = values[order]
    impacts = impacts[order]
    dimensions = dimensions[order]
    starts = np.flatnonzero(
        np.diff(impacts, prepend=0) | np.diff(dimensions, prepend=0)
    )
    segments = struct_array(
        dimension=dimensions[starts],
        least=np.minimum.reduceat(values, starts),
        greatest=np.maximum.reduceat(values, starts),
        size=np.diff(starts, append=len(values)),
    )
    return pa.record_batch(
        {
            "ids": list_array([0, len(rows)], rows["id"].combine_chunks()),
            "width": pa.array([vectors.shape[1]], pa.int32()),
            "components": [vectors.astype(np.min_scalar_type(-max_abs - 1)).tobytes()],
            "postings": [row_indices[order].astype(np.uint16).tobytes()],
            "segments": list_array([0, len(segments)], segments),
        }
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = col(vector_col).cast("array<bigint>").alias("vector")
    non_null_df = df.select(col(id_col).cast("bigint").alias("id"), vector).dropna()
    return non_null_df.filter(forall("vector", isnotnull))


def build_index(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Build an index with one row per shard from integer vectors, per partition and without a shuffle.

    Rows with a null id, vector or component are skipped. Duplicate rows are all indexed, other
    columns are ignored, and empty input produces an empty index. The index can be saved and reused.
    """
    if not 1 <= shard_rows <= MAX_SHARD_ROWS:
        raise ValueError(f"shard_rows must be from 1 to {MAX_SHARD_ROWS}")

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in map(pa.table, batches):
            buffer = pa.concat_tables([buffer, batch]) if buffer else batch
            while len(buffer) >= shard_rows:
                yield _build_shard(buffer[:shard_rows])
                buffer = buffer[shard_rows:]
        if buffer:
            yield _build_shard(buffer)

    return materialize(
        _select_valid_vectors(vectors, id_col, vector_col).mapInArrow(
            build_shards, INDEX_SCHEMA
        )
    )


class QueryState:
    """A query and its running top `k` results across the shards of one task."""

    def __init__(self, query_id: int, vector: np.ndarray, k: int):
        self.id = query_id
        self.vector = _validate_vectors(vector)
        self.k = k
        self.best_ids = self.best_scores = np.empty(0, np.int64)

    def bar(self, extra_scores: np.ndarray) -> int:
        """Return the pruning threshold: the k-th highest known score, including `extra_scores`."""
        known_scores = sorted(self.best_scores.tolist() + extra_scores.tolist())
        return (
            known_scores[-self.k] if len(known_scores) >= self.k else NO_SCORE_THRESHOLD
        )

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids = np.concatenate([self.best_ids, ids])
        scores = np.concatenate([self.best_scores, scores])
        top_indices = np.lexsort((ids, -scores))[: self.k]
        self.best_ids, self.best_scores = ids[top_indices], scores[top_indices]


def _order_segments_by_impact(segment_bounds: np.ndarray) -> np.ndarray:
    """Return the indices of segments with a non-zero score bound, by descending weighted magnitude.

    The sort key is the 16 bits after a float's sign bit, which is accurate to 1% and sorts in linear time.
    """
    priority = segment_bounds.astype(np.float32)
    priority = np.abs(np.maximum(priority, -LOSS_WEIGHT * priority))
    sort_keys = ~(priority.view(np.uint32) >> 15).astype(np.uint16)
    return np.argsort(sort_keys, kind="stable")[: np.count_nonzero(segment_bounds)]


class Shard:
    """One row of the index, deserialized for searching."""

    def __init__(self, row: pa.StructScalar):
        self.ids = row["ids"].values.to_numpy()
        width = row["width"].as_py()
        components = row["components"].as_buffer()
        dtype = f"i{components.size // (len(self.ids) * width)}"
        self.vectors = np.frombuffer(components, dtype).reshape(-1, width)
        self.dimensions, self.least, self.greatest, self.sizes = (
            field.to_numpy() for field in row["segments"].values.flatten()
        )
        postings = np.frombuffer(row["postings"].as_buffer(), np.uint16)
        self.posting_count, self.terms = len(postings), np.count_nonzero(
            self.vectors, axis=1
        )
        self.page_counts = -(-self.sizes // PAGE_POSTINGS)
        self.first_pages = lengths_to_offsets(self.page_counts)
        # Pad each segment's last page with dummy row indices beyond the real rows.
        pages = (
            len(self.ids) + np.arange(self.first_pages[-1] * PAGE_POSTINGS) % SPARE_ROWS
        )
        pages[concat_ranges(self.first_pages[:-1] * PAGE_POSTINGS, self.sizes)] = (
            postings
        )
        self.pages = pages.reshape(-1, PAGE_POSTINGS).astype(
            np.min_scalar_type(pages.max(initial=0))
        )

    def _pauses(self, order: np.ndarray) -> np.ndarray:
        """Return the number of segments read at each pruning step, from none up to all of them."""
        posting_offsets = lengths_to_offsets(self.sizes[order])
        n_steps = min(max(posting_offsets[-1] // LEAST_STEP_POSTINGS, 1), STEPS)
        return np.searchsorted(
            posting_offsets, np.arange(n_steps + 1) * posting_offsets[-1] // n_steps
        )

    def _most_gains(
        self, order: np.ndarray, segment_bounds: np.ndarray, step_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the maximum remaining score gain, indexed by pruning step and number of unseen dimensions."""
        width = self.vectors.shape[1]
        flat_indices = (
            np.repeat(np.arange(len(step_offsets) - 1) * width, np.diff(step_offsets))
            + self.dimensions[order]
        )
        step_max = np.zeros((len(step_offsets), width), np.int64)
        np.maximum.at(step_max.ravel(), flat_indices, segment_bounds)
        unread_max = np.maximum.accumulate(step_max[::-1])[::-1]
        gains = np.zeros((len(step_offsets), width + 1), np.int64)
        np.cumsum(np.sort(unread_max)[:, ::-1], axis=1, out=gains[:, 1:])
        return gains

    def possible_members(
        self, query: QueryState, weights: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return the top-k candidate rows that survive pruning, and the number of postings read.

        A row's accumulator packs its posting count in the low bits and the sum of their upper bounds in
        the high bits. Bounds too large to fit are right-shifted, rounding up so that they remain valid.
        """
        segment_weights = weights[self.dimensions]
        segment_bounds = np.maximum(
            segment_weights * self.least, segment_weights * self.greatest
        )
        order = _order_segments_by_impact(segment_bounds)
        hit_bits = len(weights).bit_length()
        hit_mask = (1 << hit_bits) - 1
        shift = max(
            int(np.abs(segment_bounds).max(initial=0)).bit_length() + 2 * hit_bits - 62,
            0,
        )
        segment_bounds = -(-segment_bounds[order] >> shift)
        step_offsets = self._pauses(order)
        terms = np.minimum(self.terms, np.count_nonzero(weights))
        page_counts = self.page_counts[order]
        pages = concat_ranges(self.first_pages[order], page_counts)
        increments = np.repeat((segment_bounds << hit_bits) + 1, page_counts)
        page_offsets = lengths_to_offsets(page_counts)[step_offsets]
        accumulators = np.zeros(len(self.ids) + SPARE_ROWS, np.int64)
        candidates = np.flatnonzero(self.ids != query.id)
        start = 0
        for end, max_gain in zip(
            page_offsets, self._most_gains(order, segment_bounds, step_offsets)
        ):
            rows = self.pages.take(pages[start:end], axis=0).T.astype(
                np.intp, order="C"
            )
            np.add.at(
                accumulators,
                rows.ravel(),
                np.tile(increments[start:end], PAGE_POSTINGS),
            )
            packed_scores = accumulators[candidates]
            top_rows = candidates
            start = end
            # A row can only gain in its unseen dimensions, so assume those have the largest bounds.
            row_bounds = (packed_scores >> hit_bits) + max_gain[
                terms[candidates] - (packed_scores & hit_mask)
            ]
            if len(candidates) > query.k:
                top_rows = candidates[packed_scores.argpartition(-query.k)[-query.k :]]
            candidates = candidates[
                row_bounds >= query.bar(self.vectors[top_rows] @ weights) >> shift
            ]
            if len(candidates) <= query.k + RESCORED_SHARE * len(self.ids):
                break
        return candidates, int((accumulators[: len(self.ids)] & hit_mask).sum())

    def search(self, query: QueryState, effort: SearchMetrics) -> None:
        """Rescore this shard's candidates exactly and merge them into the query's top k."""
        weights = np.zeros(self.vectors.shape[1], np.int64)
        weights[: len(query.vector)] = query.vector[: len(weights)]
        candidates, postings_read = self.possible_members(query, weights)
        query.offer(self.ids[candidates], self.vectors[candidates] @ weights)
        effort.postings_read.add(postings_read)
        effort.postings.add(self.posting_count)
        effort.rows_rescored.add(len(candidates))
        effort.rows.add(len(self.ids))


def _search_shards(
    batches: Iterator[pa.RecordBatch], block: Broadcast, k: int, effort: SearchMetrics
):
    """Run a broadcast block of queries against every shard in a partition."""
    query_table = block.value
    queries = [
        QueryState(qid.as_py(), v.values.to_numpy(), k)
        for qid, v in zip(query_table["id"], query_table["vector"])
    ]
    for shard in (Shard(row) for batch in batches for row in batch.to_struct_array()):
        for query in queries:
            shard.search(query, effort)
    if queries:
        query_indices = np.repeat(
            np.arange(len(queries)), [len(query.best_ids) for query in queries]
        )
        yield pa.record_batch(
            {
                "query_id": query_table["id"].to_numpy()[query_indices],
                "variant": query_indices,
                "vec_id": np.concatenate([query.best_ids for query in queries]),
                "score": np.concatenate([query.best_scores for query in queries]),
            }
        )


@materialized
def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    block_queries: int = QUERIES_PER_BLOCK,
    effort: SearchMetrics | None = None,
) -> DataFrame:
    """Return up to `k` highest inner products per query as `query_id`, `rank`, `vec_id` and `score`.

    Queries are counted, then hash-partitioned into blocks of at most roughly `block_queries` queries
    and two million components. The index is read once per block and never shuffled. Pass `effort` to
    collect search metrics.

    Ties are broken by the smaller id, and rows with the query's own id are excluded. Shorter vectors,
    including empty ones, are treated as zero-padded. Queries with a null id, vector or component are
    skipped, duplicate queries are deduplicated, and an id with several vectors gets a result list for
    each. Other columns are ignored, and the result is empty if the queries or the index are. A vector
    with a norm of 2^31 or more is rejected because its scores could overflow.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = index.sparkSession
    queries_df = materialize(
        _select_valid_vectors(queries, id_col, vector_col).distinct()
    )
    n_queries, n_components = queries_df.agg(count("*"), F.sum(size("vector"))).first()
    n_blocks = math.ceil(
        max(1, n_queries / block_queries, (n_components or 0) / COMPONENTS_PER_BLOCK)
    )
    path = new_scratch_path(spark, "found")
    for block_id in range(n_blocks):
        in_block = pmod(xxhash64("id", "vector"), n_blocks) == block_id
        block = spark.sparkContext.broadcast(queries_df.filter(in_block).toArrow())
        search_partition = partial(
            _search_shards, block=block, k=k, effort=effort or SearchMetrics(spark)
        )
        results_df = index.mapInArrow(search_partition, RESULT_SCHEMA)
        top_k_df = top_k_per_group(
            results_df, ["variant"], [desc("score"), "vec_id"], k
        )
        with small_batches(spark):
            top_k_df.write.parquet(path, mode="append")
        block.destroy()
    results_df = spark.read.schema(top_k_df.schema).parquet(path)
    return results_df.select("query_id", col("place").alias("rank"), "vec_id", "score")
