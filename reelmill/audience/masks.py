"""Count the masked users that films share, using popcounts over the 64-bit words of their bitmasks.

Films are sorted by fan count and split into blocks, which are compared pairwise. The work is quadratic
in the number of films liked by enough masked users, but each pair costs one machine word per 64 users,
whereas pairing those users' films would cost one shuffled row per user.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    lit,
    sequence,
    struct,
    zip_with,
)

from reelmill.operators.joins import lookup_join
from reelmill.operators.ordering import add_row_number, top_k_per_group
from reelmill.operators.sizing import spread
from reelmill.sources.scratch import materialize

FILMS_PER_BLOCK = 2048
WORDS_PER_BLOCK = 1 << 17


def intersection_bit_count(*masks: Column | str) -> Column:
    """Return the number of bits (users) set in all of the given masks."""
    intersection = reduce(
        lambda acc, mask: zip_with(acc, mask, lambda a, b: a.bitwiseAND(b)), masks
    )
    return aggregate(intersection, lit(0), lambda total, word: total + bit_count(word))


def _group_into_blocks(
    films: DataFrame, order: list[str], words: int
) -> tuple[DataFrame, int]:
    """Group rows by a total order into a `films` array per `block`. Also return the last block number."""
    block_size = max(1, min(FILMS_PER_BLOCK, WORDS_PER_BLOCK // words))
    block = floor((col("position") - 1) / block_size).alias("block")
    films_agg = collect_list(struct(*films.columns)).alias("films")
    blocks = materialize(
        add_row_number(films, [], order, "position").groupBy(block).agg(films_agg)
    )
    return blocks, blocks.count() - 1


def _pair_blocks(
    asking: DataFrame, candidate_blocks: DataFrame, first: Column, last: int
) -> DataFrame:
    """Pair each query block in `asking` with candidate blocks `first` to `last`, closest fan count first."""
    asking = asking.withColumn(
        "other", explode(sequence(first, lit(last).cast("bigint")))
    )
    block_pairs = spread(
        asking.join(candidate_blocks.toDF("other", "offered"), "other"), "block"
    )
    return block_pairs.sortWithinPartitions(
        "block", F.abs(col("offered")[0].fans - col("films")[0].fans)
    )


def _make_overlap_counter():
    """Return a function that counts shared users per film pair. It is nested so it is pickled by value."""

    def count_overlaps(
        films: pa.StructArray, other_films: pa.StructArray
    ) -> np.ndarray:
        left_masks, right_masks = (
            side.field("mask")
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(len(side), -1)
            for side in (films, other_films)
        )
        overlaps = np.zeros((len(left_masks), len(right_masks)), np.int32)
        for word in range(left_masks.shape[1]):
            overlaps += np.bitwise_count(
                left_masks[:, word, None] & right_masks[:, word]
            )
        return overlaps

    return count_overlaps


def find_pairs_by_mask(films: DataFrame, words: int, min_overlap: int) -> DataFrame:
    """Return film pairs `first < second` sharing at least `min_overlap` masked users, counted in `support`."""
    count_overlaps = _make_overlap_counter()

    def emit_frequent_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_pair in (row for batch in batches for row in batch.to_struct_array()):
            sides = block_pair["films"].values, block_pair["offered"].values
            overlaps = count_overlaps(*sides)
            indices = np.nonzero(overlaps >= min_overlap)
            first, second = (
                side.field("film").to_numpy()[idx] for side, idx in zip(sides, indices)
            )
            pairs = {
                "first": first,
                "second": second,
                "support": overlaps[indices].astype(np.int64),
            }
            yield pa.record_batch(pairs).filter(first < second)

    eligible = films.filter(intersection_bit_count("mask") >= min_overlap).select(
        "film", "fans", "mask"
    )
    blocks, last = _group_into_blocks(eligible, ["film"], words)
    block_pairs = _pair_blocks(blocks, blocks, col("block"), last)
    return block_pairs.mapInArrow(
        emit_frequent_pairs, "first bigint, second bigint, support bigint"
    )


def find_neighbours_by_mask(
    films: DataFrame, words: int, min_overlap: int, k: int
) -> DataFrame:
    """Return at least each film's top `k` neighbours by Jaccard similarity, counting only masked overlap.

    The columns are `movieId`, `similar_id`, `shared_fans` and `fans`, the sum of both films' fan counts.
    Films with the same mask and fan count share one query, and only the k + 1 least popular films per
    mask can be top neighbours. A query skips any block whose upper bound on similarity, based on its
    maximum masked user count and minimum fan count, cannot beat the current top neighbours.
    """
    count_overlaps = _make_overlap_counter()
    order = [
        ("asker", "ascending"),
        ("similarity", "descending"),
        ("shared", "descending"),
    ]

    def update_top_k(
        top_k: pa.Table | None, asking: pa.StructArray, candidates: pa.StructArray
    ):
        query_fans = asking.field("fans").to_numpy()
        candidate_fans = candidates.field("fans").to_numpy()
        thresholds = np.zeros(len(asking))
        if top_k:
            cutoff_rows = top_k.filter(top_k["place"].to_numpy() == k)
            thresholds[cutoff_rows["asker"].to_numpy()] = cutoff_rows[
                "similarity"
            ].to_numpy() * (1 - 1e-9)
        required_overlap = np.maximum(
            np.ceil(
                thresholds / (1 + thresholds) * (query_fans + candidate_fans.min())
            ),
            min_overlap,
        )
        max_overlap = np.minimum(
            asking.field("users").to_numpy(), candidates.field("users").to_numpy().max()
        )
        if not len(active_idx := np.flatnonzero(max_overlap >= required_overlap)):
            return top_k
        overlaps = count_overlaps(asking.take(active_idx), candidates)
        rows, cols = np.nonzero(
            overlaps >= required_overlap[active_idx, None].astype(np.int32)
        )
        query_idx = active_idx[rows]
        overlaps = overlaps[rows, cols].astype(np.int64)
        total_fans = query_fans[query_idx] + candidate_fans[cols]
        matches = {
            "asker": query_idx,
            "similarity": overlaps / (total_fans - overlaps),
            "shared": overlaps,
            "fans": total_fans,
        }
        matches = pa.table(
            matches | {"similar_id": candidates.field("movieId").take(cols)}
        )
        matches = matches.filter(
            matches["similarity"].to_numpy() >= thresholds[query_idx]
        )
        ranked = pa.concat_tables(
            [top_k.drop_columns("place"), matches] if top_k else [matches]
        )
        ranked = ranked.sort_by([*order, ("similar_id", "ascending")])
        query_idx = ranked["asker"].to_numpy()
        ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        return ranked.append_column("place", [ranks]).filter(ranks <= k)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_pairs = (row for batch in batches for row in batch.to_struct_array())
        for _, group in groupby(block_pairs, lambda row: row["block"].as_py()):
            # Start with small chunks of candidates, since there is no threshold to prune with yet.
            top_k, chunk_size = None, k + 1
            for block_pair in group:
                asking = block_pair["films"].values
                candidates = block_pair["offered"].values
                while len(candidates):
                    top_k = update_top_k(top_k, asking, candidates[:chunk_size])
                    candidates = candidates[chunk_size:]
                    chunk_size = min(2 * chunk_size, FILMS_PER_BLOCK)
            if top_k:
                keyed = top_k.set_column(
                    0, "kind", asking.field("kind").take(top_k["asker"])
                )
                yield from keyed.select(
                    ["kind", "shared", "fans", "similar_id"]
                ).to_batches()

    eligible = films.withColumn("users", intersection_bit_count("mask")).filter(
        col("users") >= min_overlap
    )
    key_cols = ["fans", "users", "mask"]
    queries = materialize(
        eligible.groupBy(key_cols).agg(
            F.min("film").alias("kind"), count("*").alias("n")
        )
    )
    candidate_films = top_k_per_group(
        eligible, ["mask"], ["fans", "movieId"], k + 1
    ).select(*key_cols, "movieId")
    query_blocks, _ = _group_into_blocks(queries, ["fans", "users", "kind"], words)
    candidate_blocks, last = _group_into_blocks(
        materialize(candidate_films), ["fans", "users", "movieId"], words
    )
    neighbours = _pair_blocks(query_blocks, candidate_blocks, lit(0), last).mapInArrow(
        search_partition, "kind bigint, shared bigint, fans bigint, similar_id string"
    )
    neighbours_agg = collect_list(
        struct("similar_id", col("shared").alias("shared_fans"), "fans")
    )
    neighbours_by_query = queries.join(
        neighbours.groupBy("kind").agg(neighbours_agg.alias("partners")), "kind", "left"
    )
    with_neighbours = lookup_join(
        eligible, materialize(neighbours_by_query), key_cols, weight="n"
    )
    return with_neighbours.select("movieId", inline("partners")).filter(
        "movieId != similar_id"
    )
