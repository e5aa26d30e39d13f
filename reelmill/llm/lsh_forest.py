"""Near-duplicate detection with MinHash and an LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree is an ordering of all distinct texts by a path of MinHash values. The trees are range
partitioned, so any key range can be split across tasks. Texts whose paths match up to the minimum depth
form a region (an LSH bucket). A small region is a leaf, and an oversized ("crowded") one is split on
longer prefixes until its parts are small enough.

1. Compare each text with the neighbour that shares the longest prefix of any of its paths, and with
   the first text of its regions. This connects a group of near-duplicates at a cost linear in its size.
2. Within each leaf, compare the texts that are still in different groups.
3. Splitting a region separates some true matches, so the recall guarantee does not hold for a text that
   is in an oversized region in many trees. Fall back to an exact similarity join among those texts.

A 1-bit MinHash sketch prunes dissimilar candidates, and every match is verified on the full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    struct,
)

from reelmill.llm.arrays import balanced_slices, list_array, pack_segments, struct_array
from reelmill.llm.columns import small_batches, make_text_udf, with_struct_fields
from reelmill.llm.jaccard import links_between_groups
from reelmill.llm.shingles import SimilarityConfig, overlap_of, compute_shingle_sets
from reelmill.llm.text_groups import (
    deduplicate_texts,
    keep_representative_rows,
    get_group_representatives,
    assign_component_ids,
    merge_groups,
    empty_groups,
    add_group_column,
)
from reelmill.llm.words import mix64
from reelmill.operators.joins import Salt
from reelmill.sources.scratch import materialize, materialized, releasing_shuffles

# Each path level below the region takes one byte, and all of them must fit in a positive 64-bit integer.
MAX_EXTRA_LEVELS = 7
SHINGLES_AT_ONCE = 1 << 16

SIGNATURE_SCHEMA = "size bigint, paths array<struct<region: bigint, rest: bigint>>, sketch array<bigint>"
POSITION_SCHEMA = "node bigint, neighbour bigint, depth int, first bigint, leaf bigint, is_crowded boolean"


def _binomial_lower_bound(trials: int, success_prob: float, alpha: float) -> int:
    """Return the largest k such that P(X < k) <= `alpha`, for X ~ Binomial(`trials`, `success_prob`)."""
    pmf = (
        math.comb(trials, n) * success_prob**n * (1 - success_prob) ** (trials - n)
        for n in range(trials)
    )
    return sum(cdf <= alpha for cdf in accumulate(pmf))


@dataclass(frozen=True)
class LshForest:
    """Configuration for `trees` trees of `most_depth` MinHash levels, with leaves at `least_depth` or deeper.

    A leaf holds at most `leaf_size` texts. Regardless of the rest of the corpus, a pair exactly at the
    threshold is missed with probability at most `miss_rate`, and more similar pairs far less often. The
    shape only affects cost: a much larger corpus benefits from a higher `least_depth` and more trees.
    """

    trees: int = 40
    least_depth: int = 3
    most_depth: int = 8
    leaf_size: int = 32
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if (
            not 1
            <= self.least_depth
            <= self.most_depth
            <= self.least_depth + MAX_EXTRA_LEVELS
        ):
            raise ValueError(
                f"depths must be positive, in order and at most {MAX_EXTRA_LEVELS} apart"
            )

    @property
    def sketch_bits(self) -> int:
        return min(self.trees * self.most_depth, 512)

    def sure_meetings(self, threshold: float) -> int:
        """Return a high-probability lower bound on the number of trees in which a matching pair shares a region."""
        min_collisions = _binomial_lower_bound(
            self.trees, threshold**self.least_depth, self.miss_rate / 2
        )
        if not min_collisions:
            raise ValueError(
                "that miss_rate takes more trees, or a smaller least_depth"
            )
        return min_collisions

    def most_differing_bits(self, threshold: float) -> int:
        """Return the maximum Hamming distance allowed between the sketches of a matching pair."""
        bits = self.sketch_bits
        return bits - _binomial_lower_bound(
            bits, (1 + threshold) / 2, self.miss_rate / 2
        )


def compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Return each set's minimum shingle hash under each of `count` permutations of the 32-bit integers."""
    multipliers = np.random.default_rng(seed).integers(
        1 << 32, size=count, dtype=np.uint32
    ) | np.uint32(1)
    non_empty = np.flatnonzero(np.diff(offsets))
    minhashes = np.zeros((count, len(offsets) - 1), np.uint32)
    for set_ids in (
        non_empty[chunk]
        for chunk in balanced_slices(np.diff(offsets)[non_empty], SHINGLES_AT_ONCE)
    ):
        values = shingles[offsets[set_ids[0]] : offsets[set_ids[-1] + 1]].astype(
            np.uint32
        ) | np.uint32(1)
        starts = offsets[set_ids] - offsets[set_ids[0]]
        minhashes[:, set_ids] = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ]
    return minhashes.T


def _compute_signatures(
    texts: pa.Array, rule: SimilarityConfig, forest: LshForest
) -> pa.StructArray:
    shingles, offsets = compute_shingle_sets(texts, rule.shingle_words)
    minhashes = compute_minhashes(
        shingles, offsets, forest.trees * forest.most_depth, forest.seed
    )
    regions = np.tile(mix64(np.arange(forest.trees, dtype=np.uint64)), (len(texts), 1))
    suffixes, labels = np.zeros_like(regions), []
    for depth, level in enumerate(np.split(minhashes, forest.most_depth, axis=1)):
        labels.append(
            (mix64(level.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8)
        )
        if depth < forest.least_depth:
            regions = mix64(regions + level)
        else:
            suffixes = suffixes << np.uint64(8) | labels[-1]
    bits = np.hstack(labels)[:, : forest.sketch_bits] & 1
    bits = np.pad(bits, [(0, 0), (0, -forest.sketch_bits % 64)])
    row_offsets = np.arange(len(texts) + 1)
    paths = struct_array(
        region=regions.ravel().view(np.int64), rest=suffixes.ravel().view(np.int64)
    )
    return struct_array(
        size=np.diff(offsets),
        paths=list_array(row_offsets * forest.trees, paths),
        sketch=list_array(
            row_offsets * (bits.shape[1] // 64),
            np.packbits(bits.ravel()).view(np.int64),
        ),
    )


def _find_prefix_runs(
    prefix_lengths: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and sizes of the runs of paths that share a prefix of length `depth`."""
    boundaries = np.flatnonzero(prefix_lengths < depth)
    return boundaries[:-1], np.diff(boundaries)


def locate_sorted_paths(paths: pa.RecordBatch, forest: LshForest) -> pa.RecordBatch:
    """Return the tree position of each path in a sorted batch, omitting paths alone in their region.

    `depth` is the prefix length shared with the nearest `neighbour`, and `first` is the smallest node in
    the region. The first and last regions may continue in other batches, so they are always marked as
    crowded, but are still assigned a `leaf`.
    """
    nodes, regions, suffixes = (
        paths[name].to_numpy() for name in ("node", "region", "rest")
    )
    diff_bits = suffixes[1:] ^ suffixes[:-1]
    extra_levels = sum(
        (diff_bits >> 8 * n) == 0 for n in range(forest.most_depth - forest.least_depth)
    )
    # Entry n is the length of the common prefix of paths n - 1 and n.
    prefix_lengths = np.r_[
        0, (regions[1:] == regions[:-1]) * (forest.least_depth + extra_levels), 0
    ].astype(np.int32)
    leaf_starts, leaf_sizes = np.zeros((2, len(nodes)), np.int64)
    for depth in range(forest.most_depth, forest.least_depth - 1, -1):
        starts, sizes = _find_prefix_runs(prefix_lengths, depth)
        fits_in_leaf = np.repeat(sizes <= forest.leaf_size, sizes)
        np.copyto(leaf_starts, np.repeat(starts, sizes), where=fits_in_leaf)
        np.copyto(leaf_sizes, np.repeat(sizes, sizes), where=fits_in_leaf)
    is_crowded = ~fits_in_leaf | (regions == regions[0]) | (regions == regions[-1])
    longest_prefix = np.maximum(prefix_lengths[:-1], prefix_lengths[1:])
    neighbour_offsets = np.where(prefix_lengths[:-1] == longest_prefix, -1, 1) * (
        longest_prefix > 0
    )
    positions = {
        "node": nodes,
        "neighbour": nodes[np.arange(len(nodes)) + neighbour_offsets],
        "depth": longest_prefix,
        "first": np.repeat(np.minimum.reduceat(nodes, starts), sizes),
        "leaf": pa.array(regions ^ nodes[leaf_starts], mask=leaf_sizes < 2),
        "is_crowded": is_crowded,
    }
    return pa.record_batch(positions).filter(is_crowded | (longest_prefix > 0))


def _compute_path_positions(texts: DataFrame, forest: LshForest) -> DataFrame:
    def locate_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (locate_sorted_paths(batch, forest) for batch in batches if len(batch))

    sort_keys = ["region", "rest", "node"]
    paths = texts.filter(col("size") > 0).select("node", inline("paths"))
    return (
        paths.repartitionByRange(*sort_keys)
        .sortWithinPartitions(sort_keys)
        .mapInArrow(locate_paths, POSITION_SCHEMA)
    )


def _passes_sketch_filter(rule: SimilarityConfig, forest: LshForest) -> Column:
    """Return whether the structs `a` and `b` could match, based on their `size` and `sketch` fields."""
    left, right = col("a"), col("b")
    word_indices = range(math.ceil(forest.sketch_bits / 64))
    hamming_distance = sum(
        bit_count(left.sketch[n].bitwiseXOR(right.sketch[n])) for n in word_indices
    )
    sizes = left["size"], right["size"]
    passes_size_filter = rule.reached(least(*sizes), *sizes)
    return passes_size_filter & (
        hamming_distance <= forest.most_differing_bits(rule.threshold)
    )


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    node_cols = "a.node", "b.node"
    return candidates.select(
        least(*node_cols).alias("one"), greatest(*node_cols).alias("other")
    ).distinct()


def _nearest_pairs(
    neighbours: DataFrame, rule: SimilarityConfig, forest: LshForest
) -> DataFrame:
    """Return candidate pairs of each text with its `neighbour` and `first` nodes.

    A text can be `first` in only one batch per tree, which bounds the skew of the join key.
    """
    signature = struct("node", "size", "sketch")
    probes = neighbours.select(
        signature.alias("a"), explode(array("neighbour", "first")).alias("node")
    )
    candidates = probes.join(neighbours.select("node", signature.alias("b")), "node")
    return _distinct_pairs(
        candidates.filter(
            (col("a.node") != col("node")) & _passes_sketch_filter(rule, forest)
        )
    )


def _leaf_pairs(
    positions: DataFrame, grouped: DataFrame, rule: SimilarityConfig, forest: LshForest
) -> DataFrame:
    """Return candidate pairs in the same leaf but different groups, except those the exact join covers."""
    signatures = grouped.select("node", "group", "size", "sketch", "is_unsure")
    leaves = (
        positions.filter(isnotnull("leaf"))
        .join(signatures, "node")
        .groupBy("leaf")
        .agg(collect_list(struct(*signatures.columns)).alias("texts"))
        .filter(array_min("texts.group") < array_max("texts.group"))
    )
    needs_comparison = (col("a.group") < col("b.group")) & ~(
        col("a.is_unsure") & col("b.is_unsure")
    )
    candidates = leaves.withColumn("a", explode("texts")).withColumn(
        "b", explode("texts")
    )
    return _distinct_pairs(
        candidates.filter(needs_comparison & _passes_sketch_filter(rule, forest))
    )


def _pack_shingles(texts: pa.Array, width: int) -> pa.Array:
    return pack_segments(*compute_shingle_sets(texts, width))


def _count_overlaps(ones: pa.Array, others: pa.Array) -> pa.Array:
    shingle_sets = (
        (np.frombuffer(packed.as_buffer(), np.uint64) for packed in column)
        for column in (ones, others)
    )
    return pa.array(map(overlap_of, *shingle_sets), pa.int64())


@materialized
def _confirmed(pairs: DataFrame, texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Filter the materialized `pairs` by exact Jaccard similarity, recomputing shingles only for their texts."""
    degrees = (
        pairs.select(explode(array("one", "other")).alias("node"))
        .groupBy("node")
        .count()
    )
    shingle_udf = make_text_udf(
        lambda: partial(_pack_shingles, width=rule.shingle_words), "binary"
    )
    set_struct = struct("size", shingle_udf("text").alias("shingles")).alias("set")
    shingle_sets = materialize(
        texts.join(materialize(degrees), "node").select("node", "count", set_struct)
    )
    salt = Salt.if_needed(shingle_sets, ["node"], "count")
    for node_col, side in (("other", "b"), ("one", "a")):
        keyed_pairs = pairs.withColumn("node", col(node_col))
        lookup = shingle_sets.drop("count").toDF("node", side)
        if salt:
            pairs = (
                salt.scatter(keyed_pairs)
                .join(salt.replicate(lookup), ["node", "_part"])
                .drop("_part")
            )
        else:
            pairs = keyed_pairs.join(lookup, "node")
    overlap = arrow_udf(_count_overlaps, "bigint").asNondeterministic()(
        "a.shingles", "b.shingles"
    )
    overlaps = pairs.select("one", "other", overlap, "a.size", "b.size")
    overlaps = overlaps.toDF("one", "other", "overlap", "one_size", "other_size")
    is_match = rule.reached(col("overlap"), col("one_size"), col("other_size"))
    return overlaps.filter(is_match).select("one", "other")


def _find_connected_components(
    texts: DataFrame, rule: SimilarityConfig, forest: LshForest, min_collisions: int
) -> DataFrame:
    positions = materialize(_compute_path_positions(texts, forest))
    # If two texts share more regions than one of them has crowded regions, they must also share a leaf.
    summaries = positions.groupBy("node").agg(
        F.max(struct("depth", "neighbour")).getField("neighbour").alias("neighbour"),
        F.min("first").alias("first"),
        (count_if("is_crowded") >= min_collisions).alias("is_unsure"),
    )
    neighbours = materialize(
        summaries.join(texts.select("node", "size", "sketch"), "node")
    )
    nearest_pairs = materialize(_nearest_pairs(neighbours, rule, forest))
    roots = merge_groups(
        empty_groups(texts.sparkSession), _confirmed(nearest_pairs, texts, rule)
    )
    leaf_pairs = _leaf_pairs(
        positions, add_group_column(neighbours, roots), rule, forest
    )
    new_pairs = materialize(
        leaf_pairs.join(nearest_pairs, ["one", "other"], "left_anti")
    )
    extra_edges = [] if new_pairs.isEmpty() else [_confirmed(new_pairs, texts, rule)]
    fallback_nodes = materialize(neighbours.filter("is_unsure").select("node"))
    if not fallback_nodes.isEmpty():
        extra_edges.append(
            links_between_groups(
                texts.join(fallback_nodes, "node", "left_semi"), roots, rule
            )
        )
    return merge_groups(roots, *extra_edges)


@materialized
def _find_group_representatives(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    rule: SimilarityConfig,
    forest: LshForest,
):
    min_collisions = forest.sure_meetings(rule.threshold)
    signature_udf = make_text_udf(
        lambda: partial(_compute_signatures, rule=rule, forest=forest), SIGNATURE_SCHEMA
    )
    with releasing_shuffles(docs.sparkSession), small_batches(docs.sparkSession):
        texts = materialize(
            with_struct_fields(
                deduplicate_texts(docs, id_col, text_col), signature_udf("text")
            )
        )
        return get_group_representatives(
            texts, _find_connected_components(texts, rule, forest, min_collisions)
        )


def find_minhash_groups(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    forest: LshForest = LshForest(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicate documents, returning each row's id, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if that is
    the row's own id. The threshold is inclusive. There are no false positives, and `forest` bounds the
    false negative rate.

    Words are split on ASCII whitespace, with A-Z lowercased. Texts are never truncated, and a text
    shorter than a shingle counts as one shingle. A null or blank text has no shingles and matches
    nothing, not even identical texts.

    Duplicate rows are preserved, sharing an id does not make rows match, and null ids sort last.
    Other columns are ignored. Empty input produces empty output.
    """
    groups = assign_component_ids(
        docs,
        _find_group_representatives(docs, id_col, text_col, rule, forest),
        id_col,
        text_col,
    )
    return groups.withColumn("kept", col(id_col).eqNullSafe(col("component_id")))


def drop_minhash_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    forest: LshForest = LshForest(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id, with all its columns, from each `find_minhash_groups` group.

    If several rows have that id, only one is kept. Rows with null or blank text are not grouped and are
    all kept.
    """
    return keep_representative_rows(
        docs,
        _find_group_representatives(docs, id_col, text_col, rule, forest),
        id_col,
        text_col,
    )
