"""Find matching pairs within a tile, a bounded block of shingle sets that one task holds in memory."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from reelmill.llm.arrays import release_memory, to_byte_buffer
from reelmill.llm.bitmaps import fold_bitmaps, overlap_upper_bound
from reelmill.llm.shingles import SimilarityConfig, overlap_of
from reelmill.operators.sizing import spread

# Each probe (`is_host`) is compared with the larger targets (`is_guest`).
# `met` identifies two tiles whose pairs have already been compared.
TILE_MEMBER_COLUMNS = [
    "node",
    "group",
    "size",
    "n_shared",
    "is_host",
    "is_guest",
    "met",
    "bitmap",
    "shingles",
]


def find_candidate_pairs(
    members: pa.StructArray, rule: SimilarityConfig
) -> list[tuple[int, np.ndarray]]:
    """Return each probe's index with the indices of its candidate targets.

    A candidate is larger than the probe, belongs to another group, has not been compared with it yet,
    and has enough shared shingles to reach the threshold.
    """
    nodes, groups, sizes, n_shared, is_probe, is_target = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in TILE_MEMBER_COLUMNS[:6]
    )
    probes = np.flatnonzero(is_probe)[:, None]
    targets = np.flatnonzero(is_target)
    ranks = np.argsort(np.lexsort((nodes, sizes)))
    is_candidate = (ranks[probes] < ranks[targets]) & (
        groups[probes] != groups[targets]
    )
    is_candidate &= rule.reached(
        np.minimum(n_shared[probes], n_shared[targets]), sizes[probes], sizes[targets]
    )
    first_tiles, second_tiles = (
        members.field("met").flatten().to_numpy().reshape(-1, 2).T
    )
    for tile in (first_tiles[probes], second_tiles[probes]):
        is_candidate &= (tile != first_tiles[targets]) & (tile != second_tiles[targets])
    return [
        (probes[row, 0], targets[is_candidate[row]])
        for row in np.flatnonzero(is_candidate.any(axis=1))
    ]


def _verify_candidate_pairs(
    members: pa.StructArray, rule: SimilarityConfig, emit_all_pairs: bool
) -> Iterator[tuple]:
    """Prune candidates by their bitmap overlap bound, then verify the rest exactly, highest bound first."""
    if not (pairs := find_candidate_pairs(members, rule)):
        return
    sizes = members.field("size").to_numpy()
    groups = members.field("group").to_numpy().copy()
    bitmaps, (data, offsets) = fold_bitmaps(members.field("bitmap")), to_byte_buffer(
        members.field("shingles")
    )
    shingle_sets = np.split(data.view(np.uint64), offsets[1:-1] // 8)
    for probe, targets in pairs:
        targets = targets[groups[targets] != groups[probe]]
        bounds = overlap_upper_bound(
            bitmaps[probe], sizes[probe], bitmaps[targets], sizes[targets]
        )
        passing = np.flatnonzero(rule.reached(bounds, sizes[probe], sizes[targets]))
        for target in targets[passing[np.argsort(-bounds[passing])]]:
            if groups[target] == groups[probe]:
                continue
            overlap = overlap_of(shingle_sets[probe], shingle_sets[target])
            if rule.reached(overlap, sizes[probe], sizes[target]):
                min_group, max_group = sorted((groups[probe], groups[target]))
                yield min_group, max_group, overlap / (
                    sizes[probe] + sizes[target] - overlap
                )
                if not emit_all_pairs:
                    groups[groups == max_group] = min_group


def tile_links(
    members: DataFrame, rule: SimilarityConfig, emit_all_pairs: bool = False
) -> DataFrame:
    """Return the matches in each `tile` as edges between groups `one` and `other`, with their `jaccard`.

    Unless `emit_all_pairs` is set, each tile skips pairs that it has already connected, so it emits
    fewer rows than it has members.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            release_memory()
            edges = [
                edge
                for tile in batch["seats"]
                for edge in _verify_candidate_pairs(tile.values, rule, emit_all_pairs)
            ]
            if edges:
                yield pa.record_batch(
                    list(map(np.array, zip(*edges))), ["one", "other", "jaccard"]
                )

    tiles = (
        spread(members, "tile")
        .groupBy("tile")
        .agg(collect_list(struct(*TILE_MEMBER_COLUMNS)).alias("seats"))
    )
    return tiles.mapInArrow(find_edges, "one bigint, other bigint, jaccard double")
