"""Exact self-join of texts on the Jaccard similarity of their word shingles.

1. Exact duplicates are merged, and each shingle's document frequency is counted over the distinct texts.
2. Prefix filter: two sufficiently similar sets share one of the rarest few shingles of each (Bayardo et
   al., WWW 2007). Such a shingle and a band of set sizes form a cell, the blocking key, and only sets in
   the same cell can link. A shingle unique to one text forms no cell, which eliminates most texts.
   Positional filter: a set is also dropped from a cell if too few of its shingles follow that one in
   rarity order (Xiao et al., WWW 2008).
3. Sets are compared in tiles of bounded size. Popcounts of hashed bitmaps give an upper bound on each
   pair's overlap, and surviving pairs are verified by intersecting their sorted 64-bit shingle hashes.
4. A group only needs enough links to stay connected. Each set is therefore first assigned to a tile of
   its largest one or two cells, which connects a large group of near-duplicates at linear rather than
   quadratic cost.
5. Cells that still contain several groups are resolved in home blocks. A set has one home, shared with a
   bounded number of sets from its band, and is sent to any other home once, however many cells route it
   there. A pair is compared only in the home of its smaller set, and only if it hasn't already shared a
   tile, so no pair is compared twice.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reelmill.llm.arrays import (
    balanced_slices,
    unique_with_inverse,
    list_array,
    lengths_to_offsets,
    pack_segments,
    concat_ranges,
    segment_sums,
)
from reelmill.llm.bitmaps import build_bitmaps
from reelmill.llm.columns import small_batches
from reelmill.llm.counting import TextBlocks
from reelmill.llm.shingles import SimilarityConfig, compute_shingle_sets
from reelmill.llm.text_groups import (
    deduplicate_texts,
    keep_representative_rows,
    get_group_representatives,
    assign_component_ids,
    merge_groups,
    empty_groups,
    add_group_column,
)
from reelmill.llm.tiles import tile_links
from reelmill.operators.joins import lookup_join, selective_join
from reelmill.sources.literals import empty_table
from reelmill.sources.scratch import materialize, materialized, releasing_shuffles

CELL_KEYS = ["shingle", "band"]

# A set uses one tile slot (the `seats` column) per this many shingles, which bounds a tile's size in bytes.
SHINGLES_PER_SLOT = 2048
SEATS_PER_ROUTE = 4096
SHINGLES_AT_ONCE = 1 << 16


def _count_shingles(rows: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(compute_shingle_sets(rows["text"], width)[0], return_counts=True)


def _build_signature_columns(
    shingles: np.ndarray,
    doc_freqs: np.ndarray,
    sizes: np.ndarray,
    rule: SimilarityConfig,
) -> dict:
    """Build the signature columns. Only sets that can link get non-empty `shingles`, `bitmap` and `prefix`.

    `n_shared` counts a text's shingles that also occur in other texts. `prefix` lists, rarest first,
    those that could be its first shingle in common with a smaller set. A larger set requires more
    overlap, so it must share one of the first `n_leading` of these.
    """
    numerator, denominator = rule.ratio
    offsets = lengths_to_offsets(sizes)
    n_unshared = segment_sums(doc_freqs == 1, offsets)
    n_prefix = np.clip(
        sizes - -(-sizes * numerator // denominator) + 1 - n_unshared, 0, sizes
    )
    n_leading = np.clip(
        sizes - -(-sizes * 2 * numerator // (numerator + denominator)) + 1 - n_unshared,
        0,
        sizes,
    )
    candidate_sizes = np.where(n_prefix > 0, sizes, 0)
    shingle_indices = concat_ranges(offsets[:-1], candidate_sizes)
    set_offsets = lengths_to_offsets(candidate_sizes)
    shingles = shingles[shingle_indices]
    set_indices = np.repeat(np.arange(len(sizes)), candidate_sizes)
    # The sort is stable, so shingles with equal document frequency stay in hash order.
    by_rarity = shingles[np.lexsort((doc_freqs[shingle_indices], set_indices))]
    prefixes = by_rarity[concat_ranges(set_offsets[:-1] + n_unshared, n_prefix)]
    return {
        "size": sizes,
        "n_shared": sizes - n_unshared,
        "n_leading": n_leading,
        "prefix": list_array(lengths_to_offsets(n_prefix), prefixes.view(np.int64)),
        "bitmap": pack_segments(*build_bitmaps(shingles, candidate_sizes)),
        "shingles": pack_segments(shingles, set_offsets),
    }


def _compute_signatures(
    rows: pa.RecordBatch, totals: np.ndarray, rule: SimilarityConfig
) -> pa.Table:
    """Replace a block's `text` column with the output of `_build_signature_columns`, in small chunks."""
    shingles, offsets = compute_shingle_sets(rows["text"], rule.shingle_words)
    sizes = np.diff(offsets)
    inverse = unique_with_inverse(shingles)[1]
    chunks = []
    for row_slice in balanced_slices(sizes, SHINGLES_AT_ONCE):
        shingle_slice = slice(offsets[row_slice.start], offsets[row_slice.stop])
        passthrough = {
            name: rows[name][row_slice] for name in rows.schema.names if name != "text"
        }
        chunks.append(
            passthrough
            | _build_signature_columns(
                shingles[shingle_slice],
                totals[inverse[shingle_slice]],
                sizes[row_slice],
                rule,
            )
        )
    return pa.concat_tables(map(pa.table, chunks))


@materialized
def _with_signatures(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Replace the `text` column of deduplicated texts with the columns from `_compute_signatures`."""
    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes
    )
    blocks = TextBlocks(texts, rule.block_bytes)
    return blocks.with_answers(
        [
            blocks.joined_to_own_counts(
                partial(_count_shingles, width=rule.shingle_words)
            )
        ],
        partial(_compute_signatures, rule=rule),
        f"{passthrough_schema}, size bigint, n_shared bigint, n_leading bigint, "
        "prefix array<bigint>, bitmap binary, shingles binary",
    )


def _size_band(size: Column, rule: SimilarityConfig) -> Column:
    """Bucket a set size. A band covers the size ratio a link allows, so a set's matches span two or three."""
    return floor(log(max(1 / rule.threshold, 1.1), size.cast("double")))


def _total_slots() -> Column:
    return F.sum(ceil(col("size") / SHINGLES_PER_SLOT)).alias("seats")


def _block_count(rule: SimilarityConfig) -> Column:
    return ceil(col("seats") / rule.tile_members)


def _block_id(keys: list[str], rule: SimilarityConfig) -> Column:
    """Return the node's block id, hash-partitioning each key into enough blocks for its `seats`."""
    return xxhash64(*keys, pmod(xxhash64("node", *keys), _block_count(rule)))


@materialized
def _build_cell_members(sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return the cells in which each set can be the larger of a pair, or also the smaller if it `leads`.

    If the cell's shingle is the first that two sets share, their overlap is limited to it and the later
    shingles. That must be enough to reach the threshold with at least the cell's smallest leading set.
    """
    numerator, denominator = rule.ratio
    size = col("size")
    own_band = _size_band(col("size"), rule)
    bands = sequence(
        _size_band(greatest(floor(size * numerator / denominator), lit(1)), rule),
        own_band,
    )
    is_leading = (col("band") == own_band) & (col("place") < col("n_leading"))
    max_overlap = col("n_shared") - col("place")
    postings = (
        sets.filter(F.size("prefix") > 0)
        .withColumn("band", explode(bands))
        .select("*", posexplode("prefix").alias("place", "shingle"))
        .select(
            "node",
            "size",
            *CELL_KEYS,
            is_leading.alias("leads"),
            max_overlap.alias("room"),
        )
    )
    smallest = F.min(when(col("leads"), struct("size", "node"))).alias("smallest")
    cell_stats = postings.groupBy(CELL_KEYS).agg(
        smallest, count("*").alias("members"), _total_slots()
    )
    has_pairs = isnotnull("smallest") & (col("members") > 1)
    can_reach_threshold = rule.reached(col("room"), col("smallest.size"), size)
    return (
        selective_join(postings, cell_stats, CELL_KEYS, has_pairs, weight="members")
        .filter((col("smallest") <= struct("size", "node")) & can_reach_threshold)
        .select("node", "size", *CELL_KEYS, "leads", "seats")
    )


def _with_initial_tiles(
    sets: DataFrame, members: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Add `met`: a tile of each set's largest cell, and one of its second largest if that spans several."""
    candidate_tiles = collect_list(
        struct("seats", *CELL_KEYS, _block_id(CELL_KEYS, rule).alias("tile"))
    )
    top_cells = members.groupBy("node").agg(
        F.slice(sort_array(candidate_tiles, asc=False), 1, 2).alias("best")
    )
    largest = get("best", 0)
    second = get("best", 1)
    second_tile = when(second.seats > rule.tile_members, second.tile).otherwise(
        largest.tile
    )
    return sets.join(
        top_cells.select("node", array(largest.tile, second_tile).alias("met")), "node"
    )


def _initial_tile_assignments(sets: DataFrame) -> DataFrame:
    """Explode sets by initial tile. A pair that shares both tiles is compared in the one with the smaller id."""
    assignments = sets.withColumn("tile", explode(array_distinct("met")))
    earlier_tiles = transform(
        "met",
        lambda tile_id: when(tile_id < col("tile"), tile_id).otherwise(col("node")),
    )
    role_columns = dict.fromkeys(["is_host", "is_guest"], lit(True))
    return assignments.withColumns(
        {"met": earlier_tiles, "group": col("node"), **role_columns}
    )


def _without_initial_tiles(sets: DataFrame) -> DataFrame:
    return sets.filter(F.size("prefix") > 0).withColumn("met", array("node", "node"))


@materialized
def _filter_unresolved_cells(members: DataFrame, grouped: DataFrame) -> DataFrame:
    """Return the members of cells that contain several groups and weren't fully compared in one tile.

    `in_largest` flags members of the cell's largest group. `seats` is the cell's total slot count,
    and `outsiders` is the slot count outside that group.
    """
    grouped_members = members.drop("seats").join(
        grouped.select("node", "group", "met"), "node"
    )
    tile = col("met")[0]
    cell_stats = (
        grouped_members.groupBy(*CELL_KEYS, "group")
        .agg(_total_slots(), F.min(tile).alias("low"), F.max(tile).alias("high"))
        .groupBy(CELL_KEYS)
        .agg(
            F.max(struct("seats", "group")).alias("largest"),
            F.sum("seats").alias("seats"),
            (F.min("low") == F.max("high")).alias("have_met"),
        )
        .withColumn("outsiders", col("seats") - col("largest.seats"))
    )
    is_unresolved = (col("outsiders") > 0) & ~col("have_met")
    in_largest = (col("group") == col("largest.group")).alias("in_largest")
    return selective_join(
        grouped_members.drop("met"),
        cell_stats,
        CELL_KEYS,
        is_unresolved,
        weight="seats",
    ).select("node", "size", *CELL_KEYS, "leads", in_largest, "seats", "outsiders")


def _assign_home_cells(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Assign each leading `node` a `home` block, shared with nodes that have the same largest cell."""
    largest_cell_key = xxhash64(F.max(struct("seats", *CELL_KEYS, "in_largest"))).alias(
        "family"
    )
    leaders = materialize(
        members.filter("leads").groupBy("node", "size").agg(largest_cell_key)
    )
    leaders_with_slots = lookup_join(
        leaders, leaders.groupBy("family").agg(_total_slots()), "family", weight="seats"
    )
    return materialize(
        leaders_with_slots.select("node", _block_id(["family"], rule).alias("home"))
    )


def _route_to_home_cells(members: DataFrame, homes: DataFrame) -> DataFrame:
    """Return distinct `node`, `size`, `home` rows that route each set to the homes of its cells' leading sets.

    Members of a cell's largest group are routed only to sets outside that group. Each route lists a
    bounded subset of the target homes. Cells from the same passage have identical routes, which are
    deduplicated per set before being exploded.
    """
    route_keys = [*CELL_KEYS, "in_largest", "share"]
    host_slots = when(col("in_largest"), col("outsiders")).otherwise(col("seats"))
    n_routes = ceil(host_slots / SEATS_PER_ROUTE)
    guest_flags = when(col("in_largest"), lit([False])).otherwise(lit([False, True]))
    routes = (
        members.filter("leads")
        .join(homes, "node")
        .withColumn("in_largest", explode(guest_flags))
        .withColumn("share", pmod(xxhash64("home"), n_routes))
        .groupBy(route_keys)
        .agg(sort_array(collect_set("home")).alias("homes"))
    )
    exploded_members = members.withColumn(
        "share", explode(sequence(lit(0), n_routes - 1))
    )
    member_routes = lookup_join(
        exploded_members.select("node", "size", *route_keys), routes, route_keys
    )
    distinct_routes = (
        member_routes.select("node", "size", "homes").repartition("node").distinct()
    )
    return distinct_routes.select(
        "node", "size", explode("homes").alias("home")
    ).distinct()


def _home_tile_assignments(
    homes: DataFrame, routed_nodes: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Build each `tile` from a home's own sets (hosts) and one block of the sets routed to it (guests)."""
    guest_slots = materialize(routed_nodes.groupBy("home").agg(_total_slots()))
    guests = lookup_join(routed_nodes, guest_slots, "home", weight="seats")
    block_index = explode(sequence(lit(0), _block_count(rule) - 1))
    hosts = homes.join(guest_slots, "home").withColumn("block", block_index)
    return (
        guests.select(
            "node", _block_id(["home"], rule).alias("tile"), lit(False).alias("is_host")
        )
        .union(hosts.select("node", xxhash64("home", "block"), lit(True)))
        .withColumn("is_guest", ~col("is_host"))
    )


@materialized
def _find_remaining_links(
    sets: DataFrame,
    members: DataFrame,
    roots: DataFrame,
    rule: SimilarityConfig,
    every_link: bool = False,
) -> DataFrame:
    """Return the `tile_links` between the groups in `roots`, skipping pairs that share a tile in `met`."""
    grouped = add_group_column(sets, roots)
    members = _filter_unresolved_cells(members, grouped)
    if members.isEmpty():
        return empty_table(
            sets.sparkSession, "one bigint, other bigint, jaccard double"
        )
    homes = _assign_home_cells(members, rule)
    assignments = _home_tile_assignments(
        homes, materialize(_route_to_home_cells(members, homes)), rule
    )
    return tile_links(assignments.join(grouped, "node"), rule, every_link)


def links_between_groups(
    texts: DataFrame, roots: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return materialized links (`one`, `other`) that merge groups with similar rows of `node` and `text`."""
    sets = _with_signatures(texts.select("node", "text"), rule)
    return _find_remaining_links(
        _without_initial_tiles(sets), _build_cell_members(sets, rule), roots, rule
    )


@materialized
def _find_group_representatives(
    docs: DataFrame, id_col: str, text_col: str, rule: SimilarityConfig
) -> DataFrame:
    with releasing_shuffles(docs.sparkSession), small_batches(docs.sparkSession):
        texts = _with_signatures(deduplicate_texts(docs, id_col, text_col), rule)
        members = _build_cell_members(texts, rule)
        sets = materialize(_with_initial_tiles(texts, members, rule))
        initial_links = materialize(tile_links(_initial_tile_assignments(sets), rule))
        roots = merge_groups(empty_groups(docs.sparkSession), initial_links)
        return get_group_representatives(
            texts,
            merge_groups(roots, _find_remaining_links(sets, members, roots, rule)),
        )


def find_similarity_groups(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles` and `component_id`, the smallest id in its connected component.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle counts as
    a single shingle. A null or blank text has no shingles and links to nothing, not even its duplicates.
    The similarity threshold is inclusive. Texts of any length are read in full. Duplicate rows are
    preserved, sharing an id does not link rows, null ids sort last, other columns are ignored, and
    empty input produces empty output.
    """
    return assign_component_ids(
        docs,
        _find_group_representatives(docs, id_col, text_col, rule),
        id_col,
        text_col,
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id, with all its columns, in each group from `find_similarity_groups`.

    If several rows have that id, only one is kept. Rows without words belong to no group and are all kept.
    """
    return keep_representative_rows(
        docs,
        _find_group_representatives(docs, id_col, text_col, rule),
        id_col,
        text_col,
    )


@materialized
def similar_pairs(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return every similar pair of distinct texts as `smaller_id`, `larger_id` and `jaccard`.

    Each text is identified by the smallest id among its exact duplicates. The output grows quadratically
    with the size of a near-duplicate group. `find_similarity_groups` avoids this, and documents the edge cases.
    """
    sets = _with_signatures(deduplicate_texts(docs, id_col, text_col), rule)
    empty_roots = empty_groups(docs.sparkSession)
    links = _find_remaining_links(
        _without_initial_tiles(sets),
        _build_cell_members(sets, rule),
        empty_roots,
        rule,
        every_link=True,
    )
    for endpoint in ("one", "other"):
        links = lookup_join(
            links, sets.select("node", "id").toDF(endpoint, f"{endpoint}_id"), endpoint
        )
    sorted_ids = array_sort(array("one_id", "other_id"))
    return links.select(
        sorted_ids[0].alias("smaller_id"), sorted_ids[1].alias("larger_id"), "jaccard"
    )
