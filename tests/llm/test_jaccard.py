from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, struct

from reelmill.llm import counting, jaccard
from reelmill.llm.arrays import pack_segments
from reelmill.llm.bitmaps import build_bitmaps, fold_bitmaps, overlap_upper_bound
from reelmill.llm.jaccard import (
    drop_near_duplicates,
    similar_pairs,
    find_similarity_groups,
)
from reelmill.llm.shingles import SimilarityConfig
from reelmill.llm.tiles import TILE_MEMBER_COLUMNS, find_candidate_pairs, tile_links
from reelmill.operators.joins import HOT_KEY_MIN_ROWS
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.near_copies import (
    brute_force_groups,
    brute_force_links,
    mutated_texts,
    templated_texts,
)


@pytest.mark.parametrize("width, threshold, team_size", [(5, 0.75, 4096), (2, 0.9, 5)])
def test_groups_and_pairs_match_brute_force(
    spark, monkeypatch, width, threshold, team_size
):
    monkeypatch.setattr(counting, "TEXT_BYTES_PER_SHARD", 20_000)
    monkeypatch.setattr(counting, "BLOCKS_PER_TEAM", team_size)
    monkeypatch.setattr(jaccard, "SEATS_PER_ROUTE", 6)
    rows = list(enumerate(reversed(mutated_texts(250))))
    config = SimilarityConfig(width, threshold, tile_members=8, block_bytes=5000)
    assert_rows_equal(
        find_similarity_groups(make_docs_df(spark, rows), config),
        brute_force_groups(rows, config),
    )
    assert_rows_equal(
        similar_pairs(make_docs_df(spark, rows), config),
        brute_force_links(rows, config),
    )


def test_edge_case_rows_with_salted_joins(spark, without_broadcasts):
    long_text = generate_text(1, 40_000)
    at_threshold = ["a b c d e f g", "a b c d e f g h", "b c d e f g h i j"]
    texts = [
        *EDGE_CASE_TEXTS,
        *at_threshold,
        "A\tB c",
        "a b  C",
        "a b",
        long_text,
        long_text[:-20_000],
    ]
    rows = [
        *enumerate(texts),
        (50, None),
        (51, ""),
        (None, "a b"),
        (None, "no id"),
        (4, "a"),
        (4, "same id"),
    ]
    docs = add_conflicting_columns(make_docs_df(spark, rows), "component_id", "first")
    assert_rows_equal(
        find_similarity_groups(docs), brute_force_groups(rows, SimilarityConfig())
    )
    deduplicated_df = drop_near_duplicates(docs)
    duplicates = [(12, texts[12]), (15, texts[15]), (18, texts[18]), (None, "a b")]
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), set(rows) - set(duplicates)
    )


def test_large_near_duplicate_group_with_salted_joins(spark, without_broadcasts):
    shared_text = generate_text(1, 60)
    group_size = HOT_KEY_MIN_ROWS + 200
    rows = [(doc_id, f"{shared_text} own{doc_id}") for doc_id in range(group_size)] + [
        (-1, generate_text(2, 60))
    ]
    expected = [(doc_id, 57, 0) for doc_id in range(group_size)] + [(-1, 56, -1)]
    assert_rows_equal(find_similarity_groups(make_docs_df(spark, rows)), expected)


def test_templated_texts_produce_no_duplicate_candidate_pairs(spark, monkeypatch):
    tiles = []
    config = SimilarityConfig(tile_members=128)

    def spy_tile_links(members_df, *args):
        tiles_df = members_df.groupBy("tile").agg(
            collect_list(struct(*TILE_MEMBER_COLUMNS[:-2])).alias("seats")
        )
        tiles.extend(tile.values for tile in tiles_df.toArrow()["seats"])
        return tile_links(members_df, *args)

    monkeypatch.setattr(jaccard, "tile_links", spy_tile_links)
    groups = find_similarity_groups(
        make_docs_df(spark, enumerate(templated_texts(1000, 1500, 35))), config
    )
    assert groups.filter("doc_id = component_id").count() == 1000
    pair_counts = Counter()
    for tile in tiles:
        nodes = tile.field("node").to_numpy()
        for member, candidates in find_candidate_pairs(tile, config):
            pair_counts.update(
                frozenset((nodes[member], candidate)) for candidate in nodes[candidates]
            )
    assert set(pair_counts.values()) == {1} and len(pair_counts) > 100_000
    assert sum(map(len, tiles)) < 1000 * 999 / 2 / 5


@pytest.mark.parametrize(
    "size, other_size", [(10, 12), (1000, 1300), (8000, 8000), (70_000, 60_000)]
)
def test_bitmaps_bound_overlap_and_prune_disjoint_sets_of_any_size(size, other_size):
    elements = np.random.default_rng(size).integers(
        1 << 64, size=size + other_size, dtype=np.uint64
    )
    sizes = np.array([size, other_size])
    for overlap in (0, size // 2, min(sizes)):
        sets = np.r_[elements[:size], elements[size - overlap :][:other_size]]
        bitmaps = fold_bitmaps(pack_segments(*build_bitmaps(sets, sizes)))
        (bound,) = overlap_upper_bound(bitmaps[0], size, bitmaps[1:], sizes[1:])
        assert bound >= overlap
        assert SimilarityConfig().reached(bound, *sizes) == (overlap == min(sizes))


def test_empty_input(spark):
    assert find_similarity_groups(make_docs_df(spark, [])).isEmpty()
