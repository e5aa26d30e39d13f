import numpy as np
import pyarrow as pa
import pytest

from reelmill.llm import lsh_forest
from reelmill.llm.lsh_forest import (
    LshForest,
    drop_minhash_duplicates,
    find_minhash_groups,
    compute_minhashes,
)
from reelmill.llm.queries import NEAR_DUPLICATE_SIMILARITY
from reelmill.llm.shingles import SimilarityConfig
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.near_copies import brute_force_groups, mutated_texts, templated_texts


def expected_groups(rows, rule: SimilarityConfig):
    return [(*row, row[0] == row[2]) for row in brute_force_groups(rows, rule)]


@pytest.fixture
def forest_alone(monkeypatch):
    """Disable the exact similarity join for texts in dense regions, leaving only the LSH forest."""
    monkeypatch.setattr(
        lsh_forest, "links_between_groups", lambda texts, roots, rule: roots.limit(0)
    )


@pytest.mark.parametrize("size", [9, 900])
def test_minhash_match_rate_has_binomial_mean_and_std(size):
    pools = np.random.default_rng(size).integers(
        1 << 64, size=(400, size * 10 // 9), dtype=np.uint64
    )
    offsets = np.arange(401) * size
    sides = pools[:, :size], pools[:, -size:]
    left, right = (compute_minhashes(side.ravel(), offsets, 320, 0) for side in sides)
    match_rates = (left == right).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.005)
    assert match_rates.std() == pytest.approx((0.8 * 0.2 / 320) ** 0.5, rel=0.15)


def test_only_dense_regions_increase_prefix_depth():
    paths = [(1, 0), (2, 0x0101), (2, 0x0909), (3, 0)]
    paths += [(4, 0x0101), (4, 0x0102), (4, 0x0102), (4, 0x0203), (4, 0x0204), (5, 0)]
    regions, suffixes = map(list, zip(*paths))
    batch = pa.record_batch(
        {"node": np.arange(10) << 8, "region": regions, "rest": suffixes}
    )
    forest = LshForest(least_depth=3, most_depth=5, leaf_size=2)
    locations = lsh_forest.locate_sorted_paths(batch, forest).to_pylist()
    actual = [
        (loc["node"] >> 8, loc["neighbour"] >> 8, loc["depth"], loc["is_crowded"])
        for loc in locations
    ]
    assert actual[1:-1] == [
        (1, 2, 3, False),
        (2, 1, 3, False),
        (4, 5, 4, True),
        (5, 6, 5, True),
        (6, 5, 5, True),
        (7, 8, 4, True),
        (8, 7, 4, True),
    ]
    leaves = [loc["leaf"] for loc in locations]
    assert [leaves.index(leaf) for leaf in leaves] == [
        0,
        1,
        1,
        0,
        4,
        4,
        6,
        6,
        0,
    ] and leaves[0] is None


def test_finds_small_groups_without_exact_join(spark, forest_alone):
    rows = list(enumerate(reversed(mutated_texts(250))))
    actual = find_minhash_groups(
        make_docs_df(spark, rows), NEAR_DUPLICATE_SIMILARITY, LshForest(leaf_size=250)
    )
    assert_rows_equal(actual, expected_groups(rows, NEAR_DUPLICATE_SIMILARITY))


def test_connects_large_group_with_few_candidate_pairs_without_exact_join(
    spark, forest_alone, without_broadcasts, monkeypatch
):
    pair_counts = []
    original_confirmed = lsh_forest._confirmed
    monkeypatch.setattr(
        lsh_forest,
        "_confirmed",
        lambda *args: pair_counts.append(args[0].count()) or original_confirmed(*args),
    )
    rows = [
        (doc_id, f"{generate_text(1, 60)} own{doc_id}") for doc_id in range(3000)
    ] + [(-1, generate_text(2, 60))]
    expected = [(doc_id, 57, 0, doc_id == 0) for doc_id in range(3000)] + [
        (-1, 56, -1, True)
    ]
    assert_rows_equal(find_minhash_groups(make_docs_df(spark, rows)), expected)
    assert sum(pair_counts) <= 2 * len(rows)


def test_finds_all_near_duplicates_in_dense_regions(spark):
    rows = list(enumerate(templated_texts(300, 220, 4) + mutated_texts(150)))
    expected = expected_groups(rows, NEAR_DUPLICATE_SIMILARITY)
    assert 20 < sum(is_kept for *_, is_kept in expected[:300]) < 280
    assert_rows_equal(
        find_minhash_groups(
            make_docs_df(spark, rows), NEAR_DUPLICATE_SIMILARITY, LshForest(leaf_size=3)
        ),
        expected,
    )


def test_handles_edge_cases(spark):
    long_text = generate_text(1, 80_000)
    threshold_texts = ["a b c d e f g", "a b c d e f g h", "b c d e f g h i j"]
    texts = [
        *EDGE_CASE_TEXTS,
        *threshold_texts,
        "A\tB c",
        "a b  C",
        "a b",
        long_text,
        long_text[:-20_000],
    ]
    rows = [*enumerate(texts), (50, None), (51, ""), (None, "a b"), (None, "no id")]
    rows += [(4, "a"), (4, "same id")]
    docs = add_conflicting_columns(
        make_docs_df(spark, rows), "component_id", "kept", "node", "paths"
    )
    assert_rows_equal(
        find_minhash_groups(docs, NEAR_DUPLICATE_SIMILARITY),
        expected_groups(rows, NEAR_DUPLICATE_SIMILARITY),
    )
    deduplicated = drop_minhash_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)
    duplicate_rows = [(12, texts[12]), (15, texts[15]), (18, texts[18]), (None, "a b")]
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"), set(rows) - set(duplicate_rows)
    )


def test_handles_empty_input(spark):
    assert find_minhash_groups(make_docs_df(spark, [])).isEmpty()


def test_rejects_too_few_trees_for_target_miss_rate(spark):
    with pytest.raises(ValueError, match="more trees"):
        find_minhash_groups(make_docs_df(spark, []), forest=LshForest(trees=8))
