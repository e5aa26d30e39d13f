import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from reelmill.llm.impact_search import (
    SearchMetrics,
    build_index,
    to_fixed_point,
    search_index,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import make_df, add_conflicting_columns


def vectors_df(spark, rows):
    return make_df(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))


def brute_force_top_k(rows, queries, k: int):
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("spread", [2, 300, 10**8])
def test_matches_brute_force_with_ties_and_duplicates(spark, spread):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread, (500, 12)).tolist()
    rows = list(
        enumerate(vectors + [vectors[0]] * 250 + [[0] * 12, [], [spread], [1] * 20])
    )
    rows += rows[:3]
    queries = rows[:-3:25] + rows[-7:-3][1:]
    index = build_index(
        add_conflicting_columns(vectors_df(spark, rows), "shard"), shard_rows=100
    )
    result_df = search_index(
        index,
        add_conflicting_columns(vectors_df(spark, queries * 2), "block"),
        5,
        block_queries=8,
    )
    assert_rows_equal(result_df, brute_force_top_k(rows, queries, 5))


@pytest.mark.parametrize("sign", [1, -1])
def test_large_scores_differing_in_low_bits_rank_correctly(spark, sign):
    small_values = np.random.default_rng(0).integers(-3, 4, (600, 40)).tolist()
    rows = [(vec_id, [2**31 - 9, *rest]) for vec_id, rest in enumerate(small_values)]
    rows += [(vec_id, [0]) for vec_id in range(600, 603)]
    queries = [(vec_id, [sign * x for x in vector]) for vec_id, vector in rows[:600:60]]
    index = build_index(vectors_df(spark, rows).coalesce(1), shard_rows=200)
    assert_rows_equal(
        search_index(index, vectors_df(spark, queries), 5),
        brute_force_top_k(rows, queries, 5),
    )


@pytest.mark.parametrize("is_sparse, most_read", [(False, 0.65), (True, 0.05)])
def test_early_termination_skips_postings_and_rescores_few_rows(
    spark, is_sparse, most_read
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 32, (3000, 64))
    if is_sparse:
        vectors = rng.lognormal(3, 1, vectors.shape) * (
            rng.random(vectors.shape) < 0.15
        )
    rows = list(enumerate(vectors.astype(int).tolist()))
    metrics = SearchMetrics(spark)
    index = build_index(vectors_df(spark, rows).coalesce(1))
    result_df = search_index(index, vectors_df(spark, rows[:20]), 5, effort=metrics)
    assert_rows_equal(result_df, brute_force_top_k(rows, rows[:20], 5))
    assert 5 * 20 <= metrics.rows_rescored.value < 0.03 * 3000 * 20
    assert 0 < metrics.share_read < most_read


def test_scores_from_earlier_shard_prune_low_scoring_shards(spark):
    vectors = np.random.default_rng(0).integers(1, 9, (400, 16))
    vectors[:100] *= 1000
    rows = list(enumerate(vectors.tolist()))
    metrics = SearchMetrics(spark)
    index = build_index(vectors_df(spark, rows).coalesce(1), shard_rows=100)
    result_df = search_index(index, vectors_df(spark, rows[:3]), 5, effort=metrics)
    assert_rows_equal(result_df, brute_force_top_k(rows, rows[:3], 5))
    assert metrics.share_read <= 0.25


def test_ignores_rows_with_null_or_non_finite_values(spark):
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (2, None),
        (3, [None, 1.0]),
        (4, [math.nan, 1.0]),
    ]
    rows += [(5, [-math.inf, 1.0]), (None, [1.0, 1.0])]
    embeddings_df = make_df(
        spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32())
    )
    vectors = embeddings_df.withColumn("vector", to_fixed_point(col("embedding"), 256))
    assert_rows_equal(
        search_index(build_index(vectors), vectors, 5),
        [(0, 1, 1, 127 * 256), (1, 1, 0, 127 * 256)],
    )


def test_empty_tables(spark):
    empty_df = vectors_df(spark, [])
    single_df = vectors_df(spark, [(1, [1])])
    for corpus_df, queries_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert search_index(build_index(corpus_df), queries_df, 3).isEmpty()
