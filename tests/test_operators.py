import itertools
import random
import statistics
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, udf, when

from reelmill.audience.queries import film_walk_rank
from reelmill.operators import components, expansion, ordering
from reelmill.operators.components import connected_components
from reelmill.operators.joins import lookup_join, join_group_members, selective_join
from reelmill.operators.sizing import collect_pivot_values
from reelmill.operators.sums import find_heavy_hitters, aggregate_in_two_stages
from reelmill.quality.queries import duplicate_film_groups
from reelmill.sources.scratch import materialize, get_checkpoint_folder
from tests.comparing import assert_rows_equal, max_shuffle_partition_share


def largest_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return 12,000 skewed rows: half have key 0 and a quarter have a null key."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 4 == 1, row_id % 500)
    return materialize(
        spark.range(12_000, numPartitions=4).select(key.alias("key"), "id")
    )


@pytest.fixture
def lookup(spark):
    return spark.range(400).select(col("id").alias("key"), (-col("id")).alias("value"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_reduces_skew(
    skewed, lookup, without_broadcasts, setting, how
):
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        plain_df = skewed.join(lookup, "key", how)
        salted_df = lookup_join(skewed, lookup, "key", how)
        assert_rows_equal(salted_df, plain_df.collect())
        assert (
            largest_partition_fraction(plain_df) > 0.5
            and largest_partition_fraction(salted_df) < 0.45
        )


def test_selective_join_salts_filtered_out_hot_key(skewed, without_broadcasts):
    df = skewed.dropna()
    counts_df = df.groupBy("key").count()
    predicate = col("count") < 100
    plain_df = df.join(materialize(counts_df.filter(predicate)), "key")
    salted_df = selective_join(df, counts_df, "key", predicate, weight="count")
    assert_rows_equal(salted_df, plain_df.collect())
    assert (
        max_shuffle_partition_share(plain_df) > 0.5
        and max_shuffle_partition_share(salted_df) < 0.45
    )


def test_join_group_members_matches_each_member_once(spark):
    df = spark.createDataFrame(
        [("a", 1, 9), ("a", 2, 9), ("b", 3, 1)], "g string, r int, n long"
    )
    members = [("a", member, 9) for member in range(9)] + [("b", 0, 1)]
    members_df = spark.createDataFrame(members, "g string, m int, n long")
    joined_df = join_group_members(df, members_df, "g", "m", "n", block_size=2).select(
        "r", "m"
    )
    assert_rows_equal(joined_df, [*itertools.product([1, 2], range(9)), (3, 0)])


def test_generate_tiled_pairs_emits_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(expansion, "MEMBERS_PER_BLOCK", 4)
    groups = {"large": range(23), "small": range(3), "single": range(1)}
    rows = [
        (name, member, len(members))
        for name, members in groups.items()
        for member in members
    ]
    df = spark.createDataFrame(rows, "g string, m int, size long")
    pairs_df = expansion.generate_tiled_pairs(df, ["g"], ["m"], "size")
    expected = [
        (g, *pair) for g in groups for pair in itertools.combinations(groups[g], 2)
    ]
    assert_rows_equal(pairs_df.select("g", "a.m", "b.m"), expected)


def test_repeat_rows_across_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(expansion, "ROWS_PER_CHUNK", 4)
    counts = [0, 1, 4, 5, 11, None]
    df = spark.createDataFrame([[count] for count in counts], "n long")
    expected = [(n, copy + 1) for n in counts for copy in range(n or 0)]
    assert_rows_equal(expansion.repeat_rows(df, col("n"), "copy"), expected)


def test_row_number_lead_and_median_across_partitions(spark, setting):
    rng = random.Random(1)
    groups = {"large": rng.sample(range(900), 300), "odd": [5, 1, 9], "single": [4]}
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "g string, v long")
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        numbered_df = ordering.add_row_number(df, ["g"], ["v"], "n")
        lead_df = ordering.add_lead_columns(numbered_df, ["g"], "n", 1, following="v")
        medians_df = ordering.exact_median(df.union(df), "g", "v", "median")
        expected = [
            (name, row_number, value, next_value)
            for name, values in groups.items()
            for row_number, (value, next_value) in enumerate(
                itertools.pairwise([*sorted(values), None]), 1
            )
        ]
        assert_rows_equal(lead_df.select("g", "n", "v", "following"), expected)
        assert_rows_equal(
            medians_df,
            [(name, float(statistics.median(groups[name]))) for name in groups],
        )


@pytest.mark.parametrize("edges_per_task", [0, 1000])
def test_connected_components_on_long_chain_and_star_graph(spark, edges_per_task):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(300, 340)),
        (500, 500),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b", edges_per_task
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (n, 300) for n in [*range(301, 340), 999]
    ]
    assert_rows_equal(result_df, expected)


def test_small_graph_is_contracted_per_partition_before_star_steps(
    spark, setting, monkeypatch
):
    original_star_steps = components._star_steps
    edge_counts = []

    def star_steps_spy(edges, **kwargs):
        edge_counts.append(edges.count())
        return original_star_steps(edges, **kwargs)

    monkeypatch.setattr(components, "_star_steps", star_steps_spy)
    clique_and_chain = [
        *itertools.combinations(range(12), 2),
        *itertools.pairwise(range(11, 20)),
    ]
    edges_df = spark.createDataFrame(clique_and_chain, "a int, b int")
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert_rows_equal(
            connected_components(edges_df, "a", "b"),
            [(node, 0) for node in range(1, 20)],
        )
    assert edge_counts and edge_counts[0] < len(clique_and_chain)


@pytest.mark.parametrize("query", [film_walk_rank, duplicate_film_groups])
def test_iterative_query_cleans_up_intermediate_checkpoints(spark, small_dir, query):
    def list_checkpoints() -> set[Path]:
        return {
            marker.parent
            for marker in Path(get_checkpoint_folder(spark)).rglob("_SUCCESS")
        }

    before = list_checkpoints()
    result_df = query(spark, small_dir)
    assert [path.name for path in list_checkpoints() - before] == [
        Path(result_df.inputFiles()[0]).parent.name
    ]


def test_unweighted_lookup_join_evaluates_shuffled_input_once(
    spark, without_broadcasts
):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda value: call_count.add(1) or value, "bigint")
    df = spark.range(50).select(counting_udf("id").alias("key")).distinct()
    assert (
        len(lookup_join(df, spark.range(50).toDF("key"), "key").collect())
        == call_count.value
        == 50
    )


def test_collect_pivot_values_raises_above_limit_instead_of_truncating(spark, setting):
    with setting("spark.sql.pivotMaxValues", "3"):
        assert collect_pivot_values(spark.range(3).orderBy("id")) == [(0,), (1,), (2,)]
        with pytest.raises(ValueError, match="over 3 labels"):
            collect_pivot_values(spark.range(4))


def test_two_stage_aggregation_matches_plain_aggregation(skewed):
    df = skewed.withColumn("least", col("id"))
    aggregated_df = aggregate_in_two_stages(df, ["key"], id=F.sum, least=F.min)
    assert (
        aggregated_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )
    assert_rows_equal(
        aggregated_df, df.groupBy("key").agg(F.sum("id"), F.min("least")).collect()
    )


@pytest.mark.parametrize(
    "most, least", [(0, 128), (36, 128), (37, 64), (70, 32), (100, 1)]
)
def test_find_heavy_hitters_respects_row_limit(spark, most, least):
    assert_rows_equal(
        find_heavy_hitters(spark.range(1, 101), "id", most),
        [(n,) for n in range(least, 101)],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_unweighted_lookup_join_allows_duplicate_keys(spark, without_broadcasts, how):
    df = spark.range(600).select(greatest(col("id") - 500, lit(0)).alias("key"), "id")
    lookup_df = spark.range(6).select(
        (col("id") % 3).alias("key"), col("id").alias("value")
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how).collect()
    )
