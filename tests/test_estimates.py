"""Tests that compare approximate aggregations with exact counts."""

import pytest
from pyspark.sql.functions import col, lit, when

from reelmill.estimates import activity, distinct, queries
from tests.building import make_string_df
from tests.comparing import select

REACH_SQL = """
    SELECT genre, year(day), count(*), count(DISTINCT userId)
    FROM history JOIN film_genres ON id = movieId
    WHERE userId IS NOT NULL AND seconds IS NOT NULL AND {}
    GROUP BY genre, ROLLUP (year(day))
"""


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(3, 0.05 * exact)


def test_distinct_estimate_distinguishes_similar_composite_keys(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("a", None),
        (None, "a"),
        ("", None),
        (None, None),
    ]
    estimate = distinct.estimate_distinct_titles(
        make_string_df(spark, ["title", "id"], pairs * 3)
    )
    assert tuple(estimate.first()) == (6, 18)


def test_distinct_estimate_is_within_tolerance_with_many_duplicates(spark):
    film_id = (col("id") % 200_000).cast("string")
    films = spark.range(500_000).select(film_id.alias("title"), film_id.alias("id"))
    assert is_within_tolerance(
        distinct.estimate_distinct_titles(films).first().estimated_distinct, 200_000
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_yearly_and_year_range_reach_are_within_tolerance(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    yearly_reach = queries.approx_genre_reach(spark, data_dir, str(tmp_path)).collect()
    range_reach = distinct.estimate_reach_between(
        spark.read.parquet(f"{tmp_path}/summaries"), 2014, 2016
    ).collect()
    exact_range_reach = select(
        data_dir, REACH_SQL.format("year(day) BETWEEN 2014 AND 2016")
    )
    for estimates, exact in (
        (yearly_reach, select(data_dir, REACH_SQL.format("true"))),
        (
            range_reach,
            [
                (genre, *counts)
                for genre, year, *counts in exact_range_reach
                if year is None
            ],
        ),
    ):
        rater_counts = {row[:-1]: row[-1] for row in exact}
        assert {row[:-1] for row in estimates} == set(rater_counts)
        assert all(
            is_within_tolerance(row[-1], rater_counts[row[:-1]]) for row in estimates
        )


def test_finds_heavy_hitters_when_films_outnumber_counters(spark):
    row_id = col("id")
    film_col = when(row_id < 100_000, "hot").when(row_id % 480 == 0, "just above")
    film_col = film_col.when(row_id % 700 == 1, "just below").when(
        row_id % 100 != 2, row_id.cast("string")
    )
    ratings = spark.range(400_000, numPartitions=7).select(film_col.alias("movieId"))
    ratings = ratings.union(spark.range(200).select(lit("just above")))
    exact = dict(ratings.groupBy("movieId").count().filter("count > 1").collect())
    total = 400_200 - exact[None]
    assert exact["just above"] >= 0.002 * total > 2 * (exact["just below"] - 40)

    heavy_hitters = activity.estimate_most_rated(ratings).collect()
    assert {row.movieId for row in heavy_hitters} == {"hot", "just above"}
    for film_id, estimate, total_rows in heavy_hitters:
        assert total_rows == total and abs(estimate - exact[film_id]) <= 0.001 * total
