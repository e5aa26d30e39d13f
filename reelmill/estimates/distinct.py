"""Approximate distinct counts using HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    xxhash64,
    year,
)

from reelmill import views
from reelmill.functions.times import utc_day

# 2^14 registers give a standard error of 0.8% and use at most 16 KB.
HLL_PRECISION_BITS = 14


def _hll_sketch(*columns: str) -> Column:
    """Build an HLL sketch over `columns`. Null flags are hashed too, since xxhash64 skips nulls."""
    return hll_sketch_agg(xxhash64(*columns, *map(isnull, columns)), HLL_PRECISION_BITS)


def estimate_distinct_titles(films: DataFrame) -> DataFrame:
    """Return the estimated number of distinct (title, id) pairs and the exact row count."""
    return films.agg(
        hll_sketch_estimate(_hll_sketch("title", "id")).alias("estimated_distinct"),
        count("*").alias("row_count"),
    )


def _merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("rating_count").alias("rating_count"),
        hll_union_agg("raters").alias("raters"),
    )


def summarize_genre_audiences(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the exact `rating_count` and a `raters` HLL sketch per `genre` and UTC `rating_year`.

    Ratings are pre-aggregated by film and year before the catalog join, so a popular film
    contributes only one row per year and doesn't skew the join.
    """
    per_film = (
        views.drop_null_rating_keys(views.filter_valid_timestamps(ratings))
        .groupBy("movieId", year(utc_day("seconds")).alias("rating_year"))
        .agg(count("*").alias("rating_count"), _hll_sketch("userId").alias("raters"))
    )
    per_genre = per_film.join(views.genre_sets(films), "movieId").withColumn(
        "genre", explode("genres")
    )
    return _merge_summaries(per_genre, "genre", "rating_year")


def _estimate_raters(summaries: DataFrame, *keys: Column | str) -> DataFrame:
    return summaries.select(
        *keys, "rating_count", hll_sketch_estimate("raters").alias("estimated_raters")
    )


def estimate_reach_between(
    summaries: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return each genre's rating count and estimated distinct raters in an inclusive year range."""
    summaries_in_range = summaries.filter(
        col("rating_year").between(first_year, last_year)
    )
    return _estimate_raters(_merge_summaries(summaries_in_range, "genre"), "genre")


def estimate_reach_by_year(summaries: DataFrame) -> DataFrame:
    """Estimate distinct raters per genre and year, with an all-years rollup (null `rating_year`)."""
    rollup_years = explode(array("rating_year", lit(None)))
    merged = _merge_summaries(
        summaries.withColumn("rating_year", rollup_years), "genre", "rating_year"
    )
    return _estimate_raters(merged, "genre", "rating_year")
