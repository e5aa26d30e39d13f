"""Average rating and top-rated film reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_last

from reelmill.functions.stars import rounded_mean
from reelmill.functions.text import number, whole_number, whole_part
from reelmill.operators.joins import lookup_join
from reelmill.operators.ordering import top_k_per_group
from reelmill.sources.columns import validate_ratings, require_columns

TOTALS_SCHEMA = (
    "movieId string, star_total bigint, scored_count bigint, count_of_ratings bigint"
)
SUMMARY_SCHEMA = "movieId string, avg_rating double, count_of_ratings bigint"
RATED_CATALOG_SCHEMA = "movieId string, id string, avg_rating double, title string, count_of_ratings bigint"
RATED_CATALOG_COLUMNS = ("movieId", "id", "avg_rating", "title", "count_of_ratings")


def rating_totals(ratings: DataFrame, exact: bool = False) -> DataFrame:
    """Compute the unrounded sums and counts for `rating_summary`, which are additive across batches."""
    stars = number("rating", "decimal(18,6)") if exact else whole_part("rating")
    return (
        validate_ratings(ratings)
        .select("movieId", "userId", stars.alias("stars"))
        .groupBy("movieId")
        .agg(
            F.sum("stars").alias("star_total"),
            count("stars").alias("scored_count"),
            count("userId").alias("count_of_ratings"),
        )
    )


def add_totals(totals: DataFrame) -> DataFrame:
    """Sum partial totals into one row per film."""
    sums = [F.sum(name).alias(name) for name in totals.columns if name != "movieId"]
    return totals.groupBy("movieId").agg(*sums)


def summarize_totals(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the rating summary from one row of totals per film, appending `extra_columns`."""
    average = rounded_mean("star_total", "scored_count").alias("avg_rating")
    return totals.select("movieId", average, "count_of_ratings", *extra_columns)


def rating_summary(ratings: DataFrame, exact: bool = False) -> DataFrame:
    """Return `avg_rating` (two decimal places) and `count_of_ratings` per `movieId`, including null.

    Unless `exact` is set, ratings are first truncated to whole stars, so 4.9 counts as 4. The
    average ignores non-numeric ratings. The count covers all rows with a non-null `userId`,
    regardless of their rating.
    """
    return summarize_totals(rating_totals(ratings, exact))


def _select_titles(films: DataFrame) -> DataFrame:
    return require_columns(films, ["id", "title"], "catalog").select("id", "title")


def _add_summary_join_key(summary: DataFrame) -> DataFrame:
    return summary.withColumn("id", col("movieId"))


def catalog_with_ratings(films: DataFrame, summary: DataFrame) -> DataFrame:
    """Left join the catalog to a rating summary, leaving nulls for unrated films."""
    joined = lookup_join(
        _select_titles(films), _add_summary_join_key(summary), "id", "left"
    )
    return joined.select(*RATED_CATALOG_COLUMNS)


def ranking_order() -> list[Column]:
    """Return the sort keys for ranking films: average, rating count, numeric id, then string id."""
    return [
        desc_nulls_last("avg_rating"),
        desc_nulls_last("count_of_ratings"),
        whole_number("id").asc_nulls_last(),
        asc_nulls_last("id"),
    ]


def select_top_k_candidates(films: DataFrame, k: int) -> DataFrame:
    """Return `id` and `title` of each id's first `k` rows by title; no others can rank in the top `k`."""
    return top_k_per_group(
        _select_titles(films), ["id"], [asc_nulls_last("title")], k
    ).drop("place")


def top_rated(films: DataFrame, summary: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` top-rated catalog rows. Duplicates rank separately; unrated rows sort last.

    Filtering with `select_top_k_candidates` before the join avoids skew from heavily duplicated ids.
    """
    joined = select_top_k_candidates(films, k).join(
        _add_summary_join_key(summary), "id", "left"
    )
    return (
        joined.select(*RATED_CATALOG_COLUMNS)
        .orderBy(*ranking_order(), asc_nulls_last("title"))
        .limit(k)
    )
