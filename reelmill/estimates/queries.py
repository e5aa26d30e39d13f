"""Query entry points that run the approximate aggregations on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.estimates import activity, distinct
from reelmill.sources.folders import join_path
from reelmill.sources.scratch import new_scratch_path, store
from reelmill.sources.tables import films, ratings


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct titles without deduplicating the catalog."""
    return distinct.estimate_distinct_titles(films(spark, data_dir))


def approx_genre_reach(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Estimate distinct raters per genre and year, saving the sketches to `summaries` for reuse."""
    store_path = store_path or new_scratch_path(spark, "reach")
    summaries = distinct.summarize_genre_audiences(
        films(spark, data_dir), ratings(spark, data_dir)
    )
    return distinct.estimate_reach_by_year(
        store(summaries, join_path(store_path, "summaries"))
    )


def approx_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films with at least 0.2% of all ratings using a frequent-items sketch."""
    return activity.estimate_most_rated(ratings(spark, data_dir))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of ratings per film and per user, to help set a minimum vote count."""
    return activity.compute_activity_quantiles(ratings(spark, data_dir))
