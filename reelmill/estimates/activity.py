"""Distribution of rating counts across films and users."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    spark_partition_id,
)

SKETCH_GROUPS = 256


def estimate_most_rated(ratings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all films with at least `min_share` of the ratings, and none with under half of that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. The
    sketch is sized for an error of `min_share / 8`, and the reporting threshold is
    `0.75 * min_share`. Sketches are merged in two stages so that no single task has to merge one
    from every input partition.
    """
    num_counters = math.ceil(3.5 * 8 / min_share)
    max_films = math.ceil(2 / min_share)
    sketches = (
        ratings.filter(col("movieId").isNotNull())
        .groupBy(spark_partition_id() % SKETCH_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(movieId, {num_counters})").alias("sketch"),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global combine would fail on it.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    return (
        merged.select(
            inline(expr(f"approx_top_k_estimate(sketch, {max_films})")), "total_rows"
        )
        .toDF("movieId", "estimated_count", "total_rows")
        .filter(col("estimated_count") >= 0.75 * min_share * col("total_rows"))
    )


def compute_activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute percentiles of the number of ratings per film and per user.

    Uses a histogram of the rating counts. With n ratings there are fewer than sqrt(2n) distinct
    counts, so the histogram is as compact as a quantile sketch while remaining exact.
    """
    ids = ratings.select(col("movieId").alias("film"), col("userId").alias("user"))
    histogram = (
        ids.unpivot([], ["film", "user"], "side", "id")
        .dropna()
        .groupBy("side", "id")
        .agg(count("*").alias("rating_count"))
        .groupBy("side", "rating_count")
        .agg(count("*").alias("ids"))
    )
    side_window = Window.partitionBy("side")
    return (
        histogram.withColumn("population", F.sum("ids").over(side_window))
        .withColumn("at_most", F.sum("ids").over(side_window.orderBy("rating_count")))
        .withColumn("percentile", explode(lit(list(percentiles))))
        .filter(col("at_most") * 100 >= col("percentile") * col("population"))
        .groupBy("side", "percentile", "population")
        .agg(F.min("rating_count").alias("rating_count"))
    )
