"""Mean film ratings corrected for each user's bias relative to the global mean."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelmill import views
from reelmill.functions.stars import RATING_MIDPOINT, POINTS_PER_STAR
from reelmill.operators.iteration import Links, iterate
from reelmill.sources.scratch import materialize, materialized


def center_ratings(ratings: DataFrame) -> tuple[float, DataFrame]:
    """Return the global mean of the valid ratings, and those ratings materialized and mean-centered.

    Each row has the user, the film, a `rating_count` of 1 and `excess`, the rating minus the mean.
    Downstream fitting only uses sums, so merging duplicate user-film pairs is not worth a shuffle.
    """
    valid_ratings = materialize(
        views.drop_null_rating_keys(views.scored(ratings)).select(
            "userId", "movieId", "points"
        )
    )
    pairs = valid_ratings.withColumn("rating_count", lit(1))
    global_mean = pairs.agg(views.pooled_mean()).first().mean_rating or RATING_MIDPOINT
    centered_rating = col("points") / POINTS_PER_STAR - global_mean
    return global_mean, pairs.select(
        "userId", "movieId", "rating_count", centered_rating.alias("excess")
    )


@materialized
def debiased_film_ratings(
    ratings: DataFrame, iterations: int = 10, damping: float = 10
) -> DataFrame:
    """Return each film's raw `mean_rating` and its `adjusted_rating`, corrected for user bias.

    Film and user biases are fitted by alternating least squares: each bias is the sum of the residuals
    given the other side's biases, divided by the rating count plus `damping`. The ratings stay
    partitioned by user; only per-film biases and sums are shuffled.
    """
    global_mean, pairs = center_ratings(ratings)
    damped_count = F.sum("rating_count") + damping
    residual_sum = F.sum(col("excess") - col("rating_count") * col("offset"))
    bias = (residual_sum / damped_count).alias("offset")
    raw_mean = (global_mean + F.sum("excess") / F.sum("rating_count")).alias(
        "mean_rating"
    )

    with Links(pairs, ("movieId", "userId"), width=1) as links:

        def update_biases(current_biases: DataFrame) -> DataFrame:
            return links.gather(links.gather(current_biases, bias), bias)

        initial_biases = links.totals(
            "movieId", (F.sum("excess") / damped_count).alias("offset")
        )
        film_biases = iterate(initial_biases, update_biases, iterations - 1)
        film_stats = materialize(
            links.totals("movieId", views.pooled_count(), raw_mean)
        )
    adjusted_rating = (global_mean + col("offset")).alias("adjusted_rating")
    return film_stats.join(film_biases, "movieId").select(
        "movieId", "rating_count", "mean_rating", adjusted_rating
    )
