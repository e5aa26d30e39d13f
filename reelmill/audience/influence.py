"""Rank films with a PageRank-style random walk on the bipartite graph of films and their fans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from reelmill import views
from reelmill.operators.iteration import Links, iterate
from reelmill.sources.scratch import materialize, materialized


@materialized
def walk_rank(
    ratings: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the `fan_count` and `score` of each liked film. Scores sum to 1.

    In each iteration, films distribute their score evenly among their fans, who redistribute it evenly
    among their films. The result is scaled by `damping`, and the remainder is spread uniformly.
    Likes stay partitioned by user block; only per-film contributions and sums are shuffled.
    """
    likes = materialize(views.likes(ratings))
    fan_count = count("*").alias("fan_count")
    user_contribution = avg("share").alias("share")

    with Links(likes, ("movieId", "userId"), width=1) as links:
        fan_counts = materialize(links.totals("movieId", fan_count).drop("_block"))
        uniform_score = 1 / max(fan_counts.count(), 1)
        score = ((1 - damping) * uniform_score + damping * F.sum("share")).alias(
            "score"
        )

        def update_scores(films: DataFrame) -> DataFrame:
            contributions = films.withColumn("share", col("score") / col("fan_count"))
            users = links.gather(
                contributions.drop("score", "fan_count"), user_contribution
            )
            return links.gather(users, fan_count, score)

        return iterate(
            fan_counts.withColumn("score", lit(uniform_score)),
            update_scores,
            iterations,
        )
