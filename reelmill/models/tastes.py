"""Rating prediction from the global mean, user and film biases, and a dot product of latent factors.

The model is a biased matrix factorization (Koren, Bell and Volinsky, "Matrix Factorization
Techniques for Recommender Systems", 2009), fitted by alternating least squares. MLlib's ALS would
send all ratings of a film to one task and requires 32-bit ids. Here the normal equations of each
film and user are sums, which every task partially aggregates before the shuffle.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_size,
    avg,
    coalesce,
    col,
    lit,
    pandas_udf,
    sqrt,
)

from reelmill import views
from reelmill.functions.stars import clip_stars
from reelmill.functions.vectors import dot, hashed_vector
from reelmill.models.offsets import center_ratings
from reelmill.operators.iteration import Links, iterate
from reelmill.operators.joins import lookup_join
from reelmill.sources.folders import join_path
from reelmill.sources.parallel import run_concurrently
from reelmill.sources.scratch import store

# Ridge (L2) penalties, expressed as the number of ratings at which a bias or factor is shrunk by half.
BIAS_REG_PARAM = 3.0
FACTOR_REG_PARAM = 8.0

FACTOR_INIT_SCALE = 0.2


def _solve_factors(rank: int) -> Column:
    """Return an aggregate that solves for one side's `fit` (bias, then factors) given the other side's."""
    features = [lit(1.0), *(col("fit")[index] for index in range(1, rank + 1))]
    count = col("rating_count")
    residual = col("excess") - count * col("fit")[0]
    gram_entries = [
        F.sum(count * a * b) for a, b in combinations_with_replacement(features, 2)
    ]
    rhs = [F.sum(residual * feature) for feature in features]
    penalties = np.diag([BIAS_REG_PARAM] + [FACTOR_REG_PARAM] * rank)

    @pandas_udf("array<double>")
    def solve(gram_entries: pd.Series, rhs: pd.Series) -> pd.Series:
        row, column = np.triu_indices(rank + 1)
        matrices = np.empty((len(gram_entries), rank + 1, rank + 1))
        matrices[:, row, column] = matrices[:, column, row] = np.stack(gram_entries)
        solutions = np.linalg.solve(matrices + penalties, np.stack(rhs)[..., None])
        return pd.Series(list(solutions[..., 0]))

    return solve(array(*gram_entries), array(*rhs)).alias("fit")


@dataclass(frozen=True)
class RatingModel:
    """The global `mean`, and a `fit` array (bias, then latent factors) per `movieId` and `userId`."""

    mean: float
    films: DataFrame
    users: DataFrame

    @classmethod
    def train(
        cls, ratings: DataFrame, path: str, rank: int = 4, iterations: int = 4
    ) -> "RatingModel":
        """Train on the valid ratings and save the model to `path`, overwriting any existing one."""
        spark = ratings.sparkSession
        mean, pairs = center_ratings(ratings)
        solution = _solve_factors(rank)
        bias = F.sum("excess") / (F.sum("rating_count") + BIAS_REG_PARAM)
        initial_fit = array_prepend(
            array(*hashed_vector("movieId", rank, FACTOR_INIT_SCALE)), bias
        )

        with Links(pairs, ("movieId", "userId"), width=rank + 3) as links:

            def fit_users(film_factors: DataFrame) -> DataFrame:
                # Spark loses partitioning information once rows pass through a Python UDF.
                return links.gather(film_factors, solution).drop("_block")

            def run_als_step(film_factors: DataFrame) -> DataFrame:
                return links.gather(fit_users(film_factors), solution).drop("_block")

            film_factors = iterate(
                links.totals("movieId", initial_fit.alias("fit")),
                run_als_step,
                iterations,
            )
            mean_df = spark.range(1).select(lit(mean).alias("mean"))
            tables = {
                "overall": mean_df,
                "films": film_factors,
                "users": fit_users(film_factors),
            }
            _, film_factors, user_factors = run_concurrently(
                partial(store, table, join_path(path, name))
                for name, table in tables.items()
            )
        return cls(mean, film_factors, user_factors)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingModel":
        mean_df, film_factors, user_factors = (
            spark.read.parquet(join_path(path, name))
            for name in ("overall", "films", "users")
        )
        return cls(mean_df.first().mean, film_factors, user_factors)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted_rating`. Unknown users and films get zero bias and factors."""
        joined = lookup_join(
            pairs, self.films.withColumnRenamed("fit", "_film"), "movieId", "left"
        )
        joined = lookup_join(
            joined, self.users.withColumnRenamed("fit", "_user"), "userId", "left"
        )
        film_fit = col("_film")
        user_fit = col("_user")
        interaction = dot(
            *(F.slice(fit, 2, array_size(fit)) for fit in (film_fit, user_fit))
        )
        terms = (
            coalesce(term, lit(0.0)) for term in (film_fit[0], user_fit[0], interaction)
        )
        predicted = clip_stars(sum(terms, self.mean))
        return joined.select(*pairs.columns, predicted.alias("predicted_rating"))

    def errors(self, ratings: DataFrame) -> DataFrame:
        """Return the model's `rmse` on the valid ratings, and the `baseline_rmse` of the global mean."""
        predictions = self.predict(
            views.scored(ratings).select("userId", "movieId", "stars")
        )
        rating = col("stars")
        return predictions.agg(
            F.count("*").alias("rating_count"),
            sqrt(avg(F.pow(rating - col("predicted_rating"), 2))).alias("rmse"),
            sqrt(avg(F.pow(rating - self.mean, 2))).alias("baseline_rmse"),
        )
