"""Audience segmentation: cluster active users by the genres they rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    transform_values,
)

from reelmill import views
from reelmill.functions.vectors import sparse_vector
from reelmill.insights.raters import count_films_per_genre
from reelmill.models.clustering import fit_clusters
from reelmill.operators.joins import lookup_join
from reelmill.operators.ordering import add_row_number
from reelmill.operators.sizing import repartition_by_row_count
from reelmill.sources.scratch import materialize, materialized


def build_genre_profiles(
    films: DataFrame, ratings: DataFrame, least_films: int
) -> DataFrame:
    """Return `userId`, `film_count` and `profile`, a map of genre shares that sum to 1."""
    counts = count_films_per_genre(views.drop_null_rating_keys(ratings), films)
    counts_by_genre = map_from_entries(collect_list(struct("genre", "genre_films")))
    return (
        counts.filter(col("film_count") >= least_films)
        .groupBy("userId", "film_count")
        .agg(counts_by_genre.alias("profile"), F.sum("genre_films").alias("total"))
        .withColumn(
            "profile",
            transform_values("profile", lambda _, count: count / col("total")),
        )
        .drop("total")
    )


@materialized
def segment_raters(
    films: DataFrame, ratings: DataFrame, k: int = 8, least_films: int = 10
) -> DataFrame:
    """Cluster the genre profiles of users with at least `least_films` films into `k` `segment`s."""
    profiles = materialize(build_genre_profiles(films, ratings, least_films))
    shares = profiles.select("userId", explode("profile").alias("genre", "share"))
    genres = materialize(
        add_row_number(shares.groupBy("genre").count(), [], ["genre"], "number")
    )
    if not (genre_count := genres.count()):
        return profiles.withColumn("segment", lit(0))
    entries = sort_array(
        collect_list(struct((col("number") - 1).alias("index"), "share"))
    )
    features = sparse_vector(genre_count, entries["index"], entries["share"])
    row_count = genres.agg(F.sum("count")).first()[0]
    indexed = lookup_join(shares, genres, "genre", weight="count", hashed=True)
    vectors = (
        repartition_by_row_count(indexed, row_count, "userId")
        .groupBy("userId")
        .agg(features.alias("point"))
    )
    features_df = materialize(
        repartition_by_row_count(profiles, row_count, "userId").join(vectors, "userId")
    )
    return fit_clusters(features_df, k, "segment").transform(features_df).drop("point")


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each `segment`'s `user_count` and `mean_profile`, a map from genre to mean share.

    Users are counted by the first entry of their profile, which avoids a second pass.
    """
    shares = (
        segmented.select(
            "segment", posexplode("profile").alias("index", "genre", "share")
        )
        .groupBy("segment", "genre")
        .agg(F.sum("share").alias("share"), count_if(col("index") == 0).alias("firsts"))
    )
    totals = map_from_entries(sort_array(collect_list(struct("genre", "share"))))
    means = transform_values("totals", lambda _, total: total / col("user_count"))
    return (
        shares.groupBy("segment")
        .agg(F.sum("firsts").alias("user_count"), totals.alias("totals"))
        .select("segment", "user_count", means.alias("mean_profile"))
    )
