"""Entity resolution for catalog ids that refer to the same film."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    max_by,
    trim,
    when,
)

from reelmill import views
from reelmill.functions.stars import mean_stars, recency
from reelmill.functions.text import is_blank, valid_date
from reelmill.operators.components import connected_components
from reelmill.operators.joins import lookup_join
from reelmill.sources.scratch import materialize, materialized

IMDB_ID_PATTERN = r"^tt[0-9]+\z"


def _build_match_keys(films: DataFrame) -> DataFrame:
    """Return distinct pairs of `id` and match key (`identity`).

    The two key types can't collide: IMDb ids start with a letter and date-title keys don't.
    """
    imdb_key = when(col("imdb_id").rlike(IMDB_ID_PATTERN), col("imdb_id"))
    date_title_key = when(
        valid_date("release_date").isNotNull() & ~is_blank("title"),
        concat("release_date", lower(trim("title"))),
    )
    match_keys = films.select(
        "id", explode(array(imdb_key, date_title_key)).alias("identity")
    )
    return match_keys.filter(col("identity").isNotNull()).distinct()


@materialized
def duplicate_groups(films: DataFrame) -> DataFrame:
    """Assign each `id` a `group_id`, the smallest id in its duplicate group, and a `group_size`.

    Ids match on IMDb id, or on release date and title, ignoring case and surrounding spaces.
    Groups are the connected components of these matches. Ids that share a match key are linked
    only to the smallest of them, so the number of edges stays linear in the row count.
    """
    films = views.drop_null_ids(films)
    match_keys = materialize(_build_match_keys(films))
    shared_keys = (
        match_keys.groupBy("identity")
        .agg(F.min("id").alias("smallest"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = lookup_join(match_keys, shared_keys, "identity", weight="holders")
    components = connected_components(edges, "id", "smallest").toDF("id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )

    grouped = films.select("id").distinct().join(components, "id", "left")
    grouped = grouped.withColumn("group_id", coalesce("group_id", "id"))
    return lookup_join(
        grouped, group_sizes, "group_id", "left", weight="group_size"
    ).select("id", "group_id", coalesce("group_size", lit(1)).alias("group_size"))


def merged_film_ratings(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate ratings per duplicate group, using each user's latest rating for the mean."""
    groups = duplicate_groups(films).withColumnRenamed("id", "movieId")
    valid_ratings = views.filter_valid_timestamps(
        views.scored(views.drop_null_rating_keys(ratings))
    )
    valid_ratings = valid_ratings.select(
        "userId", "movieId", "points", recency("seconds", "stars").alias("recency")
    )
    return (
        lookup_join(valid_ratings, groups, "movieId")
        .groupBy("group_id", "group_size", "userId")
        .agg(max_by("points", "recency").alias("points"), count("*").alias("rows"))
        .groupBy("group_id", "group_size")
        .agg(
            F.sum("rows").alias("rating_count"),
            count("*").alias("rater_count"),
            mean_stars(F.sum("points"), count("*")).alias("mean_rating"),
        )
    )
