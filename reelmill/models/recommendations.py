"""Popularity-based film recommendations, boosted for each user's favourite genre.

Films are ranked by popularity (`appeal`) within categories (`shelf`). In the global category this is
the film's number of raters, which is split evenly across its genre categories. A user's candidates come
from the global category and their favourite genre, whose films are boosted by the user's interest in it
relative to the overall population's. If a user has seen n films in a category, its top n + k contain
k unseen ones, which gives the exact top k without a cross join of users and films. Seen positions are
removed first, so only k films per user and category are fetched and ranked.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    size,
    transform,
    when,
)

from reelmill import views
from reelmill.functions.stars import is_valid_rating
from reelmill.operators.joins import lookup_join
from reelmill.operators.ordering import add_row_number, top_k_per_group
from reelmill.operators.sizing import spread
from reelmill.sources.scratch import materialize, materialized

# Smooths the boost by assuming each user has also rated this many films with the overall genre mix.
PRIOR_FILM_COUNT = 8.0

# Genre categories are prefixed so that no genre name can collide with GLOBAL_CATEGORY.
GLOBAL_CATEGORY = "all"
GENRE_CATEGORY_PREFIX = "genre "


def _is_genre_category() -> Column:
    return col("shelf") != GLOBAL_CATEGORY


def _explode_categories(df: DataFrame) -> DataFrame:
    """Explode each row into its genre and global categories (`shelf`), each with a weight (`part`)."""
    genres = coalesce("genres", array())
    genre_categories = transform(
        genres, lambda genre: concat(lit(GENRE_CATEGORY_PREFIX), genre)
    )
    category = explode(array_append(genre_categories, GLOBAL_CATEGORY))
    weight = when(_is_genre_category(), 1 / array_size("genres")).otherwise(1.0)
    return df.withColumn("shelf", category).withColumn("part", weight)


def _get_seen_films(ratings: DataFrame) -> DataFrame:
    """Return distinct `userId` and `movieId` pairs, with `is_scored` true if any rating is valid."""
    is_scored = count_if(is_valid_rating("rating")) > 0
    return (
        views.drop_null_rating_keys(ratings)
        .groupBy("userId", "movieId")
        .agg(is_scored.alias("is_scored"))
    )


def _compute_film_stats(films: DataFrame, seen: DataFrame) -> DataFrame:
    """Count `viewers` and `raters` per seen `movieId`, and add `genres` for candidates only.

    A candidate is a catalog film with a valid rating.
    """
    counts = seen.groupBy("movieId").agg(
        count("*").alias("viewers"), count_if("is_scored").alias("raters")
    )
    film_genres = views.aggregate_per_film_with_genres(films).withColumnRenamed(
        "id", "movieId"
    )
    film_stats = counts.join(film_genres, "movieId", "left")
    return film_stats.withColumn("genres", when(col("raters") > 0, col("genres")))


def _rank_candidates(candidates: DataFrame) -> DataFrame:
    """Add each film's `appeal` and `position` per category, and the `boost` per unit of interest."""
    categorized = _explode_categories(candidates).select(
        "shelf", "movieId", (col("raters") * col("part")).alias("appeal")
    )
    global_share = F.sum("appeal") / candidates.agg(F.sum("raters")).scalar()
    boost = when(
        _is_genre_category(), F.round(1 / (PRIOR_FILM_COUNT * global_share), 9)
    ).otherwise(0.0)
    category_stats = categorized.groupBy("shelf").agg(
        boost.alias("boost"), count("*").alias("films")
    )
    ranked = add_row_number(
        categorized, ["shelf"], [desc("appeal"), "movieId"], "position"
    )
    return lookup_join(ranked, category_stats, "shelf", weight="films").drop("films")


def _select_user_categories(seen: DataFrame, film_stats: DataFrame) -> DataFrame:
    """Return each user's global and favourite genre categories, with `interest` and `seen` film count.

    Pre-aggregating by genre combination bounds the rows per user, so partitioning by user is safe.
    """
    combinations = (
        lookup_join(seen, film_stats, "movieId", weight="viewers")
        .groupBy("userId", "genres")
        .agg(count_if("is_scored").alias("scored"), count("genres").alias("seen"))
    )
    interest = F.round(F.sum(col("scored") * col("part")), 6)
    user_interests = (
        _explode_categories(spread(combinations, "userId"))
        .groupBy("userId", "shelf")
        .agg(interest.alias("interest"), F.sum("seen").alias("seen"))
        .filter(col("interest") > 0)
    )
    favourites = top_k_per_group(
        user_interests, ["userId", _is_genre_category()], [desc("interest"), "shelf"], 1
    )
    return favourites.drop("place")


def _prune_candidates(
    candidates: DataFrame, user_categories: DataFrame, k: int
) -> DataFrame:
    """Truncate each category at the deepest position any user needs, which is small for any catalog."""
    max_positions = user_categories.groupBy("shelf").agg(
        (F.max("seen") + k).alias("reach")
    )
    joined = lookup_join(candidates, materialize(max_positions), "shelf")
    return joined.filter(col("position") <= col("reach")).drop("reach")


def _find_unseen_positions(
    user_categories: DataFrame, seen: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return the first `k` unseen `position`s for each user and category."""
    seen_by_category = spread(seen.select("userId", "movieId"), "userId").join(
        user_categories.drop("interest").hint("shuffle_hash"), "userId"
    )
    seen_positions = (
        lookup_join(seen_by_category, candidates, ["shelf", "movieId"])
        .filter(col("position") <= col("seen") + k)
        .groupBy("userId", "shelf")
        .agg(collect_list("position").alias("passed"))
    )
    excluded = coalesce("passed", array().cast("array<bigint>"))
    top_positions = sequence(lit(1).cast("bigint"), size(excluded).cast("bigint") + k)
    unseen_positions = F.slice(array_except(top_positions, excluded), 1, k)
    joined = spread(
        user_categories.join(seen_positions, ["userId", "shelf"], "left"), "userId"
    )
    return joined.select(
        "userId", "shelf", "interest", explode(unseen_positions).alias("position")
    )


@materialized
def recommend_films(films: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` unrated catalog films for every user with a valid rating."""
    seen = materialize(_get_seen_films(ratings))
    film_stats = materialize(_compute_film_stats(films, seen))
    user_categories = materialize(_select_user_categories(seen, film_stats))
    candidates = materialize(
        _prune_candidates(
            _rank_candidates(film_stats.filter(col("genres").isNotNull())),
            user_categories,
            k,
        )
    )
    unseen = lookup_join(
        _find_unseen_positions(user_categories, seen, candidates, k),
        candidates,
        ["shelf", "position"],
    )
    # A film can come from both of a user's categories, so keep its highest score.
    score = col("appeal") * (1 + col("interest") * col("boost"))
    deduplicated = unseen.groupBy("userId", "movieId").agg(F.max(score).alias("score"))
    top_k = top_k_per_group(deduplicated, ["userId"], [desc("score"), "movieId"], k)
    return top_k.select("userId", "place", "movieId", "score")


def count_hits(recommendations: DataFrame, later_ratings: DataFrame) -> DataFrame:
    """Return one row of counts: `recommended`, `hits` (later rated by the user) and `distinct_films`."""
    rated = views.distinct_rated_pairs(later_ratings).withColumn("is_hit", lit(True))
    return recommendations.join(rated, ["userId", "movieId"], "left").agg(
        count("*").alias("recommended"),
        count("is_hit").alias("hits"),
        count_distinct("movieId").alias("distinct_films"),
    )
