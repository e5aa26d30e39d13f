"""Item-item similarity and association rules based on users' liked films."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    greatest,
    inline,
    least,
    struct,
    when,
)

from reelmill import views
from reelmill.audience.fandom import (
    add_film_columns,
    find_unmasked_frequent_pairs,
    find_frequent_triples,
    find_frequent_pairs,
    build_likes_index,
)
from reelmill.audience.masks import find_neighbours_by_mask
from reelmill.operators.joins import lookup_join
from reelmill.operators.ordering import top_k_per_group
from reelmill.sources.scratch import materialize, materialized


@materialized
def similar_films(ratings: DataFrame, k: int = 10, least_shared: int = 3) -> DataFrame:
    """Return each film's exact `k` nearest neighbours by the Jaccard similarity of their fans."""
    index = build_likes_index(materialize(views.likes(ratings)), least_shared)
    pairs = add_film_columns(
        add_film_columns(
            materialize(find_unmasked_frequent_pairs(index)), index, "first"
        ),
        index,
        "second",
    )
    directed_pairs = array(
        struct(col("first_id").alias("movieId"), col("second_id").alias("similar_id")),
        struct(col("second_id").alias("movieId"), col("first_id").alias("similar_id")),
    )
    total_fans = (col("first_fans") + col("second_fans")).alias("fans")
    neighbours = pairs.select(
        inline(directed_pairs), col("support").alias("shared_fans"), total_fans
    )
    overlap = col("shared_fans")
    similarity = (overlap / (col("fans") - overlap)).alias("similarity")
    order = [desc("similarity"), desc("shared_fans"), asc("similar_id")]

    def select_top_neighbours(candidates: DataFrame, limit: int) -> DataFrame:
        return top_k_per_group(
            candidates.withColumn("similarity", similarity), ["movieId"], order, limit
        )

    if index.masks_suffice:
        # A pair that also has unmasked fans can appear in both inputs, and the higher count is exact.
        mask_neighbours = find_neighbours_by_mask(
            index.films, index.words, least_shared, k
        )
        combined = select_top_neighbours(neighbours.union(mask_neighbours), 2 * k)
        neighbours = combined.groupBy("movieId", "similar_id", "fans").agg(
            F.max(overlap).alias("shared_fans")
        )
    return select_top_neighbours(neighbours, k).select(
        "movieId", "place", "similar_id", "shared_fans", "similarity"
    )


def _rule_struct(first: str, second: str, consequent: str) -> Column:
    return struct(
        col(first).alias("first"),
        col(second).alias("second"),
        col(consequent).alias("then"),
    )


@materialized
def liked_film_rules(
    ratings: DataFrame, least_support: int = 20, least_confidence: float = 0.25
) -> DataFrame:
    """Return all association rules `if_a` (and `if_b`) -> `then_id` with enough support and confidence."""
    likes = materialize(views.likes(ratings))
    user_count = likes.select("userId").distinct().count()
    index = build_likes_index(likes, least_support)
    pairs = materialize(find_frequent_pairs(index))
    triples = materialize(find_frequent_triples(index, pairs))

    # A single-film antecedent is represented by repeating the film.
    pair_rules = array(
        _rule_struct("first", "first", "second"),
        _rule_struct("second", "second", "first"),
    )
    triple_rules = array(
        _rule_struct("first", "second", "third"),
        _rule_struct("first", "third", "second"),
        _rule_struct("second", "third", "first"),
    )
    rules = pairs.select(inline(pair_rules), "support").union(
        triples.select(inline(triple_rules), "support")
    )
    antecedents = pairs.withColumnRenamed("support", "premise_fans").union(
        index.films.select("film", "film", "fans")
    )
    rules = (
        lookup_join(rules, antecedents, ["first", "second"], weight="premise_fans")
        .withColumn("confidence", col("support") / col("premise_fans"))
        .filter(col("confidence") >= least_confidence)
    )
    for film_col in ("first", "second", "then"):
        rules = add_film_columns(rules, index, film_col)
    return rules.select(
        least("first_id", "second_id").alias("if_a"),
        when(col("first") != col("second"), greatest("first_id", "second_id")).alias(
            "if_b"
        ),
        "then_id",
        "support",
        "confidence",
        (col("confidence") * user_count / col("then_fans")).alias("lift"),
    )
