"""Exact support counts for film pairs and triples, without generating pairs for the most active users.

Counting shared fans requires pairing each user's films, which is quadratic for a user who likes most
of the catalog. However, an itemset is frequent only if it has at least `least_fans` fans, so the
`least_fans - 1` most active users cannot make one frequent on their own. Their likes are never paired.
Instead, each film stores them in a bitmask, and the popcount of the intersection of an itemset's masks
is added to the count from the remaining users. Remaining users with identical film sets are
deduplicated before pairing.

Heavy users are also encoded in the bitmask, however many there are. They can make an itemset frequent
on their own, so those itemsets are found by comparing the films' masks directly.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    sequence,
    struct,
    transform,
    zip_with,
)

from reelmill.audience.film_sets import FILM_SET_COLUMNS, merge_copies
from reelmill.audience.masks import intersection_bit_count, find_pairs_by_mask
from reelmill.operators.expansion import TILE_COLUMNS, generate_tiled_pairs
from reelmill.operators.joins import lookup_join
from reelmill.operators.ordering import add_row_number
from reelmill.operators.sizing import is_broadcastable
from reelmill.sources.scratch import materialize

WORD_BITS = 64
HEAVY_LIKES = 1000

# Pairing is cheaper than masking for a user who likes less than this fraction of all heavy users' films.
MIN_HEAVY_USER_SHARE = 1 / 128


@dataclass(frozen=True)
class LikesIndex:
    """Likes split into per-film bitmasks and unmasked rows for support counting.

    `films` covers the films that meet the minimum support. It has `movieId`, `fans`, `mask` (an array of
    64-bit words) and `film`, a numeric id that increases with `fans`. `likes` covers the unmasked users,
    deduplicated into film sets with a `leader`, `copies` and `size`. Each row also has `film` and `keen`,
    the first word of that film's mask.
    """

    films: DataFrame
    likes: DataFrame
    least_fans: int
    masked_users: int

    @property
    def words(self) -> int:
        return max(1, math.ceil(self.masked_users / WORD_BITS))

    @property
    def masks_suffice(self) -> bool:
        """Whether the masked users alone can reach the minimum support."""
        return self.masked_users >= self.least_fans


def _select_bitmask_users(likes: DataFrame, min_support: int) -> DataFrame:
    """Return the `userId` and 1-based `number` of the most active and heavy users to be masked."""
    like_counts = likes.groupBy("userId").count()
    order = [desc("count"), asc("userId")]
    top_users = like_counts.orderBy(*order).limit(min(min_support, WORD_BITS)).toArrow()
    always_masked = top_users[: min(min_support, WORD_BITS) - 1]
    if (
        len(always_masked) == len(top_users)
        or top_users["count"][-1].as_py() < HEAVY_LIKES
    ):
        numbered = always_masked.append_column(
            "number", [range(1, len(always_masked) + 1)]
        )
        return likes.sparkSession.createDataFrame(
            numbered, "userId string, count bigint, number bigint"
        )
    heavy_users = materialize(like_counts.filter(col("count") >= HEAVY_LIKES))
    heavy_likes = lookup_join(likes, heavy_users, "userId", weight="count")
    film_count = heavy_likes.select("movieId").distinct().count()
    should_mask = (col("number") <= len(always_masked)) | (
        col("count") >= MIN_HEAVY_USER_SHARE * film_count
    )
    return materialize(
        add_row_number(heavy_users, [], order, "number").filter(should_mask)
    )


def build_likes_index(likes: DataFrame, min_support: int) -> LikesIndex:
    """Index distinct likes. The input is scanned several times, so it should be materialized."""
    masked_users = _select_bitmask_users(likes, min_support)
    masked_user_count = masked_users.count()
    tagged_likes = lookup_join(likes, masked_users, "userId", "left", weight="count")
    bit_index = coalesce(col("number") - 1, lit(0))
    is_masked = isnotnull("number").cast("bigint")
    bit = call_function("shiftleft", is_masked, (bit_index % WORD_BITS).cast("int"))
    word_indices = sequence(lit(0), lit(max(masked_user_count - 1, 0) // WORD_BITS))
    films = materialize(
        tagged_likes.groupBy("movieId", floor(bit_index / WORD_BITS).alias("word"))
        .agg(count("*").alias("fans"), bit_or(bit).alias("bits"))
        .groupBy("movieId")
        .agg(
            F.sum("fans").alias("fans"),
            collect_list(struct("word", "bits")).alias("mask"),
        )
        .filter(col("fans") >= min_support)
        .withColumn("mask", map_from_entries("mask"))
        .withColumn(
            "mask", transform(word_indices, lambda i: coalesce(col("mask")[i], lit(0)))
        )
        .orderBy("fans", "movieId")
        .withColumn("film", monotonically_increasing_id())
    )
    unmasked_likes = merge_copies(
        tagged_likes.filter(isnull("number")).select(likes.columns), least_films=2
    ).films
    first_words = films.withColumn("keen", col("mask")[0]).drop("mask")
    indexed_likes = lookup_join(unmasked_likes, first_words, "movieId", weight="fans")
    return LikesIndex(
        films,
        indexed_likes.select(*FILM_SET_COLUMNS, "film", "keen"),
        min_support,
        masked_user_count,
    )


def _intersect_keen_masks() -> Column:
    return col("a.keen").bitwiseAND(col("b.keen")).alias("keen")


def _co_liked_pairs(index: LikesIndex) -> DataFrame:
    """Return each film set's pairs as `first` and `second`, with the AND of their first mask words."""
    return generate_tiled_pairs(
        index.likes, FILM_SET_COLUMNS, ["film", "keen"], "size"
    ).select(
        *FILM_SET_COLUMNS,
        col("a.film").alias("first"),
        col("b.film").alias("second"),
        _intersect_keen_masks(),
    )


def _join_film_mask(df: DataFrame, index: LikesIndex, film: str) -> DataFrame:
    masks = index.films.select("film", "mask", "fans").toDF(
        film, f"{film}_mask", "fans"
    )
    return lookup_join(df, masks, film, weight="fans").drop("fans")


def _filter_by_support(
    occurrences: DataFrame, films: list[str], index: LikesIndex
) -> DataFrame:
    """Keep frequent itemsets. Single-word masks are already inline; longer ones are joined after counting."""
    tile_cols = [name for name in TILE_COLUMNS if name in occurrences.columns]
    counts = occurrences.groupBy(*films, *tile_cols).agg(
        F.sum("copies").alias("paired"), F.max(bit_count("keen")).alias("masked")
    )
    if index.words > 1:
        for film in films:
            counts = _join_film_mask(counts, index, film)
        counts = counts.withColumn(
            "masked", intersection_bit_count(*(f"{film}_mask" for film in films))
        )
    with_support = counts.select(
        *films, (col("paired") + col("masked")).alias("support")
    )
    return with_support.filter(col("support") >= index.least_fans)


def _merge_bitmask_counts(
    paired_counts: DataFrame, mask_counts: DataFrame
) -> DataFrame:
    """Union the counts. An itemset with unmasked fans can be in both, and the higher count is exact."""
    return (
        paired_counts.union(mask_counts)
        .groupBy(paired_counts.columns[:-1])
        .agg(F.max("support").alias("support"))
    )


def find_unmasked_frequent_pairs(index: LikesIndex) -> DataFrame:
    """Return the rows of `find_frequent_pairs` that are supported by at least one unmasked user."""
    return _filter_by_support(_co_liked_pairs(index), ["first", "second"], index)


def find_frequent_pairs(index: LikesIndex) -> DataFrame:
    """Return the frequent film pairs `first < second`, with their shared fan count as `support`."""
    if not index.masks_suffice:
        return find_unmasked_frequent_pairs(index)
    mask_pairs = find_pairs_by_mask(index.films, index.words, index.least_fans)
    return _merge_bitmask_counts(find_unmasked_frequent_pairs(index), mask_pairs)


def _find_triples_by_mask(index: LikesIndex, pairs: DataFrame) -> DataFrame:
    """Return the triples that are frequent among masked users alone, by extending the pairs that are."""
    with_masks = _join_film_mask(
        _join_film_mask(pairs, index, "first"), index, "second"
    )
    pair_mask = zip_with(
        "first_mask", "second_mask", lambda a, b: a.bitwiseAND(b)
    ).alias("mask")
    is_frequent = intersection_bit_count("mask") >= index.least_fans
    mask_pairs = materialize(
        with_masks.select("first", "second", pair_mask).filter(is_frequent)
    )
    with_counts = lookup_join(
        mask_pairs, mask_pairs.groupBy("first").count(), "first", weight="count"
    )
    candidates = generate_tiled_pairs(
        with_counts, ["first"], ["second", "mask"], "count"
    )
    triples = candidates.select(
        "first",
        "a.second",
        "b.second",
        intersection_bit_count("a.mask", "b.mask").alias("n"),
    )
    return triples.filter(col("n") >= index.least_fans)


def find_frequent_triples(index: LikesIndex, pairs: DataFrame) -> DataFrame:
    """Return frequent triples `first < second < third`, given materialized `find_frequent_pairs` output.

    Candidates are generated from a triple's least popular film, using only frequent pairs. That film
    has the fewest frequent partners, so only a small part of each user's basket is combined. The other
    two films must also form a frequent pair, which is checked before counting when it needs no shuffle.
    All candidates with the same first film and tile are generated and aggregated in one task, so the
    many infrequent ones are never shuffled.
    """
    with_degree = pairs.withColumn(
        "partners", count("*").over(Window.partitionBy("first"))
    )
    basket_pairs = lookup_join(
        _co_liked_pairs(index), with_degree, ["first", "second"], weight="support"
    )
    basket_pairs = basket_pairs.withColumnRenamed("second", "film")
    candidates = generate_tiled_pairs(
        basket_pairs,
        ["leader", "copies", "first"],
        ["film", "keen"],
        "partners",
        ["first"],
    )
    suffix_cols = col("a.film").alias("second"), col("b.film").alias("third")
    triples = candidates.select(
        "copies", "first", *suffix_cols, _intersect_keen_masks(), *TILE_COLUMNS
    )
    suffix_pairs = pairs.select("first", "second").toDF("second", "third")
    if is_broadcastable(suffix_pairs):
        triples = triples.join(suffix_pairs, ["second", "third"], "left_semi")
    frequent = _filter_by_support(triples, ["first", "second", "third"], index)
    return (
        _merge_bitmask_counts(frequent, _find_triples_by_mask(index, pairs))
        if index.masks_suffice
        else frequent
    )


def add_film_columns(df: DataFrame, index: LikesIndex, film: str) -> DataFrame:
    """Add `<film>_id` and `<film>_fans` by joining on the numeric film id in the column named by `film`."""
    films = index.films.select("film", "movieId", "fans").toDF(
        film, f"{film}_id", f"{film}_fans"
    )
    return lookup_join(df, films, film, weight=f"{film}_fans")
