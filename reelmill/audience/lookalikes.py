"""Detect accounts that rated nearly the same films, a sign of vote stuffing.

Accounts with identical film sets are deduplicated first, so a group of duplicates costs no more than
one account until its pairs are expanded. MinHash LSH then generates candidate pairs from the distinct
sets, and each candidate is verified against the actual films. Buckets that are oversized only because
their sets share popular films are split by prefix filtering on rare films before pairs are generated.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from reelmill import views
from reelmill.audience.fandom import WORD_BITS
from reelmill.audience.film_sets import FILM_SET_COLUMNS, FilmSets, merge_copies
from reelmill.operators.expansion import MEMBERS_PER_BLOCK, generate_tiled_pairs
from reelmill.operators.joins import lookup_join, join_group_members
from reelmill.operators.sizing import spread
from reelmill.sources.scratch import materialize, materialized

CROWDED_BUCKET = 64
FILMS_PER_BLOCK = 16_384
MIN_FILMS = 20
MIN_HASHES_PER_BAND = 6
SKETCH_WORD_COLUMNS = ("low", "high")

# The similarity unrelated accounts can reach through popular films, and the target false negative rate.
BASELINE_SIMILARITY = 0.15
MISS_RATE = 0.01


def choose_lsh_bands(
    set_count: int, least_similarity: float, miss_rate: float = MISS_RATE
) -> tuple[int, int]:
    """Return the number of LSH bands and the number of hashes per band.

    Sets with similarity s collide in a band of w hashes with probability s^w. The band width grows
    with the number of sets, so each set has about one false positive per band at any scale. The band
    count is then chosen to keep the false negative rate within `miss_rate`.
    """
    width = max(
        MIN_HASHES_PER_BAND, math.ceil(math.log(set_count + 1, 1 / BASELINE_SIMILARITY))
    )
    miss_per_band = max(1 - least_similarity**width, miss_rate)
    return math.ceil(math.log(miss_rate, miss_per_band)), width


def _assign_lsh_buckets(set_films: DataFrame, count: int, width: int) -> DataFrame:
    """Assign each film set to one `bucket` per band.

    Rows are repartitioned by set first. A set's hundreds of hashes are much larger than its films, and
    would otherwise be shuffled as partial aggregates from every task that holds one of those films.
    """
    minhash_exprs = [f"min(xxhash64(hash, {seed}))" for seed in range(count * width)]
    bands_sql = ", ".join(
        f"xxhash64({', '.join(minhash_exprs[band::count])})" for band in range(count)
    )
    return (
        spread(set_films, "leader")
        .withColumn("hash", xxhash64("movieId"))
        .groupBy(*FILM_SET_COLUMNS)
        .agg(expr(f"array({bands_sql})").alias("buckets"))
        .select(*FILM_SET_COLUMNS, explode(array_distinct("buckets")).alias("bucket"))
    )


def _drop_singleton_buckets(buckets: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Materialize the rows of multi-row buckets, adding each bucket's `count` and `extra_aggs`."""
    buckets = materialize(buckets)
    bucket_stats = (
        buckets.groupBy("bucket")
        .agg(F.count("*").alias("count"), *extra_aggs)
        .filter("count > 1")
    )
    return materialize(lookup_join(buckets, bucket_stats, "bucket", weight="count"))


def _select_prefix_films(set_films: DataFrame, least_similarity: float) -> DataFrame:
    """Select each set's prefix (its rarest films) from a materialized table, with a `sketch` of the set.

    Two sets that meet the threshold must share a prefix film, since the remaining films are too few to
    reach it (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins", 2006). The
    sketch is an XOR bitmap in which every film of the set toggles one bit.
    """
    film_frequencies = set_films.groupBy("movieId").agg(F.count("*").alias("holders"))
    with_frequency = spread(
        lookup_join(set_films, film_frequencies, "movieId", weight="holders"), "leader"
    )
    rarity_window = Window.partitionBy("leader").orderBy("holders", "movieId")
    set_window = rarity_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bit_index = pmod(xxhash64("movieId"), WORD_BITS * len(SKETCH_WORD_COLUMNS))
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), (bit_index % WORD_BITS).cast("int")
    )
    sketch_words = (
        bit_xor(when(floor(bit_index / WORD_BITS) == i, bit).otherwise(0))
        .over(set_window)
        .alias(word)
        for i, word in enumerate(SKETCH_WORD_COLUMNS)
    )
    ranked = with_frequency.withColumns(
        {"rarity": row_number().over(rarity_window), "sketch": struct(*sketch_words)}
    )
    prefix_films = ranked.filter(
        (col("size") - col("rarity") + 1) / col("size") >= least_similarity
    )
    return prefix_films.select(*set_films.columns, "sketch")


def _passes_sketch_filter(least_similarity: float) -> Column:
    """Test an upper bound on similarity: each differing sketch bit implies a film in only one of the sets."""
    hamming_distance = sum(
        bit_count(col("a.sketch")[w].bitwiseXOR(col("b.sketch")[w]))
        for w in SKETCH_WORD_COLUMNS
    )
    total_size = col("a.size") + col("b.size")
    return (total_size - hamming_distance) / (
        total_size + hamming_distance
    ) >= least_similarity


def _split_buckets_by_prefix(
    oversized_buckets: DataFrame, set_films: DataFrame, least_similarity: float
) -> DataFrame:
    """Split buckets by their sets' prefix films. This introduces no false negatives."""
    buckets_by_set = oversized_buckets.groupBy("leader").agg(
        collect_list("bucket").alias("buckets")
    )
    prefix_films = _select_prefix_films(
        materialize(lookup_join(set_films, buckets_by_set, "leader")), least_similarity
    )
    sub_buckets = transform("buckets", lambda bucket: xxhash64(bucket, "movieId"))
    return prefix_films.select(*FILM_SET_COLUMNS, explode(sub_buckets).alias("bucket"))


def _filter_pairs_by_size(pairs: DataFrame, least_similarity: float) -> DataFrame:
    sizes = col("a.size"), col("b.size")
    has_similar_size = least(*sizes) / greatest(*sizes) >= least_similarity
    return (
        pairs.filter(has_similar_size & (col("a.leader") != col("b.leader")))
        .select("a", "b")
        .distinct()
    )


def find_candidate_pairs(
    sets: FilmSets, least_similarity: float, miss_rate: float = MISS_RATE
) -> DataFrame:
    """Return distinct pairs of film sets, `a` and `b`, that share a bucket and pass the size filter."""
    band_params = choose_lsh_bands(sets.leaders().count(), least_similarity, miss_rate)
    buckets = _drop_singleton_buckets(_assign_lsh_buckets(sets.films, *band_params))
    is_oversized = col("count") > CROWDED_BUCKET
    if not buckets.filter(is_oversized).isEmpty():
        sub_buckets = _split_buckets_by_prefix(
            buckets.filter(is_oversized), sets.films, least_similarity
        )
        buckets = buckets.filter(~is_oversized).unionByName(
            _drop_singleton_buckets(sub_buckets)
        )
    return _filter_pairs_by_size(
        generate_tiled_pairs(buckets, ["bucket"], FILM_SET_COLUMNS, "count"),
        least_similarity,
    )


def _verified(
    proposed: DataFrame, set_films: DataFrame, least_similarity: float
) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with exact `shared_films` and `similarity`.

    Films are joined as arrays, with large sets hash-partitioned into blocks. The block count is a power
    of two determined by the smaller set of a pair, so each set needs only one or two partitionings
    regardless of which sets it is paired with.
    """

    def log2_block_count(size: Column) -> Column:
        return greatest(ceil(log2(size / FILMS_PER_BLOCK)), lit(0)).cast("int")

    block_count = expr("shiftleft(1, cut)")
    split_levels = sequence(
        log2_block_count(floor(col("size") * least_similarity)),
        log2_block_count(col("size")),
    )
    proposed = materialize(proposed)
    candidate_sets = proposed.select(
        explode(array("a.leader", "b.leader")).alias("leader")
    )
    blocks = materialize(
        lookup_join(set_films, candidate_sets.groupBy("leader").count(), "leader")
        .withColumn("cut", explode(split_levels))
        .groupBy(
            "leader",
            "count",
            "cut",
            pmod(xxhash64("movieId"), block_count).alias("block"),
        )
        .agg(collect_list("movieId").alias("films"))
    )
    pairs = proposed.withColumn(
        "cut", log2_block_count(least("a.size", "b.size"))
    ).withColumn(
        "block", explode(sequence(lit(0), block_count - 1).cast("array<bigint>"))
    )
    for side in "ab":
        keyed = pairs.withColumn("leader", col(side).leader)
        films = blocks.withColumnRenamed("films", f"{side}_films")
        pairs = lookup_join(
            keyed, films, ["leader", "cut", "block"], weight="count"
        ).drop("count")
    overlap = col("shared_films")
    return (
        pairs.groupBy("a", "b")
        .agg(F.sum(F.size(array_intersect("a_films", "b_films"))).alias("shared_films"))
        .withColumn("similarity", overlap / (col("a.size") + col("b.size") - overlap))
        .filter(col("similarity") >= least_similarity)
    )


def _expand_to_accounts(matches: DataFrame, members: DataFrame, side: str) -> DataFrame:
    """Expand each match to one row per account with the film set on `side`, adding `<side>_user`."""
    keyed = matches.select("*", f"{side}.leader", f"{side}.copies")
    joined = join_group_members(
        keyed, members, "leader", "userId", "copies", MEMBERS_PER_BLOCK
    )
    return joined.select(*matches.columns, col("userId").alias(f"{side}_user"))


@materialized
def lookalike_raters(
    ratings: DataFrame,
    least_films: int = MIN_FILMS,
    least_similarity: float = 0.8,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Return account pairs whose rated films have a Jaccard similarity of at least `least_similarity`.

    There are no false positives, and reported values are exact. At any scale, a pair exactly at the
    threshold is missed with probability at most `miss_rate`. More similar pairs are missed less often,
    and pairs with identical film sets are always found.
    """
    sets = merge_copies(materialize(views.distinct_rated_pairs(ratings)), least_films)
    near_matches = _verified(
        find_candidate_pairs(sets, least_similarity, miss_rate),
        sets.films,
        least_similarity,
    )
    set_struct = struct(*FILM_SET_COLUMNS)
    exact_matches = (
        sets.leaders()
        .filter("copies > 1")
        .select(set_struct, set_struct, "size", lit(1.0))
    )

    members = sets.members.drop("size")
    pairs = _expand_to_accounts(
        _expand_to_accounts(near_matches.union(exact_matches), members, "a"),
        members,
        "b",
    )
    return pairs.filter(
        (col("a.leader") != col("b.leader")) | (col("a_user") < col("b_user"))
    ).select(
        least("a_user", "b_user").alias("user_a"),
        greatest("a_user", "b_user").alias("user_b"),
        "shared_films",
        "similarity",
    )


@materialized
def accounts_with_lookalikes(
    ratings: DataFrame, least_films: int = MIN_FILMS, least_similarity: float = 0.8
) -> DataFrame:
    """Return every `userId` with a match as defined by `lookalike_raters`, with no false negatives.

    Sets are bucketed by prefix film instead of LSH band. One match is sufficient, so each bucket's first
    set is compared with the others, and only sets still unmatched are compared with their entire buckets.
    The cost for a cluster of near-duplicates is therefore linear rather than quadratic. The sketch
    filter prunes nearly all chance collisions before their films are joined.
    """
    sets = merge_copies(materialize(views.distinct_rated_pairs(ratings)), least_films)
    prefix_films = _select_prefix_films(sets.films, least_similarity)
    set_struct = struct(*FILM_SET_COLUMNS, "sketch")
    buckets = _drop_singleton_buckets(
        prefix_films.withColumnRenamed("movieId", "bucket"),
        F.min(set_struct).alias("first"),
    )
    set_a = set_struct.alias("a")
    set_b = set_struct.alias("b")

    def find_matched_sets(pairs: DataFrame) -> DataFrame:
        candidates = _filter_pairs_by_size(
            pairs.filter(_passes_sketch_filter(least_similarity)), least_similarity
        )
        matches = _verified(candidates, sets.films, least_similarity)
        return matches.select(explode(array("a.leader", "b.leader")).alias("leader"))

    first_pass = find_matched_sets(buckets.select(col("first").alias("a"), set_b))
    matched = materialize(
        first_pass.union(
            sets.leaders().filter("copies > 1").select("leader")
        ).distinct()
    )
    unmatched = buckets.join(matched, "leader", "left_anti").select(
        "bucket", "count", set_a
    )
    members = buckets.select("bucket", "count", "leader", set_b)
    second_pass = find_matched_sets(
        join_group_members(
            unmatched, members, "bucket", "leader", "count", MEMBERS_PER_BLOCK
        )
    )
    return lookup_join(
        sets.members, matched.union(second_pass).distinct(), "leader"
    ).select("userId")
