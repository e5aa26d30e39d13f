"""Deduplicate users with identical film sets, so a group of duplicate accounts is processed only once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from reelmill.operators.joins import lookup_join
from reelmill.sources.scratch import materialize

FILM_SET_COLUMNS = ("leader", "size", "copies")


@dataclass(frozen=True)
class FilmSets:
    """Materialized tables of distinct film sets, keyed by `leader`, the smallest `userId` with that set.

    `members` has one row per `userId`, with the `leader`, `size` and `copies` (user count) of their set.
    `films` has one row per set and `movieId`, with the same three columns.
    """

    members: DataFrame
    films: DataFrame

    def leaders(self) -> DataFrame:
        return self.members.filter("userId = leader").drop("userId")


def merge_copies(user_films: DataFrame, least_films: int) -> FilmSets:
    """Group users by identical film set, keeping sets with at least `least_films` films.

    Expects a materialized table of distinct `userId` and `movieId` pairs. Sets are identified by their
    size and an order-independent 128-bit fingerprint.
    """
    hash_cols = [
        bit_xor(xxhash64("movieId", lit(salt))).alias(salt) for salt in ("x", "y")
    ]
    fingerprint_cols = ["size", "x", "y"]
    users = materialize(
        user_films.groupBy("userId")
        .agg(count("*").alias("size"), *hash_cols)
        .filter(col("size") >= least_films)
    )
    sets = users.groupBy(fingerprint_cols).agg(
        F.min("userId").alias("leader"), count("*").alias("copies")
    )
    members = materialize(
        lookup_join(users, sets, fingerprint_cols, weight="copies").drop("x", "y")
    )
    films = lookup_join(user_films, members, "userId", weight="size").filter(
        "userId = leader"
    )
    return FilmSets(members, materialize(films.drop("userId")))
