"""Test the audience analyses against brute-force results and synthetic data with known patterns."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, collect_set, floor, lit, pmod, xxhash64

from reelmill import views
from reelmill.audience import fandom, lookalikes, masks, neighbours, queries, stuffing
from reelmill.audience.film_sets import merge_copies
from reelmill.operators import expansion
from tests.building import make_ratings_df
from tests.comparing import assert_rows_equal, select


def ratings_from_baskets(spark, baskets: dict):
    return make_ratings_df(
        spark, [(user, str(film), "5") for user in baskets for film in baskets[user]]
    )


def assert_neighbours_equal_brute_force(spark, baskets: dict, least_support: int):
    ratings = ratings_from_baskets(spark, baskets)
    users_by_film = defaultdict(set)
    for user, films in baskets.items():
        for film in films:
            users_by_film[str(film)].add(user)

    expected_neighbours = []
    for film, users in users_by_film.items():
        scored = [
            (
                -len(users & other_users) / len(users | other_users),
                -len(users & other_users),
                other,
            )
            for other, other_users in users_by_film.items()
            if other != film
        ]
        top_k = sorted(candidate for candidate in scored if -candidate[1] >= 3)[:5]
        for rank, (score, overlap, other) in enumerate(top_k, 1):
            expected_neighbours.append((film, rank, other, -overlap, -score))
    assert_rows_equal(neighbours.similar_films(ratings, k=5), expected_neighbours)

    expected_rules = []
    for antecedent in [
        *((film, None) for film in users_by_film),
        *itertools.combinations(sorted(users_by_film), 2),
    ]:
        antecedent_users = (
            users_by_film[antecedent[0]] & users_by_film[antecedent[1] or antecedent[0]]
        )
        for film in set(users_by_film) - set(antecedent):
            support = len(antecedent_users & users_by_film[film])
            if support >= least_support and support / len(antecedent_users) >= 0.5:
                confidence = support / len(antecedent_users)
                lift = confidence * len(baskets) / len(users_by_film[film])
                expected_rules.append((*antecedent, film, support, confidence, lift))
    assert any(rule[1] for rule in expected_rules)
    assert_rows_equal(
        neighbours.liked_film_rules(ratings, least_support, 0.5), expected_rules
    )


@pytest.mark.parametrize("heavy_likes", [1000, 4])
def test_heavy_users_are_counted_without_pair_expansion(
    spark, monkeypatch, heavy_likes
):
    monkeypatch.setattr(fandom, "HEAVY_LIKES", heavy_likes)
    monkeypatch.setattr(expansion, "MEMBERS_PER_BLOCK", 4)
    rng = random.Random(1)
    baskets = {"all": range(14), "most": range(12), "many": range(3, 13)}
    baskets |= {str(user): rng.sample(range(14), 4) for user in range(25)}
    baskets |= {f"copy{user}": [0, 5, 13] for user in range(5)} | {"single": [2]}
    assert_neighbours_equal_brute_force(spark, baskets, least_support=4)


@pytest.mark.parametrize("heavy_users, least_support", [(50, 6), (150, 12)])
def test_bitmasks_count_any_number_of_heavy_users(
    spark, monkeypatch, heavy_users, least_support
):
    monkeypatch.setattr(fandom, "HEAVY_LIKES", 20)
    monkeypatch.setattr(masks, "FILMS_PER_BLOCK", 16)
    rng = random.Random(heavy_users)
    baskets = {f"heavy{n}": rng.sample(range(70), 25) for n in range(heavy_users)}
    baskets |= {f"heavy{n}": [*baskets[f"heavy{n}"], *range(70, 80)] for n in range(4)}
    baskets |= {f"light{n}": rng.sample(range(50, 90), 5) for n in range(120)}
    likes_index = fandom.build_likes_index(
        views.likes(ratings_from_baskets(spark, baskets)), 3
    )
    assert (
        likes_index.masked_users == heavy_users
        and likes_index.likes.filter("size > 5").isEmpty()
    )
    assert_neighbours_equal_brute_force(spark, baskets, least_support)


def test_users_with_50k_likes_skip_pair_expansion(spark):
    user_films = spark.range(700_000).select(
        (col("id") % 10).alias("user"), floor(col("id") / 10).alias("film")
    )
    likes = user_films.filter(pmod(xxhash64("user", "film"), 7) < 5).withColumn(
        "rating", lit(5)
    )
    ratings = likes.select(*(col(name).cast("string") for name in likes.columns))
    ratings = ratings.toDF("userId", "movieId", "rating")
    assert fandom.build_likes_index(views.likes(ratings), 3).likes.isEmpty()
    users_by_film = dict(
        ratings.groupBy("movieId").agg(collect_set("userId")).collect()
    )
    result = neighbours.similar_films(ratings)
    assert result.count() == 10 * sum(
        len(users) >= 3 for users in users_by_film.values()
    )
    for film in [film for film, users in users_by_film.items() if len(users) == 3][
        :2
    ] + ["0", "69999"]:
        film_users = set(users_by_film[film])
        overlaps = {
            other: len(film_users.intersection(users))
            for other, users in users_by_film.items()
            if other != film
        }
        ranked = sorted(
            (-n / (len(film_users) + len(users_by_film[other]) - n), -n, other)
            for other, n in overlaps.items()
            if n >= 3
        )
        actual = result.filter(col("movieId") == film).orderBy("place").collect()
        assert [row.similar_id for row in actual] == [
            other for _, _, other in ranked[:10]
        ]


def assert_finds_lookalikes(result, baskets: dict):
    eligible_baskets = {
        user: set(films)
        for user, films in sorted(baskets.items())
        if len(set(films)) >= 20
    }
    true_pairs = {
        (user_a, user_b, len(a & b), len(a & b) / len(a | b))
        for (user_a, a), (user_b, b) in itertools.combinations(
            eligible_baskets.items(), 2
        )
        if len(a & b) / len(a | b) >= 0.8
    }
    pairs = [tuple(row) for row in result.collect()]
    assert len(pairs) == len(set(pairs)) and set(pairs) <= true_pairs
    assert len(pairs) >= 0.9 * len(true_pairs) > 0
    assert {pair for pair in true_pairs if pair[3] == 1} <= set(pairs)


def test_finds_duplicate_and_near_duplicate_accounts(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(lookalikes, "MEMBERS_PER_BLOCK", 3)
    monkeypatch.setattr(lookalikes, "FILMS_PER_BLOCK", 6)
    rng = random.Random(1)
    baskets = {f"copy{n}": range(20) for n in range(8)} | {
        "short": range(19),
        "wider": range(25),
    }
    baskets |= {f"near{n}": rng.sample(range(100, 140), 35) for n in range(30)}
    baskets |= {f"other{n}": [0, 0, *rng.sample(range(300), 30)] for n in range(40)}
    assert_finds_lookalikes(
        lookalikes.lookalike_raters(ratings_from_baskets(spark, baskets)), baskets
    )


def test_shared_popular_films_do_not_inflate_candidate_pairs(spark, monkeypatch):
    monkeypatch.setattr(lookalikes, "CROWDED_BUCKET", 4)
    baskets = {
        str(n): [*range(18), *(f"{n}-{i}" for i in range(6))] for n in range(200)
    }
    baskets |= {f"twin{n}": [*baskets[str(n)][:-1], "swapped"] for n in range(20)}
    ratings = ratings_from_baskets(spark, baskets)
    assert_finds_lookalikes(lookalikes.lookalike_raters(ratings), baskets)
    film_sets = merge_copies(views.distinct_rated_pairs(ratings), least_films=20)
    assert lookalikes.find_candidate_pairs(film_sets, 0.8).count() < 2 * len(baskets)


def test_finds_lookalikes_in_sample_data(spark, medium_dir):
    baskets = defaultdict(set)
    for user, film in select(medium_dir, "SELECT userId, movieId FROM ratings"):
        if user is not None and film is not None:
            baskets[user].add(film)
    assert_finds_lookalikes(queries.approx_lookalike_raters(spark, medium_dir), baskets)


@pytest.mark.parametrize("set_count", [0, 10**3, 10**6, 10**10])
@pytest.mark.parametrize("similarity", [0.7, 0.8, 1.0])
def test_lsh_bands_preserve_recall_and_limit_false_positives_at_any_scale(
    set_count, similarity
):
    num_bands, rows_per_band = lookalikes.choose_lsh_bands(set_count, similarity)
    assert (1 - similarity**rows_per_band) ** num_bands <= lookalikes.MISS_RATE
    assert set_count * lookalikes.BASELINE_SIMILARITY**rows_per_band <= 1


def test_quarantines_vote_floods_and_all_lookalikes(spark, tmp_path):
    rng = random.Random(2)
    baskets = {f"near{n}": rng.sample(range(100, 140), 33) for n in range(40)}
    baskets |= {
        "twin": range(20),
        "copy": range(20),
        "wider": range(25),
        "too wide": range(32),
    }
    lookalike_users = {
        user_a
        for user_a, user_b in itertools.permutations(baskets, 2)
        if 5 * len({*baskets[user_a]} & {*baskets[user_b]})
        >= 4 * len({*baskets[user_a], *baskets[user_b]})
    }
    assert 10 < len(lookalike_users) < len(baskets) - 1
    flood_rows = [
        (user, "hit", "1", "86400") for user in [*map(str, range(19)), "regular", None]
    ]
    rows = [(user, str(film), "5", None) for user in baskets for film in baskets[user]]
    ratings = make_ratings_df(
        spark, [*rows, *flood_rows, ("regular", "hit", "4", None)]
    )
    for _ in range(2):
        cleaned = stuffing.clean_ratings(ratings, str(tmp_path))
    assert_rows_equal(cleaned.filter("movieId = 'hit'"), [("hit", 19, 1.14, 2.0, 2)])
    suspects = spark.read.parquet(f"{tmp_path}/suspects").drop("row_count")
    assert_rows_equal(
        suspects,
        [(user, True, False) for user in lookalike_users]
        + [(str(n), False, True) for n in range(19)],
    )
    quarantined = [row for row in rows if row[0] in lookalike_users] + flood_rows[:19]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/quarantine"), quarantined)
