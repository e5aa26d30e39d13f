import pytest

from reelmill.audience import lookalikes, stuffing
from tests.building import make_ratings_df
from tests.comparing import assert_rows_equal
from tests.shuffling import generate_random_ratings, capture_shuffles


def test_dissimilar_users_sharing_a_rare_film_are_pruned_before_verification(
    spark, monkeypatch
):
    candidate_counts = []
    original_verified = lookalikes._verified

    def verified_spy(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(lookalikes, "_verified", verified_spy)
    random_ratings = generate_random_ratings(spark, users=400, films=500, each=30)
    # Sharing 20 of 25 films puts this pair exactly at the Jaccard similarity threshold.
    similar_rows = [
        (user, f"f{n}", "5", None)
        for user, size in (("a", 20), ("b", 25))
        for n in range(size)
    ]
    ratings = random_ratings.union(
        spark.createDataFrame(similar_rows, random_ratings.schema.simpleString())
    )
    assert_rows_equal(lookalikes.accounts_with_lookalikes(ratings), [("a",), ("b",)])
    assert sum(candidate_counts) < 10


@pytest.mark.parametrize("broadcast_bytes, most_passes", [("10m", 5), ("-1", 6)])
def test_cleans_edge_case_rows_with_bounded_input_scans(
    spark, setting, tmp_path, broadcast_bytes, most_passes
):
    # Synthetic data: a vote flood on one film, two duplicate accounts, and near misses of both patterns.
    def make_flood_vote(user):
        return user, "hit", "1", "86400"

    quarantined = [make_flood_vote("flooder")] * 25 + [
        (user, str(n), None, None) for user in "ab" for n in range(20)
    ]
    quarantined += [("a", None, "3", "junk")]
    non_flood_rows = [
        ("no film", None, "1", "86400"),
        ("no stars", "hit", "9", "86400"),
        ("no time", "hit", "1", None),
    ]
    retained = [
        make_flood_vote(None),
        *non_flood_rows,
        *(make_flood_vote(row[0]) for row in non_flood_rows),
    ]
    retained += [
        (user, str(n % 19), "4", None)
        for user in ("few", "few too")
        for n in range(1100)
    ]
    ratings = make_ratings_df(spark, quarantined + retained)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with setting("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes):
        stuffing.clean_ratings(
            ratings.mapInArrow(count_rows, ratings.schema), str(tmp_path)
        )
    suspects = [
        ("flooder", 25, False, True),
        ("a", 21, True, False),
        ("b", 20, True, False),
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/suspects"), suspects)
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/quarantine"), quarantined)
    assert rows_read.value <= most_passes * len(quarantined + retained)


def test_lookalike_search_excludes_low_activity_accounts(spark, monkeypatch):
    searched_users = set()
    original_merge_copies = lookalikes.merge_copies

    def merge_copies_spy(user_films, least_films):
        searched_users.update(row.userId for row in user_films.collect())
        return original_merge_copies(user_films, least_films)

    monkeypatch.setattr(lookalikes, "merge_copies", merge_copies_spy)
    film_counts = {"a": 20, "b": 20, "small": 19}
    ratings = make_ratings_df(
        spark,
        [(user, str(n)) for user in film_counts for n in range(film_counts[user])],
    )
    assert_rows_equal(
        stuffing.find_suspect_accounts(ratings),
        [(user, 20, True, False) for user in "ab"],
    )
    assert searched_users == {"a", "b"}


def test_bucket_count_and_min_are_aggregated_in_one_shuffle(spark):
    # Synthetic data: accounts that each omit a different one of 30 films, plus duplicates and null keys.
    similar_rows = [
        (str(user), str(film))
        for user in range(10)
        for film in range(30)
        if film != user
    ]
    ratings = make_ratings_df(
        spark, [*similar_rows, *similar_rows[:40], (None, "1"), ("1", None)]
    )
    results = []
    shuffles = capture_shuffles(
        lambda: results.append(lookalikes.accounts_with_lookalikes(ratings))
    )
    assert_rows_equal(results[0], [(str(user),) for user in range(10)])
    bucket_shuffles = [
        shuffle
        for shuffle in shuffles
        if {"bucket"} < shuffle.columns <= {"bucket", "count", "min"}
    ]
    assert len(bucket_shuffles) == 1
