import json

import pytest

from reelmill.insights import raters
from reelmill.operators import sizing
from reelmill.sources.scratch import materialize
from tests.building import make_films_df, make_genre_cell, make_ratings_df
from tests.comparing import assert_rows_equal
from tests.shuffling import generate_random_ratings, capture_shuffles


def get_user_genre_shuffles(spark, ratings):
    catalog = [
        {"id": str(n), "genres": make_genre_cell(f"a{n % 3}", f"b{n % 5}", "c")}
        for n in range(200)
    ]
    films = make_films_df(spark, catalog)
    shuffles = capture_shuffles(
        lambda: materialize(raters.favourite_genres(films, ratings))
    )
    return [shuffle for shuffle in shuffles if {"userId", "genres"} <= shuffle.columns]


def test_user_genre_shuffle_row_size_is_bounded(spark, without_broadcasts):
    shuffles = get_user_genre_shuffles(
        spark, generate_random_ratings(spark, users=100, films=200, each=10)
    )
    assert max(shuffle.size / shuffle.rows for shuffle in shuffles) <= 64


def test_likes_are_shuffled_by_user_once_into_small_partitions(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    (shuffle,) = get_user_genre_shuffles(
        spark, generate_random_ratings(spark, users=100, films=200, each=10)
    )
    assert shuffle.rows / shuffle.partitions <= 100


def test_heavy_user_is_preaggregated_by_genre_combination(spark, monkeypatch):
    monkeypatch.setattr(raters, "HEAVY_USER_ROWS", 500, raising=False)
    shuffles = get_user_genre_shuffles(
        spark, generate_random_ratings(spark, users=1, films=200, each=1000)
    )
    assert [shuffle.rows for shuffle in shuffles] == [3 * 5, 1000]


@pytest.mark.parametrize("heavy_rows", [1, 100])
def test_handles_edge_case_genre_names_and_rows(
    spark, without_broadcasts, monkeypatch, heavy_rows
):
    monkeypatch.setattr(raters, "HEAVY_USER_ROWS", heavy_rows, raising=False)
    # Synthetic genre names that contain the delimiter, look escaped, or sort differently once escaped.
    names = [
        "",
        " ",
        ",",
        "a,b",
        "a b",
        "a+b",
        "%2C",
        "100%",
        "\0",
        "Z",
        "é",
        "\U0001f3ac",
    ]
    genres_json = json.dumps([{"name": name} for name in [*names, None]])
    catalog = [
        ("1", genres_json),
        ("1", genres_json),
        ("2", make_genre_cell("")),
        ("3", "[]"),
        ("4", None),
        (None, genres_json),
    ]
    films = make_films_df(
        spark, [{"id": film, "genres": genres} for film, genres in catalog]
    )
    likes = [
        ("a", film, "5") for film in ("1", "2", "1", "3", "4", "unknown", None, "1")
    ]
    ratings = make_ratings_df(
        spark, [*likes, ("b", "2", "4"), ("b", "1", "3"), ("c", "1"), (None, "1", "5")]
    )
    tied_rows = [
        ("a", rank, name, 1, 0.5) for rank, name in enumerate(sorted(names[1:]), 2)
    ]
    expected = [("a", 1, "", 2, 1.0), *tied_rows, ("b", 1, "", 1, 1.0)]
    assert_rows_equal(raters.favourite_genres(films, ratings, k=len(names)), expected)
