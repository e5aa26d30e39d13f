"""Test the analysis and audit queries on small synthetic datasets with hand-computed results."""

import math
from datetime import UTC, date, datetime

import pytest

from reelmill.command import discover_queries
from tests import odd_tables
from tests.building import make_genre_cell
from tests.comparing import assert_rows_equal

QUERIES = discover_queries()
SECONDS_PER_DAY = 86_400


def at(year: int, month: int, day: int, seconds: int = 0) -> str:
    return str(int(datetime(year, month, day, tzinfo=UTC).timestamp()) + seconds)


def make_rating(user_id, film_id, rating, timestamp=None) -> dict:
    return {
        "userId": user_id,
        "movieId": film_id,
        "rating": rating,
        "timestamp": timestamp,
    }


def run(spark, data_dir, query_name: str, **tables):
    return QUERIES[query_name](spark, odd_tables.write(data_dir, tables))


ALDER = {
    "id": "9",
    "title": "Alder",
    "release_date": "2019-06-01",
    "genres": make_genre_cell("Farce", "Caper", "Farce"),
    "budget": "100",
    "revenue": "300",
    "vote_average": "8",
    "belongs_to_collection": "{'id': 5, 'name': None}",
    "production_companies": "[{'id': 1, 'name': 'Zenith'}, {'id': 2}]",
    "production_countries": "[{'iso_3166_1': 'FR', 'name': 'France'}]",
    "imdb_id": "tt1",
}
FILMS = [
    ALDER,
    ALDER | {"title": "alder", "release_date": "2021-01-01", "budget": "0"},
    {
        "id": "10",
        "title": "Birch",
        "release_date": "2019-06-01",
        "genres": make_genre_cell("Farce"),
        "budget": "200",
        "revenue": "200",
        "vote_average": "10",
        "belongs_to_collection": "{'id': 5}",
        "production_companies": "[{'id': 1, 'name': 'Apex'}]",
        "production_countries": "[{'iso_3166_1': 'FR'}, {'iso_3166_1': 'JP'}]",
        "imdb_id": "0",
    },
    {
        "id": "007",
        "title": " BIRCH ",
        "release_date": "2019-06-01",
        "genres": "[]",
        "imdb_id": "tt2",
    },
    {
        "id": "12",
        "release_date": "2019-02-30",
        "genres": "[{'id': 1}]",
        "imdb_id": "tt2",
    },
    {"title": "No id", "genres": "[{'name': None}]", "imdb_id": "tt1"},
]

# Film 9 is rated 4.9 and 3, film 10 is rated 4 and 3: each has two raters and averages 3.5 after truncation.
RATINGS = [
    make_rating("a", "9", "4.9", at(2019, 5, 31, SECONDS_PER_DAY - 1)),
    make_rating("b", "9", "3", at(2020, 4, 30)),
    make_rating("a", "10", "4", at(2019, 6, 1)),
    make_rating("b", "10", "3", at(2020, 6, 1)),
    make_rating(None, "10", "n/a", at(2020, 6, 1)),
    make_rating("c", "7", "0.5", "1577836800000"),
    make_rating("a", None, "5.1", at(2020, 5, 1)),
]
MEAN_RATING = 15.4 / 5
MAY = date(2019, 5, 1)
JUNE = date(2019, 6, 1)
APRIL = date(2020, 4, 1)

EXPECTED = {
    "top_rated_per_genre": [
        ("Farce", 1, "9", "Alder", 3.5, 2),
        ("Farce", 2, "10", "Birch", 3.5, 2),
        ("Caper", 1, "9", "Alder", 3.5, 2),
    ],
    "top_rated_per_year": [
        (2019, 1, "9", "Alder", 3.5, 2),
        (2019, 2, "10", "Birch", 3.5, 2),
    ],
    "weighted_top_rated": [
        (1, "9", "Alder", 2, 3.95, (7.9 + 25 * MEAN_RATING) / 27),
        (2, "10", "Birch", 2, 3.5, (7 + 25 * MEAN_RATING) / 27),
    ],
    "genre_rating_summary": [
        ("Farce", 2, 2, 4, 2, 3.725, 3.725),
        ("Caper", 1, 1, 2, 2, 3.95, 3.95),
    ],
    "genre_pairs": [("Caper", "Farce", 1, 1, 2, 1.0)],
    "genre_box_office": [
        ("Farce", 2, 300, 500, 1, 2.0),
        ("Caper", 1, 100, 300, 1, 3.0),
    ],
    "genre_year_cube": [
        ("year_genre", 2019, "Farce", 2, 4, 3.725),
        ("year_genre", 2019, "Caper", 1, 2, 3.95),
        ("year_genre", 2019, None, 1, 0, None),
        ("year_genre", None, None, 1, 0, None),
        ("year", 2019, None, 3, 4, 3.725),
        ("year", None, None, 1, 0, None),
        ("genre", None, "Farce", 2, 4, 3.725),
        ("genre", None, "Caper", 1, 2, 3.95),
        ("genre", None, None, 2, 0, None),
        ("all", None, None, 4, 4, 3.725),
    ],
    "company_scorecard": [(1, "Apex", 2, 500, 4, 3.725), (2, None, 1, 300, 2, 3.95)],
    "collection_sequels": [(5, "10", 1, JUNE, 3.5, None), (5, "9", 2, JUNE, 3.95, 3.5)],
    "country_language_counts": [
        ("country", "FR", "France", 2, 1),
        ("country", "JP", None, 1, 0),
    ],
    "film_rating_distribution": [
        ("9", 2, 0, 0, 0, 1, 1, 0, 3.95, 0.95),
        ("10", 2, 0, 0, 0, 1, 1, 0, 3.5, 0.5),
        ("7", 1, 1, 0, 0, 0, 0, 0, 0.5, 0.0),
    ],
    "film_monthly_trend": [
        ("9", MAY, 1, 4.9, 1, 4.9, 4.9),
        ("9", APRIL, 1, 3.0, 2, 3.95, 3.95),
        ("10", JUNE, 1, 4.0, 1, 4.0, 4.0),
        ("10", date(2020, 6, 1), 1, 3.0, 2, 3.5, 3.0),
    ],
    "rating_by_film_age": [(-1, 1, 1, 4.9), (0, 1, 1, 4.0), (1, 2, 2, 3.0)],
    "vote_agreement": [(2010, 2, 9.0, 3.725, None)],
    "rater_profile": [
        (
            "a",
            2,
            2,
            4.45,
            3.725,
            datetime(2019, 5, 31, 23, 59, 59),
            datetime(2019, 6, 1),
            2,
        ),
        ("b", 2, 2, 3.0, 3.725, datetime(2020, 4, 30), datetime(2020, 6, 1), 2),
        ("c", 1, 1, 0.5, 0.5, None, None, 0),
    ],
    "rater_favourite_genres": [("a", 1, "Farce", 2, 1.0), ("a", 2, "Caper", 1, 0.5)],
    "rater_cohort_retention": [(MAY, months, 1, 1, 1.0) for months in (0, 1, 12)]
    + [(APRIL, months, 1, 1, 1.0) for months in (0, 2)],
    "repeated_catalog_ids": [("9", 2, 2, "budget,release_date,title")],
    "genre_cell_audit": [
        ("repeated", 2, 6),
        ("ok", 1, 1),
        ("empty", 1, 0),
        ("nameless", 1, 1),
        ("unreadable", 1, 0),
    ],
    "unmatched_film_ids": [
        ("7", "not_in_catalog", 1, True),
        ("007", "never_rated", 1, True),
        ("12", "never_rated", 1, False),
    ],
    "duplicate_film_groups": [
        ("9", "9", 1),
        ("10", "007", 3),
        ("007", "007", 3),
        ("12", "007", 3),
    ],
    "truncation_loss": [
        ("9", 2, 3.5, 3.95, 0.45),
        ("10", 2, 3.5, 3.5, 0.0),
        ("7", 1, 0.0, 0.5, 0.5),
        (None, 1, 5.0, 5.1, 0.1),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, tmp_path, name):
    assert_rows_equal(
        run(spark, tmp_path, name, films=FILMS, ratings=RATINGS), EXPECTED[name]
    )


def test_column_profile_counts_blanks_and_breaks_ties_by_code_point(spark, tmp_path):
    films = [
        {"title": title} for title in ("b", "b", "B", "B", "  ", "", None, "🎬🎬🎬")
    ]
    profile_df = run(spark, tmp_path, "catalog_column_profile", films=films)
    expected = [("title", 1, 2, 5, 3, "B", 2), ("id", 8, 0, 0, None, None, 0)]
    assert_rows_equal(profile_df.filter("column_name IN ('title', 'id')"), expected)


def test_leaderboard_moves_gives_tied_films_the_same_rank(spark, tmp_path):
    feed = [make_rating("d", "007", "5"), make_rating("d", "10", "1")]
    rank_changes_df = run(
        spark,
        tmp_path,
        "leaderboard_moves",
        films=FILMS,
        ratings=RATINGS,
        rating_feed=feed,
    )
    expected = [
        ("007", None, 5.0, None, 1, None),
        ("9", 3.5, 3.5, 1, 2, -1),
        ("10", 3.5, 2.67, 1, 3, -2),
    ]
    assert_rows_equal(rank_changes_df, expected)


def test_vote_agreement_computes_correlation_from_three_valid_films(spark, tmp_path):
    scores = [
        ("1", "2", "1"),
        ("2", "4", "1"),
        ("3", "6", "4"),
        ("4", "10.1", "5"),
        ("5", "0", "5"),
    ]
    films = [
        {"id": film_id, "vote_average": vote_average}
        for film_id, vote_average, _ in scores
    ]
    ratings = [make_rating("u", film_id, rating) for film_id, _, rating in scores]
    agreement_df = run(spark, tmp_path, "vote_agreement", films=films, ratings=ratings)
    assert_rows_equal(agreement_df, [(None, 3, 4.0, 2.0, math.sqrt(3) / 2)])


def test_burst_requires_twenty_ratings_and_five_times_trailing_28_day_average(
    spark, tmp_path
):
    def make_burst_ratings(
        film_id: str, burst_count: int, baseline_count: int, days_before: int
    ) -> list[dict]:
        baseline = [
            make_rating(
                "old", film_id, "2", at(2020, 3, 1, -days_before * SECONDS_PER_DAY)
            )
        ] * baseline_count
        new_user_ratings = [
            make_rating(f"{film_id}{n}", film_id, "5", at(2020, 3, 1, n))
            for n in range(burst_count - 1)
        ]
        return [
            *baseline,
            *new_user_ratings,
            make_rating("old", film_id, "1", at(2020, 3, 1)),
        ]

    ratings = (
        make_burst_ratings("edge", 20, 112, 28)
        + make_burst_ratings("busy", 20, 113, 28)
        + make_burst_ratings("small", 19, 0, 0)
    )
    ratings += make_burst_ratings("forgotten", 20, 113, 29)
    day = date(2020, 3, 1)
    bursts_df = run(spark, tmp_path, "rating_bursts", ratings=ratings).filter(
        f"day = '{day}'"
    )
    assert_rows_equal(
        bursts_df,
        [("edge", day, 20, 4.8, 112, 2.0), ("forgotten", day, 20, 4.8, 0, None)],
    )
    newcomers_df = run(spark, tmp_path, "burst_newcomers", ratings=ratings).filter(
        f"day = '{day}'"
    )
    assert_rows_equal(
        newcomers_df,
        [(film_id, day, 20, 0.95, 5.0, 1.0) for film_id in ("edge", "forgotten")],
    )


def test_revision_requires_later_timestamp_and_latest_rating_is_used(spark, tmp_path):
    ratings = [
        make_rating("a", "10", "2.5", at(2020, 1, 1)),
        make_rating("a", "10", "5", at(2020, 1, 2)),
        make_rating("a", "10", "4", at(2020, 1, 4)),
        make_rating("b", "10", "1", at(2020, 1, 1)),
        make_rating("b", "10", "3", at(2020, 1, 1)),
        make_rating("b", "12", "2", at(2020, 1, 2)),
    ]
    assert_rows_equal(
        run(spark, tmp_path, "rating_revisions", ratings=ratings), [(2, 4, 1, 3.0)]
    )
    merged_df = run(
        spark, tmp_path, "merged_film_ratings", films=FILMS, ratings=ratings
    )
    assert_rows_equal(merged_df, [("007", 3, 6, 2, 3.0)])


def test_feed_health_at_late_and_early_arrival_boundaries(spark, tmp_path):
    def make_delivery(day: int, user_id: str | None, event_time: str) -> dict:
        return make_rating(user_id, "f", "4", event_time) | {
            "received_at": datetime(2025, 1, day, tzinfo=UTC)
        }

    feed = [
        make_delivery(2, "a", at(2025, 1, 2, seconds))
        for seconds in (-3601, -3600, 0, 1)
    ]
    feed += [
        make_delivery(2, None, at(2025, 1, 1)),
        make_delivery(3, "a", at(2025, 1, 2)),
    ]
    expected = [
        (date(2025, 1, 2), 5, 1, 1, 1, 3601, 0),
        (date(2025, 1, 3), 1, 0, 1, 0, SECONDS_PER_DAY, 1),
    ]
    assert_rows_equal(run(spark, tmp_path, "feed_health", rating_feed=feed), expected)


def test_catalog_history_breaks_timestamp_ties_by_change_id(spark, tmp_path):
    def make_change(
        change_id: int, day: int, film_id: str | None, title: str | None
    ) -> dict:
        metadata = {
            "change_id": change_id,
            "changed_at": datetime(2025, 1, day, tzinfo=UTC),
        }
        return metadata | {"is_delete": title is None, "id": film_id, "title": title}

    changes = [
        make_change(3, 2, "f", None),
        make_change(2, 2, "f", "B"),
        make_change(1, 5, None, "X"),
    ]
    changes += [make_change(9, 1, "f", "A")] * 2
    history_df = run(spark, tmp_path, "catalog_history", film_changes=changes).drop(
        "release_date", "genres"
    )
    first_ts = datetime(2025, 1, 1)
    second_ts = datetime(2025, 1, 2)
    expected = [
        ("f", 1, 9, first_ts, second_ts, False, "A"),
        ("f", 2, 2, second_ts, second_ts, False, "B"),
        ("f", 3, 3, second_ts, None, True, None),
    ]
    assert_rows_equal(history_df, expected)
