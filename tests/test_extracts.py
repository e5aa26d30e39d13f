"""Tests that compare the sampled extract for trial runs with a plain Python reference."""

import json
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from reelmill.command import main
from reelmill.plans import queries
from reelmill.plans.extracts import (
    CATALOG_FOLDER,
    RATINGS_FOLDER,
    is_sampled,
    write_extract,
)
from reelmill.sources import tables
from reelmill.sources.columns import MissingColumnsError
from reelmill.sources.csv_files import LOSSLESS_CSV_OPTIONS, read_catalog, read_ratings
from tests.building import make_films_df, make_ratings_df, make_string_df
from tests.comparing import assert_rows_equal


def read_csv_rows(data_dir: str, table_name: str) -> list[dict]:
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return [{column: value or None for column, value in row.items()} for row in rows]


def cut(data_dir: str, users: set[str]) -> tuple[list[dict], list[dict]]:
    ratings = [
        row for row in read_csv_rows(data_dir, "ratings") if row["userId"] in users
    ]
    rated_film_ids = {row["movieId"] for row in ratings} - {None}
    return [
        row for row in read_csv_rows(data_dir, "films") if row["id"] in rated_film_ids
    ], ratings


def test_samples_ten_percent_of_users_with_all_their_ratings_and_films(
    spark, medium_dir
):
    extract_df = queries.small_input_extract(spark, medium_dir)
    users = {row.userId for row in extract_df.filter("source = 'ratings'").collect()}
    films, ratings = cut(medium_dir, users - {None})
    assert extract_df.columns == [
        "source",
        "film_id",
        "title",
        "userId",
        "rating",
        "timestamp",
    ]
    assert_rows_equal(
        extract_df,
        [("catalog", row["id"], row["title"], None, None, None) for row in films]
        + [
            ("ratings", r["movieId"], None, r["userId"], r["rating"], r["timestamp"])
            for r in ratings
        ],
    )
    rating_counts = Counter(
        row["userId"] for row in read_csv_rows(medium_dir, "ratings")
    )
    for min_ratings in (1, 20):
        eligible_users = {
            user
            for user, count in rating_counts.items()
            if user and count >= min_ratings
        }
        assert abs(len(users & eligible_users) - len(eligible_users) / 10) <= math.sqrt(
            len(eligible_users)
        )


def test_edge_case_rows_round_trip_and_rerun_overwrites_output(
    spark, odd_dir, tmp_path, without_broadcasts
):
    inputs = tables.films(spark, odd_dir), tables.ratings(spark, odd_dir)
    all_users = {row["userId"] for row in read_csv_rows(odd_dir, "ratings")} - {None}
    for fraction, users in ((1, all_users), (0, set())):
        write_extract(*inputs, str(tmp_path), fraction)
        films, ratings = cut(odd_dir, users)
        assert_rows_equal(
            read_catalog(spark, tmp_path / CATALOG_FOLDER, LOSSLESS_CSV_OPTIONS),
            map(dict.values, films),
        )
        assert_rows_equal(
            read_ratings(spark, tmp_path / RATINGS_FOLDER, LOSSLESS_CSV_OPTIONS),
            map(dict.values, ratings),
        )


def test_preserves_special_characters_in_values_and_column_names(spark, tmp_path):
    cells = [
        " ",
        "#1",
        '"',
        '""',
        'a"",b',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\r",
        "\n",
        "\t7 ",
        "🎬",
    ]
    film_rows = [(cell,) * 6 for cell in cells]
    rating_rows = [(cell,) * 4 for cell in cells]
    columns = ["title", "id", "release_date", "genres", "row", "a.b"]
    inputs = make_string_df(spark, columns, film_rows), make_ratings_df(
        spark, rating_rows
    )
    films, ratings = write_extract(*inputs, str(tmp_path), share=1)
    assert films.columns == columns
    assert_rows_equal(films, film_rows)
    assert_rows_equal(ratings, rating_rows)


def test_sampling_depends_only_on_id_fraction_and_seed(spark):
    def sample_user_ids(num_users: int, fraction: float, seed: int = 0) -> set[int]:
        users_df = spark.range(num_users).selectExpr(
            "id", "cast(id AS string) AS userId"
        )
        return {
            row.id
            for row in users_df.filter(is_sampled("userId", fraction, seed)).collect()
        }

    sampled_ids = sample_user_ids(2000, 0.1)
    assert sampled_ids == {user for user in sample_user_ids(5000, 0.1) if user < 2000}
    assert sampled_ids < sample_user_ids(2000, 0.2)
    assert len(sampled_ids & sample_user_ids(2000, 0.1, seed=1)) < len(sampled_ids) / 4


def test_invalid_input_writes_nothing(spark, tmp_path):
    films = make_films_df(spark, [{"id": "1"}])
    ratings = make_ratings_df(spark, [("1", "1", "4", "5")])
    with pytest.raises(MissingColumnsError, match="genres"):
        write_extract(films.drop("genres"), ratings, str(tmp_path))
    with pytest.raises(ValueError, match="share"):
        write_extract(films, ratings, str(tmp_path), share=10)
    assert not list(tmp_path.iterdir())


def test_report_job_runs_on_extract(spark, tmp_path):
    catalog_path = tmp_path / "catalog.csv"
    ratings_path = tmp_path / "ratings.csv"
    catalog_path.write_text(
        "id,title,release_date,genres\n1,Alder,2001-03-04,[]\n2,Birch,2002-05-06,[]\n"
    )
    ratings_path.write_text("userId,movieId,rating\n7,1,3.5\n8,1,4.0\n,2,5.0\n")
    main(
        ["extract", str(catalog_path), str(ratings_path), str(tmp_path), "--share", "1"]
    )
    extract_paths = str(tmp_path / CATALOG_FOLDER), str(tmp_path / RATINGS_FOLDER)
    main(["reports", *extract_paths, str(tmp_path), "--standard-csv"])
    report_json = "".join(
        file.read_text() for file in (tmp_path / "top_five_rated").glob("*.json")
    )
    expected = {
        "movieId": "1",
        "id": "1",
        "avg_rating": 3.5,
        "title": "Alder",
        "count_of_ratings": 2,
    }
    assert json.loads(report_json) == expected
