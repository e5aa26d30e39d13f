"""Test the five reports on small datasets with hand-computed expected results."""

import pytest

from reelmill.plans.report_job import build_reports
from reelmill.reports import genres, queries, titles
from reelmill.reports.ratings import rating_summary, top_rated
from reelmill.sources.columns import MissingColumnsError
from tests.building import make_genre_cell, make_ratings_df, make_string_df
from tests.comparing import assert_rows_equal, collect_rows


@pytest.fixture
def films(spark):
    rows = [
        ("9", "Alder", "2001-03-04", make_genre_cell("Drama", "Sea Story")),
        ("10", "Birch", "2001-03-04", make_genre_cell("Drama")),
        ("11", "Cedar", "2001-07-08", "[{'id': 3}]"),
        ("11", "Cedar", "2001-07-08", "[{'id': 3}]"),
        ("12", None, "unknown", "[]"),
        ("13", "Alder", None, "junk"),
        (None, "Elm", "2002-01-01"),
    ]
    return make_string_df(spark, ["id", "title", "release_date", "genres"], rows)


@pytest.fixture
def ratings(spark):
    rows = [
        ("1", "9", "4.9"),
        ("2", "9", "5.0"),
        ("1", "10", "4.0"),
        ("2", "10", "5.0"),
    ]
    rows += [("1", "11", "0.5"), (None, "11", "3.5"), ("3", "11", "n/a"), ("1", "12")]
    return make_ratings_df(spark, [*rows, ("1", "99", "5.0")])


def test_distinct_title_count_includes_pairs_with_nulls(films):
    assert collect_rows(titles.distinct_title_count(films)) == [(6,)]


def test_ratings_are_truncated_before_averaging_unless_exact(ratings):
    truncated = [
        ("9", 4.5, 2),
        ("10", 4.5, 2),
        ("11", 1.5, 2),
        ("12", None, 1),
        ("99", 5.0, 1),
    ]
    assert_rows_equal(rating_summary(ratings), truncated)
    exact = [
        ("9", 4.95, 2),
        ("10", 4.5, 2),
        ("11", 2.0, 2),
        ("12", None, 1),
        ("99", 5.0, 1),
    ]
    assert_rows_equal(rating_summary(ratings, exact=True), exact)


def test_rating_count_is_zero_without_user_column(ratings):
    assert {
        row.count_of_ratings for row in rating_summary(ratings.drop("userId")).collect()
    } == {0}


def test_top_rated_breaks_ties_by_numeric_id_and_sorts_unrated_last(films, ratings):
    ranked = top_rated(films, rating_summary(ratings), k=9).collect()
    assert [row.id for row in ranked] == ["9", "10", "11", "11", "12", "13", None]
    assert top_rated(films, rating_summary(ratings)).collect() == ranked[:5]


def test_releases_are_counted_by_raw_date_or_by_year(films):
    by_date = [
        ("2001-03-04", 2),
        ("2001-07-08", 2),
        ("2002-01-01", 0),
        ("unknown", 1),
        (None, 1),
    ]
    assert_rows_equal(titles.releases_by_date(films), by_date)
    assert_rows_equal(titles.releases_by_year(films), [(2001, 4), (2002, 0), (None, 2)])


def test_genre_report_has_one_column_per_genre(films):
    wide_df = genres.genre_counts_wide(films)
    assert wide_df.columns == ["null films", "drama films", "sea story films"]
    assert collect_rows(wide_df) == [(2, 2, 1)]
    selected_df = genres.genre_counts_wide(films, ["Opera", "DRAMA"])
    assert (selected_df.columns, collect_rows(selected_df)) == (
        ["opera films", "drama films"],
        [(0, 2)],
    )


def test_genre_columns_handle_special_characters_and_name_collisions(spark):
    films_df = make_string_df(
        spark,
        ["id", "genres"],
        [("1", make_genre_cell("a.b", "b`c", "it's", "A.B", "id"))],
    )
    wide_df = genres.genre_counts_wide(films_df)
    assert wide_df.columns == ["a.b films", "b`c films", "id films", "it's films"]
    assert collect_rows(wide_df) == [(2, 1, 1, 1)]
    matrix_df = genres.build_genre_matrix(films_df)
    assert [name.partition("_")[0] for name in matrix_df.columns] == [
        "id",
        "A.B",
        "a.b",
        "b`c",
        "id",
        "it's",
    ]
    assert collect_rows(matrix_df) == [("1", 1, 1, 1, 1, 1)]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_genre_matrix_with_colliding_names_round_trips(spark, tmp_path, file_format):
    genre_cell = (
        make_genre_cell("Ballad", "ballad", "ballad", "id", "null", "", "Farce")[:-1]
        + ", {'id': 9}]"
    )
    matrix_df = genres.build_genre_matrix(
        make_string_df(spark, ["id", "genres"], [("1", genre_cell)])
    )
    matrix_df.write.format(file_format).save(str(tmp_path / "matrix"))
    stored = (
        spark.read.format(file_format).load(str(tmp_path / "matrix")).first().asDict()
    )
    assert stored == matrix_df.first().asDict() and len(stored) == 8
    assert (stored["id"], stored["null"], stored["Farce"], stored["id_bf396750"]) == (
        "1",
        1,
        1,
        1,
    )


def test_custom_noun_is_used_in_report_and_column_names(films, ratings):
    reports = build_reports(films, rating_summary(ratings), noun="shows")
    assert reports["count_of_distinct_shows"].columns == ["count_of_distinct_shows"]
    assert reports["shows_per_year"].columns == ["release_date", "shows_released"]
    assert reports["count_of_shows_per_genre"].columns[1] == "drama shows"


def test_genre_matrix_infers_columns_from_data(films):
    matrix_df = genres.build_genre_matrix(films)
    assert matrix_df.columns == ["id", "null", "Drama", "Sea Story"]
    assert_rows_equal(matrix_df, [("9", 0, 1, 1), ("10", 0, 1, 0), ("11", 2, 0, 0)])


def test_reports_fail_fast_and_list_missing_columns(films, ratings):
    with pytest.raises(
        MissingColumnsError, match="ratings lacks required columns: movieId, rating"
    ):
        rating_summary(ratings.drop("rating").withColumnRenamed("movieId", "movieid"))
    with pytest.raises(
        MissingColumnsError, match="catalog lacks required columns: title"
    ):
        top_rated(films.drop("title"), rating_summary(ratings))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_rated_prunes_columns_and_avoids_global_sort(spark, small_dir):
    plan = get_executed_plan(queries.top_rated(spark, small_dir))
    assert "ReadSchema: struct<id:string,title:string>" in plan
    assert "ReadSchema: struct<userId:string,movieId:string,rating:string>" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query", [queries.rating_summary, queries.genre_counts, queries.genre_matrix]
)
def test_summaries_use_partial_aggregation_and_one_shuffle(spark, small_dir, query):
    plan = get_executed_plan(query(spark, small_dir))
    assert (
        plan.count("Exchange") == 1
        and "partial_count" in plan
        and "SortAggregate" not in plan
    )
