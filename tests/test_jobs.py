"""Tests for the output that batch jobs write to disk."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from reelmill.command import main
from reelmill.plans import queries, relational, report_job, typed_loads
from reelmill.plans.editions import VersionedReports
from reelmill.plans.upserts import (
    CurrentRatings,
    IncrementalRatingSummary,
    StoredCatalog,
)
from reelmill.sources import stored, tables
from reelmill.sources.columns import MissingColumnsError
from reelmill.streaming.job import CHANGES_SCHEMA
from tests.building import make_films_df, make_genre_cell, make_ratings_df
from tests.comparing import assert_rows_equal, collect_rows

CATALOG_CSV = """id,title,release_date,genres
1,Alder,2001-03-04,"[{'id': 1, 'name': 'Drama'}, {'id': 2, 'name': 'Farce'}]"
2,Birch,2001-03-04,"[{'id': 1, 'name': 'Drama'}]"
"""
RATINGS_CSV = "userId,movieId,rating\n1,1,3.4\n2,1,4.5\n3,1,4.0\n1,3,5.0\n"
EXPECTED_REPORTS = {
    "count_of_distinct_films": [{"count_of_distinct_films": 2}],
    "avg_ratings": [
        {"movieId": "1", "avg_rating": 3.67, "count_of_ratings": 3},
        {"movieId": "3", "avg_rating": 5.0, "count_of_ratings": 1},
    ],
    "top_five_rated": [
        {"id": "2", "title": "Birch"},
        {
            "movieId": "1",
            "id": "1",
            "avg_rating": 3.67,
            "title": "Alder",
            "count_of_ratings": 3,
        },
    ],
    "films_per_year": [{"release_date": "2001-03-04", "films_released": 2}],
    "count_of_films_per_genre": [{"drama films": 2, "farce films": 1}],
}


@pytest.fixture
def inputs(tmp_path):
    paths = []
    for name, text in (("catalog", CATALOG_CSV), ("ratings", RATINGS_CSV)):
        (tmp_path / name).mkdir()
        (tmp_path / name / "first.csv").write_text(text)
        paths.append(str(tmp_path / name))
    return paths


def written(output_dir) -> dict[str, list[dict]]:
    def read_json_records(folder):
        lines = [
            line
            for part in folder.glob("part-*")
            for line in part.read_text().splitlines()
        ]
        return [json.loads(line) for line in sorted(lines)]

    return {folder.name: read_json_records(folder) for folder in output_dir.iterdir()}


def test_report_job_overwrites_output_of_interrupted_run(spark, inputs, tmp_path):
    output_dir = tmp_path / "out"
    (output_dir / "avg_ratings" / "_temporary").mkdir(parents=True)
    (output_dir / "avg_ratings" / "part-stale.json").write_text(
        '{"movieId": "stale"}\n'
    )
    report_job.run_report_job(spark, *inputs, str(output_dir))
    assert written(output_dir) == EXPECTED_REPORTS


def test_dry_run_returns_report_sizes_and_writes_nothing(spark, inputs, tmp_path):
    sizes = report_job.run_report_job(
        spark, *inputs, str(tmp_path / "out"), dry_run=True
    )
    assert_rows_equal(
        sizes,
        [(name, len(rows), len(rows[-1])) for name, rows in EXPECTED_REPORTS.items()],
    )
    assert not (tmp_path / "out").exists()


def test_report_job_validates_catalog_then_ratings_before_writing(
    spark, inputs, tmp_path
):
    (tmp_path / "bad.csv").write_text("id,Title\n1,Alder\n")
    invalid_path = str(tmp_path / "bad.csv")
    output_dir = tmp_path / "out"
    with pytest.raises(
        MissingColumnsError, match="^catalog .*: genres, release_date, title$"
    ):
        report_job.run_report_job(spark, invalid_path, invalid_path, str(output_dir))
    with pytest.raises(MissingColumnsError, match="^ratings .*: movieId, rating$"):
        report_job.run_report_job(spark, inputs[0], invalid_path, str(output_dir))
    assert not output_dir.exists()


def test_cli_lists_rejected_files_alongside_reports(spark, inputs, tmp_path):
    (tmp_path / "ratings" / "second.csv").write_text("userId,movieid,rating\n9,1,1.0\n")
    main(["reports", *inputs, str(tmp_path / "out"), "--mixed-headers"])
    outputs = written(tmp_path / "out")
    (rejected,) = outputs.pop("refused_files")
    assert rejected["file_id"].endswith("second.csv") and rejected["missing"] == [
        "movieId"
    ]
    assert outputs == EXPECTED_REPORTS


def test_cli_runs_query_and_does_not_overwrite_output(spark, small_dir, tmp_path):
    command = ["query", "top_rated", small_dir, str(tmp_path / "top")]
    main(command)
    assert spark.read.parquet(str(tmp_path / "top")).count() == 5
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(command)


def test_catalog_load_quarantines_raw_rows_and_overwrites_both_outputs(spark, tmp_path):
    typed_loads.load_catalog(
        make_films_df(spark, [{"id": "5"}, {"id": "old"}]), str(tmp_path)
    )
    films = make_films_df(
        spark, [{"id": "007", "title": " Elm "}] * 2 + [{"id": "x", "title": " Oak "}]
    )
    typed_loads.load_catalog(films, str(tmp_path))
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/typed").select("film_id", "title")
    ) == [(7, "Elm")]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine"), films.filter("id = 'x'").collect()
    )


def test_ratings_load_partitions_by_month_and_quarantines_invalid_and_duplicate_rows(
    spark, tmp_path
):
    typed_loads.load_ratings(
        make_ratings_df(spark, [("1", "1", "4", "0")]), str(tmp_path)
    )
    valid_row = ("1", "1", " 4.5", "1609459199")
    invalid_row = (" ", "1", "n/a", "0")
    typed_loads.load_ratings(
        make_ratings_df(spark, [valid_row] * 3 + [invalid_row] * 2), str(tmp_path)
    )
    assert [folder.name for folder in tmp_path.glob("typed/month=*")] == [
        "month=2020-12-01"
    ]
    loaded_df = spark.read.parquet(f"{tmp_path}/typed").drop("month")
    assert collect_rows(loaded_df) == [
        ("1", "1", 4.5, datetime(2020, 12, 31, 23, 59, 59))
    ]
    expected_quarantine = [(*valid_row, "repeat"), (*invalid_row, "no_user")] * 2
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/quarantine"), expected_quarantine)


@pytest.fixture(params=["small", "large"])
def table_size(request, monkeypatch):
    """Run the test against both the small-table and large-table code paths."""
    if request.param == "large":
        monkeypatch.setattr(stored, "SMALL_FOLDER_BYTES", 0)


def test_small_batches_are_compacted_without_rewriting_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "SMALL_FOLDER_BYTES", 0)
    table = stored.MergeTable(spark, str(tmp_path), "id bigint")
    table.apply("history", spark.range(50_000))
    for batch_id in range(12):
        table.apply(batch_id, spark.range(1, numPartitions=1))
    folders = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(folders) <= 5 and any(folder.endswith("history") for folder in folders)
    assert table.read().count() == 50_012


def test_metadata_lookups_per_batch_stay_constant(spark, tmp_path, monkeypatch):
    table = stored.MergeTable(spark, str(tmp_path), "id bigint")
    read_text = stored.read_text
    lookups = []
    monkeypatch.setattr(stored, "finished_folders", None)
    monkeypatch.setattr(
        stored, "read_text", lambda *args: lookups.append(batch_id) or read_text(*args)
    )
    for batch_id in range(200):
        table.replace(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    assert lookups.count(199) == lookups.count(2) <= 4
    batch_id, reopened = None, stored.MergeTable(spark, str(tmp_path), "id bigint")
    assert (
        collect_rows(reopened.read()) == [(199,)]
        and reopened.has(3)
        and not reopened.has(200)
    )
    assert lookups.count(None) < 30


def test_upsert_keeps_latest_rating_with_out_of_order_batches(
    spark, tmp_path, table_size
):
    current_ratings = CurrentRatings(spark, str(tmp_path))
    batches = [("3", "20"), ("5", "10"), ("3.5", "20"), ("2", "20"), ("n/a", "30")]
    for batch_id, (rating, timestamp) in enumerate(batches):
        current_ratings.merge(
            batch_id, make_ratings_df(spark, [("u", "f", rating, timestamp)])
        )
    superseded_files = [
        part
        for path in current_ratings.table.superseded()
        for part in Path(path).glob("part-*")
    ]
    assert superseded_files
    for part in superseded_files:
        part.unlink()
    assert collect_rows(current_ratings.read()) == [
        ("u", "f", 3.5, datetime(1970, 1, 1, 0, 0, 20))
    ]


def test_late_update_does_not_restore_deleted_row(spark, tmp_path, table_size):
    def make_change_df(change_id, day, film_id, title=None):
        row = (
            change_id,
            datetime(2025, 1, day),
            title is None,
            film_id,
            title,
            None,
            None,
        )
        return spark.createDataFrame([row], CHANGES_SCHEMA)

    catalog = StoredCatalog(spark, str(tmp_path))
    catalog.load(
        make_films_df(
            spark, [{"id": film_id, "title": "first"} for film_id in "aabbcc"] + [{}]
        )
    )
    for change in [
        (1, 9, "a"),
        (2, 1, "a", "late"),
        (4, 5, "b", "higher"),
        (3, 5, "b", "lower"),
    ]:
        catalog.merge(change[0], make_change_df(*change))
    expected = [
        ("b", "higher", 4),
        ("c", "first", None),
        ("c", "first", None),
        (None, None, None),
    ]
    assert_rows_equal(catalog.read().select("id", "title", "change_id"), expected)


def test_failed_refresh_preserves_state_and_retry_is_idempotent(
    spark, tmp_path, table_size
):
    summary = IncrementalRatingSummary(
        spark, str(tmp_path / "state"), str(tmp_path / "out")
    )
    summary.refresh("history", make_ratings_df(spark, [("u", "f", "5")]))
    batch = make_ratings_df(spark, [("u", "f", "2.9")])
    with pytest.raises(Exception, match="stopped"):
        summary.refresh(
            "new", batch.filter("raise_error(concat('stopped', userId)) IS NULL")
        )
    assert collect_rows(summary.totals.read()) == [("f", 5, 1, 1)]
    for _ in range(2):
        summary.refresh("new", batch)
        assert collect_rows(summary.read()) == [("f", 3.5, 2)]


def test_failed_update_preserves_current_version_and_retry_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def fail_publish(*_):
        raise RuntimeError("stopped on purpose")

    reports = VersionedReports(spark, str(tmp_path))
    film = {"id": "1", "title": "", "genres": make_genre_cell("Farce")}
    reports.load(
        make_films_df(spark, [film]), make_ratings_df(spark, [("u", "1", "5")])
    )
    initial_path = reports.current_path()
    changes = [
        (1, datetime(2025, 1, 1), False, "1", "", None, make_genre_cell("Caper"))
    ]
    updates = spark.createDataFrame(changes, CHANGES_SCHEMA), make_ratings_df(
        spark, [("v", "1", "2")]
    )
    with pytest.raises(
        MissingColumnsError, match="catalog changes lacks required columns: genres"
    ):
        reports.update("next", updates[0].drop("genres"), updates[1])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(reports.published, "replace", fail_publish)
        reports.update("next", *updates)
    assert reports.current_path() == initial_path

    for _ in range(2):
        reports.update("next", *updates)
    expected = [
        (2, "1", None, 5.0, 1, -1),
        (2, "1", None, 3.5, 2, 1),
        (3, "1", "", 5.0, 1, -1),
    ]
    expected += [
        (3, "1", "", 3.5, 2, 1),
        (5, "farce", None, None, 1, -1),
        (5, "caper", None, None, 1, 1),
    ]
    assert_rows_equal(reports.changed_rows("next"), expected)
    assert {folder.name for folder in Path(reports.current_path()).iterdir()} == {
        *EXPECTED_REPORTS,
        "changed_rows",
    }


@pytest.mark.parametrize(
    "name, column",
    [
        ("films", "title"),
        ("ratings", "rating"),
        ("film_changes", "genres"),
        ("rating_feed", "movieId"),
    ],
)
def test_change_feed_writes_nothing_when_required_column_is_missing(
    spark, small_dir, tmp_path, monkeypatch, name, column
):
    def read_without_column(session, data_dir, table_name):
        return read_table(session, data_dir, table_name).drop(
            *[column] * (table_name == name)
        )

    read_table = tables.table
    monkeypatch.setattr(tables, "table", read_without_column)
    with pytest.raises(MissingColumnsError, match=column):
        queries.report_change_feed(spark, small_dir, str(tmp_path / "editions"))
    assert not list(tmp_path.iterdir())


def test_relational_load_writes_normalized_tables_and_rerun_overwrites_them(
    spark, tmp_path
):
    def read_output_tables() -> dict[str, list]:
        dfs_by_name = {
            path.name: spark.read.parquet(str(path)) for path in tmp_path.iterdir()
        }
        return {
            name: sorted(collect_rows(df.drop("mentions")))
            for name, df in dfs_by_name.items()
        }

    duplicate_film = {
        "id": "1",
        "title": "Birch",
        "genres": "[{'id': 7, 'name': 'farce'}, {'id': 7, 'name': 'farce'}, {'name': 'No code'}]",
        "production_companies": "[{'name': 'Zed', 'id': 9000000000}, {'name': 'Abe', 'id': 9000000000}]",
    }
    films = [
        duplicate_film,
        duplicate_film,
        {"id": "1", "title": "Alder", "spoken_languages": "{'iso_639_1': 'xx'}"},
    ]
    films += [
        {"id": film_id, "genres": "[{'id': 7, 'name': 'Farce'}]"}
        for film_id in ("2", "3", None)
    ]
    films += [
        {"id": "4", "production_countries": "[{'iso_3166_1': 'QQ', 'name': None}]"}
    ]
    joined_df = relational.load_relational(make_films_df(spark, films), str(tmp_path))
    expected = [
        (n, title, "genre", "7", "Farce")
        for n, title in zip("123", ["Alder", None, None])
    ]
    expected += [
        ("1", "Alder", "company", "9000000000", "Abe"),
        ("1", "Alder", "language", "xx", None),
    ]
    assert_rows_equal(joined_df, [*expected, ("4", None, None, None, None)])
    expected_tables = {
        "films": [("1", "Alder"), ("2", None), ("3", None), ("4", None)],
        "genres": [(7, "Farce")],
        "film_genres": [("1", 7), ("2", 7), ("3", 7)],
        "companies": [(9_000_000_000, "Abe")],
        "film_companies": [("1", 9_000_000_000)],
        "countries": [],
        "film_countries": [],
        "languages": [("xx", None)],
        "film_languages": [("1", "xx")],
    }
    assert read_output_tables() == expected_tables

    new_film = {
        "id": "5",
        "production_countries": "[{'iso_3166_1': 'QQ', 'name': 'Quay'}]",
    }
    rerun_df = relational.load_relational(
        make_films_df(spark, [new_film]), str(tmp_path)
    )
    assert collect_rows(rerun_df) == [("5", None, "country", "QQ", "Quay")]
    rerun_tables = {
        "films": [("5", None)],
        "countries": [("QQ", "Quay")],
        "film_countries": [("5", "QQ")],
    }
    assert read_output_tables() == dict.fromkeys(expected_tables, []) | rerun_tables
