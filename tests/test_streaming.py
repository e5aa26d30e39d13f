"""Test the streaming jobs with incremental file input, injected failures and restarts."""

import itertools
import time
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from reelmill.reports.ratings import rating_summary, top_rated
from reelmill.sources import stored
from reelmill.streaming.activity import DailyGenreRatings, RatingSessions, TrendingFilms
from reelmill.streaming.enrich import EnrichedRatings
from reelmill.streaming.ingest import RatingIngest
from reelmill.streaming.job import (
    CHANGES_SCHEMA,
    FEED_SCHEMA,
    RATINGS_SCHEMA,
    read_file_stream,
)
from reelmill.streaming.reports import LiveGenreCounts, LiveRatingSummary, LiveTopRated
from tests.building import make_films_df, make_genre_cell, make_ratings_df
from tests.comparing import assert_rows_equal, collect_rows

START = datetime(2025, 1, 31, 12, tzinfo=UTC)
START_EPOCH_SECONDS = int(START.timestamp())


def make_delivery(user_id, film_id, rating="4", seconds=0, days=0):
    """Build a feed row with event time `seconds` after START and arrival time `days` after START."""
    return (
        0,
        START + timedelta(days=days),
        user_id,
        film_id,
        rating,
        str(START_EPOCH_SECONDS + seconds),
    )


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Provide a runner that processes each batch with a new job instance and returns the last one.

    The final batch is forced to fail after its first write, and again after its last write.
    """
    monkeypatch.setattr(stored, "SMALL_FOLDER_BYTES", 0)
    input_dir = str(tmp_path / "arrivals")
    job_dir = str(tmp_path / "job")

    def inject_failure_after(patch, target, method_name):
        def call_then_fail(*args):
            original(*args)
            raise RuntimeError("stopped on purpose")

        original = getattr(target, method_name)
        patch.setattr(target, method_name, call_then_fail)

    def run_batches(job_class, batches, *job_args, schema=FEED_SCHEMA):
        def run_job(*failure_points):
            job = job_class(spark, job_dir, *job_args)
            with pytest.MonkeyPatch.context() as patch:
                for target, method_name in failure_points:
                    inject_failure_after(patch, target, method_name)
                job.catch_up(read_file_stream(spark, input_dir, schema))
            return job

        for batch_id, rows in enumerate(batches):
            if batch_id > 0:
                run_job()
            spark.createDataFrame(rows, schema).coalesce(1).write.mode(
                "append"
            ).parquet(input_dir)
        write_methods = [
            (stored.MergeTable, "apply"),
            (stored.DatePartitionedLog, "append"),
        ]
        for failure_points in (write_methods, [(job_class, "absorb")]):
            with pytest.raises(Exception, match="stopped on purpose"):
                run_job(*failure_points)
        return run_job()

    return run_batches


def test_rating_summary_counts_each_row_exactly_once(spark, tmp_path, feed):
    batches = [
        [make_delivery("u", "f", "4.9"), make_delivery(None, None, "1")],
        [make_delivery("u", "f", "3")],
    ]
    job = feed(LiveRatingSummary, batches)
    assert_rows_equal(job.read(), [("f", 3.5, 2), (None, 1.0, 0)])

    input_dir = str(tmp_path / "arrivals")
    spark.createDataFrame([make_delivery("u", "f", "5")], FEED_SCHEMA).write.parquet(
        input_dir, "append"
    )
    resumed_df = job.catch_up(read_file_stream(spark, input_dir, FEED_SCHEMA))
    assert_rows_equal(resumed_df, [("f", 4.0, 3), (None, 1.0, 0)])


def test_running_job_processes_new_csv_files(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    job = LiveRatingSummary(spark, str(tmp_path / "job"))
    stream_df = read_file_stream(
        spark, str(input_dir), RATINGS_SCHEMA, "csv", header="true"
    )
    query = job.start(stream_df, interval="100 milliseconds")
    try:
        for count, (rating, average) in enumerate([("4.5", 4.0), ("1.0", 2.5)], 1):
            staging_file = tmp_path / f"{count}.csv"
            staging_file.write_text(
                f"userId,movieId,rating,timestamp\n1,007,{rating},0\n"
            )
            staging_file.rename(input_dir / staging_file.name)
            deadline = time.monotonic() + 60
            while not job.report.has(count - 1) and time.monotonic() < deadline:
                query.processAllAvailable()
            assert collect_rows(job.read()) == [("007", average, count)]
    finally:
        query.stop()


def test_top_rated_reranks_on_rating_drop_and_reads_history_once(spark, feed):
    films_df = make_films_df(spark, [{"id": "1"}, {"id": "2"}])
    history_df = make_ratings_df(spark, [("u", "1", "5"), ("u", "2", "4")])
    job = feed(
        LiveTopRated,
        [[make_delivery("v", "1", "4")], [make_delivery("w", "1", "1")]],
        films_df,
        history_df,
        1,
    )
    unreadable_df = history_df.filter("raise_error(userId) IS NULL")
    restarted_job = LiveTopRated(spark, job.path, films_df, unreadable_df, 1)
    assert collect_rows(restarted_job.read()) == [("2", "2", 4.0, None, 1)]


def test_top_rated_candidate_buffer_is_refilled_only_when_exhausted(
    spark, tmp_path, monkeypatch
):
    films_df = make_films_df(
        spark, [{"id": str(n)} for n in range(8)] + [{"id": "1"}, {}]
    )
    ratings = [("u", str(n), str(5 - n // 2)) for n in range(7)]
    job = LiveTopRated(
        spark,
        str(tmp_path),
        films_df,
        make_ratings_df(spark, ratings),
        k=2,
        reserve_size=4,
    )
    rating_counts_at_refill = []
    original_refill = job._refilled
    monkeypatch.setattr(
        job,
        "_refilled",
        lambda: rating_counts_at_refill.append(len(ratings)) or original_refill(),
    )
    for batch_id, new_ratings in enumerate(
        [[("7", "5")], [("0", "1")], [("1", "1"), ("7", "1")], [("x", "5")]]
    ):
        batch = [("v", film_id, rating) for film_id, rating in new_ratings]
        ratings += batch
        job.absorb(batch_id, make_ratings_df(spark, batch))
        assert collect_rows(job.read()) == collect_rows(
            top_rated(films_df, rating_summary(make_ratings_df(spark, ratings)), 2)
        )
    assert rating_counts_at_refill == [11]


@pytest.mark.parametrize("job_class", [RatingIngest, TrendingFilms])
def test_small_batch_reads_only_nearby_date_partitions(
    spark, tmp_path, monkeypatch, job_class
):
    def make_batch(days):
        rows = [
            make_delivery(f"u{day}", "f", seconds=day * 86_400, days=day)
            for day in days
        ]
        return spark.createDataFrame(rows, FEED_SCHEMA)

    job = job_class(spark, str(tmp_path))
    original_read = stored.DatePartitionedLog.read
    row_counts = []
    job.absorb(0, make_batch(range(-28, 1)))

    def read_spy(log, dates):
        df = original_read(log, dates)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(stored.DatePartitionedLog, "read", read_spy)
    job.absorb(1, make_batch([0]))
    assert 0 < max(row_counts) <= 8


def count_scanned_rows(df) -> int:
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(n).metrics().apply("numOutputRows").value()
        for n in range(leaves.size())
    )


def test_point_lookup_scan_stays_bounded_as_table_grows(
    spark, tmp_path, setting, monkeypatch
):
    keys = [str(n) for n in (*range(1000, 1020), *range(9980, 10_000))]
    keys_df = spark.createDataFrame(
        [(key,) for key in [*keys, "absent", None]], "id string"
    )
    rows_scanned = []
    for size in (200_000, 2_000_000):
        table = stored.KeyedTable(spark, str(tmp_path / str(size)), "id string", "id")
        table.apply("all", spark.range(size).select(col("id").cast("string")))
        with setting("spark.sql.adaptive.enabled", "false"):
            matched_df = table.lookup(keys_df)
            assert sorted(row.id for row in matched_df.collect()) == keys
            rows_scanned.append(count_scanned_rows(matched_df))
    assert 0 < rows_scanned[1] <= 2 * rows_scanned[0] < 200_000
    assert table.lookup(keys_df.limit(0)).isEmpty()
    monkeypatch.setattr(stored, "FEW_KEYS", 5)
    assert_rows_equal(table.lookup(keys_df), [(key,) for key in keys])


def test_large_table_lookup_splits_many_keys_across_scans(
    spark, tmp_path, setting, monkeypatch
):
    monkeypatch.setattr(stored, "FEW_KEYS", 7)
    monkeypatch.setattr(stored, "ROW_BYTES", 4)
    table = stored.KeyedTable(spark, str(tmp_path), "id bigint", "id", page_rows=1000)
    table.apply("all", spark.range(500_000))
    with setting("spark.sql.adaptive.enabled", "false"):
        matched_df = table.lookup(spark.range(0, 500_000, 20_000))
        assert sorted(row.id for row in matched_df.collect()) == list(
            range(0, 500_000, 20_000)
        )
        assert count_scanned_rows(matched_df) <= 2 * 25 * 1000


@pytest.mark.parametrize("job_class", [EnrichedRatings, LiveGenreCounts])
def test_batch_scan_stays_bounded_as_state_grows_tenfold(
    spark, tmp_path, setting, monkeypatch, job_class
):
    monkeypatch.setattr(stored, "SMALL_FOLDER_BYTES", 0)
    schema = (
        f"delivery_id bigint, received_at timestamp, movieId string, {CHANGES_SCHEMA}"
    )
    change = (
        None,
        None,
        None,
        1,
        START - timedelta(days=2),
        False,
        "12",
        "New",
        None,
        make_genre_cell("Y"),
    )
    batch_df = spark.createDataFrame([change, (-1, START, "345", *[None] * 7)], schema)
    original_read = stored.MergeTable.read
    rows_scanned = []

    def read_spy(table, narrow=lambda df: df):
        with setting("spark.sql.adaptive.enabled", "false"):
            df = narrow(table._scan(table._live()))
            df.collect()
            rows_scanned[-1] += count_scanned_rows(df)
        return original_read(table, narrow)

    for size in (20_000, 200_000):
        row_id = col("id")
        film_columns = dict.fromkeys(
            ["title", "release_date", "genres"], lit(make_genre_cell("X"))
        )
        films_df = (
            spark.range(size).select(row_id.cast("string")).withColumns(film_columns)
        )
        job = job_class(spark, str(tmp_path / str(size)), films_df)
        history_df = spark.range(size).select(
            row_id,
            timestamp_seconds(START_EPOCH_SECONDS - 60 * row_id),
            (row_id % 500).cast("string"),
        )
        job.absorb(
            0,
            batch_df.limit(0).unionByName(history_df.toDF(*batch_df.columns[:3]), True),
        )
        rows_scanned.append(0)
        with monkeypatch.context() as patch:
            patch.setattr(stored.MergeTable, "read", read_spy)
            job.absorb(1, batch_df)
    assert 0 < rows_scanned[1] <= 2 * rows_scanned[0] < 20_000
    if job_class is EnrichedRatings:
        updated_df = job.read().filter("title = 'New'").select("delivery_id")
        assert_rows_equal(
            updated_df, [(minutes,) for minutes in range(12, 2 * 24 * 60, 500)]
        )
    else:
        assert_rows_equal(job.read(), [("X", size - 1), ("Y", 1)])


def test_genre_counts_retract_superseded_rows(spark, feed):
    def make_change(change_id, day, film_id, *genres):
        return (
            change_id,
            datetime(2025, 1, day),
            not genres,
            film_id,
            None,
            None,
            make_genre_cell(*genres),
        )

    films = [
        {"id": film_id, "genres": make_genre_cell(genre)}
        for film_id, genre in ["aX", "aX", "bY", (None, "Z")]
    ]
    batches = [
        [make_change(1, 5, "a", "Z", "W"), make_change(2, 5, "b")],
        [
            make_change(3, 1, "b", "Y"),
            make_change(4, 6, "a", "Z"),
            make_change(5, 1, None, "X"),
        ],
    ]
    job = feed(
        LiveGenreCounts, batches, make_films_df(spark, films), schema=CHANGES_SCHEMA
    )
    assert collect_rows(job.read()) == [("Z", 2)]


def test_ingest_deduplicates_ratings_regardless_of_lateness(feed):
    invalid_row = make_delivery(" ", "f", days=40)
    late_batch = [
        make_delivery("u", "f", days=40),
        make_delivery("u", "f", "4.0", days=40),
        invalid_row,
    ]
    job = feed(RatingIngest, [[make_delivery("u", "f")] * 2, late_batch])
    assert_rows_equal(job.read(), [("u", "f", 4.0, START.replace(tzinfo=None))] * 2)
    assert collect_rows(job.quarantine.read().select("userId", "fault")) == [
        (" ", "no_user")
    ]


def test_deliveries_over_one_day_late_are_quarantined(spark, feed):
    films_df = make_films_df(
        spark, [{"id": "f", "genres": make_genre_cell("X", "Y", "X")}]
    )
    batches = [
        [make_delivery("u", "f", "2"), make_delivery("u", "unknown")],
        [
            make_delivery("u", "f", "3", days=1),
            make_delivery("late", "f", seconds=-1, days=1),
        ],
    ]
    job = feed(DailyGenreRatings, batches, films_df)
    day = START.date()
    assert_rows_equal(
        job.read(), [(day, "X", 2, 2.5), (day, "Y", 2, 2.5), (day, None, 1, 4.0)]
    )
    assert collect_rows(job.untimely.read().select("userId")) == [("late",)]


def test_trending_counts_distinct_raters_per_window(feed):
    events = [
        ("u", "a", 0),
        ("v", "b", 0),
        ("u", "a", 1),
        ("w", "b", 2),
        ("x", "a", 9),
        ("y", "a", -1),
    ]
    deliveries = [
        make_delivery(user_id, film_id, days=days) for user_id, film_id, days in events
    ]
    job = feed(TrendingFilms, [deliveries[:2], deliveries[2:]], 1, 3)
    expected = []
    for window_end in range(-1, 12):
        window_pairs = {
            (film_id, user_id)
            for user_id, film_id, day in events
            if window_end - 3 < day <= window_end
        }
        counts = [
            (-len(list(g)), f)
            for f, g in itertools.groupby(sorted(window_pairs), lambda pair: pair[0])
        ]
        day = date(2025, 1, 31) + timedelta(days=window_end)
        expected += [(day, 1, film_id, -count) for count, film_id in sorted(counts)[:1]]
    assert_rows_equal(job.read(), expected)


def test_late_rating_merges_two_sessions(feed):
    initial_batch = [
        make_delivery("u", "f", "2"),
        make_delivery("u", "f", "n/a", 3600),
        make_delivery("u", "f", "5", 5401),
    ]
    job = feed(
        RatingSessions, [initial_batch, [make_delivery("u", "f", "3", 1800, days=20)]]
    )
    first_ts, second_ts, third_ts = (
        START.replace(tzinfo=None) + timedelta(seconds=s) for s in (0, 3600, 5401)
    )
    assert_rows_equal(
        job.read(),
        [("u", first_ts, second_ts, 3, 2.5), ("u", third_ts, third_ts, 1, 5.0)],
    )


def test_late_catalog_change_updates_affected_deliveries(spark, feed):
    def make_rating_event(delivery_id, film_id, day):
        return (delivery_id, START + timedelta(days=day), film_id, *[None] * 7)

    def make_change_event(change_id, film_id, day, title):
        return (
            None,
            None,
            None,
            change_id,
            START + timedelta(days=day),
            title is None,
            film_id,
            title,
            None,
            None,
        )

    films_df = make_films_df(
        spark,
        [{"id": "f"}, {"id": "f", "title": "First"}, {"id": "f", "title": "Other"}],
    )
    batches = [
        [
            make_rating_event(1, "f", 0),
            make_rating_event(2, "f", 1),
            make_rating_event(3, "f", 3),
            make_rating_event(4, None, 3),
            make_change_event(7, "f", 3, None),
        ],
        [
            make_change_event(5, "f", 1, "Lost"),
            *[make_change_event(6, "f", 1, "Won")] * 2,
            make_rating_event(5, "f", 2),
            make_rating_event(6, "g", 2),
        ],
    ]
    schema = (
        f"delivery_id bigint, received_at timestamp, movieId string, {CHANGES_SCHEMA}"
    )
    expected = [
        (1, "f", "listed", None, "First"),
        (2, "f", "listed", 6, "Won"),
        (3, "f", "deleted", 7, None),
    ]
    expected += [
        (4, None, "unknown", None, None),
        (5, "f", "listed", 6, "Won"),
        (6, "g", "unknown", None, None),
    ]
    assert_rows_equal(
        feed(EnrichedRatings, batches, films_df, schema=schema).read().drop("genres"),
        expected,
    )
