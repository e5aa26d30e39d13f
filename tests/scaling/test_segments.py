from reelmill.models.segments import segment_raters
from reelmill.operators import sizing
from tests.building import make_films_df, make_genre_cell
from tests.shuffling import generate_random_ratings, capture_shuffles


def test_partition_count_scales_with_rating_count(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500, raising=False)
    films = make_films_df(
        spark,
        [{"id": str(n), "genres": make_genre_cell(f"g{n % 7}")} for n in range(200)],
    )
    ratings = generate_random_ratings(spark, users=500, films=200, each=12)
    shuffles = capture_shuffles(lambda: segment_raters(films, ratings))
    assert max(shuffle.rows / shuffle.partitions for shuffle in shuffles) <= 500
