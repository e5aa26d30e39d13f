from reelmill.models.recommendations import recommend_films
from tests.building import make_films_df, make_genre_cell
from tests.shuffling import generate_random_ratings, capture_shuffles


def test_candidate_films_are_not_shuffled(spark):
    films = make_films_df(
        spark,
        [{"id": str(n), "genres": make_genre_cell(f"g{n % 3}")} for n in range(200)],
    )
    ratings = generate_random_ratings(spark, users=1000, films=200, each=3)
    shuffles = capture_shuffles(lambda: recommend_films(films, ratings))
    assert max(shuffle.rows for shuffle in shuffles) <= ratings.count()
