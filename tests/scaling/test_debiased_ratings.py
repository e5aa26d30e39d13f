from reelmill.models.offsets import debiased_film_ratings
from tests.shuffling import generate_random_ratings, capture_shuffles


def test_iterations_shuffle_fewer_rows_than_user_count(spark, without_broadcasts):
    ratings = generate_random_ratings(spark, users=4000, films=100, each=5)
    shuffles = capture_shuffles(lambda: debiased_film_ratings(ratings, iterations=2))
    assert 0 < sum(shuffle.rows for shuffle in shuffles) < 4000
