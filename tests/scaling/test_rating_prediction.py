from reelmill.models.tastes import RatingModel
from tests.shuffling import generate_random_ratings, capture_shuffles


def test_training_shuffle_rows_scale_with_users_not_ratings(
    spark, without_broadcasts, tmp_path
):
    ratings = generate_random_ratings(spark, users=2000, films=100, each=10)
    shuffles = capture_shuffles(
        lambda: RatingModel.train(ratings, str(tmp_path), iterations=1)
    )
    assert 0 < sum(shuffle.rows for shuffle in shuffles) < 2 * 2000
