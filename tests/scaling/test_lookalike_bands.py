from reelmill.audience.lookalikes import lookalike_raters
from tests.shuffling import generate_random_ratings, capture_shuffles


def test_minhash_signatures_are_not_shuffled(spark):
    shuffles = capture_shuffles(
        lambda: lookalike_raters(
            generate_random_ratings(spark, users=300, films=900, each=30)
        )
    )
    assert (
        max(shuffle.size / shuffle.rows for shuffle in shuffles if shuffle.rows) < 300
    )
