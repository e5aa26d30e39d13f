from reelmill.audience.neighbours import liked_film_rules
from tests.shuffling import generate_random_ratings, capture_shuffles


def test_infrequent_triples_are_pruned_before_shuffle(spark):
    ratings = generate_random_ratings(spark, users=600, films=40, each=10)
    shuffles = capture_shuffles(lambda: liked_film_rules(ratings))
    assert (
        shuffles
        and sum(shuffle.rows for shuffle in shuffles if "third" in shuffle.columns)
        < 100
    )
