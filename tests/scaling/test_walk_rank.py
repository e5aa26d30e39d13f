from reelmill.audience.influence import walk_rank
from tests.shuffling import generate_random_ratings, capture_shuffles


def test_iteration_shuffle_rows_do_not_grow_with_partition_count(
    spark, without_broadcasts, setting
):
    ratings = generate_random_ratings(spark, users=2000, films=100, each=10)
    with setting("spark.sql.shuffle.partitions", "16"):
        shuffles = capture_shuffles(lambda: walk_rank(ratings, iterations=1))
    iteration_shuffles = [
        shuffle for shuffle in shuffles if shuffle.columns != {"userId", "movieId"}
    ]
    assert 0 < sum(shuffle.rows for shuffle in iteration_shuffles) < 2000
