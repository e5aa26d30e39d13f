"""Test that operators using generated row IDs or range partitioning match brute force after shuffle data loss."""

from reelmill.llm import queries
from reelmill.llm.jaccard import find_similarity_groups
from reelmill.llm.lsh_forest import find_minhash_groups
from reelmill.llm.shingles import SimilarityConfig
from tests.comparing import assert_rows_equal
from tests.llm.corpora import make_docs_df
from tests.llm.near_copies import brute_force_groups, mutated_texts
from tests.llm.test_alignment import brute_force_alignment as brute_force_alignments
from tests.losing import losing_shuffles

ROWS = list(enumerate(mutated_texts(40)))


def test_minhash_groups_after_shuffle_loss(spark):
    with losing_shuffles(spark):
        groups = find_minhash_groups(
            make_docs_df(spark, ROWS), queries.NEAR_DUPLICATE_SIMILARITY
        )
        assert_rows_equal(
            groups.drop("kept"),
            brute_force_groups(ROWS, queries.NEAR_DUPLICATE_SIMILARITY),
        )


def test_exact_groups_after_shuffle_loss(spark):
    with losing_shuffles(spark):
        assert_rows_equal(
            find_similarity_groups(make_docs_df(spark, ROWS)),
            brute_force_groups(ROWS, SimilarityConfig()),
        )


def test_alignments_after_shuffle_loss(spark, without_broadcasts):
    with losing_shuffles(spark):
        assert_rows_equal(
            queries.alignment_digests(make_docs_df(spark, ROWS)),
            brute_force_alignments(ROWS),
        )
