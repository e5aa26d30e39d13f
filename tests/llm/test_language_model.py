import math
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.errors import AnalysisException

from reelmill.llm import counting, queries
from reelmill.llm.language_model import (
    BackoffModel,
    backoff_scores,
    count_ngrams,
    score_texts,
)
from reelmill.sources.tables import table
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    add_conflicting_columns,
)
from tests.shuffling import capture_shuffles


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_scores(rows, corpus, order: int):
    self_count, corpus = int(corpus is None), [
        tokenize_words(text) for _, text in corpus or rows
    ]
    counts = Counter(
        w[i : i + n]
        for w in corpus
        for n in range(1, order + 1)
        for i in range(len(w) - n + 1)
    )
    corpus_size = sum(map(len, corpus))

    def score(ngram) -> float:
        adjusted_count = counts[ngram] - self_count
        if len(ngram) == 1:
            return (adjusted_count + 1) / (corpus_size - self_count + 1)
        return (
            adjusted_count / (counts[ngram[:-1]] - self_count)
            if adjusted_count
            else 0.4 * score(ngram[1:])
        )

    for doc_id, text in rows:
        words = tokenize_words(text)
        ngrams = [words[max(0, end - order) : end] for end in range(1, len(words) + 1)]
        log10_score = float(sum(math.log10(score(ngram)) for ngram in ngrams))
        oov_count = sum(counts[(word,)] == self_count for word in words)
        backoff_count = sum(
            len(ngram) > 1 and counts[ngram] == self_count for ngram in ngrams
        )
        perplexity = 10 ** (-log10_score / len(words)) if words else None
        yield doc_id, len(words), oov_count, backoff_count, log10_score, perplexity


def test_score_matches_hand_computed_value(spark):
    scored = backoff_scores(
        make_docs_df(spark, [(1, "a b d")]), make_docs_df(spark, [(0, "A b c. a c")])
    ).first()
    assert 10**scored.log10_score == pytest.approx((3 / 6) * (1 / 2) * (0.4 * 0.4 / 6))


@pytest.mark.parametrize(
    "order, against_other_texts, team_size",
    [(1, False, 4096), (3, False, 5), (4, True, 4096)],
)
def test_handles_edge_cases_across_blocks_and_shards(
    spark, monkeypatch, order, against_other_texts, team_size
):
    monkeypatch.setattr(counting, "TEXT_BYTES_PER_SHARD", 30_000)
    monkeypatch.setattr(counting, "BLOCKS_PER_TEAM", team_size)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 80, "a b c") for seed in range(30)),
        "the " * 70_000,
    ]
    rows = [*enumerate(texts), (None, texts[12]), (12, texts[12]), (12, "other")]
    corpus = (
        [(0, generate_text(99, 3000, "a b c")), (1, None)]
        if against_other_texts
        else None
    )
    docs = add_conflicting_columns(make_docs_df(spark, rows), "scored", "block")
    scores = backoff_scores(
        docs, corpus and make_docs_df(spark, corpus), order=order, block_bytes=2000
    )
    assert_rows_equal(scores, brute_force_scores(rows, corpus, order))


def test_ngram_join_avoids_extra_shuffle(spark, monkeypatch):
    monkeypatch.setattr(counting, "TEXT_BYTES_PER_SHARD", 1000)
    monkeypatch.setattr(counting, "GROUPS_PER_TASK", 1, raising=False)
    texts = [None, "", *(generate_text(seed, 80, "a b c") for seed in range(40))]
    rows = [*enumerate(texts), (None, texts[5]), (5, texts[5]), (5, "other")]
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    scores = []
    cached_before = set(get_cached_rdds())
    shuffles = capture_shuffles(
        lambda: scores.append(
            backoff_scores(make_docs_df(spark, rows), block_bytes=2000)
        )
    )
    assert_rows_equal(scores[0], brute_force_scores(rows, None, 3))
    assert not any("keys" in shuffle.columns for shuffle in shuffles)
    count_table_shuffles = [shuffle for shuffle in shuffles if "key" in shuffle.columns]
    assert len(count_table_shuffles) == 5 and all(
        shuffle.partitions > 4 for shuffle in count_table_shuffles
    )
    assert set(get_cached_rdds()) <= cached_before


def test_self_scoring_when_count_tables_need_more_shards_than_texts(spark, monkeypatch):
    monkeypatch.setattr(counting, "TABLE_ROWS_PER_SHARD", 2)
    rows = [(n, generate_text(n, 60, "a b c")) for n in range(5)]
    assert_rows_equal(
        backoff_scores(make_docs_df(spark, rows), order=2),
        brute_force_scores(rows, None, 2),
    )


def test_saved_model_scores_new_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(counting, "TABLE_ROWS_PER_SHARD", 20)
    texts = [(n, generate_text(n, 60, "a b c")) for n in range(50)]
    corpus, rows = texts[:40], texts[35:]
    path = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        BackoffModel.load(spark, path)
    count_ngrams(make_docs_df(spark, corpus), path, parts=3)
    model = BackoffModel.load(spark, path)
    assert_rows_equal(
        score_texts(make_docs_df(spark, rows), model),
        brute_force_scores(rows, corpus, 3),
    )
    bigram_counts = Counter(
        bigram for _, text in corpus for bigram in pairwise(tokenize_words(text))
    )
    assert_rows_equal(
        model.counts(spark, 2).select("count"),
        [(count,) for count in bigram_counts.values()],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        count_ngrams(make_docs_df(spark, rows), path)


def test_sample_document_perplexities_match_brute_force(spark, small_dir):
    rows = table(spark, small_dir, "documents").select("doc_id", "text").collect()
    assert_rows_equal(
        queries.document_perplexities(spark, small_dir),
        brute_force_scores(rows, None, 3),
    )


def test_handles_empty_input_and_null_text(spark):
    assert backoff_scores(make_docs_df(spark, [])).isEmpty()
    assert_rows_equal(
        backoff_scores(make_docs_df(spark, [(1, None)])), [(1, 0, 0, 0, 0.0, None)]
    )
