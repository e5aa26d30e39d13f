import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, xxhash64

from reelmill.models import overviews
from tests.shuffling import capture_shuffles

FILMS, WORDS_EACH = 600, 30


@pytest.fixture(scope="module")
def films(spark):
    """Return synthetic films with random-word overviews, including some duplicates."""
    rng = random.Random(1)
    texts = [
        " ".join(f"w{word}" for word in rng.sample(range(400), WORDS_EACH))
        for _ in range(FILMS)
    ]
    texts[:20] = [texts[0]] * 20
    return spark.createDataFrame(
        [(f"f{n}", text) for n, text in enumerate(texts)], ["id", "overview"]
    )


def test_postings_and_vectors_are_not_shuffled_per_query_film(
    films, without_broadcasts
):
    shuffles = capture_shuffles(lambda: overviews.similar_overviews(films))
    assert sum(shuffle.size for shuffle in shuffles) < 15_000 * FILMS


def test_batched_candidate_retrieval_and_reranking_match_brute_force(
    films, monkeypatch, setting
):
    monkeypatch.setattr(overviews, "FILMS_PER_CREW", 100)
    monkeypatch.setattr(overviews, "POSTINGS_PER_SLICE", 2_000)
    monkeypatch.setattr(overviews, "POSTINGS_PER_BLOCK", 4)
    monkeypatch.setattr(overviews, "COMPARED_AT_ONCE", 500)
    budget, shortlist_size, k = 8, 12, 2
    catalog = overviews._vectorize_catalog(films)
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", "70"):
        shortlists = overviews._shortlists(
            overviews._fetch_postings(catalog, budget), shortlist_size
        )
        actual_pairs = shortlists.select(explode("askers"), "film").collect()
        actual_neighbours = overviews._rerank_candidates(
            catalog, shortlists, k
        ).collect()

    texts = catalog.texts.withColumn("film", xxhash64("id")).orderBy("film").collect()
    matrix = np.zeros(
        (FILMS, len(terms := sorted({term for row in texts for term in row.terms})))
    )
    for i, row in enumerate(texts):
        matrix[i, np.searchsorted(terms, row.terms)] = row.weights
    doc_freqs = (matrix > 0).sum(0)
    expected_pairs = []
    expected_neighbours = []
    for i, (row, vector) in enumerate(zip(texts, matrix)):
        terms_by_freq = sorted(np.flatnonzero(vector), key=doc_freqs.__getitem__)
        query_terms = np.array(terms_by_freq)[
            doc_freqs[terms_by_freq].cumsum() <= overviews.MIN_BUDGET_WORDS * budget
        ]
        scores, cosines = (matrix[:, query_terms] @ vector[query_terms]).round(9), (
            matrix @ vector
        ).round(9)
        candidates = [
            n for n in np.argsort(-scores, kind="stable") if n != i and scores[n]
        ][:shortlist_size]
        expected_pairs += [(row.film, texts[n].film) for n in candidates]
        candidates.sort(key=lambda n: (-cosines[n], texts[n].id))
        expected_neighbours += [
            (row.id, texts[n].id, cosines[n]) for n in candidates[:k]
        ]
    assert len(expected_pairs) == FILMS * shortlist_size and sorted(
        map(tuple, actual_pairs)
    ) == sorted(expected_pairs)
    assert sorted(map(tuple, actual_neighbours)) == sorted(expected_neighbours)


def test_delta_encoding_round_trips_large_term_gaps(spark):
    max_term = overviews.NUM_HASH_BUCKETS - 1
    gap = overviews.DELTA_ESCAPE
    vectors = [
        [0],
        [],
        [max_term],
        [0, gap, 2 * gap - 1, max_term],
        [gap - 1, 3 * gap - 1, 3 * gap],
    ]
    texts = spark.createDataFrame(
        list(zip("abcde", vectors)), "id string, terms array<int>"
    )
    packed = pa.array(
        [
            bytes(row.gaps)
            for row in overviews._pack_vectors(texts).orderBy("id").collect()
        ]
    )
    offsets, terms, _ = overviews._make_unpacker(
        spark.sparkContext.broadcast(np.ones(max_term + 1))
    )(packed)
    assert [part.tolist() for part in np.split(terms, offsets[1:-1])] == vectors
