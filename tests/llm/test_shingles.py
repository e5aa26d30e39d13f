"""Test that shingling a block of texts gives the same result regardless of chunk size."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from reelmill.llm import jaccard, shingles
from reelmill.llm.arrays import unique_with_inverse, to_python_strings
from reelmill.llm.shingles import SimilarityConfig, compute_shingle_sets
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from tests.llm.near_copies import mutated_texts, reference_shingles

TEXTS = [*EDGE_CASE_TEXTS, *mutated_texts(60), None, generate_text(9, 2000)]


@pytest.mark.parametrize("size", [0, 1, 255, 256, 65_535, 65_536])
@pytest.mark.parametrize("spread", [3, 1 << 64])
def test_unique_with_inverse_matches_numpy(size, spread):
    values = np.random.default_rng(size).integers(spread, size=size, dtype=np.uint64)
    assert all(
        map(
            np.array_equal,
            unique_with_inverse(values),
            np.unique(values, return_inverse=True),
        )
    )


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string(), pa.large_binary()])
def test_to_python_strings_matches_to_pylist(kind):
    texts = pa.array(TEXTS).cast(kind)[1:]
    assert to_python_strings(texts) == texts.to_pylist()


@pytest.mark.parametrize("at_once", [1, 700])
def test_signatures_are_independent_of_chunk_size(monkeypatch, at_once):
    batch = pa.record_batch({"node": range(len(TEXTS)), "text": TEXTS})
    shingle_counts = jaccard._count_shingles(batch, 5)[1]
    expected = jaccard._compute_signatures(batch, shingle_counts, SimilarityConfig())
    assert expected["size"].to_pylist() == [
        len(reference_shingles(text, 5)) for text in TEXTS
    ]
    monkeypatch.setattr(shingles, "BYTES_AT_ONCE", at_once)
    monkeypatch.setattr(jaccard, "SHINGLES_AT_ONCE", at_once)
    assert (
        jaccard._compute_signatures(batch, shingle_counts, SimilarityConfig())
        == expected
    )


def test_empty_input_produces_no_shingle_sets():
    assert [
        array.tolist() for array in compute_shingle_sets(pa.array([], pa.string()), 5)
    ] == [[], [0]]


def test_peak_memory_is_small_multiple_of_input_size():
    texts = pa.array([generate_text(1, 1000)] * 600)
    tracemalloc.start()
    compute_shingle_sets(texts, 5)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 4 * texts.nbytes
