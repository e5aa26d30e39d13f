"""Word shingle sets and the exact Jaccard similarity test between them."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from reelmill.llm.arrays import (
    BATCH_BYTES,
    balanced_batches,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from reelmill.llm.words import NOT_WHITE_SPACE, split_words, window_hashes

ColumnOrArray = Column | np.ndarray

# Word splitting takes 20x the memory of the input text, while the shingle sets take only about 1x.
BYTES_AT_ONCE = 512 << 10


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their `shingle_words`-grams is at least `threshold`.

    `tile_members` and `block_bytes` limit memory use per task and do not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    tile_members: int = 512
    block_bytes: int = BATCH_BYTES

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so that comparisons use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def reached(
        self,
        overlap: ColumnOrArray,
        left_size: ColumnOrArray,
        right_size: ColumnOrArray,
    ) -> ColumnOrArray:
        numerator, denominator = self.ratio
        return overlap * denominator >= (left_size + right_size - overlap) * numerator


def _compute_shingles_and_counts(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, NOT_WHITE_SPACE)
    hashes = words.hashes()
    text_indices = words.owners()
    shingles = np.zeros(len(hashes), np.uint64)
    starts = np.flatnonzero(words.remaining() >= width)
    shingles[starts] = window_hashes(hashes, starts, width)
    for size in range(1, width):
        short_text_starts = words.offsets[:-1][words.counts == size]
        shingles[short_text_starts] = window_hashes(hashes, short_text_starts, size)
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    valid_indices = concat_ranges(words.offsets[:-1], counts)
    shingles = shingles[valid_indices]
    text_indices = text_indices[valid_indices]
    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = (shingles[1:] != shingles[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return shingles[is_first_occurrence], segment_sums(is_first_occurrence, offsets)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array, with per-text offsets."""
    batch_results = (
        _compute_shingles_and_counts(batch, width)
        for batch in balanced_batches(texts, BYTES_AT_ONCE)
    )
    sets, sizes = zip((np.empty(0, np.uint64), np.empty(0, np.int64)), *batch_results)
    return np.concatenate(sets), lengths_to_offsets(np.concatenate(sizes))


def overlap_of(one: np.ndarray, other: np.ndarray) -> int:
    """Return the intersection size of two sorted sets. `other` must not be empty."""
    return np.count_nonzero(other.take(np.searchsorted(other, one), mode="clip") == one)
