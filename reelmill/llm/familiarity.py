"""Score how well a text's byte n-grams are covered by known languages.

A classifier predicts one of its languages for any input. Byte 4-grams show whether the text resembles
that language at all: each language's vocabulary holds the most frequent n-grams of its sample, while
a foreign script, another language or noise consists mostly of out-of-vocabulary n-grams.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, expr, get, lit

from reelmill.llm.arrays import (
    balanced_slices,
    byte_sizes,
    segment_sums,
    to_byte_buffer,
)
from reelmill.sources.scratch import materialize

BUCKET_BITS = 20
BYTES_AT_ONCE = 256 << 10

# A language's rarest n-grams, up to this fraction of all occurrences, are dropped as typos and foreign words.
NOISE_SHARE = 0.02

# Each language gets one bit of the mask. With more languages than this, bits are shared.
LANGUAGE_BITS = 63

# True for ASCII letters and for every byte of a non-ASCII character.
IS_LETTER_BYTE = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])

_LETTER_OR_ZERO = (np.arange(256) * IS_LETTER_BYTE).astype(np.uint8)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, n-gram hash buckets and per-row offsets for each chunk of texts.

    An n-gram is two lowercased letter bytes plus the byte on each side, with non-letters mapped to zero.
    """
    for row_slice in balanced_slices(byte_sizes(texts), BYTES_AT_ONCE):
        padded = pc.binary_join_element_wise(
            " ", texts[row_slice].cast(pa.string()).fill_null(""), " ", " "
        )
        data, offsets = to_byte_buffer(pc.utf8_lower(padded))
        letters = _LETTER_OR_ZERO.take(data)
        starts = np.flatnonzero(np.logical_and(letters[1:-2], letters[2:-1]))
        hashes = (
            np.ndarray(len(letters) - 3, "<u4", letters, strides=1) * _HASH_MULTIPLIER
        )
        yield row_slice, hashes.take(starts) >> (32 - BUCKET_BITS), np.searchsorted(
            starts, offsets
        )


def _count_bucket_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, buckets, offsets in _hash_ngrams(batch["text"]):
            row_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            packed_keys = np.sort(row_indices << BUCKET_BITS | buckets)
            row_indices, buckets = np.divmod(
                packed_keys[np.diff(packed_keys, prepend=-1) > 0], 1 << BUCKET_BITS
            )
            yield pa.record_batch(
                {
                    "label": batch["label"][row_slice].take(row_indices),
                    "bucket": buckets,
                }
            )


def build_ngram_language_masks(sample: DataFrame) -> np.ndarray:
    """Build a lookup table from n-gram bucket to language bitmask, given rows of `label` and `text`.

    Each n-gram is counted once per text (document frequency), so a long text can't outweigh the others.
    """
    doc_buckets_df = sample.mapInArrow(
        _count_bucket_documents, "label int, bucket bigint"
    )
    doc_freq_df = materialize(
        doc_buckets_df.groupBy("label", "bucket").agg(count("*").alias("texts"))
    )
    # Safe to collect: each language has at most as many histogram rows as it has texts in the sample.
    histogram = sorted(
        doc_freq_df.groupBy("label", "texts").agg(F.sum("texts")).collect()
    )
    min_doc_freqs = {}
    for label, rows in groupby(histogram, lambda row: row.label):
        _, doc_freqs, occurrences = np.transpose(list(rows))
        min_doc_freqs[label] = int(
            doc_freqs[np.cumsum(occurrences) > NOISE_SHARE * occurrences.sum()][0]
        )
    thresholds = lit(
        [
            min_doc_freqs.get(label, 1)
            for label in range(max(min_doc_freqs, default=0) + 1)
        ]
    )
    frequent_df = doc_freq_df.filter(col("texts") >= get(thresholds, "label"))
    language_bit = expr(f"shiftleft(1L, label % {LANGUAGE_BITS})")
    buckets, masks = (
        c.to_numpy()
        for c in frequent_df.groupBy("bucket")
        .agg(bit_or(language_bit))
        .toArrow()
        .columns
    )
    bucket_masks = np.zeros(1 << BUCKET_BITS, np.min_scalar_type(masks.max(initial=0)))
    bucket_masks[buckets] = masks
    return bucket_masks


def familiarity(
    bucket_masks: np.ndarray, texts: pa.Array, is_in_language: np.ndarray
) -> np.ndarray:
    """Return the fraction of each text's n-grams found in any of its languages, or 1 if it has no n-grams."""
    language_bits = 1 << np.arange(is_in_language.shape[1]) % LANGUAGE_BITS
    text_masks = np.bitwise_or.reduce(is_in_language * language_bits, axis=1).astype(
        bucket_masks.dtype
    )
    coverage = np.ones(len(texts))
    for row_slice, buckets, offsets in _hash_ngrams(texts):
        counts = np.diff(offsets)
        is_known = (
            bucket_masks.take(buckets) & np.repeat(text_masks[row_slice], counts)
        ) > 0
        np.divide(
            segment_sums(is_known, offsets),
            counts,
            out=coverage[row_slice],
            where=counts > 0,
        )
    return coverage
