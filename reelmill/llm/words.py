"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelmill.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    to_python_strings,
    to_byte_buffer,
)

_BYTES = np.arange(256)

# Lookup tables of word bytes, applied after ASCII lowercasing. Non-ASCII bytes are always word bytes.
NOT_WHITE_SPACE = ~np.isin(_BYTES, list(b" \t\n\v\f\r"))
ALPHANUMERIC = np.isin(_BYTES, list(b"0123456789abcdefghijklmnopqrstuvwxyz")) | (
    _BYTES >= 0x80
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class TokenizedTexts:
    """The flattened words of a batch of texts. The words of text `i` start at `offsets[i]`.

    Words are dictionary-encoded: `codes` holds indices into the batch's `vocabulary`. `starts` and
    `ends` are byte offsets into the concatenated texts, where text `i` begins at `text_offsets[i]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.codes))

    def vocabulary_hashes(self) -> np.ndarray:
        hashes = map(xxhash.xxh3_64_intdigest, to_python_strings(self.vocabulary))
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return self.vocabulary_hashes()[self.codes]


def split_words(texts: pa.Array, word_byte_mask: np.ndarray) -> TokenizedTexts:
    """Lowercase ASCII and tokenize into runs of bytes in `word_byte_mask`. Null texts have no words."""
    data, text_offsets = to_byte_buffer(pc.ascii_lower(texts))
    in_word = word_byte_mask.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = binary_array(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets,
        starts,
        ends,
        text_offsets,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * _ODD_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return a 64-bit hash of the `ngram_size` words beginning at each index in `starts`."""
    hashes = np.full(len(starts), ngram_size, np.uint64)
    for offset in range(ngram_size):
        hashes *= _ODD_MULTIPLIER
        hashes += word_hashes[offset:].take(starts)
        hashes ^= hashes >> np.uint64(31)
    return mix64(hashes)
