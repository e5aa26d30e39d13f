"""Bitmap filter: hashed set bitmaps whose Hamming distance gives an upper bound on set overlap.

Each element flips one bit, so the Hamming distance between two bitmaps is at most the size of their
sets' symmetric difference (Sandes et al., Information Systems 2020). Bitmap width grows with set size
in powers of two to avoid saturation. XOR-folding a wide bitmap gives the same set's narrower bitmap.
"""

import numpy as np
import pyarrow as pa

from reelmill.llm.arrays import lengths_to_offsets, concat_ranges, to_byte_buffer

MIN_BITS_PER_ELEMENT = 4


def build_bitmaps(
    elements: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build one bitmap per set and return the concatenated 64-bit words with each bitmap's word offset."""
    exponents = np.ceil(np.log2(np.maximum(sizes * MIN_BITS_PER_ELEMENT, 64))).astype(
        np.int64
    )
    bit_widths = np.where(sizes > 0, 1 << exponents, 0)
    bit_offsets = lengths_to_offsets(bit_widths)
    bit_indices = np.repeat(bit_offsets[:-1], sizes) + (
        elements.view(np.int64) & np.repeat(bit_widths - 1, sizes)
    )
    bits = np.zeros(bit_offsets[-1], np.uint8)
    np.bitwise_xor.at(bits, bit_indices, np.uint8(1))
    return np.packbits(bits).view(np.uint64), bit_offsets // 64


def fold_bitmaps(bitmaps: pa.BinaryArray) -> np.ndarray:
    """XOR-fold the bitmaps to the narrowest one's width and return them as the rows of a matrix."""
    data, offsets = to_byte_buffer(bitmaps)
    words = data.view(np.uint64)
    starts = offsets[:-1] // 8
    widths = np.diff(offsets) // 8
    matrix = np.empty((len(bitmaps), widths.min()), np.uint64)
    for width in set(widths.tolist()):
        rows = np.flatnonzero(widths == width)
        chunks = words[concat_ranges(starts[rows], widths[rows])].reshape(
            len(rows), -1, matrix.shape[1]
        )
        matrix[rows] = np.bitwise_xor.reduce(chunks, axis=1)
    return matrix


def overlap_upper_bound(
    bitmap: np.ndarray, size: int, other_bitmaps: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Return an upper bound on a set's intersection size with each other set, from folded bitmaps."""
    return (
        size
        + other_sizes
        - np.bitwise_count(other_bitmaps ^ bitmap).sum(axis=1, dtype=np.int64)
    ) >> 1
