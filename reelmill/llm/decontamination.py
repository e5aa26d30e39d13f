"""Detect and remove passages of a corpus that also occur in benchmark items."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    array_union,
    col,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from reelmill.llm.arrays import (
    balanced_slices,
    binary_array,
    byte_sizes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
    segment_sums,
    to_byte_buffer,
)
from reelmill.llm.columns import (
    make_text_udf,
    expand_row_struct,
    sanitize_utf8,
    row_struct,
)
from reelmill.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    mix64,
    split_words,
    window_hashes,
)
from reelmill.sources.scratch import RollingCheckpoint

WINDOW_WORDS = 10

# A hash set uses about ten times as much memory as the item texts it is built from.
BENCHMARK_BYTES_PER_PASS = 8 << 20
ITEM_OVERHEAD_BYTES = 32
FILTER_SLOTS_PER_WINDOW = 16
MATCHES_PER_BATCH = 1 << 22

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass
class WindowSet:
    """The distinct word windows (n-grams) of benchmark items, sorted by hash.

    `codes` holds the items' words as indices into `vocabulary`. Each window has a start position
    in `codes`, a size, and a range of `items` that contain it, delimited by `item_offsets`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "WindowSet":
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
        sizes = np.repeat(np.minimum(words.counts, window), words.counts)
        starts = np.flatnonzero(words.remaining() >= sizes)
        sizes = sizes[starts]
        positions = np.arange(window)
        window_codes = words.codes.take(starts[:, None] + positions, mode="clip")
        window_codes[positions >= sizes[:, None]] = -1
        _, first_indices, inverse = np.unique(
            window_codes, axis=0, return_index=True, return_inverse=True
        )
        hashes = np.zeros(len(first_indices), np.uint64)
        for size in np.unique(sizes):
            size_mask = sizes[first_indices] == size
            hashes[size_mask] = window_hashes(
                _hash_codes(words.codes), starts[first_indices[size_mask]], size
            )
        order = np.argsort(hashes)
        item_indices = np.unique(
            np.argsort(order)[inverse] * len(items) + words.owners()[starts]
        )
        window_indices, item_indices = np.divmod(item_indices, max(len(items), 1))
        return cls(
            vocabulary=words.vocabulary,
            codes=words.codes,
            hashes=hashes[order],
            starts=starts[first_indices[order]],
            sizes=sizes[first_indices[order]],
            item_offsets=np.searchsorted(window_indices, np.arange(len(order) + 1)),
            items=item_indices,
            item_ids=items["item_id"].combine_chunks(),
        )

    def occurrences(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's start position and window index. Hash matches are verified word by word."""
        codes = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        oov_cumsum = lengths_to_offsets(codes < 0)
        code_hashes = _hash_codes(codes)
        remaining = words.remaining()
        n_slots = np.uint64(max(len(self.hashes), 1) * FILTER_SLOTS_PER_WINDOW)
        occupied = np.zeros(n_slots, bool)
        occupied[self.hashes % n_slots] = True
        matches = [np.empty((2, 0), np.int64)]
        for size in np.unique(self.sizes):
            starts = np.flatnonzero(remaining >= size)
            starts = starts[oov_cumsum[starts + size] == oov_cumsum[starts]]
            hashes = window_hashes(code_hashes, starts, size)
            is_candidate = occupied[hashes % n_slots]
            low, high = (
                np.searchsorted(self.hashes, hashes[is_candidate], side)
                for side in ("left", "right")
            )
            starts = np.repeat(starts[is_candidate], high - low)
            window_indices = concat_ranges(low, high - low)
            is_match = self.sizes[window_indices] == size
            for position in range(size):
                expected = self.codes.take(
                    self.starts[window_indices] + position, mode="clip"
                )
                is_match &= codes[starts + position] == expected
            matches.append(np.stack([starts[is_match], window_indices[is_match]]))
        return tuple(np.concatenate(matches, axis=1))

    def items_of(
        self, texts: np.ndarray, window_indices: np.ndarray, n_texts: int
    ) -> pa.ListArray:
        """Return, for each text, the ids of the items that contain any of its matched windows."""
        n_windows = max(len(self.hashes), 1)
        n_items = max(len(self.item_ids), 1)
        texts, window_indices = np.divmod(
            np.unique(texts * n_windows + window_indices), n_windows
        )
        item_starts = self.item_offsets[window_indices]
        counts = np.diff(self.item_offsets)[window_indices]
        pairs = np.empty(0, np.int64)
        for batch in balanced_slices(counts, MATCHES_PER_BATCH):
            items = self.items[concat_ranges(item_starts[batch], counts[batch])]
            pairs = np.union1d(
                pairs, np.repeat(texts[batch], counts[batch]) * n_items + items
            )
        texts, items = np.divmod(pairs, n_items)
        return list_array(
            np.searchsorted(texts, np.arange(n_texts + 1)), self.item_ids.take(items)
        )


def _hash_codes(codes: np.ndarray) -> np.ndarray:
    return mix64(codes.astype(np.uint64) + np.uint64(2))


def _covered(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def _absolute_span_offsets(
    spans: pa.ListArray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text spans to start and end offsets in the concatenated texts."""
    base = np.repeat(text_offsets[:-1], spans.value_lengths().to_numpy())
    flat_spans = spans.flatten()
    return (
        base + flat_spans.field("start").to_numpy(),
        base + flat_spans.field("end").to_numpy(),
    )


def _scan(
    window_set: WindowSet, texts: pa.Array, prev_spans: pa.ListArray
) -> pa.StructArray:
    words = split_words(texts, ALPHANUMERIC)
    starts, window_indices = window_set.occurrences(words)
    ends = starts + window_set.sizes[window_indices]
    text_indices = np.searchsorted(words.offsets, starts, "right") - 1
    prev_starts, prev_ends = np.searchsorted(
        words.starts, _absolute_span_offsets(prev_spans, words.text_offsets)
    )
    is_hit = _covered(
        np.r_[starts, prev_starts], np.r_[ends, prev_ends], len(words.codes)
    )
    in_same_span = np.r_[False, is_hit] & np.r_[is_hit, False]
    in_same_span[words.offsets] = False
    first_words = np.flatnonzero(is_hit & ~in_same_span[:-1])
    last_words = np.flatnonzero(is_hit & ~in_same_span[1:])
    span_offsets = np.searchsorted(first_words, words.offsets)
    base = np.repeat(words.text_offsets[:-1], np.diff(span_offsets))
    spans = struct_array(
        start=words.starts[first_words] - base, end=words.ends[last_words] - base
    )
    return struct_array(
        n_words=words.counts,
        n_hit=segment_sums(is_hit, words.offsets),
        item_ids=window_set.items_of(text_indices, window_indices, len(texts)),
        hit_spans=list_array(span_offsets, spans),
    )


def _scan_benchmark_chunk(
    rows: DataFrame, items: DataFrame, text_col: str, window: int
) -> DataFrame:
    """Match the rows against one benchmark chunk and merge the hits into the `found` column."""
    id_type = items.schema["item_id"].dataType.simpleString()
    windows_broadcast = rows.sparkSession.sparkContext.broadcast(
        vars(WindowSet.of(items.toArrow(), window))
    )

    def make_scanner():
        window_set = WindowSet(**windows_broadcast.value)
        return lambda texts, prev_spans: _scan(window_set, texts, prev_spans)

    return_schema = f"n_words bigint, n_hit bigint, item_ids array<{id_type}>, hit_spans {SPANS_TYPE}"
    text = col("row").getField(text_col).cast("string")
    scanned_df = rows.withColumn(
        "new", make_text_udf(make_scanner, return_schema)(text, col("found.hit_spans"))
    )
    item_ids = array_sort(array_compact(array_union("found.item_ids", "new.item_ids")))
    return scanned_df.select(
        "row", col("new").withField("item_ids", item_ids).alias("found")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids` and `hit_spans` (UTF-8 byte ranges of the matched words).

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
    An item's windows are its n-grams of `window` words; a shorter item is a single window. A document
    word is a hit if it falls within any occurrence of a window. The documents are not shuffled.

    The benchmark's size is computed first. Up to `bytes_per_pass` is broadcast as one hash set. A
    larger benchmark is hash-partitioned into chunks of about that size, with one corpus pass per chunk.

    A null or empty document or item text has no words. Texts of any length are scanned in full, so
    each must fit in a task's memory. An item with a null id produces hits but is omitted from
    `item_ids`, and a duplicate id is listed once. All rows, including duplicates, and all columns are
    preserved, except that existing columns with the new names are overwritten. An empty benchmark
    produces no hits, and empty input produces empty output.
    """
    item_id = col(item_id_col).alias("item_id")
    items = benchmark.select(
        item_id, col(item_text_col).cast("string").alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length("text") + ITEM_OVERHEAD_BYTES)).first()[0] or 1
    )
    n_passes = math.ceil(total_bytes / bytes_per_pass)
    id_type = items.schema["item_id"].dataType.simpleString()
    empty_hits = struct(array(), array()).cast(
        f"struct<item_ids: array<{id_type}>, hit_spans: {SPANS_TYPE}>"
    )
    checkpoint = RollingCheckpoint(
        docs.select(row_struct(docs).alias("row"), empty_hits.alias("found"))
    )
    chunks = [
        items.filter(pmod(xxhash64("item_id", "text"), n_passes) == i)
        for i in range(n_passes)
    ]
    for chunk in chunks[:-1]:
        checkpoint.advance(
            lambda state, chunk=chunk: _scan_benchmark_chunk(
                state, chunk, text_col, window
            )
        )
    scanned_df = _scan_benchmark_chunk(checkpoint.state, chunks[-1], text_col, window)
    field_names = scanned_df.schema["found"].dataType.names
    return expand_row_struct(
        scanned_df, "row", {name: col("found").getField(name) for name in field_names}
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    starts, ends = _absolute_span_offsets(spans, offsets)
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    lengths = byte_sizes(texts) - segment_sums(
        ends - starts, np.searchsorted(starts, offsets)
    )
    cleaned = binary_array(data[keep_mask], lengths_to_offsets(lengths)).cast(
        pa.string()
    )
    return pc.if_else(texts.is_null(), None, cleaned)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    remove: str = "documents",
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Remove contaminated 'documents' or 'spans', returning only the input columns.

    Removing spans keeps every row and deletes each run of matched words from its first byte to its
    last. A null text stays null. See `find_contamination` for the options and other edge cases.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    packed_df = docs.select(
        row_struct(docs).alias("original"), sanitize_utf8(text_col).alias("text")
    )
    scanned_df = find_contamination(packed_df, benchmark, **options)
    if remove == "documents":
        return expand_row_struct(scanned_df.filter(col("n_hit") == 0), "original", {})
    cleaned_text = make_text_udf(lambda: _remove_spans, "string")("text", "hit_spans")
    return expand_row_struct(scanned_df, "original", {text_col: cleaned_text})
