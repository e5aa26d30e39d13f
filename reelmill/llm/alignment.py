"""Align the output of two tokenizers on the same texts and count token id co-occurrences.

Tokenizers A and B encode the same bytes, so any byte offset that is a token boundary in both is a
cut point for both sequences. Cuts are found by divide and conquer: A's boundaries near an interval's
midpoint are looked up in B's by binary search, the interval is split at a shared boundary, and both
halves are processed the same way. An interval with no shared boundary is a leaf, and its tokens form
a group. All intervals at the same depth are processed in one vectorized step.

Within a group, every A token is linked to every B token. Scoring broadcasts the most frequent pairs
of linked ids and joins the rest, so the pair table can be arbitrarily large.
"""

from collections.abc import Callable, Iterator
from functools import cache, partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, inline, lit, shiftleft, struct

from reelmill.llm.arrays import (
    balanced_batches,
    balanced_slices,
    binary_array,
    byte_sizes,
    list_array,
    lengths_to_offsets,
    pack_segments,
    to_python_strings,
    concat_ranges,
    release_memory,
    struct_array,
    segment_sums,
    to_byte_buffer,
)
from reelmill.llm.bpe import ByteBpe, broadcast_vocabulary
from reelmill.llm.columns import (
    small_batches,
    make_text_udf,
    sanitize_utf8,
    with_struct_fields,
)
from reelmill.llm.pieces import ENCODE_BATCH_BYTES, split_at_spaces
from reelmill.llm.token_counts import SPACE_MARK, SentencePieceTokenCounter
from reelmill.operators.sums import find_heavy_hitters
from reelmill.sources.scratch import materialize, materialized

GROUPS_SCHEMA = "groups array<struct<start: bigint, end: bigint, a_ids: array<int>, b_ids: array<int>>>"
PACKED_ALIGNMENT_SCHEMA = (
    "alignment struct<a_ids: binary, a_ends: binary, b_ids: binary, b_ends: binary>"
)

TOKENS_PER_SLICE = 1 << 17
BYTES_AT_ONCE = 2 << 20
REMEMBERED_BYTES = 6 << 20
BROADCAST_PAIRS = 1 << 19

# Two token ids and a row index (below `TOKENS_PER_SLICE`) must fit in 64 bits.
ID_BITS = 22
ID_MASK = (1 << ID_BITS) - 1

EMPTY_ID_LISTS = pa.array([], pa.list_(pa.int32()))


class SentencePieceTokenizer(SentencePieceTokenCounter):
    """A SentencePiece model that, like `ByteBpe`, encodes to token ids and exposes each token's bytes."""

    def __init__(self, content: bytes):
        super().__init__(content)
        tokens = [
            (
                bytes.fromhex(piece[3:5])
                if self.model.is_byte(token_id)
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(
                self.model.id_to_piece(list(range(self.model.get_piece_size())))
            )
        ]
        self.token_bytes = pa.array(tokens, pa.large_binary())
        self.sizes = byte_sizes(self.token_bytes)

    def encode(self, prefixed_texts: pa.Array) -> pa.ListArray:
        """Encode space-prefixed texts. The prefix is stripped first because the model adds its own."""
        batches = balanced_batches(
            prefixed_texts.cast(pa.large_string()), ENCODE_BATCH_BYTES
        )
        stripped_batches = (
            [text[1:] for text in to_python_strings(batch)] for batch in batches
        )
        id_lists = (
            pa.array(self.model.encode(batch, num_threads=1), EMPTY_ID_LISTS.type)
            for batch in stripped_batches
        )
        return pa.concat_arrays([EMPTY_ID_LISTS, *id_lists])


Tokenizer = ByteBpe | SentencePieceTokenizer


def _distribute_tokenizer(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Tokenizer]:
    """Broadcast a tokenizer file and return a function that loads it on an executor."""
    is_sentencepiece = tokenizer_file.endswith(".model")
    if is_sentencepiece:
        content = spark.sparkContext.broadcast(Path(tokenizer_file).read_bytes())
    else:
        content = broadcast_vocabulary(spark, tokenizer_file)

    def load() -> Tokenizer:
        tokenizer = (SentencePieceTokenizer if is_sentencepiece else ByteBpe)(
            content.value
        )
        if len(tokenizer.sizes) > ID_MASK:
            raise ValueError(f"a vocabulary may have {ID_MASK} tokens at most")
        if not is_sentencepiece:
            tokenizer.tokenizer.encode_special_tokens = True
        return tokenizer

    return load


def _find_cuts_near_midpoint(
    a_offsets: np.ndarray, b_offsets: np.ndarray, lows: np.ndarray, highs: np.ndarray
):
    """Return the index in `a_offsets` of a shared boundary near each interval's midpoint, or -1 if none."""
    cuts = np.full(len(lows), -1)
    pending = np.arange(len(lows))
    radius = 0
    while len(pending):
        low, high = lows[pending], highs[pending]
        midpoint = (low + high) >> 1
        search_starts = np.maximum(midpoint - radius, low + 1)
        widths = np.minimum(midpoint + radius + 1, high) - search_starts
        probes = concat_ranges(search_starts, widths)
        probe_offsets = a_offsets[probes]
        is_shared = (
            b_offsets[np.searchsorted(b_offsets, probe_offsets)] == probe_offsets
        )
        cuts[np.repeat(pending, widths)[is_shared]] = probes[is_shared]
        pending = pending[(cuts[pending] < 0) & (widths < high - low - 1)]
        radius = 2 * radius + 1
    return cuts


def find_shared_cuts(
    a_offsets: np.ndarray, b_offsets: np.ndarray, text_boundaries: np.ndarray
) -> np.ndarray:
    """Return the indices in `a_offsets` that delimit groups, given the indices that delimit texts.

    Both offset arrays must hold ascending byte offsets that start at 0 and end at the same value.
    """
    is_cut = np.zeros(len(a_offsets), bool)
    is_cut[text_boundaries] = True
    lows, highs = text_boundaries[:-1], text_boundaries[1:]
    while (has_inner_boundary := highs - lows > 1).any():
        lows, highs = lows[has_inner_boundary], highs[has_inner_boundary]
        cuts = _find_cuts_near_midpoint(a_offsets, b_offsets, lows, highs)
        lows, highs, cuts = (indices[cuts >= 0] for indices in (lows, highs, cuts))
        is_cut[cuts] = True
        lows, highs = (
            np.column_stack([lows, cuts]).ravel(),
            np.column_stack([cuts, highs]).ravel(),
        )
    return np.flatnonzero(is_cut)


class AlignmentSide(NamedTuple):
    """One tokenizer's flattened token `ids` for a batch, with the offsets of its texts and groups."""

    ids: np.ndarray
    text_starts: np.ndarray
    cuts: np.ndarray


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the offsets of a list array."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def _decodes_to_text(
    tokenizer: Tokenizer, id_lists: pa.ListArray, texts: pa.Array
) -> pa.BooleanArray:
    ids, starts = _flatten_lists(id_lists)
    data, byte_offsets = to_byte_buffer(tokenizer.token_bytes.take(ids))
    return pc.equal(binary_array(data, byte_offsets[starts]), texts)


def _pack_side(side: AlignmentSide, tokenizer: Tokenizer) -> list[pa.Array]:
    ids = side.ids.astype("<u2" if len(tokenizer.sizes) <= 1 << 16 else "<u4")
    end_flags = np.zeros(len(ids), np.uint8)
    end_flags[side.cuts[1:] - 1] = 1
    return [
        pack_segments(ids, side.text_starts),
        pack_segments(end_flags, side.text_starts),
    ]


def _unpack_side(rows: pa.StructArray, name: str) -> AlignmentSide:
    (ids, _), (end_flags, starts) = (
        to_byte_buffer(rows.field(f"{name}_{part}")) for part in ("ids", "ends")
    )
    ids = ids.view("<u2" if len(ids) == 2 * len(end_flags) else "<u4")
    return AlignmentSide(
        ids, starts, np.r_[0, np.flatnonzero(end_flags.view(bool)) + 1]
    )


class Aligner:
    """Aligns two tokenizers within a task, keeping encoded words in a size-limited cache."""

    def __init__(self, a: Tokenizer, b: Tokenizer, packed: bool):
        self.a, self.b, self.packed = a, b, packed
        self.can_cut = all(
            isinstance(tokenizer, ByteBpe) or tokenizer.can_cut for tokenizer in (a, b)
        )
        self._forget()

    def _forget(self) -> None:
        self.pieces, self.ids = pa.array([], pa.large_binary()), [
            EMPTY_ID_LISTS,
            EMPTY_ID_LISTS,
        ]

    def _encode(self, prefixed_texts: pa.Array) -> list[pa.ListArray]:
        pieces, offsets = (
            split_at_spaces(prefixed_texts)
            if self.can_cut
            else (prefixed_texts, np.arange(len(prefixed_texts) + 1))
        )
        if self.pieces.nbytes > REMEMBERED_BYTES:
            self._forget()
        n_cached = len(self.pieces)
        encoded = pa.concat_arrays([self.pieces, pieces]).dictionary_encode()
        self.pieces = encoded.dictionary
        new_ids = (
            tokenizer.encode(self.pieces[n_cached:]) for tokenizer in (self.a, self.b)
        )
        self.ids = list(map(pa.concat_arrays, zip(self.ids, new_ids)))
        ids_per_piece = (ids.take(encoded.indices[n_cached:]) for ids in self.ids)
        return [
            list_array(lists.offsets.to_numpy()[offsets], lists.values)
            for lists in ids_per_piece
        ]

    def _grouped(
        self, a_lists: pa.Array, b_lists: pa.Array, prefixed_texts: pa.Array
    ) -> pa.StructArray:
        is_lossless = pc.and_(
            _decodes_to_text(self.a, a_lists, prefixed_texts),
            _decodes_to_text(self.b, b_lists, prefixed_texts),
        )
        (a_ids, a_starts), (b_ids, b_starts) = (
            _flatten_lists(pc.if_else(is_lossless, lists, pa.scalar([], lists.type)))
            for lists in (a_lists, b_lists)
        )
        a_offsets = lengths_to_offsets(self.a.sizes[a_ids])
        b_offsets = lengths_to_offsets(self.b.sizes[b_ids])
        a = AlignmentSide(
            a_ids, a_starts, find_shared_cuts(a_offsets, b_offsets, a_starts)
        )
        byte_cuts = a_offsets[a.cuts]
        group_offsets = np.searchsorted(a.cuts, a_starts)
        b = AlignmentSide(b_ids, b_starts, np.searchsorted(b_offsets, byte_cuts))
        counts = {
            "n_a": np.diff(a_starts),
            "n_b": np.diff(b_starts),
            "n_groups": np.diff(group_offsets),
        }
        if self.packed:
            fields = zip(
                ["a_ids", "a_ends", "b_ids", "b_ends"],
                _pack_side(a, self.a) + _pack_side(b, self.b),
            )
            return struct_array(**counts, alignment=struct_array(**dict(fields)))
        text_starts = np.repeat(a_offsets[a_starts[:-1]], counts["n_groups"])
        groups = struct_array(
            start=byte_cuts[:-1] - text_starts,
            end=byte_cuts[1:] - text_starts,
            a_ids=list_array(a.cuts, a_ids),
            b_ids=list_array(b.cuts, b_ids),
        )
        return struct_array(**counts, groups=list_array(group_offsets, groups))

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        texts = texts.cast(pa.string()).fill_null("")
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
        prefixed_texts = prefixed_texts.cast(pa.large_binary())
        a, b = self._encode(prefixed_texts)
        slices = balanced_slices(a.value_lengths().to_numpy(), TOKENS_PER_SLICE)
        return pa.concat_arrays(
            [self._grouped(a[rows], b[rows], prefixed_texts[rows]) for rows in slices]
        )


def align_tokens(
    docs: DataFrame,
    a_file: str,
    b_file: str,
    *,
    packed: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Add token counts (`n_a`, `n_b`), `n_groups` and the aligned token `groups` to each document.

    Each file is a byte-level BPE `.json` or a SentencePiece `.model`. Both tokenizers encode the text
    with a leading space and treat special-token strings as plain text. A group holds the `a_ids` and
    `b_ids` that cover the bytes from `start` to `end` of the space-prefixed text.

    With `packed`, a much smaller `alignment` column replaces `groups`; the other functions in this
    module expect that format. It stores each side's ids as little-endian integers, plus one byte per
    token that is 1 if the token ends a group.

    Texts that are null, empty or don't round-trip byte for byte through both tokenizers get no tokens
    or groups. Texts are never truncated, so each must fit in a task's memory. All rows, including
    duplicates, and all columns are preserved, except that columns named like the new ones are
    overwritten. Empty input returns an empty DataFrame.
    """
    load_a, load_b = (
        _distribute_tokenizer(docs.sparkSession, file) for file in (a_file, b_file)
    )
    schema = f"n_a bigint, n_b bigint, n_groups bigint, {PACKED_ALIGNMENT_SCHEMA if packed else GROUPS_SCHEMA}"
    align_udf = make_text_udf(
        lambda: Aligner(load_a(), load_b(), packed), schema, BYTES_AT_ONCE
    )
    return with_struct_fields(docs, align_udf(sanitize_utf8(text_col)))


def _slice_by_tokens(alignments: pa.StructArray) -> Iterator[slice]:
    release_memory()
    return balanced_slices(byte_sizes(alignments.field("a_ends")) + 1, TOKENS_PER_SLICE)


def _build_id_strings(bits: int) -> pa.Array:
    """Build a lookup table of every id that fits in `bits` bits with each of the four separators."""
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(1 << bits)
            for separator in (",", "|", ";", "")
        ]
    )


def _format_alignments(
    rows: pa.StructArray, spellings: Callable[[int], pa.Array]
) -> pa.Array:
    a = _unpack_side(rows, "a")
    b = _unpack_side(rows, "b")
    run_lengths = np.column_stack([np.diff(a.cuts), np.diff(b.cuts)]).ravel()
    is_a = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ids = np.empty(len(is_a), np.int32)
    separators = np.zeros(len(is_a), np.int32)
    ids[is_a], ids[~is_a] = a.ids, b.ids
    run_ends = np.cumsum(run_lengths) - 1
    starts = a.text_starts + b.text_starts
    (
        separators[run_ends[::2]],
        separators[run_ends[1::2]],
        separators[starts[starts > 0] - 1],
    ) = (1, 2, 3)
    data, byte_offsets = to_byte_buffer(
        spellings(int(ids.max(initial=0)).bit_length()).take(4 * ids + separators)
    )
    return binary_array(data, byte_offsets[starts]).cast(pa.string())


def format_alignment(alignment: Column) -> Column:
    """Format a packed alignment as a string, e.g. `1,2|7;3|8,9` for two groups, or empty for none."""

    def format_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        format_rows = partial(_format_alignments, spellings=cache(_build_id_strings))
        return (
            format_rows(batch[rows])
            for batch in batches
            for rows in _slice_by_tokens(batch)
        )

    return arrow_udf(format_batches, "string").asNondeterministic()(alignment)


def _project_batch_values(rows: pa.StructArray, values: pa.ListArray) -> pa.ListArray:
    a = _unpack_side(rows, "a")
    b = _unpack_side(rows, "b")
    a_counts = np.diff(a.text_starts)
    b_group_sizes = np.diff(b.cuts)
    length_matches = a_counts == values.value_lengths().fill_null(-1).to_numpy()
    a_values = np.zeros(len(a.ids))
    a_values[np.repeat(length_matches, a_counts)] = (
        values.filter(length_matches).flatten().to_numpy(zero_copy_only=False)
    )
    b_values = np.repeat(
        np.add.reduceat(a_values, a.cuts[:-1]) / b_group_sizes, b_group_sizes
    )
    starts = pa.array(b.text_starts, pa.int32())
    return pa.ListArray.from_arrays(
        starts, pa.array(b_values, from_pandas=True), mask=pa.array(~length_matches)
    )


def project_token_values(alignment: Column, a_values: Column) -> Column:
    """Project `a_values`, one per A token, onto the B tokens of a packed alignment.

    Each group's sum is split evenly across its B tokens, preserving group and text totals. This turns
    a teacher's log-probabilities into targets for a student with a different vocabulary. A null or
    NaN makes all outputs of its group null. The result is null if the list is null or its length
    differs from the A token count, and empty for a text with no tokens and an empty list.
    """

    def project_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            alignments, values = batch.flatten()
            yield from (
                _project_batch_values(alignments[rows], values[rows])
                for rows in _slice_by_tokens(alignments)
            )

    udf_input = struct(
        alignment.alias("alignment"), a_values.cast("array<double>").alias("values")
    )
    return arrow_udf(project_batches, "array<double>").asNondeterministic()(udf_input)


def _count_group_tokens(
    side: AlignmentSide,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the group index, token id and frequency of each distinct id in each group."""
    keys = (
        np.repeat(np.arange(len(side.cuts) - 1) << ID_BITS, np.diff(side.cuts))
        | side.ids
    )
    keys, freqs = np.unique(keys, return_counts=True)
    return keys >> ID_BITS, keys & ID_MASK, freqs


def _extract_links(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, packed id pair and link count for each pair in each group, in row order.

    Ids are deduplicated first, so a long repetitive run without a cut has linear, not quadratic, cost.
    """
    a, b = (_unpack_side(rows["alignment"], name) for name in "ab")
    (a_groups, a_ids, a_freqs), (b_groups, b_ids, b_freqs) = _count_group_tokens(
        a
    ), _count_group_tokens(b)
    b_counts = np.bincount(b_groups)
    fanout = b_counts[a_groups]
    b_indices = concat_ranges(lengths_to_offsets(b_counts)[a_groups], fanout)
    row_indices = np.repeat(
        np.arange(len(rows)), np.diff(np.searchsorted(a.cuts, a.text_starts))
    )[a_groups]
    pairs = np.repeat(a_ids << ID_BITS, fanout) | b_ids[b_indices]
    return (
        np.repeat(row_indices, fanout),
        pairs,
        np.repeat(a_freqs, fanout) * b_freqs[b_indices],
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in _slice_by_tokens(batch["alignment"])
    )


def _count_link_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in _split_batches(batches):
        row_indices, pairs, _ = _extract_links(rows)
        pair_row_keys = np.sort(pairs * len(rows) + row_indices)
        pairs, doc_counts = np.unique(
            pair_row_keys[np.diff(pair_row_keys, prepend=-1) > 0] // len(rows),
            return_counts=True,
        )
        ids = {
            "a_id": (pairs >> ID_BITS).astype(np.int32),
            "b_id": (pairs & ID_MASK).astype(np.int32),
        }
        yield pa.record_batch(ids | {"n_documents": doc_counts})


def count_links(aligned: DataFrame) -> DataFrame:
    """Compute the document frequency (`n_documents`) of each linked `a_id` and `b_id` pair.

    The input needs a packed `alignment` column. `is_best` flags the most frequent pair for each
    `a_id`, including ties. Duplicate rows are counted separately, and input without links returns an
    empty DataFrame. The result is materialized.
    """
    schema = "a_id int, b_id int, n_documents bigint"
    partial_counts = aligned.select("alignment").mapInArrow(
        _count_link_documents, schema
    )
    counts = partial_counts.groupBy("a_id", "b_id").agg(
        F.sum("n_documents").alias("n_documents")
    )
    # Each window partition is bounded by the size of B's vocabulary.
    max_documents = F.max("n_documents").over(Window.partitionBy("a_id"))
    with small_batches(aligned.sparkSession):
        return materialize(
            counts.withColumn("is_best", col("n_documents") == max_documents)
        )


def _sum_common_links(
    rows: pa.RecordBatch, common_pairs: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Sum each row's scores over `common_pairs`; return unmatched pairs and link counts in `rest`."""
    row_indices, pairs, link_counts = _extract_links(rows)
    starts = np.searchsorted(row_indices, np.arange(len(rows) + 1))
    encoded = pa.array(pairs).dictionary_encode()
    lookup_indices = np.searchsorted(
        common_pairs["pair"], encoded.dictionary.to_numpy()
    )[encoded.indices.to_numpy()]
    is_rare = common_pairs["pair"][lookup_indices] != pairs
    common_link_counts = np.where(is_rare, 0, link_counts)
    rare_links = struct_array(pair=pairs[is_rare], links=link_counts[is_rare])
    return pa.record_batch(
        {
            "id": rows["id"],
            "n_links": segment_sums(link_counts, starts),
            "n_best": segment_sums(
                common_link_counts * common_pairs["best"][lookup_indices], starts
            ),
            "count_sum": segment_sums(
                common_link_counts * common_pairs["n_documents"][lookup_indices], starts
            ),
            "rest": list_array(lengths_to_offsets(is_rare)[starts], rare_links),
        }
    )


@materialized
def score_links(
    aligned: DataFrame, counts: DataFrame, *, id_col: str = "doc_id"
) -> DataFrame:
    """Compute each id's total links (`n_links`), best links (`n_best`) and summed pair counts (`count_sum`).

    `counts` is the output of `count_links` on this or another dataset; missing pairs count as 0.
    Rows without tokens score 0 on all three. Rows with the same id, including null, are summed. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    pair_key = shiftleft(col("a_id").cast("bigint"), ID_BITS) + col("b_id")
    counts = counts.select(
        pair_key.alias("pair"), "n_documents", col("is_best").cast("int").alias("best")
    )
    top_pairs = (
        find_heavy_hitters(counts, "n_documents", BROADCAST_PAIRS)
        .toArrow()
        .sort_by("pair")
    )
    # Append a sentinel larger than any pair key so binary searches stay in bounds.
    with_sentinel = {
        name: np.append(top_pairs[name].to_numpy(), 1 << 2 * ID_BITS)
        for name in top_pairs.column_names
    }
    common_pairs = aligned.sparkSession.sparkContext.broadcast(with_sentinel)
    rows = aligned.select(col(id_col).alias("id"), "alignment")
    scored = rows.mapInArrow(
        lambda batches: (
            _sum_common_links(batch, common_pairs.value)
            for batch in _split_batches(batches)
        ),
        f"id {rows.dtypes[0][1]}, n_links bigint, n_best bigint, count_sum bigint, "
        "rest array<struct<pair: bigint, links: bigint>>",
    )
    with small_batches(aligned.sparkSession):
        scored = materialize(scored)
    link_count = col("links")
    rare_links = scored.select("id", inline("rest")).join(counts, "pair")
    rare_scores = rare_links.select(
        "id", lit(0), link_count * col("best"), link_count * col("n_documents")
    )
    sums = [F.sum(name).alias(name) for name in ("n_links", "n_best", "count_sum")]
    return (
        scored.drop("rest")
        .union(rare_scores)
        .groupBy(col("id").alias(id_col))
        .agg(*sums)
    )
