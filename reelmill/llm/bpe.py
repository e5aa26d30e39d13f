"""Byte-level BPE encoding and decoding, with long texts encoded by tree concatenation.

A long text is split recursively at its midpoint, and the resulting leaves are encoded in parallel.
Adjacent segments are then merged bottom-up: a window around the boundary is re-encoded, and its
width is doubled until the tokens at both ends match the original ones.

The result is identical to encoding the whole text at once. A token sequence is the BPE of a word if
and only if every adjacent pair is the BPE of its own bytes, and a word boundary depends only on the
few bytes around it. Every pair in the result was therefore encoded, with enough context, in the
left half, the window or the right half.
"""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from reelmill.llm.arrays import (
    balanced_batches,
    balanced_slices,
    binary_array,
    byte_sizes,
    list_array,
    lengths_to_offsets,
    release_memory,
    struct_array,
    to_byte_buffer,
)
from reelmill.llm.columns import (
    text_digest,
    make_text_udf,
    sanitize_utf8,
    with_struct_fields,
)
from reelmill.llm.pieces import (
    ENCODE_BATCH_BYTES,
    split_at_spaces,
    is_plain_byte_level,
    load_json_tokenizer,
)

LEAF_BYTES = 16 << 10
PIECES_PER_CALL = 128
DECODE_BATCH_TOKENS = 1 << 17
EMPTY_IDS = np.empty(0, np.int32)
OUTPUT_TYPES = {"token_ids": "array<int>", "packed_ids": "binary", "decoded": "string"}

# Maximum number of bytes the pre-tokenizer regex inspects on either side of a position.
PATTERN_CONTEXT_LENGTH = 16


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes.

    Printable Latin-1 bytes represent themselves, and the rest use code points from U+0100 onward.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    remapped = {chr(256 + i): byte for i, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped


class ByteBpe:
    """Executor-side byte-level BPE tokenizer. `extra_tokens` get the next free ids and are decode-only."""

    def __init__(self, content: bytes, extra_tokens: tuple[str, ...] = ()):
        self.tokenizer = load_json_tokenizer(content)
        added_tokens = {
            idx: token.content
            for idx, token in self.tokenizer.get_added_tokens_decoder().items()
        }
        to_latin_1 = str.maketrans(_build_char_to_byte_map())
        vocabulary = self.tokenizer.get_vocab()
        self.first_extra_id = max(vocabulary.values()) + 1
        tokens = [b""] * self.first_extra_id + [
            token.encode() for token in extra_tokens
        ]
        for token, idx in vocabulary.items():
            tokens[idx] = (
                added_tokens[idx].encode()
                if idx in added_tokens
                else token.translate(to_latin_1).encode("latin-1")
            )
        self.token_bytes = pa.array(tokens, pa.large_binary())
        self.sizes = byte_sizes(self.token_bytes)
        self.starts_character = np.array(
            [bool(token) and token[0] >> 6 != 0b10 for token in tokens]
        )
        self.reach = PATTERN_CONTEXT_LENGTH + max(
            (self.sizes[idx] for idx in added_tokens), default=0
        )

    def _encode_whole(self, texts: list[str]) -> np.ndarray:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.concatenate(
            [EMPTY_IDS, *(np.array(e.ids, np.int32) for e in encodings)]
        )

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids of the pieces and each piece's offset into them.

        Adjacent pieces are encoded together where that doesn't change their tokens, and the result
        is split again by byte length.
        """
        data, offsets = to_byte_buffer(pieces)
        last_bytes = data[offsets[1:-1] - 1]
        can_merge = (
            (data[offsets[1:-1]] == ord(" "))
            & (last_bytes > 0x20)
            & (last_bytes < 0x7F)
        )
        can_merge[::PIECES_PER_CALL] = False
        chunks = binary_array(
            data, offsets[np.r_[True, ~can_merge, True][-len(offsets) :]]
        )
        batches = balanced_batches(chunks.cast(pa.large_string()), ENCODE_BATCH_BYTES)
        ids = np.concatenate(
            [EMPTY_IDS, *(self._encode_whole(batch.to_pylist()) for batch in batches)]
        )
        return ids, np.searchsorted(lengths_to_offsets(self.sizes[ids]), offsets)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct word in the batch only once."""
        pieces, piece_offsets = split_at_spaces(texts)
        dict_encoded = pieces.dictionary_encode()
        ids, offsets = self._encode_pieces(dict_encoded.dictionary)
        piece_ids = list_array(offsets, ids).take(dict_encoded.indices)
        return list_array(piece_ids.offsets.to_numpy()[piece_offsets], piece_ids.values)

    def bytes_of(self, ids: np.ndarray) -> bytes:
        return to_byte_buffer(self.token_bytes.take(ids))[0].tobytes()

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list, skipping unknown and null ids and replacing invalid UTF-8 with U+FFFD."""
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        batches = (
            self._decode(id_lists[row_slice], lengths[row_slice])
            for row_slice in balanced_slices(lengths, DECODE_BATCH_TOKENS)
        )
        return pa.array([text for batch in batches for text in batch], pa.string())

    def _decode(self, id_lists: pa.ListArray, lengths: np.ndarray) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.sizes)))
        data, offsets = to_byte_buffer(self.token_bytes.take(valid_ids))
        texts = binary_array(data, offsets[lengths_to_offsets(lengths)])
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _agree(self, old_ids: np.ndarray, new_ids: np.ndarray) -> bool:
        """Check that the ids match up to one token past `reach` bytes from the window's edge.

        The matching prefix must also end at least `reach` bytes before the merge boundary.
        """
        prefix_len = (
            np.searchsorted(lengths_to_offsets(self.sizes[old_ids]), self.reach) + 1
        )
        has_margin = self.sizes[old_ids[prefix_len:]].sum() >= self.reach
        return bool(has_margin) and np.array_equal(
            old_ids[:prefix_len], new_ids[:prefix_len]
        )

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the token ids of two adjacent texts into the ids of their concatenation."""
        width = self.reach
        while True:
            start = max(len(left) - width, 0)
            stop = min(width, len(right))
            while start > 0 and not self.starts_character[left[start]]:
                start -= 1
            while stop < len(right) and not self.starts_character[right[stop]]:
                stop += 1
            text = self.bytes_of(np.concatenate([left[start:], right[:stop]])).decode()
            window = self._encode_whole([text])
            left_matches = start == 0 or self._agree(left[start:], window)
            right_matches = stop == len(right) or self._agree(
                right[:stop][::-1], window[::-1]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], window, right[stop:]])
            width *= 2

    def concatenate(self, leaves: list[np.ndarray]) -> np.ndarray:
        middle = len(leaves) // 2
        if not middle:
            return leaves[0]
        return self.join(
            self.concatenate(leaves[:middle]), self.concatenate(leaves[middle:])
        )


def split_into_leaves(text: str, leaf_bytes: int) -> list[str]:
    """Recursively halve a text to fit `leaf_bytes`, splitting at character rather than word boundaries."""
    if len(text) < 2 or len(text.encode()) <= leaf_bytes:
        return [text]
    middle = len(text) // 2
    return split_into_leaves(text[:middle], leaf_bytes) + split_into_leaves(
        text[middle:], leaf_bytes
    )


def broadcast_vocabulary(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Read a tokenizers `.json` file on the driver, validate it and broadcast its contents."""
    content = Path(tokenizer_file).read_bytes()
    if not is_plain_byte_level(content):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(content)


def _pack_ids(id_lists: pa.ListArray) -> pa.Array:
    data = id_lists.flatten().to_numpy().astype("<u4").view(np.uint8)
    return binary_array(
        data, 4 * lengths_to_offsets(id_lists.value_lengths().to_numpy())
    ).cast(pa.binary())


def _build_outputs(
    bpe: ByteBpe, id_lists: pa.ListArray, names: Sequence[str]
) -> pa.StructArray:
    builders = {
        "token_ids": lambda x: x,
        "packed_ids": _pack_ids,
        "decoded": bpe.decode,
    }
    return struct_array(**{name: builders[name](id_lists) for name in names})


def _encode_leaves(
    texts: DataFrame, vocabulary: Broadcast, leaf_bytes: int
) -> DataFrame:
    """Return the `id`, `count` and encoded `leaves` of each distinct row.

    Duplicate rows are combined map-side, before the shuffle.
    """

    def split_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [split_into_leaves(text, leaf_bytes) for text in batch.to_pylist()],
            pa.list_(pa.string()),
        )

    leaves = make_text_udf(lambda: split_batch, "array<string>")("text")
    ids = make_text_udf(lambda: ByteBpe(vocabulary.value).encode, "array<int>")("leaf")
    return (
        texts.select("id", text_digest("text").alias("digest"), leaves.alias("leaves"))
        .select("id", "digest", posexplode("leaves").alias("place", "leaf"))
        .groupBy("id", "digest", "place", "leaf")
        .count()
        .select(
            "id", "digest", "count", struct("place", ids.alias("ids")).alias("leaf")
        )
        .groupBy("id", "digest", "count")
        .agg(sort_array(collect_list("leaf"))["ids"].alias("leaves"))
    )


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    outputs: Sequence[str] = ("token_ids",),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    leaf_bytes: int = LEAF_BYTES,
) -> DataFrame:
    """Return each row's id and tokens, matching the tokenizers library with `add_special_tokens=False`.

    `outputs` selects the output columns: `token_ids`, `packed_ids` (the ids as little-endian unsigned
    32-bit integers) and `decoded` (the ids decoded back to text). All are computed in one Python
    worker, whereas chaining `decode_tokens` would start a second one alongside it.

    Texts longer than `leaf_bytes` are encoded by tree concatenation, and shorter ones directly.
    Null or empty texts have no tokens. Duplicate rows are preserved, ids may be null or non-unique,
    empty input gives empty output, and other columns are ignored.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_file)
    return_type = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)

    def make_encoder():
        bpe = ByteBpe(vocabulary.value)
        return lambda texts: _build_outputs(bpe, bpe.encode(texts), outputs)

    def merge_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(vocabulary.value)
        release_memory()
        for leaves in (row for batch in batches for row in batch):
            ids = bpe.concatenate([leaf.values.to_numpy() for leaf in leaves.values])
            yield _build_outputs(bpe, list_array([0, len(ids)], ids), outputs)

    texts = docs.select(col(id_col).alias("id"), sanitize_utf8(text_col).alias("text"))
    is_long = coalesce(octet_length("text") > leaf_bytes, lit(False))
    encoded_col = make_text_udf(make_encoder, return_type)("text")
    short_df = texts.filter(~is_long).select("id", encoded_col.alias("encoded"))
    long_df = (
        _encode_leaves(texts.filter(is_long), vocabulary, leaf_bytes)
        .withColumn(
            "encoded",
            arrow_udf(merge_leaves, return_type).asNondeterministic()("leaves"),
        )
        .select("id", "encoded", explode(sequence(lit(1), "count")))
    )
    return short_df.union(long_df.select("id", "encoded")).select(
        col("id").alias(id_col), "encoded.*"
    )


def decode_tokens(
    df: DataFrame, tokenizer_file: str, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace a `decoded` column with the text of the token ids, including special tokens.

    A null or empty list decodes to an empty string, null and unknown ids are skipped, and invalid
    UTF-8 is replaced with U+FFFD. All rows and all other columns are preserved.
    """
    vocabulary = broadcast_vocabulary(df.sparkSession, tokenizer_file)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(ByteBpe(vocabulary.value).decode, batches)

    decoded = arrow_udf(decode, "string")(col(ids_col).cast("array<int>"))
    return with_struct_fields(df, struct(decoded.alias("decoded")))
