"""Count the tokens in each text. The Python workers return only the counts, not the tokens."""

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct

from reelmill.llm.arrays import balanced_batches, segment_sums
from reelmill.llm.columns import make_text_udf, sanitize_utf8, with_struct_fields
from reelmill.llm.pieces import (
    ENCODE_BATCH_BYTES,
    split_at_spaces,
    is_plain_byte_level,
    load_json_tokenizer,
)

SPACE_MARK = "▁"


def _count_piece_tokens(
    pieces: pa.Array, count_fn: Callable[[list[str]], list[int]]
) -> np.ndarray:
    """Count tokens per piece, encoding each distinct piece once in batches of similar byte size."""
    dict_encoded = pieces.dictionary_encode()
    batches = balanced_batches(
        dict_encoded.dictionary.cast(pa.large_string()), ENCODE_BATCH_BYTES
    )
    counts = [count for batch in batches for count in count_fn(batch.to_pylist())]
    return np.array(counts, np.int64)[dict_encoded.indices.to_numpy()]


class SentencePieceTokenCounter:
    """Token counter for SentencePiece models.

    Splitting at spaces is safe if the model preserves them and they occur only at the start of tokens.
    """

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=content)
        vocab = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        probe = " A\tＡ  é "
        preserves_text = self.model.normalize(probe) == f" {probe}".replace(
            " ", SPACE_MARK
        )
        self.can_cut = preserves_text and not any(
            SPACE_MARK in token.lstrip(SPACE_MARK) for token in vocab
        )

    def whole(self, texts: list[str]) -> list[int]:
        return list(map(len, self.model.encode(texts, num_threads=1)))

    def continued(self, pieces: list[str]) -> list[int]:
        """Count tokens in continuation pieces, dropping the leading space because the model prepends one."""
        return self.whole([piece[1:] for piece in pieces])


class JsonTokenCounter:
    """Token counter for Hugging Face `tokenizers` JSON files.

    Splitting at spaces is safe for byte-level BPE, whose pre-tokenizer regex splits there anyway.
    """

    def __init__(self, content: bytes):
        self.tokenizer = load_json_tokenizer(content)
        self.can_cut = is_plain_byte_level(content)

    def whole(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    continued = whole


def count_batch_tokens(
    counter: SentencePieceTokenCounter | JsonTokenCounter, texts: pa.Array
) -> pa.Array:
    if not counter.can_cut:
        return pa.array(_count_piece_tokens(texts.fill_null(""), counter.whole))
    pieces, offsets = split_at_spaces(texts)
    is_first = np.zeros(len(pieces) + 1, bool)
    is_first[offsets] = True
    counts = np.empty(len(pieces), np.int64)
    for mask, count_fn in (
        (is_first[:-1], counter.whole),
        (~is_first[:-1], counter.continued),
    ):
        counts[mask] = _count_piece_tokens(pieces.filter(mask), count_fn)
    return pa.array(segment_sums(counts, offsets))


def count_tokens(
    docs: DataFrame, tokenizer_file: str, *, text_col: str = "text"
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` columns, using a SentencePiece `.model` or `tokenizers` `.json` file.

    No special tokens are added and nothing is truncated. Texts are split at boundaries that the
    tokenizer is verified never to cross, so memory use per call does not grow with text length. If
    the tokenizer has no such boundaries, texts are encoded whole. The file is read on the driver and
    broadcast to the executors.

    A null or empty text has 0 bytes and 0 tokens. All rows, including duplicates, and all columns are
    preserved, but existing `n_bytes` and `n_tokens` columns are replaced. Empty input produces empty
    output.
    """
    counter_cls = (
        SentencePieceTokenCounter
        if tokenizer_file.endswith(".model")
        else JsonTokenCounter
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_bytes()
    )

    def make_count_fn():
        counter = counter_cls(tokenizer_broadcast.value)
        return lambda texts: count_batch_tokens(counter, texts)

    n_bytes = coalesce(octet_length(col(text_col).cast("string")), lit(0)).cast(
        "bigint"
    )
    n_tokens = make_text_udf(make_count_fn, "bigint")(sanitize_utf8(text_col))
    return with_struct_fields(
        docs, struct(n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
    )
