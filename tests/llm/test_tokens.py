"""Test token counts and BPE encoding against the reference libraries' output on unsplit texts."""

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelmill.llm import bpe, queries, token_counts
from reelmill.llm.arrays import balanced_slices
from reelmill.llm.pieces import tokenizer_path
from reelmill.sources.tables import table
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    byte_level_tokenizer_path,
    make_docs_df,
    generate_text,
    make_df,
    add_conflicting_columns,
)

FRAGMENTS = [
    *"as'l !\n\té日🎬▁\u00a01",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|end",
    " the",
    "a" * 40,
    " " * 40,
]
TRICKY_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=120).map("".join)
LONG_TEXTS = [
    generate_text(1, 30_000),
    "a" * 70_001,
    " " * 40_000 + "x",
    generate_text(2, 9000).replace(" ", ""),
    "日本" * 9000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(byte_level_tokenizer_path())


@pytest.fixture(scope="module")
def own():
    return bpe.ByteBpe(Path(byte_level_tokenizer_path()).read_bytes())


@pytest.fixture(scope="module")
def counter():
    return token_counts.SentencePieceTokenCounter(
        Path(tokenizer_path(queries.SENTENCEPIECE_TOKENIZER)).read_bytes()
    )


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_batches_are_balanced_by_bytes():
    bounds = [
        (batch_slice.start, batch_slice.stop)
        for batch_slice in balanced_slices(np.array([4, 4, 4, 30, 0, 9, 1]), 10)
    ]
    assert bounds == [(0, 2), (2, 3), (3, 4), (4, 7)]


@settings(max_examples=300, deadline=None)
@given(st.lists(TRICKY_TEXTS, min_size=1, max_size=4))
def test_splitting_on_spaces_preserves_tokenization(library, own, counter, texts):
    assert own.encode(pa.array(texts)).to_pylist() == [
        encode_token_ids(library, text) for text in texts
    ]
    assert counter.can_cut
    assert token_counts.count_batch_tokens(
        counter, pa.array(texts)
    ).to_pylist() == counter.whole(texts)


@settings(max_examples=400, deadline=None)
@given(TRICKY_TEXTS, st.integers(1, 300))
def test_concatenated_leaves_match_full_text_encoding(library, own, text, leaf_bytes):
    leaves = [
        np.array(encode_token_ids(library, leaf), np.int32)
        for leaf in bpe.split_into_leaves(text, leaf_bytes)
    ]
    assert own.concatenate(leaves).tolist() == encode_token_ids(library, text)


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_count_tokens_handles_edge_cases(spark, name):
    path = tokenizer_path(name)
    is_json = name.endswith(".json")
    tokenizer = (
        Tokenizer.from_file(path)
        if is_json
        else SentencePieceProcessor(model_file=path)
    )
    rows = [*enumerate(EDGE_CASE_TEXTS + LONG_TEXTS), (None, "same"), (None, "same")]
    counts_df = token_counts.count_tokens(
        add_conflicting_columns(make_docs_df(spark, rows), "n_tokens"), path
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(
                encode_token_ids(tokenizer, text)
                if is_json
                else tokenizer.encode(text or "")
            ),
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)
    assert token_counts.count_tokens(make_docs_df(spark, []), path).isEmpty()


def test_encode_decode_round_trips_edge_cases(spark, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS + LONG_TEXTS),
        *[(None, LONG_TEXTS[0])] * 2,
        (0, LONG_TEXTS[1]),
        (4, "a"),
    ]
    encoded = bpe.encode_texts(
        add_conflicting_columns(make_docs_df(spark, rows)),
        byte_level_tokenizer_path(),
        leaf_bytes=4096,
    )
    decoded = bpe.decode_tokens(
        add_conflicting_columns(encoded, "decoded"), byte_level_tokenizer_path()
    )
    expected = [
        (doc_id, encode_token_ids(library, text), text or "") for doc_id, text in rows
    ]
    assert_rows_equal(decoded.select("doc_id", "token_ids", "decoded"), expected)
    assert bpe.encode_texts(
        make_docs_df(spark, []), byte_level_tokenizer_path()
    ).isEmpty()


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, library):
    partial_utf8_ids = [
        encode_token_ids(library, "🎬日")[:length] for length in range(5)
    ] + [list(range(90, 260))]
    tokens_df = make_df(
        spark,
        [(ids,) for ids in [*partial_utf8_ids, None, [64, None, -1, 99_999]]],
        token_ids=pa.list_(pa.int32()),
    )
    expected = [
        library.decode(ids, skip_special_tokens=False) for ids in partial_utf8_ids
    ] + ["", "a"]
    assert [
        row.decoded
        for row in bpe.decode_tokens(tokens_df, byte_level_tokenizer_path()).collect()
    ] == expected


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.encode_texts(make_docs_df(spark, []), tokenizer_path("word_bpe_49k.json"))


def test_sample_document_queries_match_reference_tokenizers(
    spark, small_dir, library, counter
):
    texts = dict(
        table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    counts = dict(zip(texts, counter.whole(list(texts.values()))))
    assert_rows_equal(
        queries.document_token_counts(spark, small_dir),
        [
            (doc_id, len(text.encode()), counts[doc_id], counts[doc_id] > 4096)
            for doc_id, text in texts.items()
        ],
    )
    encoded = {
        doc_id: np.array(encode_token_ids(library, text), "<u4")
        for doc_id, text in texts.items()
    }
    assert_rows_equal(
        queries.encoded_documents(spark, small_dir),
        [
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(texts[doc_id].encode()).hexdigest(),
            )
            for doc_id, ids in encoded.items()
        ],
    )
