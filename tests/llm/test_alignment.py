import hashlib
import random
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelmill.llm import alignment, queries
from reelmill.llm.alignment import (
    align_tokens,
    project_token_values,
    count_links,
    score_links,
    find_shared_cuts,
)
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

# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100 up.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(PRINTABLE_BYTES))


def sentencepiece_model_path() -> str:
    return tokenizer_path(queries.SENTENCEPIECE_TOKENIZER)


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_level = Tokenizer.from_file(byte_level_tokenizer_path())
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_file=sentencepiece_model_path())


def reference_alignment_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Encode the whole text with both tokenizers and split at their shared token boundaries."""
    if not text:
        return []
    a_tokenizer, b_tokenizer = libraries()
    encoded = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text)
    a_bytes = [
        bytes(c if c < 256 else NON_PRINTABLE_BYTES[c - 256] for c in map(ord, token))
        for token in encoded.tokens
    ]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in b_tokenizer.id_to_piece(b_ids)
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    a_index, b_index = (
        {offset: i for i, offset in enumerate(accumulate(map(len, side), initial=0))}
        for side in (a_bytes, b_bytes)
    )
    spans = pairwise(sorted(a_index.keys() & b_index.keys()))
    a_ids = encoded.ids
    return [
        (a_ids[a_index[start] : a_index[end]], b_ids[b_index[start] : b_index[end]])
        for start, end in spans
    ]


def brute_force_alignment(rows):
    doc_groups = [reference_alignment_groups(text) for _, text in rows]
    doc_links = [
        [(x, y) for xs, ys in groups for x in xs for y in ys] for groups in doc_groups
    ]
    counts = Counter(pair for links in doc_links for pair in set(links))
    max_counts = defaultdict(int)
    for (x, _), count in counts.items():
        max_counts[x] = max(max_counts[x], count)
    for (doc_id, _), groups, links in zip(rows, doc_groups, doc_links):
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        yield (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )


@pytest.mark.parametrize("share_in_common", [0, 0.002, 0.3, 1])
def test_find_shared_cuts_returns_exactly_the_shared_boundaries(share_in_common):
    rng = random.Random(1)
    text_ends = [0, 0, 7, 7, 1500, 4000]
    shared = {end for end in range(4000) if rng.random() < share_in_common} | set(
        text_ends
    )
    unshared = [end for end in range(4000) if end not in shared and rng.random() < 0.7]
    a_offsets, b_offsets = (
        np.array(sorted(shared.union(unshared[side::2]))) for side in (0, 1)
    )
    cuts = find_shared_cuts(a_offsets, b_offsets, np.searchsorted(a_offsets, text_ends))
    assert a_offsets[cuts].tolist() == sorted(shared)


@pytest.mark.parametrize("broadcast_pairs", [0, 40, 1 << 19])
def test_edge_cases_match_brute_force_at_any_broadcast_limit(
    spark, monkeypatch, broadcast_pairs
):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast_pairs)
    texts = [
        *EDGE_CASE_TEXTS,
        "<0x41> ",
        "a" * 301,
        " " * 70,
        "=" * 200,
        generate_text(1, 70_000),
        generate_text(2, 50),
    ]
    rows = [*enumerate(texts), (None, texts[5]), (6, texts[6]), (6, "same id")]
    docs = add_conflicting_columns(
        make_docs_df(spark, rows), "row_no", "alignment", "n_links"
    )
    assert_rows_equal(queries.alignment_digests(docs), brute_force_alignment(rows))


def test_sample_documents_match_brute_force(spark, small_dir):
    rows = table(spark, small_dir, "documents").select("doc_id", "text").collect()
    assert_rows_equal(
        queries.token_alignments(spark, small_dir), brute_force_alignment(rows)
    )


def test_groups_and_byte_offsets_are_correct_with_swapped_tokenizers(spark):
    texts = [*EDGE_CASE_TEXTS, "Übergröße  tokenisation 🎬"]
    docs = add_conflicting_columns(
        make_docs_df(spark, enumerate(texts)), "groups"
    ).coalesce(1)
    for row in align_tokens(
        docs, sentencepiece_model_path(), byte_level_tokenizer_path()
    ).collect():
        assert row.row == "extra" and row.n_groups == len(row.groups)
        assert [
            (group.b_ids, group.a_ids) for group in row.groups
        ] == reference_alignment_groups(row.text)
        for start, end, _, ids in row.groups:
            span_text = f" {row.text}".encode()[start:end].decode(errors="replace")
            assert span_text == libraries()[0].decode(ids)


def test_word_cache_reuse_and_eviction_across_batches(spark, setting, monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED_BYTES", 2000)
    rows = [(seed, generate_text(seed // 4, 30)) for seed in range(40)]
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
        assert_rows_equal(
            queries.alignment_digests(make_docs_df(spark, rows).coalesce(1)),
            brute_force_alignment(rows),
        )


def packed_groups_df(spark, rows):
    """Build a packed alignment DataFrame from (doc_id, groups) rows, using 4-byte token ids."""

    def pack_side(id_lists) -> list[bytes]:
        end_flags = b"".join(bytes(len(ids) - 1) + b"\1" for ids in id_lists)
        return [np.concatenate(id_lists).astype("<u4").tobytes(), end_flags]

    packed = [
        (doc_id, [field for side in zip(*groups) for field in pack_side(side)])
        for doc_id, groups in rows
    ]
    return spark.createDataFrame(
        packed, f"doc_id int, {alignment.PACKED_ALIGNMENT_SCHEMA}"
    )


def test_large_group_is_counted_without_materializing_token_pairs(spark):
    rows = [
        (1, [([5, 6] * 100_000, [7] * 300_000)]),
        (2, [([5], [7]), ([5], [80_000])]),
    ]
    counts = count_links(packed_groups_df(spark, rows))
    assert_rows_equal(counts, [(5, 7, 2, True), (5, 80_000, 1, False), (6, 7, 1, True)])
    expected = [(1, 6 * 10**10, 6 * 10**10, 9 * 10**10), (2, 2, 1, 3), (3, 1, 0, 0)]
    assert_rows_equal(
        score_links(packed_groups_df(spark, [*rows, (3, [([9], [7])])]), counts),
        expected,
    )


def test_empty_input_and_null_text(spark):
    assert queries.alignment_digests(make_docs_df(spark, [])).isEmpty()
    assert_rows_equal(
        queries.alignment_digests(make_docs_df(spark, [(1, None)])),
        [(1, 0, 0, 0, 0, 0, 0, "")],
    )


def carried(spark, rows) -> list:
    """Project per-token values from tokenizer A onto tokenizer B for each (text, values) row."""
    column_types = {
        "n": pa.int64(),
        "text": pa.string(),
        "scores": pa.list_(pa.float64()),
    }
    docs = make_df(spark, [(i, *row) for i, row in enumerate(rows)], **column_types)
    aligned_df = align_tokens(
        docs, byte_level_tokenizer_path(), sentencepiece_model_path(), packed=True
    )
    projected_df = aligned_df.select(
        "n", project_token_values(col("alignment"), col("scores"))
    )
    return [values for _, values in sorted(projected_df.collect())]


def test_projection_preserves_group_totals(spark):
    rng, rows, expected = random.Random(2), [], []
    for text in [
        *EDGE_CASE_TEXTS,
        generate_text(1, 80_000),
        *[generate_text(2, 30)] * 2,
    ]:
        groups = [
            ([-rng.random() for _ in a_ids], len(b_ids))
            for a_ids, b_ids in reference_alignment_groups(text)
        ]
        rows.append((text, [score for scores, _ in groups for score in scores]))
        expected.append(
            [sum(scores) / size for scores, size in groups for _ in range(size)]
        )
    for got, want in zip(carried(spark, rows), expected, strict=True):
        np.testing.assert_allclose(
            np.array(got), np.array(want), rtol=1e-12, strict=True
        )


def test_projection_handles_nulls_and_length_mismatches(spark):
    text = "the end"
    assert [
        (len(a_ids), len(b_ids)) for a_ids, b_ids in reference_alignment_groups(text)
    ] == [(1, 1), (1, 1)]
    value_lists = [
        None,
        [],
        [1.0],
        [None, 2.0],
        [-np.inf, np.nan],
        [1.0, 2.0, 3.0],
        [1.0, 2.0],
    ]
    expected = [None, None, None, [None, 2.0], [-np.inf, None], None, [1.0, 2.0]]
    assert carried(spark, [(text, values) for values in value_lists]) == expected
    assert carried(spark, [(None, []), (None, None), ("", [1.0])]) == [[], None, None]
    assert carried(spark, []) == []
