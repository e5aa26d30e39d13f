"""Tests for chat templating and conversation packing. All conversations here are synthetic."""

import hashlib
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelmill.llm import queries
from reelmill.llm.chat_template import ChatTemplate
from reelmill.llm.chat_trees import pack_conversations, unpack_conversations
from reelmill.sources.tables import table
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    byte_level_tokenizer_path,
    generate_text,
    make_df,
    add_conflicting_columns,
)

TEMPLATE = ChatTemplate()
CONTROL_TOKENS = [*TEMPLATE.markers, *TEMPLATE.reserved]


def turns_df(spark, rows):
    return make_df(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def conversation_rows(*conversations):
    """Build one row per turn, alternating between the user and assistant roles."""
    return [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for conv_id, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]


def expected_digests(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in turns_by_conv.items():
        turns = [turn[2:] for turn in sorted(turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        rendered_length = sum(
            len("".join(TEMPLATE.markers) + "".join(map(TEMPLATE.escape, turn)))
            for turn in turns
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[
            1
        ], rendered_length


@given(
    st.lists(st.sampled_from([*CONTROL_TOKENS, *"\\<[/s>\n|", "INST]"])).map("".join)
)
def test_escape_round_trips_and_leaves_no_control_tokens(text):
    escaped = TEMPLATE.escape(text)
    assert TEMPLATE.unescape(escaped) == text and not any(
        token in escaped for token in CONTROL_TOKENS
    )


def test_shared_turns_are_emitted_once(spark, setting):
    rows = conversation_rows(
        ["hi", "yes", "more", "one"],
        ["hi", "yes", "else"],
        ["hi", "no"],
        ["hi", "yes"],
        ["bye"],
    )
    with setting("spark.sql.shuffle.partitions", "1"):
        trees = pack_conversations(
            turns_df(spark, rows), byte_level_tokenizer_path()
        ).collect()
    tree = max(trees, key=lambda tree: len(tree.nodes))
    assert len(trees) == 2 and len(tree.nodes) == 6 and len(tree.conversations) == 4
    assert sorted(weight for weight in tree.loss_weights if weight) == [1, 1, 3]
    for node_index, node in enumerate(tree.nodes):
        ancestor_offsets, parent = [], node.parent
        while parent is not None:
            start, end, parent, _ = tree.nodes[parent]
            ancestor_offsets = [*range(start, end), *ancestor_offsets]
        assert [
            offset for span in node.ancestors for offset in range(span.start, span.end)
        ] == ancestor_offsets
        positions = range(
            len(ancestor_offsets), len(ancestor_offsets) + node.end - node.start
        )
        assert tree.position_ids[node.start : node.end] == list(positions)
        assert (
            node_index == 0
            or node.parent == node_index - 1
            or tree.nodes[node.parent].start in ancestor_offsets
        )


def test_conversations_with_shared_prefix_are_split_at_token_limit(spark):
    rows = conversation_rows(
        *(["same question", generate_text(seed, 20)] for seed in range(200))
    )
    trees = pack_conversations(
        turns_df(spark, rows), byte_level_tokenizer_path(), tree_tokens=500
    )
    sizes = [len(tree.token_ids) for tree in trees.collect()]
    assert max(sizes) <= 500 and len(sizes) < 50
    unpacked_df = unpack_conversations(trees, byte_level_tokenizer_path()).select(
        "conv_id", "loss_text"
    )
    assert_rows_equal(
        unpacked_df, [(seed, generate_text(seed, 20)) for seed in range(200)]
    )


@pytest.mark.parametrize("limit, sizes", [(2000, [1500]), (600, [600, 600, 300])])
def test_duplicates_share_a_tree_up_to_conversation_limit(spark, setting, limit, sizes):
    turns = turns_df(spark, conversation_rows(*[["hi", "yes"]] * 1500))
    with setting("spark.sql.shuffle.partitions", "1"):
        trees = pack_conversations(
            turns, byte_level_tokenizer_path(), tree_conversations=limit
        ).collect()
    assert [len(tree.conversations) for tree in trees] == sizes
    assert [max(tree.loss_weights) for tree in trees] == sizes


def test_edge_case_rows_round_trip(spark):
    rows = conversation_rows(
        EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[1:],
        CONTROL_TOKENS * 2,
        ["ends in \\", "\\", "x", "\\<s>"],
        ["q", generate_text(1, 50_000)],
    )
    ties = [
        (9, 0, "user", "b"),
        (9, 0, "user", "a"),
        (9, None, None, "last"),
        *[(9, 1, "assistant", "twice")] * 2,
    ]
    rows += [*ties, (None, 0, "<|im_sep|>", "no id")]
    turns = add_conflicting_columns(turns_df(spark, rows), "turns", "path")
    assert_rows_equal(queries.chat_digests(turns), expected_digests(rows))
    assert queries.chat_digests(turns_df(spark, [])).isEmpty()


def test_sample_conversations_match_expected_digests(spark, small_dir):
    turns = table(spark, small_dir, "conversations")
    assert_rows_equal(queries.chat_digests(turns), expected_digests(turns.collect()))


def test_rejects_unescapable_control_token():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(closing="\n")
