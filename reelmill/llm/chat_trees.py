"""Pack conversations into prefix trees so that shared turns are trained on only once.

Conversations are sorted by their turn hashes, which makes those with a common prefix adjacent and
puts them in depth-first order. Range partitioning avoids skew: even a prefix shared by a third of
all conversations is spread over many tasks. Each task builds its trees in a single pass, keeping
the current path on a stack.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.llm.arrays import (
    BATCH_BYTES,
    balanced_slices,
    lengths_to_offsets,
    to_byte_buffer,
)
from reelmill.llm.bpe import ByteBpe, broadcast_vocabulary
from reelmill.llm.chat_template import ChatTemplate
from reelmill.llm.columns import sanitize_utf8
from reelmill.operators.sizing import get_shuffle_partitions

MAX_TREE_TOKENS = 32_768
MAX_TREE_CONVERSATIONS = 1024
TOKENS_PER_BATCH = 1 << 19

TREE_SCHEMA = (
    "token_ids array<int>, position_ids array<int>, loss_weights array<int>, "
    "nodes array<struct<start: int, end: int, parent: int, "
    "ancestors: array<struct<start: int, end: int>>>>, "
    "conversations array<struct<conv_id: {id_type}, node: int>>"
)
CONVERSATION_SCHEMA = (
    "conv_id {id_type}, turns array<struct<role: string, text: string>>, "
    "formatted string, loss_text string"
)


@dataclass
class Turn:
    """A formatted, tokenized turn. `trained` is the slice of tokens that contribute to the loss."""

    tokens: np.ndarray
    trained: slice


class PrefixTree:
    """A trie of turns in depth-first order. `path` holds the nodes of the last conversation added."""

    def __init__(self):
        self.turns: list[Turn] = []
        self.nodes: list[dict] = []
        self.first_positions: list[int] = []
        self.passing: list[int] = []
        self.conversations: list[dict] = []
        self.path: list[int] = []

    @property
    def size(self) -> int:
        return self.nodes[-1]["end"] if self.nodes else 0

    def shared_turns(self, turns: list[Turn]) -> int:
        matches = [
            np.array_equal(self.turns[node].tokens, turn.tokens)
            for node, turn in zip(self.path, turns)
        ]
        return [*matches, False].index(False)

    def _visible_below(self, parent: int) -> list[dict]:
        """Return the token intervals of `parent` and its ancestors, with adjacent intervals merged."""
        node = self.nodes[parent]
        intervals = list(node["ancestors"])
        start = node["start"]
        if intervals and intervals[-1]["end"] == start:
            start = intervals.pop()["start"]
        return [*intervals, {"start": start, "end": node["end"]}]

    def add(self, conv_id, turns: list[Turn], prefix_len: int) -> None:
        del self.path[prefix_len:]
        for turn in turns[prefix_len:]:
            parent = self.path[-1] if self.path else None
            ancestors = self._visible_below(parent) if self.path else []
            self.path.append(len(self.nodes))
            end = self.size + len(turn.tokens)
            self.nodes.append(
                {
                    "start": self.size,
                    "end": end,
                    "parent": parent,
                    "ancestors": ancestors,
                }
            )
            self.first_positions.append(
                sum(interval["end"] - interval["start"] for interval in ancestors)
            )
            self.turns.append(turn)
            self.passing.append(0)
        for node in self.path:
            self.passing[node] += 1
        self.conversations.append({"conv_id": conv_id, "node": self.path[-1]})

    def row(self) -> dict:
        positions = np.empty(self.size, np.int32)
        weights = np.zeros(self.size, np.int32)
        for turn, node, first_pos, num_conversations in zip(
            self.turns, self.nodes, self.first_positions, self.passing
        ):
            positions[node["start"] : node["end"]] = np.arange(
                first_pos, first_pos + len(turn.tokens)
            )
            weights[node["start"] : node["end"]][turn.trained] = num_conversations
        return {
            "token_ids": np.concatenate([turn.tokens for turn in self.turns]),
            "position_ids": positions,
            "loss_weights": weights,
            "nodes": self.nodes,
            "conversations": self.conversations,
        }


def _tokenize_conversations(
    batch: pa.RecordBatch, bpe: ByteBpe, template: ChatTemplate
) -> Iterator[tuple[object, list[Turn]]]:
    """Yield the id and tokenized turns of each conversation.

    Roles and texts are encoded separately and markers have dedicated ids, so no token spans a
    boundary between them.
    """
    turns = batch["turns"].flatten()
    roles, texts = (turns.field(name).to_pylist() for name in ("role", "text"))
    role_ids, text_ids = (
        bpe.encode(pa.array(map(template.escape, values), pa.string()))
        for values in (roles, texts)
    )
    opening, separator, closing = (
        np.array([bpe.first_extra_id + i], np.int32) for i in range(3)
    )
    tokenized_turns = []
    for role, header, body in zip(roles, role_ids, text_ids):
        tokens = np.concatenate(
            [
                opening,
                header.values.to_numpy(),
                separator,
                body.values.to_numpy(),
                closing,
            ]
        )
        loss_slice = (
            slice(len(header) + 2, -1) if role == template.trained_role else slice(0)
        )
        tokenized_turns.append(Turn(tokens, loss_slice))
    offsets = lengths_to_offsets(batch["turns"].value_lengths().to_numpy())
    for conv_id, start, stop in zip(batch["conv_id"].to_pylist(), offsets, offsets[1:]):
        yield conv_id, tokenized_turns[start:stop]


def _build_trees(
    conversations: Iterable[tuple[object, list[Turn]]],
    tree_tokens: int,
    tree_conversations: int,
) -> Iterator[dict]:
    tree = PrefixTree()
    for conv_id, turns in conversations:
        prefix_len = tree.shared_turns(turns)
        new_tokens = sum(len(turn.tokens) for turn in turns[prefix_len:])
        exceeds_token_limit = new_tokens > 0 and tree.size + new_tokens > tree_tokens
        is_full = exceeds_token_limit or len(tree.conversations) >= tree_conversations
        if tree.nodes and (is_full or not prefix_len):
            yield tree.row()
            tree, prefix_len = PrefixTree(), 0
        tree.add(conv_id, turns, prefix_len)
    if tree.nodes:
        yield tree.row()


def _to_record_batches(
    rows: Iterable[dict], size_field: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += len(row[size_field])
        if size >= TOKENS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def pack_conversations(
    turns: DataFrame,
    tokenizer_file: str,
    template: ChatTemplate = ChatTemplate(),
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    tree_tokens: int = MAX_TREE_TOKENS,
    tree_conversations: int = MAX_TREE_CONVERSATIONS,
) -> DataFrame:
    """Return one row per prefix tree of conversations with the same first turn, deduplicating shared turns.

    `token_ids` are byte-level BPE ids, with the template's three markers appended to the vocabulary.
    `position_ids` are relative to the start of the token's own conversation. `loss_weights` is the
    number of conversations sharing the token within the trained role's texts, and 0 elsewhere. A
    token attends causally within its node and to that node's `ancestors`, which are half-open
    intervals. `conversations` gives the last node of each conversation.

    A tree that would exceed `tree_tokens` or `tree_conversations`, or cross a partition boundary,
    continues in another row that repeats the shared turns. `tree_conversations` bounds the row size
    for duplicate conversations, which add no tokens. A conversation is a single record: it is never
    split and must fit in one task's memory.

    Turns are ordered by `turn`, nulls last, with ties broken by role and text. Duplicate rows become
    duplicate turns. A null role or text is treated as empty, rows with a null id form one
    conversation, other columns are ignored, and empty input gives empty output.
    """
    vocabulary = broadcast_vocabulary(turns.sparkSession, tokenizer_file)
    role, text = (
        coalesce(sanitize_utf8(name), lit("")) for name in (role_col, text_col)
    )
    turn = struct(
        isnull(turn_col),
        col(turn_col).alias("turn"),
        role.alias("role"),
        text.alias("text"),
    )
    conversations = (
        turns.groupBy(col(id_col).alias("conv_id"))
        .agg(
            sort_array(collect_list(turn)).alias("turns"),
            F.sum(octet_length(text) + 1).alias("size"),
        )
        .withColumn("path", transform("turns", lambda t: xxhash64(t.role, t.text)))
        .repartitionByRange(get_shuffle_partitions(turns), "path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
    )
    schema = StructType.fromDDL(TREE_SCHEMA.format(id_type=conversations.dtypes[0][1]))
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(vocabulary.value, template.markers)
        chunks = (
            b[row_slice]
            for b in batches
            for row_slice in balanced_slices(b["size"].to_numpy(), BATCH_BYTES)
        )
        tokenized = (
            conversation
            for chunk in chunks
            for conversation in _tokenize_conversations(chunk, bpe, template)
        )
        return _to_record_batches(
            _build_trees(tokenized, tree_tokens, tree_conversations),
            "token_ids",
            arrow_schema,
        )

    return conversations.mapInArrow(pack_partition, schema)


def _decode_conversation(
    tokens: np.ndarray, loss_mask: np.ndarray, bpe: ByteBpe, template: ChatTemplate
) -> dict:
    data, offsets = to_byte_buffer(bpe.token_bytes.take(tokens))
    formatted = data.tobytes()
    marker_idx = np.flatnonzero(tokens >= bpe.first_extra_id)
    # The segments between markers repeat in threes: role, text, and an empty gap before the next turn.
    segments = [
        formatted[start:end].decode()
        for start, end in zip(offsets[marker_idx + 1], offsets[marker_idx[1:]])
    ]
    roles, texts = (map(template.unescape, segments[i::3]) for i in (0, 1))
    return {
        "turns": [{"role": role, "text": text} for role, text in zip(roles, texts)],
        "formatted": formatted.decode(),
        "loss_text": template.unescape(
            data[np.repeat(loss_mask, np.diff(offsets))].tobytes().decode()
        ),
    }


def _decode_tree(
    tree: pa.StructScalar, bpe: ByteBpe, template: ChatTemplate
) -> Iterator[dict]:
    """Reconstruct each conversation from its attention intervals, as a model would see it."""
    token_ids, position_ids, weights = (
        tree[name].values.to_numpy()
        for name in ("token_ids", "position_ids", "loss_weights")
    )
    for conversation in tree["conversations"].as_py():
        conv_id, last_node = (
            conversation["conv_id"],
            tree["nodes"][conversation["node"]].as_py(),
        )
        indices = np.concatenate(
            [
                np.arange(span["start"], span["end"])
                for span in (*last_node["ancestors"], last_node)
            ]
        )
        if not np.array_equal(position_ids[indices], np.arange(len(indices))):
            raise ValueError(
                f"the positions of conversation {conv_id} are not consecutive"
            )
        decoded = _decode_conversation(
            token_ids[indices], weights[indices] > 0, bpe, template
        )
        yield {"conv_id": conv_id, **decoded}


def unpack_conversations(
    trees: DataFrame, tokenizer_file: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode trees into one row per conversation with its `turns`, `formatted` text and `loss_text`.

    `loss_text` is the unescaped text of all tokens that contribute to the loss. Other columns are
    ignored.
    """
    vocabulary = broadcast_vocabulary(trees.sparkSession, tokenizer_file)
    id_type = (
        trees.schema["conversations"]
        .dataType.elementType["conv_id"]
        .dataType.simpleString()
    )
    schema = StructType.fromDDL(CONVERSATION_SCHEMA.format(id_type=id_type))
    arrow_schema = to_arrow_schema(schema)

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(vocabulary.value, template.markers)
        rows = (tree for batch in batches for tree in batch.to_struct_array())
        decoded = (
            conversation
            for tree in rows
            for conversation in _decode_tree(tree, bpe, template)
        )
        return _to_record_batches(decoded, "formatted", arrow_schema)

    columns = "token_ids", "position_ids", "loss_weights", "nodes", "conversations"
    return trees.select(*columns).mapInArrow(unpack_partition, schema)
