"""Score documents with a Stupid Backoff n-gram language model, using joins and aggregations.

See Brants et al., "Large Language Models in Machine Translation" (EMNLP 2007). A word's score is
count(context, word) / count(context) for the longest context in which it was seen, multiplied by
`backoff` for each context word dropped.

The model is stored as one table of `key` and `count` per order and hash partition (`part`). Texts are
tokenized once and exploded into n-grams, which are co-partitioned with a count table and joined to it.
Word scores are then summed per text. Parts are shuffled one at a time to bound disk usage. N-grams are
shuffled as packed arrays, at less than half the cost of one row per n-gram (see `counting`).
"""

import json
import math
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from reelmill.llm.arrays import (
    BATCH_BYTES,
    list_array,
    lengths_to_offsets,
    segment_positions,
    concat_ranges,
    segment_sums,
)
from reelmill.llm.counting import TextBlocks
from reelmill.llm.words import ALPHANUMERIC, split_words, window_hashes
from reelmill.sources.folders import join_path, read_text, write_text
from reelmill.sources.scratch import (
    materialized,
    releasing_shuffles,
    new_scratch_path,
    scratch_scope,
)

DEFAULT_PARTS = 2
SUMMARY_FILE = "model.json"


@dataclass(frozen=True)
class BackoffModel:
    """Persisted counts of the n-grams up to `order` that occur at least `least_count` times.

    `words` is the total word count of the corpus.
    """

    path: str
    order: int
    words: int
    least_count: int
    parts: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BackoffModel":
        """Load the model that `count_ngrams` wrote to `path`."""
        if not (summary := read_text(spark, join_path(path, SUMMARY_FILE))):
            raise FileNotFoundError(f"{path} holds no finished model")
        return cls(**json.loads(summary) | {"path": path})

    def tables(self) -> list[tuple[int, int, int]]:
        """Return (order, part, number of parts) for each table. Unigrams are few, so they use one part."""
        parts_by_order = {
            order: self.parts if order > 1 else 1 for order in range(1, self.order + 1)
        }
        return [
            (order, part, parts_by_order[order])
            for order in parts_by_order
            for part in range(parts_by_order[order])
        ]

    def folder(self, order: int, part: int) -> str:
        return join_path(self.path, f"order={order}", f"part={part}")

    def counts(
        self, spark: SparkSession, order: int, part: int | None = None
    ) -> DataFrame:
        """Read the `key` and `count` of the n-grams of `order`, optionally from a single `part`."""
        parts = [
            table_part
            for table_order, table_part, _ in self.tables()
            if table_order == order and part in (table_part, None)
        ]
        paths = (self.folder(order, table_part) for table_part in parts)
        return spark.read.schema("key bigint, count bigint").parquet(*paths)


def _tokenize_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(rows["text"], ALPHANUMERIC)
    hashes = pa.DictionaryArray.from_arrays(words.codes, words.vocabulary_hashes())
    return pa.record_batch(
        {"id": rows["id"], "words": list_array(words.offsets, hashes)}
    )


def _build_blocks(
    docs: DataFrame, doc_id: Column, text_col: str, block_bytes: int
) -> TextBlocks:
    texts = docs.select(doc_id.alias("id"), col(text_col).cast("string").alias("text"))
    return TextBlocks(texts, block_bytes, _tokenize_batch)


def _word_counts(rows: pa.RecordBatch) -> np.ndarray:
    return rows["words"].value_lengths().to_numpy().astype(np.int64)


def _extract_ngrams(rows: pa.RecordBatch, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the end position and hash key of each n-gram."""
    words = rows["words"].flatten()
    lengths = _word_counts(rows)
    starts = concat_ranges(
        lengths_to_offsets(lengths)[:-1], np.maximum(lengths - order + 1, 0)
    )
    return starts + (order - 1), window_hashes(
        words.dictionary_decode().to_numpy(), starts, order
    )


def _indices_in_part(keys: np.ndarray, part: int, parts: int) -> np.ndarray:
    return np.flatnonzero(keys.astype(np.uint32) % np.uint32(parts) == part)


def _count_block_ngrams(
    rows: pa.RecordBatch, order: int, part: int, parts: int
) -> tuple[np.ndarray, np.ndarray]:
    _, keys = _extract_ngrams(rows, order)
    return np.unique(keys[_indices_in_part(keys, part, parts)], return_counts=True)


def _build_model(
    blocks: TextBlocks,
    path: str,
    order: int,
    least_count: int,
    parts: int,
    join_back: bool = False,
) -> tuple[BackoffModel, list[DataFrame]]:
    """Build and persist the model. With `join_back`, also return the blocks' join with each count table.

    Each table is joined right after it is written, to reuse the shuffle that counted its n-grams.
    The highest order needs the most disk space, so it is processed first, while little else is stored.
    """
    if min(order, least_count, parts) < 1:
        raise ValueError("order, least_count and parts must be at least 1")
    word_counts = blocks.each(
        lambda _, rows: pa.record_batch({"words": _word_counts(rows)}), "words bigint"
    )
    model = BackoffModel(
        path, order, word_counts.agg(F.sum("words")).first()[0] or 0, least_count, parts
    )
    spark, joined = word_counts.sparkSession, []
    for table_order, part, num_parts in reversed(model.tables()):
        count_fn = partial(
            _count_block_ngrams, order=table_order, part=part, parts=num_parts
        )
        table_path = model.folder(table_order, part)
        if join_back:
            with blocks.asking_once(count_fn) as shuffled_keys:
                blocks.count_table(count_fn, least_count, shuffled_keys).write.parquet(
                    table_path
                )
                joined.insert(
                    0,
                    blocks.joined_to(
                        count_fn, model.counts(spark, table_order, part), shuffled_keys
                    ),
                )
        else:
            with scratch_scope(spark):
                blocks.count_table(count_fn, least_count).write.parquet(table_path)
    write_text(spark, join_path(path, SUMMARY_FILE), json.dumps(asdict(model)))
    return model, joined


def count_ngrams(
    corpus: DataFrame,
    path: str,
    *,
    order: int = 3,
    least_count: int = 1,
    parts: int = DEFAULT_PARTS,
    text_col: str = "text",
    block_bytes: int = BATCH_BYTES,
) -> BackoffModel:
    """Count the n-grams of all texts, without truncation, and write the model to a new directory.

    N-grams that occur fewer than `least_count` times are pruned and treated as unseen. More `parts`
    reduce peak disk usage at the cost of more scans. Tokenization and edge cases are as in
    `backoff_scores`. Empty input produces a model with an empty vocabulary. Fails if `path` already
    contains a model.
    """
    with scratch_scope(corpus.sparkSession), releasing_shuffles(corpus.sparkSession):
        blocks = _build_blocks(corpus, lit(0), text_col, block_bytes)
        return _build_model(blocks, path, order, least_count, parts)[0]


def _score_block(
    rows: pa.RecordBatch,
    *counts: np.ndarray,
    tables: list,
    words: int,
    backoff: float,
    own: int,
) -> pa.Table:
    lengths = _word_counts(rows)
    max_order = tables[-1][0]
    # Row n holds the count of the (n + 1)-gram ending at each word, excluding that occurrence itself.
    ngram_counts = np.zeros((max_order, lengths.sum()), np.int64)
    for (order, part, parts), table_counts in zip(tables, counts):
        if part == 0:
            ends, keys = _extract_ngrams(rows, order)
        part_indices = _indices_in_part(keys, part, parts)
        inverse_indices = np.unique(keys[part_indices], return_inverse=True)[1]
        ngram_counts[order - 1, ends[part_indices]] = np.maximum(table_counts - own, 0)[
            inverse_indices
        ]
    relative_freq = (ngram_counts[0] + 1) / max(words - own + 1, 1)
    matched_order = np.ones(lengths.sum(), np.int64)
    for order in range(2, max_order + 1):
        seen = np.flatnonzero(ngram_counts[order - 1])
        context_counts = np.maximum(ngram_counts[order - 2, seen - 1], 1)
        relative_freq[seen], matched_order[seen] = (
            ngram_counts[order - 1, seen] / context_counts,
            order,
        )
    backoff_steps = (
        np.minimum(segment_positions(lengths) + 1, max_order) - matched_order
    )
    scores = np.log10(relative_freq) + backoff_steps * math.log10(backoff)
    doc_indices = np.repeat(np.arange(len(rows)), lengths)
    offsets = lengths_to_offsets(lengths)
    return pa.table(
        {
            "id": rows["id"],
            "n_words": lengths,
            "n_unknown": segment_sums(ngram_counts[0] == 0, offsets),
            "n_backed_off": segment_sums(backoff_steps > 0, offsets),
            "log10_score": np.bincount(doc_indices, scores, len(rows)).astype(
                np.float64
            ),
        }
    )


def _score_documents(
    ids: DataFrame,
    blocks: TextBlocks,
    model: BackoffModel,
    backoff: float,
    own: int,
    joined: list[DataFrame] | None = None,
) -> DataFrame:
    """Score the documents in `blocks`, reusing the count table joins in `joined` if given.

    `own` is subtracted from each count: 1 if the model was built from these texts (leave-one-out), else 0.
    """
    if not 0 < backoff <= 1:
        raise ValueError("backoff must be above 0 and at most 1")
    ((id_col, id_type),) = ids.dtypes
    joined = joined or [
        blocks.joined_to(
            partial(_count_block_ngrams, order=order, part=part, parts=parts),
            model.counts(ids.sparkSession, order, part),
        )
        for order, part, parts in model.tables()
    ]
    scores = blocks.with_answers(
        joined,
        partial(
            _score_block,
            tables=model.tables(),
            words=model.words,
            backoff=backoff,
            own=own,
        ),
        f"id {id_type}, n_words bigint, n_unknown bigint, n_backed_off bigint, log10_score double",
    )
    perplexity = F.pow(10.0, -try_divide("log10_score", "n_words"))
    return scores.withColumn("perplexity", perplexity).withColumnRenamed("id", id_col)


@materialized
def score_texts(
    docs: DataFrame,
    model: BackoffModel,
    *,
    backoff: float = 0.4,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Compute `backoff_scores` using a persisted model built from a separate corpus."""
    with releasing_shuffles(docs.sparkSession):
        blocks = _build_blocks(docs, col(id_col), text_col, block_bytes)
        return _score_documents(docs.select(id_col), blocks, model, backoff, own=0)


@materialized
def backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    *,
    order: int = 3,
    backoff: float = 0.4,
    parts: int = DEFAULT_PARTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return each row's id, `n_words`, `n_unknown`, `n_backed_off`, `log10_score` and `perplexity`.

    Counts come from all of `corpus`. If it is omitted, they come from all of `docs` and scoring is
    leave-one-out, since every word would otherwise match its own n-gram. Unigram scores are smoothed
    as (word count + 1) / (total corpus words + 1), so no word scores zero. The first words of a text
    have a shorter context, which incurs no backoff penalty.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lower-cased.
    N-grams are identified by 64-bit hashes. A text that is null or has no words gets a score of 0 and a
    null perplexity. Texts are never truncated, and identical texts get identical scores. Duplicate rows
    are each counted and returned, ids may be null, and other columns are ignored. Empty input produces
    empty output.
    """
    path = new_scratch_path(docs.sparkSession, "model")
    if corpus is not None:
        read_options = {"text_col": text_col, "block_bytes": block_bytes}
        model = count_ngrams(corpus, path, order=order, parts=parts, **read_options)
        return score_texts(docs, model, backoff=backoff, id_col=id_col, **read_options)
    with releasing_shuffles(docs.sparkSession):
        blocks = _build_blocks(docs, col(id_col), text_col, block_bytes)
        # Singleton n-grams have a leave-one-out count of 0, so pruning them doesn't change any score.
        model, joined = _build_model(
            blocks, path, order, least_count=2, parts=parts, join_back=True
        )
        return _score_documents(
            docs.select(id_col), blocks, model, backoff, own=1, joined=joined
        )
