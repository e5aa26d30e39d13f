import random
import re

import numpy as np
import pyarrow as pa
import pytest

from reelmill.llm import decontamination
from reelmill.llm.decontamination import WindowSet, decontaminate, find_contamination
from reelmill.llm.words import ALPHANUMERIC, split_words
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    make_df,
    add_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (10, "One two three four five."),
    (9, "three FOUR five six"),
    (9, "três é"),
    (7, None),
    (8, "..."),
    (None, "nameless item"),
    (10, "One two three four five."),
]
DOCS = [
    (1, "zero ONE, two-three four! x"),
    (2, "one two three x three four five six"),
    (3, "Três É três é"),
    (4, None),
    (5, ""),
    (None, "a nameless item"),
    (6, "one two"),
    (6, "three four"),
    (7, generate_text(1, 60_000) + " two three four five six"),
]


def items_of(spark, rows):
    return add_conflicting_columns(
        make_df(spark, rows, item_id=pa.int64(), text=pa.string())
    )


@pytest.mark.parametrize("bytes_per_pass", [10_000, 100])
def test_contamination_matches_hand_computed_results(spark, bytes_per_pass):
    docs = add_conflicting_columns(
        make_docs_df(spark, [*DOCS, DOCS[0]]), "n_hit", "new"
    )
    result_df = find_contamination(
        docs, items_of(spark, BENCHMARK_ITEMS), window=4, bytes_per_pass=bytes_per_pass
    )
    expected = [
        (1, 6, 4, [10]),
        (2, 8, 4, [9]),
        (3, 4, 2, [9]),
        (4, 0, 0, []),
        (5, 0, 0, []),
        (None, 3, 2, []),
    ]
    expected += [(6, 2, 0, []), (6, 2, 0, []), (7, 60_005, 5, [9, 10]), expected[0]]
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def brute_force_contamination(docs, items, window: int):
    def tokenize_words(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    for doc_id, text in docs:
        words, hit_positions, matched_ids = tokenize_words(text), set(), set()
        for item_id, item in (
            (item_id, tokenize_words(item))
            for item_id, item in items
            if tokenize_words(item)
        ):
            size = min(window, len(item))
            ngrams = [
                item[start : start + size] for start in range(len(item) - size + 1)
            ]
            for start in (
                i for i in range(len(words)) if words[i : i + size] in ngrams
            ):
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids)


def test_random_texts_match_brute_force(spark):
    rng = random.Random(2)

    def random_text(num_words: int) -> str:
        return "".join(
            rng.choice("aAbcé7") + rng.choice([" ", ", ", "-\n"])
            for _ in range(num_words)
        )

    docs = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(random_text(rng.randrange(80)) for _ in range(150))]
        )
    )
    items = list(
        enumerate(
            [*EDGE_CASE_TEXTS[:4], *(random_text(rng.randint(3, 9)) for _ in range(12))]
        )
    )
    expected = list(brute_force_contamination(docs, items, 5))
    assert 30 < sum(n_hit > 0 for _, _, n_hit, _ in expected) < 140
    result_df = find_contamination(
        make_docs_df(spark, docs), items_of(spark, items), window=5
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_removes_contaminated_spans_or_documents(spark):
    docs = add_conflicting_columns(make_docs_df(spark, DOCS[:6]), "n_hit")
    items = items_of(spark, BENCHMARK_ITEMS)
    spans_removed_df = decontaminate(docs, items, remove="spans", window=4)
    assert [row.text for row in spans_removed_df.collect()] == [
        "zero ! x",
        "one two three x ",
        "Três É ",
        None,
        "",
        "a ",
    ]
    docs_removed_df = decontaminate(docs, items, window=4)
    assert docs_removed_df.columns == spans_removed_df.columns == docs.columns
    assert_rows_equal(
        docs_removed_df.select("doc_id", "n_hit"), [(4, "extra"), (5, "extra")]
    )


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda _, starts, size: np.zeros(len(starts), np.uint64),
    )
    windows = WindowSet.of(pa.table({"item_id": [1, 2], "text": ["a b c", "c"]}), 2)
    starts, _ = windows.occurrences(split_words(pa.array(["b a a b"]), ALPHANUMERIC))
    assert starts.tolist() == [2]


def test_empty_tables(spark):
    assert decontaminate(make_docs_df(spark, DOCS), items_of(spark, [])).count() == len(
        DOCS
    )
    assert find_contamination(
        make_docs_df(spark, []), items_of(spark, BENCHMARK_ITEMS)
    ).isEmpty()
