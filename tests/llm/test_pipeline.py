import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelmill.llm.arrays import BATCH_BYTES
from reelmill.llm.columns import ARROW_BATCH_BYTES_KEY
from reelmill.sources.scratch import materialize
from reelmill.sources.tables import table
from tests.comparing import assert_rows_equal
from tests.llm.corpora import generate_text, make_df, add_conflicting_columns

FOOTER = "Subscribe to our letter for more"
BENCHMARK_ITEM = generate_text(500, 14)
CLEAN_TEXTS = {
    n: generate_text(n, 120, ("ba ko mi tu re", "zél xü qwy jø fyr")[n % 2])
    for n in range(12)
} | {12: generate_text(12, 30_000)}
COLUMN_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "n_chars": pa.int64(),
}


def documents():
    valid_rows = [
        (n, f"{text}\n{FOOTER}" if n < 6 else text) for n, text in CLEAN_TEXTS.items()
    ]
    rejected_rows = [
        (20, None),
        (21, ""),
        (22, "12 34 !!"),
        (23, FOOTER),
        (24, CLEAN_TEXTS[7]),
        (None, CLEAN_TEXTS[9]),
    ]
    rejected_rows += [
        valid_rows[8],
        (25, CLEAN_TEXTS[10] + " bako"),
        (26, f"{generate_text(26, 50)} {BENCHMARK_ITEM.upper()}"),
    ]
    return [
        (n, text, ("aa", "zz")[n % 2] if n in range(11) else None, len(text or ""))
        for n, text in valid_rows + rejected_rows
    ]


@pytest.fixture(autouse=True)
def large_batches(setting):
    with setting(ARROW_BATCH_BYTES_KEY, "64MB"):
        yield


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


def test_stages_filter_expected_rows_and_preserve_schema(spark, folder):
    docs = add_conflicting_columns(
        make_df(spark, documents(), **COLUMN_TYPES), "score", "n_dropped", "n_hit"
    )
    input_dtypes, row_counts = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(folder)))
        assert docs.dtypes == input_dtypes
        row_counts.append(docs.count())
    assert row_counts[2:] == [14, 13] and row_counts[1] == 18
    expected = CLEAN_TEXTS | {0: f"{CLEAN_TEXTS[0]}\n{FOOTER}"}
    assert_rows_equal(
        docs.select("doc_id", "text", "n_chars"),
        [(n, text, len(text)) for n, text in expected.items()],
    )
    encoded = corpus_pipeline.encode(spark, docs, str(folder))
    assert_rows_equal(encoded.select("doc_id", "text"), expected.items())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_edge_cases_in_isolation(spark, folder, name, stage):
    rows = [(1, None), (1, None), (2, ""), (None, " \n")]
    rows += [(None, CLEAN_TEXTS[0]), (3, CLEAN_TEXTS[12]), (3, CLEAN_TEXTS[1])]
    duplicate_rows = [(4, CLEAN_TEXTS[2])] * 2
    docs = add_conflicting_columns(
        make_df(spark, rows + duplicate_rows, **COLUMN_TYPES),
        "token_ids",
        "node",
        "n_hit",
    )
    expected = rows + (duplicate_rows[:1] if name == "near_dedup" else duplicate_rows)
    if name == "bpe_encoding":
        expected = [(doc_id, text or "") for doc_id, text in expected]
    assert_rows_equal(
        stage(spark, docs, str(folder)).select("doc_id", "text"), expected
    )


def test_language_filter_drops_unknown_languages_and_noise_but_keeps_sample(
    spark, medium_dir
):
    # Synthetic sentences in unseen languages, plus random keystrokes.
    rng = random.Random(0)
    unknown_texts = [
        "これは日本語の文章です。今日は天気がとても良いので、公園へ散歩に行きます。"
        * 3,
        "Это текст на русском языке. Сегодня хорошая погода, и мы идём гулять в парк. "
        * 3,
        "Tämä teksti on kirjoitettu suomeksi, ja kävelemme tänään yhdessä puistoon.",
        "aaaa " * 40,
        "".join(rng.choices("asdfghjklqwertzuiop   ", k=400)),
    ]
    docs = table(spark, medium_dir, "documents").select(*COLUMN_TYPES)
    mixed_docs = docs.union(
        make_df(spark, [(-1, text) for text in unknown_texts], **COLUMN_TYPES)
    )
    filtered_docs = corpus_pipeline.keep_known_languages(spark, mixed_docs, medium_dir)
    retained_ids = [row.doc_id for row in filtered_docs.collect()]
    assert -1 not in retained_ids and len(retained_ids) >= 0.99 * docs.count()


def test_pipeline_end_to_end(spark, folder):
    make_df(spark, documents(), **COLUMN_TYPES).write.parquet(
        str(folder / "documents.parquet")
    )
    expected = CLEAN_TEXTS | {0: f"{CLEAN_TEXTS[0]}\n{FOOTER}"}
    assert_rows_equal(
        corpus_pipeline.run(spark, str(folder)).select("doc_id", "text"),
        expected.items(),
    )


def test_pipeline_handles_empty_input(spark, folder):
    pq.write_table(pa.schema(COLUMN_TYPES).empty_table(), folder / "documents.parquet")
    result = corpus_pipeline.run(spark, str(folder))
    assert (
        result.columns == ["doc_id", "token_ids", "n_tokens", "text"]
        and result.isEmpty()
    )
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "64MB"


def test_arrow_batch_limit_persists_after_stage_returns(spark, folder):
    corpus_pipeline.encode(spark, make_df(spark, [], **COLUMN_TYPES), str(folder))
    assert int(spark.conf.get(ARROW_BATCH_BYTES_KEY)) <= 2 * BATCH_BYTES
