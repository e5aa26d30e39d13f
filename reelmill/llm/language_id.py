"""Language identification with a byte-level recurrent network."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from reelmill.llm import recurrent
from reelmill.llm.arrays import (
    list_array,
    segment_positions,
    struct_array,
    to_byte_buffer,
)
from reelmill.llm.columns import make_text_udf, sanitize_utf8, with_struct_fields
from reelmill.llm.familiarity import (
    IS_LETTER_BYTE,
    familiarity,
    build_ngram_language_masks,
)
from reelmill.operators.joins import lookup_join
from reelmill.operators.ordering import top_k_per_group
from reelmill.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

OVERSAMPLING_FACTOR = 2
TRAINING_SEQUENCE_BYTES = 48
TRAINING_BATCH_SIZE = 96
SPLICED_SHARE = 0.25

WINDOW_BYTES = 512
CONTEXT_BYTES = 64
MAX_INFERENCE_BATCH_SIZE = 512
PROBABILITIES_PER_BATCH = 1 << 22

# Familiarity is computed against every language whose share is at least this fraction of the top share.
MINOR_LANGUAGE_RATIO = 0.25

_IS_LETTER_SYMBOL = np.append(IS_LETTER_BYTE, False)


@dataclass(frozen=True)
class LanguageIdModel:
    """Network weights, the language of each output class, and n-gram language masks (`spelling`)."""

    languages: tuple[str, ...]
    weights: recurrent.Weights
    spelling: np.ndarray


def _sample_per_language(
    docs: DataFrame, text_col: str, lang_col: str, rows_per_language: int, max_rows: int
):
    """Return a stratified sample of full texts, its languages, and the text count per language.

    Texts are selected in hash order. The sample has the columns `text`, `draw` (the text hash) and
    `label` (the language index). Texts are counted per language first, so that the scan can be filtered
    down to about twice the requested rows.
    """
    lang = col(lang_col).cast("string").alias("lang")
    labelled = docs.select(sanitize_utf8(text_col).alias("text"), lang).filter(
        isnotnull("lang")
    )
    lang_stats = labelled.groupBy("lang").agg(
        count("*").alias("rows"), approx_count_distinct("text").alias("texts")
    )
    with_stats = lookup_join(labelled, lang_stats, "lang", weight="rows").withColumn(
        "draw", xxhash64("text")
    )
    oversampled = with_stats.filter(
        pmod("draw", greatest("texts", lit(1)))
        < OVERSAMPLING_FACTOR * rows_per_language
    )
    with_letters = oversampled.filter(col("text").rlike(LETTER_PATTERN))
    texts = materialize(with_letters.select("lang", "draw", "text").distinct())
    top_k = top_k_per_group(texts.drop("text"), ["lang"], ["draw"], rows_per_language)
    selected = (
        top_k.orderBy("place", "draw", "lang").limit(max_rows).drop("place").toArrow()
    )
    lang_names = selected["lang"].to_numpy()
    languages, labels, counts = np.unique(
        lang_names, return_inverse=True, return_counts=True
    )
    sample_keys = docs.sparkSession.createDataFrame(
        selected.append_column("label", pa.array(labels, pa.int32()))
    )
    return (
        texts.join(broadcast(sample_keys), ["lang", "draw"]).drop("lang"),
        tuple(languages),
        counts,
    )


def _gather_symbols(
    data: np.ndarray, positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the bytes at `positions`, padding any position outside its text's bounds."""
    in_bounds = (positions >= starts) & (positions < ends)
    return np.where(
        in_bounds, data.take(positions, mode="clip"), np.intp(recurrent.PAD)
    )


def _sample_sequences(
    batches: Iterator[pa.RecordBatch], per_text: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Sample `per_text` training sequences at random offsets in each text. Runs on the executors."""
    for batch in batches:
        data, offsets = to_byte_buffer(batch["text"])
        text_seeds = batch["draw"].to_numpy().view(np.uint64).tolist()
        fractions = np.array(
            [
                np.random.default_rng([seed, text_seed]).random(per_text)
                for text_seed in text_seeds
            ]
        ).ravel()
        starts = np.repeat(offsets[:-1], per_text)
        ends = np.repeat(offsets[1:], per_text)
        seq_starts = starts + (
            fractions * np.maximum(ends - starts - TRAINING_SEQUENCE_BYTES + 1, 1)
        ).astype(np.int64)
        symbols = _gather_symbols(
            data, seq_starts + np.arange(TRAINING_SEQUENCE_BYTES)[:, None], starts, ends
        )
        list_offsets = np.arange(len(batch) + 1) * per_text * TRAINING_SEQUENCE_BYTES
        symbol_lists = list_array(list_offsets, symbols.T.ravel().astype(np.int16))
        yield batch.select(["label", "draw"]).append_column("symbols", symbol_lists)


def _splice_sequences(
    symbols: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Splice some sequences with their batch neighbour, so that the network learns language boundaries."""
    timesteps, seq_indices = np.indices(symbols.shape)
    splice_points = rng.integers(round(len(symbols) / SPLICED_SHARE), size=len(labels))
    source_indices = seq_indices - (timesteps > splice_points)
    return symbols[timesteps, source_indices], labels[source_indices]


def _train(
    weights: recurrent.Weights, sample: DataFrame, num_texts: int, steps: int, seed: int
) -> None:
    """Train `weights` in place, collecting only the sampled sequences to the driver, not the full texts."""
    per_text = math.ceil(steps * TRAINING_BATCH_SIZE / num_texts)
    rng = np.random.default_rng(seed)
    sample_fn = partial(_sample_sequences, per_text=per_text, seed=seed)
    sequences = sample.mapInArrow(
        sample_fn, "label int, draw bigint, symbols array<smallint>"
    ).toArrow()
    sequences = sequences.sort_by([("label", "ascending"), ("draw", "ascending")])
    symbols = (
        pc.list_flatten(sequences["symbols"])
        .to_numpy()
        .reshape(-1, TRAINING_SEQUENCE_BYTES)
    )
    labels = np.repeat(sequences["label"].to_numpy(), per_text)
    batch_indices = rng.permutation(len(labels))[: steps * TRAINING_BATCH_SIZE].reshape(
        steps, TRAINING_BATCH_SIZE
    )
    batches = (
        _splice_sequences(symbols[indices].T, labels[indices], rng)
        for indices in batch_indices
    )
    recurrent.train(weights, batches, steps, rate=0.03)


def fit_language_id_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    rows_per_language: int = 1000,
    sample_rows: int = 50_000,
    hidden: int | None = None,
    steps: int | None = None,
    seed: int = 0,
) -> LanguageIdModel:
    """Train a model on a bounded sample of the labelled rows whose text contains a letter.

    The sample has at most `rows_per_language` full texts per language and `sample_rows` in total.
    It is deduplicated and selected by text hash, so it doesn't depend on ids or partitioning. Each step
    samples short sequences at random offsets, weighting all texts equally, so a label found only on an
    outlier row has negligible influence. Empty input produces a model with no languages.

    By default, the number of `hidden` units and training `steps` scale with the effective number of
    languages in the sample: from 8 and 200 for four languages, to 64 and 4,000 for several hundred.
    """
    with scratch_scope(docs.sparkSession):
        sample, languages, counts = _sample_per_language(
            docs, text_col, lang_col, rows_per_language, sample_rows
        )
        effective_num_languages = counts.sum() ** 2 / max(np.square(counts).sum(), 1)
        hidden = hidden or min(
            max(4 * round(math.sqrt(effective_num_languages)), 8), 64
        )
        steps = steps or min(max(round(25 * effective_num_languages), 200), 4000)
        weights = recurrent.init_weights(
            hidden, len(languages), np.random.default_rng(seed)
        )
        if len(languages) > 1:
            _train(weights, sample, counts.sum(), steps, seed)
        return LanguageIdModel(languages, weights, build_ngram_language_masks(sample))


def _predict_windows(
    model: LanguageIdModel, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the text indices, bytes and per-byte language probabilities for each batch of windows.

    Windows overlap by `CONTEXT_BYTES` on each side, so that the hidden state is warmed up in both
    directions before it reaches the window.
    """
    data, offsets = to_byte_buffer(texts)
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    window_starts = (
        offsets[text_indices] + segment_positions(window_counts) * WINDOW_BYTES
    )
    batch_size = min(
        MAX_INFERENCE_BATCH_SIZE,
        PROBABILITIES_PER_BATCH // (WINDOW_BYTES * len(model.languages) or 1) + 1,
    )
    for batch_start in range(0, len(text_indices), batch_size):
        rows = text_indices[batch_start : batch_start + batch_size]
        relative_positions = np.arange(-CONTEXT_BYTES, WINDOW_BYTES + CONTEXT_BYTES)[
            :, None
        ]
        positions = (
            window_starts[batch_start : batch_start + batch_size] + relative_positions
        )
        symbols = _gather_symbols(data, positions, offsets[rows], offsets[rows + 1])
        probabilities = recurrent.predict_position_probabilities(
            model.weights, symbols, margin=CONTEXT_BYTES
        )
        yield rows, symbols[CONTEXT_BYTES:][:WINDOW_BYTES], probabilities


def _pool_predictions(model: LanguageIdModel, texts: pa.Array) -> pa.StructArray:
    is_scorable = (
        pc.match_substring_regex(texts, LETTER_PATTERN)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    is_scorable &= bool(model.languages)
    prob_sums = np.zeros((len(texts), len(model.languages) + 1))
    for rows, symbols, probabilities in _predict_windows(
        model, texts.filter(is_scorable)
    ):
        probabilities *= _IS_LETTER_SYMBOL.take(symbols)[:, None]
        np.add.at(
            prob_sums[:, 1:],
            np.flatnonzero(is_scorable)[rows],
            probabilities.sum(axis=0).T,
        )
    shares = prob_sums / np.maximum(prob_sums.sum(axis=1, keepdims=True), 1e-30)
    languages = pa.array([UNDETERMINED, *model.languages])
    scores = shares.max(axis=1)
    is_in_language = shares[:, 1:] >= MINOR_LANGUAGE_RATIO * scores[:, None]
    return struct_array(
        lang_pred=languages.take(shares.argmax(axis=1)),
        score=scores,
        familiarity=familiarity(model.spelling, texts, is_in_language) * is_scorable,
        lang_shares=list_array(
            np.arange(len(texts) + 1) * len(model.languages), shares[:, 1:].ravel()
        ),
    )


def identify_languages(
    docs: DataFrame, model: LanguageIdModel, *, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its probability `score`, `familiarity`, and the per-language `lang_shares`.

    A bidirectional network classifies every byte without truncating the text, and the probabilities
    are averaged over the letter bytes. Ties are broken by language name, which is the order of
    `model.languages`. The prediction is always a training language, so use `familiarity` to detect
    out-of-distribution text. It is the fraction of the text's n-grams seen in training for the detected
    languages: near 1 for text in those languages, and low for unseen languages and noise.

    Null texts and texts without letters get `und` with a score and familiarity of 0, as do all texts
    if the model has no languages. All rows, including duplicates, and all columns are preserved, except
    that existing columns with the output names are overwritten. Empty input produces empty output.
    """
    return_type = (
        "lang_pred string, score double, familiarity double, lang_shares array<double>"
    )
    predict_udf = make_text_udf(
        lambda: lambda texts: _pool_predictions(model, texts), return_type
    )
    return with_struct_fields(docs, predict_udf(sanitize_utf8(text_col)))


def _predict_spans(model: LanguageIdModel, texts: pa.Array) -> pa.ListArray:
    _, offsets = to_byte_buffer(texts)
    offsets = offsets * bool(model.languages)
    label_chunks = [
        probabilities.argmax(axis=1).T[symbols.T != recurrent.PAD]
        for _, symbols, probabilities in (
            _predict_windows(model, texts) if model.languages else ()
        )
    ]
    labels = np.concatenate([np.empty(0, np.intp), *label_chunks])
    boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, offsets)
    span_offsets = np.searchsorted(boundaries, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    languages = pa.array(model.languages, pa.string()).take(labels[boundaries[:-1]])
    return list_array(
        span_offsets,
        struct_array(
            start=boundaries[:-1] - text_starts,
            end=boundaries[1:] - text_starts,
            lang=languages,
        ),
    )


def label_spans(
    docs: DataFrame, model: LanguageIdModel, *, text_col: str = "text"
) -> DataFrame:
    """Add `lang_spans`, the contiguous byte ranges that share a predicted language.

    Null and empty texts have no spans. Rows and other columns are preserved as in `identify_languages`.
    """
    return_type = "array<struct<start: bigint, end: bigint, lang: string>>"
    spans_udf = make_text_udf(
        lambda: lambda texts: _predict_spans(model, texts), return_type
    )
    return with_struct_fields(
        docs, struct(spans_udf(sanitize_utf8(text_col)).alias("lang_spans"))
    )
