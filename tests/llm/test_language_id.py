import random

import numpy as np
import pyarrow as pa
import pytest

from reelmill.llm import queries, recurrent
from reelmill.llm.language_id import (
    fit_language_id_model,
    identify_languages,
    label_spans,
)
from reelmill.sources.tables import table
from tests.llm.corpora import (
    make_docs_df,
    generate_text,
    make_df,
    add_conflicting_columns,
)

SYLLABLES = {"aa": "ba ko mi tu re", "zz": "zél xü qwy jø fyr"}


def labelled_texts_df(spark, rows):
    return make_df(spark, rows, text=pa.string(), lang=pa.string())


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    edge_case_rows = [
        (None, "aa"),
        ("", "aa"),
        ("123", "digits"),
        ("unlabelled", None),
        rows[0],
    ]
    return fit_language_id_model(
        add_conflicting_columns(
            labelled_texts_df(spark, rows + edge_case_rows), "draw", "place"
        ),
        steps=60,
    )


def test_gradients_match_finite_differences():
    initial_weights = recurrent.init_weights(2, 2, np.random.default_rng(1))
    weights = {name: values.astype(float) for name, values in initial_weights.items()}
    symbols = np.array([[1, 2], [3, 1], [2, recurrent.PAD]])
    labels = np.array([0, 1])
    _, gradients = recurrent.compute_loss_and_gradients(weights, symbols, labels)

    def compute_perturbed_loss(values: np.ndarray, index: tuple, delta: float) -> float:
        values[index] += delta
        probabilities = recurrent.predict_position_probabilities(weights, symbols)[
            :, labels, [0, 1]
        ]
        values[index] -= delta
        return -np.log(probabilities[symbols != recurrent.PAD]).mean()

    for name, values in weights.items():
        for index in np.ndindex(values.shape):
            numerical_gradient = (
                compute_perturbed_loss(values, index, 1e-6)
                - compute_perturbed_loss(values, index, -1e-6)
            ) / 2e-6
            assert gradients[name][index] == pytest.approx(
                numerical_gradient, rel=1e-4, abs=1e-8
            ), (name, index)


def reference_byte_probabilities(weights: recurrent.Weights, data: bytes) -> np.ndarray:
    """Compute per-byte language probabilities with a textbook bidirectional GRU, without windowing."""
    logits = np.tile(weights["bias"].T, (len(data), 1)).astype(float)
    for direction, timesteps in enumerate(
        [range(len(data)), reversed(range(len(data)))]
    ):
        input_weights, recurrent_weights, output_weights = (
            weights[name][direction] for name in ("inputs", "recurrent", "output")
        )
        state = np.zeros(recurrent_weights.shape[-1])
        for t in timesteps:
            reset, update = 1 / (
                1 + np.exp(-input_weights[:2, data[t]] - state @ recurrent_weights[:2])
            )
            candidate = np.tanh(
                input_weights[2, data[t]] + reset * (state @ recurrent_weights[2])
            )
            state = update * state + (1 - update) * candidate
            logits[t] += output_weights @ state
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


def test_windowed_inference_matches_full_sequence_inference(spark, small_dir):
    docs = table(spark, small_dir, "documents")
    model = fit_language_id_model(docs)
    text = " ".join(row.text[:150] for row in docs.orderBy("doc_id").take(60))
    data = text.encode()
    expected = reference_byte_probabilities(model.weights, data)
    actual = label_spans(
        identify_languages(make_docs_df(spark, [(1, text)]), model), model
    ).first()
    letter_mask = [byte >= 0x80 or chr(byte).isalpha() for byte in data]
    assert actual.lang_shares == pytest.approx(
        expected[letter_mask].mean(axis=0), abs=2e-4
    )
    labels = [
        model.languages.index(span.lang)
        for span in actual.lang_spans
        for _ in range(*span[:2])
    ]
    assert np.mean(labels == expected.argmax(axis=1)) > 0.999


def test_training_covers_all_sections_of_long_text(spark):
    sections = {
        "aa": ["ba ko", "mi tu", "re lan"],
        "zz": ["zél xü", "qwy jø", "fyr ñö"],
    }
    rows = [
        (
            " ".join(generate_text(1, 2000, syllables) for syllables in sections[lang]),
            lang,
        )
        for lang in sections
    ]
    eval_df = labelled_texts_df(
        spark,
        [
            (generate_text(2, 20, syllables), lang)
            for lang in sections
            for syllables in sections[lang]
        ],
    )
    for row in identify_languages(
        eval_df, fit_language_id_model(labelled_texts_df(spark, rows), steps=60)
    ).collect():
        assert row.lang_pred == row.lang and min(row.score, row.familiarity) > 0.9


def test_model_scales_to_forty_languages(spark):
    rng = random.Random(0)
    syllable_pool = [c + v for c in "bdfgklmnprst" for v in "aeiou"]
    syllables = [" ".join(rng.sample(syllable_pool, 12)) for _ in range(40)]
    rows = [
        (generate_text(100 * n + k, 40, syllables[n]), f"l{n}")
        for k in range(25)
        for n in range(40)
    ]
    predictions = identify_languages(
        labelled_texts_df(spark, rows[800:]),
        fit_language_id_model(labelled_texts_df(spark, rows[:800])),
    )
    assert (
        predictions.filter("lang_pred = lang AND familiarity > 0.5").count()
        >= 0.98 * 200
    )


def test_familiarity_is_low_for_unknown_spelling_only(spark, model):
    known_texts = [generate_text(77, 50, syllables) for syllables in SYLLABLES.values()]
    unknown_texts = [
        generate_text(1, 50, "ab ok im ut er"),
        "bbbb " * 9,
        "тексты",
        None,
    ]
    docs = make_docs_df(
        spark,
        enumerate(
            [
                *known_texts,
                known_texts[1].upper(),
                " ".join(known_texts),
                *unknown_texts,
            ]
        ),
    )
    familiarities = [
        row.familiarity for row in identify_languages(docs, model).collect()
    ]
    assert min(familiarities[:4]) > 0.9 and max(familiarities[4:]) < 0.3


def test_padding_does_not_change_position_probabilities(model):
    symbols = np.frombuffer(b"bako mitu", np.uint8).astype(np.intp)[:, None]
    padded = np.vstack([symbols, np.full((20, 1), recurrent.PAD)])
    unpadded_probs, padded_probs = (
        recurrent.predict_position_probabilities(model.weights, s)
        for s in (symbols, padded)
    )
    assert np.allclose(unpadded_probs, padded_probs[: len(symbols)], atol=1e-6)


def test_identifies_held_out_documents(spark, medium_dir):
    predictions = queries.document_languages(spark, medium_dir).filter("held_out")
    rows = predictions.join(table(spark, medium_dir, "documents"), "doc_id").collect()
    assert (
        len(rows) > 200 and np.mean([row.lang_pred == row.lang for row in rows]) >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    mostly_zz_text = (
        generate_text(1, 2000, SYLLABLES["aa"])
        + " "
        + generate_text(2, 30_000, SYLLABLES["zz"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = ¼ 🎬"),
        (None, "bako remi"),
        (5, "zélxü"),
        (5, "zélxü"),
    ]
    docs = add_conflicting_columns(
        make_docs_df(spark, [*rows, (6, mostly_zz_text)]), "score"
    )
    result = identify_languages(docs, model).collect()
    assert model.languages == ("aa", "zz")
    assert [row.lang_pred for row in result] == [
        "und",
        "und",
        "und",
        "aa",
        "zz",
        "zz",
        "zz",
    ]
    assert [row.score for row in result[:3]] == [0, 0, 0] and result[0].row == "extra"


def test_mislabelled_training_row_does_not_degrade_predictions(spark):
    rows = [
        (generate_text(seed, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(40)
    ]
    docs = labelled_texts_df(
        spark, [*rows, (generate_text(99, 30, SYLLABLES["aa"]), "stray")]
    )
    predictions = identify_languages(
        labelled_texts_df(spark, rows), fit_language_id_model(docs, steps=60)
    ).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.8 for row in predictions)


def test_spans_mark_language_boundaries(spark, model):
    aa_text = generate_text(3, 60, SYLLABLES["aa"])
    zz_text = generate_text(4, 60, SYLLABLES["zz"])
    docs = make_docs_df(spark, [(1, None), (2, f"{aa_text} {zz_text}"), (3, "")])
    null_text_spans, spans, empty_text_spans = (
        row.lang_spans for row in label_spans(docs, model).collect()
    )
    assert null_text_spans == empty_text_spans == [] and spans[-1].end == len(
        f"{aa_text} {zz_text}".encode()
    )
    assert sum(s.end - s.start for s in spans if s.lang == "aa") == pytest.approx(
        len(aa_text), abs=12
    )


def test_handles_empty_training_and_inference_input(spark, model):
    untrained_model = fit_language_id_model(labelled_texts_df(spark, []))
    assert (
        identify_languages(make_docs_df(spark, [(1, "bako")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )
    assert (
        label_spans(make_docs_df(spark, [(1, "bako")]), untrained_model)
        .first()
        .lang_spans
        == []
    )
    assert identify_languages(make_docs_df(spark, []), model).isEmpty()
