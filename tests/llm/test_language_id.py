"""Test GRU gradients against finite differences, and language ID accuracy on held-out data."""

import random
import string
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.building import read_rows
from tests.llm import corpus
from tidemark.llm import gru, queries
from tidemark.llm.language_id import (
    LanguageModel,
    identify_language,
    is_known_language,
    language_probabilities,
    train_language_model,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def make_two_language_docs() -> list[tuple]:
    texts = [(n, " ".join(corpus.words(40, n))) for n in range(20)]
    return [
        (n, text.upper(), "loud") if n % 2 else (n, text, "quiet") for n, text in texts
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = gru.Weights(
        *(values.astype(float) for values in gru.init_weights(3, 2, rng))
    )
    windows = np.array([[1, 2], [2, 0], [1, gru.PAD], [0, gru.PAD]])
    classes = np.array([0, 1])
    _, gradients = gru.loss_and_gradients(weights, windows, classes)
    for values, gradient in zip(weights, gradients):
        step = 1e-6 * rng.normal(size=values.shape)
        values += step
        loss_plus = gru.loss_and_gradients(weights, windows, classes)[0]
        values -= 2 * step
        loss_minus = gru.loss_and_gradients(weights, windows, classes)[0]
        values += step
        np.testing.assert_allclose(
            (loss_plus - loss_minus) / 2, (gradient * step).sum(), rtol=1e-5
        )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    weights = gru.init_weights(4, 3, np.random.default_rng(0))

    def predict(*window: int) -> np.ndarray:
        return gru.predict_probabilities(weights, np.array(window)[:, None])[..., 0]

    np.testing.assert_allclose(
        predict(1, 2, 3, gru.PAD), [*predict(1, 2, 3), [0, 0, 0]], atol=1e-6
    )
    assert (
        len(
            {tuple(predict(*window)[1]) for window in [(1, 2, 3), (9, 2, 3), (1, 2, 9)]}
        )
        == 3
    )


def test_handles_edge_case_rows_and_scores_full_text(frame):
    train_rows = [
        *make_two_language_docs(),
        (50, None, "null"),
        (51, "123", "digits"),
        (52, "abc", None),
    ]
    labelled_df = corpus.with_conflicting_columns(frame(LABELLED_SCHEMA, train_rows))
    model = train_language_model(labelled_df, updates=40)
    shuffled_df = frame(LABELLED_SCHEMA, train_rows[::-1] * 2).repartition(5)
    assert model.languages == ["loud", "quiet"]
    np.testing.assert_equal(
        train_language_model(shuffled_df, updates=40).weights, model.weights
    )

    texts = [None, "", " 12 ?! 🙂", "TEN HORSES", "ten horses", "ten horses"]
    texts.append("TEN HORSES " * 10_000 + "ten horses " * 20_000)
    docs = frame(corpus.DOCUMENTS_SCHEMA, list(enumerate(texts)))
    prediction_col = identify_language("text", model)
    is_known_col = is_known_language("text", model)
    result_df = docs.select(
        "doc_id", prediction_col, is_known_col, language_probabilities("text", model)
    )
    _, predictions, is_known, probs = zip(*sorted(result_df.collect()))
    assert [pred.lang for pred in predictions] == ["und"] * 3 + ["loud"] + ["quiet"] * 3
    assert [pred.score for pred in predictions[:3]] == [0, 0, 0] and 0.6 < probs[-1][
        1
    ] < 0.7
    assert is_known == (False, False, False, True, True, True, True)


def test_pooled_probabilities_match_reference_gru(frame):
    weights = gru.init_weights(5, 3, np.random.default_rng(1))

    def compute_hidden_states(window: bytes, direction: int) -> list[np.ndarray]:
        states = [np.zeros(5)]
        for byte in window:
            input_proj = weights.inputs[:, byte + direction * (gru.PAD + 1)]
            hidden_proj = states[-1] @ weights.recurrent[:, direction]
            update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            states.append(update * states[-1] + (1 - update) * candidate)
        return states[1:]

    def compute_pooled_probs(text: bytes) -> np.ndarray:
        byte_probs = []
        for window in (text[start : start + 64] for start in range(0, len(text), 64)):
            for state_pair in zip(
                compute_hidden_states(window, 0),
                compute_hidden_states(window[::-1], 1)[::-1],
            ):
                exp_logits = np.exp(
                    sum(map(np.matmul, weights.outputs, state_pair))
                    + weights.bias[:, 0]
                )
                byte_probs.append(exp_logits / exp_logits.sum())
        return np.mean(byte_probs, axis=0)

    docs = frame(
        corpus.DOCUMENTS_SCHEMA, list(enumerate(corpus.EDGE_CASE_TEXTS[2:-1]))
    ).coalesce(1)
    model = LanguageModel(["a", "b"], weights)
    for text, probs in docs.select(
        "text", language_probabilities("text", model)
    ).collect():
        np.testing.assert_allclose(
            probs, compute_pooled_probs(text.encode()), atol=1e-5
        )


def test_tie_resolves_to_first_language(frame):
    weights = gru.init_weights(4, 3, np.random.default_rng(0))
    uniform_model = LanguageModel(
        ["a", "b"], weights._replace(outputs=0 * weights.outputs)
    )
    docs = frame(corpus.DOCUMENTS_SCHEMA, [(1, "words")])
    assert docs.select(identify_language("text", uniform_model)).collect() == [
        (("a", 0.5),)
    ]


def make_synthetic_language_docs(n_languages: int) -> list[tuple]:
    """Generate 40 texts of 200 words per language. The languages share most of their syllables."""
    rng, rows = random.Random(n_languages), []
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    for language in range(n_languages):
        language_syllables = rng.sample(syllables, 40)
        words = [
            "".join(rng.choices(language_syllables, k=rng.randint(1, 4)))
            for _ in range(1500)
        ]
        rows += [
            (" ".join(rng.choices(words, k=200)), f"l{language}") for _ in range(40)
        ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def make_noise_docs(label: str) -> list[tuple]:
    """Generate noise with negative IDs: random letters, base64, punctuation and unknown scripts."""
    rng = random.Random(0)
    base64 = string.ascii_letters + string.digits + "+/"
    letters = string.ascii_lowercase + "    "
    symbols = string.punctuation + "ab"
    alphabets = letters, base64, symbols, "данные ", "数据语言"
    texts = ["".join(rng.choices(alphabet, k=600)) for alphabet in alphabets]
    return [(-1 - i, text, None if i else label) for i, text in enumerate(texts)]


@pytest.mark.parametrize("count", [4, 20, 40])
def test_keeps_clean_texts_and_drops_noise_for_any_language_count(frame, count):
    docs = frame(
        LABELLED_SCHEMA, make_synthetic_language_docs(count) + make_noise_docs("l0")
    )
    model = train_language_model(docs)
    prediction_cols = {
        "stays": is_known_language("text", model),
        "guess": identify_language("text", model),
    }
    rows = docs.withColumns(prediction_cols).drop("text").collect()
    clean_rows = [row for row in rows if row.doc_id >= 0]
    assert np.mean([row.stays for row in clean_rows]) >= 0.99
    assert not any(row.stays for row in rows if row.doc_id < 0)
    accuracy = np.mean([row.guess.lang == row.lang for row in clean_rows])
    assert (
        accuracy > 0.97
        and abs(np.mean([row.guess.score for row in clean_rows]) - accuracy) < 0.03
    )


def test_regional_tags_lower_score_without_dropping_rows(spark, given_data):
    regional_lang = expr(
        "if(lang = 'en', array('en-US', 'en-GB', 'en-AU')[doc_id % 3], lang)"
    )
    docs = queries.read_documents(spark, given_data).withColumn("lang", regional_lang)
    model = train_language_model(docs)
    prediction_cols = (
        is_known_language("text", model).cast("int"),
        identify_language("text", model).score,
    )
    keep_rate, mean_score = np.mean(
        docs.filter("lang like 'en-%'").select(*prediction_cols).collect(), axis=0
    )
    assert keep_rate >= 0.99 and 0.3 < mean_score < 0.45


def test_document_with_null_id_is_not_held_out(spark, frame, tmp_path):
    frame(LABELLED_SCHEMA, [(None, "ten horses", "quiet")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    (row,) = queries.document_languages(spark, str(tmp_path)).collect()
    assert row == (None, False, "quiet", 1.0)


def test_model_without_labels_predicts_undetermined_and_keeps_rows(frame):
    model = train_language_model(frame(LABELLED_SCHEMA, []))
    docs = frame(corpus.DOCUMENTS_SCHEMA, [(1, "words")])
    result_df = docs.select(
        identify_language("text", model), is_known_language("text", model)
    )
    assert result_df.collect() == [(("und", 0.0), True)]


def test_held_out_accuracy_on_sample_documents(spark, given_data):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(given_data, "documents")}
    rows = queries.document_languages(spark, given_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 < row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
