"""Test the GRU's gradients and its held-out accuracy on synthetic languages."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from stocktide.llm.gru import PAD_ID, ByteGru
from stocktide.llm.language_id import (
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from tests.building import collect_by_key, values
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, add_conflicting_columns

# The first two languages share an alphabet and differ only in letter order.
SYLLABLES = {
    "up": ["abc", "def", "gh"],
    "down": ["cba", "fed", "hg"],
    "kana": ["かな", "の", "です"],
}


def generate_language_text(language, rng, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(n_words)
    )


def generate_labelled_rows(rng, count):
    languages = rng.choices(list(SYLLABLES), [10, 2, 1], k=count)
    return [
        (doc_id, generate_language_text(lang, rng, rng.randint(3, 60)), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(None, "12 !", "digits"), (1, None, "void"), (1, "abc", None)]
    edge_case_rows.append((2, "abcdef ghabc", "stray"))
    docs_df = add_conflicting_columns(
        make_documents_df(generate_labelled_rows(Random(17), 400) + edge_case_rows),
        "excerpt",
        "row",
        "group",
    )
    return train_language_model(docs_df, TrainingConfig(docs_per_language=50, steps=50))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = [
        weight.astype(float) for weight in vars(ByteGru.untrained(4, 3, rng)).values()
    ]
    network = ByteGru(*weights)
    classes = np.array([2, 0])
    windows = np.array([[1, 2, 3, 1, 2], [3, 3, 1, PAD_ID, PAD_ID]])

    def compute_loss():
        probabilities = network.label_positions(windows)[:, classes, [0, 1]]
        return -np.log(probabilities[windows.T != PAD_ID]).mean()

    for weight, gradient in zip(weights, network.gradients(windows, classes)):
        delta = rng.normal(0, 1e-6, weight.shape)
        weight += delta
        loss_plus = compute_loss()
        weight -= 2 * delta
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )
        weight += delta


def test_predictions_ignore_padding_and_depend_on_later_bytes():
    predict = ByteGru.untrained(4, 2, np.random.default_rng(1)).label_positions
    baseline = predict(np.array([[5, 6, 7]]))
    assert np.allclose(predict(np.array([[5, 6, 7, PAD_ID, PAD_ID]]))[:3], baseline)
    assert not np.allclose(predict(np.array([[5, 6, 8]]))[0], baseline[0])


def test_identifies_language_of_held_out_texts(model):
    rows = generate_labelled_rows(Random(18), 300)
    actual = collect_by_key(
        identify_languages(make_documents_df(rows).drop("lang"), model),
        "doc_id",
        "lang_pred",
    )
    assert actual == {doc_id: language for doc_id, _, language in rows}
    assert model.languages == ("down", "kana", "stray", "up")


def test_probabilities_reflect_language_mix_of_long_text(model):
    rng = Random(19)
    mixed_text = f"{generate_language_text('up', rng, 20_000)} {generate_language_text('down', rng, 60_000)}"
    probabilities = dict(
        zip(model.languages, model.probabilities(pa.array([mixed_text]))[0])
    )
    assert probabilities == pytest.approx(
        {"down": 0.75, "up": 0.25, "kana": 0, "stray": 0}, abs=0.05
    )


def test_returns_prediction_for_every_edge_case_row(model):
    texts = [*EDGE_CASE_TEXTS, "12 345 !?", "🧵"]
    docs_df = add_conflicting_columns(
        make_documents_df([*enumerate(texts), *[(None, "abc def")] * 2]),
        "score",
        "found",
    )
    first, second, *predictions = values(identify_languages(docs_df, model))
    assert first == second and first[:2] == (None, "up")
    for text, (_, language, score) in zip(texts, predictions, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (language in model.languages and 0 < score <= 1) == has_letter
        assert has_letter or (language, score) == ("und", 0)


def test_training_is_independent_of_row_order_and_duplicates(spark):
    rows = generate_labelled_rows(Random(20), 200)
    config = TrainingConfig(docs_per_language=9, steps=2)
    baseline_model = train_language_model(make_documents_df(rows), config)
    retrained_model = train_language_model(
        make_documents_df(rows[::-1] * 2).repartition(5), config
    )
    assert np.array_equal(baseline_model.network.inputs, retrained_model.network.inputs)


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0)), ([(1, "a", "up")], ("up", 1))]
)
def test_handles_training_on_zero_or_one_language(spark, rows, answer):
    model = train_language_model(make_documents_df(rows))
    assert values(identify_languages(make_documents_df([(5, "text")]), model)) == [
        (5, *answer)
    ]
    assert identify_languages(make_documents_df([]), model).collect() == []
