"""Test the language ID network's numerics and held-out accuracy on synthetic languages."""

import numpy as np
import pytest

from tallyhouse.llm import byte_network
from tallyhouse.llm.language_id import fit_language_model, identify_languages
from tests.frames import to_multiset
from tests.llm.corpus import documents, make_edge_case_rows, prose

COLUMNS = "doc_id long, text string, lang string"
# The first two languages share an alphabet, so only letter order distinguishes them.
LANGUAGES = {
    "forward": ("bat", "kel", "mor"),
    "backward": ("tab", "lek", "rom"),
    "cyrillic": ("да", "не", "мир"),
}


def make_labelled_rows(seeds):
    return [
        (seed, prose(seed, 30, syllables), lang)
        for seed in seeds
        for lang, syllables in LANGUAGES.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "nothing"), (2, "", "nothing"), (None, "text", None)]
    train_df = documents(spark, make_labelled_rows(range(30)) + invalid_rows, COLUMNS)
    return fit_language_model(train_df, max_documents=60, steps_per_language=30)


def test_identifies_language_of_held_out_texts(spark, model):
    rows = make_labelled_rows(range(100, 120))
    result_df = identify_languages(documents(spark, rows, COLUMNS), model)
    assert set(model.languages) == set(LANGUAGES)
    assert to_multiset(
        result_df.filter("score BETWEEN 0.8 AND 1").drop("score")
    ) == to_multiset((seed, lang) for seed, _, lang in rows)


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = f"{prose(1, 3000, LANGUAGES['forward'])} {prose(2, 7000, LANGUAGES['backward'])}"
    prediction = identify_languages(documents(spark, [(1, text)]), model).first()
    assert (prediction.lang_pred, prediction.score) == (
        "backward",
        pytest.approx(0.7, abs=0.03),
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = identify_languages(
        documents(spark, make_edge_case_rows()), model
    ).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_multiset(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == to_multiset(expected)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in predictions
    )


def test_predicts_undetermined_with_empty_training_set(spark):
    empty_df = documents(spark, [], COLUMNS)
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).isEmpty()
    assert to_multiset(
        identify_languages(documents(spark, [(1, "text")]), model)
    ) == to_multiset([(1, "und", 0)])


def test_windows_cover_every_byte_exactly_once():
    texts = [b"", b"x", prose(1, 200).encode(), b"y" * 124, b"z" * 125]
    windows, text_indices, lengths = byte_network.split_into_windows(texts)
    for i, text in enumerate(texts):
        text_windows = zip(windows[text_indices == i], lengths[text_indices == i])
        assert (
            b"".join(window[:length].tobytes() for window, length in text_windows)
            == text
        )


def test_gradients_agree_with_finite_differences():
    windows, labels, _ = byte_network.split_into_windows(
        [prose(seed, 20).encode() for seed in range(3)]
    )
    network = byte_network.train(windows, labels, classes=3, steps=1)

    def compute_loss(name, delta):
        perturbed = network._replace(
            **{name: (getattr(network, name) + delta).astype(np.float32)}
        )
        return -np.log(
            byte_network.predict_probabilities(perturbed, windows)[
                np.arange(len(labels)), labels
            ]
        ).mean()

    for name, grad in (
        byte_network.compute_gradients(network, windows, labels)._asdict().items()
    ):
        step = 0.002 * grad / np.linalg.norm(grad)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 0.004 == pytest.approx(np.linalg.norm(grad), rel=0.03), name
