"""Tests for the byte-level CNN language classifier and its accuracy on held-out documents."""

import zlib

import numpy as np
import pytest

from statloom.llm import jobs
from statloom.llm.byte_cnn import WINDOW_BYTES, ByteCnn
from statloom.llm.language_id import train_language_model, with_languages
from tests.llm.corpora import make_corpus, edge_case_rows, random_text

_LETTERS = {"low": "abcdefghijk", "high": "nopqrstuvwx", "greek": "αβγδεζηθικλ"}


def _text(language, seed, n_words):
    """Generate random text in a synthetic language."""
    return random_text(seed, n_words).translate(
        str.maketrans("w0123456789", _LETTERS[language])
    )


def _make_labelled_corpus(spark):
    rows = [
        (n, _text(language, n, 60), language)
        for n, language in enumerate([*_LETTERS] * 8)
    ]
    duplicates = [(100 + n, _text("low", 0, 60), "low") for n in range(50)]
    invalid_rows = [
        (1, None, "none"),
        (2, "12 34", "digits"),
        (3, _text("high", 1, 500), None),
    ]
    return make_corpus(spark, rows + duplicates + invalid_rows, "lang")


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(_make_labelled_corpus(spark), steps=60)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    untrained = ByteCnn.untrained(3, rng)
    *filters, weights, biases = (
        parameter.astype(float) for parameter in untrained.parameters
    )
    network = ByteCnn(filters, weights, biases)
    windows = rng.integers(0, 30, (WINDOW_BYTES, 5))
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        step = rng.normal(0, 1e-8, parameter.shape)
        loss_before = compute_loss()
        parameter += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ["greek", "high", "low"]


def test_model_is_independent_of_partitioning(spark):
    models = [
        train_language_model(
            _make_labelled_corpus(spark).repartition(n_partitions),
            max_windows=20,
            steps=5,
        )
        for n_partitions in (1, 5)
    ]
    assert all(map(np.array_equal, *(model.network.parameters for model in models)))


def test_prediction_uses_full_text(spark, model):
    text = _text("low", 1, 300) + " " + _text("high", 2, 900)
    [row] = with_languages(
        make_corpus(spark, [(1, text, "low")], "lang"), model
    ).collect()
    assert row.lang_pred == "high" and 0.65 < row.score < 0.8


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = with_languages(
        make_corpus(spark, [*edge_case_rows(), (0, "1 + 2"), (0, "🙂")]), model
    ).collect()
    assert len(rows) == len(edge_case_rows()) + 2
    assert len({row[1:] for row in rows}) == len({row.text for row in rows})
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_predicts_undetermined_without_training_data(spark):
    empty_model = train_language_model(make_corpus(spark, [], "lang"))
    assert with_languages(make_corpus(spark, [(1, "abc")]), empty_model).collect() == [
        (1, "abc", "und", 0)
    ]


def test_job_is_accurate_on_held_out_documents(spark, data_dir, sample_documents):
    labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    rows = jobs.document_languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
