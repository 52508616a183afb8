"""Test the language identification model's held-out accuracy, calibration and rejection."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LONG,
    EDGE_CASE_ROWS,
    REPEATED,
    documents,
    generate_text,
    write_dataset,
)
from tests.support import assert_rows, assert_results_equal
from wickline.llm import language_id
from wickline.llm.language_id import fit_language_model, identify_languages
from wickline.llm.queries import document_languages, read_documents

TRAINING_ROWS = [
    (n, generate_text(n, 60, lang), lang) for n, lang in enumerate(["aa", "bb"] * 60)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, TRAINING_ROWS + EDGE_CASE_ROWS))


def predict_languages(spark, model, rows):
    return identify_languages(documents(spark, rows), model).drop("score")


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    df = document_languages(spark, data_dir).join(
        read_documents(spark, data_dir), "doc_id"
    )
    rows = df.filter("held_out").select("lang", "lang_pred", "score", "kept").collect()
    accuracy = np.mean([row.lang == row.lang_pred for row in rows])
    assert accuracy > 0.98 and np.mean([row.kept for row in rows]) > 0.98
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.02)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def fit_predict(rows):
        return document_languages(
            spark, write_dataset(tmp_path, documents=rows)
        ).toArrow()

    mislabeled = [
        (n, text, "cc" if crc32(b"%d" % n) % 3 == 1 else lang)
        for n, text, lang in TRAINING_ROWS
    ]
    assert_results_equal(fit_predict(mislabeled), fit_predict(TRAINING_ROWS))


def test_handles_edge_case_rows_and_unknown_script(spark, model):
    rows = [
        (1, "12 + 34 … ½"),
        (2, generate_text(0, 300) + " " + generate_text(0, 3000, "bb")),
        *EDGE_CASE_ROWS,
    ]
    undetermined = [
        (doc_id, "und", False) for doc_id, *_ in [rows[0], *EDGE_CASE_ROWS[:3]]
    ]
    identified = [(doc_id, "aa", True) for doc_id in (LONG, REPEATED, REPEATED, None)]
    assert_rows(
        predict_languages(spark, model, rows),
        [*undetermined, *identified, (2, "bb", True)],
    )
    (unknown,) = predict_languages(
        spark, model, [(1, "это совсем другой язык " * 100)]
    ).collect()
    assert unknown.lang_pred in model.languages and not unknown.kept


def test_rejects_indistinguishable_languages(spark):
    ambiguous_rows = [
        (n, generate_text(n, 60), lang) for n, lang in enumerate(["aa", "twin"] * 150)
    ]
    actual = predict_languages(
        spark,
        fit_language_model(documents(spark, ambiguous_rows)),
        [(1, generate_text("new", 500))],
    )
    assert not actual.first().kept


def test_scores_are_independent_of_window_size(model, monkeypatch):
    texts = pa.array([text for _, text, _ in TRAINING_ROWS[:9]] + ["", None, "k"])
    baseline = model.raw_logits(texts)
    monkeypatch.setattr(language_id, "_WINDOW_BYTES", 7)
    for actual, expected in zip(model.raw_logits(texts), baseline):
        np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_handles_empty_training_and_prediction_input(spark, model):
    untrained_model = fit_language_model(documents(spark, []))
    actual = predict_languages(spark, untrained_model, [(1, "ka"), (2, "")])
    assert_rows(actual, [(1, "und", True), (2, "und", False)])
    assert_rows(predict_languages(spark, model, []), [])
