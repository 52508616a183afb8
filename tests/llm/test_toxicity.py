"""Tests for ordinal regression on held-out rows. The insults are made up for the tests."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EMPTY,
    NULL,
    EDGE_CASE_ROWS,
    index_by_id,
    documents,
    generate_text,
    write_dataset,
)
from tests.support import assert_rows
from wickline.llm.queries import toxicity_severity
from wickline.llm.toxicity import (
    fit_cumulative_logit,
    fit_severity_model,
    score_severity,
)

INSULTS = ["", "grumble", "snarfl", "vexwick"]
GRADES_SCHEMA = "doc_id long, grade int"


def make_graded_text(seed, grade):
    suffixes = random.Random(seed).choices(["", "s", "ing", f"{seed:c}"], k=3)
    return " ".join(
        [
            generate_text(seed, 60),
            *(INSULTS[grade] + suffix + "!" for suffix in suffixes if grade),
        ]
    )


def test_fit_recovers_weights_and_thresholds_from_simulated_grades():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6000, 3))
    ranks = np.searchsorted(
        [-1, 0.5, 2], features @ [1.5, 0, -1] + rng.logistic(size=6000)
    )
    design_matrix = (*np.nonzero(features), features.ravel())
    weights, thresholds = fit_cumulative_logit(design_matrix, ranks, 3, sparsity=0)
    assert weights == pytest.approx([1.5, 0, -1], abs=0.12)
    assert thresholds == pytest.approx([-1, 0.5, 2], abs=0.12)
    assert fit_cumulative_logit(design_matrix, ranks, 3, sparsity=200)[0][1] == 0


def test_predicts_held_out_grades_and_does_not_flag_edge_cases(spark):
    rows = [(n, make_graded_text(n, n % 4)) for n in range(400)]
    grades = [(n, n % 4) for n in range(300)] + [
        (0, 0),
        (NULL, 0),
        (EMPTY, None),
        (None, 3),
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    model = fit_severity_model(docs, spark.createDataFrame(grades, GRADES_SCHEMA))
    assert (np.diff(model.thresholds) > 0).all()
    for doc_id, row in index_by_id(
        score_severity(documents(spark, rows[300:]), model)
    ).items():
        assert (row.grade, row.toxic) == (doc_id % 4, doc_id % 4 > 0)
        assert row.expected_severity == pytest.approx(row.grade, abs=0.3)
    edge_case_flags = score_severity(documents(spark, EDGE_CASE_ROWS), model).select(
        "doc_id", "toxic"
    )
    assert_rows(edge_case_flags, [(row[0], False) for row in EDGE_CASE_ROWS])
    toxic_suffix_docs = documents(
        spark, [(1, generate_text(0, 20_000) + " Vexwick" * 100)]
    )
    assert score_severity(toxic_suffix_docs, model).first().toxic


def test_grades_from_binary_labels_increase_with_insult_count(spark, tmp_path):
    insult_counts = [0, 0, 0, 2, 5, 10] * 50
    rows = [
        (n, generate_text(n, 80) + " grumble" * count)
        for n, count in enumerate(insult_counts)
    ]
    labels = [(n, 1, int(count > 0)) for n, count in enumerate(insult_counts[:240])] + [
        (240, 1, None)
    ]
    scores = index_by_id(
        toxicity_severity(spark, write_dataset(tmp_path, documents=rows, labels=labels))
    )
    assert [scores[n].grade for n in range(240, 300)] == [0, 0, 0, 1, 2, 3] * 10


def test_model_trained_on_single_grade_always_predicts_it(spark):
    docs = documents(spark, [(1, "ka"), (2, None)])
    model = fit_severity_model(docs, spark.createDataFrame([(1, 2)], GRADES_SCHEMA))
    assert_rows(score_severity(docs, model).select("expected_severity"), [(2.0,)] * 2)


def test_empty_dataset_returns_no_scores(spark, tmp_path):
    assert_rows(toxicity_severity(spark, write_dataset(tmp_path)), [])
