"""Toxicity severity scoring using ordinal regression with a cumulative logit link.

This is the proportional-odds model of McCullagh, "Regression Models for Ordinal Data" (1980):
``P(grade > k) = sigmoid(weights . features - thresholds[k])``, with one weight vector shared by all
ordered thresholds. Features are counts of hashed words and word stems, normalized for text length.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, sqrt, stddev_pop, xxhash64

from wickline.llm import parcels
from wickline.llm.arrays import (
    columns_to_numpy,
    splitmix64,
    bounds_to_segment_ids,
    find_run_bounds,
    split_text_batches,
)
from wickline.llm.frames import (
    bounded_sample,
    estimate_word_count,
    materialize_step,
    select_texts,
)
from wickline.llm.words import letter_bytes, split_words_from_bytes
from wickline.operators.joins import broadcast_if_small

# Byte lengths of the word prefixes used as features, to cover inflections.
STEM_BYTES = (4, 5, 6, 7)
MAX_FEATURES = 1000
SPARSITY = 0.3
# Feature selection cutoff: minimum absolute z-score of the mean grade of texts with the feature.
_MIN_ASSOCIATION = 2
_TRAINING_STEPS = 500

# A sparse feature matrix in COO format: row indices, column indices and values.
DesignMatrix = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SeverityModel:
    """Fitted ordinal model. ``thresholds[k]`` separates ``grades[k]`` from ``grades[k + 1]``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_features: int = MAX_FEATURES,
    sparsity: float = SPARSITY,
) -> SeverityModel:
    """Fit a model to ``labels``, which has ``doc_id`` and an integer ``grade`` (0 is non-toxic).

    At most ``max_rows`` labeled documents are used. Spark selects the ``max_features`` features
    most strongly associated with the grade, and only their values are collected. ``sparsity`` is
    the L1 penalty. Null grades are ignored, and examples are deduplicated by text and grade. With
    only one distinct grade the model always predicts it; with none, it predicts 0.
    """
    return _fit(_sample_graded_docs(docs, labels, max_rows), max_features, sparsity)


def grades_from_flags(
    docs: DataFrame, flags: DataFrame, levels: int = 3, max_rows: int = 20_000
) -> DataFrame:
    """Derive ``grade`` pseudo-labels for a sample of documents from binary ``toxic`` flags.

    Non-toxic documents get 0. Toxic ones are binned into quantiles 1 to ``levels`` by the density
    of words that distinguish toxic text. Prefer human-labeled grades when available.
    """
    labels = flags.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("grade")
    )
    sample = _sample_graded_docs(docs, labels, max_rows)
    model = _fit(sample, MAX_FEATURES, SPARSITY)
    scores = materialize_step(score_severity(sample.where("grade = 1"), model))
    cutoffs = scores.approxQuantile(
        "evidence", [level / levels for level in range(1, levels)], 0
    )
    grade = sum(((col("evidence") > cutoff).cast("int") for cutoff in cutoffs), lit(1))
    non_toxic = sample.where("grade = 0").select("doc_id", "grade")
    return non_toxic.unionByName(scores.select("doc_id", grade.alias("grade")))


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Score the full text of each row and return its ``doc_id`` with the predictions.

    ``expected_severity`` is the mean grade and ``grade`` the median. ``toxic_probability`` is
    ``P(grade > 0)``, and ``toxic`` is true when it exceeds 0.5. ``evidence`` is the shared linear
    predictor, which is 0 for a null or empty text. Null and duplicate ids are preserved.
    Other columns are ignored, and empty input returns no rows.
    """

    def score_batches(batches):
        for batch in split_text_batches(batches):
            rows, columns, values = _build_design_matrix(batch["text"], model.features)
            scores = np.bincount(
                rows, values * model.weights[columns], len(batch)
            ).astype(float)
            exceedance_probs = _sigmoid(scores[:, None] - model.thresholds)
            grade_probs = -np.diff(exceedance_probs, prepend=1, append=0)
            grade = model.grades[(exceedance_probs > 0.5).sum(axis=1)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "expected_severity": (grade_probs * model.grades).sum(axis=1),
                    "toxic_probability": grade_probs[:, model.grades > 0]
                    .sum(axis=1)
                    .clip(0, 1),
                    "grade": grade,
                    "toxic": grade > 0,
                    "evidence": scores,
                }
            )

    return select_texts(docs).mapInArrow(
        score_batches,
        "doc_id long, expected_severity double, toxic_probability double, grade int,"
        " toxic boolean, evidence double",
    )


def fit_cumulative_logit(
    design: DesignMatrix, ranks: np.ndarray, num_features: int, sparsity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds to ``ranks`` 0, 1, ... using proximal RMSProp.

    Thresholds are parameterized as the first threshold and the logs of the gaps between them, so
    they stay ordered after every update.
    """
    rows, columns, values = design
    cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    logits = np.log(cdf / (1 - cdf))
    params = np.concatenate(
        [np.zeros(num_features), logits[:1], np.log(np.diff(logits))]
    )
    weights = params[:num_features]
    threshold_params = params[num_features:]
    squared_grad_sum = np.full(len(params), 1.0)
    for step in range(_TRAINING_STEPS):
        gaps = np.exp(threshold_params[1:])
        edges = np.concatenate(
            [[-np.inf], np.cumsum([threshold_params[0], *gaps]), [np.inf]]
        )
        scores = np.bincount(rows, values * weights[columns], len(ranks))
        upper = _sigmoid(edges[ranks + 1] - scores)
        lower = _sigmoid(edges[ranks] - scores)
        # Gradients of -log(upper - lower), rearranged to avoid division by zero.
        gap_term = (1 / np.expm1(np.minimum(np.diff(edges), 50)))[ranks]
        edge_grad = np.bincount(ranks + 1, upper - 1 - gap_term, len(edges))
        edge_grad += np.bincount(ranks, lower + gap_term, len(edges))
        threshold_grad = np.cumsum(edge_grad[-2:0:-1])[::-1] * np.concatenate(
            [[1], gaps]
        )
        weight_grad = np.bincount(
            columns, values * (1 - upper - lower)[rows], num_features
        )

        gradient = np.concatenate([weight_grad, threshold_grad])
        squared_grad_sum = 0.98 * squared_grad_sum + gradient**2
        lr = (1 - step / _TRAINING_STEPS) / np.sqrt(squared_grad_sum + 1)
        params -= lr * gradient
        weights -= np.clip(
            weights, -sparsity * lr[:num_features], sparsity * lr[:num_features]
        )
    return weights, np.cumsum([threshold_params[0], *np.exp(threshold_params[1:])])


def _sample_graded_docs(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("grade").cast("int")
    ).dropna()
    sampled_labels = broadcast_if_small(
        bounded_sample(valid_labels, max_rows, "doc_id")
    )
    labeled = select_texts(docs).join(sampled_labels, "doc_id")
    return materialize_step(
        labeled.groupBy("text", "grade").agg(F.min("doc_id").alias("doc_id"))
    )


def _fit(sample: DataFrame, max_features: int, sparsity: float) -> SeverityModel:
    features = _screen_features(sample, max_features)

    def extract_features(batches):
        for batch in split_text_batches(batches):
            rows, columns, values = _build_design_matrix(batch["text"], features)
            bounds = np.searchsorted(rows, np.arange(len(batch) + 1))
            list_arrays = [
                pa.ListArray.from_arrays(bounds, array) for array in (columns, values)
            ]
            names = ["ticket", "grade", "columns", "values"]
            yield pa.record_batch(
                [batch["ticket"], batch["grade"], *list_arrays], names
            )

    schema = "ticket long, grade int, columns array<long>, values array<double>"
    with_sort_key = sample.withColumn("ticket", xxhash64("text", "grade"))
    examples = (
        with_sort_key.mapInArrow(extract_features, schema).toArrow().sort_by("ticket")
    )
    grades, ranks = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        constant_grade = grades if len(grades) else np.zeros(1, np.int32)
        return SeverityModel(features[:0], np.zeros(0), np.zeros(0), constant_grade)
    columns, values = (
        examples[name].combine_chunks() for name in ("columns", "values")
    )
    coo_arrays = (columns.value_parent_indices(), columns.flatten(), values.flatten())
    design = tuple(array.to_numpy() for array in coo_arrays)
    weights, thresholds = fit_cumulative_logit(design, ranks, len(features), sparsity)
    return SeverityModel(
        features[weights != 0], weights[weights != 0], thresholds, grades
    )


def _screen_features(sample: DataFrame, max_features: int) -> np.ndarray:
    """Select the top features by absolute z-score of their mean grade against the overall mean."""

    def emit_feature_presence(batches):
        for batch in split_text_batches(batches, 2**20):
            rows, keys, _ = _hash_tokens(batch["text"])
            indices = np.unique(
                splitmix64(keys) + rows.view(np.uint64), return_index=True
            )[1]
            grades = batch["grade"].to_numpy()[rows[indices]].astype(np.int64)
            yield pa.table(
                {"key": keys[indices], "texts": np.ones_like(grades), "grades": grades}
            )

    mean, stddev = sample.select(avg("grade"), stddev_pop("grade")).first()
    if not stddev:
        return np.zeros(0, np.int64)
    shards = parcels.shard_count(sample.sparkSession, estimate_word_count(sample) / 4)
    stats = parcels.sums(
        sample, emit_feature_presence, shards, "key long, texts long, grades long"
    )
    z_score = F.abs(col("grades") - mean * col("texts")) / (stddev * sqrt("texts"))
    significant = stats.where((col("texts") > 1) & (z_score >= _MIN_ASSOCIATION))
    top_features = significant.orderBy(F.round(z_score, 6).desc(), "key").limit(
        max_features
    )
    return np.sort(columns_to_numpy(top_features.toArrow(), "key")[0])


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem, and the word count of each text."""
    words = split_words_from_bytes(*letter_bytes(texts))
    word_rows = bounds_to_segment_ids(words.bounds)
    lengths = words.ends - words.starts
    token_rows, keys = [word_rows], [words.hashes()]
    for stem_length in STEM_BYTES:
        long_enough = np.flatnonzero(lengths >= stem_length)
        token_rows.append(word_rows[long_enough])
        keys.append(splitmix64(words.packed(words.starts[long_enough], stem_length)))
    return (
        np.concatenate(token_rows),
        np.concatenate(keys).view(np.int64),
        np.diff(words.bounds),
    )


def _build_design_matrix(texts: pa.Array, features: np.ndarray) -> DesignMatrix:
    """Build the sparse feature matrix in COO format, sorted by row.

    Counts are normalized by the square root of the smoothed word count, so that one occurrence in
    80 words has a value of 1.
    """
    token_rows, keys, word_counts = _hash_tokens(texts)
    columns = pd.Index(features).get_indexer(keys)
    flat_indices = np.sort((token_rows * len(features) + columns)[columns >= 0])
    bounds = find_run_bounds(flat_indices)
    rows, columns = np.divmod(flat_indices[bounds[:-1]], max(len(features), 1))
    return rows, columns, np.diff(bounds) * 10 / np.sqrt(word_counts[rows] + 20)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
