"""Language identification using averaged subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). It is
trained with stochastic gradient descent on a bounded sample. Its probabilities are then calibrated
on held-out snippets, so that the rejection threshold reflects actual uncertainty.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import compress, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    greatest,
    lit,
    map_from_arrays,
    substring,
    try_element_at,
)

from wickline.llm.arrays import split_text_batches
from wickline.llm.frames import uniform_hash, select_texts, sanitize_text
from wickline.llm.words import letter_bytes

UNDETERMINED = "und"
BUCKET_BITS = 17
DIMENSIONS = 16
# Each sampled text yields one snippet of each length, so training also covers short texts.
SNIPPET_CHARS = (12, 30, 80, 200)
# Cap on the subword count used to scale confidence; calibration does not cover longer inputs.
_MOST_EVIDENCE = 3 * max(SNIPPET_CHARS)
_CALIBRATION_SHARE = 0.2
# The log-likelihood ratio that bounds a 95 percent confidence region for two parameters.
_PLAUSIBLE_LOSS = 3
_BATCH_SNIPPETS = 32
_LEAST_STEPS = 300
_LEARNING_RATE = 2.0
_WINDOW_BYTES = 2**16


@dataclass(frozen=True)
class LanguageModel:
    """Logits are ``mean(embeddings[subwords]) @ output * sharpness * len(subwords) ** growth``."""

    languages: Sequence[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0

    def raw_logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated logits and the subword count of each full text."""
        table, output = self.embeddings, self.output
        if len(self.languages) < DIMENSIONS:
            # Averaging commutes with the output layer, so average in the smaller dimension.
            table = table @ output
            output = np.eye(len(self.languages))
        data, bounds = letter_bytes(texts)
        sums = np.zeros((len(texts), table.shape[1]))
        counts = np.zeros(len(texts))
        for start in range(0, len(data) - 3, _WINDOW_BYTES):
            buckets = subword_buckets(data[start : start + _WINDOW_BYTES + 3])
            first = np.searchsorted(bounds, start, "right") - 1
            stop = np.searchsorted(bounds, start + buckets.shape[1])
            offsets = np.maximum(bounds[first:stop] - start, 0)
            sums[first:stop] += np.add.reduceat(
                table.take(buckets, 0).sum(0), offsets, dtype=float
            )
            counts[first:stop] += np.add.reduceat(
                np.count_nonzero(buckets, axis=0), offsets
            )
        return sums @ output / np.maximum(counts, 1)[:, None], counts

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language."""
        scale = self.sharpness * np.minimum(counts, _MOST_EVIDENCE) ** self.growth
        return _softmax(logits * scale[:, None])


def subword_buckets(data: np.ndarray) -> np.ndarray:
    """Hash the byte 2-, 3- and 4-grams at each position into buckets; 0 if they span two words."""
    first, second, third, fourth = (
        data[offset : len(data) - 3 + offset].astype(np.uint32) for offset in range(4)
    )
    bigrams = first << 8 | second
    trigrams = bigrams << 8 | third
    fourgrams = trigrams << 8 | fourth
    within_word = second != 32
    ngrams = np.stack(
        [
            bigrams * (bigrams != 0x2020),
            trigrams * within_word,
            fourgrams * (within_word & (third != 32)),
        ]
    )
    return ngrams * 2654435761 >> (32 - BUCKET_BITS)


def fit_language_model(
    docs: DataFrame, max_rows: int = 8000, max_languages: int = 500, epochs: int = 3
) -> LanguageModel:
    """Train a classifier on ``text`` for the ``max_languages`` most frequent ``lang`` values.

    Collects snippets from at most ``max_rows`` texts, sampled equally per language. Rows with a
    null language or no letters are ignored, and duplicate texts are counted once.
    """
    snippets = _sample_snippets(docs, max_rows, max_languages)
    languages, labels = np.unique(snippets["lang"].to_numpy(), return_inverse=True)
    texts = snippets["text"].combine_chunks()
    is_held_out = snippets["held_out"].to_numpy()
    is_held_out = is_held_out & np.isin(labels, labels[~is_held_out])
    weights = _train_sgd(
        texts.filter(~is_held_out), labels[~is_held_out], len(languages), epochs
    )
    model = LanguageModel(tuple(languages), *weights)
    if not is_held_out.any():
        return model
    return _calibrate(model, texts.filter(is_held_out), labels[is_held_out])


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.65
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, a calibrated ``score`` and a ``kept`` flag for each row.

    Texts scoring below ``min_confidence`` are rejected. Texts that are null or have no letters are
    labelled ``und`` with score 0 and rejected. A model with no languages labels every row ``und``
    and rejects only null or letterless texts. Ties are broken alphabetically. Texts are never
    truncated; null and duplicate IDs pass through. Other columns are ignored, and empty input
    produces empty output.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([UNDETERMINED, *model.languages])
        for block in split_text_batches(batches):
            has_letter = pc.match_substring_regex(block["text"], r"\pL").fill_null(
                False
            )
            is_accepted = has_letter.to_numpy(zero_copy_only=False)
            lang_idx = np.zeros(len(block), int)
            score = np.zeros(len(block))
            if model.languages:
                probs = model.probabilities(*model.raw_logits(block["text"]))
                lang_idx = (probs.argmax(1) + 1) * is_accepted
                score = probs.max(1).round(9) * is_accepted
                is_accepted = is_accepted & (score >= min_confidence)
            columns = [block["doc_id"], names.take(lang_idx), score, is_accepted]
            yield pa.record_batch(columns, ["doc_id", "lang_pred", "score", "kept"])

    schema = "doc_id long, lang_pred string, score double, kept boolean"
    return select_texts(docs).mapInArrow(predict, schema)


def _sample_snippets(docs: DataFrame, max_rows: int, max_languages: int) -> pa.Table:
    labelled = docs.select(col("lang").cast("string"), sanitize_text()).filter(
        "lang is not null"
    )
    lang_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(max_languages)
    )
    sample_fractions = map_from_arrays(
        lit([lang for lang, _ in lang_counts]).cast("array<string>"),
        lit([max_rows / len(lang_counts) / count for _, count in lang_counts]).cast(
            "array<double>"
        ),
    )

    def extract_snippet(length: int):
        start = uniform_hash(lit(length), "text") * greatest(
            F.length("text") - length, lit(0)
        )
        return substring("text", start.cast("int") + 1, length)

    return (
        labelled.filter(uniform_hash("text") < try_element_at(sample_fractions, "lang"))
        .select(
            "lang",
            (uniform_hash(lit("calibration"), "text") < _CALIBRATION_SHARE).alias(
                "held_out"
            ),
            explode(array(*map(extract_snippet, SNIPPET_CHARS))).alias("text"),
        )
        .filter(col("text").rlike(r"\p{L}"))
        .distinct()
        .orderBy(uniform_hash("text"), "lang", "held_out")
        .limit(max_rows * len(SNIPPET_CHARS))
        .toArrow()
    )


def _train_sgd(
    texts: pa.Array, labels: np.ndarray, num_classes: int, epochs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with minibatch SGD. Unseen subwords keep a zero embedding."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
    output = rng.standard_normal((DIMENSIONS, num_classes), np.float32)
    data, bounds = letter_bytes(texts)
    text_buckets = (
        subword_buckets(data[start:stop]) for start, stop in pairwise(bounds)
    )
    bags = [buckets[buckets > 0] for buckets in text_buckets]
    steps = max(epochs * len(bags) // _BATCH_SNIPPETS, _LEAST_STEPS) if bags else 0
    for step in range(steps):
        batch = rng.choice(len(bags), min(_BATCH_SNIPPETS, len(bags)), replace=False)
        sizes = np.array([len(bags[row]) for row in batch])
        bucket_ids, columns = np.unique(
            np.concatenate([bags[row] for row in batch]), return_inverse=True
        )
        flat_idx = np.repeat(np.arange(len(batch)), sizes) * len(bucket_ids) + columns
        counts = np.bincount(flat_idx, minlength=len(batch) * len(bucket_ids)).reshape(
            len(batch), -1
        )
        term_freqs = (counts / np.maximum(sizes, 1)[:, None]).astype(np.float32)

        hidden = np.einsum("bu,ud->bd", term_freqs, embeddings[bucket_ids])
        error = _softmax(hidden @ output)
        error[np.arange(len(batch)), labels[batch]] -= 1
        learning_rate = _LEARNING_RATE * (1 - step / steps)
        embeddings[bucket_ids] -= learning_rate * np.einsum(
            "bu,bd->ud", term_freqs, error @ output.T
        )
        output -= learning_rate / len(batch) * hidden.T @ error
    return embeddings, output


def _calibrate(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray
) -> LanguageModel:
    """Fit the softmax temperature, as a power of the subword count, to the held-out labels.

    Targets are smoothed as in Platt scaling, and the least confident fit that is statistically
    indistinguishable from the best is chosen. This avoids overconfidence on small or lucky samples.
    """
    logits, counts = model.raw_logits(texts)
    num_classes = len(model.languages)
    targets = (np.eye(num_classes)[labels] * len(labels) + 1) / (
        len(labels) + num_classes
    )

    def cross_entropy(candidate: LanguageModel) -> float:
        return -np.sum(
            targets * np.log(candidate.probabilities(logits, counts) + 1e-300)
        )

    grid = product(np.geomspace(0.01, 4, 27), np.linspace(0, 1, 6))
    candidates = [
        replace(model, sharpness=sharpness, growth=growth) for sharpness, growth in grid
    ]
    losses = np.array(list(map(cross_entropy, candidates)))
    near_optimal = compress(candidates, losses <= losses.min() + _PLAUSIBLE_LOSS)
    return min(near_optimal, key=lambda fit: fit.sharpness * _MOST_EVIDENCE**fit.growth)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
