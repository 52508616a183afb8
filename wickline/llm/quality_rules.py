"""Interpretable quality rules, learned from labels and evaluated as a single CASE WHEN.

The rules form a decision list, fitted by sequential covering with reduced-error pruning (Cohen,
"Fast Effective Rule Induction", 1995). Statistics and predictions use built-in Spark expressions:
no Python runs on the executors, and no text is shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wickline.functions.binding import evaluate_once, with_pushdown_barrier
from wickline.llm.frames import bounded_sample, select_texts

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Features available to rules, as (numerator, denominator) column names.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
}


class Condition(NamedTuple):
    """The predicate ``ratio > threshold`` if ``is_above``, otherwise ``ratio <= threshold``."""

    ratio: str
    is_above: bool
    threshold: float

    def test(self, values):
        """Apply the condition to a Column or to a NumPy array."""
        return values > self.threshold if self.is_above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.ratio} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules. A document is kept unless it meets every condition of some rule."""

    rules: Sequence[Rule]

    def first_match(self) -> Column:
        """Return the description of the first rule matching a ``text_statistics`` row, or null."""
        reason = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            matches = reduce(
                and_, (condition.test(_ratio(condition.ratio)) for condition in rule)
            )
            reason = reason.when(matches, " and ".join(map(str, rule)))
        return reason


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, full-text statistics and the ``base_failed`` flag for every row.

    ``word_chars`` counts the code points in words, ``n_lines`` the non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words in
    trigrams that occur more than once. A text fails the base rules if it has under 50 words or over
    half of them are repeated. Null text is treated as empty. Null and duplicate ids pass through.
    Other columns are ignored, and empty input yields no rows.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    df = select_texts(docs).fillna({"text": ""})
    df = with_pushdown_barrier(
        df, "words", regexp_extract_all("text", lit(WORD_PATTERN), 0)
    )
    df = with_pushdown_barrier(df, "lines", lines)
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
    }
    df = df.select(
        "doc_id", *(n.cast("long").alias(name) for name, n in counts.items())
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return df.withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)


def fit_decision_list(
    statistics: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    min_support: int = 3,
) -> DecisionList:
    """Fit rules that predict ``quality`` 0 in ``labels`` for documents passing the base rules.

    Collects the ratios of at most ``max_rows`` labelled documents to the driver. Each rule is grown
    on two thirds of the uncovered rows and pruned on the rest. Training stops when a rule rejects
    fewer than ``min_support`` bad rows, or fewer than twice as many bad rows as good ones. Null
    labels are ignored and duplicates count once. No rules are learned unless both classes occur.
    """
    valid_labels = labels.select(
        "doc_id", (col("quality") == 0).alias("is_bad")
    ).dropna()
    examples = statistics.filter(~col("base_failed")).join(valid_labels, "doc_id")
    ratios = (_ratio(name).alias(name) for name in RATIOS)
    sample = bounded_sample(
        examples.select("doc_id", "is_bad", *ratios), max_rows, "doc_id"
    )
    shuffled = sorted(sample.select("is_bad", xxhash64("doc_id"), *RATIOS).collect())
    fields = [
        ("is_bad", bool),
        ("ticket", np.int64),
        *((name, float) for name in RATIOS),
    ]
    uncovered = np.array(list(map(tuple, shuffled)), fields)

    rules = []
    while unpruned_rule := _grow_rule(np.delete(uncovered, np.s_[2::3])):
        rule = _prune_rule(unpruned_rule, uncovered[2::3])
        num_bad, num_good = _count_labels(uncovered[_covers(rule, uncovered)])
        if num_bad < max(min_support, 2 * num_good):
            break
        rules.append(rule)
        uncovered = uncovered[~_covers(rule, uncovered)]
    return DecisionList(rules)


def apply_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, which is ``base`` or the first matching learned rule."""
    reason = when(col("base_failed"), "base").otherwise(rules.first_match())
    return statistics.withColumns({"kept": reason.isNull(), "rejected_by": reason})


def _ratio(name: str) -> Column:
    numerator, denominator = RATIOS[name]
    return col(numerator) / greatest(col(denominator), lit(1))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams, prefiltering cheaply by hash before comparing the text."""

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def to_hash_entry(start: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(start)), 32) + start

    def to_text_entry(entry: Column) -> Column:
        start = entry.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("text"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - 3)
    candidates = _find_duplicates(
        transform(starts, to_hash_entry), lambda entry: shiftright(entry, 32)
    )
    duplicates = _find_duplicates(
        transform(candidates, to_text_entry), lambda entry: entry["text"]
    )
    positions = transform(duplicates["start"], lambda start: sequence(start, start + 2))
    return when(size(words) > 3, size(array_distinct(flatten(positions)))).otherwise(0)


def _find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate key. Entries must sort primarily by that key."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(get(sorted_entries, i - 1)), key(get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return evaluate_once(sort_array(entries), filter_duplicates)


def _covers(rule: Rule, rows: np.ndarray) -> np.ndarray:
    return reduce(and_, (condition.test(rows[condition.ratio]) for condition in rule))


def _count_labels(rows: np.ndarray) -> tuple[int, int]:
    num_bad = int(rows["is_bad"].sum())
    return num_bad, len(rows) - num_bad


def _grow_rule(rows: np.ndarray) -> Rule:
    """Greedily add the condition with the highest FOIL gain until no good row is covered."""
    rule = ()
    while all(_count_labels(rows)):
        splits = [
            _find_best_split(rows, name, is_above)
            for name in RATIOS
            for is_above in (True, False)
        ]
        gain, condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        rule += (condition,)
        rows = rows[_covers(rule, rows)]
    return rule


def _find_best_split(
    rows: np.ndarray, ratio: str, is_above: bool
) -> tuple[float, Condition | None]:
    """Return the best gain and condition for a ratio, splitting midway between adjacent values."""
    order = np.argsort(-rows[ratio] if is_above else rows[ratio])
    values = rows[ratio][order]
    split_points = np.flatnonzero(values[1:] != values[:-1])
    if not len(split_points):
        return 0.0, None
    num_bad = np.cumsum(rows["is_bad"][order])[split_points]
    gains = num_bad * np.log2(
        np.maximum(num_bad, 1) / (split_points + 1) / rows["is_bad"].mean()
    )
    best = split_points[gains.argmax()]
    return gains.max(), Condition(
        ratio, is_above, float(values[best : best + 2].mean())
    )


def _prune_rule(rule: Rule, rows: np.ndarray) -> Rule:
    """Drop conditions, latest first, as long as the score on held-out rows does not decrease."""

    def score_rule(candidate: Rule) -> float:
        num_bad, num_good = _count_labels(rows[_covers(candidate, rows)])
        return (num_bad - num_good) / (num_bad + num_good + 2)

    while len(rule) > 1:
        pruned = max(
            (rule[:n] + rule[n + 1 :] for n in reversed(range(len(rule)))),
            key=score_rule,
        )
        if score_rule(pruned) < score_rule(rule):
            break
        rule = pruned
    return rule
