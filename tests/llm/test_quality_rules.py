"""Test text statistics against plain Python, and learned rules on held-out synthetic documents."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    index_by_id,
    documents,
    create_df,
    generate_text,
    write_dataset,
)
from tests.support import assert_rows
from wickline.llm.quality_rules import apply_rules, fit_decision_list, text_statistics
from wickline.llm.queries import rule_quality


def reference_statistics(text):
    word_pattern = re.compile(r"[^ \t-\r]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    num_repeated_words = len(
        {start + offset for start in starts for offset in range(3)}
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        num_repeated_words,
        len(words) < 50 or 2 * num_repeated_words > len(words),
    )


def test_statistics_match_reference(spark):
    rng, fragments = random.Random(0), [
        *"a😀#<\r\x0b\xa0\x85\0",
        *["a ", "b ", "A\n", "\n"] * 6,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(400)]
    rows = [*enumerate([*texts, "a a a", "a a a a"]), *EDGE_CASE_ROWS]
    actual = text_statistics(documents(spark, rows)).drop("n_lines", "n_capitals")
    assert_rows(
        actual,
        [(doc_id, *reference_statistics(text or "")) for doc_id, text, *_ in rows],
    )


def test_learns_threshold_and_conjunction_despite_label_noise(spark, tmp_path):
    variants = [
        (1, lambda text: text),
        (1, str.upper),
        (1, lambda text: text.replace(" ", "nananana ")),
        (0, lambda text: text.replace(" ", "nananana ").upper()),
        (0, lambda text: text.replace(" ", "# ")),
    ] * 120
    rows = [
        (n, transform(generate_text(n, 80)))
        for n, (_, transform) in enumerate(variants)
    ]
    labels = [
        (n, quality ^ (n % 41 == 0)) for n, (quality, _) in enumerate(variants[:450])
    ]
    data_dir = write_dataset(
        tmp_path, documents=[*rows, (-1, "short")], labels=[*labels, (500,)]
    )
    actual = index_by_id(rule_quality(spark, data_dir))
    assert sum(actual[n].kept == variants[n][0] for n in range(450, 600)) >= 147
    assert actual[-1].rejected_by == "base" and " and " in actual[598].rejected_by
    assert re.fullmatch(r"symbols_per_word > [\d.]+", actual[599].rejected_by)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_unlabeled_data_uses_only_base_rules_and_no_python_udfs(spark, capsys, rows):
    stats_df = text_statistics(documents(spark, rows))
    decisions_df = apply_rules(
        stats_df, fit_decision_list(stats_df, create_df(spark, "labels", []))
    )
    assert_rows(decisions_df.selectExpr("kept != base_failed"), [(True,)] * len(rows))
    decisions_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
