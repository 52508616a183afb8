"""End-to-end tests of the five stages on synthetic documents, with an injected case for each."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    BLANK,
    EMPTY,
    LONG,
    NULL,
    EDGE_CASE_ROWS,
    REPEATED,
    index_by_id,
    documents,
    replace_words,
    generate_text,
    write_dataset,
)
from wickline.llm.frames import materialize_step
from wickline.scratch import new_scratch_path

PASSAGE = generate_text("passage", 70)
CLEAN_ROWS = [
    (n, generate_text(n, 150, lang), lang) for n, lang in enumerate(["aa", "bb"] * 100)
]
FOREIGN, JUNK, COPY, NEAR_COPY, SOURCE, QUOTING = range(500, 506)
INJECTED_ROWS = [
    (FOREIGN, "это совсем другой язык", None),
    (JUNK, generate_text("junk", 150).replace(" ", "$$ "), "aa"),
    (COPY, *CLEAN_ROWS[0][1:]),
    (NEAR_COPY, replace_words(CLEAN_ROWS[2][1], 149), "aa"),
    (SOURCE, f"{generate_text('source', 80)} {PASSAGE}", "aa"),
    (QUOTING, f"{PASSAGE} {generate_text('quoting', 80)}", "aa"),
]


def test_each_stage_removes_its_injected_case(spark, tmp_path):
    labels = [(doc_id, 1, 0) for doc_id, *_ in CLEAN_ROWS + INJECTED_ROWS[2:]]
    data_dir = write_dataset(tmp_path, labels=labels)
    docs = documents(spark, CLEAN_ROWS + INJECTED_ROWS + EDGE_CASE_ROWS).withColumn(
        "n_chars", length("text")
    )
    columns = docs.columns
    remaining_ids = {row[0] for row in docs.collect()}
    removed_ids = []
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs = materialize_step(stage(spark, docs, data_dir))
        assert docs.columns == columns
        by_id = index_by_id(docs)
        removed_ids.append(remaining_ids - by_id.keys())
        remaining_ids = set(by_id)

    assert removed_ids[0] == {FOREIGN, NULL, EMPTY, BLANK, None}
    assert JUNK in removed_ids[1] and len(removed_ids[1]) <= 3
    assert removed_ids[2:] == [{COPY, NEAR_COPY}, set()]
    assert PASSAGE in by_id[SOURCE].text and by_id[QUOTING].text == generate_text(
        "quoting", 80
    )
    assert all(row.n_chars == len(row.text) for row in by_id.values())
    chunks = pack(spark, docs, data_dir).collect()
    assert {chunk.doc_id for chunk in chunks if chunk.ids[-1] == 1} == remaining_ids


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_fluent, {LONG, REPEATED}),
        (corpus_pipeline.drop_near_duplicates, {NULL, EMPTY, BLANK, LONG, REPEATED}),
        (corpus_pipeline.cut_repeated_passages, {NULL, EMPTY, BLANK, LONG, REPEATED}),
    ],
)
def test_downstream_stages_handle_edge_case_rows(spark, tmp_path, stage, kept):
    docs = documents(spark, EDGE_CASE_ROWS)
    expected = {row.doc_id: row for row in docs.collect() if row.doc_id in kept}
    assert (
        index_by_id(stage(spark, docs, write_dataset(tmp_path, labels=[(NULL, 1)])))
        == expected
    )


@pytest.mark.parametrize(
    "name", ["quality_classifier", "minhash_near_dedup", "substring_dedup"]
)
def test_stage_leaves_only_its_results_in_scratch_space(spark, tmp_path, name):
    data_dir = write_dataset(
        tmp_path, labels=[(doc_id, 1, 0) for doc_id, *_ in CLEAN_ROWS]
    )
    docs = materialize_step(documents(spark, CLEAN_ROWS + INJECTED_ROWS))
    scratch_dir = Path(urlparse(new_scratch_path(spark, "any")).path).parent
    paths_before = set(scratch_dir.iterdir())
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    paths_after = set(scratch_dir.iterdir())
    assert paths_before <= paths_after and len(paths_after - paths_before) == 2
    assert index_by_id(filtered_df)[0].text == CLEAN_ROWS[0][1]


@pytest.mark.parametrize("rows", [[], [(1, "ka lo mi", None)]])
def test_handles_empty_and_single_row_datasets(spark, tmp_path, rows):
    assert corpus_pipeline.run(
        spark, write_dataset(tmp_path, documents=rows)
    ).count() == len(rows)
