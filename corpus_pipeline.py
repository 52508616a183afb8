"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and fits any model it needs on its own input. All but the
last preserve the columns of ``docs``, regardless of their names. Their results are keyed by
``doc_id``, so those stages drop null ids and deduplicate on that column. Empty input produces empty
output. See the operators in ``wickline.llm`` for how edge-case texts are handled.

Each stage leaves only its results in scratch space, so intermediate data does not accumulate.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from wickline.llm import packing, queries
from wickline.llm.fluency import classify_by_perplexity
from wickline.llm.frames import (
    deduplicate_by_id,
    materialize_step,
    materialize_result,
    exclude_ids,
)
from wickline.llm.language_id import fit_language_model, identify_languages
from wickline.llm.substring_dedup import remove_passages, repeated_passages
from wickline.llm.weighted_minhash import near_duplicate_classes


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or a low-confidence language prediction."""
    docs = deduplicate_by_id(docs)
    return _drop_rejected(docs, identify_languages(docs, fit_language_model(docs)))


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity under a model trained on those labeled as good."""
    docs = deduplicate_by_id(docs)
    trusted_ids = queries.read_trusted_ids(spark, sf_dir)
    return _drop_rejected(
        docs, materialize_result(classify_by_perplexity, docs, trusted_ids)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    docs = deduplicate_by_id(docs)
    return _drop_rejected(docs, materialize_result(near_duplicate_classes, docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each repeated passage only in its first document, and drop documents that become blank.

    If an ``n_chars`` column is present, it is recomputed for the modified texts.
    """
    docs = deduplicate_by_id(docs)
    original_length_col = f"length_{uuid4().hex}"
    passages = materialize_result(repeated_passages, docs)
    deduped_df = remove_passages(
        docs.withColumn(original_length_col, length("text")), passages
    )
    is_unchanged = length("text").eqNullSafe(col(original_length_col))
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return deduped_df.filter(is_unchanged | col("text").rlike(r"\S")).drop(
        original_length_col
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk each document, and assign each chunk a position in a training sequence."""
    tokenizer_path = queries.get_tokenizer_path(queries.PACKING_TOKENIZER_FILE)
    chunks_df = packing.tokenize_and_chunk(
        docs, tokenizer_path, queries.END_OF_DOCUMENT_ID
    )
    assigned_df = packing.assign_chunks(chunks_df)
    return assigned_df.select(*assigned_df.drop("ids").columns, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_fluent),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each output to shared Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_step(stage(spark, docs, sf_dir))
    return docs


def _drop_rejected(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    return exclude_ids(docs, decisions_df.filter(~col("kept")))
