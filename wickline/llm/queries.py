"""Predefined corpus jobs: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding). Tokenizer files are read from ``tokenizer_dir``, which defaults
to the ``TOKENIZER_DIR`` environment variable.
"""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from wickline.llm import byte_bpe, packing, quality_rules, sharding, toxicity
from wickline.llm.arrays import lists_to_numpy
from wickline.llm.embedding_dedup import embedding_components
from wickline.llm.fluency import classify_by_perplexity
from wickline.llm.frames import materialize_step, select_texts
from wickline.llm.language_id import fit_language_model, identify_languages
from wickline.llm.substring_dedup import remove_passages, repeated_passages
from wickline.llm.weighted_minhash import near_duplicate_classes
from wickline.operators.joins import join_summary
from wickline.sources.datasets import read_dataset

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few input files to use all cores."""
    docs = read_dataset(spark, data_dir, "documents")
    if 4 * len(docs.inputFiles()) > spark.sparkContext.defaultParallelism:
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism)


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labelled as high quality."""
    return (
        read_dataset(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return os.path.join(directory, filename)


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify documents by perplexity under a trigram model fitted on high-quality documents."""
    return classify_by_perplexity(
        read_documents(spark, data_dir), read_trusted_ids(spark, data_dir)
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document and add per-document removal statistics."""
    docs = select_texts(read_documents(spark, data_dir))
    passages = materialize_step(repeated_passages(docs))
    removal_stats = passages.groupBy("doc_id").agg(
        count("*").alias("n_passages"),
        F.sum(col("end_word") - col("start_word")).alias("removed_words"),
        sort_array(collect_set("source_id")).alias("source_ids"),
    )
    report = join_summary(
        remove_passages(docs, passages), removal_stats, ["doc_id"], "left"
    )
    return report.fillna(0, ["n_passages", "removed_words"])


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.9."""
    return embedding_components(read_dataset(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "kept"
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by size in bytes."""
    records = read_documents(spark, data_dir).select(
        "doc_id",
        sharding.record_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    assigned = sharding.assign_shards(
        materialize_step(records), shards, col("text_hash"), col("size")
    )
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE and return digests of both results."""
    vocabulary = byte_bpe.load_vocabulary(
        get_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    digests = byte_bpe.encode(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _ids_sha256(col("ids")).alias("ids_sha256"),
        sha2(byte_bpe.decode(col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )
    return materialize_step(digests)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, keeping the first of each cluster."""
    return near_duplicate_classes(read_documents(spark, data_dir))


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document from 0 (harmless) to 3 with a model trained on the toxicity labels."""
    docs = read_documents(spark, data_dir)
    grades = toxicity.grades_from_flags(docs, read_dataset(spark, data_dir, "labels"))
    return toxicity.score_severity(docs, toxicity.fit_severity_model(docs, grades))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2048-token sequences, returning each one's sequence and offset."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER_FILE, tokenizer_dir)
    chunks = packing.tokenize_and_chunk(
        read_documents(spark, data_dir), tokenizer_path, END_OF_DOCUMENT_ID
    )
    return packing.assign_chunks(chunks.drop("ids"))


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify documents using the base rules and rules learned from the quality labels."""
    statistics = materialize_step(
        quality_rules.text_statistics(read_documents(spark, data_dir))
    )
    rules = quality_rules.fit_decision_list(
        statistics, read_dataset(spark, data_dir, "labels")
    )
    return quality_rules.apply_rules(statistics, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )


def _ids_sha256(ids: Column) -> Column:
    """Return the SHA-256 digest of token ids encoded as little-endian unsigned 32-bit integers."""

    @arrow_udf("string")
    def digest(id_lists: pa.Array) -> pa.Array:
        digests = [
            hashlib.sha256(row.astype("<u4")).hexdigest()
            for row in lists_to_numpy(id_lists)
        ]
        return pa.array(digests, pa.string())

    return digest(ids)
