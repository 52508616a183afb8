"""Quality classifier that rejects text with high perplexity under a model of trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, to_json, when

from wickline.llm.frames import (
    uniform_hash,
    deduplicate_by_id,
    materialize_step,
    select_texts,
)
from wickline.llm.kneser_ney import fit_trigram_model, compute_perplexities
from wickline.operators.joins import join_summary, broadcast_if_small
from wickline.operators.ranks import exact_percentiles


def classify_by_perplexity(
    docs: DataFrame,
    trusted_ids: DataFrame,
    corpus_percent: int = 85,
    trusted_percent: int = 99,
    held_out_share: float = 0.2,
) -> DataFrame:
    """Classify documents by comparing their perplexity with a per-language threshold.

    Returns one row per ``doc_id`` with ``lang``, ``n_words``, ``perplexity``, ``threshold``,
    ``kept`` and ``trained_on``.

    A trigram model is trained on the documents whose ``doc_id`` is in ``trusted_ids``, holding out
    a ``held_out_share`` of their texts. Perplexity varies by language, so each ``lang``, including
    null, has its own threshold. It is the higher of two exact percentiles: ``corpus_percent`` of
    all its documents, which caps the rejection rate, and ``trusted_percent`` of its held-out
    trusted documents, which avoids over-filtering a mostly clean language. Training texts, flagged
    by ``trained_on``, have much lower perplexity than others.

    Documents at the threshold are kept; those with no words are rejected. Texts are never
    truncated. Without trusted text, all words are equally likely and only documents with no words
    are rejected. Rows with a null id are dropped, and the rest are deduplicated by id. Other
    columns are ignored, and empty input produces empty output.
    """
    docs = deduplicate_by_id(select_texts(docs, col("lang").cast("string")))
    trusted = broadcast_if_small(
        materialize_step(trusted_ids.select(col("doc_id").cast("long")).distinct())
    ).withColumn("is_trusted", lit(True))
    # Split on a hash of the text so duplicates of held-out texts cannot leak into training.
    in_holdout = uniform_hash(lit("held out"), "text") < held_out_share
    model = fit_trigram_model(
        docs.filter(~in_holdout).join(trusted, "doc_id", "left_semi")
    )

    scores = materialize_step(
        docs.select("doc_id", "lang", in_holdout.alias("is_drawn"))
        .join(compute_perplexities(docs, model), "doc_id")
        .join(trusted, "doc_id", "left")
        .withColumn("group", to_json(array("lang")))
    )
    nonempty_docs = scores.filter("n_words > 0")
    populations = nonempty_docs.withColumn("is_held_out", lit(False)).unionByName(
        nonempty_docs.filter("is_drawn and is_trusted").withColumn(
            "is_held_out", lit(True)
        )
    )
    percentiles = {"of_corpus": corpus_percent, "of_trusted": trusted_percent}
    cutoff = when(col("is_held_out"), col("of_trusted")).otherwise(col("of_corpus"))
    thresholds = (
        exact_percentiles(
            populations, ["group", "is_held_out"], "perplexity", percentiles
        )
        .groupBy("group")
        .agg(F.max(cutoff).alias("threshold"))
    )
    is_kept = (col("n_words") > 0) & (col("perplexity") <= col("threshold"))
    in_training_set = col("is_trusted").isNotNull() & ~col("is_drawn")
    return (
        join_summary(scores, thresholds, ["group"], "left")
        .withColumns({"kept": is_kept, "trained_on": in_training_set})
        .select(
            "doc_id", "lang", "n_words", "perplexity", "threshold", "kept", "trained_on"
        )
    )
