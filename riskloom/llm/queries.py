"""Queries that run the corpus operators on a directory of ``documents``, ``labels`` and ``benchmark`` tables.

Each query returns one row per document, with SHA-256 digests in place of texts and ID lists.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    decontamination,
    line_dedup,
    lm_scoring,
    near_dedup,
    pieces,
    pii,
    pii_rules,
    quality,
    substring_dedup,
    suffix_dedup,
    toxicity,
)
from riskloom.llm.corpus import (
    load_default_vocabulary,
    in_toxicity_holdout,
    in_fold,
    read_documents,
    read_table,
    train_toxicity_model,
)


def _sha256_of_ids(ids: Column) -> Column:
    def hash_batch(id_lists: pa.Array) -> pa.Array:
        packed = (row.values.to_numpy().astype("<u4") for row in id_lists)
        return pa.array(
            [hashlib.sha256(row).hexdigest() for row in packed], pa.string()
        )

    return F.arrow_udf(hash_batch, "string")(ids)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a minimum similarity of 0.75."""
    return near_dedup.find_near_duplicates(read_documents(spark, data_dir))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once in the corpus, and summarize the result."""
    return suffix_dedup.remove_repeated_bytes(
        read_documents(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to SentencePiece IDs and decode them back to text."""
    vocabulary = load_default_vocabulary()
    return pieces.encode(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256_of_ids(F.col("ids")).alias("ids_sha256"),
        F.sha2(pieces.decode_ids(F.col("ids"), vocabulary), 256).alias(
            "decoded_sha256"
        ),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under unigram and trigram models fit on 80% of the corpus."""
    held_out = in_fold(1, 5)
    model, scores_df = lm_scoring.fit_and_score(
        read_documents(spark, data_dir), ~held_out
    )
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    count_cols = ["n_tokens", "n_known", train_tokens]
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), *count_cols, "base_score", "score"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word, and summarize the result."""
    return line_dedup.remove_repeated_lines(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(removed)) AS n_removed",
        "removed AS removed_lines",
        "sha2(text, 256) AS kept_sha256",
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows that duplicate an earlier occurrence, and summarize the result."""
    words = F.array_remove(F.split(F.translate("text", "\t\n\v\f\r", " " * 5), " "), "")
    return substring_dedup.remove_repeated_words(
        read_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and filter flags, using documents labeled ``quality = 1`` as the trusted set."""
    documents = read_documents(spark, data_dir)
    log_ratios = quality.fit_log_ratios(
        documents, read_table(spark, data_dir, "labels").filter("quality = 1")
    )
    return quality.evaluate_quality(documents, log_ratios).selectExpr(
        "* EXCEPT (score)", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on the labels of 75% of the corpus."""
    scores_df = toxicity.classify(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scores_df.select(
        "doc_id", in_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect emails, IP addresses, and card and phone numbers with rules, plus further PII with a CRF tagger."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    documents = read_documents(spark, data_dir)
    return pii.find_personal_data(
        documents, pii.train(pii.label_by_rules(documents))
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(formatted, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in pii_rules.KINDS
        ),
        f"sha2({serialize_spans('formatted')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram shared with a benchmark item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        read_documents(spark, data_dir), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
