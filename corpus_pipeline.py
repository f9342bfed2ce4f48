"""Corpus pipeline: filter toxic documents, deduplicate, decontaminate and tokenize.

Each stage takes the session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    corpus,
    decontamination,
    line_dedup,
    near_dedup,
    pieces,
    toxicity,
)
from riskloom.sources.scratch import stored, workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity model on the ``labels`` table and drop the documents it flags."""
    return toxicity.drop_toxic(docs, corpus.train_toxicity_model(spark, data_dir))


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines across the corpus and update ``n_chars`` if present."""
    corpus.use_small_batches(spark)
    deduped_df = line_dedup.drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    corpus.use_small_batches(spark)
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    corpus.use_small_batches(spark)
    return decontamination.drop_contaminated(
        docs, corpus.read_table(spark, data_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents with SentencePiece, returning ``doc_id``, ``ids`` and ``n_tokens``."""
    corpus.use_small_batches(spark)
    return pieces.encode(docs, corpus.load_default_vocabulary()).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table, materializing each output as Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = corpus.read_documents(spark, data_dir)
    with workspace(spark, "corpus") as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, data_dir))
        return stored(final_stage(spark, docs, data_dir), "encoded-corpus")
