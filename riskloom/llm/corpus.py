"""Inputs for the built-in corpus jobs: a directory of Parquet tables and a tokenizer."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import UnusableInput
from riskloom.llm import toxicity
from riskloom.llm.pieces import Vocabulary, load_vocabulary
from riskloom.sources import storage
from riskloom.sources.tables import get_table_path

MODEL_FILE = "piece_bpe_32k.model"

_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 * 2**20,
    "spark.sql.parquet.columnarReaderBatchSize": 256,
}


def use_small_batches(spark: SparkSession) -> None:
    """Limit Parquet reader batches to a few hundred rows and Arrow batches to a few megabytes.

    A scan holds all texts in a batch (4,096 by default) in one array. Explicit session settings are preserved.
    """
    for key, value in _SMALL_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    storage.require_paths(spark, get_table_path(data_dir, name))
    return spark.read.parquet(get_table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning if it has fewer partitions than the default parallelism."""
    use_small_batches(spark)
    documents = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        documents.repartition(parallelism, "doc_id")
        if documents.rdd.getNumPartitions() < parallelism
        else documents
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for documents in the given fold, assigned by the CRC32 of ``doc_id`` as a string."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def in_toxicity_holdout() -> Column:
    """Return a predicate for the 25% of documents held out from toxicity model training."""
    return in_fold(2, 4)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the ``labels`` table, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~in_toxicity_holdout())
    return toxicity.train(read_documents(spark, data_dir), labels)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 32,000-token SentencePiece vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise UnusableInput(f"set TOKENIZER_DIR to the folder that holds {MODEL_FILE}")
    return load_vocabulary(os.path.join(model_dir, MODEL_FILE))
