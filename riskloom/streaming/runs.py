"""Helpers for reading tables as streams and running streaming queries against a lake."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskloom import schemas
from riskloom.session import map_concurrently
from riskloom.sources.lake import Lake
from riskloom.sources.scratch import new_scratch_path

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(schemas.to_ddl(schemas.TABLE_SCHEMAS[table_name]))
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(folder)


def replay_as_stream(
    df: DataFrame, table_name: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay the static rows of ``table_name`` as a stream of micro-batches, with no event-time ordering."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, "replay")
    bucket_expr = f"pmod(xxhash64({df.columns[0]}), {n_batches})"
    buckets = {
        f"{folder}/{bucket_id}": df.filter(f"{bucket_expr} = {bucket_id}")
        for bucket_id in range(n_batches)
    }
    map_concurrently(spark, lambda path: buckets[path].write.parquet(path), buckets)
    n_files = len(spark.read.schema(df.schema).parquet(*buckets).inputFiles())
    return read_stream(
        spark, folder, table_name, max(math.ceil(n_files / n_batches), 1)
    )


def run(
    writer: DataStreamWriter, lake: Lake, job_name: str, every: str | None = None
) -> None:
    """Process all available data and return, or run until stopped if given a trigger interval such as '1 minute'.

    The checkpoint is stored in the lake, so the next call resumes where this one ended.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", f"{lake.root}/progress/{job_name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
