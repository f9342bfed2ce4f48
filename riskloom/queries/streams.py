"""Queries that replay a stored table through a streaming job and return the job's output table."""

import math

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import bronze
from riskloom.queries import inputs, shapes
from riskloom.sources import drops
from riskloom.sources.lake import Lake
from riskloom.sources.tables import read_table
from riskloom.streaming import ingest, runs, serving, silver


def _replay_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    return runs.replay_as_stream(read_table(spark, sf_dir, table_name), table_name)


def stream_ingest_drops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the previous-application landing files as they arrive and return the typed records."""
    feed = "previous_applications"
    lake = Lake.scratch(spark)
    bronze.restore_landing(
        lake, read_table(spark, sf_dir, "landing_lines").filter(f"feed = '{feed}'")
    )
    files_per_batch = math.ceil(
        len(drops.list_files(spark, [lake.landing]).inputFiles()) / runs.REPLAY_BATCHES
    )
    return ingest.ingest_feed(
        lake, feed, min(max(files_per_batch, 1), runs.FILES_PER_BATCH)
    ).drop("run_date")


def stream_clean_applications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the Silver applications table, updated incrementally from a stream, with delivery counts per client."""
    silver_df = silver.clean_applications(
        Lake.scratch(spark), _replay_table(spark, sf_dir, "applications")
    )
    return shapes.pack_columns(silver_df, ["dt", *shapes.NAMED_COLUMNS, "deliveries"])


def stream_bureau_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each client's credit bureau features, updated as credits are reported, corrected and reassigned."""
    return silver.update_bureau_features(
        Lake.scratch(spark), _replay_table(spark, sf_dir, "bureau_credits")
    )


def stream_score_applications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score streamed applications and return the decision log, including the model release used for each."""
    submissions_df = _replay_table(spark, sf_dir, "new_applications")
    return serving.score_applications(
        inputs.create_lake_with_release(spark, sf_dir), submissions_df
    )


def stream_request_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the scoring service's daily traffic and error rate, updated incrementally from its request stream."""
    return serving.update_request_health(
        Lake.scratch(spark), _replay_table(spark, sf_dir, "api_requests")
    )
