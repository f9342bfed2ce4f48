"""Ingestion queries over the landed CSV files, stored line by line in ``landing_lines``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import frames, lines
from riskloom.plans import bronze, silver
from riskloom.queries import shapes
from riskloom.session import run_concurrently
from riskloom.sources.lake import Lake
from riskloom.sources.tables import read_table


def ingest_landing_drops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all landed runs into Bronze and return the resulting volume per feed and month."""
    lake = Lake.scratch(spark)
    bronze.restore_landing(lake, read_table(spark, sf_dir, "landing_lines"))
    bronze.ingest(lake)
    return lines.volume_by_month(bronze.stored_lines(lake))


def read_application_drops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse all Bronze application files into one typed DataFrame, using each file's own header."""
    feed, lake = "applications", Lake.scratch(spark)
    bronze.ingest_line_table(
        lake, read_table(spark, sf_dir, "landing_lines").filter(f"feed = '{feed}'")
    )
    typed_df = lines.to_records(bronze.stored_lines(lake, [feed]), feed)
    return shapes.pack_columns(
        typed_df, ["file_id", "line_no", "dt", *shapes.NAMED_COLUMNS]
    )


def quarantine_drop_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid lines from all runs and return them with their rejection reasons."""
    landing_df = lines.with_headers(
        frames.repartition_if_small(read_table(spark, sf_dir, "landing_lines"))
    )
    return bronze.quarantine(Lake.scratch(spark), landing_df, "all_runs")


def drop_header_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report schema drift between each landed file's header and the declared columns."""
    return lines.header_changes(read_table(spark, sf_dir, "landing_lines"))


def upsert_bureau_drops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the landed months into the Silver bureau credits table and return the result."""
    feed, lake = "bureau_credits", Lake.scratch(spark)
    existing_df = read_table(spark, sf_dir, feed)
    landing_df = read_table(spark, sf_dir, "landing_lines").filter(f"feed = '{feed}'")
    run_concurrently(
        spark,
        partial(silver.publish, lake, feed, existing_df),
        partial(bronze.ingest_line_table, lake, landing_df),
    )
    return silver.upsert_months(lake, feed)
