"""Queries that clean raw feeds into Silver tables and audit the results."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import cleaning, frames, records
from riskloom.plans import silver
from riskloom.queries import shapes
from riskloom.schemas import FEED_SCHEMAS
from riskloom.sources.lake import Lake
from riskloom.sources.tables import read_table


def _publish_silver_table(spark: SparkSession, sf_dir: str, feed: str) -> DataFrame:
    return silver.publish(Lake.scratch(spark), feed, read_table(spark, sf_dir, feed))


def clean_applications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each client's latest application, with the unemployment sentinel nulled and day counts made positive."""
    return shapes.pack_columns(
        _publish_silver_table(spark, sf_dir, "applications"),
        ["dt", *shapes.NAMED_COLUMNS],
    )


def clean_bureau(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest record for each bureau credit, with negative debt clipped to zero."""
    return _publish_silver_table(spark, sf_dir, "bureau_credits")


def clean_previous_applications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest record for each previous application."""
    return _publish_silver_table(spark, sf_dir, "previous_applications")


def backfill_silver_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill monthly point-in-time snapshots of applications and summarise each one."""
    lake = Lake.scratch(spark)
    silver.backfill(lake, "applications", read_table(spark, sf_dir, "applications"))
    return silver.summarize_application_snapshots(lake)


def cleaning_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows that cleaning removes, by reason, and the values it repairs in each feed."""
    audits = {
        feed: cleaning.audit(read_table(spark, sf_dir, feed), feed)
        for feed in FEED_SCHEMAS
    }
    return frames.union_with_label(audits, "source_table")


def distinct_drop_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct versions of each previous application with their delivery counts."""
    return records.deduplicate_versions(
        read_table(spark, sf_dir, "previous_applications")
    )
