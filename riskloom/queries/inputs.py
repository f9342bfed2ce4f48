"""Helpers that load and prepare query inputs from a directory of source tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.release import Release, stored_features, load_releases_from_tables
from riskloom.operators import cleaning, performance, records
from riskloom.operators.preprocessing import Feature
from riskloom.plans import bronze, gold, releases, silver
from riskloom.plans.silver import SilverTables
from riskloom.schemas import FEED_SCHEMAS
from riskloom.sources import storage
from riskloom.sources.lake import Lake
from riskloom.sources.tables import read_table, get_table_path


def load_cleaned_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Return a feed's Silver rows, computed on the fly to allow column pruning."""
    return cleaning.clean(read_table(spark, data_dir, feed), feed)


def load_cleaned_sources(
    spark: SparkSession, data_dir: str, feeds: Collection[str] = FEED_SCHEMAS
) -> SilverTables:
    """Return the result of ``load_cleaned_feed`` for each feed, keyed by feed name."""
    return {feed: load_cleaned_feed(spark, data_dir, feed) for feed in feeds}


def load_latest_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest application for each client, without repairing its values."""
    return cleaning.get_latest_records(
        read_table(spark, data_dir, "applications"), "applications"
    )


def load_labelled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest applications and keep those with a known target."""
    return records.filter_labelled(load_latest_applications(spark, data_dir))


def load_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw applications to be scored."""
    return read_table(spark, data_dir, "new_applications")


def load_all_releases(spark: SparkSession, data_dir: str) -> list[Release]:
    """Load all releases from the model tables, oldest first."""
    return load_releases_from_tables(
        read_table(spark, data_dir, "model_features"),
        read_table(spark, data_dir, "model_nodes"),
    )


def _read_latest_release_rows(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    df = read_table(spark, data_dir, table_name)
    return df.filter(F.col("release_dt") == df.selectExpr("max(release_dt)").scalar())


def load_served_release(spark: SparkSession, data_dir: str) -> Release:
    """Load the latest release from the model tables without collecting older releases."""
    return load_releases_from_tables(
        *(
            _read_latest_release_rows(spark, data_dir, name)
            for name in ("model_features", "model_nodes")
        )
    )[0]


def load_served_features(spark: SparkSession, data_dir: str) -> dict[int, Feature]:
    """Load the latest release's features, keyed by feature number, for queries that do not need the trees."""
    features_by_release = stored_features(
        _read_latest_release_rows(spark, data_dir, "model_features")
    )
    return features_by_release[max(features_by_release)]


def build_base_table(spark: SparkSession, data_dir: str) -> gold.BaseTable:
    """Build the base table from the three feeds without publishing it."""
    return gold.prepare_base_table(
        gold.build_split_dataset(load_cleaned_sources(spark, data_dir))
    )


def build_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched applications with each client's cohort, the month of their earliest record."""
    enriched_df = gold.build_enriched_applications(
        load_cleaned_sources(spark, data_dir)
    )
    return performance.with_cohort(
        enriched_df, read_table(spark, data_dir, "applications")
    )


def create_lake_with_release(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake that serves the latest release from the model tables."""
    lake = Lake.scratch(spark)
    releases.publish(lake, load_served_release(spark, data_dir))
    return lake


def create_lake_with_bronze(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with the three source feeds as its Bronze layer."""
    feed_paths = {feed: get_table_path(data_dir, feed) for feed in FEED_SCHEMAS}
    storage.require_paths(spark, *feed_paths.values())
    lake = Lake.scratch(spark)
    for feed, path in feed_paths.items():
        bronze.adopt(lake, feed, path)
    return lake


def create_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake and publish the three Silver tables."""
    lake = create_lake_with_bronze(spark, data_dir)
    silver.build(lake)
    return lake


def create_lake_with_base_table(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake and publish the base table under the latest application month."""
    lake = Lake.scratch(spark)
    latest_month = (
        read_table(spark, data_dir, "applications").selectExpr("max(dt)").first()[0]
    )
    gold.publish(lake, build_base_table(spark, data_dir), latest_month)
    return lake
