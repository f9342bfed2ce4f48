"""Queries that monitor incoming applications and the served model over time."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import drift
from riskloom.operators.preprocessing import Preprocessing
from riskloom.plans import bronze, monitoring, releases, silver
from riskloom.queries import inputs
from riskloom.sources.lake import Lake
from riskloom.sources.tables import read_table, get_table_path


def null_share_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag null rates that deviate from the training baseline, per month and column."""
    return drift.null_rate_alerts(
        inputs.load_latest_applications(spark, sf_dir),
        inputs.load_submissions(spark, sf_dir),
    )


def unseen_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find categories in incoming applications that are unknown to the served release."""
    preprocessing = Preprocessing(
        list(inputs.load_served_features(spark, sf_dir).values())
    )
    return drift.find_unseen_categories(
        inputs.load_submissions(spark, sf_dir), preprocessing
    )


def daily_intake_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report daily application volume and counts of invalid income and credit amounts."""
    return drift.daily_volume_stats(inputs.load_submissions(spark, sf_dir))


def feature_psi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the monthly population stability index (PSI) of the external scores and financial ratios."""
    baseline_df = inputs.load_latest_applications(spark, sf_dir)
    return monitoring.record_drift(
        Lake.scratch(spark), baseline_df, inputs.load_submissions(spark, sf_dir)
    )


def feature_ks_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the KS distance between incoming applications and the training baseline for each numeric feature."""
    return drift.compute_ks_distance(
        inputs.load_latest_applications(spark, sf_dir),
        inputs.load_submissions(spark, sf_dir),
    )


def _compute_cohort_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    served_release = inputs.load_served_release(spark, sf_dir)
    return monitoring.cohort_performance(
        read_table(spark, sf_dir, "applications"), served_release
    )


def monthly_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the served release's AUC, KS, approval rate and default rate among approvals for each cohort."""
    return monitoring.record_performance(
        Lake.scratch(spark), _compute_cohort_performance(spark, sf_dir)
    )


def retrain_trigger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag the cohorts in which the served release has degraded enough to require retraining."""
    return monitoring.record_verdicts(
        Lake.scratch(spark), _compute_cohort_performance(spark, sf_dir)
    )


def monitoring_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all data quality, drift and model performance alerts, flagging those that call for retraining."""
    feed = "applications"
    lake = inputs.create_lake_with_release(spark, sf_dir)
    bronze.adopt(lake, feed, get_table_path(sf_dir, feed))
    silver.publish(lake, feed, bronze.deliveries(lake, feed))
    return monitoring.watch(
        lake, inputs.load_submissions(spark, sf_dir), releases.served(lake)
    )
