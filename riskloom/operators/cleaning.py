"""Deduplication and cleaning of a feed's deliveries into one row per primary key."""

from pyspark.sql import DataFrame

from riskloom.functions import numbers
from riskloom.operators import records
from riskloom.operators.frames import with_columns, summarize
from riskloom.schemas import CLIENT_ID, PRIMARY_KEYS

# Sentinel that the supplier sends in days_employed for unemployed applicants.
DAYS_EMPLOYED_SENTINEL = 365243

# Day offsets that arrive negative and are stored as positive durations.
DAY_COLUMNS = ("days_birth", "days_employed", "days_registration", "days_id_publish")

# Known anomalies: column name -> (SQL predicate, replacement expression).
_ANOMALY_RULES = {
    "days_employed": (f"days_employed = {DAYS_EMPLOYED_SENTINEL}", "NULL"),
    "amt_credit_sum_debt": ("amt_credit_sum_debt < 0", "0D"),
}


def has_anomaly(df: DataFrame) -> str:
    """Build a SQL predicate matching rows with an anomaly that ``repair`` replaces."""
    return (
        " OR ".join(
            predicate
            for name, (predicate, _) in _ANOMALY_RULES.items()
            if name in df.columns
        )
        or "false"
    )


def repair(df: DataFrame) -> DataFrame:
    """Replace known anomalies and make day counts positive, skipping columns that are absent."""
    exprs = {
        name: f"IF({predicate}, {replacement}, {name})"
        for name, (predicate, replacement) in _ANOMALY_RULES.items()
    }
    exprs |= {name: numbers.safe_abs(exprs.get(name, name)) for name in DAY_COLUMNS}
    return with_columns(
        df, **{name: expr for name, expr in exprs.items() if name in df.columns}
    )


def drop_position_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that order rows within a delivery month, keeping the month itself."""
    return df.drop("row_no", "run_date", "file_id", "line_no")


def get_latest_records(deliveries_df: DataFrame, feed: str) -> DataFrame:
    """Return the latest record for each primary key of a feed, with its values unchanged."""
    return drop_position_columns(records.newest(deliveries_df, PRIMARY_KEYS[feed]))


def clean(deliveries_df: DataFrame, feed: str) -> DataFrame:
    """Deduplicate and repair a feed to produce its Silver rows."""
    return repair(get_latest_records(deliveries_df, feed))


def audit(deliveries_df: DataFrame, feed: str) -> DataFrame:
    """Return a single row of audit counts for what ``clean`` removes and repairs.

    A single scan aggregates by version, then record, then client; only the first shuffle carries wide rows.
    """
    versions_df = summarize(
        deliveries_df,
        records.drop_ingestion_metadata(deliveries_df).columns,
        n="count(*)",
        sent="max(struct(dt, row_no))",
    )
    per_record_df = summarize(
        versions_df,
        [PRIMARY_KEYS[feed]],
        n="sum(n)",
        n_versions="count(*)",
        kept=f"max(struct(sent, {CLIENT_ID}, {has_anomaly(deliveries_df)} AS fixed))",
    )
    return summarize(
        per_record_df,
        [],
        rows_in="coalesce(sum(n), 0)",
        exact_repeats="coalesce(sum(n - n_versions), 0)",
        superseded="coalesce(sum(n_versions - 1), 0)",
        rows_out="count(*)",
        values_fixed="count_if(kept.fixed)",
        n_clients=f"count(DISTINCT kept.{CLIENT_ID})",
    )
