"""Deduplication and point-in-time snapshots of record versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.operators.frames import with_columns, estimate_sort_tasks, summarize
from riskloom.schemas import INGESTION_COLUMNS, TARGET

# Columns that order record versions by recency, most significant first. Nulls sort as oldest, so
# within a month a row from a landing file takes precedence over one loaded without file metadata.
_RECENCY_COLUMNS = ("dt", "run_date", "file_id", "line_no", "row_no")

_HOT_KEY_ROW_THRESHOLD = 100_000
_HOT_KEY_SAMPLE_THRESHOLD = 100


def drop_ingestion_metadata(rows: DataFrame) -> DataFrame:
    """Drop the ingestion metadata columns."""
    return rows.drop(*INGESTION_COLUMNS)


def filter_labelled(applications: DataFrame) -> DataFrame:
    """Return the applications whose outcome is known."""
    return applications.filter(f"{TARGET} IN (0, 1)")


def newest(rows: DataFrame, *key: str) -> DataFrame:
    """Return the latest record for each key, with all of its columns.

    Spark also applies the rank-one filter before the shuffle (a partial ``WindowGroupLimit``), so even
    a heavily skewed key shuffles only one row per task. Unused columns are still pruned.
    """
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in _RECENCY_COLUMNS if name in rows.columns
    )
    recency_rank = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by}) AS delivery_age"
    return (
        rows.selectExpr("*", recency_rank)
        .filter("delivery_age = 1")
        .drop("delivery_age")
    )


def reduce_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Reduce skew so the rows are safe to partition by key, without changing the result of ``newest``.

    Deduplicating up front costs a shuffle, so it is done only if a sample reveals a hot key.
    """
    sample_counts = summarize(
        rows.select(key).sample(
            _HOT_KEY_SAMPLE_THRESHOLD / _HOT_KEY_ROW_THRESHOLD, seed=0
        ),
        [key],
        n="count(*)",
    )
    return (
        rows
        if sample_counts.filter(f"n >= {_HOT_KEY_SAMPLE_THRESHOLD}").isEmpty()
        else newest(rows, key)
    )


def deduplicate_versions(rows: DataFrame) -> DataFrame:
    """Deduplicate by content, keeping the first occurrence and adding a ``deliveries`` count and ``last_dt``."""
    columns = drop_ingestion_metadata(rows).columns
    versions = summarize(
        rows,
        columns,
        first="min(struct(dt, row_no))",
        deliveries="count(*)",
        last_dt="max(dt)",
    )
    return versions.selectExpr("first.row_no", "first.dt", "* EXCEPT (first)")


def build_monthly_snapshots(
    rows: DataFrame, key: str, months: Sequence[str]
) -> DataFrame:
    """Return the latest record per key as of each of ``months``, with the month in ``snapshot_dt``.

    The wide rows are shuffled once, regardless of the number of months: each version is exploded over the
    months from its own until the key's next version. Rows are partitioned by key and recency columns to
    avoid skew, using enough partitions for each task to sort its exploded rows in memory.
    """
    num_partitions = estimate_sort_tasks(rows, rows.count() * len(months))
    version_key = [key, "delivered"]
    versioned = with_columns(
        rows,
        delivered=f"struct({', '.join(name for name in _RECENCY_COLUMNS if name in rows.columns)})",
    )
    intervals = summarize(versioned, [key, "dt"], delivered="max(delivered)")
    intervals = intervals.selectExpr(
        *version_key, f"lead(dt) OVER (PARTITION BY {key} ORDER BY dt) AS next_dt"
    )
    valid_months = f"filter({sql.string_array(months)}, month -> month >= dt AND (next_dt IS NULL OR month < next_dt))"
    return (
        newest(versioned.repartition(num_partitions, *version_key), *version_key)
        .join(
            intervals.repartition(num_partitions, *version_key).hint("merge"),
            version_key,
        )
        .selectExpr(
            *map(sql.quoted, rows.columns), f"explode({valid_months}) AS snapshot_dt"
        )
    )
