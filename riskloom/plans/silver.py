"""Bronze to Silver: deduplicate and clean each feed into a latest table and monthly snapshots.

The batch build, the monthly upsert and the streaming job all write to the same table. Rows retain their
ingestion position, so each writer can tell whether an incoming record is newer, regardless of run order.
"""

import logging
from collections.abc import Collection, Mapping
from itertools import batched

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions import sql
from riskloom.operators import cleaning, records
from riskloom.operators.frames import (
    with_columns,
    require_columns,
    summarize,
    union_with_label,
)
from riskloom.plans import bronze
from riskloom.schemas import FEED_SCHEMAS, PRIMARY_KEYS
from riskloom.session import map_concurrently
from riskloom.sources import storage, upserts
from riskloom.sources.lake import LATEST, Lake, LakeTable
from riskloom.sources.upserts import KeyedTable, merge_by_reduce

SilverTables = Mapping[str, DataFrame]

_REPORT_FILE = "_report.json"
_SOURCES_FILE = "_sources.json"

log = logging.getLogger(__name__)


def table(lake: Lake, feed: str) -> LakeTable:
    """Return the Silver table for a feed."""
    return lake.table(f"silver/{feed}")


def get_keyed_table(lake: Lake, feed: str) -> KeyedTable:
    """Return the feed's Silver table, wrapped for writes by primary key."""
    return KeyedTable(table(lake, feed), PRIMARY_KEYS[feed])


def read(
    lake: Lake, feeds: Collection[str] = FEED_SCHEMAS, name: str = LATEST
) -> SilverTables:
    """Read each feed's Silver table, either the latest version or a monthly snapshot."""
    return {
        feed: cleaning.drop_position_columns(table(lake, feed).read(name))
        for feed in feeds
    }


def get_latest_snapshot_month(lake: Lake) -> str | None:
    """Return the latest month for which any feed has a snapshot."""
    return max(
        (dt for feed in FEED_SCHEMAS for dt in table(lake, feed).snapshots()),
        default=None,
    )


def _write_snapshot(
    lake: Lake, feed: str, deliveries: DataFrame, dt: str | None
) -> tuple[str, str | None]:
    """Write cleaned records to a new folder; return it and ``dt`` (default: the latest input month).

    Counts of removed rows and repaired values are logged and saved alongside the data.
    """
    require_columns(deliveries, "dt", PRIMARY_KEYS[feed])
    rows_in, latest_month = deliveries.selectExpr("count(*)", "max(dt)").first()
    target = get_keyed_table(lake, feed)
    folder = table(lake, feed).new_folder(dt or latest_month)
    observation = Observation()
    anomaly_count = F.expr(
        f"count_if({cleaning.has_anomaly(deliveries)}) AS values_fixed"
    )

    def deduplicate_and_repair(df: DataFrame, *partition_columns: str) -> DataFrame:
        latest_df = records.newest(df, *partition_columns, PRIMARY_KEYS[feed])
        return cleaning.repair(
            latest_df.observe(
                observation, F.expr("count(*) AS rows_out"), anomaly_count
            )
        )

    is_range_partitioned = rows_in > upserts.ROWS_PER_PART
    input_df = (
        records.reduce_hot_keys(deliveries, PRIMARY_KEYS[feed])
        if is_range_partitioned
        else deliveries
    )
    target.write(input_df, rows_in, folder, deduplicate_and_repair)
    output_metrics = observation.get if rows_in else {"rows_out": 0, "values_fixed": 0}
    report = {
        "rows_in": rows_in,
        "rows_removed": rows_in - output_metrics["rows_out"],
        **output_metrics,
    }
    storage.write_json(lake.spark, f"{folder}/{_REPORT_FILE}", report)
    log.info("cleaned %s: %s", feed, report)
    return folder, dt or latest_month


def publish(
    lake: Lake, feed: str, deliveries: DataFrame, dt: str | None = None
) -> DataFrame:
    """Clean a feed, publish it as snapshot ``dt`` (default: its latest month) and return the rows.

    The snapshot also becomes the latest table, unless a later month has a snapshot.
    """
    folder, dt = _write_snapshot(lake, feed, deliveries, dt)
    table(lake, feed).commit(folder, dt)
    return read(lake, [feed], dt or LATEST)[feed]


def _build_feed(lake: Lake, feed: str, dt: str | None) -> None:
    spark, target = lake.spark, table(lake, feed)
    bronze_version = bronze.version(lake, feed)
    bronze_df = bronze.deliveries(lake, feed)
    later_months_df = bronze_df.filter(f"dt > {sql.text(dt)}")
    is_past_month = dt and (
        dt < max(target.snapshots(), default=dt) or not later_months_df.isEmpty()
    )
    if is_past_month:
        target.point(
            {dt: _write_snapshot(lake, feed, bronze.deliveries(lake, feed, dt), dt)[0]}
        )
        if target.document(_SOURCES_FILE) == bronze_version:
            return
    folder, month = _write_snapshot(
        lake, feed, bronze_df, None if is_past_month else dt
    )
    storage.write_json(spark, f"{folder}/{_SOURCES_FILE}", bronze_version)
    target.point(
        {name: folder for name in (LATEST, None if is_past_month else month) if name}
    )


def build(lake: Lake, dt: str | None = None) -> None:
    """Clean all three Bronze feeds concurrently into snapshot ``dt`` (default: the latest month).

    A snapshot excludes later months, while the latest table always covers all of Bronze. A run for a past
    month therefore rebuilds the latest table only if Bronze has changed since it was last built.
    """
    map_concurrently(lake.spark, lambda feed: _build_feed(lake, feed, dt), FEED_SCHEMAS)


def upsert(lake: Lake, feed: str, deliveries: DataFrame, dt: str | None = None) -> None:
    """Upsert into the latest table, keeping the newest record per key, and publish it as snapshot ``dt`` if given."""
    get_keyed_table(lake, feed).upsert(
        cleaning.repair(deliveries),
        merge_by_reduce(records.newest, PRIMARY_KEYS[feed]),
        dt,
    )


def upsert_months(
    lake: Lake, feed: str, months: Collection[str] | None = None
) -> DataFrame:
    """Upsert a feed's ingested months (default: all) into its Silver table and return the table.

    The upsert is idempotent, and months may be merged in any order.
    """
    months = bronze.months(lake, feed) if months is None else months
    latest_month = max(
        {*table(lake, feed).snapshots(), *months} - {bronze.UNDATED}, default=None
    )
    upsert(lake, feed, bronze.landed_records(lake, feed, months), latest_month)
    return read(lake, [feed])[feed]


def backfill(
    lake: Lake,
    feed: str,
    deliveries: DataFrame,
    redo: Collection[str] = (),
    per_job: int = 12,
) -> None:
    """Write a snapshot for every input month that has none yet or is listed in ``redo``.

    A snapshot excludes later months. Each job writes ``per_job`` months, and an interrupted backfill resumes
    after its last completed job. The newest snapshot becomes the latest table if this run wrote it or
    no latest table exists.
    """
    target = table(lake, feed)
    input_months = sorted(
        row.dt
        for row in deliveries.filter("dt IS NOT NULL").select("dt").distinct().collect()
    )
    completed_months = set(target.snapshots()) - set(redo)
    for months in batched(
        (dt for dt in input_months if dt not in completed_months), per_job
    ):
        folder = target.new_folder()
        snapshots_df = records.build_monthly_snapshots(
            deliveries, PRIMARY_KEYS[feed], months
        )
        cleaning.repair(snapshots_df).write.partitionBy("snapshot_dt").parquet(folder)
        target.point(storage.list_partitions(lake.spark, folder, "snapshot_dt"))
    if (snapshots := target.snapshots()) and (
        max(snapshots) not in completed_months or LATEST not in target.folders()
    ):
        target.point({LATEST: snapshots[max(snapshots)]})


def summarize_application_snapshots(lake: Lake) -> DataFrame:
    """Return total, new and resent client counts and summary metrics for each applications snapshot."""
    target = table(lake, "applications")
    schema = StructType.fromDDL(
        "dt string, target bigint, amt_credit double, days_employed double"
    )
    files_by_month = {
        dt: target.parts(folder)[1] for dt, folder in target.snapshots().items()
    } or {"": []}
    totals_df = summarize(
        union_with_label(
            {
                dt: target.read_files(schema, files)
                for dt, files in files_by_month.items()
            },
            "snapshot_dt",
        ),
        ["snapshot_dt"],
        n_clients="count(*)",
        delivered="count_if(dt = snapshot_dt)",
        n_defaults="count_if(target = 1)",
        credit_total="coalesce(sum(amt_credit), 0)",
        employed_days_mean="avg(days_employed)",
    )
    return with_columns(
        totals_df,
        new_clients="n_clients - lag(n_clients, 1, 0) OVER (ORDER BY snapshot_dt)",
    ).selectExpr(
        "snapshot_dt",
        "n_clients",
        "new_clients",
        "delivered - new_clients AS resent_clients",
        "n_defaults",
        "credit_total",
        "employed_days_mean",
    )
