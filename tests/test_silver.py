"""Tests for cleaning, publishing, merging and backfilling the Silver tables."""

import pytest

from riskloom.operators import cleaning, frames, records
from riskloom.plans import silver
from riskloom.sources import storage, upserts
from riskloom.sources.scratch import stored
from tests.comparing import get_physical_plan, collect_sorted

BUREAU_FEED = "bureau_credits"


@pytest.fixture
def deliveries(frame):
    """Return raw application records for three clients.

    Client 1's value changes and then reverts, with its latest month loaded first. Client 2's is corrected to null.
    """
    return frame(
        "row_no bigint, dt string, sk_id_curr bigint, days_employed double",
        [0, "2025-03", 1, -100],
        [1, "2025-01", 1, -100],
        [2, "2025-02", 1, -200],
        [3, "2025-01", 2, -5],
        [4, "2025-01", 2, None],
        [5, "2025-02", 3, 365243],
    )


@pytest.mark.parametrize("part_size", [100, 1])
def test_publish_keeps_latest_records_and_reports_row_counts(
    spark, lake, deliveries, monkeypatch, part_size
):
    monkeypatch.setattr(upserts, "ROWS_PER_PART", part_size)
    cleaned_df = silver.publish(lake, "applications", deliveries)
    assert collect_sorted(cleaned_df) == [
        ("2025-01", 2, None),
        ("2025-02", 3, None),
        ("2025-03", 1, 100.0),
    ]
    snapshot_dir = silver.table(lake, "applications").folder("2025-03")
    report = storage.read_json(spark, f"{snapshot_dir}/_report.json")
    assert report == {"rows_in": 6, "rows_removed": 3, "rows_out": 3, "values_fixed": 1}


def test_empty_input_publishes_empty_table(lake, deliveries):
    assert silver.publish(lake, "applications", deliveries.filter("false")).isEmpty()


def test_repair_clips_only_negative_debt_to_zero(frame):
    debts_df = frame(
        "amt_credit_sum_debt double, amt_credit_sum double",
        [-5, -1],
        [0, 0],
        [None, 1],
        [7, 2],
    )
    assert collect_sorted(cleaning.repair(debts_df)) == [
        (None, 1),
        (0, -1),
        (0, 0),
        (7, 2),
    ]


def test_audit_distinguishes_duplicates_from_superseded_versions(deliveries):
    assert collect_sorted(cleaning.audit(deliveries, "applications")) == [
        (6, 1, 2, 3, 1, 3)
    ]
    assert collect_sorted(
        cleaning.audit(deliveries.filter("false"), "applications")
    ) == [(0,) * 6]


def test_deduplicate_versions_tracks_first_and_last_seen_month(deliveries):
    versions_df = records.deduplicate_versions(deliveries.filter("sk_id_curr = 1"))
    assert collect_sorted(versions_df) == [
        (1, "2025-01", 1, -100, 2, "2025-03"),
        (2, "2025-02", 1, -200, 1, "2025-02"),
    ]


def test_hot_key_is_partially_aggregated_before_shuffle(spark):
    skewed_df = spark.range(0, 90_000, 1, 6).selectExpr(
        "id AS row_no", "'2025-01' AS dt", "IF(id % 3 = 0, -1, id) AS key"
    )
    latest_df = records.newest(skewed_df, "key")
    assert "Partial" in get_physical_plan(latest_df).partition("Exchange")[2]
    assert collect_sorted(latest_df.filter("key = -1"), "row_no") == [(89_997,)]


def test_backfill_resumes_and_snapshots_exclude_later_months(lake, deliveries):
    table = silver.table(lake, "applications")
    silver.backfill(lake, "applications", deliveries.filter("dt = '2025-01'"))
    january_dir = table.folder("2025-01")
    silver.backfill(lake, "applications", deliveries, per_job=1)
    assert table.folder("2025-01") == january_dir
    assert collect_sorted(table.read("2025-02"), "sk_id_curr", "days_employed") == [
        (1, 200),
        (2, None),
        (3, None),
    ]
    assert collect_sorted(
        cleaning.drop_position_columns(table.read())
    ) == collect_sorted(cleaning.clean(deliveries, "applications"))

    previous_dirs = table.folders()
    silver.backfill(lake, "applications", deliveries, redo=["2025-02"])
    assert [
        name for name, path in table.folders().items() if path != previous_dirs[name]
    ] == ["2025-02"]
    summary_df = silver.summarize_application_snapshots(lake)
    assert collect_sorted(
        summary_df, "snapshot_dt", "n_clients", "new_clients", "resent_clients"
    ) == [
        ("2025-01", 2, 2, 0),
        ("2025-02", 3, 1, 1),
        ("2025-03", 3, 0, 1),
    ]


def test_multipart_feed_is_cleaned_and_range_partitioned_in_one_shuffle(
    lake, deliveries, monkeypatch
):
    plans = []
    write_parts = upserts.KeyedTable._write_parts

    def spy_write_parts(table, partitioned_df, *args):
        plans.append(get_physical_plan(partitioned_df))
        write_parts(table, partitioned_df, *args)

    monkeypatch.setattr(upserts, "ROWS_PER_PART", 2)
    monkeypatch.setattr(frames, "SORTED_CELLS_PER_TASK", 8)
    monkeypatch.setattr(upserts.KeyedTable, "_write_parts", spy_write_parts)
    published_df = silver.publish(
        lake, "applications", stored(deliveries, "deliveries")
    )
    assert collect_sorted(published_df) == collect_sorted(
        cleaning.clean(deliveries, "applications")
    )
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_reduce_hot_keys_deduplicates_only_skewed_input(spark):
    df = spark.range(200_000).selectExpr(
        "id AS row_no", "'2025-01' AS dt", "least(id, 2) AS sk_id_curr"
    )
    assert collect_sorted(records.reduce_hot_keys(df, "sk_id_curr"), "row_no") == [
        (0,),
        (1,),
        (199_999,),
    ]
    assert records.reduce_hot_keys(df, "row_no") is df


def test_monthly_snapshots_have_bounded_partition_sizes(spark, monkeypatch):
    monkeypatch.setattr(frames, "SORTED_CELLS_PER_TASK", 3 * 500)
    df = spark.range(1000).selectExpr(
        "id AS row_no", "concat('2025-0', 1 + id % 2) AS dt", "id DIV 2 AS sk_id_curr"
    )
    snapshots_df = records.build_monthly_snapshots(
        df.union(df), "sk_id_curr", ["2025-01", "2025-02", "2025-03"]
    )
    partition_sizes = [
        n
        for _, n in snapshots_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 1500
    assert max(partition_sizes) <= 500
