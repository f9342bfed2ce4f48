"""Tests for streaming jobs with late-arriving data, corrections, restarts and replayed batches."""

from contextlib import contextmanager
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from riskloom.sources import upserts
from riskloom.sources.lake import LakeTable
from riskloom.streaming import ingest, runs, serving, silver
from tests.comparing import collect_sorted
from tests.landing import unreadable


@pytest.fixture
def arrive(spark, frame, tmp_path):
    """Return a function that appends one Parquet file to a source directory and returns a stream over that directory."""

    def append_file(table, schema, *rows):
        frame(schema, *rows).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/arriving"
        )
        return runs.read_stream(spark, f"{tmp_path}/arriving", table, files_per_batch=1)

    return append_file


@pytest.fixture
def crashing(monkeypatch):
    """Provide a context manager that fails a job right after its n-th table commit, before Spark commits the batch."""

    @contextmanager
    def fail_after(n_commits):
        original_point, commits = LakeTable.point, []

        def commit_then_fail(table, changes):
            original_point(table, changes)
            commits.append(changes)
            if len(commits) == n_commits:
                raise ConnectionError("a failure made up for the test")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(LakeTable, "point", commit_then_fail)
            yield

    return fail_after


@pytest.mark.parametrize("publications", [1, 2], ids=["after_bronze", "after_silver"])
def test_late_and_replayed_applications_are_counted_once(
    lake, arrive, crashing, publications
):
    schema = "row_no bigint, dt string, sk_id_curr bigint, days_employed double"
    silver.clean_applications(
        lake,
        arrive("applications", schema, [0, "2025-05", 1, -10], [1, "2025-01", 2, -20]),
    )
    stream_df = arrive(
        "applications",
        schema,
        [2, "2025-02", 1, -99],
        [3, "2025-01", 2, 365243],
        [4, "2025-02", 1, -99],
    )
    with crashing(publications):
        silver.clean_applications(lake, stream_df)
    result_df = silver.clean_applications(lake, stream_df)
    expected = [(1, "2025-05", 10, 3), (2, "2025-01", None, 2)]
    assert (
        collect_sorted(result_df, "sk_id_curr", "dt", "days_employed", "deliveries")
        == expected
    )


@pytest.mark.parametrize(("n_untouched", "publications"), [(1, 1), (300, 2), (1, 3)])
def test_reassigned_credit_is_removed_from_previous_client(
    lake, arrive, crashing, n_untouched, publications
):
    schema = "row_no bigint, dt string, sk_id_bureau bigint, sk_id_curr bigint, credit_day_overdue bigint"
    initial_rows = [
        [0, "2025-02", 1, 10, 90],
        [1, "2025-02", 2, 10, 5],
        [2, "2025-02", 3, 20, 0],
    ]
    initial_rows += [
        [credit_id, "2025-02", credit_id, 40, 4]
        for credit_id in range(100, 100 + n_untouched)
    ]
    silver.update_bureau_features(lake, arrive("bureau_credits", schema, *initial_rows))
    reassigned = [4, "2025-03", 1, 30, 7]
    orphaned = [5, "2025-03", 3, None, 0]
    late = [6, "2025-01", 2, 50, 99]
    stream_df = arrive("bureau_credits", schema, reassigned, orphaned, late)
    with crashing(publications):
        silver.update_bureau_features(lake, stream_df)
    result_df = silver.update_bureau_features(lake, stream_df)
    expected = [(10, 1, 5), (30, 1, 7), (40, n_untouched, 4)]
    assert (
        collect_sorted(
            result_df, "sk_id_curr", "bureau_credit_count", "bureau_day_overdue_max"
        )
        == expected
    )


@pytest.mark.parametrize(
    "publications", [1, 2], ids=["after_the_counts", "after_the_requests"]
)
def test_requests_are_deduplicated_across_restarts(
    lake, arrive, crashing, publications
):
    schema = (
        "request_id bigint, received_at timestamp_ntz, endpoint string, body string"
    )
    duplicate = [1, "2026-05-31 10:00:00", "batch", "[{},{}]"]
    stream_df = arrive("api_requests", schema, duplicate, duplicate)
    with crashing(publications):
        serving.update_request_health(lake, stream_df)
    malformed = [2, "2026-05-31 11:00:00", "batch", "{"]
    late = [3, "2026-04-01", "predict", "{}"]
    arrive("api_requests", schema, duplicate, malformed, late)
    health_df = serving.update_request_health(lake, stream_df)
    assert [row[1:] for row in collect_sorted(health_df)] == [
        ("predict", 1, 0, 0, 1),
        ("batch", 2, 1, 0.5, 2),
    ]


def test_single_credit_upsert_reads_only_affected_key_ranges(lake, arrive, monkeypatch):
    monkeypatch.setattr(upserts, "ROWS_PER_PART", 20)
    schema = "row_no bigint, dt string, sk_id_bureau bigint, sk_id_curr bigint"
    silver.update_bureau_features(
        lake,
        arrive("bureau_credits", schema, *([i, "2025-01", i, i] for i in range(100))),
    )
    tables = [
        lake.table(f"features/{name}")
        for name in ("bureau", "bureau_credits", "bureau_owners")
    ]
    unaffected_parts = [
        part
        for table in tables
        for part in table.parts(table.folder())[1]
        if part.low not in (0, 80)
    ]
    assert len(unaffected_parts) == 9
    with unreadable(unaffected_parts):
        silver.update_bureau_features(
            lake, arrive("bureau_credits", schema, [100, "2025-02", 5, 95])
        )
    counts = dict(collect_sorted(tables[0].read(), "sk_id_curr", "bureau_credit_count"))
    assert counts == {
        client_id: 1 + (client_id == 95) for client_id in range(100) if client_id != 5
    }
