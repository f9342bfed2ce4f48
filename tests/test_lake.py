"""Tests for publishing, upserts, scratch storage and reading input files."""

import shutil
from itertools import pairwise
from types import SimpleNamespace

import pytest

from riskloom.errors import MissingInput, UnusableInput
from riskloom.operators import records
from riskloom.sources import scratch, storage, tables, upserts
from riskloom.sources.lake import Lake
from tests.comparing import collect_sorted
from tests.landing import unreadable


def test_republish_overwrites_only_latest_and_same_month_snapshot(lake, frame):
    table = lake.table("numbers")
    for number, dt in enumerate(["2025-01", "2025-02", "2025-02"]):
        table.publish(frame("n int", [number]), dt)
    stored = {name: collect_sorted(table.read(name)) for name in table.folders()}
    assert stored == {"2025-01": [(0,)], "2025-02": [(2,)], "latest": [(2,)]}


def test_interrupted_write_preserves_previous_state(lake, frame):
    table = lake.table("numbers")
    table.publish(frame("n int", [1]))
    with pytest.raises(KeyboardInterrupt), table.publishing("2025-02") as output_dir:
        frame("n int", [2]).write.parquet(output_dir)
        raise KeyboardInterrupt
    assert collect_sorted(table.read()) == [(1,)]
    assert not table.snapshots()


def test_put_by_replaces_only_incoming_and_listed_partitions(lake, frame):
    table = lake.table("figures")
    schema = "month string, n int"
    table.put_by("month", frame(schema, ["2025-01", 1], ["2025-02", 2], ["2025-03", 3]))
    stored_df = table.put_by(
        "month", frame(schema, ["2025-02", 20]), replacing=["2025-03"]
    )
    assert collect_sorted(stored_df) == [("2025-01", 1), ("2025-02", 20)]


def test_copied_lake_reads_its_own_files(spark, lake, frame, tmp_path):
    lake.table("numbers").publish(frame("n int", [1]))
    shutil.copytree(tmp_path / "lake", tmp_path / "copy")
    assert (
        "/copy/numbers/"
        in Lake(spark, tmp_path / "copy").table("numbers").read().inputFiles()[0]
    )


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    storage.write_json(spark, f"{tmp_path}/a.json", {"razão": 1})
    with pytest.raises(FileExistsError):
        storage.write_json(spark, f"{tmp_path}/a.json", {})
    assert "razão" in (tmp_path / "a.json").read_text(encoding="utf-8")


def test_missing_input_error_includes_table_name(spark, lake, tmp_path):
    with pytest.raises(MissingInput, match="bureau_credits"):
        tables.read_table(spark, str(tmp_path), "bureau_credits")
    with pytest.raises(MissingInput, match="silver/applications"):
        lake.table("silver/applications").read()


def test_publishing_earlier_month_does_not_overwrite_latest(lake, frame):
    table = lake.table("numbers")
    table.publish(frame("n int", [12]), "2025-12")
    table.publish(frame("n int", [3]), "2025-03")
    assert (collect_sorted(table.read()), collect_sorted(table.read("2025-03"))) == (
        [(12,)],
        [(3,)],
    )


def test_upsert_keeps_latest_version_and_preserves_snapshots(lake, frame):
    schema = "id int, dt string, value string"
    merge_latest = upserts.merge_by_reduce(records.newest, "id")
    keyed_table = upserts.KeyedTable(table := lake.table("keyed"), "id")
    keyed_table.upsert(
        frame(schema, [1, "2025-02", "new"], [2, "2025-01", "old"]),
        merge_latest,
        "2025-02",
    )
    keyed_table.upsert(
        frame(
            schema,
            [1, "2025-01", "late"],
            [2, "2025-03", None],
            [3, "2025-01", "added"],
        ),
        merge_latest,
    )
    keyed_table.upsert(frame(schema), merge_latest)
    assert collect_sorted(table.read()) == [
        (1, "2025-02", "new"),
        (2, "2025-03", None),
        (3, "2025-01", "added"),
    ]
    assert collect_sorted(table.read("2025-02")) == [
        (1, "2025-02", "new"),
        (2, "2025-01", "old"),
    ]


def test_upsert_does_not_read_or_rewrite_unaffected_key_ranges(
    spark, lake, frame, monkeypatch
):
    monkeypatch.setattr(upserts, "ROWS_PER_PART", 10)
    keyed_table = upserts.KeyedTable(table := lake.table("keyed"), "id")
    keyed_table.upsert(
        spark.range(0, 200, 2).selectExpr("id", "'old' AS value"),
        upserts.replace_by_key("id"),
    )
    updates_df = frame(
        "id bigint, value string", [-1, "first"], [44, "changed"], [119, "in a gap"]
    )
    unaffected_parts = [
        part for part in table.parts(table.folder())[1] if part.low not in (0, 40, 100)
    ]
    assert len(unaffected_parts) == 7
    with unreadable(unaffected_parts):
        keyed_table.upsert(updates_df, upserts.replace_by_key("id"))
    parts = table.parts(table.folder())[1]
    assert set(unaffected_parts) < set(parts) and all(
        left.high < right.low for left, right in pairwise(parts)
    )
    assert dict(collect_sorted(table.read())) == dict.fromkeys(
        range(0, 200, 2), "old"
    ) | dict(collect_sorted(updates_df))


def test_lookup_finds_all_rows_of_key_spanning_multiple_parts(
    spark, lake, frame, monkeypatch
):
    monkeypatch.setattr(upserts, "ROWS_PER_PART", 10)
    keyed_table = upserts.KeyedTable(lake.table("keyed"), "owner", within=["id"])
    df = spark.range(90).selectExpr("id", "IF(id BETWEEN 25 AND 64, 25, id) AS owner")
    keyed_table.upsert(df, upserts.replace_by_key("id"))
    pruned_df = keyed_table.near(frame("owner bigint", [25]), df.schema)
    assert (pruned_df.filter("owner = 25").count(), pruned_df.count()) == (40, 50)


def test_workspace_removes_only_its_own_tables(spark):
    with scratch.workspace(spark, "test") as workspace:
        (temp_file,) = workspace.store(spark.range(0, 3, 1, 1)).inputFiles()
        external_df = scratch.stored(spark.range(3), "test")
    assert not storage.exists(spark, temp_file)
    assert external_df.count() == 3


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_read_csv_normalizes_names_casts_types_and_round_trips(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        ' ID,Amount ,NOTE\n1.0,NaN," a, ""b"" "\n2,1e3,NA\n'
    )
    column_types = {"id": "bigint", "amount": "double"}
    df = tables.read_csv(spark, f"{tmp_path}/in.csv", column_types)
    assert collect_sorted(df, "id", "amount", "note") == [
        (1, None, ' a, "b" '),
        (2, 1000.0, None),
    ]
    tables.write_csv(df, f"{tmp_path}/out")
    assert collect_sorted(
        tables.read_csv(spark, f"{tmp_path}/out", column_types)
    ) == collect_sorted(df)


def test_rejects_column_names_that_collide_after_normalization(frame):
    with pytest.raises(UnusableInput, match="col"):
        tables.normalize_column_names(frame("a int, b int").toDF(" col", "COL"))
