"""Tests for history features, dataset splits and fitted preprocessing."""

import hashlib

import pytest

from riskloom.errors import UnusableInput
from riskloom.operators import frames, history, joins, preprocessing, sampling
from riskloom.operators.preprocessing import Preprocessing
from riskloom.plans import gold
from riskloom.schemas import BUREAU_CREDIT_SCHEMA, PREVIOUS_APPLICATION_SCHEMA, to_ddl
from tests.comparing import get_physical_plan, collect_sorted


@pytest.fixture
def credits(frame):
    schema = "sk_id_curr bigint, credit_active string, amt_credit_sum double"
    df = frame(
        schema,
        [1, "Active", 0],
        [1, "active", None],
        [None, "Active", 5],
        [9, "Closed", 5],
    )
    return frames.union([frame(to_ddl(BUREAU_CREDIT_SCHEMA)), df])


@pytest.fixture
def previous(frame):
    df = frame(
        "sk_id_curr bigint, amt_credit double, amt_application double",
        [2, 5, 0],
        [2, 1, 2],
        [2, 9, 6],
    )
    return frames.union([frame(to_ddl(PREVIOUS_APPLICATION_SCHEMA)), df])


def test_history_without_values_has_zero_totals_and_null_means(credits, previous):
    columns = (
        "sk_id_curr",
        "bureau_active_count",
        "bureau_amt_debt_total",
        "bureau_debt_credit_ratio",
    )
    assert collect_sorted(
        history.history_features(credits, previous),
        *columns,
        "prev_credit_app_ratio_mean",
    ) == [
        (1, 1, 0, None, None),
        (2, None, None, None, 1.0),
        (9, 0, 0, 0, None),
    ]


def test_enrichment_fills_history_with_zero_but_leaves_undefined_ratios_null(
    frame, credits, previous
):
    schema = "sk_id_curr bigint, amt_income_total double, amt_credit double"
    enriched_df = history.enrich_applications(
        frame(schema, [1, 0, 5], [3, -2, 5], [4, 1e-300, 1e300]), credits, previous
    )
    columns = (
        "sk_id_curr",
        "bureau_credit_count",
        "bureau_debt_credit_ratio",
        "credit_income_ratio",
    )
    assert collect_sorted(enriched_df, *columns) == [
        (1, 2, 0, None),
        (3, 0, 0, -2.5),
        (4, 0, 0, None),
    ]
    assert "annuity_income_ratio" not in enriched_df.columns


def test_lookup_join_avoids_skew_from_hot_and_null_keys(spark, spread_out):
    skewed_df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "id + 1 AS found")
    joined_df = joins.look_up(skewed_df, lookup_df, "key", spread_by=["id"])
    assert collect_sorted(joined_df, "id", "found") == collect_sorted(
        skewed_df.join(lookup_df, "key", "left"), "id", "found"
    )
    partition_sizes = (
        joined_df.selectExpr("found", "spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 9000 / 3


def test_holdout_is_first_20_percent_of_each_class_in_hash_order(spark, spread_out):
    targets = {
        client_id: None if client_id % 50 == 7 else int(client_id % 11 == 0)
        for client_id in range(-20, 1500)
    }
    expected_ids = set()
    for target in (0, 1):
        client_ids = [
            client_id for client_id in targets if targets[client_id] == target
        ]
        client_ids.sort(
            key=lambda client_id: hashlib.md5(f"42:{client_id}".encode()).hexdigest()
        )
        expected_ids |= set(client_ids[: -(-len(client_ids) // 5)])
    target_expr = "IF(pmod(id, 50) = 7, NULL, int(id % 11 = 0)) AS target"
    split_df = sampling.with_split(
        spark.range(-20, 1500).selectExpr("id AS sk_id_curr", target_expr)
    )
    assert {
        row.sk_id_curr for row in sampling.holdout_rows(split_df).collect()
    } == expected_ids
    assert split_df.count() == sum(target is not None for target in targets.values())
    assert "Exchange" not in get_physical_plan(split_df)


def test_split_and_fold_assignment_handle_small_and_empty_classes(frame):
    df = frame(
        "sk_id_curr bigint, target bigint",
        [1, 1],
        *([client_id, 0] for client_id in range(2, 9)),
    )
    assert collect_sorted(sampling.with_split(df).filter("target = 1"), "split") == [
        ("holdout",)
    ]
    assert (
        len(
            set(
                collect_sorted(
                    sampling.with_folds(df).filter("target = 0 AND fold IS NOT NULL"),
                    "fold",
                )
            )
        )
        == 3
    )
    assert sampling.with_split(df.filter("false")).isEmpty()


@pytest.fixture
def split_rows(frame):
    return frame(
        "sk_id_curr bigint, target bigint, split string, half bigint, sparse double, ext_source_1 double, kind string",
        [1, 0, "train", 1, 1, None, "b"],
        [2, 0, "train", 4, None, None, "🛠"],
        [3, 1, "train", None, None, None, "Ｓ"],
        [4, 1, "train", None, None, None, None],
        [5, 0, "holdout", None, 5, None, ""],
        [6, 1, "holdout", 100, 5, 0.5, None],
    )


@pytest.mark.parametrize("inline_limit", [100, 2])
def test_preprocessing_fits_on_training_rows_only_and_reloads(
    spark, split_rows, tmp_path, inline_limit
):
    preprocessing.fit(sampling.filter_training_rows(split_rows), inline_limit).save(
        spark, str(tmp_path)
    )
    preprocessor = Preprocessing.load(spark, str(tmp_path))
    assert (preprocessor.names, preprocessor.dropped) == (
        ["half", "ext_source_1", "kind"],
        ["sparse"],
    )
    assert (preprocessor.code_table is None) == (inline_limit == 100)
    assert collect_sorted(preprocessor.as_columns(split_rows, ["sk_id_curr"])) == [
        (1, 1, None, 0),
        (2, 4, None, 2),
        (3, 2.5, None, 1),
        (4, 2.5, None, 0),
        (5, 2.5, None, -1),
        (6, 100, 0.5, 0),
    ]
    assert collect_sorted(
        preprocessing.count_categories_by_split(split_rows, preprocessor).drop(
            "feature"
        )
    ) == [
        ("", -1, 0, 1),
        ("b", 0, 2, 1),
        ("Ｓ", 1, 1, 0),
        ("🛠", 2, 1, 0),
    ]


def test_imputes_missing_and_non_finite_values(spark, split_rows):
    preprocessor = preprocessing.fit(sampling.filter_training_rows(split_rows))
    edge_cases_df = spark.sql(
        "SELECT posexplode(array(double('NaN'), double('-Infinity'), 7D)) AS (id, half)"
    )
    assert collect_sorted(
        preprocessor.as_arrays(edge_cases_df, ["id"], mark_fills=True)
    ) == [
        (0, [2.5, 0, 0], [True, True, True]),
        (1, [2.5, 0, 0], [True, True, True]),
        (2, [7, 0, 0], [False, True, True]),
    ]


def test_base_table_requires_target_but_not_history(lake, split_rows):
    applications_table = lake.table("silver/applications")
    applications_table.publish(split_rows.drop("split", "target"))
    with pytest.raises(UnusableInput, match="target"):
        gold.build(lake, with_history=False)
    applications_table.publish(split_rows.drop("split"), "2025-07")
    base_table = gold.build(lake, with_history=False)
    assert not set(base_table.rows.columns) & set(history.HISTORY_FEATURES)
    assert list(lake.table(gold.BASE_TABLE_PATH).snapshots()) == ["2025-07"]
    assert gold.read(lake).preprocessing == base_table.preprocessing
