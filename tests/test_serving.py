"""Tests for scoring, explanations, routing and rollback, using model releases small enough to verify by hand."""

import math
from dataclasses import replace

import pytest

from riskloom.errors import MismatchedRelease
from riskloom.models import actions, explain
from riskloom.models.release import load_releases_from_tables
from riskloom.operators.frames import with_columns
from riskloom.operators.preprocessing import Feature
from riskloom.plans import calls, serving
from riskloom.schemas import TABLE_SCHEMAS, to_ddl
from riskloom.sources.tables import read_table
from riskloom.wording import APPROVE, REVIEW
from tests.comparing import (
    get_data_dir,
    pairwise_auc,
    get_physical_plan,
    collect_sorted,
)
from tests.small_models import SAMPLE_RELEASE


@pytest.fixture
def submissions(frame):
    """Return four submissions whose margins under SAMPLE_RELEASE are 0, -1, 2 and -1."""
    schema = "submission_id bigint, sk_id_curr bigint, days_employed double, code_gender string"
    return frame(
        schema,
        [1, 7, -1000, "F"],
        [2, 7, 365243, "new"],
        [3, None, -10, "M"],
        [4, None, None, None],
    )


def test_scoring_applies_preprocessing_without_shuffle(submissions):
    decisions_df = SAMPLE_RELEASE.decide(submissions, ["submission_id"])
    assert "Exchange" not in get_physical_plan(decisions_df)
    _, probabilities, decisions = zip(*collect_sorted(decisions_df))
    assert probabilities == pytest.approx(
        [1 / (1 + math.exp(-margin)) for margin in (0, -1, 2, -1)]
    )
    assert decisions == (REVIEW, APPROVE, REVIEW, APPROVE)


def test_scores_csv_without_ids_up_to_row_limit(lake, tmp_path):
    (tmp_path / "batch.csv").write_text(
        "CODE_GENDER,DAYS_EMPLOYED\nM,-10\nF,-1000.0\nF,NA\n"
    )
    scores_df = serving.score_location(
        lake, SAMPLE_RELEASE, f"{tmp_path}/batch.csv", threshold=0.6, limit=2
    )
    assert collect_sorted(scores_df, "submission_id", "sk_id_curr", "decision") == [
        (0, None, REVIEW),
        (1, None, APPROVE),
    ]


def test_factors_are_ordered_by_absolute_contribution_then_name(submissions):
    explained_df = explain.with_occlusion(
        SAMPLE_RELEASE.inputs(submissions, ["submission_id"]), SAMPLE_RELEASE
    )
    chart_df = explain.build_factor_chart_data(
        explain.with_factors(explained_df, SAMPLE_RELEASE, 2), ["submission_id"]
    )
    assert collect_sorted(
        chart_df.filter("submission_id IN (1, 4)").drop("contribution", "factor")
    ) == [
        (1, 1, "days_employed", "aumenta", 1),
        (1, 2, "bureau_credit_count", "reduz", 0),
        (4, 1, "bureau_credit_count", "reduz", 0),
        (4, 2, "code_gender", "reduz", 0),
    ]


def test_missing_caption_is_derived_from_feature_name():
    assert (
        explain.caption(Feature("prev_app_count", 0))
        == "Histórico de crédito (app count)"
    )
    assert (
        explain.caption(Feature("days_last_due_1st_version", 0))
        == "Days Last Due 1st Version"
    )
    assert (
        explain.caption(Feature("bureau_credit_count", 0, caption="Credits"))
        == "Credits"
    )


def test_each_repeat_permutes_all_rows_and_importance_is_mean_auc_drop(
    spark, spread_out
):
    days_expr = "double(id * 7) AS days_employed"
    target_expr = "int(id < 143 AND id % 2 = 0 OR id % 10 = 0) AS target"
    inputs_df = SAMPLE_RELEASE.inputs(
        spark.range(300).selectExpr("id AS sk_id_curr", days_expr, target_expr),
        ["sk_id_curr", "target"],
    )
    permuted_rows = explain.with_permuted_inputs(inputs_df, repeats=3).collect()
    aucs = []
    for repeat in (1, 2, 3):
        repeat_rows = [row for row in permuted_rows if row.repeat == repeat]
        assert sorted(row.sk_id_curr * 7 for row in repeat_rows) == sorted(
            row.donor[0] for row in repeat_rows
        )
        assert (
            len(repeat_rows) == 300
            and sum(row.donor == row.inputs for row in repeat_rows) < 10
        )
        aucs.append(
            pairwise_auc(
                [float(row.donor[0] <= 1000) for row in repeat_rows],
                [row.target for row in repeat_rows],
            )
        )
    importances = {
        row.feature: row
        for row in explain.permutation_importance(
            inputs_df.repartition(5), SAMPLE_RELEASE, 3
        ).collect()
    }
    assert importances["days_employed"].mean_drop == pytest.approx(
        importances["days_employed"].baseline_auc - sum(aucs) / 3
    )
    assert (
        importances["code_gender"].mean_drop,
        importances["code_gender"].std_drop,
    ) == (0, 0)


def test_rerouting_creates_no_duplicates_and_clears_stale_queue(lake, submissions):
    received_df = with_columns(
        submissions, received_at="timestamp_ntz'2026-04-01'", amt_credit="double('NaN')"
    )
    assert (
        serving.route_submissions(lake, received_df, SAMPLE_RELEASE)
        .filter("route = 'manual_review'")
        .count()
        == 2
    )
    queue_load_df = serving.summarize_queue_load(
        serving.route_submissions(lake, received_df, SAMPLE_RELEASE, threshold=0.99)
    )
    assert collect_sorted(
        queue_load_df, "route", "n_submissions", "day_share", "credit_total"
    ) == [("auto_approve", 4, 1, 0)]


def test_second_batch_is_added_to_existing_queues(lake, submissions):
    received_df = with_columns(
        submissions, received_at="timestamp_ntz'2026-04-01'", amt_credit="1D"
    )
    serving.route_submissions(
        lake, received_df.filter("submission_id <= 2"), SAMPLE_RELEASE
    )
    queued_df = serving.route_submissions(
        lake, received_df.filter("submission_id > 2"), SAMPLE_RELEASE
    )
    assert collect_sorted(queued_df, "submission_id", "route") == list(
        zip([1, 2, 3, 4], 2 * serving.ROUTES)
    )


def test_offers_are_unique_per_known_client_and_capped_by_income(frame):
    schema = """submission_id bigint, sk_id_curr bigint, code_gender string,
        amt_credit double, amt_annuity double, amt_income_total double"""
    valid_rows = [
        [1, 1, "F", 1000, 10, 100],
        [2, 2, "F", 1000, 30, 100],
        [3, 3, "F", 1000, 70, 100],
    ]
    invalid_rows = [
        [4, None, "F", 1000, 10, 100],
        [5, 5, "F", 1000, 10, None],
        [6, 6, "F", 0, 10, 100],
    ]
    duplicate_client_rows = [
        [7, 7, "F", 1000, 10, 100],
        [8, 7, "M", 1000, 10, 100],
        [0, 1, "F", 5000, 10, 100],
    ]
    offers_df = actions.compute_limit_offers(
        frame(schema, *valid_rows, *invalid_rows, *duplicate_client_rows),
        SAMPLE_RELEASE,
    )
    assert collect_sorted(
        offers_df, "sk_id_curr", "offered_limit", "instalment_at_limit", "basis"
    ) == [
        (1, 2000, 20, "raised"),
        (2, 1000, 30, "requested"),
        (3, 500, 35, "reduced"),
    ]


def test_explain_location_filters_columns_without_changing_contributions(
    lake, tmp_path
):
    (tmp_path / "batch.csv").write_text("CODE_GENDER,DAYS_EMPLOYED\nM,-10\n")

    def get_factors(**kwargs):
        (row,) = serving.explain_location(
            lake, SAMPLE_RELEASE, f"{tmp_path}/batch.csv", **kwargs
        ).collect()
        return [(factor.feature, factor.contribution) for factor in row.factors]

    assert get_factors(top_n=2, only_cols=[]) == [
        ("code_gender", 1),
        ("days_employed", 0.5),
    ]
    assert get_factors(only_cols=["DAYS_EMPLOYED", "unknown"]) == [
        ("days_employed", 0.5)
    ]
    assert get_factors(only_cols=["unknown"]) == []


def test_audit_log_keeps_first_entry_per_request(lake, frame):
    def process_requests(release, *request_ids):
        rows = (
            [
                request_id,
                "2026-04-01",
                "explain",
                None,
                1,
                '{"applicant_id": 7, "gender": "M"}',
            ]
            for request_id in request_ids
        )
        validated_df = calls.validate_and_store_requests(
            lake, frame(to_ddl(TABLE_SCHEMAS["api_requests"]), *rows)
        )
        explanations_df = calls.process_explanation_requests(
            lake, validated_df, release
        )
        assert set(
            collect_sorted(explanations_df, "applicant_id", "default_probability_pct")
        ) == {(7, 73.11)}
        return calls.log_predictions(lake, validated_df, explanations_df, release)

    process_requests(SAMPLE_RELEASE, 1, 2)
    audit_log_df = process_requests(
        replace(SAMPLE_RELEASE, release_dt="2025-02"), 2, 3, 3
    )
    assert collect_sorted(audit_log_df, "request_id", "release_dt") == [
        (1, "2025-01"),
        (2, "2025-01"),
        (3, "2025-02"),
    ]
    assert audit_log_df.select("inputs", "factors", "contributions").first() == (
        [2000, 1, 0],
        ["Code Gender"],
        [1],
    )


def test_rejects_model_tables_with_mismatched_releases(spark):
    features_df, nodes_df = (
        read_table(spark, get_data_dir("sf0.001"), name)
        for name in ("model_features", "model_nodes")
    )
    latest_release_dt = nodes_df.selectExpr("max(release_dt)").first()[0]
    with pytest.raises(MismatchedRelease):
        load_releases_from_tables(
            features_df, nodes_df.filter(nodes_df.release_dt != latest_release_dt)
        )


def test_input_permutation_uses_shuffled_hash_joins_instead_of_broadcast(spark):
    inputs_df = spark.range(50).selectExpr(
        "id AS sk_id_curr", "array_repeat(double(id), 45) AS inputs"
    )
    joins = [
        line
        for line in get_physical_plan(
            explain.with_permuted_inputs(inputs_df, repeats=2)
        ).splitlines()
        if "LeftOuter" in line
    ]
    assert len(joins) == 2
    assert all("ShuffledHashJoin" in join for join in joins)
