"""Invariant tests for approximate, sampling and free-text queries, including edge-case rows."""

import math
from collections import Counter

import numpy as np
import pytest

from riskloom.plans.dictionary import BLOCK_LABELS
from riskloom.queries import evaluation, exploration, features, scoring
from riskloom.queries.evaluation_sql import EVALUATE_SERVED_MODEL
from riskloom.queries.exploration_sql import (
    UNPIVOTED_BASE_TABLE,
    LABELLED_WITH_AGE,
    SILVER_DATA_DICTIONARY,
    column_profiles_sql,
)
from riskloom.queries.features_sql import ENRICHED, HOLDOUT_SPLIT
from riskloom.queries.inputs_sql import labelled_scores_sql, auc_ks_sql
from riskloom.queries.scoring_sql import SCORED_SUBMISSIONS, SHAP_CONTRIBUTIONS
from riskloom.schemas import FEED_SCHEMAS
from tests.comparing import get_data_dir, run_sql


@pytest.fixture(scope="module")
def folder(made_up):
    return made_up


def _index_by_key(table, *key):
    return {
        row[key[0]] if len(key) == 1 else tuple(map(row.get, key)): row
        for row in table.to_pylist()
    }


def test_search_sample_is_stratified_with_exact_size_and_balanced_folds(spark, folder):
    rows = features.search_sample_folds(spark, folder).collect()
    training = _index_by_key(
        run_sql(f"FROM ({HOLDOUT_SPLIT}) WHERE split = 'train'", folder),
        "sk_id_curr",
        "target",
    )
    assert sorted((row.sk_id_curr, row.target) for row in rows) == sorted(training)
    assert all(row.in_sample == (row.fold is not None) for row in rows)
    for target in (0, 1):
        fold_counts = Counter(row.fold for row in rows if row.target == target)
        sizes = [fold_counts[fold] for fold in range(5)]
        assert sum(sizes) == math.ceil(3 * fold_counts.total() / 10)
        assert max(sizes) - min(sizes) <= 1
    assert (
        abs(
            np.corrcoef(
                [row.sk_id_curr for row in rows], [row.in_sample for row in rows]
            )[0, 1]
        )
        < 0.1
    )


def test_importance_samples_are_drawn_from_holdout_without_replacement(spark, folder):
    holdout = _index_by_key(
        run_sql(f"FROM ({HOLDOUT_SPLIT}) WHERE split = 'holdout'", folder),
        "sk_id_curr",
        "target",
    )
    rows = features.importance_sample(spark, folder).collect()
    assert {row.holdout_rows for row in rows} == {len(holdout)}
    for name, size in (("permutation", min(5000, len(holdout))), ("shap", 500)):
        sample = [row for row in rows if row.sample_name == name]
        assert sorted(row.draw_no for row in sample) == list(range(1, size + 1))
        assert (
            len({(row.sk_id_curr, row.target) for row in sample} & set(holdout)) == size
        )


def test_approx_medians_split_training_values_in_half(spark, folder):
    training = run_sql(
        f"FROM {ENRICHED} NATURAL JOIN ({HOLDOUT_SPLIT}) WHERE split = 'train'", folder
    )
    rows = features.approx_fill_medians(spark, folder).collect()
    assert len(rows) == 107
    for row in rows:
        values = training[row.feature].drop_null().to_numpy()
        assert row.n_values == len(values)
        if len(values):
            assert (
                max(
                    (values < row.approx_median).mean(),
                    (values > row.approx_median).mean(),
                )
                <= 0.501
            )
        else:
            assert row.approx_median is None


def test_approx_column_profile_approximates_only_distinct_counts(spark, folder):
    exact = _index_by_key(
        run_sql(column_profiles_sql({feed: feed for feed in FEED_SCHEMAS}), folder),
        "source_table",
        "column_name",
    )
    approximate = _index_by_key(
        exploration.approx_column_profile(spark, folder).toArrow(),
        "source_table",
        "column_name",
    )
    assert approximate.keys() == exact.keys()
    for key, row in approximate.items():
        assert row.pop("approx_distinct") == pytest.approx(
            exact[key]["n_distinct"], rel=0.05, abs=2
        )
        assert row.items() <= exact[key].items()


def test_densities_are_within_one_percent_of_exact_kde(spark, folder):
    applications = run_sql(f"FROM {LABELLED_WITH_AGE}", folder).to_pandas()
    curves = (
        exploration.density_by_target(spark, folder)
        .toArrow()
        .to_pandas()
        .sort_values("point_no")
    )
    assert len(curves) == 4 * 2 * 200
    for (feature, target), curve in curves.groupby(["feature", "target"]):
        values = (
            applications.loc[applications.target == target, feature].dropna().to_numpy()
        )
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(
            values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200
        )
        exact = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).mean(
            axis=1
        ) / (bandwidth * math.sqrt(2 * math.pi))
        assert set(curve.n_values) == {len(values)}
        np.testing.assert_allclose(curve.bandwidth, bandwidth)
        np.testing.assert_allclose(curve.x, grid, atol=1e-9)
        np.testing.assert_allclose(curve.density, exact, atol=0.01 * exact.max())


def test_base_table_dictionary_profiles_and_describes_every_column(spark, folder):
    aggregates = (
        "count(DISTINCT value) AS n_distinct, min(value) AS low, max(value) AS high"
    )
    exact = _index_by_key(
        run_sql(
            f"SELECT feature, block, {aggregates} FROM ({UNPIVOTED_BASE_TABLE}) GROUP BY ALL",
            folder,
        ),
        "feature",
    )
    silver_dictionary = _index_by_key(
        run_sql(SILVER_DATA_DICTIONARY, folder), "source_table", "column_name"
    )
    rows = exploration.abt_data_dictionary(spark, folder).collect()
    assert sorted(row.column_name for row in rows) == sorted(exact)
    for row in rows:
        expected = exact[row.column_name]
        is_aggregated = expected["block"] in ("bureau", "previous")
        assert (row.block, row.null_pct) == (BLOCK_LABELS[expected["block"]], 0)
        assert (row.min_value, row.max_value) == pytest.approx(
            (expected["low"], expected["high"])
        )
        assert row.n_distinct == pytest.approx(
            expected["n_distinct"], rel=0.01 if is_aggregated else 0
        )
        if expected["block"] == "application":
            assert (
                row.description
                == silver_dictionary["applications", row.column_name]["description"]
            )
        else:
            assert row.description.endswith(".")


def test_binned_auc_and_ks_of_every_release_are_close_to_exact(spark, folder):
    rows = evaluation.approx_auc_ks(spark, folder).collect()
    assert len(rows) == 3
    for row in rows:
        scores_sql = labelled_scores_sql(f"'{row.release_dt}'")
        query = f"FROM {auc_ks_sql(scores_sql, 'release_dt')}, (SELECT avg(probability) AS mean FROM {scores_sql})"
        (exact,) = run_sql(query, folder).to_pylist()
        assert (row.n_rows, row.n_defaults) == (exact["n_rows"], exact["n_defaults"])
        assert row.probability_mean == pytest.approx(exact["mean"])
        assert row.approx_auc == pytest.approx(exact["auc"], abs=0.002)
        assert row.approx_ks == pytest.approx(exact["ks"], abs=0.005)


def test_permutation_importance_is_highest_for_external_scores_and_zero_for_constants(
    spark, folder
):
    rows = _index_by_key(
        evaluation.permutation_importance(spark, folder).toArrow(), "feature"
    )
    (exact,) = run_sql(EVALUATE_SERVED_MODEL, folder).to_pylist()
    assert all(
        row["baseline_auc"] == pytest.approx(exact["auc"]) for row in rows.values()
    )
    assert sorted(row["importance_rank"] for row in rows.values()) == list(
        range(1, len(rows) + 1)
    )
    assert min(rows, key=lambda name: rows[name]["importance_rank"]).startswith(
        "ext_source"
    )
    assert (
        rows["bureau_active_count"]["mean_drop"],
        rows["bureau_active_count"]["std_drop"],
    ) == (0, 0)


def test_ab_arms_cover_all_clients_and_approval_rate_increases_with_cutoff(
    spark, folder
):
    arms = sorted(evaluation.cutoff_ab_test(spark, folder).collect())
    n_clients = len(run_sql(HOLDOUT_SPLIT, folder))
    assert sum(arm.n_applicants for arm in arms) == n_clients
    assert all(
        arm.n_applicants == pytest.approx(n_clients / 5, rel=0.2) for arm in arms
    )
    assert [arm.approval_rate for arm in arms] == sorted(
        arm.approval_rate for arm in arms
    )
    assert [(arm.threshold, arm.approval_change) for arm in arms if arm.is_control] == [
        (0.5, 0)
    ]
    assert arms[0].approval_significant and arms[0].approval_z < 0


def test_only_approved_clients_with_valid_amounts_get_one_affordable_offer_each(spark):
    data_dir = get_data_dir("sf0.01")
    latest_sql = f"""FROM {SCORED_SUBMISSIONS} WHERE sk_id_curr NOTNULL
        QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY received_at DESC, submission_id DESC) = 1"""
    amount_filter = " AND ".join(
        f"amt_{name} > 0 AND isfinite(amt_{name})"
        for name in ("credit", "annuity", "income_total")
    )
    approved = _index_by_key(
        run_sql(
            f"FROM ({latest_sql}) WHERE probability < 0.5 AND {amount_filter}", data_dir
        ),
        "submission_id",
    )
    offers = scoring.preapproved_limit_offers(spark, data_dir).collect()
    assert len({offer.sk_id_curr for offer in offers}) == len(offers)
    assert {offer.basis for offer in offers} == {"reduced", "requested", "raised"}
    affordable_ids = {
        key
        for key, row in approved.items()
        if row["amt_annuity"] <= 0.35 * row["amt_income_total"]
    }
    assert {
        offer.submission_id for offer in offers if offer.basis != "reduced"
    } == affordable_ids
    for offer in offers:
        application = approved[offer.submission_id]
        assert offer.probability == pytest.approx(application["probability"])
        assert 0 < offer.offered_limit < math.inf
        instalment = (
            application["amt_annuity"] * offer.offered_limit / application["amt_credit"]
        )
        assert instalment <= 0.35 * application["amt_income_total"] + 1e-6
        assert offer.probability_at_limit < 0.5


def test_justifications_include_decision_and_top_features(spark, folder):
    top_features_expr = (
        "list(feature ORDER BY abs(contribution) DESC, feature)[:5] AS strongest"
    )
    query = f"SELECT submission_id, {top_features_expr} FROM ({SHAP_CONTRIBUTIONS}) GROUP BY submission_id"
    expected = _index_by_key(run_sql(query, folder), "submission_id")
    rows = scoring.decision_justifications(spark, folder).collect()
    assert sorted(row.submission_id for row in rows) == sorted(expected)
    for row in rows:
        assert row.main_features.split(",") == expected[row.submission_id]["strongest"]
        assert row.justification.startswith(
            "Approved" if row.probability < 0.5 else "Sent to review"
        )
    assert any("[not stated]" in row.justification for row in rows)
