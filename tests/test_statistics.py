"""Tests for ordering, metric, association and drift operators against reference results on small edge-case datasets."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskloom.operators import (
    association,
    distributions,
    drift,
    frames,
    metrics,
    ordering,
    performance,
    profile,
)
from tests.comparing import pairwise_auc, get_physical_plan, collect_sorted

SCORED_SCHEMA = "probability double, target int"


@pytest.fixture(scope="module")
def sample():
    """Return sample data where about a third of ``x`` is tied, ``y`` has nulls and outliers, and ``flat`` is constant."""
    rng = np.random.default_rng(5)
    target = (rng.random(900) < 0.2).astype(int)
    x = np.where(
        rng.random(900) < 1 / 3, 0.5, (rng.random(900) + 0.3 * target).round(2)
    )
    y = np.where(rng.random(900) < 0.2, np.nan, rng.standard_cauchy(900))
    return pd.DataFrame({"target": target, "x": x, "y": y, "flat": 0.1})


@pytest.fixture
def rows(spark, sample, spread_out):
    return spark.createDataFrame(pa.Table.from_pandas(sample)).repartition(3)


def test_quantiles_and_whiskers_are_exact(rows, sample):
    boxes = distributions.box_stats(rows, ["x", "y", "flat"]).collect()
    assert len(boxes) == 6
    for box in boxes:
        values = sample.loc[sample.target == box.target, box.feature].dropna()
        q1, q2, q3 = values.quantile([0.25, 0.5, 0.75])
        inliers = values[values.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
        n_outliers = len(values) - len(inliers)
        assert box[2:] == pytest.approx(
            (len(values), q1, q2, q3, inliers.min(), inliers.max(), n_outliers)
        )


def test_row_numbering_avoids_single_partition_shuffle(spark, spread_out):
    ranked_df = ordering.with_row_number(
        spark.range(5000).selectExpr("(id * 7919) % 5000 AS value"),
        [],
        ["value"],
        "place",
    )
    assert ranked_df.where("place != value + 1").isEmpty()
    assert (
        "SinglePartition"
        not in get_physical_plan(ranked_df).partition("BroadcastExchange")[0]
    )


def test_auc_ks_and_roc_curve_match_brute_force(rows, sample):
    thresholds = np.sort(sample.x.unique())[::-1]
    tpr, fpr = (
        np.array(
            [
                (sample.x[sample.target == target] >= threshold).mean()
                for threshold in thresholds
            ]
        )
        for target in (1, 0)
    )
    result = metrics.separation(rows, "x").first()
    assert result.auc == pytest.approx(pairwise_auc(sample.x, sample.target))
    assert (result.ks, result.ks_threshold) == pytest.approx(
        ((tpr - fpr).max(), thresholds[(tpr - fpr).argmax()])
    )
    points = collect_sorted(
        metrics.roc_points(rows, "x"), "point_no", "threshold", "tpr", "fpr"
    )
    assert points == [
        (0, None, 0, 0),
        *zip(range(1, len(thresholds) + 1), thresholds, tpr, fpr),
    ]


@pytest.mark.parametrize(
    ("scores", "wanted"),
    [
        ([(0.3, 0), (0.3, 1)], (2, 1, 0.5, 0, 0.3)),
        ([(0.1, 0), (0.9, 1)], (2, 1, 1, 1, 0.9)),
        ([(0.9, 1), (0.8, 0), (0.7, 1), (0.6, 0)], (4, 2, 0.75, 0.5, 0.9)),
        ([(0.1, 0), (0.9, 0)], (2, 0, None, None, None)),
        ([], (0, 0, None, None, None)),
    ],
)
def test_separation_edge_cases(frame, scores, wanted):
    assert collect_sorted(metrics.separation(frame(SCORED_SCHEMA, *scores))) == [wanted]


def test_binned_auc_is_accurate_when_all_probabilities_share_one_bin(rows, sample):
    score_exprs = {"wide": "x / 2", "crowded": "0.5D + x * 1e-9"}
    model_dfs = {
        name: frames.with_columns(rows, probability=score_expr)
        for name, score_expr in score_exprs.items()
    }
    scored_df = frames.union_with_label(model_dfs, "model")
    aucs = dict(
        collect_sorted(
            metrics.compute_binned_auc_ks(scored_df, "model"), "model", "auc"
        )
    )
    assert aucs == pytest.approx(
        dict.fromkeys(model_dfs, pairwise_auc(sample.x, sample.target)), abs=0.002
    )


def test_threshold_is_inclusive_and_zero_denominators_return_zero(frame):
    scored_df = frame(SCORED_SCHEMA, [0.5, 1], [0.4, 1], [0.1, 0])
    assert collect_sorted(metrics.confusion(scored_df)) == [
        (1, 0, 1, 1, 2 / 3, 1, 0.5, 2 / 3, 1 / 3)
    ]
    assert collect_sorted(metrics.threshold_sweep(scored_df, [0.9])) == [
        (1, 0.9, 0, 0, 0, 0, 1)
    ]
    assert collect_sorted(metrics.confusion(scored_df.where("false"))) == [(0,) * 9]


def test_correlations_use_pairwise_complete_rows_and_are_null_for_constants(
    rows, sample
):
    matrix = {
        pair[:2]: pair[2:]
        for pair in association.correlation_matrix(rows, ["x", "y", "flat"]).collect()
    }
    assert len(matrix) == 9
    assert (
        matrix["x", "y"]
        == matrix["y", "x"]
        == pytest.approx((sample.y.count(), sample.x.corr(sample.y)))
    )
    assert matrix["y", "y"] == (sample.y.count(), 1)
    assert matrix["flat", "flat"] == matrix["x", "flat"] == (900, None)


def test_eta_squared_is_ratio_of_between_group_to_total_variance(rows, sample):
    between_group_var = sample.groupby("target").x.transform("mean").var()
    eta_squared = dict(
        collect_sorted(
            association.eta_squared(rows, ["x", "flat"]), "feature", "eta_squared"
        )
    )
    assert eta_squared == pytest.approx(
        {"x": between_group_var / sample.x.var(), "flat": 0}
    )


def test_continuity_correction_applies_only_to_two_by_two_tables(frame):
    records = (
        [("a", "a", "a", None, 1)] * 3
        + [("b", "b", "a", None, 0)] * 2
        + [("b", "c", "a", None, 0)]
    )
    df = frame(
        "two string, three string, one string, none string, target int", *records
    )
    result_df = association.cramers_v(df, ["two", "three", "one", "none"])
    assert {row.feature: row[1:] for row in result_df.collect()} == {
        "two": pytest.approx((6, 2, 8 / 3, 2 / 3)),
        "three": pytest.approx((6, 3, 6, 1)),
        "one": (6, 1, 0, 0),
        "none": (0, 0, 0, 0),
    }


def test_age_bands_are_left_open_and_right_closed(frame):
    ages_df = frame(
        "age double, target int", [20, 1], [20.1, 1], [30, 0], [71, 1], [None, 1]
    )
    bands_df = distributions.default_rate_by_band(ages_df, "age", [20, 30, 70])
    assert collect_sorted(bands_df) == [
        ("(20, 30]", 2, 1, 50),
        ("(30, 70]", 0, 0, None),
    ]


def test_density_estimates_are_accurate_for_heavy_tailed_data(rows, sample):
    curves = distributions.estimate_densities(rows, ["y", "flat"]).toArrow().to_pandas()
    assert set(curves.feature) == {"y"}
    for target, curve in curves.groupby("target"):
        values = sample.y[sample.target == target].dropna().to_numpy()
        bandwidth = curve.bandwidth.iloc[0]
        kernels = np.exp(
            -0.5 * ((curve.x.to_numpy()[:, None] - values) / bandwidth) ** 2
        )
        exact = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
        np.testing.assert_allclose(curve.density, exact, atol=0.01 * exact.max())


def test_record_counts_with_null_clients_ties_and_an_empty_source(frame):
    records_df = frame(
        "source string, sk_id_curr bigint",
        *(["a", client_id] for client_id in (7, 7, 3, 3, None)),
        ["b", None],
    )
    counts_df = distributions.clients_by_record_count(records_df, "source")
    assert collect_sorted(
        distributions.record_count_summary(counts_df, "source", ["a", "b", "c"])
    ) == [
        ("a", 5, 2, 2, 2, 3),
        ("b", 1, 0, None, None, None),
        ("c", 0, 0, None, None, None),
    ]
    bins = collect_sorted(distributions.record_count_histogram(counts_df, "source"))
    assert len(bins) == 20
    assert [row for row in bins if row[-1]] == [("a", 10, 2.0, 2.05, 2)]


def test_profiles_count_distinct_large_integers_and_blank_strings(frame):
    df = frame(
        "big bigint, text string, void double",
        [2**62, "", None],
        [2**62 + 1, " ", None],
        [None, "", None],
    )
    expected = [("big", 3, 1, 2), ("text", 3, 0, 2), ("void", 3, 3, 0)]
    assert (
        collect_sorted(
            profile.compute_exact_profile(df),
            "feature",
            "n_rows",
            "n_nulls",
            "n_distinct",
        )
        == expected
    )
    assert (
        collect_sorted(
            profile.compute_approx_profile(df),
            "feature",
            "n_rows",
            "n_nulls",
            "approx_distinct",
        )
        == expected
    )
    assert collect_sorted(profile.null_counts(df.where("false"))) == [
        ("big", 0, 0),
        ("text", 0, 0),
        ("void", 0, 0),
    ]


def _with_received_at(df, day="2026-04-01"):
    return frames.with_columns(df, received_at=f"timestamp_ntz'{day} 23:59:59'")


def test_drift_is_zero_for_equal_data_and_large_for_shifted_data(rows, sample):
    shifted_df = _with_received_at(
        frames.with_columns(rows, x="x + 0.5", y="double('NaN')"), "2026-05-31"
    )
    psi_df = drift.compute_psi(
        rows, frames.union([_with_received_at(rows), shifted_df]), ["x", "y"]
    )
    assert collect_sorted(
        psi_df.selectExpr("received_month", "feature", "sign(psi)", "alert")
    ) == [
        ("2026-04", "x", 0, False),
        ("2026-04", "y", 0, False),
        ("2026-05", "x", 1, True),
        ("2026-05", "y", None, None),
    ]
    expected_ks = max(
        (sample.x <= threshold).mean() - (sample.x + 0.5 <= threshold).mean()
        for threshold in sample.x
    )
    distances = dict(
        collect_sorted(
            drift.compute_ks_distance(rows.drop("target"), shifted_df), "feature", "ks"
        )
    )
    assert distances == {"x": pytest.approx(expected_ks), "y": None, "flat": 0}


def test_null_rate_change_exactly_at_threshold_does_not_alert(spark):
    baseline_df = spark.range(100).selectExpr(
        "IF(id < 30, NULL, id) AS at", "IF(id < 30, NULL, id) AS over"
    )
    incoming_df = spark.range(100).selectExpr(
        "IF(id < 35, NULL, id) AS at", "IF(id < 24, NULL, id) AS over"
    )
    alerts_df = drift.null_rate_alerts(baseline_df, _with_received_at(incoming_df))
    assert collect_sorted(alerts_df, "column_name", "alert") == [
        ("at", False),
        ("over", True),
    ]


def test_empty_days_are_reported(frame):
    amounts_df = frame("amt_income_total double, amt_credit double", [0, -1], [None, 5])
    daily_df = drift.daily_volume_stats(
        frames.union(
            [
                _with_received_at(amounts_df, "2026-04-30"),
                _with_received_at(amounts_df, "2026-05-02"),
            ]
        )
    )
    assert [row[1:] for row in collect_sorted(daily_df)] == [
        (2, 1, 1, 0.5, False),
        (0, 0, 0, None, True),
        (2, 1, 1, 0.5, False),
    ]


def test_retraining_triggers_only_when_metrics_drop_below_earlier_cohorts(frame):
    cohort_metrics = [
        ("01", 0.7, 0.4),
        ("02", None, None),
        ("03", 0.8, 0.4),
        ("04", 0.75, 0.3),
        ("05", 0.72, 0.35),
    ]
    triggers_df = performance.evaluate_retrain_triggers(
        frame("cohort_dt string, auc double, ks double", *cohort_metrics)
    )
    assert [
        retrain for _, retrain in collect_sorted(triggers_df, "cohort_dt", "retrain")
    ] == [False, False, False, True, False]
