"""Query tests on five synthetic clients, with hand-calculated expected results.

Clients 1 and 2 default, 3 and 4 repay, and the outcome of 5 is unknown. Client 1's first application
is superseded. Credit 12 is reassigned from client 3 to client 2, leaving client 3 without bureau credits.
"""

import math
from datetime import date, datetime

import pytest
from pytest import approx

from riskloom.queries import evaluation, exploration, features, monitoring, scoring
from riskloom.wording import APPROVE, REVIEW
from tests.comparing import collect_sorted
from tests.made_up_tables import write_tables


def _make_rows(names: str, *rows, **constants) -> list[dict]:
    return [
        dict(zip(names.split(), row), row_no=i, dt="2025-01", **constants)
        for i, row in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Write the synthetic tables and return a function that runs a query against them.

    The model's margin is -1, plus 2 if the client has an active credit, plus 0.5 if code_gender is 'M'.
    """
    data_dir = tmp_path_factory.mktemp("by_hand")
    april_dates = [datetime(2026, 4, day) for day in (1, 2, 3)]
    tables = {
        "applications": _make_rows(
            "sk_id_curr target code_gender",
            (1, 0, "F"),
            (1, 1, "M"),
            (2, 1, "F"),
            (3, 0, "F"),
            (4, 0),
            (5, None, "M"),
        ),
        "bureau_credits": _make_rows(
            "sk_id_bureau sk_id_curr credit_active amt_credit_sum amt_credit_sum_debt",
            *[
                (10, 1, "Active", 100, 50),
                (11, 1, "Closed", 100, 0),
                (12, 3, "Closed"),
                (12, 2, "Active", 100, 75),
            ],
            *[(13, None, "active"), (14, 99, None)],
        ),
        "previous_applications": _make_rows(
            "sk_id_prev sk_id_curr name_contract_status",
            (20, 3, "Refused"),
            (21, 3, "Approved"),
            (22, 5, "Approved"),
        ),
        "new_applications": _make_rows(
            "submission_id received_at sk_id_curr code_gender",
            *[
                (1, april_dates[2], 1, "m"),
                (2, april_dates[0], 3, "m"),
                (3, april_dates[1], None, ""),
                (4, april_dates[1], 1, "M"),
            ],
        ),
        "loan_outcomes": _make_rows(
            "report_no submission_id target",
            (1, 1, 0),
            (2, 1, 1),
            (3, 2, 0),
            (4, 3, 1),
            (5, 3, None),
            (6, 4, 1),
            reported_on=date(2026, 9, 1),
        ),
        "model_features": _make_rows(
            "feature_no feature is_text fill_text categories",
            *[
                (0, "bureau_active_count", False, "", []),
                (1, "code_gender", True, "F", ["F", "M"]),
            ],
            **{"release_dt": "2024-12", "fill_number": 0, "caption": ""},
        ),
        "model_nodes": _make_rows(
            "tree_no node_no is_leaf feature leaf_value cover",
            *[
                (0, 1, False, "bureau_active_count", 0, 2),
                (0, 2, True, "", -1, 1),
                (0, 3, True, "", 1, 1),
            ],
            *[
                (1, 1, False, "code_gender", 0, 2),
                (1, 2, True, "", 0, 1),
                (1, 3, True, "", 0.5, 1),
            ],
            **{"release_dt": "2024-12", "cut": 0.5},
        ),
    }
    write_tables(data_dir, tables)
    return lambda query: query(spark, str(data_dir))


def test_default_rate_by_category(run):
    expected = [
        ("code_gender", "F", 1, 1, 50, 50, 2),
        ("code_gender", "M", 0, 1, 100, 50, 1),
    ]
    assert collect_sorted(run(exploration.default_rate_by_category)) == expected


def test_null_ranking_breaks_ties_by_name(run):
    ranking = collect_sorted(run(exploration.null_ranking))
    assert [row[1:] for row in ranking] == [
        (rank, 5, 100, True) for rank in range(1, 21)
    ]
    assert [row[0] for row in ranking[:4]] == [
        "amt_annuity",
        "amt_credit",
        "amt_goods_price",
        "amt_income_total",
    ]


def test_history_status_shares(run):
    assert collect_sorted(run(exploration.history_status_shares)) == [
        ("bureau_credits", "Active", 2, 50, 1),
        ("bureau_credits", "Closed", 1, 25, 2),
        ("bureau_credits", "active", 1, 25, 3),
        ("previous_applications", "Approved", 2, approx(200 / 3), 1),
        ("previous_applications", "Refused", 1, approx(100 / 3), 2),
    ]


def test_history_coverage(run):
    expected = [
        ("bureau_credits", 4, 2, 2, 0.5),
        ("previous_applications", 4, 1, 3, 0.25),
    ]
    assert collect_sorted(run(exploration.history_coverage)) == expected


def test_history_means_by_target(run):
    means = {
        "bureau_active_count": (0, 1),
        "bureau_debt_credit_ratio": (0, (50 / 200 + 75 / 100) / 2),
        "prev_approval_rate": (0.25, 0),
        "prev_refused_rate": (0.25, 0),
    }
    expected = [
        (feature, target, 2, means[feature][target])
        for feature in means
        for target in (0, 1)
    ]
    assert collect_sorted(run(exploration.history_means_by_target)) == expected


def test_history_target_correlation(run):
    actual = {
        row[0]: row[1:]
        for row in collect_sorted(run(exploration.history_target_correlation))
    }
    assert (
        actual["bureau_active_count"][0]
        == actual["bureau_amt_credit_sum_mean"][0]
        == approx(1)
    )
    assert actual["bureau_credit_count"][0] == approx(1.5 / math.sqrt(2.75))
    assert actual["prev_app_count"][0] == approx(-1 / math.sqrt(3))
    abs_correlations = [
        abs(value or 0)
        for value, _ in sorted(actual.values(), key=lambda pair: pair[1])
    ]
    assert len(abs_correlations) == 15 and abs_correlations == approx(
        sorted(abs_correlations, reverse=True)
    )


def test_unseen_categories(run):
    assert collect_sorted(run(monitoring.unseen_categories)) == [
        ("code_gender", "", 1, 0.25, date(2026, 4, 2), date(2026, 4, 2)),
        ("code_gender", "m", 2, 0.5, date(2026, 4, 1), date(2026, 4, 3)),
    ]


def test_target_balance(run):
    assert collect_sorted(run(features.target_balance)) == [
        (0, 2, 0.5, 1, 1),
        (1, 2, 0.5, 1, 1),
    ]


def test_score_with_history(run):
    def approx_sigmoid(margin: float):
        return approx(1 / (1 + math.exp(-margin)))

    assert collect_sorted(run(scoring.score_with_history)) == [
        (1, 1, True, approx_sigmoid(1), REVIEW, approx_sigmoid(-1), True),
        (2, 3, True, approx_sigmoid(-1), APPROVE, approx_sigmoid(-1), False),
        (3, None, False, approx_sigmoid(-1), APPROVE, approx_sigmoid(-1), False),
        (4, 1, True, approx_sigmoid(1.5), REVIEW, approx_sigmoid(-0.5), True),
    ]


def test_risk_appetite_cutoffs(run, monkeypatch):
    monkeypatch.setattr(evaluation, "APPETITES", (33, 34, 50))
    assert collect_sorted(run(evaluation.risk_appetite_cutoffs)) == [
        (33, None, None, None, None, None, None),
        (34, approx(1 / (1 + math.exp(0.5))), 0.75, approx(1 / 3), 0.75, 2, 0.5),
        (50, 1, 1, 0.5, 1, 3, approx(2 / 3)),
    ]
