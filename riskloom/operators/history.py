"""Per-client credit history features and application enrichment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions import numbers, sql
from riskloom.operators import records
from riskloom.operators.frames import with_columns, summarize
from riskloom.operators.joins import look_up
from riskloom.schemas import CLIENT_ID


def _sum_or_zero_sql(column: str) -> str:
    return f"coalesce(sum({column}), 0)"


_ACTIVE_COUNT = "count_if(credit_active = 'Active')"
_APPROVED_COUNT = "count_if(name_contract_status = 'Approved')"
_REFUSED_COUNT = "count_if(name_contract_status = 'Refused')"

BUREAU_FEATURES = {
    "bureau_credit_count": "count(*)",
    "bureau_active_count": _ACTIVE_COUNT,
    "bureau_closed_count": "count_if(credit_active = 'Closed')",
    "bureau_amt_credit_sum_total": _sum_or_zero_sql("amt_credit_sum"),
    "bureau_amt_credit_sum_mean": "avg(amt_credit_sum)",
    "bureau_amt_debt_total": _sum_or_zero_sql("amt_credit_sum_debt"),
    "bureau_day_overdue_max": "max(credit_day_overdue)",
    "bureau_day_overdue_mean": "avg(credit_day_overdue)",
    "bureau_amt_overdue_total": _sum_or_zero_sql("amt_credit_sum_overdue"),
    "bureau_days_credit_min": "min(days_credit)",
    "bureau_days_credit_max": "max(days_credit)",
    "bureau_days_credit_mean": "avg(days_credit)",
    "bureau_cnt_prolong_total": _sum_or_zero_sql("cnt_credit_prolong"),
    "bureau_active_ratio": f"{_ACTIVE_COUNT} / count(*)",
    "bureau_debt_credit_ratio": numbers.safe_divide(
        _sum_or_zero_sql("amt_credit_sum_debt"), _sum_or_zero_sql("amt_credit_sum")
    ),
}

# Source columns required to compute the bureau features.
BUREAU_INPUT_COLUMNS = (
    "credit_active",
    "amt_credit_sum",
    "amt_credit_sum_debt",
    "credit_day_overdue",
    "amt_credit_sum_overdue",
    "days_credit",
    "cnt_credit_prolong",
)

PREVIOUS_FEATURES = {
    "prev_app_count": "count(*)",
    "prev_approved_count": _APPROVED_COUNT,
    "prev_refused_count": _REFUSED_COUNT,
    "prev_amt_credit_mean": "avg(amt_credit)",
    "prev_amt_credit_total": _sum_or_zero_sql("amt_credit"),
    "prev_amt_application_mean": "avg(amt_application)",
    "prev_credit_app_ratio_mean": f"avg({numbers.safe_divide('amt_credit', 'amt_application')})",
    "prev_amt_down_payment_mean": "avg(amt_down_payment)",
    "prev_days_decision_max": "max(days_decision)",
    "prev_days_decision_min": "min(days_decision)",
    "prev_cnt_payment_mean": "avg(cnt_payment)",
    "prev_approval_rate": f"{_APPROVED_COUNT} / count(*)",
    "prev_refused_rate": f"{_REFUSED_COUNT} / count(*)",
}

HISTORY_FEATURES = (*BUREAU_FEATURES, *PREVIOUS_FEATURES)

# Financial ratios of an application: name -> (numerator, denominator).
RATIOS = {
    "credit_income_ratio": ("amt_credit", "amt_income_total"),
    "annuity_income_ratio": ("amt_annuity", "amt_income_total"),
    "annuity_credit_ratio": ("amt_annuity", "amt_credit"),
}


def _aggregate_by_client(
    history_df: DataFrame, feature_exprs: dict[str, str]
) -> DataFrame:
    """Aggregate by non-null client ID. Partial aggregation prevents skew when a pooled ID holds most rows."""
    return summarize(
        history_df.filter(f"{CLIENT_ID} IS NOT NULL"), [CLIENT_ID], **feature_exprs
    )


def bureau_features(bureau_df: DataFrame) -> DataFrame:
    """Compute volume, debt, arrears and recency features per client from cleaned credit bureau records."""
    return _aggregate_by_client(bureau_df, BUREAU_FEATURES)


def previous_features(previous_df: DataFrame) -> DataFrame:
    """Compute outcome, amount, recency and term features per client from cleaned previous applications."""
    return _aggregate_by_client(previous_df, PREVIOUS_FEATURES)


def history_features(bureau_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Full outer join both feature sets by client. Features are null where a source has no records for the client."""
    return bureau_features(bureau_df).join(
        previous_features(previous_df), CLIENT_ID, "full"
    )


def with_ratios(applications_df: DataFrame) -> DataFrame:
    """Add each financial ratio whose numerator and denominator columns are both present."""
    available_columns = set(applications_df.columns)
    return with_columns(
        applications_df,
        **{
            name: numbers.safe_divide(*operands)
            for name, operands in RATIOS.items()
            if available_columns >= set(operands)
        },
    )


def _fill_history_nulls(
    joined_df: DataFrame, leading_exprs: Sequence[str]
) -> DataFrame:
    return joined_df.selectExpr(
        *leading_exprs, *(f"coalesce({name}, 0) AS {name}" for name in HISTORY_FEATURES)
    )


def enrich_applications(
    applications_df: DataFrame, bureau_df: DataFrame, previous_df: DataFrame
) -> DataFrame:
    """Add zero-filled history features and financial ratios. Expects one application per client.

    Cleaning and aggregation leave all three inputs partitioned by client, so the two left joins avoid
    the extra shuffle that joining to the outer-joined ``history_features`` would require.
    """
    base_df = records.drop_ingestion_metadata(applications_df)
    joined_df = base_df.join(bureau_features(bureau_df), CLIENT_ID, "left").join(
        previous_features(previous_df), CLIENT_ID, "left"
    )
    return with_ratios(
        _fill_history_nulls(joined_df, [f"* EXCEPT ({', '.join(HISTORY_FEATURES)})"])
    )


def with_history(
    submissions_df: DataFrame, features_df: DataFrame, salt_columns: Sequence[str]
) -> DataFrame:
    """Add ``has_history`` and zero-filled ``history_features`` to submissions, allowing duplicate client IDs."""
    base_df = submissions_df.drop(*HISTORY_FEATURES)
    joined_df = look_up(
        base_df, with_columns(features_df, has_history="true"), CLIENT_ID, salt_columns
    )
    return _fill_history_nulls(
        joined_df,
        [*map(sql.quoted, base_df.columns), "has_history IS NOT NULL AS has_history"],
    )
