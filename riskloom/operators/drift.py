"""Drift and data quality checks comparing incoming applications with the training data and the served model."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import numbers, sql
from riskloom.functions.numbers import exact_product
from riskloom.operators import cleaning, frames, history, ordering, profile
from riskloom.operators.frames import with_columns, summarize
from riskloom.operators.preprocessing import UNSEEN_CATEGORY_CODE, Preprocessing
from riskloom.schemas import CLIENT_ID
from riskloom.sources.scratch import materialize

RATE_TOLERANCE = Fraction(1, 20)
PSI_ALERT_THRESHOLD = 0.2

RECEIVED_DAY_EXPR = "to_date(received_at)"

_MONTH_EXPR = f"trunc({RECEIVED_DAY_EXPR}, 'month') AS month"
_MONTH_LABEL_EXPR = "left(string(month), 7) AS received_month"
_MIN_BIN_SHARE = 0.0001
_BAD_INCOME, _BAD_CREDIT = (
    f"NOT ({amount} > 0 AND {amount} < double('Infinity'))"
    for amount in ("amt_income_total", "amt_credit")
)


def _prepare_features(applications_df: DataFrame) -> DataFrame:
    """Repair raw applications, add ratios and replace NaN and infinity with null, without imputing."""
    features_df = history.with_ratios(cleaning.repair(applications_df))
    float_columns = {
        sql.quoted(name)
        for name, sql_type in applications_df.dtypes
        if sql_type in ("double", "float")
    }
    names = map(sql.quoted, features_df.columns)
    return features_df.selectExpr(
        *(
            (
                f"{numbers.finite_or_null(name)} AS {name}"
                if name in float_columns
                else name
            )
            for name in names
        )
    )


def _align_features(
    baseline_df: DataFrame, incoming_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Restrict both DataFrames to their shared feature columns and prepare them as for the model."""
    shared_columns = [
        sql.quoted(name)
        for name in baseline_df.columns
        if name in incoming_df.columns and name != CLIENT_ID
    ]
    return _prepare_features(
        baseline_df.selectExpr(*shared_columns)
    ), _prepare_features(incoming_df.selectExpr("received_at", *shared_columns))


def null_rate_alerts(
    baseline_df: DataFrame, incoming_df: DataFrame, tolerance: Fraction = RATE_TOLERANCE
) -> DataFrame:
    """Compute monthly null rates per shared column and flag deviations from the baseline above ``tolerance``."""
    baseline_df, incoming_df = _align_features(baseline_df, incoming_df)
    columns = [name for name in baseline_df.columns if name not in history.RATIOS]
    baseline_nulls_df = profile.null_counts(baseline_df.select(columns)).toDF(
        "feature", "n_usual", "n_usually_missing"
    )
    monthly_df = profile.null_counts(
        incoming_df.selectExpr(_MONTH_EXPR, *map(sql.quoted, columns)), ["month"]
    )
    monthly_df = monthly_df.toDF("feature", "month", "n_submissions", "n_missing")
    scaled_diff = f"abs({exact_product('n_missing', 'n_usual')} - {exact_product('n_usually_missing', 'n_submissions')})"
    scaled_tolerance = (
        f"{exact_product('n_usual', 'n_submissions')} * {tolerance.numerator}"
    )
    return monthly_df.join(
        F.broadcast(baseline_nulls_df), "feature", "left"
    ).selectExpr(
        _MONTH_LABEL_EXPR,
        "feature AS column_name",
        "n_submissions",
        "n_missing",
        "n_missing / n_submissions AS month_share",
        "n_usually_missing / n_usual AS baseline_share",
        f"coalesce({scaled_diff} * {tolerance.denominator} > {scaled_tolerance}, false) AS alert",
    )


def _count_unseen_categories(
    incoming_df: DataFrame, preprocessing: Preprocessing, by: Sequence[str]
) -> DataFrame:
    categorical_features = [
        feature
        for feature in preprocessing.features
        if feature.is_text and feature.name in incoming_df.columns
    ]
    names = [feature.name for feature in categorical_features]
    known_categories = sql.array(
        (
            sql.string_array(feature.categories or ())
            for feature in categorical_features
        ),
        "array<string>",
    )
    melted_df = frames.melt(
        incoming_df, names, "string", [f"{RECEIVED_DAY_EXPR} AS day", _MONTH_EXPR]
    )
    unseen_df = with_columns(melted_df, category="value").filter(
        f"array_position({known_categories}[feature_no], value) - 1 = {UNSEEN_CATEGORY_CODE}"
    )
    counts_df = summarize(
        unseen_df,
        ["feature_no", "category", *by],
        n_submissions="count(*)",
        first_day="min(day)",
        last_day="max(day)",
    )
    counts_df = frames.with_feature_names(counts_df, names)
    return (
        counts_df
        if preprocessing.code_table is None
        else counts_df.join(
            preprocessing.code_table, ["feature", "category"], "left_anti"
        )
    )


def find_unseen_categories(
    incoming_df: DataFrame, preprocessing: Preprocessing
) -> DataFrame:
    """Return the categories encoded as unseen, with their frequency and first and last dates received."""
    unseen_df = _count_unseen_categories(incoming_df, preprocessing, [])
    share_expr = f"try_divide(n_submissions, {incoming_df.count()}L) AS share"
    return unseen_df.selectExpr(
        "feature", "category", "n_submissions", share_expr, "first_day", "last_day"
    )


def unseen_category_rates(
    incoming_df: DataFrame, preprocessing: Preprocessing
) -> DataFrame:
    """Compute the share of submissions with an unseen category per month and feature, omitting zero rates."""
    unseen_df = summarize(
        _count_unseen_categories(incoming_df, preprocessing, ["month"]),
        ["month", "feature"],
        n_unseen="sum(n_submissions)",
    )
    monthly_df = summarize(
        incoming_df.selectExpr(_MONTH_EXPR), ["month"], n_submissions="count(*)"
    )
    share_expr = "n_unseen / n_submissions AS share"
    return unseen_df.join(monthly_df, "month").selectExpr(
        _MONTH_LABEL_EXPR, "feature", "n_unseen", share_expr
    )


def invalid_amount_alerts(
    baseline_df: DataFrame, incoming_df: DataFrame, tolerance: Fraction = RATE_TOLERANCE
) -> DataFrame:
    """Compute the daily rate of invalid income or credit amounts and flag days over ``tolerance`` above baseline."""
    count_exprs = {
        "n_bad": f"count_if({_BAD_INCOME} OR {_BAD_CREDIT})",
        "n": "count(*)",
    }
    baseline_invalid, baseline_total = (
        f"{count}L" for count in summarize(baseline_df, [], **count_exprs).first()
    )
    scaled_diff = f"({exact_product('n_bad', baseline_total)} - {exact_product(baseline_invalid, 'n')})"
    return summarize(
        with_columns(incoming_df, received_day=RECEIVED_DAY_EXPR),
        ["received_day"],
        **count_exprs,
    ).selectExpr(
        "received_day",
        "n_bad / n AS bad_share",
        f"try_divide({baseline_invalid}, {baseline_total}) AS baseline_share",
        f"{scaled_diff} * {tolerance.denominator} > {exact_product(baseline_total, 'n')} * {tolerance.numerator} AS alert",
    )


def daily_volume_stats(incoming_df: DataFrame) -> DataFrame:
    """Compute submission counts, invalid amount counts and volume alerts per calendar day, including empty days.

    The unpartitioned windows process only one row per day.
    """
    count_exprs = {
        "n_submissions": "count(*)",
        "bad_income": f"count_if({_BAD_INCOME})",
        "bad_credit": f"count_if({_BAD_CREDIT})",
        "n_bad": f"count_if({_BAD_INCOME} OR {_BAD_CREDIT})",
    }
    daily_df = summarize(
        with_columns(incoming_df, day=RECEIVED_DAY_EXPR), ["day"], **count_exprs
    )
    calendar_df = (
        with_columns(
            daily_df, until="coalesce(date_sub(lead(day) OVER (ORDER BY day), 1), day)"
        )
        .selectExpr("*", "explode(sequence(day, until)) AS received_day")
        .selectExpr(
            "received_day",
            *(f"IF(received_day = day, {name}, 0) AS {name}" for name in count_exprs),
        )
    )
    return with_columns(calendar_df, usual="median(n_submissions) OVER ()").selectExpr(
        "received_day",
        "n_submissions",
        "bad_income",
        "bad_credit",
        "try_divide(n_bad, n_submissions) AS bad_share",
        "n_submissions < usual / 2 OR n_submissions > usual * 2 AS volume_alert",
    )


def _compute_deciles(baseline_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_baseline`` and up to nine decile ``edges`` per feature, each with its cumulative count."""
    probabilities = [decile / 10 for decile in range(1, 10)]
    cumulative_df = ordering.cumulative_counts(
        frames.value_counts(baseline_df, columns, "double"),
        ["feature"],
        near=probabilities,
    )
    crosses_decile = "n > 0 AND least(n_so_far * 10 DIV n_total, 9) > (n_so_far - n) * 10 DIV n_total"
    edges_expr = "sort_array(collect_list(struct(value, n_so_far)))"
    edges_df = cumulative_df.filter(f"({crosses_decile}) OR n_total = 0")
    return materialize(
        summarize(edges_df, ["feature"], n_baseline="max(n_total)", edges=edges_expr)
    )


def compute_psi(
    baseline_df: DataFrame,
    incoming_df: DataFrame,
    columns: Sequence[str],
    threshold: float = PSI_ALERT_THRESHOLD,
) -> DataFrame:
    """Compute the population stability index per month and feature, binned by the baseline's exact deciles."""
    baseline_df, incoming_df = _align_features(baseline_df, incoming_df)
    deciles_df = F.broadcast(_compute_deciles(baseline_df, columns))
    melted_df = frames.with_feature_names(
        frames.melt(incoming_df, columns, "double", [_MONTH_EXPR]), columns
    ).join(deciles_df, "feature")
    cumulative_counts = ", ".join(
        f"count_if(value <= get(edges, {index}).value)" for index in range(9)
    )
    monthly_df = summarize(
        melted_df,
        ["month", "feature"],
        n_month="count(value)",
        at_or_below=f"array({cumulative_counts})",
    )

    def build_bin_shares_expr(cumulative: str, total: str) -> str:
        share_expr = f"greatest(try_divide(upper - lower, {total}), {sql.double(_MIN_BIN_SHARE)})"
        lower_counts = f"concat(array(0L), {cumulative})"
        upper_counts = f"concat({cumulative}, array({total}))"
        return (
            f"zip_with({lower_counts}, {upper_counts}, (lower, upper) -> {share_expr})"
        )

    baseline_shares = build_bin_shares_expr("edges.n_so_far", "n_baseline")
    monthly_shares = build_bin_shares_expr(
        "slice(at_or_below, 1, size(edges))", "n_month"
    )
    psi_expr = f"aggregate(zip_with({baseline_shares}, {monthly_shares}, (p, q) -> (q - p) * ln(q / p)), 0D, (total, term) -> total + term)"
    psi_df = with_columns(
        monthly_df.join(deciles_df, "feature"),
        psi=f"IF(n_baseline > 0 AND n_month > 0, {psi_expr}, NULL)",
    )
    alert_expr = f"psi > {sql.double(threshold)} AS alert"
    return psi_df.selectExpr(
        _MONTH_LABEL_EXPR, "feature", "n_baseline", "n_month", "psi", alert_expr
    )


def compute_ks_distance(baseline_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov distance for each shared numeric feature and ratio."""
    baseline_df, incoming_df = _align_features(baseline_df, incoming_df)
    columns = frames.numeric_columns(baseline_df)
    baseline_values_df = frames.melt_with_weights(
        baseline_df, columns, "double", ["false AS is_new"]
    )
    incoming_values_df = frames.melt(incoming_df, columns, "double", ["true AS is_new"])
    counts_df = summarize(
        frames.union([baseline_values_df, incoming_values_df]),
        ["feature_no", "value"],
        old="count_if(NOT is_new AND value IS NOT NULL)",
        new="count_if(is_new AND value IS NOT NULL)",
    )
    distances_df = summarize(
        ordering.with_running_totals(
            counts_df, ["feature_no"], ["value"], ["old", "new"]
        ),
        ["feature_no"],
        n_baseline="sum(old)",
        n_new="sum(new)",
        ks="max(abs(try_divide(old_so_far, old_total) - try_divide(new_so_far, new_total)))",
    )
    return frames.with_feature_names(distances_df, columns)
