"""DuckDB reference SQL for the monitoring queries."""

from riskloom.queries.inputs_sql import (
    CLEANED_FEEDS,
    RATIO_COLUMNS,
    RATIO_EXPRESSIONS,
    SERVED_RELEASE_DT,
    unpivot_sql,
    labelled_scores_sql,
    get_columns_of_type,
    repair_applications_sql,
    auc_ks_sql,
)
from riskloom.schemas import APPLICATION_SCHEMA, EXTERNAL_SCORES, TABLE_SCHEMAS

_SHARED_COLUMNS = {
    name: sql_type
    for name, sql_type in TABLE_SCHEMAS["new_applications"].items()
    if name in APPLICATION_SCHEMA
}
_CATEGORICAL_COLUMNS = get_columns_of_type(_SHARED_COLUMNS, "string")
_NUMERIC_COLUMNS = [
    name
    for name in get_columns_of_type(_SHARED_COLUMNS, "bigint", "double")
    if name != "sk_id_curr"
]

# Union of baseline and incoming applications. Baseline rows have a null received_month.
_BASELINE_AND_INCOMING = f"""(
    SELECT *, {RATIO_EXPRESSIONS}, strftime(received_at, '%Y-%m') AS received_month
    FROM (FROM {CLEANED_FEEDS["applications"]} UNION ALL BY NAME FROM {repair_applications_sql("new_applications")}))"""


def _unpivot_finite_sql(columns: list[str]) -> str:
    unpivoted = unpivot_sql(_BASELINE_AND_INCOMING, columns, "DOUBLE", "received_month")
    return f"(SELECT received_month, feature, CASE WHEN isfinite(value) THEN value END AS value FROM {unpivoted})"


NULL_SHARE_ALERTS = f"""
    WITH counts AS (
        SELECT received_month, feature, count(*) AS n, count(*) - count(value) AS missing
        FROM (SELECT received_month, feature, value::VARCHAR AS value FROM {_unpivot_finite_sql(_NUMERIC_COLUMNS)}
              UNION ALL FROM {unpivot_sql(_BASELINE_AND_INCOMING, _CATEGORICAL_COLUMNS, "VARCHAR", "received_month")})
        GROUP BY ALL)
    SELECT recent.received_month, feature AS column_name, recent.n AS n_submissions, recent.missing AS n_missing,
        recent.missing / recent.n AS month_share, usual.missing / usual.n AS baseline_share,
        20 * abs(recent.missing * usual.n - usual.missing * recent.n) > recent.n * usual.n AS alert
    FROM counts recent JOIN counts usual USING (feature)
    WHERE recent.received_month NOTNULL AND usual.received_month ISNULL"""

UNSEEN_CATEGORIES = f"""
    SELECT feature, value AS category, count(*) AS n_submissions,
        count(*) / (SELECT count(*) FROM new_applications) AS share,
        min(received_at)::DATE AS first_day, max(received_at)::DATE AS last_day
    FROM {unpivot_sql("new_applications", _CATEGORICAL_COLUMNS, "VARCHAR", "received_at")} JOIN model_features USING (feature)
    WHERE release_dt = {SERVED_RELEASE_DT} AND is_text AND NOT list_contains(categories, value) GROUP BY feature, value"""

DAILY_INTAKE_CHECKS = """
    WITH judged AS (
        SELECT received_at::DATE AS received_day, submission_id,
            amt_income_total <= 0 OR NOT isfinite(amt_income_total) AS income_fault,
            amt_credit <= 0 OR NOT isfinite(amt_credit) AS credit_fault
        FROM new_applications),
    calendar AS (
        SELECT unnest(generate_series(min(received_day), max(received_day), INTERVAL 1 DAY))::DATE AS received_day
        FROM judged),
    days AS (
        SELECT received_day, count(submission_id) AS n_submissions, count(*) FILTER (income_fault) AS bad_income,
            count(*) FILTER (credit_fault) AS bad_credit,
            count(*) FILTER (income_fault OR credit_fault) / nullif(n_submissions, 0) AS bad_share
        FROM calendar LEFT JOIN judged USING (received_day) GROUP BY received_day)
    SELECT days.*, n_submissions NOT BETWEEN usual / 2 AND usual * 2 AS volume_alert
    FROM days, (SELECT median(n_submissions::DOUBLE) AS usual FROM days)"""

FEATURE_PSI = f"""
    WITH numbers AS MATERIALIZED {_unpivot_finite_sql([*EXTERNAL_SCORES, *RATIO_COLUMNS])},
    deciles AS (
        SELECT feature, min(value) AS edge
        FROM (SELECT *, count(*) OVER (PARTITION BY feature ORDER BY value) AS at_or_below,
                count(*) OVER (PARTITION BY feature) AS n
              FROM numbers WHERE received_month ISNULL AND value NOTNULL), range(1, 10) AS tenths(k)
        WHERE 10 * at_or_below >= k * n GROUP BY feature, k),
    bins AS (
        SELECT feature, lag(edge, 1, '-inf'::DOUBLE) OVER (PARTITION BY feature ORDER BY edge) AS low, edge
        FROM (FROM deciles UNION SELECT feature, 'inf'::DOUBLE FROM numbers)),
    shares AS (
        SELECT received_month, feature, edge, count(value) AS n,
            CASE WHEN n > 0 THEN greatest(count(*) FILTER (value > low AND value <= edge) / n, 0.0001) END AS share
        FROM numbers JOIN bins USING (feature) GROUP BY received_month, feature, edge)
    SELECT recent.received_month, feature, usual.n AS n_baseline, recent.n AS n_month,
        sum((recent.share - usual.share) * ln(recent.share / usual.share)) AS psi, psi > 0.2 AS alert
    FROM shares recent JOIN shares usual USING (feature, edge)
    WHERE recent.received_month NOTNULL AND usual.received_month ISNULL GROUP BY 1, 2, 3, 4"""

FEATURE_KS_DRIFT = f"""
    SELECT feature, count(old) AS n_baseline, count(recent) AS n_new, max(abs(gap)) AS ks
    FROM (
        SELECT *, count(old) OVER rising / nullif(count(old) OVER (PARTITION BY feature), 0)
            - count(recent) OVER rising / nullif(count(recent) OVER (PARTITION BY feature), 0) AS gap
        FROM (SELECT *, CASE WHEN received_month ISNULL THEN value END AS old,
                CASE WHEN received_month NOTNULL THEN value END AS recent
              FROM {_unpivot_finite_sql([*_NUMERIC_COLUMNS, *RATIO_COLUMNS])})
        WINDOW rising AS (PARTITION BY feature ORDER BY value))
    GROUP BY feature"""

MONTHLY_PERFORMANCE = f"""
    WITH scored AS MATERIALIZED (
        FROM {labelled_scores_sql()}
        JOIN (SELECT sk_id_curr, min(dt) AS cohort_dt FROM applications GROUP BY ALL) USING (sk_id_curr))
    SELECT * EXCLUDE (ks_threshold) FROM {auc_ks_sql("scored", "cohort_dt")}
    JOIN (SELECT cohort_dt, avg((probability < 0.5)::INT) AS approval_rate,
            avg(target) FILTER (probability < 0.5) AS approved_default_rate
          FROM scored GROUP BY cohort_dt) USING (cohort_dt)"""

RETRAIN_TRIGGER = f"""
    SELECT cohort_dt, auc, ks, avg(auc) OVER earlier AS baseline_auc, avg(ks) OVER earlier AS baseline_ks,
        coalesce(baseline_auc - auc > 0.05 OR baseline_ks - ks > 0.05, false) AS retrain
    FROM ({MONTHLY_PERFORMANCE})
    WINDOW earlier AS (ORDER BY cohort_dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

_HAS_INVALID_AMOUNT = "amt_income_total <= 0 OR NOT isfinite(amt_income_total) OR amt_credit <= 0 OR NOT isfinite(amt_credit)"

MONITORING_ALERTS = f"""
    WITH months AS (SELECT received_month, count(*) AS n FROM {_BASELINE_AND_INCOMING} GROUP BY ALL),
    days AS (SELECT received_at::DATE AS day, count(*) AS n, count(*) FILTER ({_HAS_INVALID_AMOUNT}) AS bad
             FROM {_BASELINE_AND_INCOMING} GROUP BY ALL),
    alerts(check_name, period, subject, observed) AS (
        SELECT 'null_share', received_month, column_name, month_share FROM ({NULL_SHARE_ALERTS}) WHERE alert
        UNION ALL SELECT 'unseen_category', received_month, feature, count(*) / any_value(n)
            FROM {unpivot_sql(_BASELINE_AND_INCOMING, _CATEGORICAL_COLUMNS, "VARCHAR", "received_month")} JOIN months USING (received_month)
            JOIN ({UNSEEN_CATEGORIES}) USING (feature) WHERE value = category GROUP BY ALL
        UNION ALL SELECT 'volume', received_day::VARCHAR, '', n_submissions
            FROM ({DAILY_INTAKE_CHECKS}) WHERE volume_alert
        UNION ALL SELECT 'bad_amounts', recent.day::VARCHAR, '', recent.bad / recent.n FROM days recent, days usual
            WHERE usual.day ISNULL AND 20 * (recent.bad * usual.n - usual.bad * recent.n) > recent.n * usual.n
        UNION ALL SELECT 'drift', received_month, feature, psi FROM ({FEATURE_PSI}) WHERE alert
        UNION ALL SELECT 'performance', cohort_dt, '', auc FROM ({RETRAIN_TRIGGER}) WHERE retrain)
    SELECT *, check_name IN ('drift', 'performance') AS retrain FROM alerts"""
