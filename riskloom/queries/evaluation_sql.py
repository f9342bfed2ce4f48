"""DuckDB reference SQL for the evaluation queries."""

from riskloom.operators.history import HISTORY_FEATURES as HISTORY_COLUMNS
from riskloom.queries.features_sql import HISTORY_FEATURES, HOLDOUT_SPLIT
from riskloom.queries.inputs_sql import (
    LABELLED,
    LABELLED_BY_ID,
    unpivot_sql,
    labelled_scores_sql,
    model_inputs_sql,
    scores,
    auc_ks_sql,
    shapley_values,
)
from riskloom.queries.scoring_sql import SCORED_SUBMISSIONS
from riskloom.schemas import APPLICATION_SCHEMA, EXTERNAL_SCORES

EVALUATE_SERVED_MODEL = (
    f"SELECT * FROM {auc_ks_sql(labelled_scores_sql(), 'release_dt')}"
)

_HOLDOUT_INPUTS = model_inputs_sql(
    "holdout", {**APPLICATION_SCHEMA, **dict.fromkeys(HISTORY_COLUMNS, "double")}
)

HOLDOUT_EVALUATION_REPORT = f"""
    WITH holdout AS MATERIALIZED (
        FROM {LABELLED_BY_ID} JOIN ({HOLDOUT_SPLIT}) USING (sk_id_curr, target)
        LEFT JOIN ({HISTORY_FEATURES}) USING (sk_id_curr) WHERE split = 'holdout')
    SELECT * EXCLUDE (split) FROM {auc_ks_sql(f"holdout JOIN {scores(_HOLDOUT_INPUTS)} USING (id)", "split")}"""

ROC_CURVE = f"""
    SELECT *, true_positives / nullif(max(true_positives) OVER (), 0) AS tpr,
        false_positives / nullif(max(false_positives) OVER (), 0) AS fpr
    FROM (
        SELECT DISTINCT dense_rank() OVER from_top AS point_no, probability AS threshold,
            (sum(target) OVER from_top)::BIGINT AS true_positives,
            (sum(1 - target) OVER from_top)::BIGINT AS false_positives
        FROM {labelled_scores_sql()} WINDOW from_top AS (ORDER BY probability DESC)
        UNION ALL SELECT 0, NULL, 0, 0)"""

CONFUSION_MATRIX = f"""
    SELECT count(*) FILTER (probability < 0.5 AND target = 0) AS tn,
        count(*) FILTER (probability >= 0.5 AND target = 0) AS fp,
        count(*) FILTER (probability < 0.5 AND target = 1) AS fn,
        count(*) FILTER (probability >= 0.5 AND target = 1) AS tp,
        (tp + tn) / greatest(count(*), 1) AS accuracy, tp / greatest(tp + fp, 1) AS precision_default,
        tp / greatest(tp + fn, 1) AS recall_default, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_default,
        (tn + fp) / greatest(count(*), 1) AS approve_all_accuracy
    FROM {labelled_scores_sql()}"""

THRESHOLD_SWEEP = f"""
    SELECT step_no, threshold, count(*) FILTER (flagged) AS n_flagged,
        sum(target * flagged::INT) / greatest(sum(target), 1) AS recall_default,
        sum(target * flagged::INT) / greatest(n_flagged, 1) AS precision_default,
        2 * sum(target * flagged::INT) / greatest(n_flagged + sum(target), 1) AS f1_default,
        avg(1 - flagged::INT) AS approval_rate
    FROM (SELECT range::INT AS step_no, step_no / 10 AS threshold, probability >= threshold AS flagged, target
          FROM {labelled_scores_sql()}, range(1, 10))
    GROUP BY step_no, threshold"""

RISK_APPETITE_CUTOFFS = f"""
    WITH known AS MATERIALIZED (SELECT probability, target FROM {labelled_scores_sql()}),
    tried AS (
        SELECT cutoff, count(*) AS approved, sum(target) AS defaults
        FROM (SELECT probability AS cutoff FROM known UNION SELECT 1)
        JOIN known ON probability < cutoff GROUP BY cutoff),
    policy AS (
        SELECT appetite_pct, max(cutoff) AS cutoff
        FROM (VALUES (2), (3), (4), (5)) AS asked(appetite_pct)
        LEFT JOIN tried ON 100 * defaults <= appetite_pct * approved GROUP BY appetite_pct),
    newest_reports AS (
        FROM loan_outcomes
        QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY reported_on DESC, report_no DESC) = 1),
    later AS MATERIALIZED (
        SELECT probability, target
        FROM {SCORED_SUBMISSIONS} LEFT JOIN (FROM newest_reports WHERE target IN (0, 1)) USING (submission_id))
    SELECT appetite_pct, cutoff, approved / (SELECT count(*) FROM known) AS approval_rate,
        defaults / approved AS approved_default_rate,
        (SELECT avg((probability < cutoff)::INT) FROM later) AS later_approval_rate,
        CASE WHEN cutoff NOTNULL THEN (SELECT count(target) FROM later WHERE probability < cutoff) END AS later_matured,
        (SELECT avg(target) FROM later WHERE probability < cutoff) AS later_default_rate
    FROM policy LEFT JOIN tried USING (cutoff)"""

_EXTERNAL_SCORE_VALUES = f"(FROM {unpivot_sql(LABELLED, EXTERNAL_SCORES, 'DOUBLE', 'target')} WHERE value NOTNULL)"

EXTERNAL_SCORE_POWER = f"""
    SELECT feature, coalesce(n_rows, 0) AS n_values, coalesce(n_defaults, 0) AS n_defaults, auc, ks
    FROM (SELECT unnest({list(EXTERNAL_SCORES)}) AS feature)
    LEFT JOIN {auc_ks_sql(_EXTERNAL_SCORE_VALUES, "feature", "-value")} USING (feature)"""

SHAP_SUMMARY = f"""
    SELECT feature, (row_number() OVER (ORDER BY avg(abs(contribution)) DESC, feature))::INT AS importance_rank,
        avg(abs(contribution)) AS mean_abs_contribution,
        min(contribution) AS min_contribution, max(contribution) AS max_contribution,
        CASE WHEN min(input_value) < max(input_value) AND max_contribution - min_contribution > 1e-12
            THEN corr(input_value, contribution) END AS value_correlation
    FROM {shapley_values(model_inputs_sql(LABELLED_BY_ID, APPLICATION_SCHEMA))} GROUP BY feature QUALIFY importance_rank <= 15"""
