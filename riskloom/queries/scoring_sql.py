"""DuckDB reference SQL for the scoring queries."""

from riskloom.operators.history import HISTORY_FEATURES as HISTORY_COLUMNS
from riskloom.queries.features_sql import HISTORY_FEATURES
from riskloom.queries.inputs_sql import (
    DISPLAY_NAME,
    RATIO_COLUMNS,
    SERVED_RELEASE_DT,
    decision_sql,
    factors,
    model_inputs_sql,
    repair_applications_sql,
    scores,
    shapley_values,
)
from riskloom.schemas import TABLE_SCHEMAS

_SUBMISSION_COLUMNS = TABLE_SCHEMAS["new_applications"]
_SUBMISSIONS = f"(SELECT submission_id AS id, * FROM {repair_applications_sql('new_applications')})"
_INPUTS = model_inputs_sql(_SUBMISSIONS, _SUBMISSION_COLUMNS)

SCORED_SUBMISSIONS = f"(FROM {_SUBMISSIONS} JOIN {scores(_INPUTS)} USING (id))"

MODEL_INPUTS = f"SELECT id AS submission_id, feature, feature_no, input_value, was_filled FROM {_INPUTS}"

SCORE_APPLICATIONS = f"SELECT submission_id, sk_id_curr, probability, {decision_sql()} AS decision FROM {SCORED_SUBMISSIONS}"

_INPUTS_WITH_HISTORY = model_inputs_sql(
    "known", {**_SUBMISSION_COLUMNS, **dict.fromkeys(HISTORY_COLUMNS, "double")}
)

SCORE_WITH_HISTORY = f"""
    WITH known AS MATERIALIZED (FROM {_SUBMISSIONS} LEFT JOIN ({HISTORY_FEATURES}) USING (sk_id_curr))
    SELECT submission_id, sk_id_curr, coalesce(bureau_credit_count, prev_app_count) NOTNULL AS has_history,
        rich.probability, {decision_sql("rich.probability")} AS decision, bare.probability AS probability_without,
        decision != {decision_sql("bare.probability")} AS decision_changed
    FROM known JOIN {scores(_INPUTS_WITH_HISTORY)} AS rich USING (id) JOIN {scores(_INPUTS)} AS bare USING (id)"""

_PREVIOUS_RELEASE_DT = "(SELECT min(release_dt) FROM (SELECT DISTINCT release_dt FROM model_features ORDER BY 1 DESC LIMIT 2))"

ROLLBACK_MODEL_RELEASE = f"""
    SELECT {decision_sql("newer.probability")} AS decision_before, {decision_sql("older.probability")} AS decision_after,
        {SERVED_RELEASE_DT} AS release_before, {_PREVIOUS_RELEASE_DT} AS release_after, count(*) AS n_submissions,
        avg(newer.probability) AS probability_mean_before, avg(older.probability) AS probability_mean_after
    FROM {scores(_INPUTS)} AS newer
    JOIN {scores(model_inputs_sql(_SUBMISSIONS, _SUBMISSION_COLUMNS, _PREVIOUS_RELEASE_DT), _PREVIOUS_RELEASE_DT)} AS older USING (id)
    GROUP BY 1, 2"""

ROUTE_DECISIONS = f"""
    SELECT received_day, route, count(*) AS n_submissions,
        count(*) / sum(count(*)) OVER (PARTITION BY received_day) AS day_share,
        coalesce(sum(amt_credit) FILTER (isfinite(amt_credit)), 0) AS credit_total, avg(probability) AS probability_mean
    FROM (SELECT *, received_at::DATE AS received_day,
            CASE WHEN probability >= 0.5 THEN 'manual_review' ELSE 'auto_approve' END AS route FROM {SCORED_SUBMISSIONS})
    GROUP BY received_day, route"""

SHAP_CONTRIBUTIONS = f"""
    SELECT id AS submission_id, feature, contribution,
        (SELECT sum(leaf.leaf_value * leaf.cover / root.cover)
         FROM model_nodes leaf JOIN model_nodes root USING (release_dt, tree_no)
         WHERE release_dt = {SERVED_RELEASE_DT} AND leaf.is_leaf AND root.node_no = 1) AS base_value
    FROM {shapley_values(_INPUTS)}"""

_APPLICATION_CONTRIBUTIONS = f"(FROM {shapley_values(_INPUTS)} WHERE feature IN {(*_SUBMISSION_COLUMNS, *RATIO_COLUMNS)})"

EXPLAIN_APPLICATIONS = f"""
    SELECT submission_id, factor_rank, sk_id_curr, probability, {decision_sql()} AS decision, feature,
        {DISPLAY_NAME} AS factor, contribution, effect
    FROM {SCORED_SUBMISSIONS} JOIN {factors(_APPLICATION_CONTRIBUTIONS)} USING (id) JOIN model_features features USING (feature)
    WHERE features.release_dt = {SERVED_RELEASE_DT} AND factor_rank <= 8"""

_OCCLUDED = f"""(
    WITH RECURSIVE received AS MATERIALIZED {_INPUTS},
    nodes AS MATERIALIZED (SELECT * FROM model_nodes WHERE release_dt = {SERVED_RELEASE_DT}),
    walk AS (
        SELECT id, hidden, sign, tree_no, 1 AS node_no
        FROM (SELECT DISTINCT id FROM received), (VALUES (1), (-1)) AS ways(sign),
            (SELECT DISTINCT tree_no, feature AS hidden FROM nodes WHERE NOT is_leaf)
        UNION ALL
        SELECT id, hidden, sign, tree_no,
            2 * node_no + (CASE WHEN feature = hidden AND sign = 1 THEN neutral ELSE input_value END > cut)::INT
        FROM walk JOIN nodes USING (tree_no, node_no) JOIN received USING (id, feature) WHERE NOT is_leaf),
    shifts AS (
        SELECT id, hidden AS feature, sum(sign * leaf_value) AS shift
        FROM walk JOIN nodes USING (tree_no, node_no) WHERE is_leaf GROUP BY id, hidden)
    SELECT id, feature, probability - 1 / (1 + exp(-(margin + coalesce(shift, 0)))) AS contribution
    FROM received JOIN {scores("(FROM received)")} USING (id) LEFT JOIN shifts USING (id, feature))"""

OCCLUSION_CONTRIBUTIONS = f"""
    SELECT id AS submission_id, factor_rank, feature, contribution, effect
    FROM {factors(_OCCLUDED)} WHERE factor_rank <= 8"""
