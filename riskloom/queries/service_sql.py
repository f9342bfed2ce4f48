"""DuckDB reference SQL for the API request log queries."""

from riskloom.operators.requests import ALLOWED_VALUES, FORM_COLUMNS
from riskloom.queries.inputs_sql import (
    DISPLAY_NAME,
    RATIO_COLUMNS,
    SERVED_RELEASE_DT,
    decision_sql,
    factors,
    model_inputs_sql,
    scores,
    shapley_values,
)
from riskloom.schemas import APPLICATION_SCHEMA

REQUESTS = "(SELECT DISTINCT * FROM api_requests)"

_REQUEST_BODIES = f"""(
    SELECT *, CASE WHEN [item FOR item IN listed IF json_type(item) = 'OBJECT'] = listed THEN listed END AS items
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document,
            CASE WHEN endpoint != 'batch' THEN [document]
                WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS listed
        FROM {REQUESTS}))"""

_REQUEST_ITEMS = f"(SELECT request_id, unnest(items) AS item, (unnest(range(len(items))))::INT AS item_no FROM {_REQUEST_BODIES})"

VALIDATE_API_REQUESTS = rf"""
    WITH fields AS (
        SELECT request_id, name, item ->> name AS given, try_cast(given AS DOUBLE) AS number
        FROM (SELECT *, unnest(json_keys(item)) AS name FROM {_REQUEST_ITEMS})),
    faults AS (
        SELECT request_id, CASE
            WHEN name NOT IN {("applicant_id", *FORM_COLUMNS)} THEN 'unknown_field'
            WHEN name = 'gender' THEN CASE WHEN given NOT IN {ALLOWED_VALUES["gender"]} THEN 'bad_choice' END
            WHEN name = 'education' THEN CASE WHEN given NOT IN {ALLOWED_VALUES["education"]} THEN 'bad_choice' END
            WHEN NOT regexp_full_match(given, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN 'bad_number'
            WHEN name = 'applicant_id' AND number != trunc(number) THEN 'bad_number'
            WHEN name LIKE 'ext_source%' AND number NOT BETWEEN 0 AND 1 THEN 'out_of_range' END AS code
        FROM fields
        UNION SELECT request_id, 'bad_body' FROM {_REQUEST_BODIES} WHERE items ISNULL
        UNION SELECT request_id, 'bad_parameter' FROM api_requests
            WHERE threshold NOT BETWEEN 0 AND 1 OR (endpoint = 'explain' AND top_n NOT BETWEEN 1 AND 20))
    SELECT request_id, count(code) = 0 AS is_valid, any_value(len(items))::INT AS n_items,
        coalesce(string_agg(code, ',' ORDER BY code), '') AS errors
    FROM {_REQUEST_BODIES} LEFT JOIN faults USING (request_id) GROUP BY request_id"""


def _build_translation_sql(rounding_func: str) -> str:
    def double_sql(name: str) -> str:
        return f"try_cast(item ->> '{name}' AS DOUBLE)"

    def years_to_days_sql(name: str) -> str:
        return f"try_cast(-{rounding_func}({double_sql(name)} * 365, 0) AS BIGINT)"

    return f"""
        SELECT request_id, item_no,
            CASE WHEN count(item ->> 'applicant_id') OVER (PARTITION BY request_id) = 0 THEN item_no
                ELSE try_cast(item ->> 'applicant_id' AS BIGINT) END AS sk_id_curr,
            item ->> 'gender' AS code_gender, {years_to_days_sql("age_years")} AS days_birth,
            {double_sql("total_income")} AS amt_income_total, {double_sql("credit_amount")} AS amt_credit,
            {double_sql("annuity_amount")} AS amt_annuity, {double_sql("goods_price")} AS amt_goods_price,
            {years_to_days_sql("years_employed")} AS days_employed, item ->> 'education' AS name_education_type,
            {double_sql("ext_source_1")} AS ext_source_1, {double_sql("ext_source_2")} AS ext_source_2,
            {double_sql("ext_source_3")} AS ext_source_3
        FROM {_REQUEST_ITEMS} JOIN ({VALIDATE_API_REQUESTS}) USING (request_id) WHERE is_valid"""


def _inputs(translation_sql: str, predicate: str) -> str:
    source = f"""(
        SELECT request_id || '/' || item_no AS id,
            * REPLACE (abs(days_birth) AS days_birth, abs(nullif(days_employed, 365243)) AS days_employed)
        FROM ({translation_sql}) JOIN {REQUESTS} USING (request_id) WHERE {predicate})"""
    return model_inputs_sql(
        source, {name: APPLICATION_SCHEMA[name] for name in FORM_COLUMNS.values()}
    )


TRANSLATE_API_REQUESTS = _build_translation_sql("round_even")

SCORE_API_REQUESTS = f"""
    SELECT request_id, item_no, sk_id_curr AS applicant_id, probability AS default_probability,
        round_even(100 * probability, 2) AS default_probability_pct, coalesce(threshold, 0.5) AS threshold,
        {decision_sql(threshold="coalesce(threshold, 0.5)")} AS decision
    FROM ({TRANSLATE_API_REQUESTS}) JOIN {REQUESTS} USING (request_id)
    JOIN {scores(_inputs(TRANSLATE_API_REQUESTS, "true"))} ON id = request_id || '/' || item_no"""

EXPLAIN_API_REQUESTS = f"""
    SELECT request_id, factor_rank, feature, {DISPLAY_NAME} AS factor,
        contribution, effect, default_probability, decision
    FROM ({SCORE_API_REQUESTS}) JOIN {REQUESTS} USING (request_id)
    JOIN {factors(shapley_values(_inputs(TRANSLATE_API_REQUESTS, "endpoint = 'explain'")))} ON id = request_id || '/0'
    JOIN model_features USING (feature)
    WHERE release_dt = {SERVED_RELEASE_DT} AND factor_rank <= coalesce(top_n, 8)"""

PREDICTION_AUDIT_LOG = f"""
    SELECT request_id, item_no, endpoint, received_at::DATE AS received_day, {SERVED_RELEASE_DT} AS release_dt,
        answers.* EXCLUDE (request_id, item_no), inputs,
        coalesce(factors, []) AS factors, coalesce(contributions, []) AS contributions
    FROM ({SCORE_API_REQUESTS}) AS answers JOIN {REQUESTS} USING (request_id)
    JOIN (SELECT id, list(input_value ORDER BY feature_no) AS inputs
          FROM {_inputs(TRANSLATE_API_REQUESTS, "true")} GROUP BY id) ON id = request_id || '/' || item_no
    LEFT JOIN (SELECT request_id, list(factor ORDER BY factor_rank) AS factors,
                 list(contribution ORDER BY factor_rank) AS contributions
               FROM ({EXPLAIN_API_REQUESTS}) GROUP BY request_id) USING (request_id)"""

_FORM_CONTRIBUTIONS = f"""(
    FROM {shapley_values(_inputs(_build_translation_sql("trunc"), "endpoint = 'predict'"))}
    WHERE feature IN {(*FORM_COLUMNS.values(), *RATIO_COLUMNS)})"""

FORM_FACTORS = f"""
    SELECT split_part(id, '/', 1)::BIGINT AS request_id, factor_rank, feature, contribution, effect,
        coalesce(abs(contribution) / nullif(max(abs(contribution)) OVER (PARTITION BY id), 0), 0) AS bar_length
    FROM {factors(_FORM_CONTRIBUTIONS)} WHERE factor_rank <= 7"""
