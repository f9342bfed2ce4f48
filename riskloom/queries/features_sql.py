"""DuckDB reference SQL for the feature queries."""

from riskloom.operators.history import HISTORY_FEATURES as HISTORY_COLUMNS
from riskloom.queries.features import BASE_TABLE_NAMED_COLUMNS, ENRICHED_NAMED_COLUMNS
from riskloom.queries.inputs_sql import (
    CLEANED_FEEDS,
    LABELLED,
    RATIO_COLUMNS,
    RATIO_EXPRESSIONS,
    unpivot_sql,
    pack_columns_sql,
    get_columns_of_type,
)
from riskloom.schemas import APPLICATION_SCHEMA

_CATEGORICAL_COLUMNS = get_columns_of_type(APPLICATION_SCHEMA, "string")
_APPLICATION_NUMERIC_COLUMNS = [
    name
    for name in get_columns_of_type(APPLICATION_SCHEMA, "bigint", "double")
    if name not in ("sk_id_curr", "target")
]

BUREAU_FEATURES = f"""
    SELECT sk_id_curr,
        count(*) AS bureau_credit_count,
        count(*) FILTER (credit_active = 'Active') AS bureau_active_count,
        count(*) FILTER (credit_active = 'Closed') AS bureau_closed_count,
        coalesce(sum(amt_credit_sum), 0) AS bureau_amt_credit_sum_total,
        avg(amt_credit_sum) AS bureau_amt_credit_sum_mean,
        coalesce(sum(amt_credit_sum_debt), 0) AS bureau_amt_debt_total,
        max(credit_day_overdue) AS bureau_day_overdue_max,
        avg(credit_day_overdue) AS bureau_day_overdue_mean,
        coalesce(sum(amt_credit_sum_overdue), 0) AS bureau_amt_overdue_total,
        min(days_credit) AS bureau_days_credit_min,
        max(days_credit) AS bureau_days_credit_max,
        avg(days_credit) AS bureau_days_credit_mean,
        coalesce(sum(cnt_credit_prolong), 0)::BIGINT AS bureau_cnt_prolong_total,
        bureau_active_count / bureau_credit_count AS bureau_active_ratio,
        bureau_amt_debt_total / nullif(bureau_amt_credit_sum_total, 0) AS bureau_debt_credit_ratio
    FROM {CLEANED_FEEDS["bureau_credits"]} WHERE sk_id_curr NOTNULL GROUP BY sk_id_curr"""

PREVIOUS_FEATURES = f"""
    SELECT sk_id_curr,
        count(*) AS prev_app_count,
        count(*) FILTER (name_contract_status = 'Approved') AS prev_approved_count,
        count(*) FILTER (name_contract_status = 'Refused') AS prev_refused_count,
        avg(amt_credit) AS prev_amt_credit_mean,
        coalesce(sum(amt_credit), 0) AS prev_amt_credit_total,
        avg(amt_application) AS prev_amt_application_mean,
        avg(amt_credit / nullif(amt_application, 0)) AS prev_credit_app_ratio_mean,
        avg(amt_down_payment) AS prev_amt_down_payment_mean,
        max(days_decision) AS prev_days_decision_max,
        min(days_decision) AS prev_days_decision_min,
        avg(cnt_payment) AS prev_cnt_payment_mean,
        prev_approved_count / prev_app_count AS prev_approval_rate,
        prev_refused_count / prev_app_count AS prev_refused_rate
    FROM {CLEANED_FEEDS["previous_applications"]} WHERE sk_id_curr NOTNULL GROUP BY sk_id_curr"""

HISTORY_FEATURES = f"SELECT * FROM ({BUREAU_FEATURES}) FULL JOIN ({PREVIOUS_FEATURES}) USING (sk_id_curr)"

ENRICHED = f"""(
    SELECT own.* EXCLUDE (dt), {", ".join(f"coalesce({name}, 0) AS {name}" for name in HISTORY_COLUMNS)}, {RATIO_EXPRESSIONS}
    FROM {CLEANED_FEEDS["applications"]} AS own LEFT JOIN ({HISTORY_FEATURES}) USING (sk_id_curr))"""

ENRICHED_APPLICATIONS = pack_columns_sql(ENRICHED, ENRICHED_NAMED_COLUMNS)

HOLDOUT_SPLIT = f"""
    SELECT sk_id_curr, target,
        CASE WHEN row_number() OVER (PARTITION BY target ORDER BY md5('42:' || sk_id_curr), sk_id_curr)
            <= ceil(count(*) OVER (PARTITION BY target) / 5) THEN 'holdout' ELSE 'train' END AS split
    FROM {LABELLED}"""

TARGET_BALANCE = f"""
    SELECT target, n_rows, n_rows / sum(n_rows) OVER () AS share, train_rows,
        sum(train_rows) OVER () / nullif(train_rows * count(nullif(train_rows, 0)) OVER (), 0) AS class_weight
    FROM (SELECT target, count(*) AS n_rows, count(*) FILTER (split = 'train') AS train_rows
          FROM ({HOLDOUT_SPLIT}) GROUP BY target)"""

_KEY_COLUMNS = "sk_id_curr, target, split"

# Shared preprocessing CTEs. The last, "base", is the base table in long format (one row per client and feature).
PREPROCESSING_CTES = f"""
    WITH labelled AS MATERIALIZED (FROM {ENRICHED} JOIN ({HOLDOUT_SPLIT}) USING (sk_id_curr, target)),
    numbers AS {unpivot_sql("labelled", [*_APPLICATION_NUMERIC_COLUMNS, *HISTORY_COLUMNS, *RATIO_COLUMNS], "DOUBLE", _KEY_COLUMNS)},
    texts AS {unpivot_sql("labelled", _CATEGORICAL_COLUMNS, "VARCHAR", _KEY_COLUMNS)},
    sparsity AS (
        SELECT feature, count(*) AS train_rows, count(*) FILTER (missing) AS n_nulls,
            n_nulls / train_rows AS null_share, null_share > 0.5 AND feature NOT LIKE 'ext_source%' AS dropped
        FROM (SELECT feature, split, value ISNULL AS missing FROM numbers
              UNION ALL SELECT feature, split, value ISNULL FROM texts)
        WHERE split = 'train' GROUP BY feature),
    kept AS (SELECT feature FROM sparsity WHERE NOT dropped),
    codes AS (
        SELECT feature, value AS category, (row_number() OVER (PARTITION BY feature ORDER BY value) - 1)::INT AS code,
            row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) = 1 AS is_mode
        FROM texts JOIN kept USING (feature) WHERE split = 'train' AND value NOTNULL GROUP BY feature, value),
    fills AS (
        SELECT feature, CASE WHEN feature IN {HISTORY_COLUMNS} THEN 'history' ELSE 'number' END AS kind,
            CASE WHEN kind = 'history' THEN 0 ELSE median(value) END AS fill_number,
            NULL::VARCHAR AS fill_text, fill_number AS neutral_value
        FROM numbers JOIN kept USING (feature) WHERE split = 'train' GROUP BY feature
        UNION ALL SELECT feature, 'text', NULL, category, code FROM codes WHERE is_mode),
    coded AS (
        SELECT {_KEY_COLUMNS}, feature, category, coalesce(code, -1) AS code
        FROM (SELECT *, coalesce(value, fill_text) AS category FROM texts JOIN fills USING (feature))
        LEFT JOIN codes USING (feature, category)),
    base AS (
        SELECT {_KEY_COLUMNS}, feature, coalesce(value, fill_number) AS value, false AS is_text
        FROM numbers JOIN fills USING (feature)
        UNION ALL SELECT {_KEY_COLUMNS}, feature, code, true FROM coded)"""

SPARSE_FEATURES = f"{PREPROCESSING_CTES} SELECT * FROM sparsity"

FILL_VALUES = f"{PREPROCESSING_CTES} SELECT * FROM fills"

CATEGORY_CODES = f"""{PREPROCESSING_CTES}
    SELECT feature, category, code,
        count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'holdout') AS holdout_rows
    FROM coded GROUP BY ALL"""

BUILD_ABT = f"""{PREPROCESSING_CTES}
    SELECT {_KEY_COLUMNS}, {", ".join(f"cell[{name!r}] AS {name}" for name in BASE_TABLE_NAMED_COLUMNS[3:])},
        [cell[name]::BIGINT FOR name IN {_CATEGORICAL_COLUMNS}] AS other_codes,
        [cell[name] FOR name IN {[name for name in _APPLICATION_NUMERIC_COLUMNS if name not in BASE_TABLE_NAMED_COLUMNS]}] AS other_doubles
    FROM (SELECT {_KEY_COLUMNS}, map_from_entries(list((feature, value))) AS cell FROM base GROUP BY ALL)"""
