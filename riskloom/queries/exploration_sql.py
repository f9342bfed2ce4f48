"""DuckDB reference SQL for the exploration queries."""

from riskloom.operators.history import HISTORY_FEATURES
from riskloom.plans.exploration import (
    AMOUNT_COLUMNS,
    MAIN_CATEGORICAL_COLUMNS,
    MAIN_NUMERIC_COLUMNS,
    DEMOGRAPHIC_COLUMNS,
    STATUS_COLUMNS,
)
from riskloom.plans.overview import KEY_HISTORY_FEATURES
from riskloom.queries.features_sql import ENRICHED, PREPROCESSING_CTES
from riskloom.queries.inputs_sql import (
    CLEANED_FEEDS,
    LABELLED,
    RATIO_COLUMNS,
    unpivot_sql,
    get_columns_of_type,
    union_all_sql,
)
from riskloom.schemas import FEED_SCHEMAS, HISTORY_FEEDS

_APPLICATIONS_WITH_AGE = (
    f"(SELECT *, days_birth / 365 AS age_years FROM {CLEANED_FEEDS['applications']})"
)
LABELLED_WITH_AGE = f"(FROM {_APPLICATIONS_WITH_AGE} WHERE target IN (0, 1))"
_LABELLED_ENRICHED = f"(FROM {ENRICHED} WHERE target IN (0, 1))"

_HISTORY = union_all_sql(
    f"SELECT '{feed}' AS source_table, sk_id_curr, {status_column} AS status FROM {CLEANED_FEEDS[feed]}"
    for feed, status_column in STATUS_COLUMNS.items()
)
_CLIENT_RECORD_COUNTS = (
    f"(SELECT source_table, sk_id_curr, count(*) AS n FROM ({_HISTORY}) GROUP BY ALL)"
)


def column_profiles_sql(sources: dict[str, str]) -> str:
    """Build SQL for the row, null and distinct counts and the range of every column in each feed's schema."""
    return union_all_sql(
        f"""SELECT '{feed}' AS source_table, feature AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
            count(*) - count(value) AS n_nulls, count(DISTINCT value) AS n_distinct,
            min({numeric_expr})::DOUBLE AS min_value, max({numeric_expr})::DOUBLE AS max_value
        FROM {unpivot_sql(source, get_columns_of_type(FEED_SCHEMAS[feed], data_type), data_type)} GROUP BY feature"""
        for feed, source in sources.items()
        for data_type, numeric_expr in (
            ("bigint", "value"),
            ("double", "value"),
            ("string", "NULL"),
        )
    )


def _correlation_sql(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


SILVER_DATA_DICTIONARY = rf"""
    WITH notes AS (
        SELECT line_no, column_name AS upper_name,
            CASE WHEN file_name LIKE 'application%' THEN 'applications'
                WHEN file_name = 'bureau.csv' THEN 'bureau_credits'
                WHEN file_name = 'previous_application.csv' THEN 'previous_applications' END AS described,
            array_to_string([chr(('0x' || two)::INT) FOR two IN regexp_extract_all(hex(description), '..')], '') AS raw,
            regexp_replace(replace(raw, chr(10), ' '), '^[\s\x85\xA0]+|[\s\x85\xA0]+$', '', 'g') AS note
        FROM column_notes
        QUALIFY row_number() OVER (PARTITION BY described, upper_name ORDER BY line_no DESC) = 1)
    SELECT source_table, column_name, data_type, n_rows, 100 * n_nulls / n_rows AS null_pct, n_distinct,
        min_value, max_value,
        coalesce(note, '-') AS description
    FROM ({column_profiles_sql(CLEANED_FEEDS)}) LEFT JOIN notes ON described = source_table AND upper_name = upper(column_name)"""

_CLIENT_COUNTS = union_all_sql(
    f"SELECT '{feed}' AS source_table, count(DISTINCT sk_id_curr) AS n_clients FROM {source}"
    for feed, source in CLEANED_FEEDS.items()
)

EXPLORATION_REPORT = f"""
    SELECT source_table, n_rows, count(*) AS n_columns,
        count(*) FILTER (data_type != 'string') AS numeric_columns,
        count(*) FILTER (data_type = 'string') AS text_columns, n_clients,
        count(*) FILTER (n_nulls > 0) AS columns_with_nulls,
        count(*) FILTER (n_nulls / n_rows > 0.5) AS columns_mostly_null,
        CASE WHEN source_table = 'applications' THEN (SELECT avg(target) FROM {LABELLED}) END AS default_rate
    FROM ({column_profiles_sql(CLEANED_FEEDS)}) JOIN ({_CLIENT_COUNTS}) USING (source_table) GROUP BY source_table, n_rows, n_clients"""

# The base table in long format, with each value tagged by its column block.
UNPIVOTED_BASE_TABLE = f"""{PREPROCESSING_CTES}
    SELECT *, CASE WHEN feature = 'sk_id_curr' THEN 'id' WHEN feature = 'target' THEN 'target'
        WHEN feature IN {tuple(RATIO_COLUMNS)} THEN 'ratio' WHEN starts_with(feature, 'bureau_') THEN 'bureau'
        WHEN starts_with(feature, 'prev_') THEN 'previous' ELSE 'application' END AS block
    FROM (FROM base UNION ALL BY NAME FROM {unpivot_sql("labelled", ["sk_id_curr", "target"], "DOUBLE", "sk_id_curr")})"""

ABT_OVERVIEW = f"""
    SELECT block, count(DISTINCT sk_id_curr) AS n_rows, count(DISTINCT feature) AS n_columns,
        0::BIGINT AS non_numeric_columns, count(*) - count(value) AS null_cells,
        count(*) FILTER (is_text AND value = -1) AS unseen_cells
    FROM ({UNPIVOTED_BASE_TABLE}) GROUP BY block"""

NULL_RANKING = f"""
    SELECT column_name, (row_number() OVER (ORDER BY n_nulls DESC, column_name))::INT AS null_rank, n_nulls,
        100 * n_nulls / n_rows AS null_pct, null_pct > 50 AS over_limit
    FROM ({column_profiles_sql({"applications": CLEANED_FEEDS["applications"]})}) WHERE n_nulls > 0 QUALIFY null_rank <= 20"""

DEFAULT_RATE_BY_AGE = f"""
    SELECT '(' || low || ', ' || (low + 10) || ']' AS age_band, count(target) AS n_rows,
        count(*) FILTER (target = 1) AS n_defaults, 100 * avg(target) AS default_pct
    FROM range(20, 70, 10) AS bands(low) LEFT JOIN {LABELLED_WITH_AGE} ON age_years > low AND age_years <= low + 10
    GROUP BY low"""

DEFAULT_RATE_BY_CATEGORY = f"""
    SELECT feature, value AS category, count(*) FILTER (target = 0) AS n_repaid,
        count(*) FILTER (target = 1) AS n_defaults, 100 * n_defaults / count(*) AS default_pct,
        (SELECT 100 * avg(target) FROM {LABELLED}) AS overall_pct,
        (row_number() OVER (PARTITION BY feature ORDER BY n_defaults / count(*) DESC, value))::INT AS risk_rank
    FROM {unpivot_sql(LABELLED, DEMOGRAPHIC_COLUMNS, "VARCHAR", "target")} WHERE value NOTNULL GROUP BY feature, value"""

AMOUNT_BOX_STATS = f"""
    SELECT feature, target, count(*) AS n_values, q1, q2, q3,
        least(min(value) FILTER (value >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low,
        greatest(max(value) FILTER (value <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high,
        count(*) FILTER (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_outliers
    FROM (
        SELECT *, quantile_cont(value, 0.25) OVER box AS q1, quantile_cont(value, 0.5) OVER box AS q2,
            quantile_cont(value, 0.75) OVER box AS q3
        FROM {unpivot_sql(LABELLED, AMOUNT_COLUMNS, "DOUBLE", "target")} WHERE value NOTNULL
        WINDOW box AS (PARTITION BY feature, target))
    GROUP BY feature, target, q1, q2, q3"""

CORRELATION_MATRIX = f"""
    WITH numbers AS {unpivot_sql(_APPLICATIONS_WITH_AGE, ["target", *MAIN_NUMERIC_COLUMNS], "DOUBLE", "sk_id_curr")}
    SELECT feature_a, feature_b, count(x) AS n_pairs, {_correlation_sql("x", "y")} AS correlation
    FROM (
        SELECT a.feature AS feature_a, b.feature AS feature_b,
            CASE WHEN b.value NOTNULL THEN a.value END AS x, CASE WHEN a.value NOTNULL THEN b.value END AS y
        FROM numbers a JOIN numbers b USING (sk_id_curr))
    GROUP BY ALL"""

ETA_SQUARED_RANKING = f"""
    SELECT *, (row_number() OVER (ORDER BY eta_squared DESC, feature))::INT AS strength_rank
    FROM (
        SELECT feature, count(value) AS n_values,
            CASE WHEN min(value) < max(value)
                THEN sum((class_mean - mean) ** 2) FILTER (value NOTNULL) / sum((value - mean) ** 2)
                ELSE 0 END AS eta_squared
        FROM (
            SELECT *, avg(value) OVER (PARTITION BY feature) AS mean,
                avg(value) OVER (PARTITION BY feature, target) AS class_mean
            FROM {unpivot_sql(LABELLED_WITH_AGE, MAIN_NUMERIC_COLUMNS, "DOUBLE", "target")})
        GROUP BY feature)"""

CRAMERS_V_RANKING = f"""
    WITH given AS (FROM {unpivot_sql(LABELLED, MAIN_CATEGORICAL_COLUMNS, "VARCHAR", "target")} WHERE value NOTNULL),
    crossed AS (
        SELECT *, row_total * column_total / n AS expected, abs(coalesce(observed, 0) - expected) AS miss
        FROM (SELECT feature, value, count(*) AS row_total FROM given GROUP BY ALL)
        JOIN (SELECT feature, target, count(*) AS column_total FROM given GROUP BY ALL) USING (feature)
        JOIN (SELECT feature, count(*) AS n, count(DISTINCT value) AS k FROM given GROUP BY ALL) USING (feature)
        LEFT JOIN (SELECT *, count(*) AS observed FROM given GROUP BY ALL) USING (feature, value, target)),
    tested AS (
        SELECT feature, coalesce(any_value(n), 0) AS n_values, coalesce(any_value(k), 0) AS n_categories,
            coalesce(sum(greatest(miss - CASE WHEN k = 2 THEN 0.5 ELSE 0 END, 0) ** 2 / expected), 0) AS chi_squared,
            sqrt(chi_squared / greatest(n_values, 1)) AS cramers_v
        FROM (SELECT unnest({list(MAIN_CATEGORICAL_COLUMNS)}) AS feature) LEFT JOIN crossed USING (feature) GROUP BY feature)
    SELECT *, (row_number() OVER (ORDER BY cramers_v DESC, feature))::INT AS strength_rank FROM tested"""

RECORDS_PER_CLIENT = f"""
    SELECT source_table, sum(n)::BIGINT AS n_records, count(sk_id_curr) AS n_clients,
        median(n::DOUBLE) FILTER (sk_id_curr NOTNULL) AS median_records,
        max(n) FILTER (sk_id_curr NOTNULL) AS max_records,
        first(sk_id_curr ORDER BY n DESC, sk_id_curr) FILTER (sk_id_curr NOTNULL) AS busiest_client
    FROM {_CLIENT_RECORD_COUNTS} GROUP BY source_table"""

RECORDS_PER_CLIENT_HISTOGRAM = f"""
    WITH counts AS (SELECT source_table, least(n, 20) AS n FROM {_CLIENT_RECORD_COUNTS} WHERE sk_id_curr NOTNULL),
    bins AS (
        SELECT source_table, bin_no::INT AS bin_no, low + bin_no * (high - low) * 0.05 AS bin_low,
            low + (bin_no + 1) * (high - low) * 0.05 AS bin_high
        FROM (SELECT source_table, CASE WHEN min(n) = max(n) THEN 0.5 ELSE 0 END AS room,
                min(n) - room AS low, max(n) + room AS high FROM counts GROUP BY source_table),
            (SELECT range::TINYINT AS bin_no FROM range(20)))
    SELECT source_table, bin_no, bin_low::DOUBLE AS bin_low, bin_high::DOUBLE AS bin_high,
        count(*) FILTER (n >= bins.bin_low AND (n < bins.bin_high OR bin_no = 19)) AS n_clients
    FROM bins JOIN counts USING (source_table) GROUP BY ALL"""

HISTORY_STATUS_SHARES = f"""
    SELECT source_table, status, count(*) AS n_records,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY source_table) AS share_pct,
        (row_number() OVER (PARTITION BY source_table ORDER BY count(*) DESC, status))::INT AS status_rank
    FROM ({_HISTORY}) WHERE status NOTNULL GROUP BY source_table, status"""

HISTORY_COVERAGE = union_all_sql(
    f"""SELECT '{feed}' AS source_table, count(*) AS n_applicants, count(*) FILTER (known) AS with_history,
        n_applicants - with_history AS without_history, with_history / nullif(n_applicants, 0) AS coverage
    FROM (SELECT sk_id_curr IN (SELECT sk_id_curr FROM {CLEANED_FEEDS[feed]}) AS known FROM {LABELLED})"""
    for feed in HISTORY_FEEDS
)

HISTORY_TARGET_CORRELATION = f"""
    SELECT *, (row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature))::INT AS strength_rank
    FROM (SELECT feature, {_correlation_sql("value", "target")} AS correlation
          FROM {unpivot_sql(_LABELLED_ENRICHED, HISTORY_FEATURES, "DOUBLE", "target")} GROUP BY feature)
    QUALIFY strength_rank <= 15"""

HISTORY_MEANS_BY_TARGET = f"""
    SELECT feature, target, count(*) AS n_rows, avg(value) AS mean_value
    FROM {unpivot_sql(_LABELLED_ENRICHED, KEY_HISTORY_FEATURES, "DOUBLE", "target")} GROUP BY ALL"""
