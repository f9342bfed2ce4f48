"""DuckDB reference SQL for the cleaning queries."""

from riskloom.queries.inputs_sql import (
    CLEANED_FEEDS,
    pack_columns_sql,
    latest_records_sql,
    union_all_sql,
)
from riskloom.queries.shapes import NAMED_COLUMNS
from riskloom.schemas import PREVIOUS_APPLICATION_SCHEMA

_ANOMALY_CONDITIONS = {
    "applications": "days_employed = 365243",
    "bureau_credits": "amt_credit_sum_debt < 0",
    "previous_applications": "false",
}

CLEAN_APPLICATIONS = pack_columns_sql(
    CLEANED_FEEDS["applications"], ["dt", *NAMED_COLUMNS]
)

CLEAN_BUREAU = f"SELECT * FROM {CLEANED_FEEDS['bureau_credits']}"

CLEAN_PREVIOUS_APPLICATIONS = f"SELECT * FROM {CLEANED_FEEDS['previous_applications']}"

BACKFILL_SILVER_SNAPSHOTS = """
    SELECT snapshot_dt, count(*) AS n_clients,
        count(*) FILTER (first_dt = snapshot_dt) AS new_clients,
        count(*) FILTER (dt = snapshot_dt AND first_dt < snapshot_dt) AS resent_clients,
        count(*) FILTER (target = 1) AS n_defaults,
        coalesce(sum(amt_credit), 0) AS credit_total,
        avg(abs(nullif(days_employed, 365243))) AS employed_days_mean
    FROM (
        SELECT *, min(dt) OVER (PARTITION BY snapshot_dt, sk_id_curr) AS first_dt
        FROM applications JOIN (SELECT DISTINCT dt AS snapshot_dt FROM applications) ON dt <= snapshot_dt
        QUALIFY row_number() OVER (PARTITION BY snapshot_dt, sk_id_curr ORDER BY dt DESC, row_no DESC) = 1)
    GROUP BY snapshot_dt"""

CLEANING_AUDIT = union_all_sql(
    f"""SELECT '{feed}' AS source_table, rows_in, rows_in - versions AS exact_repeats,
        versions - rows_out AS superseded, rows_out, values_fixed, n_clients
    FROM (SELECT count(*) AS rows_in FROM {feed}),
        (SELECT count(*) AS versions FROM (SELECT DISTINCT * EXCLUDE (row_no, dt) FROM {feed})),
        (SELECT count(*) AS rows_out, count(*) FILTER ({condition}) AS values_fixed,
            count(DISTINCT sk_id_curr) AS n_clients FROM {latest_records_sql(feed)})"""
    for feed, condition in _ANOMALY_CONDITIONS.items()
)

DISTINCT_DROP_RECORDS = f"""
    SELECT *, count(*) OVER version AS deliveries, max(dt) OVER version AS last_dt
    FROM previous_applications
    WINDOW version AS (PARTITION BY {", ".join(PREVIOUS_APPLICATION_SCHEMA)})
    QUALIFY row_number() OVER (version ORDER BY dt, row_no) = 1"""
