"""DuckDB reference SQL for the streaming queries, whose final output matches a batch run over all rows."""

from riskloom.queries.features_sql import BUREAU_FEATURES
from riskloom.queries.ingestion_sql import landed_records
from riskloom.queries.inputs_sql import (
    CLEANED_FEEDS,
    SERVED_RELEASE_DT,
    pack_columns_sql,
    decision_sql,
)
from riskloom.queries.scoring_sql import SCORED_SUBMISSIONS
from riskloom.queries.service_sql import REQUESTS, VALIDATE_API_REQUESTS
from riskloom.queries.shapes import NAMED_COLUMNS

_DELIVERY_COUNTS = (
    "(SELECT sk_id_curr, count(*) AS deliveries FROM applications GROUP BY sk_id_curr)"
)

STREAM_INGEST_DROPS = f"SELECT * FROM {landed_records('previous_applications')}"

STREAM_CLEAN_APPLICATIONS = pack_columns_sql(
    f"{CLEANED_FEEDS['applications']} JOIN {_DELIVERY_COUNTS} USING (sk_id_curr)",
    ["dt", *NAMED_COLUMNS, "deliveries"],
)

STREAM_BUREAU_FEATURES = BUREAU_FEATURES

STREAM_SCORE_APPLICATIONS = f"""
    SELECT submission_id, sk_id_curr, received_at::DATE AS received_day, {SERVED_RELEASE_DT} AS release_dt,
        probability, {decision_sql()} AS decision
    FROM {SCORED_SUBMISSIONS}"""

STREAM_REQUEST_HEALTH = f"""
    SELECT received_at::DATE AS received_day, endpoint, count(*) AS n_requests,
        count(*) FILTER (NOT is_valid) AS n_invalid, n_invalid / n_requests AS error_rate,
        coalesce(sum(n_items) FILTER (is_valid), 0)::BIGINT AS n_items
    FROM {REQUESTS} JOIN ({VALIDATE_API_REQUESTS}) USING (request_id) GROUP BY 1, 2"""
