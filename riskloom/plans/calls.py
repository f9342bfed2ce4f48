"""Batch processing of logged requests to the scoring service."""

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.models import explain
from riskloom.models.release import Release, decision_expr
from riskloom.operators import history, requests
from riskloom.operators.drift import RECEIVED_DAY_EXPR
from riskloom.operators.frames import with_columns
from riskloom.operators.metrics import THRESHOLD
from riskloom.schemas import CLIENT_ID
from riskloom.sources.lake import Lake
from riskloom.sources.scratch import stored
from riskloom.sources.upserts import KeyedTable, insert_if_absent

REQUESTS_PATH = "serving/requests"
AUDIT_LOG_PATH = "serving/audit_log"
VALIDATION_STATUSES = ("valid", "quarantine")
TOP_FORM_FACTORS = 7

_IS_EXPLAIN_REQUEST = "endpoint = 'explain'"
_RESPONSE_COLUMNS = (
    f"{CLIENT_ID} AS applicant_id",
    "probability AS default_probability",
    "bround(100 * probability, 2) AS default_probability_pct",
    "threshold",
    f"{decision_expr(threshold='threshold')} AS decision",
)


def validate_and_store_requests(lake: Lake, request_log: DataFrame) -> DataFrame:
    """Deduplicate and validate requests, write each in full to 'valid' or 'quarantine', and return them all."""
    validated_df = requests.validate(requests.deduplicate_requests(request_log))
    with_status_df = with_columns(
        validated_df,
        verdict=f"IF(is_valid, {sql.string_literals(VALIDATION_STATUSES)})",
    )
    return lake.table(REQUESTS_PATH).put_by(
        "verdict", with_status_df, replacing=VALIDATION_STATUSES
    )


def _prepare_request_items(validated_df: DataFrame, release: Release) -> DataFrame:
    """Return one row per item in the valid requests, with its model ``inputs``."""
    items_df = requests.to_applications(
        validated_df, keep=["endpoint", f"{RECEIVED_DAY_EXPR} AS received_day"]
    )
    items_df = with_columns(
        items_df, threshold=f"coalesce(threshold, {sql.double(THRESHOLD)})"
    )
    return release.inputs(
        items_df,
        [
            "request_id",
            "item_no",
            "endpoint",
            "received_day",
            CLIENT_ID,
            "threshold",
            "top_n",
        ],
    )


def _explain_items(items_df: DataFrame, release: Release) -> DataFrame:
    explained_df = explain.with_factors(
        explain.with_contributions(items_df, release), release, requests.MAX_TOP_N
    )
    return with_columns(
        explained_df,
        factors=f"slice(factors, 1, int(coalesce(top_n, {explain.TOP_FACTORS})))",
    )


def process_scoring_requests(
    lake: Lake, validated_df: DataFrame, release: Release
) -> DataFrame:
    """Score every item in the valid requests, apply each request's threshold, and publish the responses."""
    scored_df = release.model.with_probability(
        _prepare_request_items(validated_df, release)
    )
    return lake.table("serving/responses").publish(
        scored_df.selectExpr("request_id", "item_no", *_RESPONSE_COLUMNS)
    )


def process_explanation_requests(
    lake: Lake, validated_df: DataFrame, release: Release
) -> DataFrame:
    """Publish one response per valid 'explain' request: its applicant, score, decision and ordered ``factors``."""
    explained_df = _explain_items(
        _prepare_request_items(validated_df.filter(_IS_EXPLAIN_REQUEST), release),
        release,
    )
    return lake.table("serving/explanations").publish(
        explained_df.selectExpr("request_id", *_RESPONSE_COLUMNS, "method", "factors")
    )


def log_predictions(
    lake: Lake, validated_df: DataFrame, explanations_df: DataFrame, release: Release
) -> DataFrame:
    """Insert the predictions for valid requests into the audit log and return the full log.

    Each entry records the applicant, the model inputs, the response and any factors published in
    ``explanations_df``. Entries for requests that are already logged are left unchanged.
    """
    scored_df = release.model.with_probability(
        _prepare_request_items(validated_df, release)
    )
    audit_df = scored_df.join(
        explanations_df.select("request_id", "factors"), "request_id", "left"
    ).selectExpr(
        "request_id",
        "item_no",
        "endpoint",
        "received_day",
        f"{sql.text(release.release_dt)} AS release_dt",
        *_RESPONSE_COLUMNS,
        "inputs",
        "coalesce(factors.factor, array()) AS factors",
        "coalesce(factors.contribution, array()) AS contributions",
    )
    KeyedTable(lake.table(AUDIT_LOG_PATH), "request_id").upsert(
        stored(audit_df, "predictions"), insert_if_absent("request_id")
    )
    return lake.table(AUDIT_LOG_PATH).read()


def get_top_form_factors(
    request_log: DataFrame, release: Release, top_n: int = TOP_FORM_FACTORS
) -> DataFrame:
    """Return the top factors for each valid 'predict' request, limited to application form features."""
    validated_df = requests.validate(
        requests.deduplicate_requests(request_log.filter("endpoint = 'predict'"))
    )
    inputs_df = release.inputs(
        requests.to_applications(validated_df, "trunc"), ["request_id"]
    )
    form_features = {*requests.FORM_COLUMNS.values(), *history.RATIOS}
    explained_df = explain.with_factors(
        explain.with_contributions(inputs_df, release), release, top_n, form_features
    )
    return explain.build_factor_chart_data(explained_df, ["request_id"])
