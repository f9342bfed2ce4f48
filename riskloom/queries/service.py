"""Queries over the scoring service's API request log."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import requests
from riskloom.plans import calls
from riskloom.queries import inputs
from riskloom.sources.lake import Lake
from riskloom.sources.tables import read_table


def validate_api_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the validation status, item count and error codes for each request."""
    validated_df = calls.validate_and_store_requests(
        Lake.scratch(spark), read_table(spark, sf_dir, "api_requests")
    )
    return validated_df.select("request_id", "is_valid", "n_items", "errors")


def translate_api_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the items of valid requests to raw application records."""
    validated_df = requests.validate(
        requests.deduplicate_requests(read_table(spark, sf_dir, "api_requests"))
    )
    return requests.to_applications(validated_df).drop("threshold", "top_n")


def score_api_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the score and decision for each item in the valid requests."""
    lake = Lake.scratch(spark)
    validated_df = calls.validate_and_store_requests(
        lake, read_table(spark, sf_dir, "api_requests")
    )
    return calls.process_scoring_requests(
        lake, validated_df, inputs.load_served_release(spark, sf_dir)
    )


def explain_api_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top factors, with display names, for each valid explanation request."""
    lake = Lake.scratch(spark)
    validated_df = calls.validate_and_store_requests(
        lake, read_table(spark, sf_dir, "api_requests").filter("endpoint = 'explain'")
    )
    responses_df = calls.process_explanation_requests(
        lake, validated_df, inputs.load_served_release(spark, sf_dir)
    )
    return responses_df.selectExpr(
        "request_id", "inline(factors)", "default_probability", "decision"
    )


def prediction_audit_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an audit log with the applicant, model inputs and response for each prediction."""
    lake = Lake.scratch(spark)
    release = inputs.load_served_release(spark, sf_dir)
    validated_df = calls.validate_and_store_requests(
        lake, read_table(spark, sf_dir, "api_requests")
    )
    return calls.log_predictions(
        lake,
        validated_df,
        calls.process_explanation_requests(lake, validated_df, release),
        release,
    )


def form_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top seven application-form factors, with bar lengths, for each single-applicant request."""
    requests_df = read_table(spark, sf_dir, "api_requests")
    return calls.get_top_form_factors(
        requests_df, inputs.load_served_release(spark, sf_dir)
    ).drop("factor")
