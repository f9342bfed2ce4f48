"""Queries that score and explain new applications with the stored model."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions import sql
from riskloom.models import actions, explain, release
from riskloom.operators import frames, history
from riskloom.operators.preprocessing import Preprocessing
from riskloom.plans import releases, serving
from riskloom.plans.serving import SUBMISSION_KEYS
from riskloom.queries import inputs
from riskloom.schemas import CLIENT_ID, HISTORY_FEEDS, TABLE_SCHEMAS
from riskloom.sources.lake import Lake
from riskloom.sources.tables import get_table_path


def _load_repartitioned_submissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return frames.repartition_if_small(inputs.load_submissions(spark, sf_dir))


def model_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the served model's preprocessed input value for each submission and feature."""
    features_by_number = inputs.load_served_features(spark, sf_dir)
    preprocessing = Preprocessing(list(features_by_number.values()))
    inputs_df = release.prepare_model_inputs(
        inputs.load_submissions(spark, sf_dir),
        preprocessing,
        ["submission_id"],
        mark_fills=True,
    )
    exploded_df = inputs_df.selectExpr(
        "submission_id",
        "was_filled",
        "posexplode_outer(inputs) AS (place, input_value)",
    )
    return exploded_df.selectExpr(
        "submission_id",
        f"{sql.string_array(preprocessing.names)}[place] AS feature",
        f"{sql.array(map(str, features_by_number), 'int')}[place] AS feature_no",
        "input_value",
        "was_filled[place] AS was_filled",
    )


def score_applications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the probability of default and the decision for each new application."""
    served_release = inputs.load_served_release(spark, sf_dir)
    return serving.score_location(
        Lake.scratch(spark), served_release, get_table_path(sf_dir, "new_applications")
    )


def score_with_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score new applications with credit history features and flag the decisions that change as a result."""
    served_release = inputs.load_served_release(spark, sf_dir)
    history_df = history.history_features(
        *inputs.load_cleaned_sources(spark, sf_dir, HISTORY_FEEDS).values()
    )
    return serving.compare_with_history(
        inputs.load_submissions(spark, sf_dir), history_df, served_release
    )


def rollback_model_release(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish all stored releases, roll back to the previous one, and count the decision changes."""
    lake = Lake.scratch(spark)
    for stored_release in inputs.load_all_releases(spark, sf_dir):
        releases.publish(lake, stored_release)
    original_release = releases.served(lake)
    releases.roll_back(lake)
    return serving.summarize_decision_changes(
        inputs.load_submissions(spark, sf_dir), original_release, releases.served(lake)
    )


def route_decisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Queue every new application for review or approval, and report each queue's daily load."""
    served_release = inputs.load_served_release(spark, sf_dir)
    return serving.summarize_queue_load(
        serving.route_submissions(
            Lake.scratch(spark), inputs.load_submissions(spark, sf_dir), served_release
        )
    )


def shap_contributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact SHAP values, in log-odds, for each new application and feature."""
    served_release = inputs.load_served_release(spark, sf_dir)
    shap_df = explain.with_shapley_values(
        served_release.inputs(
            _load_repartitioned_submissions(spark, sf_dir), ["submission_id"]
        ),
        served_release,
    )
    exploded_df = shap_df.selectExpr(
        "submission_id",
        "base_value",
        "posexplode_outer(contributions) AS (place, contribution)",
    )
    feature_expr = (
        f"{sql.string_array(served_release.preprocessing.names)}[place] AS feature"
    )
    return exploded_df.selectExpr(
        "submission_id", feature_expr, "contribution", "base_value"
    )


def occlusion_contributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the eight features that most change each new application's score when set to their neutral value."""
    served_release = inputs.load_served_release(spark, sf_dir)
    occlusion_df = explain.with_occlusion(
        served_release.inputs(
            _load_repartitioned_submissions(spark, sf_dir), ["submission_id"]
        ),
        served_release,
    )
    explained_df = explain.with_factors(
        occlusion_df, served_release, explain.TOP_FACTORS
    )
    return explained_df.selectExpr("submission_id", "inline(factors)").drop("factor")


def explain_applications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each new application's top eight factors among its submitted fields and financial ratios."""
    served_release = inputs.load_served_release(spark, sf_dir)
    submissions_path = get_table_path(sf_dir, "new_applications")
    factor_columns = [*TABLE_SCHEMAS["new_applications"], *history.RATIOS]
    explained_df = serving.explain_location(
        Lake.scratch(spark), served_release, submissions_path, only_cols=factor_columns
    )
    return explained_df.selectExpr("*", "inline(factors)").select(
        "submission_id",
        "factor_rank",
        CLIENT_ID,
        "probability",
        "decision",
        "feature",
        "factor",
        "contribution",
        "effect",
    )


def preapproved_limit_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an affordable pre-approved credit limit for each client whose latest application the model approves."""
    return actions.compute_limit_offers(
        inputs.load_submissions(spark, sf_dir),
        inputs.load_served_release(spark, sf_dir),
    )


def decision_justifications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each new application's decision with a text explanation of its top factors."""
    return actions.explain_decisions(
        _load_repartitioned_submissions(spark, sf_dir),
        inputs.load_served_release(spark, sf_dir),
        SUBMISSION_KEYS,
    )
