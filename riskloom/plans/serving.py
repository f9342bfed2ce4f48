"""Batch scoring, explanation and routing of applications with a model release."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom import schemas
from riskloom.functions import numbers, sql
from riskloom.models import explain
from riskloom.models.release import Release, decision_expr, score_with_releases
from riskloom.operators import history, performance
from riskloom.operators.drift import RECEIVED_DAY_EXPR
from riskloom.operators.frames import (
    with_columns,
    require_columns,
    repartition_if_small,
    summarize,
)
from riskloom.operators.metrics import THRESHOLD
from riskloom.schemas import CLIENT_ID, TARGET
from riskloom.sources import tables
from riskloom.sources.lake import Lake
from riskloom.sources.scratch import materialize, stored
from riskloom.sources.upserts import KeyedTable, replace_by_key

SUBMISSION_KEYS = ("submission_id", CLIENT_ID)
QUEUES_PATH = "serving/queues"
ROUTES = ("manual_review", "auto_approve")


def read_submissions(
    spark: SparkSession, location: str, limit: int | None = None, first_id: int = 0
) -> DataFrame:
    """Read raw applications from Parquet or a ``.csv`` path, optionally only the first ``limit`` by ID.

    If the ``submission_id`` column is missing, generate increasing IDs from ``first_id``.
    If the client ID column is missing, add it as null.
    """
    if location.lower().endswith(".csv"):
        df = tables.read_csv(
            spark,
            location,
            {**schemas.APPLICATION_SCHEMA, **schemas.TABLE_SCHEMAS["new_applications"]},
        )
    else:
        df = tables.read_parquet(spark, location)
    if CLIENT_ID not in df.columns:
        df = with_columns(df, **{CLIENT_ID: "bigint(NULL)"})
    if "submission_id" not in df.columns:
        df = materialize(
            with_columns(
                df, submission_id=f"{first_id}L + monotonically_increasing_id()"
            )
        )
    return df if limit is None else df.orderBy("submission_id").limit(limit)


def score_location(
    lake: Lake,
    release: Release,
    location: str,
    threshold: float = THRESHOLD,
    limit: int | None = None,
) -> DataFrame:
    """Score the applications at ``location``, optionally only the first ``limit``, and publish the decisions."""
    submissions_df = read_submissions(lake.spark, location, limit)
    return publish_scores(
        lake, release.decide(submissions_df, SUBMISSION_KEYS, threshold)
    )


def publish_scores(lake: Lake, decisions_df: DataFrame) -> DataFrame:
    """Publish a batch of decisions as the latest scores and return the published rows."""
    return lake.table("serving/scores").publish(decisions_df)


def explain_location(
    lake: Lake,
    release: Release,
    location: str,
    top_n: int = explain.TOP_FACTORS,
    only_cols: Collection[str] | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Publish the score, decision and ``top_n`` strongest ``factors`` for each application at ``location``.

    ``only_cols`` filters the reported features without affecting their contributions.
    If it is None or empty, all features are eligible.
    """
    inputs_df = release.inputs(
        repartition_if_small(read_submissions(lake.spark, location)), SUBMISSION_KEYS
    )
    selected_features = (
        {name.strip().lower() for name in only_cols} if only_cols else None
    )
    explained_df = explain.with_factors(
        explain.with_contributions(inputs_df, release),
        release,
        top_n,
        selected_features,
    )
    decision_column = f"{decision_expr(threshold=sql.double(threshold))} AS decision"
    explanations_df = explained_df.selectExpr(
        *SUBMISSION_KEYS, "probability", decision_column, "method", "factors"
    )
    return lake.table("serving/application_explanations").publish(explanations_df)


def publish_risk_policy(
    lake: Lake, labelled_df: DataFrame, release: Release, risk_appetites: Sequence[int]
) -> DataFrame:
    """Publish the cutoff for each risk appetite (tolerated default percentage), tagged with the release month."""
    cutoffs_df = performance.compute_risk_appetite_cutoffs(
        release.score(labelled_df, [CLIENT_ID, TARGET]), risk_appetites
    )
    policy_df = with_columns(cutoffs_df, release_dt=sql.text(release.release_dt))
    return lake.table("serving/risk_policy").publish(policy_df, release.release_dt)


def compare_with_history(
    submissions_df: DataFrame, history_features_df: DataFrame, release: Release
) -> DataFrame:
    """Score each submission with and without its client's history features and flag changed decisions."""
    inputs_df = release.inputs(
        history.with_history(submissions_df, history_features_df, ["submission_id"]),
        [*SUBMISSION_KEYS, "has_history"],
    )
    masked_input_exprs = (
        (
            sql.double(feature.neutral)
            if feature.name in history.HISTORY_FEATURES
            else f"inputs[{index}]"
        )
        for index, feature in enumerate(release.preprocessing.features)
    )
    scored_df = release.model.with_probability(inputs_df)
    return release.model.with_probability(
        scored_df, sql.wide_array(masked_input_exprs, "double"), "probability_without"
    ).selectExpr(
        *SUBMISSION_KEYS,
        "has_history",
        "probability",
        f"{decision_expr()} AS decision",
        "probability_without",
        f"{decision_expr()} != {decision_expr('probability_without')} AS decision_changed",
    )


def summarize_decision_changes(
    submissions_df: DataFrame, release_before: Release, release_after: Release
) -> DataFrame:
    """Compute the submission count and mean probabilities for each pair of decisions from two releases."""
    scored_df = score_with_releases(
        submissions_df, [release_before, release_after], ["submission_id"]
    )
    return summarize(
        with_columns(
            scored_df,
            decision_before=decision_expr("probabilities[0]"),
            decision_after=decision_expr("probabilities[1]"),
        ),
        ["decision_before", "decision_after"],
        release_before=sql.text(release_before.release_dt),
        release_after=sql.text(release_after.release_dt),
        n_submissions="count(*)",
        probability_mean_before="avg(probabilities[0])",
        probability_mean_after="avg(probabilities[1])",
    )


def route_submissions(
    lake: Lake,
    submissions_df: DataFrame,
    release: Release,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Upsert submissions into the review or approval queue and return all queued rows with their ``route``.

    Existing submissions stay queued. A rerouted submission moves to its new queue in the same upsert.
    """
    require_columns(submissions_df, "received_at", "amt_credit")
    scored_df = release.score(
        with_columns(submissions_df, received_day=RECEIVED_DAY_EXPR),
        [*SUBMISSION_KEYS, "received_day", "amt_credit"],
    )
    routed_df = with_columns(
        scored_df,
        route=f"IF(probability >= {sql.double(threshold)}, {sql.string_literals(ROUTES)})",
    )
    KeyedTable(lake.table(QUEUES_PATH), "submission_id").upsert(
        stored(routed_df, "routed"), replace_by_key("submission_id")
    )
    return lake.table(QUEUES_PATH).read()


def summarize_queue_load(queued_df: DataFrame) -> DataFrame:
    """Compute the submission count, share of daily volume, total credit and mean probability per day and queue."""
    daily_load_df = summarize(
        queued_df,
        ["received_day", "route"],
        n_submissions="count(*)",
        credit_total=f"coalesce(sum({numbers.finite_or_null('amt_credit')}), 0)",
        probability_mean="avg(probability)",
    )
    day_share_expr = "n_submissions / sum(n_submissions) OVER (PARTITION BY received_day) AS day_share"
    return daily_load_df.selectExpr(
        "received_day",
        "route",
        "n_submissions",
        day_share_expr,
        "credit_total",
        "probability_mean",
    )
