"""Model evaluation: release comparisons and detailed holdout reports."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import MismatchedRelease
from riskloom.functions import sql
from riskloom.models import candidates, explain
from riskloom.models.release import Release, score_with_releases
from riskloom.models.scorers import FittedModel
from riskloom.operators import frames, metrics, records, sampling
from riskloom.operators.ordering import rank_top_n
from riskloom.plans import gold, releases, reports
from riskloom.plans.silver import SilverTables
from riskloom.schemas import CLIENT_ID, TARGET
from riskloom.sources.lake import Lake
from riskloom.sources.scratch import stored

REPORT_NAME = "holdout_evaluation"
TOP_FEATURES = 15
SWEEP_THRESHOLDS = tuple(step / 10 for step in range(1, 10))
EXPLAIN_ROWS_PER_TASK = 40_000


def compare_releases(
    labelled_df: DataFrame, candidate_releases: Sequence[Release]
) -> DataFrame:
    """Compute the mean probability and approximate AUC and KS of each dated release on raw applications."""
    release_months = [release.release_dt for release in candidate_releases]
    scored_df = score_with_releases(
        labelled_df, candidate_releases, [CLIENT_ID, TARGET]
    )
    exploded_df = scored_df.selectExpr(
        TARGET, "posexplode_outer(probabilities) AS (release_no, probability)"
    )
    placeholder_df = labelled_df.sparkSession.range(
        0, len(candidate_releases), 1, 1
    ).selectExpr("int(id) AS release_no")
    return metrics.compute_binned_auc_ks(
        frames.union([exploded_df, placeholder_df]), "release_no"
    ).selectExpr(
        f"{sql.string_array(release_months)}[release_no] AS release_dt",
        "n_rows",
        "n_defaults",
        "probability_mean",
        "auc AS approx_auc",
        "ks AS approx_ks",
    )


def native_importance(
    spark: SparkSession, model: FittedModel | None, names: list[str], top: int = 20
) -> DataFrame:
    """Return the top features by the model's built-in importance, or no rows if there is no model."""
    importances = zip(names, candidates.importances(model)) if model else ()
    top_features = sorted(importances, key=lambda pair: (-pair[1], pair[0]))[:top]
    rows = ((rank, *pair) for rank, pair in enumerate(top_features, start=1))
    return frames.create_literal_df(
        spark, rows, "importance_rank int, feature string, importance double"
    )


def permutation_ranking(labelled_inputs_df: DataFrame, release: Release) -> DataFrame:
    """Rank features by permutation importance (mean drop in AUC)."""
    importance_df = explain.permutation_importance(labelled_inputs_df, release)
    return rank_top_n(importance_df, "mean_drop DESC, feature", "importance_rank")


def _rank_features(explained_df: DataFrame, release: Release) -> DataFrame:
    summary_df = explain.contribution_summary(explained_df, release)
    ranked_df = rank_top_n(
        summary_df,
        "mean_abs_contribution DESC, feature",
        "importance_rank",
        TOP_FEATURES,
    )
    return ranked_df.selectExpr(
        "feature", "importance_rank", "* EXCEPT (feature, importance_rank)"
    )


def rank_feature_contributions(inputs_df: DataFrame, release: Release) -> DataFrame:
    """Return the top features by mean absolute contribution, with the range and direction of their effect."""
    return _rank_features(explain.with_contributions(inputs_df, release), release)


def _compare_candidates(spark: SparkSession, training_metrics: Mapping) -> DataFrame:
    rows = (
        (name, result["cv_auc"], name == training_metrics["best_model"])
        for name, result in training_metrics["results"].items()
    )
    return frames.create_literal_df(
        spark, rows, "model string, cv_auc double, is_best boolean"
    )


def _build_explanation_tables(
    inputs_df: DataFrame, release: Release, training_metrics: Mapping | None
) -> tuple[DataFrame, dict]:
    """Return the contributions per client and feature, and builders for the related report tables."""
    n_partitions = frames.estimate_task_count(
        inputs_df.sparkSession, inputs_df.count(), EXPLAIN_ROWS_PER_TASK
    )
    explained_df = stored(
        explain.with_contributions(inputs_df.repartition(n_partitions), release),
        "contributions",
    )
    client_columns = [
        name
        for name in ("base_value", "probability", "method")
        if name in explained_df.columns
    ]
    contributions_df = explain.contribution_points(
        explained_df, release, client_columns
    )
    builders = {
        "contributions": partial(_rank_features, explained_df, release),
        "beeswarm": partial(
            contributions_df.where, f"importance_rank <= {TOP_FEATURES}"
        ),
    }
    if training_metrics and "results" in training_metrics:
        builders["candidate_comparison"] = partial(
            _compare_candidates, inputs_df.sparkSession, training_metrics
        )
    return contributions_df, builders


def explain_holdout(lake: Lake) -> DataFrame:
    """Return feature values and contributions for stored holdout clients the served release was not trained on.

    Rows for the top features are published to the evaluation report for its beeswarm plot.
    """
    release = releases.served(lake)
    base_table = gold.read(lake)
    if release.preprocessing.fit_id != base_table.preprocessing.fit_id:
        raise MismatchedRelease(
            "the served release was not trained on the latest base table"
        )
    inputs_df = candidates.as_inputs(
        release.unseen(base_table.holdout), release.preprocessing.names
    )
    contributions_df, builders = _build_explanation_tables(
        inputs_df, release, releases.served_metrics(lake)
    )
    reports.publish_tables(lake, REPORT_NAME, builders)
    return contributions_df


def evaluate_on_holdout(
    lake: Lake,
    silver_tables: SilverTables,
    release: Release,
    training_metrics: Mapping | None = None,
) -> dict[str, DataFrame]:
    """Publish the evaluation report for holdout applications and their history, and return its tables.

    The holdout is the labelled clients the release was not trained on, or the standard holdout split if
    the release does not record its training clients. Rows use the release's own preprocessing and are
    scored once for all tables. ``training_metrics`` holds the metrics published with the release.
    """
    applications = silver_tables["applications"]
    if release.trained_on is None:
        holdout_df = sampling.holdout_rows(sampling.with_split(applications))
    else:
        holdout_df = release.unseen(records.filter_labelled(applications))
    preprocessed_df = release.inputs(
        gold.build_enriched_applications({**silver_tables, "applications": holdout_df}),
        [CLIENT_ID, TARGET],
    )
    scored_df = stored(release.model.with_probability(preprocessed_df), "holdout")
    inputs_df = scored_df.drop("probability")
    builders = {
        "permutation_importance": partial(permutation_ranking, inputs_df, release),
        "separation": partial(metrics.separation, scored_df),
        "roc_curve": partial(metrics.roc_points, scored_df),
        "confusion_matrix": partial(metrics.confusion, scored_df),
        "threshold_sweep": partial(
            metrics.threshold_sweep, scored_df, SWEEP_THRESHOLDS
        ),
        **_build_explanation_tables(inputs_df, release, training_metrics)[1],
    }
    if isinstance(release.model, FittedModel):
        feature_names = release.preprocessing.names
        builders["native_importance"] = partial(
            native_importance, lake.spark, release.model, feature_names
        )
    return reports.publish_tables(lake, REPORT_NAME, builders)
