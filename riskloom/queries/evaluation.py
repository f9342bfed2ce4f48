"""Queries that evaluate the stored model on the labelled applications."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import frames, metrics, performance
from riskloom.plans import evaluation, reports, serving
from riskloom.queries import inputs
from riskloom.schemas import CLIENT_ID, EXTERNAL_SCORES, TARGET
from riskloom.sources.lake import Lake
from riskloom.sources.tables import read_table

VARIANT_THRESHOLDS = (0.3, 0.4, 0.6, 0.7)
APPETITES = (2, 3, 4, 5)


def _score_labelled_applications(spark: SparkSession, sf_dir: str) -> DataFrame:
    return inputs.load_served_release(spark, sf_dir).score(
        inputs.load_labelled_applications(spark, sf_dir), [CLIENT_ID, TARGET]
    )


def evaluate_served_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the served release's exact AUC, KS statistic and KS threshold."""
    release = inputs.load_served_release(spark, sf_dir)
    metrics_row = metrics.separation(
        release.score(
            inputs.load_labelled_applications(spark, sf_dir), [CLIENT_ID, TARGET]
        )
    ).first()
    report = {"release_dt": release.release_dt, **metrics_row.asDict()}
    reports.publish_metrics(
        Lake.scratch(spark), "evaluation", report, release.release_dt
    )
    schema = "release_dt string, n_rows bigint, n_defaults bigint, auc double, ks double, ks_threshold double"
    return frames.create_literal_df(spark, [report.values()], schema)


def approx_auc_ks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate AUC and KS for every stored release without sorting the scores."""
    return evaluation.compare_releases(
        inputs.load_labelled_applications(spark, sf_dir),
        inputs.load_all_releases(spark, sf_dir),
    )


def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every point on the served release's ROC and KS curves."""
    return metrics.roc_points(_score_labelled_applications(spark, sf_dir))


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the served release's confusion matrix at the standard threshold."""
    return metrics.confusion(_score_labelled_applications(spark, sf_dir))


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute recall, precision, F1 and approval rate at nine thresholds."""
    return metrics.threshold_sweep(
        _score_labelled_applications(spark, sf_dir), evaluation.SWEEP_THRESHOLDS
    )


def cutoff_ab_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare approvals and subsequent defaults in an A/B test of four variant thresholds against the standard one."""
    return performance.run_cutoff_experiment(
        _score_labelled_applications(spark, sf_dir),
        metrics.THRESHOLD,
        VARIANT_THRESHOLDS,
    )


def risk_appetite_cutoffs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the highest cutoff within each of four default rate limits and backtest it on later submissions."""
    release = inputs.load_served_release(spark, sf_dir)
    labelled_df = inputs.load_labelled_applications(spark, sf_dir)
    policy_df = serving.publish_risk_policy(
        Lake.scratch(spark), labelled_df, release, APPETITES
    ).drop("release_dt")
    scored_submissions_df = release.score(
        inputs.load_submissions(spark, sf_dir), ["submission_id"]
    )
    return performance.backtest_policy(
        policy_df, scored_submissions_df, read_table(spark, sf_dir, "loan_outcomes")
    )


def external_score_power(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute AUC and KS for each external score on its own, as a baseline for models."""
    melted_df = frames.melt_with_weights(
        inputs.load_labelled_applications(spark, sf_dir),
        EXTERNAL_SCORES,
        "double",
        [TARGET],
    )
    metrics_df = metrics.separation(
        melted_df.filter("value IS NOT NULL OR n = 0"), "-value", ["feature_no"]
    )
    named_metrics_df = frames.with_feature_names(metrics_df, EXTERNAL_SCORES)
    return named_metrics_df.selectExpr(
        "feature", "n_rows AS n_values", "n_defaults", "auc", "ks"
    )


def permutation_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the served release's features by the drop in AUC when each is permuted."""
    release = inputs.load_served_release(spark, sf_dir)
    features_df = release.inputs(
        inputs.load_labelled_applications(spark, sf_dir), [CLIENT_ID, TARGET]
    )
    return evaluation.permutation_ranking(features_df, release)


def shap_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the served release's top 15 features by SHAP importance on labelled applicants, with effect direction."""
    release = inputs.load_served_release(spark, sf_dir)
    return evaluation.rank_feature_contributions(
        release.inputs(inputs.load_labelled_applications(spark, sf_dir), [CLIENT_ID]),
        release,
    )


def holdout_evaluation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the served release's full evaluation report on the holdout set with history features; return AUC and KS."""
    sources = inputs.load_cleaned_sources(spark, sf_dir)
    release = inputs.load_served_release(spark, sf_dir)
    return evaluation.evaluate_on_holdout(Lake.scratch(spark), sources, release)[
        "separation"
    ]
