"""Evaluate model and decision policy performance against observed outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.operators import metrics, ordering, sampling
from riskloom.operators.frames import with_columns, create_literal_df, summarize, union
from riskloom.schemas import CLIENT_ID

RETRAIN_MARGIN = 0.05

_Z_95 = 1.959964


def with_cohort(applications: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add ``cohort_dt``, the month of the client's earliest record. Later corrections do not change it."""
    return applications.join(
        summarize(deliveries, [CLIENT_ID], cohort_dt="min(dt)"), CLIENT_ID
    )


def compute_cohort_metrics(
    scored: DataFrame, threshold: float = metrics.THRESHOLD
) -> DataFrame:
    """Compute AUC, KS, approval rate and the default rate of approved loans per cohort."""
    n_approved = f"sum(IF(score < {sql.double(threshold)}, bad + good, 0))"
    return metrics.separation(
        scored,
        by=["cohort_dt"],
        approval_rate=f"{n_approved} / sum(bad + good)",
        approved_default_rate=f"try_divide(sum(IF(score < {sql.double(threshold)}, bad, 0)), {n_approved})",
    ).drop("ks_threshold")


def evaluate_retrain_triggers(
    cohorts: DataFrame, margin: float = RETRAIN_MARGIN
) -> DataFrame:
    """Flag cohorts whose AUC or KS is more than ``margin`` below the mean of the earlier cohorts."""
    prior_window = (
        "OVER (ORDER BY cohort_dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    baselines = with_columns(
        cohorts,
        baseline_auc=f"avg(auc) {prior_window}",
        baseline_ks=f"avg(ks) {prior_window}",
    )
    retrain = f"coalesce(greatest(baseline_auc - auc, baseline_ks - ks) > {sql.double(margin)}, false) AS retrain"
    return baselines.selectExpr(
        "cohort_dt", "auc", "ks", "baseline_auc", "baseline_ks", retrain
    )


def run_cutoff_experiment(
    scored: DataFrame,
    control: float,
    variants: Sequence[float],
    seed: int = sampling.SEED,
) -> DataFrame:
    """Randomly assign clients to one arm per threshold and compare each arm with the control.

    Each rate difference is reported with the z-score of a pooled two-proportion test. Significance
    is tested at the 5% level, with no correction for multiple comparisons.
    """
    thresholds = [control, *variants]
    arm_index = f"int(bigint(conv(left({sampling.digest(f'{seed}:cutoff')}, 12), 16, 10)) % {len(thresholds)})"
    assigned = with_columns(
        scored,
        threshold=f"{sql.array(map(sql.double, thresholds), 'double')}[{arm_index}]",
    )
    counts = {
        "n_applicants": "count(*)",
        "n_approved": "count_if(probability < threshold)",
        "n_approved_defaults": "count_if(probability < threshold AND target = 1)",
    }
    arms = with_columns(
        summarize(assigned, ["threshold"], **counts),
        is_control=f"threshold = {sql.double(control)}",
    )
    arms = with_columns(
        arms,
        **{
            f"control_{name}": f"sum(IF(is_control, {name}, 0)) OVER ()"
            for name in counts
        },
    )

    def build_z_test_exprs(name: str, successes: str, trials: str) -> list[str]:
        rate_diff = f"(try_divide({successes}, {trials}) - try_divide(control_{successes}, control_{trials}))"
        pooled = f"try_divide({successes} + control_{successes}, {trials} + control_{trials})"
        std_error = f"sqrt({pooled} * (1 - {pooled}) * (try_divide(1, {trials}) + try_divide(1, control_{trials})))"
        z_score = f"IF(is_control, NULL, try_divide({rate_diff}, {std_error}))"
        return [
            f"try_divide({successes}, {trials}) AS {name}_rate",
            f"{rate_diff} AS {name}_change",
            f"{z_score} AS {name}_z",
            f"coalesce(abs({z_score}) > {_Z_95}, false) AS {name}_significant",
        ]

    return arms.selectExpr(
        "threshold",
        "is_control",
        *counts,
        *build_z_test_exprs("approval", "n_approved", "n_applicants"),
        *build_z_test_exprs("approved_default", "n_approved_defaults", "n_approved"),
    )


def compute_risk_appetite_cutoffs(
    scored: DataFrame, appetites: Sequence[int]
) -> DataFrame:
    """Find the highest cutoff for each risk appetite (maximum default percentage among approved loans).

    Probabilities below the cutoff are approved. Candidate cutoffs are the observed probabilities
    and 1. The result columns are null for an appetite that no cutoff satisfies.
    """
    spark = scored.sparkSession
    outcomes = union(
        [
            scored.select("probability", "target"),
            create_literal_df(spark, [[1]], "probability double"),
        ]
    )
    score_counts = summarize(
        outcomes, ["probability"], n="count(target)", bad="count_if(target = 1)"
    )
    totals = ordering.with_running_totals(
        score_counts, [], ["probability"], ["n", "bad"]
    )
    candidates = with_columns(
        totals, approved="n_so_far - n", defaults="bad_so_far - bad"
    ).filter("approved > 0")
    candidates = candidates.selectExpr(
        "*", f"explode({sql.array(map(str, appetites), 'int')}) AS appetite_pct"
    )
    feasible = candidates.filter(
        "100 * defaults <= appetite_pct * approved"
    ).selectExpr(
        "appetite_pct",
        """struct(probability AS cutoff, approved / n_total AS approval_rate,
            defaults / approved AS approved_default_rate) AS policy""",
    )
    appetites_df = create_literal_df(spark, zip(appetites), "appetite_pct int")
    return summarize(
        union([feasible, appetites_df]), ["appetite_pct"], policy="max(policy)"
    ).select("appetite_pct", "policy.*")


def get_matured_outcomes(outcome_reports: DataFrame) -> DataFrame:
    """Return ``submission_id`` and ``target`` for loans whose latest reported status is repaid or defaulted."""
    latest = summarize(
        outcome_reports,
        ["submission_id"],
        target="max_by(target, struct(reported_on, report_no))",
    )
    return latest.filter("submission_id IS NOT NULL AND target IN (0, 1)")


def backtest_policy(
    policy: DataFrame, scored: DataFrame, outcome_reports: DataFrame
) -> DataFrame:
    """Add backtest metrics for each cutoff in a small policy table, using later submissions and their outcomes."""
    cutoffs = {cutoff for (cutoff,) in policy.select("cutoff").dropna().collect()}
    outcomes = scored.join(
        get_matured_outcomes(outcome_reports), "submission_id", "left"
    )
    exploded = outcomes.selectExpr(
        "*", f"explode({sql.array(map(sql.double, cutoffs), 'double')}) AS cutoff"
    )
    results = summarize(
        exploded,
        ["cutoff"],
        later_approval_rate="count_if(probability < cutoff) / count(*)",
        later_matured="count(IF(probability < cutoff, target, NULL))",
        later_default_rate="avg(IF(probability < cutoff, target, NULL))",
    )
    backtested = policy.join(results, "cutoff", "left").select(
        *policy.columns, *results.columns[1:]
    )
    return with_columns(
        backtested, later_matured="IF(cutoff IS NULL, NULL, coalesce(later_matured, 0))"
    )
