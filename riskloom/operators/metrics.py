"""Metrics for how well scores separate defaults (``target`` 1) from non-defaults (``target`` 0)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.functions.numbers import exact_product, divide_or_zero
from riskloom.operators.frames import with_columns, create_literal_df, summarize, union
from riskloom.operators.ordering import with_running_totals
from riskloom.sources.scratch import materialize

THRESHOLD = 0.5

_PAIR_COUNT = "(double(max(bad_total)) * max(good_total))"
_KS_NUMERATOR = f"({exact_product('bad_so_far', 'good_total')} - {exact_product('good_so_far', 'bad_total')})"

# Aggregates over per-score counts with running totals. Pair counts use exact integer arithmetic,
# so the metrics do not depend on summation order.
_AUC_KS_AGGREGATES = {
    "n_rows": "coalesce(sum(bad + good), 0)",
    "n_defaults": "coalesce(sum(bad), 0)",
    "auc": f"try_divide(double(sum({exact_product('good', '2 * bad_so_far - bad')})), 2 * {_PAIR_COUNT})",
    "ks": f"try_divide(double(max({_KS_NUMERATOR})), {_PAIR_COUNT})",
}


def _levels(scored: DataFrame, score: str, by: Sequence[str]) -> DataFrame:
    """Count defaults and non-defaults per distinct score. Ties are aggregated before the shuffle."""
    outcomes = scored.selectExpr(*by, f"{score} AS score", "target")
    return summarize(
        outcomes,
        [*by, "score"],
        bad="count_if(target = 1)",
        good="count_if(target = 0)",
    )


def separation(
    scored: DataFrame, score: str = "probability", by: Sequence[str] = (), **more: str
) -> DataFrame:
    """Compute exact ``auc``, ``ks`` and ``ks_threshold`` per group, with ``n_rows`` and ``n_defaults``.

    Tied pairs count as 0.5. The three metrics are null if either class is missing. ``more`` defines
    additional aggregates over the distinct ``score`` values and their ``bad`` and ``good`` counts.
    """
    cumulative = with_running_totals(
        _levels(scored, score, by), by, [F.desc("score")], ["bad", "good"]
    )
    ks_threshold = (
        f"IF({_PAIR_COUNT} > 0, max(struct({_KS_NUMERATOR}, score)).score, NULL)"
    )
    return summarize(
        cumulative, by, **_AUC_KS_AGGREGATES, ks_threshold=ks_threshold, **more
    )


def compute_binned_auc_ks(
    scored: DataFrame,
    by: str,
    auc_error: float = 0.002,
    ks_error: float = 0.005,
    n_bins: int = 4096,
) -> DataFrame:
    """Approximate ``auc`` and ``ks`` for a few groups within the given tolerances, shuffling only bin counts.

    Binning loses the ordering within each bin, but the bin counts bound the resulting error. Groups whose
    probabilities are so concentrated that a bound exceeds its tolerance fall back to the exact computation.
    """
    bins = summarize(
        with_columns(scored, bin=f"floor(probability * {n_bins})"),
        [by, "bin"],
        bad="count_if(target = 1)",
        good="count_if(target = 0)",
        mass="sum(probability)",
        mixed="min(probability) < max(probability)",
    )
    bins = bins.selectExpr(
        "*",
        *(
            f"sum({name}) OVER (PARTITION BY {by} ORDER BY bin DESC) AS {name}_so_far"
            for name in ("bad", "good")
        ),
        *(
            f"sum({name}) OVER (PARTITION BY {by}) AS {name}_total"
            for name in ("bad", "good")
        ),
    )
    auc_bound = f"try_divide(sum(IF(mixed, double(bad) * good, 0)), 2 * {_PAIR_COUNT})"
    max_ks_numerator = (
        f"{_KS_NUMERATOR} + IF(mixed, {exact_product('good', 'bad_total')}, 0)"
    )
    ks_bound = f"try_divide(double(max({max_ks_numerator}) - max({_KS_NUMERATOR})), {_PAIR_COUNT})"
    needs_exact = f"coalesce({auc_bound} > {sql.double(auc_error)} OR {ks_bound} > {sql.double(ks_error)}, false)"
    mean = "try_divide(sum(mass), sum(bad + good))"
    estimates = materialize(
        summarize(
            bins, [by], **_AUC_KS_AGGREGATES, probability_mean=mean, unsure=needs_exact
        )
    )
    within_tolerance = estimates.filter("NOT unsure").drop("unsure")
    fallback_groups = [row[by] for row in estimates.filter("unsure").collect()]
    if not fallback_groups:
        return within_tolerance
    mean = "sum(score * (bad + good)) / sum(bad + good)"
    exact_metrics = separation(
        scored.filter(F.col(by).isin(fallback_groups)), by=[by], probability_mean=mean
    )
    return within_tolerance.unionByName(exact_metrics.drop("ks_threshold"))


def roc_points(scored: DataFrame, score: str = "probability") -> DataFrame:
    """Return the ROC and KS curve points: the origin, then one per distinct score in descending order."""
    score_counts = with_columns(_levels(scored, score, []), point="1L")
    origin = create_literal_df(
        scored.sparkSession, [(0, 0, 0)], "bad bigint, good bigint, point bigint"
    )
    points = with_running_totals(
        union([score_counts, origin]),
        [],
        [F.desc_nulls_first("score")],
        ["bad", "good", "point"],
    )
    return points.selectExpr(
        "point_so_far AS point_no",
        "score AS threshold",
        "bad_so_far AS true_positives",
        "good_so_far AS false_positives",
        "try_divide(bad_so_far, bad_total) AS tpr",
        "try_divide(good_so_far, good_total) AS fpr",
    )


def confusion(scored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Compute the confusion matrix and classification metrics at a threshold, with an approve-all baseline."""
    is_flagged = f"(probability >= {sql.double(threshold)})"
    counts = summarize(
        scored,
        [],
        tn=f"count_if(NOT {is_flagged} AND target = 0)",
        fp=f"count_if({is_flagged} AND target = 0)",
        fn=f"count_if(NOT {is_flagged} AND target = 1)",
        tp=f"count_if({is_flagged} AND target = 1)",
    )
    return with_columns(
        counts,
        accuracy=divide_or_zero("tp + tn", "tn + fp + fn + tp"),
        precision_default=divide_or_zero("tp", "tp + fp"),
        recall_default=divide_or_zero("tp", "tp + fn"),
        f1_default=divide_or_zero("2 * tp", "2 * tp + fp + fn"),
        approve_all_accuracy=divide_or_zero("tn + fp", "tn + fp + fn + tp"),
    )


def threshold_sweep(scored: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Compute recall, precision, F1 and approval rate at each threshold in a single aggregation."""
    steps = (
        f"struct({step} AS step_no, {cutoff} AS threshold, count_if(probability >= {cutoff}) AS n_flagged,"
        f" count_if(probability >= {cutoff} AND target = 1) AS caught)"
        for step, cutoff in enumerate(map(sql.double, thresholds), start=1)
    )
    counts = summarize(
        scored,
        [],
        n="count(*)",
        n_defaults="count_if(target = 1)",
        steps=f"array({', '.join(steps)})",
    )
    return counts.selectExpr("n", "n_defaults", "inline(steps)").selectExpr(
        "step_no",
        "threshold",
        "n_flagged",
        f"{divide_or_zero('caught', 'n_defaults')} AS recall_default",
        f"{divide_or_zero('caught', 'n_flagged')} AS precision_default",
        f"{divide_or_zero('2 * caught', 'n_flagged + n_defaults')} AS f1_default",
        f"{divide_or_zero('n - n_flagged', 'n')} AS approval_rate",
    )
