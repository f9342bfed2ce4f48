"""Model explainability: per-application feature contributions and global feature importance."""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.errors import UnusableInput
from riskloom.functions import numbers, sql
from riskloom.models.batches import apply_batch_udf, top_k_indices
from riskloom.models.release import Release
from riskloom.models.trees import ROUNDING_TOLERANCE, Ensemble
from riskloom.operators import frames, metrics, ordering, sampling
from riskloom.operators.association import pearson
from riskloom.operators.frames import with_columns, summarize
from riskloom.operators.preprocessing import Feature, input_array_sql
from riskloom.schemas import CLIENT_ID, TARGET
from riskloom.sources.scratch import materialize
from riskloom.wording import HISTORY_DISPLAY_NAME, DECREASES_RISK, INCREASES_RISK

TOP_FACTORS = 8

_CLIENTS_PER_TASK = 250_000


def caption(feature: Feature) -> str:
    """Return the feature's display name, deriving it from the column name if the release has none."""
    prefix, _, suffix = feature.name.partition("_")
    if feature.caption:
        return feature.caption
    if prefix in ("bureau", "prev"):
        return f"{HISTORY_DISPLAY_NAME} ({suffix.replace('_', ' ')})"
    return " ".join(word[:1].upper() + word[1:] for word in feature.name.split("_"))


def _with_tree_shap(df: DataFrame, ensemble: Ensemble) -> DataFrame:
    contributions = apply_batch_udf(ensemble.shapley_values, "inputs", per_feature=True)
    return df.withColumns(
        {"contributions": contributions, "base_value": F.lit(ensemble.base_value())}
    )


def with_shapley_values(df: DataFrame, release: Release) -> DataFrame:
    """Add the SHAP ``contributions`` array and ``base_value``, which together sum to the margin."""
    ensemble = release.model.ensemble(df.sparkSession)
    if ensemble is None:
        raise UnusableInput(
            f"Shapley values need trees, which a {release.model_name} lacks"
        )
    return _with_tree_shap(df, ensemble)


def with_occlusion(df: DataFrame, release: Release) -> DataFrame:
    """Add ``probability`` and ``contributions``: the probability drop when each input is set to its neutral value."""
    neutral_inputs = input_array_sql(
        sql.double(feature.neutral) for feature in release.preprocessing.features
    )
    scored_df = release.model.with_substitutions(df, neutral_inputs)
    return with_columns(
        scored_df, contributions="transform(substituted, other -> probability - other)"
    ).drop("substituted")


def with_contributions(df: DataFrame, release: Release) -> DataFrame:
    """Add ``probability``, ``contributions`` and the attribution ``method``.

    Tree models of any size use 'shapley' and also get a ``base_value``. Other models use 'occlusion'.
    """
    ensemble = release.model.ensemble(df.sparkSession)
    if ensemble is None:
        return with_columns(with_occlusion(df, release), method="'occlusion'")
    return with_columns(
        _with_tree_shap(release.model.with_probability(df), ensemble),
        method="'shapley'",
    )


def with_factors(
    df: DataFrame,
    release: Release,
    top_k: int,
    feature_subset: Collection[str] | None = None,
) -> DataFrame:
    """Replace ``contributions`` with the ``top_k`` ``factors``, ordered by absolute value, then feature name.

    Sorting happens within each row, so no shuffle is needed.
    """
    preprocessing = release.preprocessing
    indices = [
        preprocessing.names.index(name)
        for name in sorted(preprocessing.names)
        if feature_subset is None or name in feature_subset
    ]
    factors_expr = f"""transform(contributions, (strong, rank) -> struct(
        rank + 1 AS factor_rank,
        {sql.string_array(preprocessing.names)}[strong.place] AS feature,
        {sql.string_array(map(caption, preprocessing.features))}[strong.place] AS factor,
        strong.value AS contribution,
        IF(strong.value > 0, '{INCREASES_RISK}', '{DECREASES_RISK}') AS effect))"""
    top_k_df = df.withColumn(
        "contributions", top_k_indices("contributions", indices, top_k)
    )
    return frames.with_expensive_columns(top_k_df, factors=factors_expr).drop(
        "contributions"
    )


def build_factor_chart_data(
    factors_df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per factor, with ``bar_length`` as its magnitude relative to the application's top factor."""
    exploded_df = factors_df.selectExpr(
        *keep_cols, "abs(get(factors, 0).contribution) AS strongest", "inline(factors)"
    )
    return with_columns(
        exploded_df, bar_length=numbers.divide_or_zero("abs(contribution)", "strongest")
    ).drop("strongest")


def contribution_summary(contributions_df: DataFrame, release: Release) -> DataFrame:
    """Summarize each feature's contributions: mean absolute value, range and correlation with the input."""
    exploded_df = contributions_df.selectExpr(
        "inputs", "posexplode_outer(contributions) AS (feature_no, contribution)"
    )
    correlation = pearson("inputs[feature_no]", "contribution")
    summary_df = summarize(
        exploded_df,
        ["feature_no"],
        mean_abs_contribution="avg(abs(contribution))",
        min_contribution="min(contribution)",
        max_contribution="max(contribution)",
        value_correlation=f"IF(max(contribution) - min(contribution) > {ROUNDING_TOLERANCE}, {correlation}, NULL)",
    )
    return frames.with_feature_names(summary_df, release.preprocessing.names)


def contribution_points(
    contributions_df: DataFrame, release: Release, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per application and feature, with the feature's rank by mean absolute contribution.

    ``contributions_df`` is read twice, so callers should materialize it first.
    """
    feature_names = release.preprocessing.names
    importances = dict(
        contribution_summary(contributions_df, release)
        .select("feature", "mean_abs_contribution")
        .collect()
    )
    ranked_names = sorted(
        feature_names, key=lambda name: (-importances.get(name, 0), name)
    )
    ranks_expr = sql.array(
        (str(ranked_names.index(name) + 1) for name in feature_names), "int"
    )
    return contributions_df.selectExpr(
        "*", "posexplode_outer(contributions) AS (place, contribution)"
    ).selectExpr(
        CLIENT_ID,
        f"{sql.string_array(feature_names)}[place] AS feature",
        "inputs[place] AS input_value",
        "contribution",
        *keep_cols,
        f"{ranks_expr}[place] AS importance_rank",
    )


def with_permuted_inputs(
    df: DataFrame, repeats: int, seed: int = sampling.SEED
) -> DataFrame:
    """Return each row once per ``repeat``, with ``donor`` inputs drawn from a uniform permutation of the rows.

    Each repeat sorts the rows by a different hash, and repeat 0 defines the donor order. Rows are paired
    with the donor at the same position. Positions are computed on ids only, without the wide input arrays.
    """
    repeated_df = df.selectExpr(
        CLIENT_ID, f"explode(sequence(0, {repeats})) AS repeat", "1L AS place"
    )
    repeated_df = with_columns(
        repeated_df, lot=f"xxhash64({seed}, repeat, {CLIENT_ID})"
    )
    ranked_df = ordering.with_running_totals(
        repeated_df, ["repeat"], ["lot", CLIENT_ID], ["place"]
    )
    donor_id_expr = (
        f"max(IF(repeat = 0, {CLIENT_ID}, NULL)) OVER (PARTITION BY place_so_far)"
    )
    pairs_df = ranked_df.selectExpr(
        CLIENT_ID, "repeat", f"{donor_id_expr} AS donor_id"
    ).filter("repeat > 0")
    donors_df = df.selectExpr(f"{CLIENT_ID} AS donor_id", "inputs AS donor")
    # Downstream work is far heavier than the data size suggests, so Spark must not coalesce these partitions.
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(shuffle_partitions, math.ceil(df.count() / _CLIENTS_PER_TASK))

    def shuffle_hash_join(
        left_df: DataFrame, right_df: DataFrame, join_key: str
    ) -> DataFrame:
        # Spark estimates an array's size as a single element, so it would broadcast the inputs of millions of clients.
        return left_df.repartition(n_partitions, join_key).join(
            right_df.repartition(n_partitions, join_key).hint("shuffle_hash"),
            join_key,
            "left",
        )

    return shuffle_hash_join(
        shuffle_hash_join(pairs_df, donors_df, "donor_id").drop("donor_id"),
        df,
        CLIENT_ID,
    )


def permutation_importance(
    labelled_inputs: DataFrame,
    release: Release,
    repeats: int = 5,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Compute the AUC drop for each feature when its values are permuted across all clients.

    All features and repeats are scored in one pass. Sorting hundreds of scores per client would cost
    far more than that pass, so the drops are computed from bin counts, with an error provably below a
    fifth of the AUC's sampling error. The unpermuted probability is binned as an extra feature, so a
    feature with no effect has a drop of exactly 0. ``baseline_auc`` is exact.
    """
    feature_names = release.preprocessing.names
    baseline_df = materialize(release.model.with_probability(labelled_inputs))
    baseline = metrics.separation(baseline_df).first()
    if baseline.auc is None:
        schema = (
            "feature string, baseline_auc double, mean_drop double, std_drop double"
        )
        return frames.create_literal_df(
            baseline_df.sparkSession,
            ((name, None, None, None) for name in feature_names),
            schema,
        )

    scored_df = release.model.with_substitutions(
        with_permuted_inputs(baseline_df.drop("probability"), repeats, seed), "donor"
    )
    explode_expr = "posexplode_outer(array_append(substituted, probability)) AS (feature_no, probability)"
    variants_df = with_columns(
        scored_df.selectExpr(TARGET, "repeat", explode_expr),
        variant=f"feature_no * {repeats} + repeat - 1",
    )
    auc_tolerance = 0.1 / math.sqrt(
        min(baseline.n_defaults, baseline.n_rows - baseline.n_defaults)
    )
    auc_df = metrics.compute_binned_auc_ks(
        variants_df,
        "variant",
        auc_tolerance,
        ks_error=1,
        n_bins=max(math.ceil(2 / auc_tolerance), 1024),
    )
    auc_df = with_columns(auc_df, feature_no=f"int(variant DIV {repeats})")
    is_baseline = f"feature_no = {len(feature_names)}"
    importance_df = summarize(
        with_columns(
            auc_df, fall=f"max(IF({is_baseline}, auc, NULL)) OVER () - auc"
        ).filter(f"NOT {is_baseline}"),
        ["feature_no"],
        baseline_auc=sql.double(baseline.auc),
        mean_drop="avg(fall)",
        std_drop="stddev_pop(fall)",
    )
    return frames.with_feature_names(importance_df, feature_names)
