"""Measures of association among features and between features and the target."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.operators import frames
from riskloom.operators.distributions import outcomes_by_category
from riskloom.operators.frames import with_columns, summarize
from riskloom.schemas import TARGET


def pearson(x: str, y: str) -> str:
    """Build a SQL aggregate for the Pearson correlation, which is null if either column is constant.

    Each row must have both values or neither. Spark's built-in ``corr`` is avoided because it raises
    an error or returns floating-point noise for a constant column.
    """
    coefficient = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    clamped = f"IF(abs({coefficient}) > 1, sign({coefficient}), {coefficient})"
    return f"IF(min({x}) < max({x}) AND min({y}) < max({y}), {clamped}, NULL)"


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of every ordered pair of columns, using rows where both are non-null."""
    index_pairs = combinations_with_replacement(range(len(columns)), 2)
    pairs_expr = f"inline(array({', '.join(f'struct({a} AS a, {b} AS b)' for a, b in index_pairs)}))"
    values_df = df.selectExpr(
        f"{sql.wide_array((f'double({name})' for name in columns), 'double')} AS numbers"
    )
    pairs_df = values_df.selectExpr("numbers", pairs_expr).selectExpr(
        "a", "b", "numbers[a] AS x", "numbers[b] AS y"
    )
    complete_df = frames.union(
        [
            pairs_df.filter("x IS NOT NULL AND y IS NOT NULL"),
            df.sparkSession.sql(f"SELECT {pairs_expr}"),
        ]
    )
    upper_triangle_df = summarize(
        complete_df, ["a", "b"], n_pairs="count(x)", correlation=pearson("x", "y")
    )
    return upper_triangle_df.selectExpr(
        "*", "explode(array_distinct(array(a, b))) AS first"
    ).selectExpr(
        f"{sql.string_array(columns)}[first] AS feature_a",
        f"{sql.string_array(columns)}[a + b - first] AS feature_b",
        "n_pairs",
        "IF(a = b, sign(correlation), correlation) AS correlation",
    )


def target_correlations(labelled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each feature's ``correlation`` with the target."""
    melted_df = with_columns(
        frames.melt_with_weights(labelled_df, columns, "double", [TARGET]),
        outcome=f"IF(value IS NULL, NULL, {TARGET})",
    )
    return frames.with_feature_names(
        summarize(melted_df, ["feature_no"], correlation=pearson("value", "outcome")),
        columns,
    )


def means_by_target(labelled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each feature's mean per target class (repaid or defaulted)."""
    melted_df = frames.melt(labelled_df, columns, "double", [TARGET])
    means_df = summarize(
        melted_df, ["feature_no", TARGET], n_rows="count(*)", mean_value="avg(value)"
    )
    return frames.with_feature_names(means_df, columns)


def eta_squared(labelled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the proportion of each feature's variance explained by the target.

    For a binary target this equals the squared correlation, so a single aggregation is enough.
    """
    melted_df = with_columns(
        frames.melt_with_weights(labelled_df, columns, "double", [TARGET]),
        outcome=f"IF(value IS NULL, NULL, {TARGET})",
    )
    eta_squared_expr = f"coalesce(pow({pearson('value', 'outcome')}, 2), 0D)"
    return frames.with_feature_names(
        summarize(
            melted_df,
            ["feature_no"],
            n_values="count(value)",
            eta_squared=eta_squared_expr,
        ),
        columns,
    )


def cramers_v(labelled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute chi-squared and Cramer's V between each categorical feature and the target.

    Yates' correction is applied to 2x2 tables. Both cells of a category deviate from their expected counts
    by the same amount, so one row per category is enough and zero-count cells need not be added.
    """
    contingency_df = outcomes_by_category(labelled_df, columns).selectExpr(
        "feature",
        "category",
        "IF(category IS NULL, 0, n_defaults) AS bad",
        "IF(category IS NULL, 0, n_defaults + n_repaid) AS size",
    )
    marginals_df = summarize(
        contingency_df,
        ["feature"],
        n_values="sum(size)",
        n_categories="count(category)",
        all_bad="sum(bad)",
    )
    default_rate = "try_divide(all_bad, n_values)"
    deviation = "greatest(abs(bad - try_divide(double(size) * all_bad, n_values)) - IF(n_categories = 2, 0.5D, 0D), 0D)"
    chi_squared = f"sum(try_divide(pow({deviation}, 2), size * {default_rate} * (1 - {default_rate})))"
    chi_squared_df = summarize(
        contingency_df.join(F.broadcast(marginals_df), "feature"),
        ["feature", "n_values", "n_categories"],
        chi_squared=f"IF(n_categories < 2, 0D, coalesce({chi_squared}, 0D))",
    )
    return with_columns(
        chi_squared_df,
        cramers_v="coalesce(sqrt(try_divide(chi_squared, n_values)), 0D)",
    )
