"""Column-level profiling statistics, with one result row per ``feature``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.operators import frames
from riskloom.operators.frames import with_columns, summarize, union

_WIDENED_TYPES = {
    "tinyint": "bigint",
    "smallint": "bigint",
    "int": "bigint",
    "bigint": "bigint",
}

# 2**14 HyperLogLog registers give a standard error of 0.8%, so a 5% tolerance is six standard deviations.
_SKETCH_BITS = 14
_MEDIAN_ACCURACY = 10_000


def group_columns_by_type(df: DataFrame) -> dict[str, list[str]]:
    """Group column names by the type they are profiled as: bigint, double or string."""
    numeric_cols = set(frames.numeric_columns(df))
    groups: dict[str, list[str]] = {}
    for name, dtype in df.dtypes:
        groups.setdefault(
            _WIDENED_TYPES.get(dtype, "double") if name in numeric_cols else "string",
            [],
        ).append(name)
    return groups


def null_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows`` and ``n_nulls`` per group for every column not in ``by``."""
    columns = [name for name in df.columns if name not in by]
    non_null_counts = sql.array(
        (f"count({sql.quoted(name)})" for name in columns), "bigint"
    )
    counts = summarize(df, by, n_rows="count(*)", present=non_null_counts)
    long_df = counts.selectExpr(
        *by, "n_rows", "posexplode_outer(present) AS (feature_no, n_present)"
    )
    return frames.with_feature_names(
        with_columns(long_df, n_nulls="n_rows - n_present").drop("n_present"), columns
    )


def _build_base_aggregates(sql_type: str) -> dict[str, str]:
    numeric_value = "double(NULL)" if sql_type == "string" else "double(value)"
    return {
        "data_type": sql.text(sql_type),
        "n_rows": "sum(n)",
        "n_nulls": "sum(IF(value IS NULL, n, 0))",
        "min_value": f"min({numeric_value})",
        "max_value": f"max({numeric_value})",
    }


def compute_exact_profile(df: DataFrame) -> DataFrame:
    """Compute the type, row count, null count, min, max and exact distinct count of every column.

    Each column type is scanned separately, and only distinct values are shuffled.
    """
    profiles = (
        summarize(
            frames.value_counts(df, columns, sql_type),
            ["feature"],
            **_build_base_aggregates(sql_type),
            n_distinct="count(value)",
        )
        for sql_type, columns in group_columns_by_type(df).items()
    )
    return with_columns(union(profiles), null_pct="try_divide(100D * n_nulls, n_rows)")


def compute_approx_profile(df: DataFrame) -> DataFrame:
    """Like ``compute_exact_profile``, but with ``approx_distinct``, shuffling only one sketch per task and column.

    Values are hashed first because the HLL sketch does not support doubles and ignores empty strings.
    """
    estimate = f"hll_sketch_estimate(hll_sketch_agg(hashed, {_SKETCH_BITS}))"

    def profile_columns(sql_type: str, columns: list[str]) -> DataFrame:
        long_df = with_columns(
            frames.melt_with_weights(df, columns, sql_type),
            hashed="IF(value IS NULL, NULL, xxhash64(value))",
        )
        return frames.with_feature_names(
            summarize(
                long_df,
                ["feature_no"],
                **_build_base_aggregates(sql_type),
                approx_distinct=estimate,
            ),
            columns,
        )

    return union(
        profile_columns(sql_type, columns)
        for sql_type, columns in group_columns_by_type(df).items()
    )


def compute_approx_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_values`` and an approximate median per column, with a relative rank error of about 1/10,000."""
    median = f"percentile_approx(value, 0.5, {_MEDIAN_ACCURACY})"
    long_df = frames.melt_with_weights(df, columns, "double")
    summary = summarize(
        long_df, ["feature_no"], n_values="count(value)", approx_median=median
    )
    return frames.with_feature_names(summary, columns)
