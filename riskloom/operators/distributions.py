"""Distribution statistics for applicant features and credit history records."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import numbers, sql
from riskloom.operators import frames, ordering
from riskloom.operators.frames import with_columns, summarize, union
from riskloom.schemas import CLIENT_ID, TARGET
from riskloom.sources.scratch import materialize

AGE_EDGES = (20, 30, 40, 50, 60, 70)

_DENSITY_GROUP_COLUMNS = ["feature", TARGET]

# With bins 1/64 of a bandwidth wide, replacing values with the bin mean changes a kernel by under 0.3%
# within its radius. Beyond 8.5 bandwidths, a kernel is below 1e-15 of its peak.
_BINS_PER_BANDWIDTH = 64
_KERNEL_RADIUS = 8.5


def with_age(applications_df: DataFrame) -> DataFrame:
    """Add an unrounded ``age_years`` column."""
    return with_columns(applications_df, age_years="abs(double(days_birth)) / 365")


def default_rate_by_band(
    labelled_df: DataFrame, column: str, edges: Sequence[int]
) -> DataFrame:
    """Compute the row count, default count and default percentage for each (low, high] ``band``."""
    band_exprs = (
        f"struct('({low}, {high}]' AS band, count_if({column} > {low} AND {column} <= {high}) AS n_rows,"
        f" count_if({column} > {low} AND {column} <= {high} AND {TARGET} = 1) AS n_defaults)"
        for low, high in pairwise(edges)
    )
    counts_df = summarize(
        labelled_df, [], bands=f"array({', '.join(band_exprs)})"
    ).selectExpr("inline(bands)")
    return with_columns(counts_df, default_pct="try_divide(100D * n_defaults, n_rows)")


def outcomes_by_category(labelled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count repaid and defaulted rows per feature and ``category``, including the null category."""
    melted_df = frames.melt_with_weights(
        labelled_df, columns, "string", [TARGET]
    ).withColumnRenamed("value", "category")
    count_exprs = {
        "n_repaid": f"count_if({TARGET} = 0)",
        "n_defaults": f"count_if({TARGET} = 1)",
    }
    return frames.with_feature_names(
        summarize(melted_df, ["feature_no", "category"], **count_exprs), columns
    )


def default_rate_by_category(
    labelled_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each category's default percentage and risk rank within its feature, plus the overall percentage."""
    counts_df = with_columns(
        outcomes_by_category(labelled_df, columns),
        rate=numbers.ratio_sort_key("n_defaults", "n_repaid + n_defaults"),
        named="IF(category IS NULL, 0L, 1L)",
    )
    risk_order = [F.desc("rate"), "category"]
    ranked_df = ordering.with_running_totals(
        counts_df, ["feature"], risk_order, ["named", "n_repaid", "n_defaults"]
    )
    return ranked_df.filter("category IS NOT NULL").selectExpr(
        "feature",
        "category",
        "n_repaid",
        "n_defaults",
        "100D * n_defaults / (n_repaid + n_defaults) AS default_pct",
        "100D * n_defaults_total / (n_repaid_total + n_defaults_total) AS overall_pct",
        "int(named_so_far) AS risk_rank",
    )


def value_shares(df: DataFrame, by: str, column: str) -> DataFrame:
    """Compute ``n_records``, ``share_pct`` and ``value_rank`` for each non-null value within each group."""
    counts_df = summarize(
        df.filter(f"{column} IS NOT NULL"), [by, column], n_records="count(*)", one="1L"
    )
    return ordering.with_running_totals(
        counts_df, [by], [F.desc("n_records"), column], ["n_records", "one"]
    ).selectExpr(
        by,
        column,
        "n_records",
        "100D * n_records / n_records_total AS share_pct",
        "int(one_so_far) AS value_rank",
    )


def box_stats(labelled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, 1.5 IQR whiskers and outlier counts per feature and target class."""
    counts_df = frames.value_counts(labelled_df, columns, "double", [TARGET]).filter(
        "value IS NOT NULL"
    )
    cumulative_df = ordering.cumulative_counts(counts_df, _DENSITY_GROUP_COLUMNS)
    quartiles_df = ordering.compute_quantiles(
        cumulative_df, _DENSITY_GROUP_COLUMNS, {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    )
    lower_fence = "q1 - 1.5D * (q3 - q1)"
    upper_fence = "q3 + 1.5D * (q3 - q1)"
    return summarize(
        cumulative_df.select(*_DENSITY_GROUP_COLUMNS, "value", "n").join(
            F.broadcast(quartiles_df), _DENSITY_GROUP_COLUMNS
        ),
        quartiles_df.columns,
        whisker_low=f"least(min(IF(value >= {lower_fence}, value, NULL)), q1)",
        whisker_high=f"greatest(max(IF(value <= {upper_fence}, value, NULL)), q3)",
        n_outliers=f"sum(IF(value < {lower_fence} OR value > {upper_fence}, n, 0))",
    )


def estimate_densities(
    labelled_df: DataFrame, columns: Sequence[str], n_points: int = 200
) -> DataFrame:
    """Estimate a Gaussian kernel density (Scott's bandwidth) on a uniform grid, per feature and target class.

    Values are pre-aggregated into narrow bins, each contributing only to grid points within the kernel radius.
    """
    melted_df = frames.melt(labelled_df, columns, "double", [TARGET]).filter(
        "value IS NOT NULL"
    )
    group_keys = ["feature_no", TARGET]
    stats_df = summarize(
        melted_df,
        group_keys,
        n_values="count(*)",
        std="stddev_samp(value)",
        low="min(value)",
        high="max(value)",
    )
    kde_params_df = with_columns(
        stats_df.filter("low < high"), bandwidth="std * pow(n_values, -0.2D)"
    ).selectExpr(
        *group_keys,
        "n_values",
        "bandwidth",
        "low - 3 * bandwidth AS start",
        f"(high - low + 6 * bandwidth) / {n_points - 1} AS step",
    )
    kde_params_df = materialize(kde_params_df)
    joined_df = melted_df.join(F.broadcast(kde_params_df), group_keys)
    binned_df = with_columns(
        joined_df, bin=f"floor((value - start) / bandwidth * {_BINS_PER_BANDWIDTH})"
    )
    bins_df = summarize(
        binned_df, [*kde_params_df.columns, "bin"], n="count(*)", centre="avg(value)"
    )
    first_point = (
        f"greatest(floor((centre - {_KERNEL_RADIUS} * bandwidth - start) / step), 0)"
    )
    last_point = f"least(ceil((centre + {_KERNEL_RADIUS} * bandwidth - start) / step), {n_points - 1})"
    bin_points_df = bins_df.selectExpr(
        "*", f"explode(sequence(int({first_point}), int({last_point}))) AS point_no"
    )
    grid_df = kde_params_df.selectExpr(
        "*", f"explode(sequence(0, {n_points - 1})) AS point_no"
    )
    kernel_sum = "coalesce(sum(n * exp(-0.5D * pow((x - centre) / bandwidth, 2))), 0)"
    return summarize(
        frames.with_feature_names(
            with_columns(union([bin_points_df, grid_df]), x="start + point_no * step"),
            columns,
        ),
        [*_DENSITY_GROUP_COLUMNS, "point_no", "n_values", "bandwidth", "x"],
        density=f"{kernel_sum} / (n_values * bandwidth * sqrt(2 * pi()))",
    )


def clients_by_record_count(history_df: DataFrame, by: str) -> DataFrame:
    """Compute the client count ``n``, lowest client ID and total records per group and record count (``value``).

    Records with a null client ID are reported under a null ``value``.
    """
    per_client_df = summarize(history_df, [by, CLIENT_ID], n_records="count(*)")
    return summarize(
        with_columns(per_client_df, value=f"IF({CLIENT_ID} IS NULL, NULL, n_records)"),
        [by, "value"],
        n="count(*)",
        least_client=f"min({CLIENT_ID})",
        n_records="sum(n_records)",
    )


def record_count_summary(
    counts_df: DataFrame, by: str, groups: Sequence[str]
) -> DataFrame:
    """Summarize ``clients_by_record_count`` output with totals, median and maximum for each of ``groups``."""
    placeholders_df = frames.create_literal_df(
        counts_df.sparkSession,
        ([name, 0] for name in groups),
        f"{by} string, n_records bigint",
    )
    return summarize(
        ordering.cumulative_counts(union([counts_df, placeholders_df]), [by]),
        [by],
        n_records="sum(n_records)",
        n_clients="sum(n)",
        median_records=ordering.quantile(0.5),
        max_records="max(value)",
        busiest_client="max_by(least_client, value)",
    )


def record_count_histogram(
    counts_df: DataFrame, by: str, max_count: int = 20, n_bins: int = 20
) -> DataFrame:
    """Build an equal-width histogram from ``clients_by_record_count`` output, capping record counts at ``max_count``.

    Bins are assigned with integer arithmetic, so a count exactly on an edge falls in the upper bin.
    """
    capped_df = with_columns(
        counts_df.filter("value IS NOT NULL"), value=f"least(value, {max_count})"
    )
    frequencies_df = summarize(capped_df, [by, "value"], n="sum(n)")
    ranges_df = summarize(
        frequencies_df,
        [by],
        low="min(value)",
        high="max(value)",
        levels="collect_list(struct(value, n))",
    )
    bin_index = f"IF(low = high, {n_bins // 2}, least((level.value - low) * {n_bins} DIV (high - low), {n_bins - 1}))"
    bin_width = f"greatest(high - low, 1) / {sql.double(n_bins)}"
    return ranges_df.selectExpr(
        "*", f"explode(sequence(0, {n_bins - 1})) AS bin_no"
    ).selectExpr(
        by,
        "bin_no",
        f"low - IF(low = high, 0.5D, 0D) + bin_no * {bin_width} AS bin_low",
        f"low - IF(low = high, 0.5D, 0D) + (bin_no + 1) * {bin_width} AS bin_high",
        f"aggregate(levels, 0L, (total, level) -> total + IF({bin_index} = bin_no, level.n, 0)) AS n_clients",
    )
