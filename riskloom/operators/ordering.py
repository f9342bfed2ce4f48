"""Running totals, ranks and exact quantiles over groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.operators.frames import with_columns, summarize
from riskloom.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
    range_filter: str = "true",
) -> DataFrame:
    """Add ``<col>_so_far`` (including the current row) and ``<col>_total`` per group for each of ``sum_cols``.

    A plain window would sort each group in one task. Instead, the rows are range-partitioned and each
    partition's running sum is offset by the total of the preceding ones. The partitions are materialized
    because Spark samples the range boundaries and must not resample them on the second read.

    ``by`` must define a few non-null groups, such as columns, classes or months. The broadcast offsets
    table then has fewer rows than the number of shuffle partitions plus groups. The ``range_filter``
    predicate prunes unneeded partitions before sorting; it can reference a partition's sum as ``<col>``
    and its starting offset as ``<col>_so_far``.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).selectExpr(
            "*", "spark_partition_id() AS range_no"
        )
    )
    keys = [*by, "range_no"]
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    offsets = summarize(
        partitioned, keys, **{name: f"sum({name})" for name in sum_cols}
    ).selectExpr(
        "*",
        *(
            f"sum({name}) OVER ({partition_clause} ORDER BY range_no) - {name} AS {name}_so_far"
            for name in sum_cols
        ),
        *(
            f"sum({name}) OVER ({partition_clause}) AS {name}_total"
            for name in sum_cols
        ),
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(window)
        for name in sum_cols
    }
    joined = partitioned.join(
        F.broadcast(offsets.filter(range_filter).drop(*sum_cols)), keys
    )
    return joined.withColumns(running_totals).drop("range_no")


def with_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, without sorting a whole group in one task."""
    numbered = with_running_totals(with_columns(df, one="1L"), by, order_by, ["one"])
    return numbered.selectExpr(*df.columns, f"int(one_so_far) AS {output_col}")


def rank_top_n(
    summary: DataFrame, order_by: str, output_col: str, top_n: int | None = None
) -> DataFrame:
    """Rank a small summary (one row per table column), optionally keeping only the first ``top_n`` rows."""
    ranked = summary.selectExpr(
        "*", f"row_number() OVER (ORDER BY {order_by}) AS {output_col}"
    )
    return ranked if top_n is None else ranked.filter(f"{output_col} <= {top_n}")


def cumulative_counts(
    counts: DataFrame, by: Sequence[str], near: Sequence[float] = ()
) -> DataFrame:
    """Compute running totals of ``n`` by ascending ``value``, counting nulls separately in ``n_nulls``.

    If ``near`` is given, only the range partitions around those quantiles are returned.
    """
    split_counts = with_columns(
        counts, n="IF(value IS NULL, 0L, n)", n_nulls="IF(value IS NULL, n, 0L)"
    )
    range_filters = (
        f"{sql.double(q)} * n_total BETWEEN n_so_far - 2 AND n_so_far + n + 2"
        for q in near
    )
    return with_running_totals(
        split_counts,
        by,
        ["value"],
        ["n", "n_nulls"],
        " OR ".join(range_filters) or "true",
    )


def quantile(q: float) -> str:
    """Build a SQL aggregate over ``cumulative_counts`` for the exact quantile ``q``, linearly interpolated."""
    position = f"({sql.double(q)} * (n_total - 1))"
    lower = f"min(IF(n_so_far > floor({position}), value, NULL))"
    upper = f"min(IF(n_so_far > ceil({position}), value, NULL))"
    weight = f"max({position} - floor({position}))"
    return f"IF({weight} = 0.5D, {lower} / 2 + {upper} / 2, {lower} + {weight} * ({upper} - {lower}))"


def compute_quantiles(
    cumulative: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``n_values`` and the exact ``quantiles`` per group from the output of ``cumulative_counts``."""
    aggregates = {name: quantile(q) for name, q in quantiles.items()}
    return summarize(cumulative, by, n_values="max(n_total)", **aggregates)
