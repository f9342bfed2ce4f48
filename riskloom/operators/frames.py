"""DataFrame reshaping helpers that keep query plans small for wide tables."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskloom.errors import UnusableInput
from riskloom.functions import sql
from riskloom.schemas import parse_ddl
from riskloom.sources import storage

_ROW_GROUP_BYTES = 128 * 2**20
_MIN_BYTES_PER_TASK = 2**17
_MIN_TASK_LOAD_FRACTION = 0.01

# Each cell takes about ten bytes during a sort.
SORTED_CELLS_PER_TASK = 20_000_000


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ``UnusableInput`` listing any required columns that are missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise UnusableInput(f"missing column: {', '.join(missing)}")


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across the available cores before expensive per-row work.

    Its few row groups would otherwise limit parallelism. A table with enough files or row groups for
    all cores is returned unchanged to avoid shuffling large inputs.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    files = df.inputFiles()
    if len(files) > n_cores:
        return df
    total_bytes = sum(storage.size(df.sparkSession, unquote(file)) for file in files)
    n_partitions = min(n_cores, total_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and total_bytes < n_cores * _ROW_GROUP_BYTES
        else df
    )


def estimate_task_count(spark: SparkSession, total_work: int, max_per_task: int) -> int:
    """Estimate the tasks needed to stay within ``max_per_task``, using every core unless the workload is small.

    Spark sizes tasks by compressed bytes, which are a poor proxy for memory use and processing time.
    """
    fractional_tasks = total_work / max_per_task
    return max(
        math.ceil(fractional_tasks),
        min(
            spark.sparkContext.defaultParallelism,
            int(fractional_tasks / _MIN_TASK_LOAD_FRACTION),
        ),
        1,
    )


def estimate_sort_tasks(df: DataFrame, n_rows: int) -> int:
    """Estimate the tasks needed for an in-memory sort of ``n_rows`` rows with the schema of ``df``."""
    return estimate_task_count(
        df.sparkSession, n_rows * len(df.columns), SORTED_CELLS_PER_TASK
    )


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return (
        df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})
        if expressions
        else df
    )


def with_expensive_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns through a Spark generator so that downstream filters do not re-evaluate them."""
    fields = ", ".join(f"{expr} AS {name}" for name, expr in expressions.items())
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def summarize(df: DataFrame, by: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by the ``by`` columns and compute the given SQL aggregate expressions."""
    columns = [
        F.expr(f"{expr} AS {sql.quoted(name)}") for name, expr in aggregates.items()
    ]
    return df.groupBy(*by).agg(*columns)


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs_by_label: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Union DataFrames, prepending a ``column`` that holds each row's source label."""
    return union(
        df.selectExpr(f"{sql.text(label)} AS {column}", "*")
        for label, df in dfs_by_label.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so no Python worker is needed."""
    columns = parse_ddl(schema)
    structs = [
        f"struct({', '.join(map(sql.constant, row, columns.values()))})" for row in rows
    ]
    fields = ", ".join(f"{name}: {sql_type}" for name, sql_type in columns.items())
    return spark.sql(
        f"SELECT inline(CAST(array({', '.join(structs)}) AS ARRAY<STRUCT<{fields}>>))"
    )


def melt(
    df: DataFrame, columns: Sequence[str], sql_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format: the ``keep`` columns, ``feature_no`` (index into ``columns``) and ``value``."""
    values_expr = sql.wide_array(
        (f"CAST({sql.quoted(name)} AS {sql_type})" for name in columns), sql_type
    )
    array_df = with_columns(df if columns else df.limit(0), melted=values_expr)
    # posexplode_outer avoids the empty-array check, which would make Spark build every array twice.
    return array_df.selectExpr(*keep, "posexplode_outer(melted) AS (feature_no, value)")


def with_feature_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``feature_no`` with ``feature``. Best called after aggregating, as the index is a cheaper key."""
    return df.selectExpr(
        f"{sql.string_array(columns)}[feature_no] AS feature", "* EXCEPT (feature_no)"
    )


def melt_with_weights(
    df: DataFrame, columns: Sequence[str], sql_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply ``melt`` with a weight ``n`` of 1, adding a null placeholder row of weight 0 for each column.

    The placeholders ensure that aggregating the result yields a row per column even for empty input.
    """
    placeholders_df = df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id) AS feature_no", "0L AS n"
    )
    return union([melt(df, columns, sql_type, [*keep, "1L AS n"]), placeholders_df])


def value_counts(
    df: DataFrame, columns: Sequence[str], sql_type: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences (``n``) of each ``value``, including null, per ``feature`` and ``by`` group.

    Partial aggregation runs before the shuffle, so a skewed value shuffles only one row per task.
    """
    counts_df = summarize(
        melt_with_weights(df, columns, sql_type, by),
        ["feature_no", *by, "value"],
        n="sum(n)",
    )
    return with_feature_names(counts_df, columns)
