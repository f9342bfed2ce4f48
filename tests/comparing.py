"""Helpers for collecting results and comparing them with DuckDB or Python reference implementations."""

import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.schemas import TABLE_SCHEMAS


def get_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(
    query: str, data_dir: str, tables: Iterable[str] = TABLE_SCHEMAS
) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def _sort_key(row: dict) -> tuple:
    exact_values = [
        (value is None, value)
        for value in row.values()
        if not isinstance(value, float | list)
    ]
    return str(exact_values), str(row)


def _values_match(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right and type(left) is type(right)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual.to_pylist(), key=_sort_key),
        sorted(expected.to_pylist(), key=_sort_key),
    ):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {list(expected_row.values())[:3]}"


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def pairwise_auc(scores, labels) -> float:
    """Compute AUC by comparing the scores of every default/non-default pair."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float(
        (np.sign(scores[labels == 1, None] - scores[None, labels == 0]).mean() + 1) / 2
    )


def fit_balanced_logistic(features: np.ndarray, labels: np.ndarray):
    """Fit by Newton's method and return the standardised coefficients (intercept last) and the objective function."""
    std = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf)
    design = np.column_stack(
        [(features - features.mean(axis=0)) / std, np.ones(len(features))]
    )
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    coef = np.zeros(design.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ coef))
        hessian = (
            design.T @ (design * (weights * probs * (1 - probs))[:, None]) + penalty
        )
        coef -= np.linalg.solve(
            hessian, design.T @ (weights * (probs - labels)) + penalty @ coef
        )
    return coef, lambda beta: beta @ penalty @ beta / 2 + weights @ np.logaddexp(
        0, (1 - 2 * labels) * (design @ beta)
    )
