"""Array columns as NumPy matrices inside a task."""

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.models import trees

# These two modules travel with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(trees)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _to_list_array(values: pa.Array | np.ndarray, n_lists: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(n_lists + 1, dtype=np.int32) * (len(values) // n_lists), values
    )


def apply_batch_udf(
    compute: Callable[..., np.ndarray], *arrays: str, per_feature: bool
) -> Column:
    """Apply a method of ``Ensemble`` to array columns, for one number per row or per row and feature."""

    def run(*batches: pa.Array) -> pa.Array:
        result = compute(
            *(np.ascontiguousarray(_to_matrix(batch).T) for batch in batches)
        )
        return (
            _to_list_array(result.T.ravel(), result.shape[1])
            if per_feature
            else pa.array(result)
        )

    return F.arrow_udf(run, "array<double>" if per_feature else "double")(
        *map(F.expr, arrays)
    )


def top_k_indices(array: str, places: Sequence[int], top: int) -> Column:
    """Per row, the ``top`` of ``places`` in an array by absolute value; ties keep the order of ``places``."""

    def choose(batch: pa.Array) -> pa.Array:
        values = _to_matrix(batch)[:, places]
        order = np.argsort(-np.abs(values), axis=1, kind="stable")[:, :top]
        fields = [
            np.array(places, np.int32)[order].ravel(),
            np.take_along_axis(values, order, axis=1).ravel(),
        ]
        return _to_list_array(
            pa.StructArray.from_arrays(fields, ["place", "value"]), len(batch)
        )

    return F.arrow_udf(choose, "array<struct<place: int, value: double>>")(
        F.expr(array)
    )
