"""Lake tables range-partitioned by key, so that upsert cost scales with the size of the change."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.operators.frames import (
    with_columns,
    estimate_sort_tasks,
    summarize,
    union,
)
from riskloom.sources import storage
from riskloom.sources.lake import LATEST, LakeTable, DataFile

ROWS_PER_PART = 1_000_000

_BATCH_METADATA_FILE = "_batch.json"

# Takes the existing rows of the affected files and the incoming changes; returns the replacement rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def _searchsorted(bounds: Sequence[int], key: str, side: str) -> Column:
    """Count the ascending bounds that are less than the key, or less than or equal to it with side 'right'."""

    def search(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys.to_numpy(), side))

    return F.arrow_udf(search, "long")(F.expr(key)) if bounds else F.lit(0)


class KeyedTable:
    """A versioned table in which each version lists Parquet files, each covering one range of an integer key.

    An upsert reads and rewrites only the affected files. All other files are shared with the previous
    version, as they are by snapshots. ``within`` adds sort columns that split a skewed key across files.
    """

    def __init__(self, table: LakeTable, key: str, within: Sequence[str] = ()):
        self._table = table
        self._key = f"coalesce(bigint({key}), 0)"
        self._order = [F.expr(self._key), *within]

    def _latest(self, schema: StructType) -> tuple[StructType, list[DataFile]]:
        return (
            self._table.parts(self._table.folder())
            if LATEST in self._table.folders()
            else (schema, [])
        )

    def _split(
        self, parts: list[DataFile], keys_df: DataFrame
    ) -> tuple[list[DataFile], list[DataFile]]:
        """Split files into those affected by the keys and the rest. A key between ranges maps to the preceding file."""
        if len(parts) < 2:
            return parts, []
        last_idx = F.greatest(
            _searchsorted([part.low for part in parts], self._key, "right") - 1,
            F.lit(0),
        )
        first_idx = F.least(
            _searchsorted([part.high for part in parts], self._key, "left"), last_idx
        )
        affected = {
            i
            for start, end in keys_df.select(first_idx, last_idx).distinct().collect()
            for i in range(start, end + 1)
        }
        return [parts[i] for i in affected], [
            part for i, part in enumerate(parts) if i not in affected
        ]

    def write(
        self,
        df: DataFrame,
        n_rows: int,
        folder: str,
        reduce_fn: Callable[..., DataFrame],
    ) -> None:
        """Write the output of ``reduce_fn`` to a new folder as a full version. Small inputs skip range partitioning.

        ``reduce_fn`` runs during the write, so it processes each row once even though Spark samples the input first.
        It receives the DataFrame and its range partitioning columns; grouping by these too avoids an extra shuffle.
        """
        if n_rows <= ROWS_PER_PART:
            reduce_fn(df).write.parquet(folder)
        else:
            partitioned_df = with_columns(df, range_key=self._key).repartitionByRange(
                estimate_sort_tasks(df, n_rows), "range_key"
            )
            self._write_parts(
                reduce_fn(partitioned_df, "range_key").drop("range_key"), folder, []
            )

    def _write_parts(
        self, partitioned_df: DataFrame, folder: str, retained_files: Sequence[DataFile]
    ) -> None:
        # The key range of a new file must not span a retained file.
        bucketed_df = partitioned_df.withColumn(
            "stretch",
            _searchsorted([part.high for part in retained_files], self._key, "right"),
        )
        writer = bucketed_df.sortWithinPartitions("stretch", *self._order).write.option(
            "maxRecordsPerFile", ROWS_PER_PART
        )
        writer.partitionBy("stretch").parquet(folder)
        written_df = self._table.spark.read.schema(partitioned_df.schema).parquet(
            folder
        )
        keys_df = written_df.selectExpr(
            f"{self._key} AS key",
            "substring_index(_metadata.file_path, '/', -2) AS file",
        )
        key_ranges = summarize(
            keys_df, ["file"], low="min(key)", high="max(key)"
        ).collect()
        new_files = [
            DataFile(low, high, f"{folder}/{file}") for file, low, high in key_ranges
        ]
        self._table.list_parts(
            folder, partitioned_df.schema, sorted([*retained_files, *new_files])
        )

    def read(self, schema: StructType) -> DataFrame:
        """Read the latest version, or return an empty DataFrame with ``schema`` if nothing has been written yet."""
        return self._table.read_files(*self._latest(schema))

    def near(self, keys_df: DataFrame, schema: StructType) -> DataFrame:
        """Like ``read``, but pruned to the files that could contain the given keys."""
        schema, parts = self._latest(schema)
        return self._table.read_files(schema, self._split(parts, keys_df)[0])

    def upsert(
        self,
        changes_df: DataFrame,
        merge: MergeFunction,
        dt: str | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Merge the changes and publish the result as the latest version and snapshot ``dt``. Reads the changes twice.

        Pass ``batch_id`` for a non-idempotent merge, such as a sum, so that a replayed batch is skipped.
        """
        if (
            batch_id is not None
            and self._table.document(_BATCH_METADATA_FILE) == batch_id
        ):
            return
        folder, (schema, parts) = self._table.new_folder(dt), self._latest(
            changes_df.schema
        )
        affected_files, retained_files = self._split(parts, changes_df)
        merged_df = merge(self._table.read_files(schema, affected_files), changes_df)
        self._write_parts(
            merged_df.repartitionByRange(*self._order), folder, retained_files
        )
        if batch_id is not None:
            storage.write_json(
                self._table.spark, f"{folder}/{_BATCH_METADATA_FILE}", batch_id
            )
        self._table.point({name: folder for name in (LATEST, dt) if name})


def merge_by_reduce(reduce_fn: Callable[..., DataFrame], *key: str) -> MergeFunction:
    """Return a merge function that applies ``reduce_fn(df, *key)`` to the union of existing and changed rows."""
    return lambda existing_df, changes_df: reduce_fn(
        union([existing_df, changes_df]), *key
    )


def replace_by_key(key: str) -> MergeFunction:
    """Return a merge function that replaces all existing rows for a key with the changed rows for that key."""
    return lambda existing_df, changes_df: union(
        [changes_df, existing_df.join(changes_df.select(key), key, "anti")]
    )


def insert_if_absent(key: str) -> MergeFunction:
    """Return a merge function that inserts rows with new keys and leaves existing rows unchanged."""
    return lambda existing_df, changes_df: union(
        [existing_df, changes_df.join(existing_df.select(key), key, "anti")]
    )
