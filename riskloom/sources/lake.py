"""Versioned output tables under one root path on local disk, HDFS or an object store.

Every write goes to a new directory, and a small JSON metadata file then maps refs such as
``latest`` and ``2026-03`` to it. As a result, dated snapshots are zero-copy, rollbacks are
metadata-only, and a failed job leaves readers on the last committed state. Nothing is ever deleted.
Only one Spark application may write to a table at a time.
"""

import bisect
import re
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.errors import MissingInput
from riskloom.sources import storage
from riskloom.sources.scratch import new_scratch_path

LATEST = "latest"

_MANIFEST_FILE = "_parts.json"
_naming_lock = threading.Lock()


class DataFile(NamedTuple):
    """A Parquet file with its minimum and maximum key values."""

    low: int
    high: int
    file: str


class LakeTable:
    """A versioned output table, stored as directories addressed by named refs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _document(self, version: int) -> str:
        return f"{self.root}/_names/{version:010d}.json"

    def _relative(self, path: str) -> str:
        """Make paths under the table root relative so that the lake can be relocated."""
        return (
            "." + path.removeprefix(self.root)
            if path.startswith(self.root + "/")
            else path
        )

    def _absolute(self, path: str) -> str:
        return self.root + path[1:] if path.startswith("./") else path

    def _newest_names(self) -> tuple[int, dict[str, str]]:
        """Return the latest version and its refs. Versions are contiguous from 1, which allows exponential search."""

        def is_missing(version: int) -> bool:
            return not storage.exists(self.spark, self._document(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return latest_version, (
            storage.read_json(self.spark, self._document(latest_version))
            if latest_version
            else {}
        )

    def folders(self) -> dict[str, str]:
        """Return a mapping from each current ref to its directory."""
        return {
            ref: self._absolute(directory)
            for ref, directory in self._newest_names()[1].items()
        }

    def folder(self, ref: str = LATEST) -> str:
        """Resolve a ref to its directory."""
        refs = self.folders()
        if ref not in refs:
            raise MissingInput(f"{self.root} ({ref})")
        return refs[ref]

    def document(self, file_name: str) -> object:
        """Read a JSON file from the latest directory, or return None if it does not exist."""
        directory = self.folders().get(LATEST)
        file_exists = directory and storage.exists(
            self.spark, f"{directory}/{file_name}"
        )
        return (
            storage.read_json(self.spark, f"{directory}/{file_name}")
            if file_exists
            else None
        )

    def snapshots(self) -> dict[str, str]:
        """Return the directory of each monthly snapshot, oldest first."""
        return {
            ref: directory
            for ref, directory in self.folders().items()
            if re.fullmatch(r"\d{4}-\d\d", ref)
        }

    def point(self, updates: Mapping[str, str | None]) -> None:
        """Atomically point refs at directories. A value of None removes the ref."""
        with _naming_lock:
            version, refs = self._newest_names()
            for ref, directory in updates.items():
                if directory is None:
                    refs.pop(ref, None)
                else:
                    refs[ref] = self._relative(directory)
            storage.write_json(
                self.spark, self._document(version + 1), dict(sorted(refs.items()))
            )

    def new_folder(self, dt: str | None = None) -> str:
        """Return a unique directory path in this table, under the snapshot month ``dt`` if given."""
        parent = f"{self.root}/snapshot_dt={dt}" if dt else self.root
        return f"{parent}/write-{uuid.uuid4().hex[:12]}"

    def commit(self, directory: str, dt: str | None = None) -> None:
        """Commit a directory as snapshot ``dt``, if given, and as ``latest`` unless a later snapshot exists."""
        is_backfill = dt and dt < max(self.snapshots(), default=dt)
        self.point(
            {ref: directory for ref in (dt, None if is_backfill else LATEST) if ref}
        )

    @contextmanager
    def publishing(self, dt: str | None = None) -> Iterator[str]:
        """Yield a new output directory and ``commit`` it on success."""
        directory = self.new_folder(dt)
        yield directory
        self.commit(directory, dt)

    def publish(self, df: DataFrame, dt: str | None = None) -> DataFrame:
        """Write and ``commit`` a DataFrame, then read it back from storage."""
        with self.publishing(dt) as directory:
            df.write.parquet(directory)
        return self.spark.read.schema(df.schema).parquet(directory)

    def put(self, ref: str, df: DataFrame) -> None:
        """Write a DataFrame as the partition ``ref``, replacing any existing partition with that name."""
        directory = self.new_folder()
        df.write.parquet(directory)
        self.point({ref: directory})

    def put_by(
        self, partition_column: str, df: DataFrame, replacing: Iterable[str] = ()
    ) -> DataFrame:
        """Overwrite one partition per value of ``partition_column`` in a single pass and return the full table.

        Other partitions are preserved unless listed in ``replacing``.
        """
        directory = self.new_folder()
        df.withColumn("part", F.col(partition_column)).write.partitionBy(
            "part"
        ).parquet(directory)
        self.point(
            {
                **dict.fromkeys(replacing),
                **storage.list_partitions(self.spark, directory, "part"),
            }
        )
        return self.read_parts(schema=df.schema)

    def list_parts(
        self, directory: str, schema: StructType, data_files: Iterable[DataFile]
    ) -> None:
        """Write a directory's manifest, which may also reference data files from earlier writes."""
        entries = [
            data_file._replace(file=self._relative(data_file.file))
            for data_file in data_files
        ]
        storage.write_json(
            self.spark,
            f"{directory}/{_MANIFEST_FILE}",
            {"schema": schema.toDDL(), "parts": entries},
        )

    def parts(self, directory: str) -> tuple[StructType, list[DataFile]]:
        """Return the manifest's schema and data files. A plain Parquet directory is one entry covering all keys."""
        if not storage.exists(self.spark, f"{directory}/{_MANIFEST_FILE}"):
            return self.spark.read.parquet(directory).schema, [
                DataFile(-(2**63), 2**63 - 1, directory)
            ]
        manifest = storage.read_json(self.spark, f"{directory}/{_MANIFEST_FILE}")
        data_files = [
            DataFile(min_key, max_key, self._absolute(path))
            for min_key, max_key, path in manifest["parts"]
        ]
        return StructType.fromDDL(manifest["schema"]), data_files

    def read_files(
        self, schema: StructType, data_files: Iterable[DataFile]
    ) -> DataFrame:
        """Read the given data files."""
        return self.spark.read.schema(schema).parquet(
            *(data_file.file for data_file in data_files)
        )

    def read(self, ref: str = LATEST) -> DataFrame:
        """Read the data that a ref points to."""
        return self.read_files(*self.parts(self.folder(ref)))

    def read_parts(
        self,
        partitions: Iterable[str] | None = None,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read the given partitions, or all by default. Raise if none exist, unless ``schema`` is provided."""
        refs = self.folders()
        paths = [
            refs[ref]
            for ref in (refs if partitions is None else partitions)
            if ref in refs
        ]
        if schema is not None:
            return self.spark.read.schema(schema).parquet(*paths)
        if not paths:
            raise MissingInput(self.root)
        return self.spark.read.parquet(*paths)


class Lake:
    """A collection of output tables under one root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = storage.qualify_path(spark, str(root))

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's scratch space."""
        return cls(spark, new_scratch_path(spark, "lake"))

    @property
    def landing(self) -> str:
        """The landing directory for CSV files from upstream providers."""
        return f"{self.root}/landing"

    def table(self, name: str) -> LakeTable:
        """The output at a path such as ``silver/applications``."""
        return LakeTable(self.spark, f"{self.root}/{name}")
