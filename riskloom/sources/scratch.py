"""Shared scratch space for intermediate results that must survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import changed_settings
from riskloom.sources import storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_config_lock = threading.RLock()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    with _config_lock:
        root = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None)
            or spark.sparkContext.getCheckpointDir()
        )
        if root:
            return root
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
        return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the SparkContext checkpoint directory to the scratch root if it is unset."""
    with _config_lock:
        root = get_scratch_root(spark)
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    enable_checkpoints(rows.sparkSession)
    return rows.checkpoint()


def _write_and_reread(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def stored(rows: DataFrame, prefix: str) -> DataFrame:
    """Like ``materialize``, but write compressed Parquet so that later reads benefit from column pruning."""
    return _write_and_reread(rows, new_scratch_path(rows.sparkSession, prefix))


class Workspace:
    """Temporary storage for one job's intermediate tables."""

    def __init__(self, folder: str):
        self._folder = folder

    def folder(self) -> str:
        """Return a unique path in the workspace."""
        return f"{self._folder}/{uuid.uuid4().hex[:12]}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet for the lifetime of the workspace."""
        return _write_and_reread(rows, self.folder())


@contextmanager
def workspace(
    spark: SparkSession, prefix: str, frees_shuffles: bool = True
) -> Iterator[Workspace]:
    """Yield a temporary workspace for a multi-step job and delete it on exit.

    Use ``stored`` for results that must outlive the block. With ``frees_shuffles``, each step's
    shuffle files are cleaned up as soon as its table is written, so the job only needs disk space for
    its largest step. This setting is session-wide; disable it for jobs that run concurrently.
    """
    with (
        changed_settings(spark, _SHUFFLE_CLEANUP_CONF if frees_shuffles else {}),
        storage.temporary_folder(spark, get_scratch_root(spark), prefix) as folder,
    ):
        yield Workspace(folder)
