"""Small-file I/O and directory operations on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from riskloom.errors import MissingInput


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Raise a single ``MissingInput`` listing any paths that do not exist."""
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise MissingInput(*missing)


def children(spark: SparkSession, directory: str, pattern: str = ".*") -> list[str]:
    """Return the sorted entry names matching ``pattern``, or an empty list if the directory does not exist."""
    fs, hadoop_path = _locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if re.fullmatch(pattern, name))


def list_partitions(
    spark: SparkSession, directory: str, partition_column: str
) -> dict[str, str]:
    """Map each partition value to its ``column=value`` subdirectory, in ascending order."""
    return {
        name.partition("=")[2]: f"{directory}/{name}"
        for name in children(spark, directory, f"{partition_column}=.*")
    }


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete only that directory on exit."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 text file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Atomically create a UTF-8 text file. An existing file is never overwritten."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_json(spark: SparkSession, path: str):
    """Read and parse a JSON file."""
    return json.loads(read_text(spark, path))


def write_json(spark: SparkSession, path: str, data: object) -> None:
    """Write ``data`` to a new file as pretty-printed JSON."""
    write_text(spark, path, json.dumps(data, indent=2, ensure_ascii=False) + "\n")
