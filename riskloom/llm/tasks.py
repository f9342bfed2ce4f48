"""Helpers for running NumPy code over documents in Spark tasks, in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from riskloom.functions import sql
from riskloom.llm.arrays import find_run_offsets
from riskloom.llm.texts import Texts

# Intermediate arrays are many times larger than their text; this keeps them close to the CPU cache size.
CHUNK_BYTES = 2**19
MAX_BROADCAST_LABELS = 1_000_000

Batches = Iterator[pa.RecordBatch]


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, keeping the one whose text sorts last, with all its columns.

    The duplicate check reads only the ids, so full rows are not shuffled when ids are already unique.
    """
    valid_docs = documents.where(F.col("doc_id").isNotNull())
    if (
        valid_docs.groupBy("doc_id")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
        .isEmpty()
    ):
        return valid_docs
    row = F.struct(*map(sql.quoted, valid_docs.columns))
    return (
        valid_docs.groupBy("doc_id")
        .agg(F.max_by(row, F.struct("text", F.to_json(row))).alias("row"))
        .select("row.*")
    )


def select_texts_by_unique_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, then apply ``deduplicate_by_id``."""
    return deduplicate_by_id(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )


def join_labels(
    documents: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``doc_id`` and ``text`` to a narrow label table, broadcasting it if small to avoid shuffling text."""
    can_broadcast = labels.count() <= MAX_BROADCAST_LABELS
    texts = documents.select("doc_id", F.col("text").cast("string"))
    return texts.join(F.broadcast(labels) if can_broadcast else labels, "doc_id", how)


def join_results(
    texts: DataFrame, results: DataFrame, how: str = "inner", key: str = "doc_id"
) -> DataFrame:
    """Join texts to their computed results with a shuffle hash join.

    Results grow with the corpus, and their compressed size is a poor estimate of their memory
    footprint, so they are never broadcast. A hash join avoids sorting the texts.
    """
    return texts.join(results.hint("shuffle_hash"), key, how)


def _iter_chunk_slices(column: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    sizes = pc.binary_length(column).fill_null(0).to_numpy() + 1
    return (
        slice(*pair)
        for pair in pairwise(find_run_offsets(np.cumsum(sizes) // chunk_bytes).tolist())
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield small batches of rows, each paired with its ``text`` column as ``Texts``. No text is split."""
    for batch in batches:
        for chunk in _iter_chunk_slices(batch["text"], CHUNK_BYTES):
            yield batch[chunk], Texts.of(batch["text"][chunk])


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of columns, casting them to ``schema``."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        for columns in func(batches):
            batch = pa.record_batch(
                {name: columns[name] for name in arrow_schema.names}
            )
            if len(batch):
                yield batch.cast(arrow_schema)

    return df.mapInArrow(run, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch, Texts], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of rows and its texts. It may return any number of rows."""
    return map_batches(
        df,
        lambda batches: (func(*chunk) for chunk in iter_text_chunks(batches)),
        schema,
    )


def apply_text_udf(
    func_factory: Callable[[], Callable[[Texts], pa.Array]],
    sql_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a scalar Arrow UDF to ``text``. ``func_factory`` runs once per task and returns the per-chunk function."""
    arrow_type = to_arrow_type(DataType.fromDDL(sql_type))

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for column in columns:
            func = func or func_factory()
            for chunk in _iter_chunk_slices(column, chunk_bytes):
                yield func(Texts.of(column[chunk])).cast(arrow_type)

    # Mark this expensive UDF nondeterministic so the optimizer does not duplicate it in filters on its result.
    return F.arrow_udf(run, sql_type).asNondeterministic()(F.col("text").cast("string"))


def _align_batches_to_groups(batches: Batches, key: str) -> Batches:
    buffer = []
    for batch in filter(len, batches):
        last_group_start = find_run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or buffer and buffer[0][key][0] != batch[key][0]:
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups and their offsets. The caller must limit group size."""

    def run(batches: Batches) -> Iterator[dict]:
        for batch in _align_batches_to_groups(batches, key):
            yield from func(batch, find_run_offsets(batch[key].to_numpy()))

    return map_batches(df.repartition(key).sortWithinPartitions(key), run, schema)
