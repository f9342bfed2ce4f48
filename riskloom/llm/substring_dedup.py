"""Deduplicate long word sequences using difference-cover anchors, keeping the first occurrence.

A difference cover is a set of residues whose pairwise differences give every residue modulo a period.
For any two equal windows, some shift smaller than the period therefore moves both starts to cover
positions, and the short *anchors* that begin there are equal. Only anchors are hashed across the whole
corpus. Each shared anchor is then expanded to its surrounding windows, which are compared by 96-bit hash.
Expanding all occurrences of an anchor together, rather than pairwise, keeps the cost linear for frequent passages.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    MIX_MULTIPLIERS,
    flatten_list_array,
    merge_intervals,
    row_sums,
    find_run_offsets,
    to_list_array,
    to_struct_array,
    ragged_indices,
    window_hashes,
)
from riskloom.llm.tasks import (
    Batches,
    select_texts_by_unique_id,
    map_batches,
    map_texts,
    iter_text_chunks,
    join_results,
)
from riskloom.llm.texts import Spans, Texts
from riskloom.operators.frames import summarize
from riskloom.session import changed_settings
from riskloom.sources.scratch import stored, workspace

_ROWS_PER_BATCH = 2**19
_OCCURRENCE_SCHEMA = "key long, lane int, doc_id long, position int"
# The salt (``lane``) depends on a task's row order, which can change when a lost task is retried on
# shuffled input. Shuffle checksums let Spark detect this and avoid mixing salts from the two attempts.
_SHUFFLE_CHECKSUM_CONF = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences cover every residue modulo ``period``."""
    candidates = (
        (0, *residues)
        for size in count()
        for residues in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def _salt_occurrences(
    extract: Callable[[pa.RecordBatch, Texts], dict], keys: list[str], batches: Batches
) -> Iterator[dict]:
    """Add a salt column, ``lane``, that numbers each key's occurrences within a buffered batch, earliest first.

    Salting limits shuffle skew: even for a hot key, a batch contributes one row per salt value. Only
    salt 0 can hold the first occurrence in the corpus. ``alone`` flags keys that are unique in their batch.
    """

    def add_salt(buffer: list[pa.RecordBatch]) -> dict:
        rows = pa.concat_batches(buffer).sort_by(
            [(name, "ascending") for name in (*keys, "doc_id", "position")]
        )
        group_sizes = np.diff(
            find_run_offsets(*(rows[name].to_numpy() for name in keys))
        )
        group_ids, salts = ragged_indices(group_sizes)
        return dict(
            zip(rows.column_names, rows.columns),
            lane=salts,
            alone=group_sizes[group_ids] == 1,
        )

    buffer = []
    for chunk in iter_text_chunks(batches):
        buffer.append(pa.record_batch(extract(*chunk)))
        if sum(map(len, buffer)) >= _ROWS_PER_BATCH:
            yield add_salt(buffer)
            buffer = []
    if buffer:
        yield add_salt(buffer)


def _build_position_bitmaps(occurrences: DataFrame) -> DataFrame:
    """Aggregate each document's positions into a sparse bitmap column, ``marks``."""
    positions = (
        occurrences.select("doc_id", "position")
        .repartition("doc_id")
        .selectExpr("*", "position DIV 64 AS slot")
    )
    bitmaps = summarize(
        positions, ["doc_id", "slot"], bits="bit_or(shiftleft(1L, position % 64))"
    )
    return summarize(bitmaps, ["doc_id"], marks="collect_list(struct(slot, bits))")


def _decode_position_bitmaps(
    batch: pa.RecordBatch, words: Spans
) -> tuple[np.ndarray, np.ndarray]:
    rows, bitmaps = flatten_list_array(batch["marks"])
    bits = np.unpackbits(
        bitmaps.field("bits").to_numpy().view(np.uint8), bitorder="little"
    )
    bitmap_idx, bit_idx = np.divmod(np.flatnonzero(bits), 64)
    return (
        rows[bitmap_idx],
        words.bounds[rows[bitmap_idx]]
        + bitmaps.field("slot").to_numpy()[bitmap_idx] * 64
        + bit_idx,
    )


def _extract_anchors(
    window: int,
    period: int,
    cover: tuple[int, ...],
    batch: pa.RecordBatch,
    texts: Texts,
) -> dict:
    words, hashes = texts.hashed_words()
    rows, starts = words.windows(window - period + 1)
    positions = starts - words.bounds[rows]
    is_anchor = (
        np.isin(np.arange(period), cover)[positions % period]
        & (words.counts >= window)[rows]
    )
    return {
        "key": window_hashes(hashes, starts[is_anchor], window - period + 1).view(
            np.int64
        ),
        "doc_id": batch["doc_id"].take(rows[is_anchor]),
        "position": positions[is_anchor],
    }


def _expand_anchors(
    window: int, period: int, batch: pa.RecordBatch, texts: Texts
) -> dict:
    """Merge the windows that contain a shared anchor into candidate passages."""
    words = texts.words()
    rows, anchors = _decode_position_bitmaps(batch, words)
    ranges = np.maximum(anchors - period + 1, words.bounds[rows]), np.minimum(
        anchors + window, words.bounds[rows + 1]
    )
    starts, ends = merge_intervals(*ranges, touching=False)
    rows = np.searchsorted(words.bounds, starts, "right") - 1
    return {
        "doc_id": batch["doc_id"].take(rows),
        "position": starts - words.bounds[rows],
        "text": list(texts.slices(words.starts[starts], words.ends[ends - 1])),
    }


def _hash_passage_windows(window: int, batch: pa.RecordBatch, passages: Texts) -> dict:
    words, hashes = passages.hashed_words()
    rows, starts = words.windows(window)
    return {
        "key": window_hashes(hashes, starts, window).view(np.int64),
        "check": window_hashes(hashes, starts, window, MIX_MULTIPLIERS[1]).astype(
            np.int32
        ),
        "doc_id": batch["doc_id"].take(rows),
        "position": batch["position"].to_numpy()[rows] + starts - words.bounds[rows],
    }


def _remove_spans(window: int, batch: pa.RecordBatch, texts: Texts) -> dict:
    words = texts.words()
    _, duplicate_starts = _decode_position_bitmaps(batch, words)
    starts, ends = merge_intervals(
        duplicate_starts, duplicate_starts + window, touching=False
    )
    spans = texts.spans(words.starts[starts], words.ends[ends - 1])
    text_offsets = np.repeat(words.bounds[:-1], spans.counts)
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": row_sums(ends - starts, spans.bounds),
        "spans": to_list_array(
            spans.bounds,
            to_struct_array(start=starts - text_offsets, end=ends - text_offsets),
        ),
        "text": texts.without(spans),
    }


def remove_repeated_words(
    documents: DataFrame, window: int = 20, period: int = 13
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier, ordered by ``doc_id`` and position.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (word
    positions, end exclusive) and the remaining ``text``. Whitespace outside the spans is preserved, and null
    text becomes empty. Rows with a null id are dropped, and the rest are deduplicated by id.
    ``period`` does not affect the result: a longer period gives fewer but shorter anchors, which
    produce more false-positive candidates.
    """
    if not 1 <= period <= window:
        raise ValueError("period must lie between 1 and the window")
    spark = documents.sparkSession
    texts = select_texts_by_unique_id(documents)
    with changed_settings(spark, _SHUFFLE_CHECKSUM_CONF), workspace(
        spark, "anchors"
    ) as scratch:
        extract = partial(
            _salt_occurrences,
            partial(_extract_anchors, window, period, difference_cover(period)),
            ["key"],
        )
        anchors = map_batches(texts, extract, f"{_OCCURRENCE_SCHEMA}, alone boolean")
        shared_anchors = anchors.withColumn(
            "n", F.count("*").over(Window.partitionBy("key", "lane"))
        )
        shared_anchors = scratch.store(
            _build_position_bitmaps(shared_anchors.filter("n > 1 OR NOT alone"))
        )

        expand, schema = (
            partial(_expand_anchors, window, period),
            "doc_id long, position int, text binary",
        )
        passages = scratch.store(
            map_texts(join_results(texts, shared_anchors), expand, schema)
        )

        extract = partial(
            _salt_occurrences, partial(_hash_passage_windows, window), ["key", "check"]
        )
        earliest_first = Window.partitionBy("key", "check", "lane").orderBy(
            "doc_id", "position"
        )
        windows = map_batches(passages, extract, f"{_OCCURRENCE_SCHEMA}, check int")
        duplicates = windows.withColumn(
            "place", F.row_number().over(earliest_first)
        ).filter("lane > 0 OR place > 1")
        duplicates = stored(_build_position_bitmaps(duplicates), "repeated-words")
    schema = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, text binary"
    result = map_texts(
        join_results(texts, duplicates, "left"), partial(_remove_spans, window), schema
    )
    return result.withColumn("text", F.col("text").cast("string"))
