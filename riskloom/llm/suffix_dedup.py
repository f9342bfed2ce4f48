"""Remove all long repeated byte strings, using bucket-pointer refinement of suffixes.

A suffix array of the whole corpus does not fit on one machine, and one row per suffix is too much to
shuffle. Suffixes are therefore bucketed by their minimiser, a q-gram that depends only on their first
``length`` bytes. Suffixes with an equal prefix of that length share a bucket. Adjacent suffixes usually
do too, so they are shuffled together as one text *segment*. Only buckets with several distinct segments
need sorting. An oversized bucket is repartitioned by a longer q-gram; at q = ``length`` all its
segments are equal. Segments are deduplicated by 128-bit hash, and everything else is compared bytewise.

Equal prefixes start at the same offset from their minimiser. Only every eighth suffix, counted from the
minimiser, therefore goes through all refinement passes, and those in between need just one extra pass.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_list_array,
    merge_intervals,
    find_run_offsets,
    to_list_array,
    to_struct_array,
    ragged_indices,
)
from riskloom.llm.tasks import (
    select_texts_by_unique_id,
    map_groups,
    map_texts,
    join_results,
)
from riskloom.llm.texts import Texts
from riskloom.operators.frames import summarize, union
from riskloom.operators.joins import join_skewed_aggregate
from riskloom.sources.scratch import Workspace, stored, workspace

_INITIAL_QGRAM_SIZE = 8
_SEGMENTS_PER_SORT = 512


def bucket_pointers(
    texts: Texts, depth: int, places: np.ndarray | slice = slice(None), step: int = 1
) -> np.ndarray:
    """Sort the suffixes at ``places`` by their first ``depth`` bytes and return each one's bucket start index.

    Suffixes are initially bucketed by their first eight bytes. Each pass sorts the buckets that still
    hold several suffixes by the pointers at a later offset, and updates the pointers in place. The
    next pass can then compare twice as many bytes (prefix doubling). Within a text, ``places`` must
    be ``step`` bytes apart, and ``step`` must divide both eight and ``depth``.
    """
    keys = texts.octets()[places].byteswap()
    sorted_depth = _INITIAL_QGRAM_SIZE
    size = len(keys)
    pointers = np.full(size + depth, -1)
    slots = suffixes = np.arange(size)
    while True:
        order = np.argsort(keys)
        suffixes = suffixes[order]
        buckets = find_run_offsets(keys[order])
        bucket_sizes = np.diff(buckets)
        pointers[suffixes] = np.repeat(slots[buckets[:-1]], bucket_sizes)
        is_tied = np.repeat(bucket_sizes > 1, bucket_sizes)
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        if sorted_depth == depth or not len(slots):
            return pointers[:size]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = pointers[suffixes] * (size + 1) + pointers[suffixes + offset // step]
        sorted_depth = sorted_depth + offset


def _find_suffix_starts(texts: Texts, length: int) -> np.ndarray:
    rows, positions = ragged_indices(np.maximum(texts.sizes - length + 1, 0))
    return texts.bounds[rows] + positions


def _ranges_by_text(
    ids: pa.Array, texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> dict:
    rows = np.searchsorted(texts.bounds, starts, "right") - 1
    return {
        "text_id": ids.take(rows),
        "start": starts - texts.bounds[rows],
        "size": ends - starts,
    }


def _split_by_minimiser(
    length: int, qgram_size: int, batch: pa.RecordBatch, texts: Texts
) -> dict:
    """Group adjacent suffixes into segments by their minimiser, the leftmost q-gram with the lowest rank."""
    min_ranks = (texts.octets() * GOLDEN_RATIO_64 >> 32 << 32) | np.arange(
        len(texts.raw), dtype=np.uint64
    )
    width, n_qgrams = 1, length - qgram_size + 1
    while width < n_qgrams:
        step = min(width, n_qgrams - width)
        min_ranks = np.minimum(min_ranks[:-step], min_ranks[step:])
        width = width + step
    suffixes = _find_suffix_starts(texts, length)
    minimisers = min_ranks[suffixes].astype(np.uint32)
    runs = find_run_offsets(minimisers)
    starts = suffixes[runs[:-1]]
    ends = suffixes[runs[1:] - 1] + length
    qgram_starts = minimisers[runs[:-1]].astype(np.int64)
    return _ranges_by_text(batch["text_id"], texts, starts, ends) | {
        "lead": qgram_starts - starts,
        "bucket": texts.hashes(qgram_starts, qgram_starts + qgram_size).view(np.int64),
        "content": texts.hashes(starts, ends).view(np.int64),
    }


def _find_repeated_suffixes(
    texts: Texts, minimiser_offsets: np.ndarray, length: int
) -> Iterator[np.ndarray]:
    """Yield the start offsets of suffixes that share their first ``length`` bytes with another suffix.

    ``minimiser_offsets`` gives the minimiser's byte offset in each text. Each prefix is compared as a
    *core*, which starts at the next sorted suffix, plus a few bytes before and after it.
    """
    step = math.gcd(length, _INITIAL_QGRAM_SIZE) if length > _INITIAL_QGRAM_SIZE else 1
    depth = max(length - step, _INITIAL_QGRAM_SIZE)
    phases = minimiser_offsets % step
    octets = texts.octets()
    rows, core_idx = ragged_indices((texts.sizes - phases) // step)
    text_starts = texts.bounds[rows]
    text_ends = texts.bounds[rows + 1] - 1
    cores = text_starts + phases[rows] + step * core_idx
    pointers = bucket_pointers(texts, depth, cores, step)
    shared = (cores + depth <= text_ends) & (np.bincount(pointers)[pointers] > 1)
    cores = cores[shared]
    pointers = pointers[shared]
    text_starts = text_starts[shared]
    text_ends = text_ends[shared]
    for head_size in range(step):
        in_bounds = (cores - head_size >= text_starts) & (
            cores - head_size + length <= text_ends
        )
        starts = cores[in_bounds] - head_size
        tail_size = length - depth - head_size
        heads = octets[starts] & 256**head_size - 1
        tails = octets[starts + head_size + depth] & 256**tail_size - 1
        keys = (
            pointers[in_bounds] * len(starts)
            + np.unique(tails << 8 * head_size | heads, return_inverse=True)[1]
        )
        _, buckets, bucket_sizes = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        yield starts[bucket_sizes[buckets] > 1]


def _sort_buckets(
    length: int, batch: pa.RecordBatch, buckets: np.ndarray
) -> Iterator[dict]:
    """Sort each bucket's suffixes and yield the segment ranges covered by a repeated ``length``-byte prefix."""
    for start, end in pairwise(
        buckets[find_run_offsets(buckets[:-1] // _SEGMENTS_PER_SORT)]
    ):
        texts = Texts.of(batch["text"][start:end])
        repeated = np.concatenate(
            list(
                _find_repeated_suffixes(
                    texts, batch["lead"][start:end].to_numpy(), length
                )
            )
        )
        yield _ranges_by_text(
            batch["text_id"][start:end],
            texts,
            *merge_intervals(repeated, repeated + length),
        )


def _extract_segments(batch: pa.RecordBatch, texts: Texts) -> dict:
    """Extract the segments listed in ``wanted``. SQL's ``substring`` would copy the whole text for each one."""
    rows, segments = flatten_list_array(batch["wanted"])
    starts = texts.bounds[rows] + segments.field("start").to_numpy()
    return {name: segments.field(name) for name in ("bucket", "lead", "crowded")} | {
        "text_id": segments.field("stretch_id"),
        "text": pa.array(
            texts.slices(starts, starts + segments.field("size").to_numpy()),
            pa.binary(),
        ),
    }


def _find_candidate_segments(
    texts: DataFrame, distinct_segments: DataFrame, max_bucket: int
) -> DataFrame:
    """Return the bytes of every distinct segment that shares its bucket with another."""
    bucket_sizes = summarize(distinct_segments, ["bucket"], n="count(*)").filter(
        "n > 1"
    )
    position_fields = "first.start, first.size, first.lead"
    candidates = summarize(
        join_skewed_aggregate(distinct_segments, bucket_sizes, "bucket"),
        ["first.text_id"],
        wanted=f"collect_list(struct(stretch_id, bucket, {position_fields}, n > {max_bucket} AS crowded))",
    )
    schema = "text_id long, bucket long, lead int, crowded boolean, text binary"
    return map_texts(
        join_results(texts, candidates, key="text_id"), _extract_segments, schema
    )


def _find_repeated_ranges(
    texts: DataFrame,
    length: int,
    qgram_sizes: list[int],
    max_bucket: int,
    scratch: Workspace,
) -> DataFrame:
    """Return ranges (``text_id``, ``start``, ``size``) that together cover all repeated strings in the texts."""
    range_schema = "text_id long, start int, size int"
    split = partial(_split_by_minimiser, length, qgram_sizes[0])
    segments = scratch.store(
        map_texts(texts, split, f"{range_schema}, lead int, bucket long, content long")
    )
    shared_buckets = (
        summarize(segments, ["bucket"], n="count(*)").filter("n > 1").select("bucket")
    )
    segments = scratch.store(join_skewed_aggregate(segments, shared_buckets, "bucket"))
    first_occurrence = "min(struct(text_id, start, size, lead))"
    distinct_segments = summarize(
        segments, ["bucket", "content"], copies="count(*)", first=first_occurrence
    )
    distinct_segments = scratch.store(
        distinct_segments.withColumn("stretch_id", F.monotonically_increasing_id())
    )

    range_dfs = [
        distinct_segments.filter("copies > 1").selectExpr(
            "stretch_id AS text_id", "0 AS start", "first.size"
        )
    ]
    if qgram_sizes[0] < length:
        candidates = scratch.store(
            _find_candidate_segments(texts, distinct_segments, max_bucket)
        )
        sortable = candidates.filter("NOT crowded")
        oversized = candidates.filter("crowded")
        range_dfs.append(
            map_groups(sortable, "bucket", partial(_sort_buckets, length), range_schema)
        )
        if not oversized.isEmpty():
            range_dfs.append(
                _find_repeated_ranges(
                    oversized.select("text_id", "text"),
                    length,
                    qgram_sizes[1:],
                    max_bucket,
                    scratch,
                )
            )

    segment_ranges = (
        union(range_dfs)
        .toDF("stretch_id", "offset", "size")
        .join(distinct_segments, "stretch_id")
    )
    text_ranges = join_skewed_aggregate(
        segments.drop("size"),
        segment_ranges.select("bucket", "content", "offset", "size"),
        ["bucket", "content"],
    )
    return text_ranges.selectExpr("text_id", "start + offset AS start", "size")


def _remove_spans(batch: pa.RecordBatch, texts: Texts) -> dict:
    rows, ranges = flatten_list_array(batch["ranges"])
    starts = texts.bounds[rows] + ranges.field("start").to_numpy()
    spans = texts.spans(
        *merge_intervals(starts, starts + ranges.field("size").to_numpy())
    )
    text_offsets = np.repeat(texts.bounds[:-1], spans.counts)
    return {
        "doc_id": batch["text_id"],
        "n_bytes": texts.sizes,
        "spans": to_list_array(
            spans.bounds,
            to_struct_array(
                start=spans.starts - text_offsets, end=spans.ends - text_offsets
            ),
        ),
        "kept": texts.without(spans),
    }


def remove_repeated_bytes(
    documents: DataFrame, length: int = 400, max_bucket: int = 1024
) -> DataFrame:
    """Remove all occurrences of every ``length``-byte string that occurs more than once.

    Returns one row per document with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte offsets,
    end exclusive) and the ``kept`` bytes, which are binary because a span may split a multi-byte character.
    Occurrences may overlap or share a document, but never cross documents. Nothing is removed from null
    or short texts. Rows with a null id are dropped, and the rest are deduplicated by id. ``max_bucket``
    limits how many segments of one bucket are sorted together; it does not affect the result.
    """
    if length < _INITIAL_QGRAM_SIZE:
        raise ValueError(f"length must be at least {_INITIAL_QGRAM_SIZE}")
    texts = select_texts_by_unique_id(documents).selectExpr(
        "doc_id AS text_id", "binary(text) AS text"
    )
    qgram_sizes = sorted(
        {max(length // 3, _INITIAL_QGRAM_SIZE), length - length // 16, length}
    )
    with workspace(documents.sparkSession, "suffixes") as scratch:
        ranges = _find_repeated_ranges(texts, length, qgram_sizes, max_bucket, scratch)
        ranges = stored(
            summarize(ranges, ["text_id"], ranges="collect_list(struct(start, size))"),
            "repeated-bytes",
        )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_texts(
        join_results(texts, ranges, "left", "text_id"), _remove_spans, schema
    )
