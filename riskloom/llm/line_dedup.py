"""Deduplicate lines within one word edit of an earlier line, using a deletion-neighbourhood join.

A line's neighbourhood is the line itself plus every variant with one word deleted. Two lines are one
substitution apart if they share a variant with the same deletion position (``gap``), and one insertion
apart if a variant of one equals the other. Including the gap in the join key means each line only has
to be compared with the earliest line per key, avoiding an all-pairs comparison.

A single edit leaves either the first or the last half of a line intact. Lines that share neither half
with another line cannot match, so they are filtered out before the variants are shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    flatten_list_array,
    mix64,
    row_sums,
    prefix_sums,
    to_list_array,
    ragged_indices,
)
from riskloom.llm.tasks import (
    Batches,
    deduplicate_by_id,
    select_texts_by_unique_id,
    map_batches,
    map_texts,
    join_results,
)
from riskloom.llm.texts import Spans, Texts
from riskloom.operators.frames import summarize, union
from riskloom.operators.joins import join_skewed_aggregate
from riskloom.sources.scratch import Workspace, stored, workspace

_WHOLE_LINE = -1


def within_one_edit(left: list, right: list) -> bool:
    """Return whether two sequences differ by at most one insertion, deletion or substitution."""
    shorter, longer = sorted((left, right), key=len)
    prefix_len = next(
        (i for i, pair in enumerate(zip(shorter, longer)) if pair[0] != pair[1]),
        len(shorter),
    )
    return (
        longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def _positional_hashes(hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Combine each word hash with its position. Summing the results gives the hash of the sequence."""
    return mix64(hashes + positions.astype(np.uint64) * GOLDEN_RATIO_64)


def _is_removable(
    texts: Texts, lines: Spans, word_bytes: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Flag lines with a Unicode letter or digit, or with at least ``min_bytes`` non-whitespace bytes."""
    removable = word_bytes > 0
    short_idx = np.flatnonzero(removable & (word_bytes < min_bytes))
    contents = texts.slices(lines.starts[short_idx], lines.ends[short_idx])
    removable[short_idx] = [
        any(map(str.isalnum, line.decode(errors="replace"))) for line in contents
    ]
    return removable


def _fingerprint_lines(
    min_bytes: int, min_words: int, batch: pa.RecordBatch, texts: Texts
) -> dict:
    """Compute a 128-bit fingerprint and prefix/suffix blocking keys (``halves``) for each removable line."""
    lines, (words, hashes) = texts.lines(), texts.hashed_words()
    offsets = np.append(np.searchsorted(words.starts, lines.starts), len(words))
    word_counts = np.diff(offsets)
    line_idx, positions = ragged_indices(word_counts)
    forward_sums = prefix_sums(_positional_hashes(hashes, positions))
    backward_sums = prefix_sums(
        _positional_hashes(hashes, positions - word_counts[line_idx])
    )

    removable_idx = np.flatnonzero(
        _is_removable(
            texts, lines, row_sums(words.ends - words.starts, offsets), min_bytes
        )
    )
    starts = offsets[removable_idx]
    ends = offsets[removable_idx + 1]
    word_counts = word_counts[removable_idx]
    # The half length comes from the shorter line of a pair: either this line or one with a word fewer.
    # Round it down to an even number so that both cases usually produce the same key.
    half_len = word_counts // 4 * 2
    shorter_half_len = (word_counts - 1) // 4 * 2
    blocking_keys = np.stack(
        [
            forward_sums[starts + length] - forward_sums[starts]
            for length in (half_len, shorter_half_len)
        ]
        + [
            backward_sums[ends] - backward_sums[ends - length] + GOLDEN_RATIO_64
            for length in (half_len, shorter_half_len)
        ],
        axis=1,
    )
    key_mask = np.stack(
        [
            word_counts >= min_words,
            (word_counts > min_words) & (shorter_half_len < half_len),
        ]
        * 2,
        axis=1,
    )
    rows, line_nos = ragged_indices(lines.counts)
    return {
        "doc_id": batch["doc_id"].take(rows[removable_idx]),
        "line_no": line_nos[removable_idx],
        "key": (forward_sums[ends] - forward_sums[starts]).view(np.int64),
        "check": (backward_sums[ends] - backward_sums[starts]).view(np.int64),
        "halves": to_list_array(
            sizes_to_offsets(key_mask.sum(axis=1)),
            blocking_keys[key_mask].view(np.int64),
        ),
    }


def _extract_lines(batch: pa.RecordBatch, texts: Texts) -> dict:
    lines, (rows, line_nos) = texts.lines(), flatten_list_array(batch["line_nos"])
    line_idx = lines.bounds[rows] + line_nos.to_numpy()
    contents = list(texts.slices(lines.starts[line_idx], lines.ends[line_idx]))
    return {"doc_id": batch["doc_id"].take(rows), "line_no": line_nos, "text": contents}


def _deletion_neighbourhoods(batch: pa.RecordBatch, lines: Texts) -> dict:
    words, hashes = lines.hashed_words()
    rows, positions = ragged_indices(words.counts)
    hash_sums = prefix_sums(_positional_hashes(hashes, positions))
    shifted_sums = prefix_sums(_positional_hashes(hashes, positions - 1))
    variant_hashes = (
        hash_sums[:-1]
        - hash_sums[words.bounds[rows]]
        + shifted_sums[words.bounds[rows + 1]]
        - shifted_sums[1:]
    )
    rows = np.concatenate([rows, np.arange(len(lines))])
    return {
        "doc_id": batch["doc_id"].take(rows),
        "line_no": batch["line_no"].take(rows),
        "variant": np.concatenate(
            [variant_hashes, np.diff(hash_sums[words.bounds])]
        ).view(np.int64),
        "gap": np.concatenate([positions, np.full(len(lines), _WHOLE_LINE)]),
    }


def _verify_candidates(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        pairs = zip(batch["text"].to_pylist(), batch["earlier_text"].to_pylist())
        matches = batch.filter(
            pa.array(
                [within_one_edit(a.split(), b.split()) for a, b in pairs], pa.bool_()
            )
        )
        yield {"doc_id": matches["doc_id"], "line_no": matches["line_no"]}


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    return join_skewed_aggregate(
        df, summarize(df, [key], n="count(*)").filter("n > 1").select(key), key
    )


def _find_near_duplicate_lines(
    texts: DataFrame, distinct_lines: DataFrame, scratch: Workspace
) -> DataFrame:
    """Return the distinct lines that are one word edit away from an earlier line."""
    candidates = _filter_duplicate_keys(
        distinct_lines.selectExpr("doc_id", "line_no", "explode(halves) AS half"),
        "half",
    )
    candidates_by_doc = scratch.store(
        summarize(candidates, ["doc_id"], line_nos="collect_set(line_no)")
    )
    lines = scratch.store(
        map_texts(
            join_results(texts, candidates_by_doc),
            _extract_lines,
            "doc_id long, line_no int, text binary",
        )
    )

    variants = map_texts(
        lines,
        _deletion_neighbourhoods,
        "doc_id long, line_no int, variant long, gap int",
    )
    variants = scratch.store(
        _filter_duplicate_keys(variants, "variant").selectExpr(
            "variant", "gap", "struct(doc_id, line_no) AS line"
        )
    )
    variants = variants.withColumn("whole", F.col("gap") == _WHOLE_LINE)
    earliest_same_gap = summarize(variants, ["variant", "gap"], earlier="min(line)")
    earliest_other_length = summarize(
        variants.withColumn("whole", ~F.col("whole")),
        ["variant", "whole"],
        earlier="min(line)",
    )
    matches = [
        join_skewed_aggregate(variants, earliest_same_gap, ["variant", "gap"]),
        join_skewed_aggregate(variants, earliest_other_length, ["variant", "whole"]),
    ]
    pairs = (
        union(matches).filter("earlier < line").select("line.*", "earlier").distinct()
    )

    earlier_lines = lines.selectExpr(
        "struct(doc_id, line_no) AS earlier", "text AS earlier_text"
    )
    pairs = pairs.join(lines, ["doc_id", "line_no"]).join(earlier_lines, "earlier")
    return map_batches(pairs, _verify_candidates, "doc_id long, line_no int")


def find_repeated_lines(
    documents: DataFrame, min_bytes: int = 10, min_words: int = 8
) -> DataFrame:
    """Return ``doc_id`` and the zero-based numbers of repeated lines (``removed``) per affected document.

    Lines are compared as word sequences, ignoring whitespace, and ordered by ``doc_id`` and line
    number. A line is repeated if it equals an earlier line in the input, or if both have at least
    ``min_words`` words and differ by one word insertion, deletion or substitution. Lines containing a
    letter or digit are compared regardless of length. Only formatting lines are exempt: blank lines,
    and lines with only punctuation or symbols totalling under ``min_bytes`` bytes, such as lone brackets.
    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    texts = select_texts_by_unique_id(documents)
    schema = "doc_id long, line_no int, key long, check long, halves array<long>"
    with workspace(documents.sparkSession, "lines") as scratch:
        lines = scratch.store(
            map_texts(texts, partial(_fingerprint_lines, min_bytes, min_words), schema)
        )
        key_matches = scratch.store(_filter_duplicate_keys(lines.drop("halves"), "key"))
        first_occurrences = summarize(
            key_matches, ["key", "check"], first="min(struct(doc_id, line_no))"
        )
        exact_duplicates = join_skewed_aggregate(
            key_matches, first_occurrences, ["key", "check"]
        ).filter("first < struct(doc_id, line_no)")
        exact_duplicates = scratch.store(exact_duplicates.select("doc_id", "line_no"))
        near_duplicates = _find_near_duplicate_lines(
            texts, lines.join(exact_duplicates, ["doc_id", "line_no"], "anti"), scratch
        )
        duplicates_by_doc = summarize(
            union([exact_duplicates, near_duplicates]),
            ["doc_id"],
            removed="sort_array(collect_set(line_no))",
        )
        return stored(duplicates_by_doc, "repeated-lines")


def _remove_lines(text: Column, removed_line_nos: Column) -> Column:
    lines = F.split(text, "\n")
    # Take the set difference of the line numbers first so the cost stays linear for texts with many lines.
    remaining_lines = F.transform(
        F.array(lines),
        lambda arr: F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(arr) - 1), removed_line_nos),
            lambda i: arr[i],
        ),
    )
    return F.when(removed_line_nos.isNull(), text).otherwise(
        F.array_join(remaining_lines[0], "\n")
    )


def remove_repeated_lines(
    documents: DataFrame, min_bytes: int = 10, min_words: int = 8
) -> DataFrame:
    """Remove the lines identified by ``find_repeated_lines``.

    Returns one row per document with ``doc_id``, ``n_lines``, the ``removed`` line numbers, and the
    remaining lines, unchanged, as ``text``. Null text becomes an empty string, counted as one blank line.
    """
    texts = select_texts_by_unique_id(documents).fillna({"text": ""})
    return join_results(
        texts, find_repeated_lines(texts, min_bytes, min_words), "left"
    ).select(
        "doc_id",
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce("removed", F.array()).alias("removed"),
        _remove_lines(F.col("text"), F.col("removed")).alias("text"),
    )


def drop_repeated_lines(
    documents: DataFrame, min_bytes: int = 10, min_words: int = 8
) -> DataFrame:
    """Remove repeated lines, preserving all columns. Documents that lose all their words are dropped."""
    df = deduplicate_by_id(documents).select("doc_id", F.struct("*").alias("row"))
    df = join_results(df, find_repeated_lines(documents, min_bytes, min_words), "left")
    df = df.withColumn(
        "row",
        F.col("row").withField(
            "text", _remove_lines(F.col("row.text"), F.col("removed"))
        ),
    )
    return df.filter(F.col("removed").isNull() | F.col("row.text").rlike(r"\S")).select(
        "row.*"
    )
