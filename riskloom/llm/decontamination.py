"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Benchmark items and documents are normalized the same way: A to Z are lowercased, and each run of
non-alphanumeric ASCII characters becomes one space. The automaton holds every word n-gram of every item,
padded with a space on each side, so one scan of a document finds all whole-word matches without a shuffle.
Spark builds and deduplicates the n-grams. If they exceed a task's memory, they are sharded across several
automata, each of which scans the documents.
"""

import math
import re
from collections.abc import Callable, Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    sizes_to_offsets,
    merge_intervals,
    to_list_array,
    to_struct_array,
)
from riskloom.llm.tasks import map_texts, apply_text_udf
from riskloom.llm.texts import LETTER_OR_DIGIT, NORMALIZE_WORDS, Texts
from riskloom.operators.frames import summarize
from riskloom.sources.scratch import stored, workspace

# An automaton uses up to about 50 bytes of memory per pattern byte.
_MEMORY_PER_PATTERN_BYTE = 50
# Memory reserved for a Python worker's libraries and its batch of texts.
_WORKER_BYTES = 2**28
MIN_PATTERN_BYTES = 2**22

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_MATCHES_TYPE = f"struct<n_words: long, item_ids: array<string>, spans: {_SPANS_TYPE}>"


def _parse_memory_bytes(setting: str) -> int:
    """Parse a memory setting such as ``4g`` into bytes. The default unit is MiB."""
    number, unit = re.fullmatch(r"(\d+)([bkmgtp]?)b?", setting.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "m")


def automaton_capacity(spark: SparkSession) -> int:
    """Return the maximum pattern bytes per automaton, with a floor of ``MIN_PATTERN_BYTES``.

    Each running task builds its own automaton outside the JVM heap, so an executor's tasks share
    ``spark.executor.pyspark.memory`` or, if that is not set, the executor's memory overhead.
    """
    get_conf = spark.conf.get
    heap_bytes = _parse_memory_bytes(get_conf("spark.executor.memory", "1g"))
    configured_memory = get_conf("spark.executor.pyspark.memory", None) or get_conf(
        "spark.executor.memoryOverhead", None
    )
    available_bytes = (
        _parse_memory_bytes(configured_memory)
        if configured_memory
        else heap_bytes * float(get_conf("spark.executor.memoryOverheadFactor", "0.1"))
    )
    cores = int(
        get_conf("spark.executor.cores", None) or spark.sparkContext.defaultParallelism
    )
    task_slots = max(cores // int(get_conf("spark.task.cpus", "1")), 1)
    return max(
        (int(available_bytes) // task_slots - _WORKER_BYTES)
        // _MEMORY_PER_PATTERN_BYTE,
        MIN_PATTERN_BYTES,
    )


def _extract_item_patterns(window: int, batch: pa.RecordBatch, items: Texts) -> dict:
    row_indices, patterns = [], []
    for row_index, item in enumerate(items):
        words = item.translate(NORMALIZE_WORDS).split()
        starts = range(max(len(words) - window, 0) + bool(words))
        patterns += (b" ".join(words[start : start + window]) for start in starts)
        row_indices += [row_index] * len(starts)
    return {
        "item_id": batch["item_id"].take(pa.array(row_indices, pa.int64())),
        "pattern": pa.array(patterns, pa.binary()),
    }


def _iter_pattern_batches(
    benchmark: DataFrame, window: int, max_bytes: int | None
) -> Iterator[pa.Table]:
    """Yield distinct n-grams (``pattern``) and their ``item_ids`` in one or more batches of about ``max_bytes``."""
    spark = benchmark.sparkSession
    items = benchmark.selectExpr("string(item_id)", "binary(string(text)) AS text")
    ngrams = map_texts(
        items, partial(_extract_item_patterns, window), "item_id string, pattern binary"
    )
    patterns = summarize(ngrams, ["pattern"], item_ids="collect_set(item_id)")
    # Each item id uses about as much memory as one extra pattern byte.
    total_bytes = (
        patterns.selectExpr("sum(length(pattern) + size(item_ids))").first()[0] or 0
    )
    n_batches = math.ceil(total_bytes / (max_bytes or automaton_capacity(spark)))
    if n_batches <= 1:
        yield patterns.toArrow()
        return
    with workspace(spark, "windows", frees_shuffles=False) as scratch:
        patterns = scratch.store(patterns)
        for batch_index in range(n_batches):
            yield patterns.filter(
                F.pmod(F.xxhash64("pattern"), F.lit(n_batches)) == batch_index
            ).toArrow()


def _find_matches(automaton: ahocorasick.Automaton, texts: Texts) -> pa.Array:
    words = texts.words(LETTER_OR_DIGIT)
    normalized = texts.classify(NORMALIZE_WORDS).copy()
    keep_mask = normalized != ord(" ")
    keep_mask[words.ends] = True
    search_text = " " + normalized[keep_mask].tobytes().decode("latin-1")
    matches = list(automaton.iter(search_text)) if len(automaton) else []

    # Each match ends on the space before the next word, whose index maps the match back to the original text.
    end_words = np.searchsorted(
        sizes_to_offsets(words.ends - words.starts + 1), [end for end, _ in matches]
    )
    first_words = end_words - np.array(
        [n_words for _, (n_words, _) in matches], np.int64
    )
    row_indices = np.searchsorted(words.bounds, first_words, "right") - 1
    valid_indices = np.flatnonzero(end_words <= words.bounds[row_indices + 1])
    item_ids = [set() for _ in range(len(texts))]
    for match_index, row_index in zip(
        valid_indices.tolist(), row_indices[valid_indices].tolist()
    ):
        item_ids[row_index].update(matches[match_index][1][1])

    first_words, end_words = merge_intervals(
        first_words[valid_indices], end_words[valid_indices], touching=False
    )
    spans = texts.spans(words.starts[first_words], words.ends[end_words - 1])
    (start, end), doc_word_offsets = texts.code_points(spans), np.repeat(
        words.bounds[:-1], spans.counts
    )
    span_structs = to_struct_array(
        first_word=first_words - doc_word_offsets,
        end_word=end_words - doc_word_offsets,
        start=start,
        end=end,
    )
    return to_struct_array(
        n_words=words.counts,
        item_ids=pa.array(map(sorted, item_ids), pa.list_(pa.string())),
        spans=to_list_array(spans.bounds, span_structs),
    )


def _iter_match_columns(
    benchmark: DataFrame, window: int, max_bytes: int | None
) -> Iterator[Column]:
    """Yield one column expression per pattern batch, containing that batch's matches in ``text``."""

    def build_matcher(patterns: pa.Table) -> Callable[[Texts], pa.Array]:
        automaton = ahocorasick.Automaton()
        for pattern, item_ids in zip(
            patterns["pattern"].to_pylist(), patterns["item_ids"].to_pylist()
        ):
            automaton.add_word(
                f" {pattern.decode('latin-1')} ", (pattern.count(b" ") + 1, item_ids)
            )
        automaton.make_automaton()
        return partial(_find_matches, automaton)

    return (
        apply_text_udf(partial(build_matcher, patterns), _MATCHES_TYPE)
        for patterns in _iter_pattern_batches(benchmark, window, max_bytes)
    )


def _merge_matches(left: Column, right: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last_span = F.try_element_at(acc, F.lit(-1))
        merged_span = last_span.withField(
            "end_word", F.greatest(last_span.end_word, span.end_word)
        )
        merged_span = merged_span.withField("end", F.greatest(last_span.end, span.end))
        updated_spans = F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged_span)
        return F.when(span.first_word < last_span.end_word, updated_spans).otherwise(
            F.array_append(acc, span)
        )

    return F.struct(
        left.n_words.alias("n_words"),
        F.array_sort(F.array_union(left.item_ids, right.item_ids)).alias("item_ids"),
        F.aggregate(
            F.array_sort(F.concat(left.spans, right.spans)),
            F.array().cast(_SPANS_TYPE),
            merge_span,
        ).alias("spans"),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_pattern_bytes: int | None = None,
) -> DataFrame:
    """Search each row for n-grams of ``window`` words from any benchmark item (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, the matched ``item_ids`` (sorted strings), the matched ``spans``
    (word and code point offsets in the original text, end-exclusive) and ``n_hit``, the number of
    words in those spans. An item shorter than ``window`` is a single pattern, an item with no words
    matches nothing, and an item with a null id contributes to ``spans`` but not to ``item_ids``.
    Null texts have no words. If the distinct n-grams exceed ``max_pattern_bytes`` (default:
    ``automaton_capacity``), they are split across several automata that run sequentially. The result
    is the same, but each additional automaton costs another write and scan of the documents.
    """
    match_cols = _iter_match_columns(benchmark, window, max_pattern_bytes)
    matches_df = documents.select("doc_id", "text", next(match_cols).alias("found"))
    for match_col in match_cols:
        matches_df = stored(matches_df, "contamination").withColumn("more", match_col)
        matches_df = matches_df.select(
            "doc_id",
            "text",
            _merge_matches(F.col("found"), F.col("more")).alias("found"),
        )
    n_matched_words = F.expr(
        "aggregate(spans, 0L, (n, span) -> n + span.end_word - span.first_word)"
    )
    return matches_df.select("doc_id", "found.*").withColumn("n_hit", n_matched_words)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_pattern_bytes: int | None = None,
) -> DataFrame:
    """Drop rows that match the benchmark (see ``find_contamination``), preserving all columns."""
    for batch_index, match_col in enumerate(
        _iter_match_columns(benchmark, window, max_pattern_bytes)
    ):
        documents = (
            stored(documents, "decontaminated") if batch_index else documents
        ).filter(F.size(match_col.spans) == 0)
    return documents
