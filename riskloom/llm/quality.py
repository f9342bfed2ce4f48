"""Evaluate document quality with heuristic rules and a score comparing trusted text to raw text.

Trusted and raw text are each modeled as a multinomial over hashed token unigrams and bigrams, where a
token is an alphanumeric run or a run of punctuation. A document's score is the log-likelihood ratio
of the two models, normalized by its n-gram count.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    merge_intervals,
    mix64,
    row_sums,
    find_run_offsets,
    to_struct_array,
    ragged_indices,
    window_hashes,
)
from riskloom.llm.tasks import (
    Batches,
    map_batches,
    apply_text_udf,
    iter_text_chunks,
    join_labels,
)
from riskloom.llm.texts import (
    UTF8_CONTINUATION,
    LETTER_OR_DIGIT,
    Spans,
    Texts,
    byte_table,
)

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20

_SYMBOL = byte_table(lambda byte: byte in b"#*$%&|<>")
_TOKEN_CLASS = byte_table(
    lambda byte: 0 if byte.isspace() else 1 + LETTER_OR_DIGIT[ord(byte)]
)
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"


def _hash_ngrams(texts: Texts, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    classes = texts.classify(_TOKEN_CLASS)
    run_offsets = find_run_offsets(classes)
    token_runs = np.flatnonzero(classes[run_offsets[:-1]])
    tokens = texts.spans(run_offsets[token_runs], run_offsets[token_runs + 1])
    hashes = texts.hashes(tokens.starts, tokens.ends)
    rows, window_starts = tokens.windows(2)
    ngram_hashes = np.concatenate([hashes, window_hashes(hashes, window_starts, 2)])
    return np.concatenate([ragged_indices(tokens.counts)[0], rows]), (
        (ngram_hashes >> 32) * buckets >> 32
    ).view(np.int64)


def _count_buckets(buckets: int, batches: Batches) -> Iterator[dict]:
    raw_counts, trusted_counts = np.zeros((2, buckets), np.int64)
    for batch, texts in iter_text_chunks(batches):
        rows, bucket_ids = _hash_ngrams(texts, buckets)
        raw_counts += np.bincount(bucket_ids, minlength=buckets)
        trusted_counts += np.bincount(
            bucket_ids[batch["trusted"].is_valid().to_numpy(False)[rows]],
            minlength=buckets,
        )
    nonempty = np.flatnonzero(raw_counts)
    yield {
        "bucket": nonempty,
        "raw": raw_counts[nonempty],
        "trusted": trusted_counts[nonempty],
    }


def fit_log_ratios(
    documents: DataFrame, trusted: DataFrame, buckets: int = 10_000, prior: float = 1.0
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in trusted documents to that in all documents.

    ``trusted`` lists the ``doc_id`` of the target documents. Counts cover every document, without sampling.
    The trusted model is smoothed toward the raw model with ``prior`` pseudocounts per bucket, so rare
    buckets carry little weight and all log ratios are 0 if there is no trusted text.
    """
    labeled_df = join_labels(
        documents,
        trusted.select("doc_id", F.lit(True).alias("trusted")).distinct(),
        "left",
    )
    counts_df = map_batches(
        labeled_df,
        partial(_count_buckets, buckets),
        "bucket int, raw long, trusted long",
    )
    totals = (
        counts_df.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
        .toArrow()
    )
    raw_counts, trusted_counts = (
        np.bincount(totals["bucket"], totals[name], buckets)
        for name in ("raw", "trusted")
    )
    raw_probs = (raw_counts + prior) / (raw_counts.sum() + prior * buckets)
    pseudocounts = raw_probs * prior * buckets
    return np.log(
        (trusted_counts + pseudocounts)
        / (trusted_counts.sum() + pseudocounts.sum())
        / raw_probs
    )


def _count_duplicate_lines(texts: Texts, words: Spans) -> np.ndarray:
    lines = texts.lines()
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    lines = texts.spans(lines.starts[has_words], lines.ends[has_words])
    line_texts = list(texts.slices(lines.starts, lines.ends))
    offsets = lines.bounds.tolist()
    return lines.counts - [
        len(set(line_texts[start:end])) for start, end in zip(offsets, offsets[1:])
    ]


def _count_repeated_words(words: Spans, hashes: np.ndarray) -> np.ndarray:
    rows, window_starts = words.windows(REPEAT_WINDOW)
    keys = window_hashes(hashes, window_starts, REPEAT_WINDOW) + mix64(rows)
    order = np.argsort(keys)
    group_sizes = np.diff(find_run_offsets(keys[order]))
    repeated_starts = window_starts[order[np.repeat(group_sizes > 1, group_sizes)]]
    starts, ends = merge_intervals(
        repeated_starts, repeated_starts + REPEAT_WINDOW, touching=False
    )
    return row_sums(ends - starts, np.searchsorted(starts, words.bounds))


def _compute_metrics(log_ratios: np.ndarray, texts: Texts) -> pa.Array:
    def count_matching_bytes(table: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                np.flatnonzero(texts.classify(table).view(bool)), texts.bounds
            )
        )

    words, hashes = texts.hashed_words()
    rows, bucket_ids = _hash_ngrams(texts, len(log_ratios))
    return to_struct_array(
        n_words=words.counts,
        word_chars=row_sums(words.ends - words.starts, words.bounds)
        - count_matching_bytes(UTF8_CONTINUATION),
        n_symbols=count_matching_bytes(_SYMBOL),
        n_dup_lines=_count_duplicate_lines(texts, words),
        n_repeat_words=_count_repeated_words(words, hashes),
        score=np.bincount(rows, log_ratios[bucket_ids], len(texts))
        / np.bincount(rows, minlength=len(texts)).clip(1),
    )


def evaluate_quality(
    documents: DataFrame, log_ratios: np.ndarray, threshold: float = -0.15
) -> DataFrame:
    """Compute quality metrics and filter flags for each row.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines that contain a word and duplicate an earlier line), ``n_repeat_words`` (words
    in 5-grams repeated within the text), ``score`` (nats per n-gram), ``base_failed`` (too few words
    or too many repeated words) and ``kept`` (not ``base_failed``, and ``score >= threshold``).
    Raw text is mostly good, so good documents score near 0 and the default threshold is negative.
    Null or empty text gets 0 for every metric and fails.
    """
    metrics = apply_text_udf(
        lambda: partial(_compute_metrics, log_ratios), _METRICS_SCHEMA
    )
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    metrics_df = documents.select("doc_id", metrics.alias("measures")).select(
        "doc_id", "measures.*"
    )
    metrics_df = metrics_df.withColumn("base_failed", F.expr(failure_condition))
    return metrics_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= threshold)
    )
