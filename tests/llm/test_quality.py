import random
import re
from collections import Counter

import numpy as np

from riskloom.llm import quality, queries, tasks
from riskloom.llm.corpus import read_table
from tests.llm.made_up_texts import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_TEXTS,
    deduplicate_by_id,
    generate_text,
    collect_by_id,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_metrics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_quality_metrics_match_reference(documents):
    rng = random.Random(7)
    five_gram = generate_text(rng, 5)
    rows = [
        *EDGE_CASE_TEXTS,
        "a <b>\n \n \na <b>\na <b> \na <b>",
        five_gram,
        five_gram,
        generate_text(rng, 90_000),
    ]
    rows += [
        f"{five_gram} {generate_text(rng, n_filler_words)} {five_gram}"
        for n_filler_words in (39, 40)
    ]
    result_df = quality.evaluate_quality(documents(rows), np.zeros(16))
    assert collect_by_id(result_df, *METRIC_COLUMNS) == {
        doc_id: reference_quality_metrics(text)
        for doc_id, text in deduplicate_by_id(rows).items()
    }


def test_rejects_text_dissimilar_to_trusted_documents(documents, monkeypatch):
    rng = random.Random(8)
    rows = [generate_text(rng, 300) for _ in range(90)] + [
        generate_text(rng, 300).replace(" ", " ~~ ") for _ in range(10)
    ]
    corpus_df = documents(rows)
    trusted_df = corpus_df.filter("doc_id < 45")
    log_ratios = quality.fit_log_ratios(corpus_df, trusted_df, buckets=512)
    assert collect_by_id(quality.evaluate_quality(corpus_df, log_ratios), "kept") == {
        doc_id: (doc_id < 90,) for doc_id in range(100)
    }

    monkeypatch.setattr(tasks, "MAX_BROADCAST_LABELS", 0)
    assert np.array_equal(
        quality.fit_log_ratios(corpus_df, trusted_df.union(trusted_df), buckets=512),
        log_ratios,
    )


def test_falls_back_to_rules_without_trusted_documents(documents):
    for rows in ([], EDGE_CASE_ID_ROWS):
        log_ratios = quality.fit_log_ratios(documents(rows), documents([]))
        assert np.allclose(log_ratios, 0)
        assert len(
            quality.evaluate_quality(documents(rows), log_ratios).collect()
        ) == len(rows)


def test_query_matches_reference_and_labels_on_sample_corpus(
    spark, sample_dir, sample_texts
):
    result_df = queries.quality_verdicts(spark, sample_dir)
    assert collect_by_id(result_df, *METRIC_COLUMNS) == {
        doc_id: reference_quality_metrics(text) for doc_id, text in sample_texts.items()
    }
    labelled_rows = (
        result_df.filter("NOT base_failed")
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in labelled_rows if row.quality == 1]) > 0.99
    assert np.mean([row.kept for row in labelled_rows if row.quality == 0]) < 0.1
