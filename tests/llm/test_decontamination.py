import random
import re
from hashlib import sha256
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from riskloom.llm import decontamination, queries
from riskloom.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import collect_sorted
from tests.llm.made_up_texts import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_TEXTS,
    deduplicate_by_id,
    apply_random_edits,
    generate_text,
    collect_by_id,
)

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_decontamination(texts: dict[int, str], items) -> dict[int, tuple]:
    ngram_index, expected = {}, {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        expected[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(map(str, matched_ids - {None})),
        )
    return expected


@pytest.mark.parametrize("max_pattern_bytes", [2**22, 1500])
def test_matches_brute_force_ngram_lookup(documents, frame, max_pattern_bytes):
    rng = random.Random(10)
    first = generate_text(rng, 40)
    second = generate_text(rng, 25)
    items = [
        (2, first),
        (10, second),
        (10, second),
        (3, "Short: item?"),
        (4, None),
        (5, "?!"),
        (None, "nameless one"),
    ]
    rows = [
        *EDGE_CASE_TEXTS,
        "a short",
        "item b",
        "SHORT_item",
        "shorts item",
        "nameless one",
        f"{second} {first}",
    ]
    rows += [
        f"{generate_text(rng, 9)}, {apply_random_edits(rng, first, i % 6).replace(' ', ' - ')}"
        for i in range(20)
    ]
    rows += [f"{generate_text(rng, 90_000)} {second}"]
    docs_df = documents(rows)
    benchmark_df = frame(ITEM_SCHEMA, *items)
    expected = reference_decontamination(deduplicate_by_id(rows), items)

    result_df = find_contamination(
        docs_df, benchmark_df, max_pattern_bytes=max_pattern_bytes
    )
    assert collect_by_id(result_df, "n_words", "n_hit", "item_ids") == expected
    clean_df = drop_contaminated(
        docs_df, benchmark_df, max_pattern_bytes=max_pattern_bytes
    )
    assert clean_df.columns == docs_df.columns
    assert collect_by_id(clean_df).keys() == {
        doc_id for doc_id, (_, n_hit, _) in expected.items() if not n_hit
    }


def test_ngrams_shared_across_items_do_not_add_scans(documents, frame):
    passage = generate_text(random.Random(3), 20)
    items = [(i, passage) for i in range(5)]
    result_df = find_contamination(
        documents([passage]), frame(ITEM_SCHEMA, *items), max_pattern_bytes=1500
    )
    assert not result_df.inputFiles()
    assert collect_by_id(
        result_df, "n_words", "n_hit", "item_ids"
    ) == reference_decontamination({0: passage}, items)


@pytest.mark.parametrize(
    "settings, mebibytes",
    [
        ({}, 4),
        ({"memory": "80g", "cores": "4"}, 35),
        ({"memory": "80g", "memoryOverhead": "4096", "cores": "4"}, 15),
        ({"memoryOverhead": "1g", "pyspark.memory": "8GB", "cores": "2"}, 76),
    ],
)
def test_automaton_capacity_scales_with_task_memory(settings, mebibytes):
    conf = {f"spark.executor.{name}": value for name, value in settings.items()}
    session = SimpleNamespace(
        conf=conf, sparkContext=SimpleNamespace(defaultParallelism=8)
    )
    assert decontamination.automaton_capacity(session) // 2**20 == mebibytes


def test_span_offsets_refer_to_original_text(documents, frame):
    texts = ["before", "Déjà 😀 vu:  WHAT is,\nthis?  and what is this"]
    result_df = find_contamination(
        documents(texts).coalesce(1).sort("doc_id"),
        frame(ITEM_SCHEMA, (1, "What is this?")),
    )
    (spans,) = collect_by_id(result_df, "spans")[1]
    assert [texts[1][span.start : span.end] for span in spans] == [
        "WHAT is,\nthis",
        "what is this",
    ]
    assert [(span.first_word, span.end_word) for span in spans] == [(3, 6), (7, 10)]


def test_handles_empty_inputs_and_edge_case_ids(documents, frame):
    assert (
        find_contamination(documents([]), frame(ITEM_SCHEMA, (1, "a"))).collect() == []
    )
    assert collect_sorted(
        find_contamination(documents(EDGE_CASE_ID_ROWS), frame(ITEM_SCHEMA)), "n_hit"
    ) == [(0,)] * len(EDGE_CASE_ID_ROWS)


def test_query_matches_reference_on_sample_corpus(spark, sample_dir, sample_texts):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert collect_by_id(
        result_df, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    ) == {
        doc_id: (
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, ids) in reference_decontamination(
            sample_texts, items
        ).items()
    }
