import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import queries, suffix_dedup
from riskloom.llm.suffix_dedup import bucket_pointers, remove_repeated_bytes
from riskloom.llm.texts import Texts
from tests.llm.made_up_texts import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_TEXTS,
    deduplicate_by_id,
    apply_random_edits,
    generate_text,
    collect_by_id,
)


def reference_suffix_dedup(texts: dict[int, str], length: int) -> dict[int, tuple]:
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    hash_counts = Counter(
        hash(raw[start : start + length])
        for raw in encoded.values()
        for start in range(len(raw) - length + 1)
    )
    expected = {}
    for doc_id, raw in encoded.items():
        removed_mask = np.zeros(len(raw), bool)
        for start in range(len(raw) - length + 1):
            if hash_counts[hash(raw[start : start + length])] > 1:
                removed_mask[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(raw, np.uint8)[~removed_mask].tobytes()
        expected[doc_id] = (
            len(raw),
            list(zip(boundaries[::2], boundaries[1::2])),
            kept_bytes,
        )
    return expected


@given(st.text("ab", min_size=50, max_size=200), st.integers(8, 40))
def test_bucket_pointers_order_suffixes_by_prefix(text, depth):
    pointers = bucket_pointers(Texts.of(pa.array([text])), depth)
    pairs = sorted(
        {
            (text[start : start + depth], pointers[start])
            for start in range(len(text) - depth + 1)
        }
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))


@pytest.mark.parametrize("length, max_bucket", [(400, 1024), (48, 2)])
def test_matches_brute_force_reference(documents, spread_out, length, max_bucket):
    rng = random.Random(2)
    passage = generate_text(rng, 200)
    long_text = generate_text(rng, 90_000)
    letters = "".join(rng.choices("abcdefgh", k=2 * length))
    at_threshold = letters[:length]
    below_threshold = letters[length + 1 :]
    rows = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(rng, 30)} {apply_random_edits(rng, passage, i % 3)} {generate_text(rng, 30)}"
            for i in range(30)
        ),
        *(
            f"1{at_threshold}2",
            f"3{at_threshold}4",
            f"5{below_threshold}6",
            f"7{below_threshold}8",
        ),
        *(at_threshold[:20], at_threshold[20:]),
        *(long_text + long_text[:700], long_text[5000:6000]),
        *EDGE_CASE_ID_ROWS,
    ]
    result_df = remove_repeated_bytes(documents(rows), length, max_bucket)
    assert collect_by_id(
        result_df, "n_bytes", "spans", "kept"
    ) == reference_suffix_dedup(deduplicate_by_id(rows), length)


def _find_repeated_bytes_by_sorting(
    texts: list[str], length: int
) -> set[tuple[int, int]]:
    """Run the suffix sort on all text segments and return the (text_id, offset) of each repeated byte."""
    batch = pa.record_batch({"text_id": range(len(texts))})
    segments = pa.table(
        suffix_dedup._split_by_minimiser(
            length, max(length // 3, 8), batch, Texts.of(pa.array(texts))
        )
    )
    rows = segments.to_pylist()
    segment_texts = [
        texts[row["text_id"]][row["start"] :][: row["size"]] for row in rows
    ]
    segment_batch = pa.record_batch(
        {
            "text_id": range(len(rows)),
            "lead": segments["lead"].to_numpy(),
            "text": segment_texts,
        }
    )
    (repeats,) = suffix_dedup._sort_buckets(
        length, segment_batch, np.array([0, len(rows)])
    )
    return {
        (rows[segment_id]["text_id"], rows[segment_id]["start"] + offset)
        for segment_id, start, size in zip(*pa.table(repeats).to_pydict().values())
        for offset in range(start, start + size)
    }


@pytest.mark.parametrize("length", [8, 9, 10, 12, 16, 31, 44, 48, 400])
def test_suffix_sort_finds_exact_repeat_offsets_at_every_alignment(length):
    rng = random.Random(length)
    passage = "".join(rng.choices("abcd", k=4 * length))
    texts = [
        f"{passage[i % 9 : pos]}x{passage[pos + 1 :]}"
        for i, pos in enumerate(rng.sample(range(4 * length), 3))
    ]
    for size in [length - 1, length, length + 1] * 16:
        shared = "".join(rng.choices("efghijkl", k=size))
        texts += [f"1{shared}2", f"34{shared}"]
    expected = reference_suffix_dedup(dict(enumerate(texts)), length)
    expected_offsets = {
        (doc_id, offset)
        for doc_id, (_, spans, _) in expected.items()
        for span in spans
        for offset in range(*span)
    }
    assert _find_repeated_bytes_by_sorting(texts, length) == expected_offsets


def test_at_most_one_in_eight_suffixes_is_fully_sorted(monkeypatch):
    sorted_fractions = []

    def bucket_pointers_spy(texts, *args):
        pointers = bucket_pointers(texts, *args)
        sorted_fractions.append(len(pointers) / len(texts.raw))
        return pointers

    monkeypatch.setattr(suffix_dedup, "bucket_pointers", bucket_pointers_spy)
    passage = "".join(random.Random(1).choices("abcd", k=2000))
    assert (
        len(_find_repeated_bytes_by_sorting([f"1{passage}", f"23{passage}"], 400))
        == 4000
    )
    assert 0 < max(sorted_fractions) <= 1 / 8


def _get_allocated_bytes(spark) -> int:
    """Return the cumulative bytes allocated by the session's JVM, including memory already freed."""
    thread_bean = spark._jvm.java.lang.management.ManagementFactory.getThreadMXBean()
    interface = spark._jvm.java.lang.Class.forName("com.sun.management.ThreadMXBean")
    return interface.getMethod("getTotalThreadAllocatedBytes", None).invoke(
        thread_bean, None
    )


def test_long_text_is_not_copied_per_segment(spark, documents):
    rng = random.Random(3)
    parts = ["".join(rng.choices("abcdefgh", k=499)) for _ in range(4000)]
    df = documents(["1".join(parts), "2".join(parts)])
    baseline_bytes = _get_allocated_bytes(spark)
    actual = collect_by_id(remove_repeated_bytes(df), "kept")
    allocated_bytes = _get_allocated_bytes(spark) - baseline_bytes
    assert actual == {0: (b"1" * 3999,), 1: (b"2" * 3999,)}
    assert allocated_bytes < 8 * 2**30


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_bytes(documents([])).collect() == []


def test_query_matches_reference_on_sample_corpus(spark, sample_dir, sample_texts):
    actual = collect_by_id(
        queries.repeated_bytes(spark, sample_dir),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    assert actual == {
        doc_id: (
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in reference_suffix_dedup(
            sample_texts, 400
        ).items()
    }
