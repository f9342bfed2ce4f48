import random
from hashlib import sha256

import pytest

from riskloom.llm import queries
from riskloom.llm.substring_dedup import difference_cover, remove_repeated_words
from tests.llm.made_up_texts import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_TEXTS,
    deduplicate_by_id,
    apply_random_edits,
    generate_text,
    collect_by_id,
)


def reference_substring_dedup(texts: dict[int, str], window: int) -> dict[int, tuple]:
    seen, expected = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = text.encode().split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        expected[doc_id] = (
            len(words),
            len(removed_positions),
            [word for pos, word in enumerate(words) if pos not in removed_positions],
        )
    return expected


@pytest.mark.parametrize("period, size", [(1, 1), (7, 3), (13, 4), (16, 5)])
def test_difference_cover_aligns_any_two_positions(period, size):
    cover = difference_cover(period)
    assert len(cover) == size
    for left in range(period):
        for right in range(period):
            assert any(
                {(left + shift) % period, (right + shift) % period} <= set(cover)
                for shift in range(period)
            )


@pytest.mark.parametrize("window, period", [(20, 13), (7, 7)])
def test_matches_brute_force_reference(documents, spread_out, window, period):
    rng = random.Random(6)
    passage = generate_text(rng, 150)
    long_text = generate_text(rng, 90_000)
    rows = [
        *EDGE_CASE_TEXTS,
        long_text + " " + long_text[:900],
        passage.replace(" ", "\n \t"),
        passage.upper(),
    ]
    rows += [
        f"{generate_text(rng, i)} {apply_random_edits(rng, passage, i % 5)}"
        for i in range(30)
    ]
    for left in range(period):
        for right in range(period):
            for shared in (generate_text(rng, window), generate_text(rng, window - 1)):
                rows += [
                    f"{generate_text(rng, left)} {shared}",
                    f"{generate_text(rng, right)} {shared} {generate_text(rng, left)}",
                ]
    rows += [(doc_id and doc_id * 100, text) for doc_id, text in EDGE_CASE_ID_ROWS]
    actual = collect_by_id(
        remove_repeated_words(documents(rows), window, period),
        "n_words",
        "n_removed",
        "text",
    )
    actual = {
        doc_id: (n_words, n_removed, text.encode().split())
        for doc_id, (n_words, n_removed, text) in actual.items()
    }
    assert actual == reference_substring_dedup(deduplicate_by_id(rows), window)


def test_reports_removed_spans_and_preserves_surrounding_whitespace(documents):
    result_df = remove_repeated_words(
        documents(["a b c", "x\n\na b  c\ty"]), window=3, period=2
    )
    assert collect_by_id(result_df, "spans", "text") == {
        0: ([], "a b c"),
        1: ([(1, 4)], "x\n\n\ty"),
    }


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_words(documents([])).collect() == []


def test_query_matches_reference_on_sample_corpus(spark, sample_dir, sample_texts):
    assert collect_by_id(
        queries.repeated_words(spark, sample_dir), "n_words", "n_removed", "kept_sha256"
    ) == {
        doc_id: (n_words, n_removed, sha256(b" ".join(kept_words)).hexdigest())
        for doc_id, (n_words, n_removed, kept_words) in reference_substring_dedup(
            sample_texts, 20
        ).items()
    }
