import random
import re
from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.line_dedup import (
    drop_repeated_lines,
    remove_repeated_lines,
    within_one_edit,
)
from tests.llm.made_up_texts import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_TEXTS,
    deduplicate_by_id,
    apply_random_edits,
    generate_text,
    collect_by_id,
)


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def reference_line_dedup(
    texts: dict[int, str], min_bytes: int = 10, min_words: int = 8
) -> dict[int, tuple]:
    seen_by_length, expected = {}, {}
    for doc_id, text in sorted(texts.items()):
        lines, removed = text.split("\n"), []
        for i, line in enumerate(lines):
            words = line.encode().split()
            if sum(map(len, words)) < min_bytes and not re.search(r"[^\W_]", line):
                continue
            candidates = [
                other
                for size in range(len(words) - 1, len(words) + 2)
                for other in seen_by_length.get(size, [])
            ]
            fuzzy_candidates = (
                other
                for other in candidates
                if min(len(other), len(words)) >= min_words
            )
            if words in candidates or any(
                within_one_edit(words, other) for other in fuzzy_candidates
            ):
                removed.append(i)
            seen_by_length.setdefault(len(words), []).append(words)
        expected[doc_id] = (
            len(lines),
            removed,
            "\n".join(line for i, line in enumerate(lines) if i not in removed),
        )
    return expected


@given(st.lists(st.integers(0, 1), max_size=5), st.lists(st.integers(0, 1), max_size=5))
def test_within_one_edit_matches_edit_distance(left, right):
    assert within_one_edit(left, right) == (edit_distance(left, right) <= 1)


def test_matches_brute_force_line_comparison(documents, spread_out):
    rng = random.Random(5)
    originals = [generate_text(rng, size) for size in (*range(5, 18), 40)]
    long_line = generate_text(rng, 90_000)
    rows = [
        "\n".join(
            apply_random_edits(rng, line, rng.randrange(3))
            for line in rng.choices(originals, k=8)
        )
        for _ in range(80)
    ]
    rows += [
        *EDGE_CASE_TEXTS,
        long_line,
        apply_random_edits(rng, long_line, 1),
        "}\n\n}",
        f" {originals[0]}\r\n" * 2,
        *EDGE_CASE_ID_ROWS,
    ]
    result_df = remove_repeated_lines(documents(rows))
    assert collect_by_id(
        result_df, "n_lines", "removed", "text"
    ) == reference_line_dedup(deduplicate_by_id(rows))


def test_matches_reference_with_small_vocabulary(documents):
    rng = random.Random(1)
    rows = [" ".join(rng.choices("abc", k=rng.randint(1, 8))) for _ in range(200)]
    result_df = remove_repeated_lines(documents(rows), min_bytes=1, min_words=3)
    assert collect_by_id(
        result_df, "n_lines", "removed", "text"
    ) == reference_line_dedup(deduplicate_by_id(rows), 1, 3)


def test_moved_word_counts_as_two_edits_despite_shared_deletion_variant(documents):
    rows = [
        "xx aa bb cc dd ee ff gg hh",
        "aa bb xx cc dd ee ff gg hh",
        "yy aa bb cc dd ee ff gg hh",
    ]
    assert collect_by_id(remove_repeated_lines(documents(rows)), "removed") == {
        0: ([],),
        1: ([],),
        2: ([0],),
    }


def test_keeps_only_first_occurrence_of_short_footer(documents):
    result_df = remove_repeated_lines(
        documents([f"Article number {i}\nRead more" for i in range(40)])
    )
    expected = {i: ([1], f"Article number {i}") for i in range(1, 40)}
    assert collect_by_id(result_df, "removed", "text") == expected | {
        0: ([], "Article number 0\nRead more")
    }


def test_drops_exact_duplicate_document_containing_short_line(documents):
    text = "Hello.\nThe second line is a longer one."
    assert collect_by_id(drop_repeated_lines(documents([text, text])), "text") == {
        0: (text,)
    }


def test_only_blank_and_short_punctuation_lines_are_exempt_from_dedup(documents):
    layout_lines = ["", " \t", "}", "});", "* * *", "—", "»…"]
    content_lines = ["a", "7", "é", "完", "٣", "(b)", "-" * 20]
    result_df = remove_repeated_lines(
        documents(["\n".join(layout_lines + content_lines)] * 2)
    )
    assert collect_by_id(result_df, "text") == {
        0: ("\n".join(layout_lines + content_lines),),
        1: ("\n".join(layout_lines),),
    }


def test_handles_empty_input(documents):
    assert remove_repeated_lines(documents([])).collect() == []


def test_query_matches_reference_on_sample_corpus(spark, sample_dir, sample_texts):
    assert collect_by_id(
        queries.repeated_lines(spark, sample_dir), "n_lines", "n_removed", "kept_sha256"
    ) == {
        doc_id: (n_lines, len(removed), sha256(deduped_text.encode()).hexdigest())
        for doc_id, (n_lines, removed, deduped_text) in reference_line_dedup(
            sample_texts
        ).items()
    }
