import random
from dataclasses import replace
from itertools import combinations, pairwise

import pytest

from riskloom.llm import queries
from riskloom.llm.components import connected_components
from riskloom.llm.near_dedup import ChosenPathConfig, find_near_duplicates
from riskloom.sources.scratch import workspace
from tests.llm.made_up_texts import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_TEXTS,
    deduplicate_by_id,
    apply_random_edits,
    generate_text,
    collect_by_id,
)

COLUMNS = ("n_shingles", "component_id", "kept")


def reference_near_dedup(texts: dict[int, str]) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        shingles[doc_id] = {
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, bool(words)))
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        if (
            left
            and components[a] is not components[b]
            and 7 * len(left & right) >= 3 * (len(left) + len(right))
        ):
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {
        doc_id: (len(shingles[doc_id]), min(group), min(group) == doc_id)
        for doc_id, group in components.items()
    }


@pytest.mark.parametrize(
    "search",
    [ChosenPathConfig(), ChosenPathConfig(leaf_size=6, max_depth=3, block_size=8)],
)
def test_matches_all_pairs_reference(documents, spread_out, search):
    rng = random.Random(1)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 90_000)
    chain_words = generate_text(rng, 400).split()
    rows = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two\tWORDS",
        "É",
        "é",
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    rows += [apply_random_edits(rng, original, i % 7) for i in range(70)]
    rows += [f"{passage} {generate_text(rng, 3 + i)}" for i in range(40)]
    rows += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    rng.shuffle(rows)
    rows += EDGE_CASE_ID_ROWS
    assert collect_by_id(
        find_near_duplicates(documents(rows), search), *COLUMNS
    ) == reference_near_dedup(deduplicate_by_id(rows))


def test_links_pairs_at_similarity_threshold_but_not_below(documents):
    rows = []
    for i in range(600):
        words = [f"w{i}x{pos}" for pos in range(104)]
        rows += [" ".join(words), " ".join(words[: 79 - i % 2])]
    actual = collect_by_id(find_near_duplicates(documents(rows)), "kept")
    assert [doc_id for doc_id in sorted(actual) if actual[doc_id] == (False,)] == list(
        range(1, 1200, 4)
    )


def test_higher_recall_requires_more_trees_and_lower_min_agreement():
    low_recall_config = replace(ChosenPathConfig(), recall=0.9)
    assert low_recall_config.n_trees() < ChosenPathConfig().n_trees()
    assert low_recall_config.min_agreement() > ChosenPathConfig().min_agreement()


def test_connected_components_handles_long_paths(spark):
    ids = random.Random(2).sample(range(-150, 150), 300)
    paths = [ids[:200], ids[200:]]
    edges_df = spark.createDataFrame(
        [edge for path in paths for edge in pairwise(path)],
        "doc_id long, other_id long",
    )
    with workspace(spark, "test") as scratch:
        actual = collect_by_id(connected_components(edges_df, scratch), "component_id")
    assert actual == {doc_id: (min(path),) for path in paths for doc_id in path}


def test_empty_input_returns_no_rows(documents):
    assert find_near_duplicates(documents([])).collect() == []


def test_query_matches_reference_on_sample_corpus(spark, sample_dir, sample_texts):
    assert collect_by_id(
        queries.near_duplicate_groups(spark, sample_dir), *COLUMNS
    ) == reference_near_dedup(sample_texts)
