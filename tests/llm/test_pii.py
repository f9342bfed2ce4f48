"""PII detection tests. All names, addresses, numbers and secrets are synthetic."""

import random
import re
from hashlib import sha256
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm import crf, pii, queries
from riskloom.llm.pii_rules import KINDS, formatted_spans, secret_spans
from tests.llm.made_up_texts import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_TEXTS,
    generate_text,
    collect_by_id,
)

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        if kind == "card":
            luhn_terms = [
                digit * (1 + pos % 2) for pos, digit in enumerate(reversed(digits))
            ]
            return (
                13 <= len(digits) <= 19
                and sum(value - 9 * (value > 9) for value in luhn_terms) % 10 == 0
            )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@settings(max_examples=2000)
@given(
    st.lists(
        st.sampled_from(
            [
                *"@.+- (é\n",
                "a",
                "a@b.c",
                "1.2",
                "0255.",
                "256",
                "4111 1111",
                "+1234",
                "7",
            ]
        )
    )
)
def test_rules_match_reference_regexes(parts):
    assert formatted_spans("".join(parts)) == reference_pii_spans("".join(parts))


def test_rules_avoid_excessive_backtracking_on_long_input():
    assert (
        formatted_spans("1" * 10**6 + ".1.1.1 " + "a" * 10**6 + " @" + "b" * 10**6)
        == []
    )


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(9)
    emissions = rng.normal(size=(10, 3))
    transitions = rng.normal(size=(4, 3))
    bounds = np.array([0, 0, 4, 5, 5, 10])
    labels, (marginals, transition_counts) = (
        decode(emissions, transitions, bounds)
        for decode in (crf.viterbi, crf.expectations)
    )
    for start, end in ((0, 4), (4, 5), (5, 10)):
        paths = np.array(list(product(range(3), repeat=end - start)))
        prev_labels = np.insert(paths[:, :-1], 0, -1, axis=1)
        weights = np.exp(
            (
                emissions[np.arange(start, end), paths]
                + transitions[prev_labels, paths]
            ).sum(axis=1)
        )
        assert np.array_equal(labels[start:end], paths[weights.argmax()])
        assert np.allclose(
            marginals[start:end],
            np.tensordot(weights / weights.sum(), np.eye(3)[paths], 1),
        )
        np.subtract.at(
            transition_counts,
            (prev_labels, paths),
            np.broadcast_to((weights / weights.sum())[:, None], paths.shape),
        )
    assert np.allclose(transition_counts, 0)


def test_tagger_learns_new_entity_types_from_small_training_set(spark, documents):
    rng = random.Random(9)

    def generate_example(index: int) -> tuple[str, list]:
        name = generate_text(rng, 2).title()
        national_id = (
            f"{rng.randint(100, 999)}-{rng.randint(10, 99)}-{rng.randint(1000, 9999)}"
        )
        title, kind, value = [
            ("Dr. ", "name", name),
            ("", "national_id", national_id),
            ("", None, f"{name} {index}"),
        ][index % 3]
        prefix = f"{generate_text(rng, 6)} 😀 {title}"
        return f"{prefix}{value}, {generate_text(rng, 5)}", (
            [(kind, len(prefix), len(prefix) + len(value))] if kind else []
        )

    edge_cases = [
        (None, None),
        ("", []),
        ("a b", [(None, 0, 1), ("name", None, 1), None, ("name", 7, 9)]),
    ]
    tagger = pii.train(
        spark.createDataFrame(
            [*map(generate_example, range(150)), *edge_cases], LABELLED_SCHEMA
        )
    )
    holdout = [
        *map(generate_example, range(200)),
        *((text, []) for text in [*EDGE_CASE_TEXTS, generate_text(rng, 30_000)]),
    ]
    result_df = pii.find_personal_data(documents([text for text, _ in holdout]), tagger)
    assert collect_by_id(result_df, "spans") == {
        doc_id: (spans,) for doc_id, (_, spans) in enumerate(holdout)
    }


def test_rules_and_redaction_work_without_training_data(documents):
    tagger = pii.train(pii.label_by_rules(documents([])))
    assert pii.find_personal_data(documents([]), tagger).collect() == []
    assert len(
        pii.find_personal_data(documents(EDGE_CASE_ID_ROWS), tagger).collect()
    ) == len(EDGE_CASE_ID_ROWS)
    result_df = pii.find_personal_data(
        documents(["é 10.0.0.1 or jo@example.org.", "+100.200.100.200 x", None]), tagger
    )
    assert collect_by_id(
        result_df.withColumn("text", pii.redact_spans(F.col("text"), F.col("spans"))),
        "text",
    ) == {
        0: ("é [IP] or [EMAIL].",),
        1: ("[PHONE][IP] x",),
        2: (None,),
    }


def test_query_matches_reference_on_sample_corpus(spark, sample_dir, sample_texts):
    def serialize_spans(spans: list[tuple]) -> str:
        return ",".join(":".join(map(str, span)) for span in spans)

    actual = collect_by_id(
        queries.personal_data(spark, sample_dir),
        *(f"n_{kind}" for kind in KINDS),
        "base_sha256",
        "spans",
    )
    for doc_id, text in sample_texts.items():
        base_spans = reference_pii_spans(text)
        counts = [sum(span[0] == kind for span in base_spans) for kind in KINDS]
        assert actual[doc_id] == (
            *counts,
            sha256(serialize_spans(base_spans).encode()).hexdigest(),
            serialize_spans(base_spans + secret_spans(text)),
        )
