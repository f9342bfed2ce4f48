import random
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm import elias_fano, lm_scoring, queries
from riskloom.llm.trigram_model import QUANTIZATION_STEP
from tests.llm.made_up_texts import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_TEXTS,
    deduplicate_by_id,
    apply_random_edits,
    generate_text,
    collect_by_id,
)

COLUMNS = ("n_tokens", "n_known", "base_score", "score")


class ReferenceLanguageModel:
    """Dict-based reference model with the same smoothing but no quantisation. None marks a document boundary."""

    def __init__(self, texts):
        trigrams = [trigram for text in texts for trigram in self.trigrams(text)]
        self.seen = Counter(
            trigram[start:] for trigram in trigrams for start in range(3)
        )
        self.contexts = Counter(
            trigram[start:2] for trigram in trigrams for start in range(2)
        )
        self.total = len(trigrams)
        self.words = {trigram[2] for trigram in trigrams}

    @staticmethod
    def trigrams(text: str) -> list[tuple]:
        tokens = [None, None, *text.encode().lower().split(), None]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def unigram(self, w) -> float:
        return (self.seen[w,] + 0.5) / (self.total + 0.5 * (len(self.words) + 1))

    def trigram(self, u, v, w) -> float:
        prior_strength = 16 * max(self.seen[v,], 1) ** (2 / 3)
        bigram_prob = (self.seen[v, w] + prior_strength * self.unigram(w)) / (
            self.contexts[v,] + prior_strength
        )
        prior_strength = 16 * max(
            self.seen[u,] * self.seen[v,] / max(self.total, 1), 1
        ) ** (2 / 3)
        return (self.seen[u, v, w] + prior_strength * bigram_prob) / (
            self.contexts[u, v] + prior_strength
        )

    def expected(self, text: str) -> tuple:
        trigrams = self.trigrams(text)
        base_score = pytest.approx(
            sum(log10(self.unigram(w)) for _, _, w in trigrams), rel=1e-10
        )
        score = pytest.approx(
            sum(log10(self.trigram(*trigram)) for trigram in trigrams),
            abs=QUANTIZATION_STEP * len(trigrams),
        )
        return (
            len(trigrams),
            sum(w in self.words for _, _, w in trigrams),
            base_score,
            score,
        )


@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**45), min_size=1),
    st.lists(st.integers(0, 2**46)),
)
def test_elias_fano_round_trips_and_finds_successors(values, extra_targets):
    values = np.sort(values)
    sequence = elias_fano.EliasFano(elias_fano.encode(values))
    targets = np.array([*values, *(values + 1), *extra_targets])
    assert np.array_equal(sequence[np.arange(len(values))], values)
    indices, is_match = sequence.successors(targets)
    assert np.array_equal(indices, np.searchsorted(values, targets))
    assert np.array_equal(is_match, np.isin(targets, values))


def test_elias_fano_is_compact():
    assert 8 * len(elias_fano.encode(np.arange(10_000) * 100)) / 10_000 < 2 + np.log2(
        100
    )


def test_scores_match_reference_model_regardless_of_sharding(
    spark, documents, spread_out, tmp_path
):
    rng = random.Random(4)
    passage = generate_text(rng, 40)
    rows = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(rng, 90_000),
        passage.upper(),
        *EDGE_CASE_ID_ROWS,
    ]
    rows += [
        f"{generate_text(rng, 3)} of the {apply_random_edits(rng, passage, 3)}"
        for _ in range(60)
    ]
    rows += [
        " ".join(f"{generate_text(rng, 1)} of the" for _ in range(1000))
        for _ in range(4)
    ]
    docs_df = documents(rows)
    texts = deduplicate_by_id(rows)
    reference = ReferenceLanguageModel(
        text for doc_id, text in texts.items() if doc_id % 3
    )

    _, unsharded_df = lm_scoring.fit_and_score(docs_df, F.col("doc_id") % 3 != 0)
    actual = collect_by_id(unsharded_df, *COLUMNS)
    assert actual == {
        doc_id: reference.expected(text) for doc_id, text in texts.items()
    }
    for context in (
        (None, None),
        (b"of", b"the"),
        (b"unseen", b"of"),
        (b"of", b"unseen"),
    ):
        assert sum(
            reference.trigram(*context, w) for w in [*reference.words, b"unseen"]
        ) == pytest.approx(1)

    model_dir = str(tmp_path / "lm")
    model, sharded_df = lm_scoring.fit_and_score(
        docs_df, F.col("doc_id") % 3 != 0, model_dir, shard_tokens=1500, fan_out=8
    )
    assert model.n_shards > 8
    assert len(model.heavy_pairs) == 1
    assert collect_by_id(sharded_df, *COLUMNS) == actual
    rescored_df = lm_scoring.score(
        docs_df, lm_scoring.load_model(spark, model_dir), passes=1, fan_out=2
    )
    assert collect_by_id(rescored_df, *COLUMNS) == actual


def test_handles_empty_input_and_empty_model(documents):
    model, scores_df = lm_scoring.fit_and_score(documents([]))
    assert scores_df.collect() == []
    assert collect_by_id(lm_scoring.score(documents(["a b"]), model), *COLUMNS) == {
        0: (3, 0, 0.0, 0.0)
    }


def test_query_matches_reference_on_sample_corpus(spark, sample_dir, sample_texts):
    held_out = {
        doc_id for doc_id in sample_texts if crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceLanguageModel(
        text for doc_id, text in sample_texts.items() if doc_id not in held_out
    )
    actual = collect_by_id(
        queries.language_model_scores(spark, sample_dir),
        "held_out",
        "train_tokens",
        *COLUMNS,
    )
    assert actual == {
        doc_id: (doc_id in held_out, reference.total, *reference.expected(text))
        for doc_id, text in sample_texts.items()
    }
    assert (
        np.mean([actual[doc_id][-1] > actual[doc_id][-2] for doc_id in held_out]) > 0.8
    )
