import os
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from riskloom.llm import pieces, queries
from riskloom.llm.corpus import MODEL_FILE, load_default_vocabulary
from riskloom.llm.texts import Texts
from tests.comparing import get_physical_plan
from tests.llm.made_up_texts import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_TEXTS,
    deduplicate_by_id,
    generate_text,
    collect_by_id,
)


@pytest.fixture(scope="module")
def library():
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return sentencepiece.SentencePieceProcessor(
        model_file=model_file, add_bos=True, add_eos=True
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


def test_encode_and_decode_match_sentencepiece(documents, library, vocabulary):
    rng = random.Random(3)
    vocab_pieces = list(vocabulary.scores)
    rows = [
        *EDGE_CASE_TEXTS,
        "<s> <unk> <0x41>",
        "a▁b ▁",
        "﻿�\U0010ffff",
        generate_text(rng, 90_000),
        "=" * 300_000,
    ]
    rows += [f"{char * size}x{char * size}" for char in " -*.a" for size in range(40)]
    rows += ["".join(rng.choices(vocab_pieces, k=40)) for _ in range(500)]
    rows += ["".join(rng.choices("  ▁aet\n\r-=", k=60)) for _ in range(500)]
    result_df = pieces.encode(documents(rows), vocabulary).withColumn(
        "text", pieces.decode_ids(F.col("ids"), vocabulary)
    )
    expected_ids = {
        doc_id: library.encode(text) for doc_id, text in deduplicate_by_id(rows).items()
    }
    assert collect_by_id(result_df, "ids", "text") == {
        doc_id: (ids, library.decode(ids)) for doc_id, ids in expected_ids.items()
    }


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library, vocabulary):
    rng = random.Random(4)
    token_ids = [
        0,
        1,
        2,
        35,
        259,
        261,
        262,
        28705,
        *vocabulary.byte_ids[0xA8:0xAA],
        vocabulary.byte_ids[0xC3],
    ]
    rows = [
        (doc_id, rng.choices(token_ids, k=doc_id % 7)) for doc_id in range(2000)
    ] + [(-1, None)]
    df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    result_df = df.withColumn("text", pieces.decode_ids(F.col("ids"), vocabulary))
    assert collect_by_id(result_df, "text") == {
        doc_id: (library.decode(ids) if ids else "",) for doc_id, ids in rows
    }


def test_encode_handles_empty_input_and_edge_case_doc_ids(documents, vocabulary):
    assert pieces.encode(documents([]), vocabulary).collect() == []
    assert len(
        pieces.encode(documents(EDGE_CASE_ID_ROWS), vocabulary).collect()
    ) == len(EDGE_CASE_ID_ROWS)


def test_query_matches_sentencepiece_on_sample_corpus(
    spark, sample_dir, sample_texts, library
):
    expected_ids = {
        doc_id: library.encode(text) for doc_id, text in sample_texts.items()
    }
    assert collect_by_id(
        queries.piece_round_trip(spark, sample_dir),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ) == {
        doc_id: (
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(library.decode(ids).encode()).hexdigest(),
        )
        for doc_id, ids in expected_ids.items()
    }


def test_encoder_makes_few_per_pair_checks_on_varied_text(
    library, vocabulary, monkeypatch
):
    rng = random.Random(5)
    vocab_pieces = list(vocabulary.scores)
    calls = []
    original_check = pieces._stay_apart
    monkeypatch.setattr(
        pieces, "_stay_apart", lambda *args: calls.append(1) or original_check(*args)
    )
    rows = ["".join(rng.choices(vocab_pieces, k=100)) for _ in range(500)]
    encoded = pieces._Encoder(vocabulary).encode(Texts.of(pa.array(rows)))
    assert encoded.to_pylist() == library.encode(rows)
    assert len(calls) < len(encoded.flatten()) / 20


def test_digest_and_decode_udfs_share_one_python_evaluation(spark, sample_dir):
    assert (
        get_physical_plan(queries.piece_round_trip(spark, sample_dir)).count(
            "EvalPython"
        )
        == 2
    )
