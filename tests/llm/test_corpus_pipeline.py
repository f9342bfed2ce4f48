import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.llm import corpus, pieces
from tests.llm.made_up_texts import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    collect_by_id,
    inject_toxic_words,
)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return a synthetic corpus directory and the expected output texts. Ids 200 and up each trigger one stage."""
    rng = random.Random(11)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        (
            inject_toxic_words(rng, generate_text(rng, 80))
            if i % 5 == 0
            else generate_text(rng, 200)
        )
        for i in range(200)
    ]
    question = generate_text(rng, 15)
    unique_line = generate_text(rng, 30)
    texts += [
        texts[1],
        apply_random_edits(rng, texts[2], 3),
        f"{texts[3]}\n{unique_line}",
        f"{generate_text(rng, 50)} {question}",
    ]
    rows = [(i, text, "xx", "made-up", len(text)) for i, text in enumerate(texts)]
    tables = {
        "documents": (
            rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": (
            [(i, int(i % 5 == 0)) for i in range(150)],
            "doc_id long, toxic int",
        ),
        "benchmark": ([(1, question)], "item_id long, text string"),
    }
    for name, table in tables.items():
        spark.createDataFrame(*table).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir), {i: texts[i] for i in range(200) if i % 5} | {
        202: unique_line
    }


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, planted):
    data_dir, expected = planted
    encoded_df = corpus_pipeline.run(spark, data_dir)
    decoded_df = encoded_df.withColumn(
        "text", pieces.decode_ids(F.col("ids"), corpus.load_default_vocabulary())
    )
    assert collect_by_id(decoded_df, "text") == {
        doc_id: (text,) for doc_id, text in expected.items()
    }


def test_line_dedup_updates_character_counts(spark, planted):
    data_dir, _ = planted
    result_df = corpus_pipeline.drop_repeated_lines(
        spark, corpus.read_documents(spark, data_dir), data_dir
    )
    assert all(
        len(text) == n_chars
        for text, n_chars in collect_by_id(result_df, "text", "n_chars").values()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_preserves_edge_case_rows_and_extra_columns(
    spark, documents, planted, name, stage
):
    data_dir, _ = planted
    assert stage(spark, documents([]), data_dir).collect() == []
    docs_df = documents([*EDGE_CASE_TEXTS, *EDGE_CASE_ID_ROWS])
    result_df = stage(spark, docs_df, data_dir)
    assert {row.doc_id for row in result_df.collect()} - {None} == {
        *range(len(EDGE_CASE_TEXTS)),
        900,
        901,
        -5,
    }
    if name != "sentencepiece":
        assert result_df.dtypes == docs_df.dtypes
        assert set(result_df.collect()) <= set(docs_df.collect())
