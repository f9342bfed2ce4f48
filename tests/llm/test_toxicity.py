import random
from zlib import crc32

import numpy as np

from riskloom.llm import queries, toxicity
from riskloom.llm.corpus import read_table
from tests.comparing import get_data_dir, pairwise_auc, collect_sorted
from tests.llm.made_up_texts import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_TEXTS,
    generate_text,
    collect_by_id,
    inject_toxic_words,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_classifies_unseen_documents_without_truncation(documents, frame):
    rng = random.Random(8)
    rows = [
        (
            inject_toxic_words(rng, generate_text(rng, 80))
            if i % 5 == 0
            else generate_text(rng, 20 + i)
        )
        for i in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (5, 0),
    ]
    rows += [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 90_000),
        " ".join([generate_text(rng, 90_000), *rows[300::5]]),
    ]
    model = toxicity.train(documents(rows), frame(LABEL_SCHEMA, *labels))

    predictions = collect_by_id(
        toxicity.classify(documents(rows), model), "score", "predicted"
    )
    toxic_ids = {doc_id for doc_id, (_, predicted) in predictions.items() if predicted}
    assert toxic_ids == {*range(0, 400, 5), len(rows) - 1}
    assert all(0 <= score <= 1 for score, _ in predictions.values())
    assert (
        collect_by_id(toxicity.drop_toxic(documents(rows), model)).keys()
        == predictions.keys() - toxic_ids
    )


def test_predicts_non_toxic_when_training_data_lacks_a_class(documents, frame):
    for labels in ([], [(900, 1)]):
        model = toxicity.train(
            documents(EDGE_CASE_ID_ROWS), frame(LABEL_SCHEMA, *labels)
        )
        assert collect_sorted(
            toxicity.classify(documents(EDGE_CASE_ID_ROWS), model), "predicted"
        ) == [(0,)] * len(EDGE_CASE_ID_ROWS)
        assert toxicity.classify(documents([]), model).collect() == []


def test_training_handles_examples_without_words(documents, frame):
    model = toxicity.train(documents(["", "?"]), frame(LABEL_SCHEMA, (0, 0), (1, 1)))
    assert len(toxicity.classify(documents(EDGE_CASE_TEXTS), model).collect()) == len(
        EDGE_CASE_TEXTS
    )


def test_held_out_accuracy_on_sample_corpus(spark):
    data_dir = get_data_dir("sf0.1")
    rows = (
        queries.toxicity_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    scores, predictions, labels = np.array(
        [(row.score, row.predicted, row.toxic) for row in rows if row.held_out]
    ).T
    assert pairwise_auc(scores, labels) > 0.97
    assert predictions[labels == 1].mean() > 0.9
    assert predictions[labels == 0].mean() < 0.02
