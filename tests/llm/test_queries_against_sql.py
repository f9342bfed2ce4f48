"""Check that the exact corpus queries match DuckDB results on the same tables."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.llm import queries, queries_sql
from tests.comparing import assert_same_rows, run_sql
from tests.llm.made_up_texts import EDGE_CASE_TEXTS, apply_random_edits, generate_text

SQL_BY_QUERY = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.repeated_bytes: queries_sql.REPEATED_BYTES,
    queries.repeated_words: queries_sql.REPEATED_WORDS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory, sample_texts):
    """Write the test tables and return their directory.

    The documents combine the sample texts with synthetic edge cases. The benchmark
    includes short items, empty items and an item with a null ID.
    """
    rng = random.Random(12)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    passage = generate_text(rng, 150)
    texts = [
        *sample_texts.values(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        passage.upper(),
        passage.replace(" ", "\v "),
    ]
    texts += [apply_random_edits(rng, passage, n_edits) for n_edits in range(12)]
    benchmark_items = [
        (10, passage[:200]),
        (9, passage[150:300]),
        (9, "AB, ab"),
        (None, "x"),
        (3, None),
        (4, "?!"),
    ]
    pq.write_table(
        pa.table({"doc_id": range(-3, len(texts) - 3), "text": texts}),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table(list(zip(*benchmark_items)), names=["item_id", "text"]),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, folder, query):
    assert_same_rows(
        query(spark, folder).toArrow(),
        run_sql(SQL_BY_QUERY[query], folder, queries_sql.TABLES),
    )
