"""Document fixtures for the corpus operator tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import get_data_dir

# Extra columns whose names collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "n",
    "score",
    "kept",
    "spans",
    "removed",
    "found",
    "row",
    "node",
    "ids",
    "trusted",
    "toxic",
)


@pytest.fixture
def documents(spark):
    """Return a factory that builds a multi-partition documents DataFrame from texts or (id, text) pairs."""

    def create_documents_df(texts):
        rows = [
            text if isinstance(text, tuple) else (i, text)
            for i, text in enumerate(texts)
        ]
        columns = {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
        }
        extra_columns = dict.fromkeys(
            CONFLICTING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())
        )
        return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)

    return create_documents_df


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return the sample corpus texts, keyed by document id."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
