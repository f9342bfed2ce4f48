import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.llm import corpus


@pytest.mark.parametrize("chosen, n_batches", [(None, 16), (1024, 4)])
def test_uses_small_reader_batches_unless_batch_size_is_configured(
    spark, tmp_path, chosen, n_batches
):
    pq.write_table(
        pa.table({"text": [f"text {i}" for i in range(4096)]}),
        tmp_path / "documents.parquet",
    )
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.columnarReaderBatchSize", chosen)
    corpus.use_small_batches(session)
    docs_df = corpus.read_table(session, str(tmp_path), "documents")
    assert len(docs_df.collect()) == 4096
    columnar_to_row = docs_df._jdf.queryExecution().executedPlan().child()
    assert columnar_to_row.metrics().apply("numInputBatches").value() == n_batches
