"""End-to-end tests for the monthly cycle and the CLI on the smallest sample dataset."""

import pytest
from riskloom.plans import dictionary
from riskloom.queries import inputs
from riskloom.queries.ingestion_sql import landed_records
from riskloom.sources.tables import read_table
from tests.comparing import get_data_dir, collect_sorted


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.001")


def test_supplier_glossary_csv_is_read_as_latin_1(spark, tmp_path):
    (tmp_path / "notes.csv").write_bytes(
        ',Table,Row,Description\n1,bureau.csv,A,"dívida,\ntotal"\n'.encode("latin-1")
    )
    glossary_df = dictionary.read_glossary(spark, f"{tmp_path}/notes.csv")
    assert collect_sorted(glossary_df) == [(0, "bureau.csv", "A", "dívida,\ntotal")]
