import random

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm import tasks
from riskloom.llm.texts import Texts
from tests.comparing import get_physical_plan
from tests.llm.made_up_texts import EDGE_CASE_ID_ROWS, collect_by_id


@given(st.lists(st.none() | st.text(" \n\tab\0é", max_size=60)))
def test_words_and_lines_match_bytes_split_without_hash_collisions(values):
    texts = Texts.of(pa.array(values, pa.string()))
    encoded = [(value or "").encode() for value in values]
    (words, hashes), lines = texts.hashed_words(), texts.lines()
    actual_words = list(texts.slices(words.starts, words.ends))
    assert actual_words == [word for text in encoded for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in encoded]
    assert list(texts.slices(lines.starts, lines.ends)) == [
        line for text in encoded for line in text.split(b"\n")
    ]
    assert (
        len(set(actual_words))
        == len(set(hashes))
        == len(set(zip(actual_words, hashes)))
    )


def test_deduplicate_by_id_keeps_max_text_regardless_of_other_columns(documents):
    df = documents(EDGE_CASE_ID_ROWS).withColumns(
        {"a.b": F.create_map(F.lit(1), F.lit(2)), "row": F.lit(None).cast("int")}
    )
    deduplicated_df = tasks.deduplicate_by_id(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert collect_by_id(deduplicated_df, "text") == {
        900: ("twice",),
        901: ("more",),
        -5: ("low",),
    }


def test_deduplicate_by_id_skips_shuffle_when_ids_are_unique(spark, sample_dir):
    assert "Exchange" not in get_physical_plan(
        tasks.deduplicate_by_id(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )


def test_map_groups_preserves_groups_across_arrow_batches(spark, configured):
    sizes = dict(enumerate(random.Random(0).choices([1, 2, 3, 7, 14, 30], k=60)))
    df = spark.createDataFrame(
        [(key,) for key, size in sizes.items() for _ in range(size)], "doc_id long"
    )

    def compute_group_sizes(batch, bounds):
        yield {
            "doc_id": batch["doc_id"].take(bounds[:-1]),
            "size": bounds[1:] - bounds[:-1],
        }

    with configured({"spark.sql.execution.arrow.maxBytesPerBatch": "56"}):
        actual = collect_by_id(
            tasks.map_groups(
                df, "doc_id", compute_group_sizes, "doc_id long, size long"
            ),
            "size",
        )
    assert actual == {key: (size,) for key, size in sizes.items()}
