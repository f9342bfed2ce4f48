import pytest

from riskloom.session import changed_settings
from riskloom.sources import storage
from riskloom.sources.scratch import workspace

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_nested_config_overrides_are_restored_after_failure(spark):
    original_value = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    with changed_settings(spark, {SHUFFLE_PARTITIONS_KEY: "17"}):
        with pytest.raises(KeyError), changed_settings(
            spark, {SHUFFLE_PARTITIONS_KEY: "19"}
        ):
            assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "19"
            raise KeyError
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "17"
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == original_value


def test_nested_workspace_removes_only_its_own_tables(spark):
    with workspace(spark, "job") as outer:
        outer_df = outer.store(spark.range(3))
        with workspace(spark, "job") as inner:
            inner_files = inner.store(outer_df).inputFiles()
        assert inner_files and not any(
            storage.exists(spark, file) for file in inner_files
        )
        assert outer_df.count() == 3
