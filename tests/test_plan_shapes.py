"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest

from riskloom.operators.joins import join_skewed_aggregate
from riskloom.queries import evaluation, features, scoring, service
from tests.comparing import get_data_dir, get_physical_plan


@pytest.fixture
def planned(spark, configured):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    with configured(settings):
        yield lambda query: get_physical_plan(query(spark, get_data_dir("sf0.001")))


def test_column_pruning_applies_through_deduplication(planned):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", planned(features.target_balance)
    )
    assert read_schema == "row_no:bigint,dt:string,sk_id_curr:bigint,target:bigint"


def test_enrichment_shuffles_to_deduplicate_and_to_aggregate_but_not_to_join(planned):
    assert planned(features.enriched_applications).count("Exchange") == 3 + 2


@pytest.mark.parametrize(
    "query",
    [
        evaluation.confusion_matrix,
        scoring.rollback_model_release,
        scoring.score_with_history,
        scoring.shap_contributions,
        scoring.decision_justifications,
    ],
)
def test_plan_has_single_python_udf_evaluation(planned, query):
    assert planned(query).count("EvalPython") == 1


def test_endpoint_filter_is_pushed_down_and_body_is_parsed_once(planned):
    plan = planned(service.form_factors)
    assert "EqualTo(endpoint,predict)" in plan
    assert sum("from_json" in line for line in plan.splitlines()) == 1


def test_join_skewed_aggregate_splits_skewed_partition(spark, configured):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 1000) AS key"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with configured(settings):
        joined_df = join_skewed_aggregate(
            skewed_df, skewed_df.groupBy("key").count(), "key"
        )
        assert len(joined_df.toArrow()) == 90_000
        assert "skew=true" in get_physical_plan(joined_df)
