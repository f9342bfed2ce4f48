"""Streaming jobs that score applications and monitor the scoring service's traffic."""

from functools import lru_cache, partial

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.models.release import Release
from riskloom.operators import requests
from riskloom.operators.drift import RECEIVED_DAY_EXPR
from riskloom.operators.frames import with_columns
from riskloom.operators.metrics import THRESHOLD
from riskloom.plans.releases import RELEASES
from riskloom.plans.serving import SUBMISSION_KEYS
from riskloom.sources.lake import Lake
from riskloom.sources.scratch import workspace
from riskloom.sources.upserts import KeyedTable, merge_by_reduce
from riskloom.streaming import runs

DECISION_LOG = "serving/decision_log"


def score_applications(
    lake: Lake,
    submissions_df: DataFrame,
    threshold: float = THRESHOLD,
    every: str | None = None,
) -> DataFrame:
    """Score a stream of submissions, append the decisions to the decision log and return the log.

    Each micro-batch uses the currently served release, so a promotion or rollback takes effect without
    a restart. The job is stateless and needs no shuffle. Each batch is written once, as one log partition.
    """
    decision_log = lake.table(DECISION_LOG)
    load_release = lru_cache(1)(partial(Release.load, lake.spark))

    def score_submissions(df: DataFrame) -> DataFrame:
        release = load_release(lake.table(RELEASES).folder())
        enriched_df = with_columns(
            df, received_day=RECEIVED_DAY_EXPR, release_dt=sql.text(release.release_dt)
        )
        return release.decide(
            enriched_df, [*SUBMISSION_KEYS, "received_day", "release_dt"], threshold
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if str(batch_id) not in decision_log.folders():
            decision_log.put(str(batch_id), score_submissions(batch_df))

    schema = score_submissions(submissions_df).schema
    runs.run(
        submissions_df.writeStream.foreachBatch(process_batch),
        lake,
        "score_applications",
        every,
    )
    return decision_log.read_parts(schema=schema)


def update_request_health(
    lake: Lake, request_log_df: DataFrame, every: str | None = None
) -> DataFrame:
    """Update daily traffic and error metrics from a request log stream and return the metrics table.

    Requests are counted however late they arrive, so a watermark cannot bound the deduplication state, and
    streaming deduplication would send all duplicates of a request to one task. Processed ids are therefore
    stored in a lake table, and each micro-batch reads and rewrites only the key ranges containing its ids.
    """
    group_keys = ["received_day", "endpoint"]
    seen_ids_table = KeyedTable(lake.table("monitoring/requests"), "request_id")
    daily_table = KeyedTable(
        lake.table("monitoring/traffic"), "unix_date(received_day)"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_ids_df = seen_ids_table.near(
            batch_df, batch_df.select("request_id").schema
        )
        new_requests_df = requests.deduplicate_requests(batch_df).join(
            seen_ids_df, "request_id", "left_anti"
        )
        with workspace(lake.spark, "requests", frees_shuffles=False) as scratch:
            counts_df = scratch.store(
                requests.compute_request_counts(requests.validate(new_requests_df))
            )
            daily_table.upsert(
                counts_df.drop("request_id"),
                merge_by_reduce(requests.add_up, *group_keys),
                batch_id=batch_id,
            )
            seen_ids_table.upsert(counts_df.select("request_id"), DataFrame.union)

    runs.run(
        request_log_df.writeStream.foreachBatch(process_batch),
        lake,
        "request_health",
        every,
    )
    totals_df = daily_table.read(
        requests.compute_request_counts(requests.validate(request_log_df)).schema
    )
    return totals_df.selectExpr(
        *group_keys,
        "n_requests",
        "n_invalid",
        "n_invalid / n_requests AS error_rate",
        "n_items"
    )
