"""Streaming jobs that incrementally update Silver applications and credit bureau features.

Corrections can arrive arbitrarily late, so a watermark could never evict state. State is therefore stored
in lake tables range-partitioned by key, and each micro-batch reads and rewrites only the affected
ranges. Every step is idempotent, so replaying a batch has no effect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators import cleaning, history, records
from riskloom.operators.frames import with_columns, summarize, union
from riskloom.plans import bronze, silver
from riskloom.schemas import CLIENT_ID, PRIMARY_KEYS
from riskloom.sources.lake import Lake
from riskloom.sources.scratch import workspace
from riskloom.sources.upserts import KeyedTable, merge_by_reduce
from riskloom.streaming import runs

BUREAU_FEATURES = "features/bureau"

_CREDIT_ID = PRIMARY_KEYS["bureau_credits"]
_OWNERSHIP_COLUMNS = (_CREDIT_ID, CLIENT_ID, "dt", "row_no")


def clean_applications(
    lake: Lake, stream_df: DataFrame, every: str | None = None
) -> DataFrame:
    """Upsert a stream of applications into Silver and return the table with each client's streamed ``deliveries`` count.

    Each micro-batch is also written to Bronze, so that a later full batch run includes it.
    """
    feed = "applications"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        silver.upsert(lake, feed, bronze.keep_streamed(lake, feed, batch_df, batch_id))

    runs.run(
        stream_df.writeStream.foreachBatch(process_batch),
        lake,
        "clean_applications",
        every,
    )
    bronze_df = bronze.streamed(lake, feed).read_parts(schema=stream_df.schema)
    counts_df = summarize(bronze_df, [CLIENT_ID], deliveries="count(*)")
    silver_df = cleaning.drop_position_columns(
        silver.get_keyed_table(lake, feed).read(stream_df.schema)
    )
    return silver_df.join(counts_df, CLIENT_ID, "left").fillna({"deliveries": 0})


def _compute_credit_changes(incoming_df: DataFrame, owners_df: DataFrame) -> DataFrame:
    """Drop stale incoming credits and add a tombstone (``gone``) for the previous owner of each reassigned credit."""
    previous_df = owners_df.select(
        _CREDIT_ID, F.struct(CLIENT_ID, "dt", "row_no").alias("before")
    )
    is_current = "before IS NULL OR (dt, row_no) >= (before.dt, before.row_no)"
    current_df = incoming_df.join(previous_df, _CREDIT_ID, "left").filter(is_current)
    tombstone_expr = f"explode(IF(before.{CLIENT_ID} IS NULL OR before.{CLIENT_ID} <=> {CLIENT_ID}, array(false), array(false, true)))"
    changes_df = current_df.selectExpr("*", f"{tombstone_expr} AS gone")
    return with_columns(
        changes_df, **{CLIENT_ID: f"IF(gone, before.{CLIENT_ID}, {CLIENT_ID})"}
    ).drop("before")


def _apply_credit_changes(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    return records.newest(
        union([existing_df, changes_df]), CLIENT_ID, _CREDIT_ID
    ).filter("NOT gone")


def update_bureau_features(
    lake: Lake, stream_df: DataFrame, every: str | None = None
) -> DataFrame:
    """Update each client's credit bureau features from a stream of credits and return the feature table.

    Min and max do not support retraction, so each affected client is re-aggregated from the credits
    table, which is keyed by client. An index by credit id gives the previous owner of a reassigned credit.
    """
    cleaned_df = cleaning.repair(
        stream_df.select(*_OWNERSHIP_COLUMNS, *history.BUREAU_INPUT_COLUMNS)
    )
    owner_index = KeyedTable(lake.table("features/bureau_owners"), _CREDIT_ID)
    credits_table = KeyedTable(
        lake.table("features/bureau_credits"), CLIENT_ID, within=[_CREDIT_ID]
    )
    features_table = KeyedTable(lake.table(BUREAU_FEATURES), CLIENT_ID)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(lake.spark, "credits", frees_shuffles=False) as scratch:
            owners_df = owner_index.near(
                batch_df, batch_df.select(*_OWNERSHIP_COLUMNS).schema
            )
            changes_df = scratch.store(
                _compute_credit_changes(records.newest(batch_df, _CREDIT_ID), owners_df)
            )
            client_changes_df = changes_df.filter(f"{CLIENT_ID} IS NOT NULL")
            credits_table.upsert(client_changes_df, _apply_credit_changes)

            clients_df = client_changes_df.select(CLIENT_ID).distinct()
            recomputed_df = history.bureau_features(
                credits_table.near(client_changes_df, client_changes_df.schema)
            ).join(clients_df, CLIENT_ID, "semi")
            features_table.upsert(
                clients_df,
                lambda existing_df, _: union(
                    [recomputed_df, existing_df.join(clients_df, CLIENT_ID, "anti")]
                ),
            )
            # Update the index last, so that a replay after a partial failure still finds the previous owners.
            owner_index.upsert(
                changes_df.filter("NOT gone").select(*_OWNERSHIP_COLUMNS),
                merge_by_reduce(records.newest, _CREDIT_ID),
            )

    runs.run(
        cleaned_df.writeStream.foreachBatch(process_batch),
        lake,
        "bureau_features",
        every,
    )
    return features_table.read(history.bureau_features(cleaned_df).schema)
