"""Streaming ingestion of a feed's CSV files into a typed table."""

from functools import partial

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.operators import lines
from riskloom.operators.frames import with_columns
from riskloom.plans import bronze
from riskloom.session import run_concurrently
from riskloom.sources import drops, storage
from riskloom.sources.lake import Lake
from riskloom.streaming import runs
from riskloom.streaming.runs import FILES_PER_BATCH


def ingest_feed(
    lake: Lake,
    feed: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Ingest a feed's new files from the landing area's run date partitions and return the typed table.

    The stream only discovers new files; each micro-batch parses them using each file's own header. The
    table has one partition per month, run and batch, named like ``2026-01-09/3``. A later run in a month
    unregisters the partitions of earlier runs, and late-arriving files of a superseded run add no records.
    """
    spark = lake.spark
    table = lake.table(f"typed/{feed}")

    def process_batch(new_files_df: DataFrame, batch_id: int) -> None:
        file_run_dates = dict(
            new_files_df.selectExpr("path", f"string({drops.RUN_DATE})").collect()
        )
        partition_run_dates = {name: name.partition("/")[0] for name in table.folders()}
        latest_runs = set(
            {
                run_date[:7]: run_date
                for run_date in sorted(
                    {*file_run_dates.values(), *partition_run_dates.values()}
                )
            }.values()
        )
        raw_df = drops.read_lines(spark, list(file_run_dates))
        latest_df = raw_df.filter(
            f"array_contains({sql.string_array(latest_runs)}, string(run_date))"
        )
        typed_df = with_columns(
            lines.to_records(latest_df, feed), month="dt", run="run_date"
        )
        folder = table.new_folder()
        run_concurrently(
            spark,
            partial(typed_df.write.partitionBy("month", "run").parquet, folder),
            partial(bronze.quarantine, lake, raw_df, f"{feed}/batch-{batch_id}"),
        )

        pointer_updates = {
            name: None
            for name, run_date in partition_run_dates.items()
            if run_date not in latest_runs
        }
        for run_date in latest_runs.intersection(file_run_dates.values()):
            # Create the partition even if no line was accepted, because the run still supersedes earlier ones.
            pointer_updates[f"{run_date}/{batch_id}"] = partition_path = (
                f"{folder}/month={run_date[:7]}/run={run_date}"
            )
            storage.ensure_directory(spark, partition_path)
        table.point(pointer_updates)

    new_files_df = drops.watch_files(
        spark, f"{lake.landing}/run_date=*/feed={feed}", files_per_batch
    )
    runs.run(
        new_files_df.writeStream.foreachBatch(process_batch),
        lake,
        f"load_{feed}",
        every,
    )
    return table.read_parts(schema=lines.record_schema(feed))
