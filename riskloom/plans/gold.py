"""Silver to Gold: the analytical base table, with one row of numeric features per labelled application."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from riskloom.operators import history, preprocessing, records, sampling
from riskloom.operators.frames import with_columns, require_columns
from riskloom.operators.preprocessing import Preprocessing
from riskloom.plans import silver
from riskloom.plans.silver import SilverTables
from riskloom.schemas import CLIENT_ID, FEED_SCHEMAS, TARGET
from riskloom.session import run_concurrently
from riskloom.sources import storage
from riskloom.sources.lake import LATEST, Lake
from riskloom.sources.scratch import stored

BASE_TABLE_PATH = "gold/base_table"

_SOURCES_FILE = "sources.json"


@dataclass(frozen=True)
class BaseTable:
    """Base table rows (client ID, target, split and numeric features) and their fitted preprocessing."""

    rows: DataFrame
    preprocessing: Preprocessing

    @property
    def training(self) -> DataFrame:
        """The training split."""
        return sampling.filter_training_rows(self.rows)

    @property
    def holdout(self) -> DataFrame:
        """The holdout split, used for final evaluation."""
        return sampling.holdout_rows(self.rows)


def build_enriched_applications(
    silver_tables: SilverTables, with_history: bool = True
) -> DataFrame:
    """Enrich every application with ratio features and, if ``with_history`` is set, history features."""
    if not with_history:
        return history.with_ratios(
            records.drop_ingestion_metadata(silver_tables["applications"])
        )
    return history.enrich_applications(
        silver_tables["applications"],
        silver_tables["bureau_credits"],
        silver_tables["previous_applications"],
    )


def build_split_dataset(
    silver_tables: SilverTables, with_history: bool = True
) -> DataFrame:
    """Materialize the labelled, enriched applications for reuse in later passes and add the ``split`` column."""
    applications = silver_tables["applications"]
    require_columns(applications, CLIENT_ID, TARGET)
    labelled_df = records.filter_labelled(
        build_enriched_applications(silver_tables, with_history)
    )
    steps = [
        partial(stored, labelled_df, "enriched"),
        partial(sampling.split_rule, applications),
    ]
    materialized_df, split_expr = run_concurrently(applications.sparkSession, *steps)
    return with_columns(materialized_df, split=split_expr)


def prepare_base_table(split_df: DataFrame) -> BaseTable:
    """Fit the preprocessing on the training split and apply it to all rows."""
    preprocessor = preprocessing.fit(sampling.filter_training_rows(split_df))
    return BaseTable(
        preprocessor.as_columns(split_df, [CLIENT_ID, TARGET, "split"]), preprocessor
    )


def _write_base_table(lake: Lake, base_table: BaseTable, dt: str | None) -> str:
    folder = lake.table(BASE_TABLE_PATH).new_folder(dt)
    base_table.rows.write.parquet(f"{folder}/rows")
    base_table.preprocessing.save(lake.spark, folder)
    return folder


def publish(lake: Lake, base_table: BaseTable, dt: str | None = None) -> BaseTable:
    """Publish the rows and preprocessing together as snapshot ``dt``, marking it latest unless superseded."""
    folder = _write_base_table(lake, base_table, dt)
    lake.table(BASE_TABLE_PATH).commit(folder, dt)
    return BaseTable(
        lake.spark.read.schema(base_table.rows.schema).parquet(f"{folder}/rows"),
        base_table.preprocessing,
    )


def build(lake: Lake, dt: str | None = None, with_history: bool = True) -> BaseTable:
    """Build snapshot ``dt`` from that month's Silver snapshots, defaulting to the latest Silver data.

    The latest base table tracks the latest Silver data, so backfilling a past month only rebuilds it
    if Silver has changed since it was last built.
    """
    feeds = FEED_SCHEMAS if with_history else ["applications"]
    table = lake.table(BASE_TABLE_PATH)

    def get_source_paths(snapshot: str) -> list[str]:
        return [
            silver.table(lake, feed).folder(snapshot).removeprefix(lake.root)
            for feed in feeds
        ]

    def write_snapshot(snapshot: str, month: str | None) -> str:
        source_paths = get_source_paths(snapshot)
        folder = _write_base_table(
            lake,
            prepare_base_table(
                build_split_dataset(silver.read(lake, feeds, snapshot), with_history)
            ),
            month,
        )
        storage.write_json(lake.spark, f"{folder}/{_SOURCES_FILE}", source_paths)
        return folder

    month = dt or silver.get_latest_snapshot_month(lake)
    pointers = {month or LATEST: write_snapshot(dt or LATEST, month)}
    if get_source_paths(dt or LATEST) == get_source_paths(LATEST):
        pointers[LATEST] = pointers[month or LATEST]
    elif not set(get_source_paths(LATEST)) <= set(table.document(_SOURCES_FILE) or ()):
        pointers[LATEST] = write_snapshot(LATEST, None)
    table.point(pointers)
    return read(lake, month or LATEST)


def read(lake: Lake, snapshot: str = LATEST) -> BaseTable:
    """Read the latest base table or a given monthly snapshot."""
    folder = lake.table(BASE_TABLE_PATH).folder(snapshot)
    return BaseTable(
        lake.spark.read.parquet(f"{folder}/rows"),
        Preprocessing.load(lake.spark, folder),
    )
