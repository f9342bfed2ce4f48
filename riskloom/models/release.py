"""Model releases, which bundle a model with the preprocessing used to train it."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import MismatchedRelease, MissingInput, UnusableInput
from riskloom.functions import sql
from riskloom.models.scorers import BoostedTrees, FittedPipeline, Model, StoredTrees
from riskloom.operators import cleaning, history
from riskloom.operators.frames import with_columns
from riskloom.operators.metrics import THRESHOLD
from riskloom.operators.preprocessing import (
    Feature,
    Preprocessing,
    build_categorical_feature,
)
from riskloom.schemas import CLIENT_ID
from riskloom.session import run_concurrently
from riskloom.sources import storage
from riskloom.wording import APPROVE, REVIEW

# Models are serialized with every task, so cap the number of rows collected from model tables.
MAX_MODEL_ROWS = 1_000_000

_MODEL_CLASSES = {
    model_cls.__name__: model_cls
    for model_cls in (StoredTrees, BoostedTrees, FittedPipeline)
}


def decision_expr(
    probability: str = "probability", threshold: str = sql.double(THRESHOLD)
) -> str:
    """Return SQL that maps a probability to a decision. Values at or above the threshold go to review."""
    return f"CASE {probability} >= {threshold} WHEN true THEN '{REVIEW}' WHEN false THEN '{APPROVE}' END"


@dataclass(frozen=True)
class Release:
    """A model and its fitted preprocessing, which are always saved, loaded and deployed together.

    ``trained_on`` holds the client ids in the training set, if known.
    """

    model_name: str
    model: Model
    preprocessing: Preprocessing
    release_dt: str | None = None
    trained_on: DataFrame | None = None

    def unseen(self, applications: DataFrame) -> DataFrame:
        """Return the applications eligible for evaluation, excluding clients known to be in the training set."""
        return (
            applications
            if self.trained_on is None
            else applications.join(self.trained_on, CLIENT_ID, "anti")
        )

    def inputs(self, applications: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Preprocess raw applications, returning ``keep_cols`` and the model's ``inputs`` array."""
        return prepare_model_inputs(applications, self.preprocessing, keep_cols)

    def score(self, applications: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Score raw applications, returning ``keep_cols`` and the ``probability`` of default."""
        return self.model.with_probability(self.inputs(applications, keep_cols)).drop(
            "inputs"
        )

    def decide(
        self,
        applications: DataFrame,
        keep_cols: Sequence[str],
        threshold: float = THRESHOLD,
    ) -> DataFrame:
        """Score raw applications and add the ``decision`` at the given threshold."""
        return with_columns(
            self.score(applications, keep_cols),
            decision=decision_expr(threshold=sql.double(threshold)),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model, its preprocessing and a manifest linking them to a new directory."""
        self.model.save(spark, path)
        self.preprocessing.save(spark, path)
        if self.trained_on is not None:
            self.trained_on.write.parquet(f"{path}/trained_on")
        manifest = {
            "model_name": self.model_name,
            "model_kind": type(self.model).__name__,
            "release_dt": self.release_dt,
            "fit_id": self.preprocessing.fit_id,
            "features": self.preprocessing.names,
        }
        storage.write_json(spark, f"{path}/release.json", manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Release":
        """Load a saved release, validating that its model and preprocessing come from the same training run."""
        storage.require_paths(spark, f"{path}/release.json")
        manifest = storage.read_json(spark, f"{path}/release.json")
        preprocessing = Preprocessing.load(spark, path)
        if (preprocessing.fit_id, preprocessing.names) != (
            manifest["fit_id"],
            manifest["features"],
        ):
            raise MismatchedRelease(
                f"model and preprocessing in {path} come from different trainings"
            )
        model = _MODEL_CLASSES[manifest["model_kind"]].load(spark, path)
        clients_path = f"{path}/trained_on"
        reader = spark.read.schema(f"{CLIENT_ID} bigint")
        trained_on = (
            reader.parquet(clients_path)
            if storage.exists(spark, clients_path)
            else None
        )
        return cls(
            manifest["model_name"],
            model,
            preprocessing,
            manifest["release_dt"],
            trained_on,
        )


def _derive_features(raw_df: DataFrame) -> DataFrame:
    return history.with_ratios(cleaning.repair(raw_df))


def prepare_model_inputs(
    raw_df: DataFrame,
    preprocessing: Preprocessing,
    keep_cols: Sequence[str],
    mark_fills: bool = False,
) -> DataFrame:
    """Apply the training-time cleaning, ratio features, imputation and encoding to raw applications."""
    return preprocessing.as_arrays(_derive_features(raw_df), keep_cols, mark_fills)


def score_with_releases(
    raw_df: DataFrame, releases: Sequence[Release], keep_cols: Sequence[str]
) -> DataFrame:
    """Score raw applications with all releases in one pass, returning ``keep_cols`` and a ``probabilities`` array."""
    input_cols = [f"release_{index}" for index in range(len(releases))]
    df = _derive_features(raw_df)
    for release, column in zip(releases, input_cols):
        df = release.preprocessing.with_inputs(df, keep_cols, column)
    df = df.select(*keep_cols, *input_cols)
    for release, column in zip(releases, input_cols):
        df = release.model.with_probability(df, column, f"{column}_probability")
    return df.selectExpr(
        *keep_cols,
        f"array({', '.join(f'{column}_probability' for column in input_cols)}) AS probabilities",
    )


def _fetch(table: DataFrame) -> list[dict]:
    rows = table.limit(MAX_MODEL_ROWS + 1).toArrow()
    if len(rows) > MAX_MODEL_ROWS:
        raise UnusableInput(
            f"a model table has more than {MAX_MODEL_ROWS:,} rows; pass fewer releases at a time"
        )
    return rows.to_pylist()


def _parse_feature(row: dict) -> Feature:
    if row["is_text"]:
        return build_categorical_feature(
            row["feature"], row["fill_text"], row["categories"], row["caption"]
        )
    return Feature(row["feature"], row["fill_number"], caption=row["caption"])


def stored_features(feature_table: DataFrame) -> dict[str, dict[int, Feature]]:
    """Collect a feature table into a nested dict keyed by release month and feature number, in ascending order."""
    features_by_release: dict[str, dict[int, Feature]] = {}
    for row in sorted(
        _fetch(feature_table), key=operator.itemgetter("release_dt", "feature_no")
    ):
        features_by_release.setdefault(row["release_dt"], {})[row["feature_no"]] = (
            _parse_feature(row)
        )
    if not features_by_release:
        raise MissingInput("a stored release")
    return features_by_release


def load_releases_from_tables(
    feature_table: DataFrame, node_table: DataFrame
) -> list[Release]:
    """Load boosted-tree releases from a feature table and a node table, oldest first."""
    spark = feature_table.sparkSession
    features_by_release, nodes = run_concurrently(
        spark, partial(stored_features, feature_table), partial(_fetch, node_table)
    )

    def build_release(release_dt: str) -> Release:
        preprocessing = Preprocessing(list(features_by_release[release_dt].values()))
        model = StoredTrees.from_nodes(
            (node for node in nodes if node["release_dt"] == release_dt),
            preprocessing.names,
        )
        return Release("gradient_boosting", model, preprocessing, release_dt)

    if {node["release_dt"] for node in nodes} != set(features_by_release):
        raise MismatchedRelease(
            "the feature table and the node table hold different releases"
        )
    return list(map(build_release, features_by_release))
