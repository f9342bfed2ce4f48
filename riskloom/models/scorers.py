"""The two servable model types: array-backed boosted trees and fitted Spark ML pipelines.

Both share the same interface and operate on DataFrames with an ``inputs`` array column.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.batches import apply_batch_udf
from riskloom.models.trees import LEAF, Ensemble
from riskloom.operators.frames import with_columns, summarize
from riskloom.sources import storage
from riskloom.sources.scratch import workspace


def logistic(margin: str) -> str:
    """Return SQL that converts a log-odds margin to a probability."""
    return f"(1 / (1 + exp(-({margin}))))"


@dataclass(frozen=True)
class StoredTrees:
    """A boosted-tree model stored as node arrays, with margins in log-odds."""

    trees: Ensemble

    @classmethod
    def from_nodes(
        cls, nodes: Iterable[Mapping], feature_names: Sequence[str]
    ) -> "StoredTrees":
        """Build the model from node table rows. ``feature_names`` defines the input order."""
        nodes = sorted(nodes, key=lambda node: (node["tree_no"], node["node_no"]))
        feature_indices = {name: index for index, name in enumerate(feature_names)}
        node_indices = {
            (node["tree_no"], node["node_no"]): index
            for index, node in enumerate(nodes)
        }
        children = [
            [
                node_indices.get((node["tree_no"], 2 * node["node_no"] + side), 0)
                for side in (0, 1)
            ]
            for node in nodes
        ]
        thresholds, values, covers = np.array(
            [(node["cut"], node["leaf_value"], node["cover"]) for node in nodes], float
        ).T
        roots = np.array(
            [index for (_, node_no), index in node_indices.items() if node_no == 1]
        )
        split_features = np.array(
            [
                LEAF if node["is_leaf"] else feature_indices[node["feature"]]
                for node in nodes
            ]
        )
        return cls(
            Ensemble(
                roots, split_features, thresholds, np.array(children), values, covers
            )
        )

    def ensemble(self, spark: SparkSession) -> Ensemble:
        """Return the underlying tree ensemble."""
        return self.trees

    def with_probability(
        self,
        df: DataFrame,
        inputs_expr: str = "inputs",
        output_col: str = "probability",
    ) -> DataFrame:
        """Add the probability of default."""
        return df.withColumn(
            output_col,
            1
            / (
                1
                + F.exp(
                    -apply_batch_udf(self.trees.margins, inputs_expr, per_feature=False)
                )
            ),
        )

    def with_substitutions(self, df: DataFrame, substitutes_expr: str) -> DataFrame:
        """Add ``probability`` and ``substituted``, an array of probabilities with each input replaced in turn."""
        margin_cols = {
            "margin": apply_batch_udf(self.trees.margins, "inputs", per_feature=False),
            "shifts": apply_batch_udf(
                self.trees.margin_shifts, "inputs", substitutes_expr, per_feature=True
            ),
        }
        scores_expr = f"transform(shifts, shift -> {logistic('margin + shift')})"
        return with_columns(
            df.withColumns(margin_cols),
            probability=logistic("margin"),
            substituted=scores_expr,
        ).drop(*margin_cols)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees to a new directory."""
        arrays = {name: values.tolist() for name, values in asdict(self.trees).items()}
        storage.write_json(spark, f"{path}/trees.json", arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StoredTrees":
        """Load a model written by ``save``."""
        arrays = storage.read_json(spark, f"{path}/trees.json")
        return cls(
            Ensemble(**{name: np.array(values) for name, values in arrays.items()})
        )


@dataclass(frozen=True)
class BoostedTrees(StoredTrees):
    """Trained boosted trees with feature importances (each feature's share of the impurity decrease)."""

    importances: Sequence[float]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees and feature importances to a new directory."""
        super().save(spark, path)
        storage.write_json(spark, f"{path}/importances.json", self.importances)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        """Load a model written by ``save``."""
        return cls(
            StoredTrees.load(spark, path).trees,
            storage.read_json(spark, f"{path}/importances.json"),
        )


def _extract_ensemble(
    spark: SparkSession,
    classifier: GBTClassificationModel | RandomForestClassificationModel,
) -> Ensemble:
    """Extract a classifier's trees by saving it and reading back the node data."""
    is_boosted = isinstance(classifier, GBTClassificationModel)
    weights = np.array(classifier.treeWeights)
    cover_expr = (
        "impurityStats[0]" if is_boosted else "(impurityStats[0] + impurityStats[1])"
    )
    with workspace(spark, "trees", frees_shuffles=False) as scratch:
        classifier.save(model_path := scratch.folder())
        nodes_df = spark.read.parquet(f"{model_path}/data").select(
            "treeID", "nodeData.*"
        )
        nodes = nodes_df.selectExpr(
            "treeID",
            "id",
            f"IF(leftChild < 0, {LEAF}, split.featureIndex)",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0)",
            "leftChild",
            "rightChild",
            (
                "2 * prediction"
                if is_boosted
                else f"impurityStats[1] / {cover_expr} / {len(weights)}"
            ),
            cover_expr,
        ).toArrow()
    sorted_nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    tree_ids, node_ids, split_features, thresholds, left, right, values, covers = (
        column.to_numpy() for column in sorted_nodes.columns
    )
    roots = np.flatnonzero(node_ids == 0)
    children = np.column_stack([left, right]) + roots[tree_ids, None]
    return Ensemble(
        roots, split_features, thresholds, children, values * weights[tree_ids], covers
    )


class FittedPipeline:
    """A fitted Spark ML pipeline that maps the ``features`` vector to the ``chances`` probability vector."""

    def __init__(self, pipeline: PipelineModel):
        self.pipeline = pipeline
        self._trees: Ensemble | None = None

    @property
    def classifier(self):
        """The final pipeline stage, which holds the coefficients or trees."""
        return self.pipeline.stages[-1]

    def ensemble(self, spark: SparkSession) -> Ensemble | None:
        """Return the tree ensemble, extracted once and cached regardless of size, or None for a linear model.

        Margins are log-odds for boosted trees and probabilities for random forests.
        """
        if not self._trees and isinstance(
            self.classifier, (GBTClassificationModel, RandomForestClassificationModel)
        ):
            self._trees = _extract_ensemble(spark, self.classifier)
        return self._trees

    def with_probability(
        self,
        df: DataFrame,
        inputs_expr: str = "inputs",
        output_col: str = "probability",
    ) -> DataFrame:
        """Add the probability of default."""
        scored_df = self.pipeline.transform(
            df.withColumn("features", array_to_vector(F.expr(inputs_expr)))
        )
        return scored_df.select(
            *df.columns, vector_to_array(F.col("chances"))[1].alias(output_col)
        )

    def with_substitutions(self, df: DataFrame, substitutes_expr: str) -> DataFrame:
        """Add ``probability`` and ``substituted``, an array of probabilities with each input replaced in turn.

        Rows must be distinct. Each is scored once per feature and once unmodified. A row's exploded
        copies stay in the same task and are partially aggregated before the shuffle.
        """
        explode_expr = "explode(sequence(-1, size(inputs) - 1)) AS replaced"
        exploded_df = df.selectExpr(
            "*", f"{substitutes_expr} AS substitutes", explode_expr
        )
        perturbed_inputs = "transform(inputs, (value, place) -> IF(place = replaced, substitutes[place], value))"
        scores_expr = (
            "sort_array(collect_list(struct(replaced, probability))).probability"
        )
        grouped_df = summarize(
            self.with_probability(exploded_df, perturbed_inputs),
            df.columns,
            scores=scores_expr,
        )
        return with_columns(
            grouped_df,
            probability="scores[0]",
            substituted="slice(scores, 2, size(inputs))",
        ).drop("scores")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write all pipeline stages to a new directory."""
        self.pipeline.write().session(spark).save(f"{path}/pipeline")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedPipeline":
        """Load a pipeline written by ``save``."""
        return cls(PipelineModel.read().session(spark).load(f"{path}/pipeline"))


Model = StoredTrees | FittedPipeline
FittedModel = BoostedTrees | FittedPipeline
