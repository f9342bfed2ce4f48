"""Helpers for building small tree ensembles, and a hand-built model release for tests."""

from dataclasses import dataclass, replace
from riskloom.models.release import Release
from riskloom.models.scorers import StoredTrees
from riskloom.models.trees import Ensemble
from riskloom.operators.preprocessing import (
    Feature,
    Preprocessing,
    build_categorical_feature,
)


@dataclass(frozen=True)
class Tree:
    """A decision tree keyed by node number, with the root at 1.

    Node n branches to 2n if the feature value is at most its split threshold, otherwise to 2n+1.
    """

    tests: dict[int, tuple[int, float]]
    leaves: dict[int, float]
    covers: dict[int, float]


def build_ensemble(trees: list[Tree]) -> Ensemble:
    nodes = (
        {
            "tree_no": tree_no,
            "node_no": node_no,
            "is_leaf": node_no in tree.leaves,
            "leaf_value": tree.leaves.get(node_no, 0),
        }
        | dict(zip(("feature", "cut"), tree.tests.get(node_no, (None, 0))), cover=cover)
        for tree_no, tree in enumerate(trees)
        for node_no, cover in tree.covers.items()
    )
    return StoredTrees.from_nodes(nodes, range(100)).trees


# days_employed > 1000 lowers the margin by 1, and the second code_gender category ("M") raises it by 2.
_COVERS = {1: 2, 2: 1, 3: 1}
_STUMPS = [
    Tree({1: (0, 1000.0)}, {2: 0.0, 3: -1.0}, _COVERS),
    Tree({1: (1, 0.5)}, {2: 0.0, 3: 2.0}, _COVERS),
]
_FEATURES = [
    Feature("days_employed", 2000.0),
    build_categorical_feature("code_gender", "F", ["F", "M"]),
    Feature("bureau_credit_count", 0.0),
]
SAMPLE_RELEASE = Release(
    "gradient_boosting",
    StoredTrees(build_ensemble(_STUMPS)),
    Preprocessing(_FEATURES),
    "2025-01",
)
