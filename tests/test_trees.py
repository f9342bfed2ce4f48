"""Tests for margins, feature substitutions and Shapley values of random trees against reference implementations."""

import math
from itertools import combinations

import numpy as np
import pytest

from tests.small_models import Tree, build_ensemble

N_FEATURES = 6


def _generate_random_tree(rng, max_depth: int, leaf_chance: float = 0.15) -> Tree:
    """Generate a random tree that may reuse features along a path and never splits on the last feature."""
    tree = Tree({}, {}, {})

    def build_subtree(node: int) -> float:
        if node >= 2 ** max_depth or rng.random() < leaf_chance:
            tree.leaves[node], tree.covers[node] = rng.normal(), int(
                rng.integers(1, 100)
            )
        else:
            tree.tests[node] = (
                int(rng.integers(N_FEATURES - 1)),
                float(rng.integers(4)),
            )
            tree.covers[node] = build_subtree(2 * node) + build_subtree(2 * node + 1)
        return tree.covers[node]

    build_subtree(1)
    return tree


def _compute_coalition_value(trees: list[Tree], row, coalition) -> float:
    def compute_expectation(tree: Tree, node: int) -> float:
        if node in tree.leaves:
            return tree.leaves[node]
        feature, threshold = tree.tests[node]
        if feature in coalition:
            return compute_expectation(tree, 2 * node + int(row[feature] > threshold))
        return (
            sum(
                compute_expectation(tree, child) * tree.covers[child]
                for child in (2 * node, 2 * node + 1)
            )
            / tree.covers[node]
        )

    return sum(compute_expectation(tree, 1) for tree in trees)


def _compute_shapley_value(trees: list[Tree], row, feature: int) -> float:
    other_features = [other for other in range(N_FEATURES) if other != feature]
    return (
        sum(
            (
                _compute_coalition_value(trees, row, {*coalition, feature})
                - _compute_coalition_value(trees, row, coalition)
            )
            / math.comb(len(other_features), size)
            for size in range(N_FEATURES)
            for coalition in combinations(other_features, size)
        )
        / N_FEATURES
    )


@pytest.fixture(params=range(3))
def case(request):
    rng = np.random.default_rng(request.param)
    trees = [_generate_random_tree(rng, depth) for depth in (0, 1, 2, 3, 3, 6)]
    return (
        trees,
        build_ensemble(trees),
        rng.integers(5, size=(N_FEATURES, 40)).astype(float),
    )


def test_margins_match_per_row_tree_traversal(case):
    trees, ensemble, inputs = case
    np.testing.assert_allclose(
        ensemble.margins(inputs),
        [_compute_coalition_value(trees, row, range(N_FEATURES)) for row in inputs.T],
    )


@pytest.mark.parametrize("depth", [7, 8, 10])
def test_margins_of_trees_with_many_leaves(depth):
    rng = np.random.default_rng(depth)
    ensemble = build_ensemble(
        trees := [_generate_random_tree(rng, depth, leaf_chance=0)]
    )
    inputs = rng.integers(5, size=(N_FEATURES, 300)).astype(float)
    np.testing.assert_allclose(
        ensemble.margins(inputs),
        [_compute_coalition_value(trees, row, range(N_FEATURES)) for row in inputs.T],
    )


def test_shapley_values_match_the_average_over_all_coalitions(case):
    trees, ensemble, inputs = case
    values = ensemble.shapley_values(inputs)
    expected = [
        [_compute_shapley_value(trees, row, feature) for row in inputs.T[:4]]
        for feature in range(N_FEATURES)
    ]
    np.testing.assert_allclose(values[:, :4], expected, atol=1e-12)
    np.testing.assert_allclose(
        ensemble.base_value() + values.sum(axis=0), ensemble.margins(inputs), atol=1e-12
    )
    assert not values[-1].any()


def test_shapley_values_are_independent_of_other_rows_in_batch(case):
    _, ensemble, inputs = case
    np.testing.assert_array_equal(
        ensemble.shapley_values(inputs[:, :1]), ensemble.shapley_values(inputs)[:, :1]
    )


def test_shapley_values_match_for_large_and_small_batches(case):
    _, ensemble, inputs = case
    values = ensemble.shapley_values(np.tile(inputs, 20))
    np.testing.assert_array_equal(values, np.tile(ensemble.shapley_values(inputs), 20))


def test_margin_shifts_match_rescoring_with_one_feature_replaced(case):
    _, ensemble, inputs = case
    substitutes = inputs[:, ::-1]
    for feature, shifts in enumerate(ensemble.margin_shifts(inputs, substitutes)):
        perturbed = inputs.copy()
        perturbed[feature] = substitutes[feature]
        np.testing.assert_allclose(
            shifts, ensemble.margins(perturbed) - ensemble.margins(inputs), atol=1e-12
        )
    assert not ensemble.margin_shifts(inputs, inputs).any()


def test_truncated_tree_uses_weighted_average_of_pruned_leaves():
    tree = Tree(
        {1: (0, 0.0), 3: (1, 0.0)},
        {2: 1.0, 6: 2.0, 7: 6.0},
        {1: 8, 2: 4, 3: 4, 6: 3, 7: 1},
    )
    ensemble = build_ensemble([tree, tree])
    inputs = np.array([[0.0, 1, 1], [0, 0, 1]])
    assert ensemble.cut_to(1, 1).margins(inputs).tolist() == [1, 3, 3]
    assert ensemble.cut_to(2, 2).margins(inputs).tolist() == [2, 4, 12]
