"""A tree ensemble applied to one batch of rows inside a task.

Hundreds of trees written as SQL outgrow what the JVM compiles, so this step runs on Arrow batches.
``inputs`` always has one row per feature and one column per application, which makes every node's
test a single comparison of contiguous numbers.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

# What is left of contributions that cancel exactly; its sign would pass for an effect.
ROUNDING_TOLERANCE = 1e-12
LEAF = -1

_CELLS_PER_BATCH = 2**18
_LARGE_BATCH_ROWS = 512

QuadratureRule = tuple[np.ndarray, np.ndarray]


def _leaf_shapley(
    follows: Sequence[np.ndarray], shares: np.ndarray, rule: QuadratureRule
) -> np.ndarray:
    """Shapley values of leaves worth 1, per path feature. The features' ``follows`` and ``shares`` are broadcast.

    A coalition is worth the product of ``follows`` over its members and of ``shares`` over the
    others. By Owen's multilinear extension, a feature's Shapley value is its gain times the
    integral over t in [0, 1] of the other features' ``share + t * gain``. That integrand is a
    polynomial, which the Gauss-Legendre ``rule`` integrates exactly.
    """
    gains = [followed - share for followed, share in zip(follows, shares)]
    integrals = np.zeros(
        (len(gains), *np.broadcast_shapes(*(gain.shape for gain in gains)))
    )
    for point, weight in zip(*rule):
        factors = [share + (point + 1) / 2 * gain for share, gain in zip(shares, gains)]
        product = weight / 2 * math.prod(factors)
        for integral, factor in zip(integrals, factors):
            integral += product / factor
    for integral, gain in zip(integrals, gains):
        integral *= gain
    return integrals


def _iter_leaf_batches(n_leaves: int, cells_each: int) -> Iterator[slice]:
    at_once = _CELLS_PER_BATCH // cells_each + 1
    return (slice(first, first + at_once) for first in range(0, n_leaves, at_once))


def _pattern_tables(
    worths: np.ndarray, shares: np.ndarray, rule: QuadratureRule
) -> Iterator[np.ndarray]:
    """Per leaf, its Shapley values by path feature and pattern. Bit i of a pattern says that feature i is followed."""
    size = len(shares)
    follows = [np.arange(2).reshape(2, *[1] * (bit + 1)) for bit in range(size)]
    for some in _iter_leaf_batches(len(worths), size * 2**size):
        tables = worths[some] * _leaf_shapley(follows, shares[:, some], rule)
        yield from np.ascontiguousarray(
            tables.reshape(size, 2**size, -1).transpose(2, 0, 1)
        )


@dataclass(frozen=True)
class Ensemble:
    """Trees whose leaf values add up to a margin, as arrays with one entry per node of any tree.

    A node leads to ``children[node, 0]`` if its input is at most its cut, else to ``children[node, 1]``.
    """

    roots: np.ndarray
    features: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    values: np.ndarray
    covers: np.ndarray

    def _inner_levels(self, roots: np.ndarray) -> list[np.ndarray]:
        inner = roots[self.features[roots] != LEAF]
        return (
            [inner, *self._inner_levels(self.children[inner].ravel())]
            if len(inner)
            else []
        )

    def cut_to(self, n_trees: int, depth: int) -> "Ensemble":
        """The first trees, cut off at a depth. A new leaf is the mean, by cover, of the leaves below it."""
        features = self.features.copy()
        values = self.values.copy()
        for nodes in reversed(self._inner_levels(self.roots[:n_trees])[depth:]):
            below = self.children[nodes]
            features[nodes], values[nodes] = (
                LEAF,
                (values[below] * self.covers[below]).sum(axis=1) / self.covers[nodes],
            )
        return replace(
            self, roots=self.roots[:n_trees], features=features, values=values
        )

    def base_value(self) -> float:
        """The margin when nothing is known about an application."""
        return float(self.cut_to(len(self.roots), 0).values[self.roots].sum())

    def _leaf_values(self, root: int, inputs: Sequence) -> np.ndarray:
        leaves = []

        def reached(node: int):
            if self.features[node] == LEAF:
                leaves.append(node)
                return np.min_scalar_type(-len(leaves)).type(len(leaves) - 1)
            left, right = map(reached, self.children[node])
            return left + (inputs[self.features[node]] > self.cuts[node]) * (
                right - left
            )

        places = reached(root)
        return self.values[leaves].take(places)

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """The margin of each application."""
        return sum(
            (self._leaf_values(root, inputs) for root in self.roots),
            np.zeros(inputs.shape[1]),
        )

    def margin_shifts(self, inputs: np.ndarray, substitutes: Sequence) -> np.ndarray:
        """How the margin moves when each input alone is substituted. Only trees that test it are walked again."""
        shifts = np.zeros(inputs.shape)
        rows = list(inputs)
        for root in self.roots:
            before = self._leaf_values(root, rows)
            for tested in {
                feature
                for nodes in self._inner_levels(root[None])
                for feature in self.features[nodes]
            }:
                altered = [*rows[:tested], substitutes[tested], *rows[tested + 1 :]]
                shifts[tested] += self._leaf_values(root, altered) - before
        return shifts

    @cached_property
    def _paths(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Leaves by their number of path features, with each one's place, lower and upper limit and cover share."""
        depth = len(self._inner_levels(self.roots))
        groups = []
        nodes = self.roots
        steps = np.tile([LEAF, -np.inf, np.inf, 1], (len(self.roots), depth, 1))
        while len(nodes):
            done = self.features[nodes] == LEAF
            sizes = (steps[..., 0] != LEAF).sum(axis=1)
            for size in np.unique(sizes[done & (sizes > 0)]):
                groups.append(
                    (
                        nodes[done & (sizes == size)],
                        steps[done & (sizes == size), :size].T,
                    )
                )
            parents = nodes[~done].repeat(2)
            nodes = self.children[nodes[~done]].ravel()
            steps = steps[~done].repeat(2, axis=0)
            tested = self.features[parents]
            cuts = self.cuts[parents]
            taken = (steps[..., 0] != tested[:, None]) & (steps[..., 0] != LEAF)
            slots = np.arange(len(nodes)), taken.cumprod(axis=1).sum(axis=1)
            _, lower, upper, share = steps[slots].T
            lower[1::2], upper[::2] = (
                np.maximum(lower, cuts)[1::2],
                np.minimum(upper, cuts)[::2],
            )
            steps[slots] = np.column_stack(
                [
                    tested,
                    lower,
                    upper,
                    share * self.covers[nodes] / self.covers[parents],
                ]
            )
        return groups

    def shapley_values(self, inputs: np.ndarray) -> np.ndarray:
        """Each feature's exact share of the margin, with unknown features averaged by cover.

        A leaf sees only which of its path's features an application satisfies. Unless there are more
        such patterns than applications, each pattern is worked out once and looked up. Inputs are
        compared by their rank among the cuts, which takes a fraction of their memory.
        """
        total = np.zeros(inputs.shape)
        n_rows = inputs.shape[1]
        limits = np.unique(
            np.append(self.cuts[self.features != LEAF], [-np.inf, np.inf])
        )
        ranks = np.searchsorted(limits, inputs).astype(np.min_scalar_type(len(limits)))
        sums = list(total)
        for leaves, steps in self._paths:
            size = steps.shape[1]
            tested = steps[0].astype(int)
            shares = steps[3]
            worths = self.values[leaves]
            lower, upper = np.searchsorted(limits, steps[1:3, ..., None]).astype(
                ranks.dtype
            )
            rule = np.polynomial.legendre.leggauss((size + 1) // 2)
            bits = (
                1
                << np.arange(size, dtype=np.min_scalar_type(2**size - 1))[:, None, None]
            )
            tables = _pattern_tables(worths, shares, rule)
            for some in _iter_leaf_batches(len(leaves), size * n_rows):
                given = ranks[tested[:, some]]
                paths = tested[:, some].T
                follows = (given > lower[:, some]) & (given <= upper[:, some])
                if 2**size > n_rows:
                    parts = worths[some, None] * _leaf_shapley(
                        follows, shares[:, some, None], rule
                    )
                    for features, part in zip(paths, parts.swapaxes(0, 1)):
                        total[features] += part
                    continue
                patterns = np.bitwise_or.reduce(follows.view(np.uint8) * bits).astype(
                    np.intp
                )
                for features, pattern, table in zip(paths, patterns, tables):
                    if n_rows < _LARGE_BATCH_ROWS:
                        total[features] += table.take(pattern, 1)
                    else:
                        for feature, values in zip(features.tolist(), table):
                            sums[feature] += values.take(pattern, mode="wrap")
        return np.where(np.abs(total) < ROUNDING_TOLERANCE, 0.0, total)
