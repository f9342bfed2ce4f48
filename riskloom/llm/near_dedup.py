"""Near-duplicate detection using a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Documents with identical shingle sets are deduplicated first. The rest are recursively partitioned by
independent trees: each node samples MinHash functions and splits its documents by their value under
each one. A node samples 1 / threshold functions on average, so a pair at the threshold is expected to
share one child. Small nodes are compared pairwise on sketches, and the number of trees is derived from
the target recall.

Candidates are then verified on their full shingle sets. Because many trees find the same pair,
connected candidates are grouped into a *cluster*, whose sets are shuffled once and compared in a single
task. Each task emits only a spanning forest of the matches rather than all pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.llm.arrays import (
    sizes_to_offsets,
    flatten_list_array,
    mix64,
    row_sums,
    find_run_offsets,
    to_list_array,
    ragged_indices,
    window_hashes,
)
from riskloom.llm.components import connected_components
from riskloom.llm.tasks import (
    deduplicate_by_id,
    select_texts_by_unique_id,
    map_groups,
    map_texts,
    join_results,
)
from riskloom.llm.texts import Texts
from riskloom.operators.frames import with_columns, summarize, union
from riskloom.operators.joins import join_skewed_aggregate
from riskloom.sources.scratch import Workspace, stored, workspace

_EDGE_SCHEMA = "doc_id long, other_id long"
_COLUMNS_PER_CHUNK = 4096


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity criteria and tuning parameters for near-duplicate search.

    Two sets of ``shingle_words``-word shingles match if their Jaccard similarity is at least
    ``percent`` / 100, and each match is found with probability at least ``recall``. The other settings
    only tune execution: nodes with up to ``leaf_size`` documents are compared pairwise, all documents
    in a node that is still larger at ``max_depth`` become candidates, and each task verifies one or two
    blocks, each limited to roughly ``block_size`` sets or ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    percent: int = 75
    recall: float = 0.999999
    n_hashes: int = 128
    leaf_size: int = 256
    max_depth: int = 5
    block_size: int = 512
    block_shingles: int = 2**19

    def agreement_chances(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching MinHash values for a pair at the threshold."""
        n, threshold = self.n_hashes, self.percent / 100
        return np.array(
            [
                math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
                for k in range(n + 1)
            ]
        )

    def min_agreement(self) -> int:
        """Return the number of MinHash matches a candidate needs, using up to half the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self.agreement_chances()), (1 - self.recall) / 2)
        )

    def n_trees(self) -> int:
        """Return the fewest trees that use at most half the false-negative budget, even at maximum depth."""
        agreement = (
            np.arange(max(self.min_agreement(), 1), self.n_hashes + 1) / self.n_hashes
        )
        pmf, (n_branches, extra_branch_prob) = self.agreement_chances()[
            -len(agreement) :
        ], divmod(100 / self.percent, 1)
        miss_prob = np.zeros(len(agreement))
        for _ in range(self.max_depth):
            branch_miss_prob = 1 - agreement * (1 - miss_prob)
            miss_prob = branch_miss_prob**n_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        return next(n for n in count(1) if pmf @ miss_prob**n <= (1 - self.recall) / 2)


def _compute_shingle_sets(
    texts: Texts, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as (offsets, values) arrays."""
    words, hashes = texts.lower().hashed_words()
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    rows, positions = ragged_indices(counts)
    lengths = np.minimum(words.counts, shingle_size)[rows]
    shingles = np.empty(len(rows), np.uint64)
    for length in range(1, shingle_size + 1):
        shingle_idx = np.flatnonzero(lengths == length)
        shingles[shingle_idx] = window_hashes(
            hashes, words.bounds[rows[shingle_idx]] + positions[shingle_idx], length
        )
    for start, end in pairwise(sizes_to_offsets(counts)):
        shingles[start:end].sort()
    distinct_idx = find_run_offsets(rows, shingles)[:-1]
    return (
        np.searchsorted(rows[distinct_idx], np.arange(len(texts) + 1)),
        shingles[distinct_idx],
    )


def _compute_signatures(
    search: ChosenPathConfig, batch: pa.RecordBatch, texts: Texts
) -> dict:
    offsets, shingles = _compute_shingle_sets(texts, search.shingle_words)
    non_empty = np.diff(offsets) > 0
    minhashes = np.zeros((len(texts), search.n_hashes), np.uint64)
    for i, multiplier in enumerate(mix64(np.arange(search.n_hashes) + 1) | 1):
        minhashes[non_empty, i] = np.minimum.reduceat(
            shingles * multiplier, offsets[:-1][non_empty]
        )
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": np.diff(offsets),
        "key": row_sums(shingles, offsets).view(np.int64),
        "check": row_sums(mix64(shingles), offsets).view(np.int64),
        "tokens": to_list_array(
            np.arange(len(texts) + 1) * search.n_hashes,
            mix64(minhashes).astype(np.int32).ravel(),
        ),
        "sketch": [row.tobytes() for row in mix64(minhashes).astype(np.uint8)],
    }


def _attach_shingle_sets(
    search: ChosenPathConfig, batch: pa.RecordBatch, texts: Texts
) -> dict:
    offsets, shingles = _compute_shingle_sets(texts, search.shingle_words)
    return dict(
        zip(batch.column_names, batch.columns),
        shingles=to_list_array(offsets, shingles.view(np.int64)),
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each row's component. ``adjacency`` must be symmetric with a true diagonal."""
    roots = adjacency.argmax(axis=1)
    while not np.array_equal(
        roots, next_roots := np.where(adjacency, roots, len(roots)).min(axis=1)
    ):
        roots = next_roots[next_roots]
    return roots


def _compare_sketches(
    min_agreement: int, batch: pa.RecordBatch, leaf_offsets: np.ndarray
) -> Iterator[dict]:
    sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint8).reshape(
        len(batch), -1
    )
    roots = []
    for start, end in pairwise(leaf_offsets):
        leaf_sketches = sketches[start:end].T.copy()
        agreement = (leaf_sketches[:, :, None] == leaf_sketches[:, None, :]).sum(
            axis=0, dtype=np.int16
        )
        roots.append(start + _find_component_roots(agreement >= min_agreement))
    yield {
        "doc_id": batch["doc_id"],
        "other_id": batch["doc_id"].take(np.concatenate(roots)),
    }


def _intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Compute pairwise set intersection sizes from the incidence matrix of shared elements."""
    rows, elements = flatten_list_array(sets)
    order = np.argsort(elements.to_numpy())
    frequencies = np.diff(find_run_offsets(elements.to_numpy()[order]))
    rows, (columns, _) = rows[order][
        np.repeat(frequencies > 1, frequencies)
    ], ragged_indices(frequencies[frequencies > 1])
    intersections = np.zeros((len(sets), len(sets)))
    for start, end in pairwise(find_run_offsets(columns // _COLUMNS_PER_CHUNK)):
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sets.value_lengths())
    return intersections


def _compare_sets(
    threshold_pct: int, batch: pa.RecordBatch, group_offsets: np.ndarray
) -> Iterator[dict]:
    roots = []
    for start, end in pairwise(group_offsets):
        intersections = _intersection_sizes(batch["shingles"][start:end])
        unions = (
            np.add.outer(intersections.diagonal(), intersections.diagonal())
            - intersections
        )
        roots.append(
            start + _find_component_roots(100 * intersections >= threshold_pct * unions)
        )
    yield {
        "doc_id": batch["doc_id"],
        "other_id": batch["doc_id"].take(np.concatenate(roots)),
    }


def _expand_frontier(frontier: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Expand each document's ``nodes`` into one row per child ``node`` with its size ``n``, dropping singletons."""
    n_branches, remainder = divmod(100, search.percent)
    branches_expr = f"sequence(1, {n_branches} + int(pmod(xxhash64(node), {search.percent}) < {remainder}))"
    child_expr = f"xxhash64(node, branch, tokens[int(pmod(xxhash64(node, branch), {search.n_hashes}))])"
    expanded = with_columns(
        frontier,
        children=f"flatten(transform(nodes, node -> transform({branches_expr}, branch -> {child_expr})))",
    )
    children = expanded.selectExpr("doc_id", "explode_outer(children) AS node")
    return join_skewed_aggregate(
        children, summarize(children, ["node"], n="count(*)").filter("n > 1"), "node"
    )


def _levels(
    distinct_signatures: DataFrame,
    signatures: DataFrame,
    search: ChosenPathConfig,
    scratch: Workspace,
) -> Iterator[DataFrame]:
    """Yield node memberships across all trees, level by level. Only nodes above ``leaf_size`` are split."""
    frontier = distinct_signatures.selectExpr(
        "doc_id", "tokens", f"sequence(1L, {search.n_trees()}) AS nodes"
    )
    for _ in range(search.max_depth):
        yield (level := scratch.store(_expand_frontier(frontier, search)))
        large_nodes = level.filter(F.col("n") > search.leaf_size)
        if large_nodes.isEmpty():
            return
        frontier = summarize(large_nodes, ["doc_id"], nodes="collect_list(node)").join(
            signatures, "doc_id"
        )


def _find_candidate_edges(
    signatures: DataFrame, levels: list[DataFrame], search: ChosenPathConfig
) -> DataFrame:
    """Return edges connecting documents with similar sketches in a leaf, or in one oversized node at max depth."""
    small_nodes = (
        union(levels).filter(F.col("n") <= search.leaf_size).repartition("node")
    )
    leaves = summarize(
        small_nodes, ["node"], members="sort_array(collect_list(doc_id))"
    )
    members = summarize(leaves, ["members"], node="min(node)").selectExpr(
        "node", "explode(members) AS doc_id"
    )
    sketches = members.join(signatures.select("doc_id", "sketch"), "doc_id")
    leaf_edges = map_groups(
        sketches,
        "node",
        partial(_compare_sketches, search.min_agreement()),
        _EDGE_SCHEMA,
    )
    large_nodes = levels[-1].filter(F.col("n") > search.leaf_size)
    star_edges = join_skewed_aggregate(
        large_nodes, summarize(large_nodes, ["node"], other_id="min(doc_id)"), "node"
    )
    return leaf_edges.union(star_edges.select("doc_id", "other_id"))


def _prune_by_similarity_bound(
    shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Drop sets whose Jaccard upper bound is below the threshold.

    The bound assumes the cluster's ``smallest`` set contains every shingle a set shares with any other.
    """
    doc_shingles = shingle_sets.selectExpr(
        "cluster", "doc_id", "explode(shingles) AS shingle"
    )
    unshared_shingles = summarize(
        doc_shingles, ["cluster", "shingle"], n="count(*)", doc_id="min(doc_id)"
    ).filter("n = 1")
    sets_with_counts = shingle_sets.join(
        summarize(unshared_shingles, ["doc_id"], n_private="count(*)"), "doc_id", "left"
    ).fillna({"n_private": 0})
    min_union_expr = "greatest(n_shingles, smallest + n_private)"
    return sets_with_counts.filter(
        f"100 * (n_shingles - n_private) >= {threshold_pct} * {min_union_expr}"
    ).drop("n_private")


def _block_count_expr(search: ChosenPathConfig, condition: str = "true") -> str:
    """Build a SQL aggregate for the number of blocks needed to hold the sets matching ``condition``."""
    block_fraction = f"greatest(1D / {search.block_size}, least(1, n_shingles / {search.block_shingles}))"
    return f"ceil(sum(IF({condition}, decimal({block_fraction} * 1e6), 0)) / 1e6)"


def _find_large_cluster_edges(
    shingle_sets: DataFrame, search: ChosenPathConfig, scratch: Workspace
) -> DataFrame:
    """Return edges spanning the connected components of clusters too large for a single task.

    Each set is compared with its cluster's pivot (the most central set). Sets that match the pivot need
    not be compared with each other. The rest are compared block-wise with all sets, unless the
    similarity bound rules out any match.
    """
    shingle_sets = scratch.store(
        _prune_by_similarity_bound(shingle_sets, search.percent)
    )
    pivots = summarize(
        shingle_sets, ["cluster"], doc_id="max(struct(centrality, doc_id)).doc_id"
    ).select("doc_id")
    pivots = shingle_sets.join(pivots, "doc_id").selectExpr(
        "cluster", "doc_id AS other_id", "shingles AS pivot"
    )
    intersection_expr = "size(array_intersect(shingles, pivot))"
    total_size_expr = "(n_shingles + size(pivot))"
    below_threshold_expr = f"{100 + search.percent}L * {intersection_expr} < {search.percent} * {total_size_expr} AS loose"
    pivot_comparisons = scratch.store(
        join_skewed_aggregate(shingle_sets, pivots, "cluster").selectExpr(
            "cluster", "doc_id", "n_shingles", "other_id", below_threshold_expr
        )
    )

    block_counts = summarize(
        pivot_comparisons,
        ["cluster"],
        n_loose=_block_count_expr(search, "loose"),
        n_settled=_block_count_expr(search, "NOT loose"),
    )
    block_assignments = join_skewed_aggregate(
        pivot_comparisons, block_counts.filter("n_loose > 0"), "cluster"
    ).selectExpr(
        "doc_id",
        "IF(loose, pmod(xxhash64(doc_id), n_loose), n_loose + pmod(xxhash64(doc_id), n_settled)) AS block",
        "IF(loose, n_loose + n_settled, n_loose) AS n_partners",
    )
    replicated_sets = block_assignments.join(shingle_sets, "doc_id").selectExpr(
        "*", "explode(sequence(0, n_partners - 1)) AS partner"
    )
    block_pair_key = (
        "xxhash64(cluster, least(block, partner), greatest(block, partner)) AS meeting"
    )
    compare = partial(_compare_sets, search.percent)
    block_edges = map_groups(
        replicated_sets.selectExpr(block_pair_key, "doc_id", "shingles"),
        "meeting",
        compare,
        _EDGE_SCHEMA,
    )
    return block_edges.union(
        pivot_comparisons.filter("NOT loose").select("doc_id", "other_id")
    )


def _verify_candidate_edges(
    texts: DataFrame,
    candidates: DataFrame,
    search: ChosenPathConfig,
    scratch: Workspace,
) -> DataFrame:
    cluster_stats = summarize(
        candidates,
        ["cluster"],
        large=f"{_block_count_expr(search)} > 2",
        smallest="min(n_shingles)",
    )
    members = join_results(
        texts, join_skewed_aggregate(candidates, cluster_stats, "cluster")
    )
    schema = f"{members.drop('text').schema.toDDL()}, shingles array<long>"
    shingle_sets = scratch.store(
        map_texts(members, partial(_attach_shingle_sets, search), schema)
    )
    small_clusters = shingle_sets.filter("NOT large").select(
        "cluster", "doc_id", "shingles"
    )
    large_clusters = shingle_sets.filter("large")
    edges = map_groups(
        small_clusters, "cluster", partial(_compare_sets, search.percent), _EDGE_SCHEMA
    )
    return (
        edges
        if large_clusters.isEmpty()
        else edges.union(_find_large_cluster_edges(large_clusters, search, scratch))
    )


def find_near_duplicates(
    documents: DataFrame, search: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components by Jaccard similarity.

    Each document is represented by the distinct shingles of its ASCII-lowercased words. Text shorter
    than the shingle size forms a single shingle; null or wordless text has none and matches nothing.
    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
    its component) and ``kept`` (whether ``doc_id`` equals ``component_id``). Rows with a null id are
    dropped, and the rest are deduplicated by id.
    """
    if not (0 < search.percent <= 100 and 0 < search.recall < 1):
        raise ValueError("percent must lie in (0, 100] and recall in (0, 1)")
    texts = select_texts_by_unique_id(documents)
    schema = "doc_id long, n_shingles long, key long, check long, tokens array<int>, sketch binary"
    with workspace(documents.sparkSession, "chosen-path") as scratch:
        signatures = scratch.store(
            map_texts(texts, partial(_compute_signatures, search), schema)
        )
        representatives = scratch.store(
            summarize(
                signatures.filter("n_shingles > 0"),
                ["key", "check"],
                first_id="min(doc_id)",
            )
        )
        distinct_signatures = signatures.join(
            representatives.selectExpr("first_id AS doc_id"), "doc_id", "semi"
        )

        levels = list(_levels(distinct_signatures, signatures, search, scratch))
        clusters = connected_components(
            _find_candidate_edges(signatures, levels, search), scratch
        ).toDF("doc_id", "cluster")
        centrality = summarize(levels[0], ["doc_id"], centrality="sum(n)")
        candidates = clusters.join(centrality, "doc_id").join(
            signatures.select("doc_id", "n_shingles"), "doc_id"
        )
        components = connected_components(
            _verify_candidate_edges(texts, scratch.store(candidates), search, scratch),
            scratch,
        )

        roots = representatives.join(
            components.toDF("first_id", "root_id"), "first_id", "left"
        )
        assignments = join_skewed_aggregate(signatures, roots, ["key", "check"], "left")
        assignments = assignments.selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(root_id, first_id, doc_id) AS component_id",
        )
        return stored(
            assignments.selectExpr("*", "doc_id = component_id AS kept"),
            "near-duplicates",
        )


def drop_near_duplicates(
    documents: DataFrame, search: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` marks as ``kept``, preserving all columns."""
    duplicate_ids = (
        find_near_duplicates(documents, search).filter("NOT kept").select("doc_id")
    )
    return join_results(deduplicate_by_id(documents), duplicate_ids, "anti").select(
        *map(sql.quoted, documents.columns)
    )
