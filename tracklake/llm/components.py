"""Connected components of a graph with bigint node ids, computed in a few iterations."""

from collections.abc import Callable
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tracklake.llm.arrays import splitmix64
from tracklake.operators.frames import derive, summarise
from tracklake.operators.graphs import relabel
from tracklake.scratch import Workspace

EDGES_PER_PART = 500_000


def _find_roots(size: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``size - 1``."""
    roots = np.arange(size)
    while (roots[first] != roots[second]).any():
        edge_roots = roots[first], roots[second]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _make_contraction(seed: int) -> Callable[[pa.Table], pa.Table]:
    def contract_edges(edges: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [edges["source"].to_numpy(), edges["target"].to_numpy()]
        )
        ranks, first_indices, node_indices = np.unique(
            splitmix64(splitmix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(
                np.int64
            ),
            return_index=True,
            return_inverse=True,
        )
        nodes = endpoints[first_indices]
        roots = _find_roots(len(ranks), *node_indices.reshape(2, -1))
        return pa.table({"node": nodes, "label": nodes[roots], "rank": ranks[roots]})

    return contract_edges


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return a component ``label`` for each ``node`` in the ``source``, ``target`` edge list.

    Each iteration hash-partitions the edges into groups of bounded size, regardless of degree skew.
    Nodes are ranked by a reseeded hash, and each is merged into the lowest-ranked node it is
    connected to in any partition. The candidates include its neighbours, so every iteration shrinks
    the graph by at least a constant factor.
    """
    label_mappings = []
    for seed in count():
        canonical_edges = edges.filter("source != target").selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        edges = workspace.store(canonical_edges.distinct())
        num_partitions = edges.count() // EDGES_PER_PART + 1
        partitioned_edges = derive(
            edges, part=f"pmod(xxhash64({seed}, source, target), {num_partitions})"
        )
        candidate_labels = partitioned_edges.groupBy("part").applyInArrow(
            _make_contraction(seed), "node bigint, label bigint, rank bigint"
        )
        label_mappings.append(
            workspace.store(
                summarise(candidate_labels, ["node"], label="min_by(label, rank)")
            )
        )
        if num_partitions == 1:
            return reduce(
                lambda acc, mapping: relabel(mapping, acc, "label"),
                label_mappings[::-1],
            )
        edges = relabel(edges, label_mappings[-1], "source", "target")
