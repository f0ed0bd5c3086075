"""Graph algorithms as iterative joins and aggregations over a ``source``, ``target`` edge list.

A node's edges are combined only by partial aggregates and skew-safe joins, so high-degree nodes
need no special handling. Each iteration is written to shared storage to recover from executor loss.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tracklake.operators.frames import derive, union_by_name, summarise
from tracklake.operators.joins import skew_safe_join
from tracklake.scratch import Workspace, checkpoint, materialise

_STEPS_PER_CHECKPOINT = 4
# Above this limit, search frontiers are compacted into one table to keep the query plan small.
_MAX_UNCOMPACTED_FRONTIERS = 16


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    both_directions = (
        "array(struct(source, target), struct(target AS source, source AS target))"
    )
    attribute_cols = [
        name for name in edges.columns if name not in ("source", "target")
    ]
    return edges.selectExpr(f"inline({both_directions})", *attribute_cols)


def relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Map each ``node`` in ``columns`` to its ``label``, leaving unmapped nodes unchanged."""
    for column in columns:
        mapping = labels.selectExpr(f"node AS {column}", "label AS _label")
        joined = skew_safe_join(df, mapping, [column])
        df = derive(joined, **{column: f"coalesce(_label, {column})"}).drop("_label")
    return df


def _resolve_final_labels(label_history: list[DataFrame]) -> DataFrame:
    """Compose the label mappings of all iterations, joining the smallest ones first."""
    labels = label_history[-1]
    for earlier_labels in reversed(label_history[:-1]):
        labels = relabel(earlier_labels, labels, "label")
    return labels.select("node", "label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to each ``node`` that has an edge to another node.

    Each iteration merges every node into the neighbour with the lowest reseeded hash. The graph
    shrinks by a constant factor in expectation, so even long chains take only O(log n) iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    label_history = []
    with Workspace(edges.sparkSession) as workspace:
        for seed in count():
            canonical_edges = edges.filter("source != target").selectExpr(
                "least(source, target) AS source", "greatest(source, target) AS target"
            )
            edges = workspace.store(canonical_edges.distinct())
            if label_history and edges.isEmpty():
                return _resolve_final_labels(label_history)
            source_rank = f"struct(xxhash64({seed}, source) AS rank, source AS node)"
            target_rank = f"struct(xxhash64({seed}, target) AS rank, target AS node)"
            min_hash_node = f"min(least({source_rank}, {target_rank})).node"
            labels = summarise(symmetrise_edges(edges), ["source"], label=min_hash_node)
            label_history.append(checkpoint(labels.withColumnRenamed("source", "node")))
            edges = relabel(edges, label_history[-1], "source", "target")


def shortest_hops(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its minimum ``hops`` and nearest ``origin``.

    Runs a multi-source breadth-first search; ties go to the smallest origin. Frontiers are stored
    as tables so that Spark knows their size and broadcasts small ones instead of shuffling edges.
    """
    with Workspace(edges.sparkSession) as workspace:
        edges = workspace.store(edges.distinct())
        frontier = workspace.store(
            origins.distinct().selectExpr("node", "0 AS hops", "node AS origin")
        )
        visited = [frontier]
        while not frontier.isEmpty():
            sources = frontier.withColumnRenamed("node", "source")
            outgoing_edges = skew_safe_join(edges, sources, ["source"], "inner")
            neighbours = outgoing_edges.selectExpr("target AS node", "hops", "origin")
            candidates = summarise(
                neighbours, ["node"], hops="min(hops) + 1", origin="min(origin)"
            )
            frontier = workspace.store(
                candidates.join(union_by_name(visited), "node", "left_anti")
            )
            visited.append(frontier)
            if len(visited) > _MAX_UNCOMPACTED_FRONTIERS:
                visited = [workspace.store(union_by_name(visited))]
        return materialise(union_by_name(visited))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``degree`` and PageRank ``score`` per ``node`` from undirected edges with ``weight``.

    An undirected random walk has real eigenvalues, so Chebyshev acceleration applies and needs
    about a third of the steps of power iteration. Iteration stops when no node's residual exceeds
    ``tolerance`` times the teleport term, which also bounds each score's relative error.
    """
    directed_edges = symmetrise_edges(materialise(edges))
    nodes = checkpoint(
        summarise(directed_edges, ["source"], degree="count(*)", strength="sum(weight)")
    )
    normalised_edges = skew_safe_join(
        directed_edges, nodes, ["source"], "inner"
    ).selectExpr("source", "target", "weight / strength AS share")
    # Self-loops with a null share carry each node's own state forward, so a step reads it once.
    transitions = checkpoint(
        union_by_name(
            [normalised_edges, nodes.selectExpr("source", "source AS target")]
        )
    )

    # Scores have a mean of 1 until the final normalisation.
    state = nodes.selectExpr("source", "1D AS score", "1D AS previous")
    acceleration = 1.0
    for step in count(1):
        propagated = summarise(
            skew_safe_join(
                transitions, state.hint("shuffle_hash"), ["source"], "inner"
            ),
            ["target"],
            plain=f"{1 - damping}D + {damping}D * sum(share * score)",
            current="max(score) FILTER (WHERE share IS NULL)",
            previous="max(previous) FILTER (WHERE share IS NULL)",
        )
        state = propagated.selectExpr(
            "target AS source",
            # Round the factor so that later steps reuse the same generated code.
            f"previous + {acceleration:.3f}D * (plain - previous) AS score",
            "current AS previous",
            "plain",
        )
        acceleration = 1 / (1 - damping**2 * (2 if step == 1 else acceleration) / 4)
        if step % _STEPS_PER_CHECKPOINT == 0:
            state = checkpoint(state)
            if state.filter(
                f"abs(plain - previous) > {tolerance * (1 - damping)}D"
            ).isEmpty():
                break
    score = col("plain") / nodes.selectExpr("count(*)").scalar()
    return state.join(nodes, "source").select(
        col("source").alias("node"), "degree", score.alias("score")
    )
