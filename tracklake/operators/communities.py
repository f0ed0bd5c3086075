"""Community detection in a weighted, undirected graph by greedy modularity maximisation.

Every node starts in its own community. In each iteration a community selects the neighbour with the
highest modularity gain (Clauset, Newman and Moore, 2004), and a constant fraction of these merges
is applied in parallel. The graph is then contracted, so iterations get cheaper quickly. Unlike in
label propagation, one hub cannot absorb the whole graph: high-volume communities are penalised.
"""

from itertools import count

from pyspark.sql import DataFrame

from tracklake.operators.frames import derive, union_by_name, summarise
from tracklake.operators.graphs import symmetrise_edges, relabel
from tracklake.operators.joins import skew_safe_join
from tracklake.operators.ranking import first_per_key
from tracklake.scratch import Workspace, materialise


def _find_best_merges(edges: DataFrame, scale: float) -> DataFrame:
    """Return each community's ``own`` volume and best merge with a positive modularity ``gain``."""
    volumes = summarise(edges, ["source"], own="double(sum(weight))")
    with_volumes = skew_safe_join(
        edges.filter("source != target"), volumes, ["source"], "inner"
    )
    with_volumes = skew_safe_join(
        with_volumes, volumes.toDF("target", "other"), ["target"], "inner"
    )
    gains = derive(with_volumes, gain=f"{scale!r}D * weight - own * other")
    # The tie-breaker is symmetric, so both endpoints always select the globally best merge.
    tie_breaker = "xxhash64(least(source, target), greatest(source, target))"
    best_merges = first_per_key(
        derive(gains.filter("gain > 0"), tie=tie_breaker),
        ["source"],
        ["gain DESC", "tie"],
    )
    return best_merges.selectExpr("source AS node", "target AS label", "own", "gain")


def _moves(picks: DataFrame, seed: int) -> DataFrame:
    """Select non-conflicting merges, so that no community is both a merge source and a target.

    In a mutual pair, one community stays fixed. Any other target stays fixed depending on a hash,
    and a community that is not a target may move. Even in a chain, a quarter of the merges apply.
    """
    roles = summarise(
        union_by_name([picks, picks.selectExpr("label AS node", "true AS picked")]),
        ["node"],
        **{name: f"max({name})" for name in ("label", "own", "gain")},
        waits=f"count(picked) > 0 AND xxhash64({seed}, node) < 0",
    )
    with_target_pick = skew_safe_join(
        roles, picks.selectExpr("node AS label", "label AS answer"), ["label"]
    )
    flagged = derive(with_target_pick, stays="IF(answer = node, node > label, waits)")
    fixed_targets = flagged.filter("stays").selectExpr("node AS label")
    return skew_safe_join(
        flagged.filter("NOT stays"), fixed_targets, ["label"], "left_semi"
    )


def _sample_moves(moves: DataFrame, seed: int) -> DataFrame:
    """Sample moves to limit the modularity lost by merging several communities into one target.

    Communities with the same target also merge with each other, which has a cost. The best move is
    always kept; the others are kept with a probability of their gain over their share of that cost.
    """
    target_stats = summarise(
        moves, ["label"], crowd="sum(own)", best="max(struct(gain, node)).node"
    )
    random_draw = f"pmod(xxhash64(node, {seed}), 1000000) / 1e6"
    is_accepted = f"node = best OR gain > {random_draw} * own * (crowd - own) / 2"
    return (
        skew_safe_join(moves, target_stats, ["label"], "inner")
        .filter(is_accepted)
        .select("node", "label")
    )


def communities(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign a community ``label`` to each ``node``.

    A higher ``resolution`` gives smaller communities. Iterates until no merge of two communities
    would increase modularity.
    """
    with Workspace(edges.sparkSession) as workspace:
        community_edges = workspace.store(symmetrise_edges(edges))
        total_weight = community_edges.selectExpr("coalesce(sum(weight), 1)").first()[0]
        initial_labels = community_edges.selectExpr(
            "source AS node", "source AS label"
        ).distinct()
        move_history = []
        for seed in count():
            best_merges = workspace.store(
                _find_best_merges(community_edges, total_weight / resolution)
            )
            if best_merges.isEmpty():
                break
            move_history.append(
                workspace.store(
                    _sample_moves(workspace.store(_moves(best_merges, seed)), seed)
                )
            )
            relabelled_edges = relabel(
                community_edges, move_history[-1], "source", "target"
            )
            community_edges = workspace.store(
                summarise(relabelled_edges, ["source", "target"], weight="sum(weight)")
            )
        # Resolve labels in reverse so that each large early iteration is joined only once.
        label_mapping = best_merges.select("node", "label")
        for moves in reversed(move_history):
            label_mapping = workspace.store(
                union_by_name([relabel(moves, label_mapping, "label"), label_mapping])
            )
        return materialise(
            relabel(initial_labels, label_mapping, "label").select("node", "label")
        )
