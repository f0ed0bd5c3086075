"""Test the generic operators against brute-force results on skewed keys and other edge cases."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans

from tests.support import assert_rows_equal, final_plan, table
from tracklake.operators import clustering, communities, graphs, overlap, pairs
from tracklake.operators.edit_distance import find_similar_pairs
from tracklake.operators.joins import skew_safe_join
from tracklake.operators.neighbours import nearest_neighbours
from tracklake.operators.numbering import add_row_number, add_exclusive_prefix_sum
from tracklake.operators.ranking import first_per_key

EDGE_SCHEMA = "source string, target string"


def skewed_rows(spark, count):
    return spark.range(count, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )


def test_skew_safe_join_splits_hot_key_between_operations_on_same_key(cluster_like):
    df = skewed_rows(cluster_like, 30_000)
    latest = first_per_key(
        df.selectExpr("key", "id AS version"), ["key"], ["version DESC"]
    )
    result = (
        skew_safe_join(df, latest, ["key"])
        .groupBy("key")
        .agg({"payload": "max", "version": "max"})
    )
    assert len(result.collect()) == 20_001
    assert "skew=true" in final_plan(result)


def test_first_per_key_partially_deduplicates_before_shuffle(cluster_like):
    result = first_per_key(skewed_rows(cluster_like, 300), ["key"], ["id DESC"])
    assert (297, 0) in [row[:2] for row in result.collect()]
    assert "Partial" in final_plan(result).split("Exchange")[1]


def test_row_numbers_and_prefix_sums_are_contiguous_across_partitions(cluster_like):
    df = cluster_like.range(3000).selectExpr(
        "id", "if(id < 2000, 0, id % 7) AS day", "id % 4 AS size"
    )
    row_numbers = []
    offsets = []
    totals = defaultdict(Counter)
    for row in df.collect():
        row_numbers.append((*row, totals[row.day]["rows"] + 1))
        offsets.append((*row, totals[row.day]["size"]))
        totals[row.day].update(rows=1, size=row.size)
    assert_rows_equal(
        add_row_number(df.repartition(5), ["day"], ["id"], "n", start=1), row_numbers
    )
    assert_rows_equal(
        add_exclusive_prefix_sum(df.repartition(5), ["day"], ["id"], "size", "offset"),
        offsets,
    )


def test_row_numbers_are_stable_after_shuffle_output_loss(cluster_like):
    df = skewed_rows(cluster_like, 20_000)
    numbered = add_row_number(df, ["key"], ["payload"], "n").select("id", "n")
    expected = numbered.collect()
    spark_env = cluster_like._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(numbered, expected)


def test_list_tiles_cover_each_pair_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TILE", 3)
    lists = [list(range(size)) for size in (0, 1, 2, 3, 4, 10)]
    tiles = pairs.explode_list_tiles(
        table(spark, "items array<int>", zip([*lists, None])), "items"
    )
    actual = [
        (a, b) for low, high in tiles.collect() for a in low for b in high if a < b
    ]
    assert Counter(actual) == Counter(
        p for items in lists for p in itertools.combinations(items, 2)
    )


@pytest.mark.parametrize("max_listed", [1, overlap.MAX_LISTED])
def test_top_partners_match_brute_force(spark, monkeypatch, max_listed):
    monkeypatch.setattr(overlap, "MAX_LISTED", max_listed)
    monkeypatch.setattr(pairs, "TILE", 8)
    rng = random.Random(3)
    members = [f"m{n:03}" for n in range(150)]
    groups = {"everyone": members, "most": members[20:], "alone": ["hermit"]}
    groups |= {f"g{n}": rng.sample(members[:70], rng.randint(2, 25)) for n in range(25)}
    groups |= {f"large{n}": rng.sample(members, 80) for n in range(4)}
    groups["twin"] = groups["g0"]
    memberships = defaultdict(set)
    for group, group_members in groups.items():
        for member in group_members:
            memberships[member].add(group)

    def rank_partners(member):
        scores = [
            (
                other,
                len(memberships[member] & other_groups),
                len(memberships[member] & other_groups)
                / len(memberships[member] | other_groups),
            )
            for other, other_groups in memberships.items()
            if other != member and memberships[member] & other_groups
        ]
        top_scores = sorted(scores, key=lambda score: (-score[1], -score[2], score[0]))[
            :4
        ]
        return [(member, rank, *score) for rank, score in enumerate(top_scores, 1)]

    rows = [(group, member) for member in memberships for group in memberships[member]]
    result = overlap.top_partners_by_overlap(
        table(spark, "group string, member string", rows), 4
    )
    assert_rows_equal(
        result, [row for member in memberships for row in rank_partners(member)]
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("max_anchors", [2, 1000])
def test_similar_pairs_match_brute_force(spark, max_anchors):
    rng = random.Random(1)
    alphabet = "abé語🎵 "

    def add_typos(text):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    base_texts = [
        "abababab",
        "aaaaaaaaa",
        "語é🎵語 é🎵語語",
        "the royal orchestra of ab",
        "abcdef",
    ]
    texts = sorted(
        {add_typos(base_text) for base_text in base_texts for _ in range(60)}
    )
    distances = [
        (a, b, edit_distance(a, b)) for a, b in itertools.combinations(texts, 2)
    ]
    result = find_similar_pairs(table(spark, "text string", zip(texts)), max_anchors)
    assert_rows_equal(result, [pair for pair in distances if pair[2] <= 2])


def test_connected_components_on_long_chain_star_and_self_loop(spark):
    chain = [(f"c{n:03}", f"c{n + 1:03}") for n in range(200)]
    star = [("hub", f"s{n}") for n in range(300)]
    labels = graphs.connected_components(
        table(spark, EDGE_SCHEMA, chain + star + star + [("x", "x")])
    )
    components = defaultdict(list)
    for node, label in labels.collect():
        components[label].append(node)
    assert sorted(map(sorted, components.values())) == [
        sorted({node for edge in edges for node in edge}) for edges in (chain, star)
    ]


def test_shortest_hops_follow_edge_direction_and_break_ties_by_smallest_origin(spark):
    chain = [(f"n{n}", f"n{n + 1}") for n in range(1, 20)]
    edges = [
        ("b", "n1"),
        ("c", "n1"),
        ("a", "b"),
        ("n20", "a"),
        ("upstream", "a"),
        *chain,
    ]
    result = graphs.shortest_hops(
        table(spark, EDGE_SCHEMA, edges), table(spark, "node string", zip("abc"))
    )
    assert_rows_equal(
        result, [(o, 0, o) for o in "abc"] + [(f"n{n}", n, "b") for n in range(1, 21)]
    )


def test_page_rank_matches_exact_solution_within_tolerance(spark):
    rng = random.Random(2)
    star = [(0, n, 1) for n in range(1, 200)]
    path = [(n, n + 1, rng.choice([1, 1000])) for n in range(199, 260)]
    edges = [*star, *path, (261, 262, 3)]
    weights = np.zeros((263, 263))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    transition_matrix = weights / weights.sum(axis=0)
    expected = np.linalg.solve(
        np.eye(263) - 0.85 * transition_matrix, np.full(263, 0.15 / 263)
    )
    ranks = sorted(
        graphs.page_rank(
            table(spark, "source int, target int, weight bigint", edges)
        ).collect()
    )
    assert [row.degree for row in ranks] == list((weights > 0).sum(axis=0))
    assert [row.score for row in ranks] == pytest.approx(expected, rel=1e-3)


def detect_communities(spark, edges):
    return dict(
        communities.communities(
            table(spark, f"{EDGE_SCHEMA}, weight bigint", edges)
        ).collect()
    )


def test_community_detection_converges_on_chain_in_sublinear_passes(spark, monkeypatch):
    original_moves = communities._moves
    seeds = []
    pass_counts = []
    monkeypatch.setattr(
        communities,
        "_moves",
        lambda *args: seeds.append(args[1]) or original_moves(*args),
    )
    for length in (200, 3200):
        edges = [(f"n{n}", f"n{n + 1}", 100 + n) for n in range(length)]
        labels, volumes = detect_communities(spark, edges), Counter()
        for a, b, weight in edges:
            volumes.update({labels[a]: weight})
            volumes.update({labels[b]: weight})
        total = volumes.total()
        cut_edges = [
            (labels[a], labels[b], w) for a, b, w in edges if labels[a] != labels[b]
        ]
        assert all(
            weight * total <= volumes[a] * volumes[b] for a, b, weight in cut_edges
        )
        internal_fraction = 1 - 2 * sum(weight for *_, weight in cut_edges) / total
        assert (
            internal_fraction
            - sum((volume / total) ** 2 for volume in volumes.values())
            > 0.8
        )
        pass_counts.append(seeds[-1] + 1)
    assert pass_counts[1] <= 2.5 * pass_counts[0]


def test_clique_is_one_community_regardless_of_other_edge_weights(spark):
    clique_edges = [(*pair, 1) for pair in itertools.combinations("abcdefgh", 2)]
    for weight in (100, 1_000_000):
        labels = detect_communities(
            spark, [*clique_edges, ("w", "x", weight), ("y", "z", weight)]
        )
        assert len({labels[node] for node in "abcdefgh"}) == 1


def test_community_detection_separates_cliques_connected_by_hub(spark):
    cliques = [[f"{letter}{n}" for n in range(6)] for letter in "abcde"]
    edges = [
        (*pair, 3) for clique in cliques for pair in itertools.combinations(clique, 2)
    ]
    edges += [("hub", node, 1) for clique in cliques for node in clique[:2]]
    labels = detect_communities(spark, edges)
    assert [len({labels[node] for node in clique}) for clique in cliques] == [1] * 5
    assert len(set(labels.values())) == 5


def create_points_df(spark, vectors):
    pdf = pd.DataFrame(
        {"id": [f"{n:05}" for n in range(len(vectors))], "vector": list(vectors)}
    )
    return spark.createDataFrame(pdf, "id string, vector array<double>")


def test_nearest_neighbours_have_high_recall_across_blocks(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 9))
    vectors[:1000] = vectors[0]
    result = nearest_neighbours(
        create_points_df(spark, vectors), 5, block_size=400
    ).toPandas()
    ids = result.id.astype(int).to_numpy()
    neighbour_ids = result.neighbour.astype(int).to_numpy()
    kth_distances = np.array(
        [np.sort(np.linalg.norm(vectors - vector, axis=1))[5] for vector in vectors]
    )
    assert (
        len(set(zip(ids, neighbour_ids)))
        == len(set(zip(ids, result["rank"])))
        == len(result)
        == 15_000
    )
    assert (ids != neighbour_ids).all()
    assert np.allclose(
        result.distance, np.linalg.norm(vectors[ids] - vectors[neighbour_ids], axis=1)
    )
    assert (result.distance <= kth_distances[ids] + 1e-9)[ids >= 1000].mean() >= 0.9
    assert (result.distance[ids < 1000] == 0).all()


@pytest.mark.parametrize("count", [1, 3])
def test_nearest_neighbours_include_all_pairs_with_fewer_than_k_points(spark, count):
    assert nearest_neighbours(
        create_points_df(spark, np.eye(count)), 5
    ).count() == count * (count - 1)


def test_k_means_assigns_one_cluster_per_distinct_vector_when_fewer_than_k(spark):
    points = create_points_df(spark, [[1.0, 0.0], [5.0, 5.0], [5.0, 5.0], [0.0, 1.0]])
    result = clustering.k_means(points, 2, 8)
    assert [row[1:] for row in sorted(result.collect())] == [
        (1, 0),
        (0, 0),
        (0, 0),
        (2, 0),
    ]


def test_k_means_fills_empty_clusters(spark, monkeypatch):
    monkeypatch.setattr(
        clustering, "KMeans", lambda k, **kwargs: KMeans(k=k - 2, **kwargs)
    )
    result = clustering.k_means(
        create_points_df(spark, [[float(n // 2)] for n in range(12)]), 1, 5
    )
    clusters = [row.cluster for row in sorted(result.collect())]
    assert set(clusters) == set(range(5))
    assert clusters[::2] == clusters[1::2]
