"""Graph analytics on artist collaborations and similar-track links."""

from pyspark.sql import DataFrame

from tracklake.operators import graphs
from tracklake.operators.communities import communities
from tracklake.operators.frames import derive, summarise
from tracklake.operators.joins import skew_safe_join
from tracklake.operators.pairs import explode_list_tiles, repartition_tiles
from tracklake.operators.ranking import filter_latest_day
from tracklake.providers import lastfm
from tracklake.providers.endpoints import LASTFM_CHART, LASTFM_SIMILAR
from tracklake.providers.registry import feed_items_with_track_id
from tracklake.providers.responses import extract_items
from tracklake.scratch import checkpoint, materialise

_PAIR_AGGREGATES = {
    "shared_tracks": "sum(shared_tracks)",
    "first_release": "min(first_release)",
    "last_release": "max(last_release)",
}


def find_collaborations(credited_tracks: DataFrame) -> DataFrame:
    """Return every pair of co-credited artists, given staged tracks with ``all_artist_ids``.

    The output needs every pair, so none can be pruned. Instead, tracks with the same artist list
    are pre-aggregated before it is exploded, and long lists are tiled across many tasks.
    """
    artist_lists = credited_tracks.selectExpr(
        "sort_array(array_except(all_artist_ids, array('', NULL))) AS credits",
        "1L AS shared_tracks",
        "release_date AS first_release",
        "release_date AS last_release",
    )
    tiles = summarise(
        explode_list_tiles(artist_lists, "credits"), ["low", "high"], **_PAIR_AGGREGATES
    )
    pairs = derive(
        derive(repartition_tiles(tiles), artist_a="explode(low)"),
        artist_b="explode(high)",
    )
    return summarise(
        pairs.filter("artist_a < artist_b"),
        ["artist_a", "artist_b"],
        **_PAIR_AGGREGATES,
    )


def _to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "artist_a AS source", "artist_b AS target", "shared_tracks AS weight"
    )


def centrality(pairs: DataFrame) -> DataFrame:
    """Return each artist's collaborator count and PageRank, with edges weighted by shared tracks."""
    return graphs.page_rank(_to_edges(pairs)).toDF(
        "artist_id", "collaborators", "score"
    )


def detect_scenes(pairs: DataFrame) -> DataFrame:
    """Assign each collaborating artist to a scene (community), identified by its smallest id.

    ``inside_share`` is the fraction of the artist's shared credits that are within the scene.
    """
    edges = materialise(_to_edges(pairs))
    labels = checkpoint(communities(edges))
    symmetric_edges = derive(graphs.symmetrise_edges(edges), artist_id="source")
    members = summarise(
        graphs.relabel(symmetric_edges, labels, "source", "target").withColumnRenamed(
            "source", "label"
        ),
        ["artist_id", "label"],
        collaborators="count(*)",
        inside_share="sum(if(label = target, weight, 0)) / sum(weight)",
    )
    scenes = summarise(labels, ["label"], scene_id="min(node)", scene_size="count(*)")
    return skew_safe_join(members, scenes, ["label"]).select(
        "artist_id", "scene_id", "scene_size", "collaborators", "inside_share"
    )


def compute_chart_reach(responses: DataFrame) -> DataFrame:
    """Return tracks reachable from the latest chart via similar-track links, with minimum hops."""
    similar_tracks = extract_items(responses, [LASTFM_SIMILAR]).filter(
        "request_arg IS NOT NULL"
    )
    edges = similar_tracks.selectExpr(
        "request_arg AS source", f"{lastfm.TRACK_ID} AS target"
    )
    chart_tracks = feed_items_with_track_id(responses, [LASTFM_CHART]).selectExpr(
        "run_date", "track_id AS node"
    )
    origins = filter_latest_day(checkpoint(chart_tracks)).select("node")
    return graphs.shortest_hops(edges, origins).toDF(
        "track_id", "hops", "origin_track_id"
    )
