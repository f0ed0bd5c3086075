"""Audio feature analytics: standardised vectors, correlations, nearest neighbours and clusters."""

from itertools import combinations

from pyspark.sql import DataFrame

from tracklake.models.fact import CONTINUOUS_MEASURES
from tracklake.operators.clustering import k_means
from tracklake.operators.frames import literal_rows, summarise
from tracklake.operators.neighbours import nearest_neighbours
from tracklake.scratch import checkpoint

Z_SCORE_COLUMNS = tuple(f"z_{name}" for name in CONTINUOUS_MEASURES)


def filter_complete_features(features: DataFrame) -> DataFrame:
    """Return the staged features whose nine continuous measures are all non-null and in range."""
    overrides = {"loudness_db": "IS NOT NULL", "tempo_bpm": "> 0"}
    checks = (
        f"{name} {overrides.get(name, 'BETWEEN 0 AND 1')}"
        for name in CONTINUOUS_MEASURES
    )
    return features.filter(" AND ".join(checks)).select(
        "track_id", *CONTINUOUS_MEASURES
    )


def standardise(features: DataFrame) -> DataFrame:
    """Compute z-scores for tracks with complete features. A constant measure scores 0."""
    complete_df = checkpoint(filter_complete_features(features))
    stats_sql = ", ".join(
        f"avg({name}) AS mean_{name}, "
        f"if(min({name}) < max({name}), stddev_pop({name}), 0) AS sd_{name}"
        for name in CONTINUOUS_MEASURES
    )
    with_stats_df = complete_df.withColumn(
        "scale", complete_df.selectExpr(f"struct({stats_sql})").scalar()
    )
    z_score_exprs = (
        f"coalesce(try_divide({name} - scale.mean_{name}, scale.sd_{name}), 0) AS z_{name}"
        for name in CONTINUOUS_MEASURES
    )
    return with_stats_df.selectExpr("track_id", *z_score_exprs)


def _to_points(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr(
        "track_id AS id", f"array({', '.join(Z_SCORE_COLUMNS)}) AS vector"
    )


def similar_tracks(vectors: DataFrame, count: int = 5) -> DataFrame:
    """Find each track's approximate nearest neighbours. The reported distances are exact."""
    neighbours_df = nearest_neighbours(_to_points(vectors), count)
    return neighbours_df.toDF("track_id", "neighbour_rank", "neighbour_id", "distance")


def cluster_tracks(vectors: DataFrame, count: int = 8) -> DataFrame:
    """Return each track's k-means cluster (numbered largest first) and distance to its centroid."""
    clustered_df = k_means(_to_points(vectors), len(Z_SCORE_COLUMNS), count)
    return clustered_df.toDF("track_id", "cluster_id", "distance")


def compute_correlations(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the measures and popularity score in one pass."""
    pairs = list(combinations(sorted([*CONTINUOUS_MEASURES, "popularity_score"]), 2))
    pair_structs = ", ".join(
        f"struct({n} AS pair, double({a}) AS x, double({b}) AS y)"
        for n, (a, b) in enumerate(pairs)
    )
    joined_df = tracks.select("track_id", "popularity_score").join(
        filter_complete_features(features), "track_id"
    )
    points_df = joined_df.selectExpr(f"inline(array({pair_structs}))")
    correlations_df = summarise(
        points_df.dropna(),
        ["pair"],
        track_count="count(*)",
        correlation="CASE WHEN min(x) < max(x) AND min(y) < max(y) "
        "THEN try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) END",
    )
    pair_names_df = literal_rows(
        tracks.sparkSession,
        ({"pair": n, "measure_a": a, "measure_b": b} for n, (a, b) in enumerate(pairs)),
        "pair int, measure_a string, measure_b string",
    )
    return (
        pair_names_df.join(correlations_df, "pair", "left")
        .drop("pair")
        .fillna({"track_count": 0})
    )
