"""Test queries with no SQL equivalent on synthetic data with known structure and malformed rows."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import artist, june, raw_row, create_raw_table, track
from tracklake.queries import learning, relations, trends

GENRES = ("pop", "metal", "jazz")
UNIT_INTERVAL_FEATURES = "danceability energy speechiness acousticness instrumentalness liveness valence".split()
MALFORMED_RECORDS = [None, "[]", '"text"', '{"track_id": "cut', {}]


class SyntheticCatalogue:
    """Each genre has its own audio profile and artist community; popularity scales with energy."""

    def __init__(self):
        rng = random.Random(9)
        self.songs, self.sounds, self.genre = {}, {}, {}
        for genre in GENRES:
            centroid = {name: rng.uniform(0.2, 0.8) for name in UNIT_INTERVAL_FEATURES}
            for track_id in (f"{genre} song {n}" for n in range(120)):
                features = {
                    name: mean + rng.uniform(-0.1, 0.1)
                    for name, mean in centroid.items()
                }
                artist_ids = [f"{genre} {n}" for n in rng.sample(range(6), 3)]
                self.genre[track_id] = genre
                self.sounds[track_id] = features | {
                    "loudness": -8,
                    "tempo": rng.uniform(90, 150),
                }
                self.songs[track_id] = track(
                    track_id,
                    primary_artist_name=artist_ids[0] if rng.random() < 0.9 else None,
                    all_artist_ids=[*artist_ids, artist_ids[0], None, ""],
                    popularity=round(100 * features["energy"]),
                )
        self.plays = {
            (f"hit {n}", day): 1000 + n * day
            for n in range(1, 80)
            for day in [*rng.sample(range(1, 12), 4), 12]
        }

    def raw_rows(self):
        track_rows = [raw_row(song) for song in self.songs.values()]
        track_rows += [
            raw_row(track(track_id, source="lastfm", popularity=str(plays)), day)
            for (track_id, day), plays in self.plays.items()
        ]
        feature_rows = [
            raw_row({"track_id": track_id, **features})
            for track_id, features in self.sounds.items()
        ]
        feature_rows += [
            raw_row(
                {**self.sounds["pop song 0"], "track_id": f"odd {n}", **invalid_fields}
            )
            for n, invalid_fields in enumerate(
                [{"energy": 7}, {"tempo": 0}, {"valence": "n/a"}]
            )
        ]
        artist_rows = [
            raw_row(artist(f" {genre.upper()} {n}", genres=[genre]))
            for genre in GENRES
            for n in range(6)
        ]
        return {
            "raw_tracks": track_rows,
            "raw_artists": artist_rows,
            "raw_audio_features": feature_rows,
        }

    def vectors(self):
        varying_features = (*UNIT_INTERVAL_FEATURES, "tempo")
        values = np.array(
            [
                [features[name] for name in varying_features]
                for features in self.sounds.values()
            ]
        )
        return dict(
            zip(self.sounds, (values - values.mean(axis=0)) / values.std(axis=0))
        )


@pytest.fixture(scope="module")
def catalogue():
    return SyntheticCatalogue()


@pytest.fixture(scope="module")
def run(spark, catalogue, tmp_path_factory):
    """Return a query runner over the catalogue's tables, in which every row is duplicated."""
    catalogue_dir = tmp_path_factory.mktemp("catalogue")
    for table_name, rows in catalogue.raw_rows().items():
        raw_df = create_raw_table(spark, [*rows, *map(raw_row, MALFORMED_RECORDS)])
        raw_df.union(raw_df).write.parquet(f"{catalogue_dir}/{table_name}.parquet")
    return lambda query: query(spark, str(catalogue_dir)).collect()


def test_classifier_recovers_ground_truth_genres(run, catalogue):
    rows = run(learning.genre_classifier)
    assert sorted(row.track_id for row in rows) == sorted(catalogue.songs)
    unseen = [row for row in rows if row.held_out or row.label is None]
    assert (
        np.mean(
            [row.predicted_genre == catalogue.genre[row.track_id] for row in unseen]
        )
        > 0.95
    )


def test_popularity_model_recovers_linear_relationship(run):
    holdout = [row for row in run(learning.popularity_model) if row.held_out]
    assert len(holdout) > 50
    assert max(abs(row.predicted_score - row.popularity_score) for row in holdout) < 2


def test_neighbours_match_brute_force(run, catalogue):
    vectors = catalogue.vectors()
    neighbours = defaultdict(list)
    for row in sorted(run(learning.similar_sounding_tracks)):
        neighbours[row.track_id].append((pytest.approx(row.distance), row.neighbour_id))
    assert neighbours.keys() == vectors.keys()
    for track_id, query_vector in vectors.items():
        nearest = sorted(
            (math.dist(query_vector, vector), other_id)
            for other_id, vector in vectors.items()
        )
        assert neighbours[track_id] == nearest[1:6]


def test_each_cluster_contains_single_genre(run, catalogue):
    vectors = catalogue.vectors()
    rows_by_cluster = defaultdict(list)
    for row in run(learning.audio_clusters):
        rows_by_cluster[row.cluster_id].append(row)
    assert sorted(rows_by_cluster) == list(range(8))
    for rows in rows_by_cluster.values():
        points = np.array([vectors[row.track_id] for row in rows])
        distances = np.linalg.norm(points - points.mean(axis=0), axis=1)
        assert [row.distance for row in rows] == pytest.approx(distances)
        assert len({catalogue.genre[row.track_id] for row in rows}) == 1


def test_forecast_is_exact_for_linear_growth(run, catalogue):
    forecast = {
        row.track_id: row.predicted_plays for row in run(trends.play_count_forecast)
    }
    assert forecast == {
        track_id: plays
        for (track_id, day), plays in catalogue.plays.items()
        if day == 12
    }


def test_quantiles_of_small_groups_are_exact(run, catalogue):
    groups = defaultdict(list)
    groups[june(1), "spotify"] = [
        song["popularity"] for song in catalogue.songs.values()
    ]
    for (_, day), plays in catalogue.plays.items():
        groups[june(day), "lastfm"].append(plays)
    rows = run(trends.approx_play_quantiles)
    assert len(rows) == len(groups)
    for day, source, count, *quantiles in rows:
        plays = sorted(groups[day, source])
        assert count == len(plays)
        assert quantiles == [
            plays[math.ceil(q * count) - 1] for q in (0.5, 0.9, 0.99, 1)
        ]


def test_rolling_catalogue_size_excludes_days_outside_seven_day_window(run, catalogue):
    latest_row = max(run(trends.approx_catalogue_size))
    recent_count = len({track_id for track_id, _ in catalogue.plays})
    assert latest_row[1:] == pytest.approx(
        (recent_count, recent_count + len(catalogue.songs), 0, 18), abs=2
    )


def test_artist_scenes_match_ground_truth_communities(run):
    scenes = {row.artist_id: row.scene_id for row in run(relations.artist_scenes)}
    assert scenes == {
        f"{genre} {n}": f"{genre} 0" for genre in GENRES for n in range(6)
    }


def test_collaboration_rank_satisfies_pagerank_equations(run, catalogue):
    edge_weights, out_weights = Counter(), Counter()
    for song in catalogue.songs.values():
        for source, target in itertools.permutations(
            set(filter(None, song["all_artist_ids"])), 2
        ):
            edge_weights[source, target] += 1
            out_weights[source] += 1
    scores = {row.artist_id: row.score for row in run(relations.collaboration_rank)}
    expected = dict.fromkeys(out_weights, 0.15 / len(out_weights))
    for (source, target), weight in edge_weights.items():
        expected[target] += 0.85 * scores[source] * weight / out_weights[source]
    assert scores == pytest.approx(expected, rel=1e-3)


def test_neighbour_recall_is_at_least_90_percent_on_20k_tracks(spark, tmp_path):
    values = np.random.default_rng(5).beta(2, 2, (20_000, 9))
    feature_names = (*UNIT_INTERVAL_FEATURES, "loudness", "tempo")
    rows = [
        raw_row({"track_id": str(n), **dict(zip(feature_names, row))})
        for n, row in enumerate(values)
    ]
    create_raw_table(spark, rows).write.parquet(
        f"{tmp_path}/raw_audio_features.parquet"
    )
    neighbours = learning.similar_sounding_tracks(spark, str(tmp_path)).toPandas()
    assert len(neighbours) == 100_000

    points = (values - values.mean(axis=0)) / values.std(axis=0)
    kth_distance = {
        str(n): np.partition(np.linalg.norm(points - points[n], axis=1), 5)[5]
        for n in range(0, 20_000, 20)
    }
    sample = neighbours[neighbours.track_id.isin(kth_distance)]
    assert (sample.distance <= sample.track_id.map(kth_distance) + 1e-9).mean() >= 0.9
