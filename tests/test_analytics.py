"""Test trends and matching on hand-written cases, and estimates and models for accuracy."""

import hashlib
import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_rows_equal,
    expected_rows,
    june,
    raw_row,
    create_raw_table,
    table,
    track,
)
from tracklake.analytics import learning, matching, playlists, sound, trends
from tracklake.analytics.sketches import CatalogueSize
from tracklake.models.staging import STG_AUDIO_FEATURES, STG_TRACKS
from tracklake.queries import learning as learned
from tracklake.queries import relations
from tracklake.queries import trends as estimated


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def vectors(duck):
    return pd.DataFrame(expected_rows(duck, "audio_feature_vectors")).set_index(
        "track_id"
    )


def test_streaks_and_churn_count_loads_not_calendar_days(spark):
    days_by_track = {"steady": [1, 2, 5, 6, 7], "twice": [1, 2, 6, 7], "gone": [2, 2]}
    rows = [
        (track_id, june(day))
        for track_id, days in days_by_track.items()
        for day in days
    ]
    observations_df = table(spark, "track_id string, run_date date", rows)
    assert_rows_equal(
        trends.find_streaks(observations_df).drop("first_seen", "last_seen"),
        [
            ("steady", 5, 1, 5, june(1), 5),
            ("twice", 4, 2, 2, june(1), 2),
            ("gone", 1, 1, 1, june(2), 0),
        ],
    )
    assert_rows_equal(
        trends.compute_churn(observations_df),
        [
            (june(1), 2, 2, 0, 0, 0),
            (june(2), 3, 1, 2, 0, 0),
            (june(5), 1, 0, 1, 0, 2),
            (june(6), 2, 0, 1, 1, 0),
            (june(7), 2, 0, 2, 0, 0),
        ],
    )


def test_tracks_match_on_closest_duration_then_fall_back_to_missing_duration(spark):
    tracks = [
        ("s1", "spotify", "Hit", 100_000),
        ("s2", None, " HIT ", 104_000),
        ("s3", "spotify", "Hit", 0),
        ("s4", "spotify", "Timed", 100_000),
        ("s5", "spotify", "", 100_000),
        ("tie", "deezer", "hit", 102_000),
        ("near", "lastfm", "hit", 103),
        ("far", "deezer", "hit", 106_001),
        ("untimed", "deezer", "hit", None),
        ("too far", "deezer", "timed", 97_999),
        ("untitled", "deezer", "", 100_000),
    ]
    raw_rows = [
        raw_row(
            track(
                track_id,
                source=source,
                track_name=title,
                duration_ms=duration,
                primary_artist_name="Nova",
            )
        )
        for track_id, source, title, duration in tracks
    ]
    matched_df = matching.impute_features(
        STG_TRACKS.latest(create_raw_table(spark, raw_rows)),
        STG_AUDIO_FEATURES.latest(
            create_raw_table(spark, [raw_row({"track_id": "s1", "energy": 0.5})])
        ),
    )
    assert_rows_equal(
        matched_df.select("track_id", "matched_track_id", "duration_gap_ms", "energy"),
        [
            ("tie", "s1", 2000, 0.5),
            ("near", "s2", 1000, None),
            ("far", "s3", None, None),
            ("untimed", "s1", None, 0.5),
            ("too far", None, None, None),
            ("untitled", None, None, None),
        ],
    )


def test_catalogue_size_is_within_five_percent(spark, data_dir, duck):
    observations = expected_rows(duck, "track_candidates")
    estimates = estimated.approx_catalogue_size(spark, data_dir).collect()
    assert sorted(row.run_date for row in estimates) == sorted(
        {obs["run_date"] for obs in observations}
    )
    for row in estimates:
        for entity, column in [("tracks", "track_id"), ("artists", "artist_name_key")]:
            for period, lookback_days in [("7d", 6), ("to_date", 10_000)]:
                start = row.run_date - timedelta(lookback_days)
                distinct_keys = {
                    obs[column]
                    for obs in observations
                    if start <= obs["run_date"] <= row.run_date
                }
                assert row[f"{entity}_{period}"] == pytest.approx(
                    len(distinct_keys - {None}), rel=0.05, abs=2
                )


def test_daily_sketches_are_upserted_incrementally(spark, tmp_path):
    schema = "run_date date, track_id string, artist_name_key string"
    sketches = CatalogueSize(spark, str(tmp_path))
    sketches.add_days(
        table(spark, schema, [(june(1), "", None), (june(7), "wrong", "wrong")])
    )
    sketches.add_days(
        table(spark, schema, [(june(7), "b", "nova"), (june(8), "b", "")])
    )
    assert_rows_equal(
        sketches.estimates(),
        [(june(1), 1, 1, 0, 0), (june(7), 2, 2, 1, 1), (june(8), 1, 2, 2, 2)],
    )


def test_similar_tracks_recall_is_at_least_90_percent(spark, data_dir, vectors):
    neighbours = learned.similar_sounding_tracks(spark, data_dir).toPandas()
    points = vectors.to_numpy()
    kth_distance = pd.Series(
        [np.sort(np.linalg.norm(points - p, axis=1))[5] for p in points], vectors.index
    )
    assert len(neighbours) == 5 * len(vectors)
    assert (
        neighbours.distance <= neighbours.track_id.map(kth_distance) + 1e-9
    ).mean() >= 0.9


def reference_kmeans_cost(points, seed):
    centroids = points[
        np.random.default_rng(seed).choice(len(points), 8, replace=False)
    ]
    for _ in range(100):
        squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == c].mean(axis=0) for c in np.unique(labels)]
        )
    return squared_distances.min(axis=1).sum()


def test_clusters_are_compact_and_deterministic(spark, data_dir, vectors):
    clusters = learned.audio_clusters(spark, data_dir).toPandas()
    assignments = clusters.set_index("track_id").loc[vectors.index]
    points = vectors.to_numpy()
    distances = np.linalg.norm(
        points[:, None] - vectors.groupby(assignments.cluster_id).mean().to_numpy(),
        axis=2,
    )
    sizes = list(np.bincount(assignments.cluster_id))
    assert len(sizes) == 8 and sizes == sorted(sizes, reverse=True)
    assert np.allclose(
        assignments.distance, distances[np.arange(len(points)), assignments.cluster_id]
    )
    assert (distances.argmin(axis=1) == assignments.cluster_id).mean() >= 0.97
    assert np.square(assignments.distance).sum() <= 1.1 * min(
        reference_kmeans_cost(points, n) for n in range(10)
    )

    rerun_df = sound.cluster_tracks(
        learned.audio_feature_vectors(spark, data_dir).repartition(5)
    )
    assert_rows_equal(rerun_df.drop("distance"), assignments.cluster_id.items())


def test_genre_classifier_is_comparable_to_nearest_centroid_baseline(
    spark, data_dir, duck, vectors
):
    predictions = (
        learned.genre_classifier(spark, data_dir).toPandas().set_index("track_id")
    )
    staged_ids = {row["track_id"] for row in expected_rows(duck, "stg_tracks")}
    assert sorted(predictions.index) == sorted(staged_ids.intersection(vectors.index))
    assert list(predictions.held_out) == [
        md5(track_id)[0] in "0123" for track_id in predictions.index
    ]
    labelled = predictions.dropna(subset="label")
    assert labelled.label.nunique() == 10 and set(predictions.predicted_genre) <= set(
        labelled.label
    )
    train = labelled[~labelled.held_out]
    test = labelled[labelled.held_out]
    centroids = vectors.loc[train.index].groupby(train.label).mean()
    distances = np.linalg.norm(
        vectors.loc[test.index].to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    baseline_accuracy = (centroids.index[distances.argmin(axis=1)] == test.label).mean()
    assert (test.predicted_genre == test.label).mean() >= baseline_accuracy - 0.1


def test_popularity_model_is_comparable_to_audio_only_baseline(
    spark, data_dir, vectors
):
    predictions = (
        learned.popularity_model(spark, data_dir).toPandas().set_index("track_id")
    )
    features = vectors.loc[predictions.index].assign(intercept=1)
    target = predictions.popularity_score
    coefficients, *_ = np.linalg.lstsq(
        features[~predictions.held_out], target[~predictions.held_out]
    )

    def holdout_rmse(predicted):
        return np.sqrt(np.square(predicted - target)[predictions.held_out].mean())

    assert predictions.predicted_score.between(0, 100).all()
    assert holdout_rmse(predictions.predicted_score) <= 1.05 * holdout_rmse(
        features @ coefficients
    )


@pytest.mark.parametrize(
    ("ids", "genre", "score"), [("a", None, None), ("ab", "pop", 40)]
)
def test_models_handle_zero_or_one_training_track(spark, ids, genre, score):
    assert [md5(track_id) < "4" for track_id in "ab"] == [True, False]
    tracks_df = table(
        spark,
        "track_id string, primary_genre string, popularity_score bigint, release_date date, "
        "follower_count bigint",
        [(track_id, "pop", 40, None, None) for track_id in ids],
    )
    zero_vectors_df = tracks_df.selectExpr(
        "track_id", *(f"0D AS {name}" for name in sound.Z_SCORE_COLUMNS)
    )
    genre_predictions = learning.classify_genres(tracks_df, zero_vectors_df).collect()
    score_predictions = learning.predict_popularity(
        tracks_df, zero_vectors_df
    ).collect()
    assert {row.predicted_genre for row in genre_predictions} == {genre}
    assert {row.predicted_score for row in score_predictions} == {score}


def test_forecast_beats_last_value_baseline(spark, data_dir):
    forecast = (
        estimated.play_count_forecast(spark, data_dir)
        .toPandas()
        .dropna(subset="actual_plays")
    )

    def median_relative_error(predicted):
        return (
            (predicted - forecast.actual_plays).abs() / forecast.actual_plays
        ).median()

    assert median_relative_error(forecast.predicted_plays) < median_relative_error(
        forecast.last_plays
    )


def test_forecast_excludes_target_day_from_training(spark):
    histories = {
        "a": {1: 10, 2: 20, 5: 50, 9: 1},
        "b": {1: 10, 2: 20, 5: 50},
        "short": {1: 5, 2: 0, 5: 9},
    }
    rows = [
        raw_row(track(track_id, source="lastfm", popularity=plays), day)
        for track_id, history in histories.items()
        for day, plays in history.items()
    ]
    forecast_df = learning.forecast_plays(
        STG_TRACKS.daily(create_raw_table(spark, rows))
    )
    assert_rows_equal(forecast_df, [("a", 3, 50, 1, 90.0), ("b", 3, 50, None, 90.0)])


def test_recommendations_are_valid_and_beat_popularity_baseline(spark):
    rng = np.random.default_rng(4)
    playlist_tracks = {
        ("spotify", f"list {n}"): {
            f"scene{n % 12}:{k}" for k in rng.choice(14, 7, replace=False)
        }
        for n in range(120)
    }
    playlist_tracks["spotify", "island"] = {f"island{k}" for k in range(40)}
    playlist_tracks["deezer", "large"] = {f"d{k}" for k in range(40)}
    playlist_tracks["deezer", "small"] = {"x", "y", "z"}
    holdout = {
        key: min(track_ids, key=lambda t: md5(f"{key[1]}|{t}"))
        for key, track_ids in playlist_tracks.items()
        if len(track_ids) >= 5
    }
    train = {
        key: track_ids - {holdout.get(key)}
        for key, track_ids in playlist_tracks.items()
    }
    playlist_counts = Counter(
        (key[0], t) for key, track_ids in train.items() for t in track_ids
    )
    by_popularity = sorted(
        playlist_counts, key=lambda item: (-playlist_counts[item], item)
    )

    rows = [(*key, t) for key, track_ids in playlist_tracks.items() for t in track_ids]
    members_df = table(
        spark, "provider string, request_arg string, track_id string", rows
    )
    recommendations = defaultdict(list)
    for row in sorted(playlists.recommend_with_holdout(members_df).collect()):
        key = row.provider, row.request_arg
        recommendations[key].append(row.track_id)
        assert (row.pick_rank, row.hidden_track_id) == (
            len(recommendations[key]),
            holdout[key],
        )

    hits = Counter()
    for key, holdout_id in holdout.items():
        candidates = [
            t
            for provider, t in by_popularity
            if provider == key[0] and t not in train[key]
        ]
        assert (
            len(set(recommendations[key]) & set(candidates))
            == len(recommendations[key])
            == min(10, len(candidates))
        )
        hits.update(
            learned=holdout_id in recommendations[key],
            popular=holdout_id in candidates[:10],
        )
    assert hits["learned"] > 3 * hits["popular"]


def test_recommendations_match_brute_force_with_many_duplicate_playlists(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    playlist_factors = rng.normal(size=(7500, playlists.LATENT_FACTORS))
    track_factors = rng.normal(size=(4000, playlists.LATENT_FACTORS)) * rng.uniform(
        0.5, 1, (4000, 1)
    )
    playlist_factors[:2500] = playlist_factors[0]
    member_indices = [0] * 2500 + [n % 4000 for n in range(5000)]
    # Playlist IDs count down from -1 by name; track IDs count up from 1 by playlist count and name.
    factors_pdf = pd.DataFrame(
        {
            "id": [*range(-1, -7501, -1), *range(1, 4001)],
            "features": [*playlist_factors, *track_factors],
        }
    )
    factors_df = spark.createDataFrame(factors_pdf, "id bigint, features array<double>")
    monkeypatch.setattr(playlists, "_factors", lambda _: factors_df)
    rows = [
        ("spotify", f"{n:04}", f"{member:04}")
        for n, member in enumerate(member_indices)
    ]
    members_df = spark.createDataFrame(
        rows, "provider string, request_arg string, track_id string"
    )

    recommendations = (
        playlists.recommend(members_df)
        .toPandas()
        .sort_values(["request_arg", "pick_rank"])
    )
    scores = np.round(playlist_factors @ track_factors.T, 4)
    scores[np.arange(7500), member_indices] = 0
    expected = np.argsort(-scores, kind="stable")[:, :10]
    assert (
        np.mean(
            recommendations.track_id.astype(int).to_numpy().reshape(-1, 10) == expected
        )
        == 1
    )


def test_recommendations_beat_popularity_baseline_on_sample_data(spark, data_dir, duck):
    recommendations = relations.playlist_recommender(spark, data_dir).collect()
    holdout = {
        (row.provider, row.request_arg, row.hidden_track_id) for row in recommendations
    }
    members = expected_rows(duck, "playlist_members")
    train = {
        (row["provider"], row["request_arg"], row["track_id"]) for row in members
    } - holdout
    playlist_counts = Counter((provider, track_id) for provider, _, track_id in train)
    by_popularity = sorted(
        playlist_counts, key=lambda item: (-playlist_counts[item], item)
    )

    def recommend_popular(provider, playlist):
        provider_tracks = (
            track_id for source, track_id in by_popularity if source == provider
        )
        return list(
            islice(
                (t for t in provider_tracks if (provider, playlist, t) not in train), 10
            )
        )

    baseline_hits = sum(
        t in recommend_popular(provider, playlist) for provider, playlist, t in holdout
    )
    assert (
        sum(row.track_id == row.hidden_track_id for row in recommendations)
        > baseline_hits
    )


def test_artist_scenes_have_high_modularity(spark, data_dir, duck):
    rows = relations.artist_scenes(spark, data_dir).collect()
    scene_by_artist = {row.artist_id: row.scene_id for row in rows}
    degree, internal_degree = Counter(), Counter()
    for pair in expected_rows(duck, "collaboration_pairs"):
        a = pair["artist_a"]
        b = pair["artist_b"]
        weight = pair["shared_tracks"]
        degree.update({a: weight, b: weight})
        internal_degree.update(
            {a: weight, b: weight} if scene_by_artist[a] == scene_by_artist[b] else {}
        )
    assert len(rows) == len(scene_by_artist) == len(degree)
    scene_sizes = Counter(scene_by_artist.values())
    degree_shares = Counter()
    for row in rows:
        assert row.scene_size == scene_sizes[row.scene_id]
        assert row.inside_share == pytest.approx(
            internal_degree[row.artist_id] / degree[row.artist_id]
        )
        degree_shares[row.scene_id] += degree[row.artist_id] / degree.total()
    modularity = internal_degree.total() / degree.total() - sum(
        share**2 for share in degree_shares.values()
    )
    assert modularity > 0.65
