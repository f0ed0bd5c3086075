"""Test the staging, fact and mart models on a small catalogue with hand-computed results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support import (
    artist,
    assert_rows_equal,
    assert_df_equal,
    at,
    june,
    raw_row,
    create_raw_table,
    track,
)
from tracklake.models import dimension, fact, mart
from tracklake.models.staging import STG_ARTISTS, STG_AUDIO_FEATURES, STG_TRACKS
from tracklake.operators.frames import derive
from tracklake.scratch import checkpoint

TRACK_FIELDS = (
    "source",
    "primary_artist_name",
    "popularity",
    "duration_ms",
    "release_date",
)
TRACKS = [
    ("t1", 1, "spotify", "Nova", 70, 210_000, "2021-03-05"),
    ("t1", 2, "spotify", "Nova", 80, 210_000, "2021-03-05"),
    ("t2", 2, "spotify", "Nova", 61, 60_300, "2015"),
    ("t3", 2, "spotify", " NOVA ", 40, 180_000, "1999-07"),
    ("t4", 2, "lastfm", "Echo", 1_000_000, 200, None),
    ("t5", 2, "deezer", "Ghost", 850_000, 240_000, "bad-date"),
    ("t6", 1, "lastfm", "Echo", 0, None, None),
]
FEATURE_FIELDS = ("track_id", "danceability", "energy", "valence", "tempo", "mode")
FEATURES = [
    ("t1", 0.8, 0.9, 0.7, 120, 1),
    ("t2", 0.6, 0.5, 0.501, 69.9, 0),
    ("t3", 0.4, 0.1, None, 160, None),
    ("t4", None, None, None, None, None),
]


@pytest.fixture(scope="module")
def small_fact(spark):
    tracks = [
        raw_row(track(track_id, **dict(zip(TRACK_FIELDS, values))), day)
        for track_id, day, *values in TRACKS
    ]
    tracks.append(raw_row(track("t7", track_name=None), 2))
    artists = [
        raw_row(
            artist("Nova", genres=["pop", "rock"], popularity=80, followers=1000), 2
        ),
        raw_row(artist("Echo", genres=[], popularity=0, followers=0), 2),
    ]
    features = [raw_row(dict(zip(FEATURE_FIELDS, values)), 2) for values in FEATURES]
    return checkpoint(
        fact.build(
            STG_TRACKS.latest(create_raw_table(spark, tracks)),
            STG_AUDIO_FEATURES.latest(create_raw_table(spark, features)),
            dimension.build_snapshot(
                STG_ARTISTS.latest(create_raw_table(spark, artists))
            ),
        )
    )


def test_fact_metrics_and_labels(small_fact):
    metric_columns = ["duration_minutes", "popularity_normalised", "mood_score"]
    label_columns = ["primary_genre", "key_mode_label", "era_bucket", "tempo_category"]
    assert_rows_equal(
        small_fact.select("track_id", *metric_columns, *label_columns),
        [
            ("t1", 3.5, 80, 0.8, "pop", "Major", "Recent (2020+)", "Fast"),
            ("t2", 1.01, 61, 0.501, "pop", "Minor", "2010s", "Slow"),
            ("t3", 3.0, 40, None, "pop", "Unknown", "90s", "Very Fast"),
            ("t4", 3.33, 82, None, "Unknown", "Unknown", "Unknown Era", "No Data"),
            ("t5", 4.0, 850_000, None, None, None, "Unknown Era", "No Data"),
            ("t6", 0.0, 4, None, "Unknown", None, "Unknown Era", "No Data"),
        ],
    )


def test_mart_includes_only_latest_run_date(small_fact):
    trends_df = checkpoint(mart.build(small_fact))
    assert_rows_equal(
        trends_df.select(
            "agg_type",
            "dimension_value",
            "track_count",
            "total_plays",
            "avg_popularity",
        ),
        [
            ("top_artists", "Echo", 1, 1_000_000, 82.0),
            ("top_artists", "Ghost", 1, 850_000, 850_000.0),
            ("top_artists", "Nova", 2, 80, 70.5),
            ("top_artists", " NOVA ", 1, 40, 40.0),
            ("genre_profile", "pop", 3, None, 60.3),
            ("era_trends", "Recent (2020+)", 1, None, 80.0),
            ("era_trends", "2010s", 1, None, 61.0),
            ("era_trends", "90s", 1, None, 40.0),
            ("era_trends", "Unknown Era", 2, None, 425_041.0),
            ("pipeline_health", "spotify", 3, 181, 60.3),
            ("pipeline_health", "lastfm", 1, 1_000_000, 82.0),
            ("pipeline_health", "deezer", 1, 850_000, 850_000.0),
        ],
    )
    avg_columns = [
        "avg_danceability",
        "avg_energy",
        "avg_valence",
        "avg_tempo_bpm",
        "avg_mood_score",
    ]
    pop_df = trends_df.filter("dimension_value = 'pop'").select(avg_columns)
    assert_rows_equal(pop_df, [(0.6, 0.5, 0.601, 116.6, 0.651)])


def test_null_artist_is_not_grouped_with_artist_named_unknown(small_fact):
    renamed_df = derive(
        small_fact, artist_name="if(source = 'spotify', 'Unknown', NULL)"
    )
    top_artists_df = mart.TOP_ARTISTS.newest(renamed_df).select(
        "dimension_value", "track_count"
    )
    assert_rows_equal(top_artists_df, [("Unknown", 3), ("Unknown", 2)])


def test_deduplication_orders_by_load_time_then_run_date_then_ordinal(spark):
    raw_df = create_raw_table(
        spark,
        [
            raw_row(track("reloaded", popularity=1), 1, loaded_at=at(9)),
            raw_row(track("reloaded", popularity=2), 5),
            raw_row(track("same instant", popularity=1), 1, loaded_at=at(9)),
            raw_row(track("same instant", popularity=2), 2, loaded_at=at(9)),
            raw_row(track("same load", popularity=1), 3),
            raw_row(track("same load", popularity=2), 3),
            raw_row(track("spoiled", popularity=1), 1),
            raw_row(track("spoiled", popularity=2, track_name=None), 2),
            raw_row(track("", popularity=1, track_name=""), 1),
            raw_row(None),
            raw_row([]),
        ],
    )
    assert_rows_equal(
        STG_TRACKS.latest(raw_df).select("track_id", "play_count"),
        [
            ("reloaded", 1),
            ("same instant", 2),
            ("same load", 1),
            ("spoiled", 1),
            ("", 1),
        ],
    )
    assert_df_equal(
        STG_TRACKS.daily(raw_df.union(raw_df).repartition(5)), STG_TRACKS.daily(raw_df)
    )


@pytest.mark.parametrize(
    ("loads", "survivors"),
    [
        (
            [("a", 3, 3), ("b", 3, 3), ("b", 1, 4), ("a", 2, 3), ("old", 2, 2)],
            [("a", 3)],
        ),
        ([("b", 3, 3), ("b", 1, 4), ("old", 2, 2)], [("old", 2)]),
        ([(None, 3, 3), ("old", 2, 2), ("older", 1, 1)], [("old", 2)]),
        ([], []),
    ],
    ids=["partly displaced", "wholly displaced", "unreadable", "empty"],
)
def test_latest_run_date_is_based_on_valid_deduplicated_records(
    spark, loads, survivors
):
    raw_df = create_raw_table(
        spark, [raw_row(track(key), day, at(load_day)) for key, day, load_day in loads]
    )
    assert_rows_equal(
        STG_TRACKS.only().newest(raw_df), [(key, june(day)) for key, day in survivors]
    )


def test_row_limit_applies_only_to_top_artists(small_fact):
    exploded_df = derive(
        small_fact.filter("track_id = 't1'"), n="explode(sequence(0, 359))"
    )
    fact_df = derive(
        exploded_df,
        artist_name="string(n)",
        primary_genre="string(n div 3)",
        play_count="n",
    )
    by_agg_type = mart.build(fact_df).groupBy("agg_type")
    assert_rows_equal(
        by_agg_type.agg(count("*"), F.min("total_plays")),
        [
            ("top_artists", 100, 260),
            ("genre_profile", 120, None),
            ("era_trends", 1, None),
            ("pipeline_health", 1, sum(range(360))),
        ],
    )


def test_daily_facts_use_point_in_time_joins(spark):
    days = [1, 3, 5, 40, 100]
    raw_df = create_raw_table(
        spark, [raw_row(track("t", primary_artist_name="Nova"), day) for day in days]
    )
    artists = [raw_row(artist("Nova", followers=day), day) for day in (3, 41, 101)]
    features = [
        raw_row({"track_id": "t", "tempo": 60}, 2, loaded_at=at(200)),
        raw_row({"track_id": "t"}, 5),
        raw_row({"track_id": "t", "tempo": 90}, 6),
    ]
    fact_df = fact.build_daily(
        STG_TRACKS.daily(raw_df),
        STG_AUDIO_FEATURES.daily(create_raw_table(spark, features)),
        dimension.build_history(STG_ARTISTS.daily(create_raw_table(spark, artists))),
        calendar=raw_df,
    )
    assert_rows_equal(
        fact_df.select("run_date", "follower_count", "tempo_bpm"),
        zip(map(june, days), [None, 3, 3, 3, 41], [None, 60, None, 90, 90]),
    )
