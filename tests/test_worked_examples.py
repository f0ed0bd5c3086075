"""Test the built-in queries on small synthetic inputs against hand-computed results."""

import pytest

from tests.support import (
    artist,
    assert_rows_equal,
    deezer_items,
    delivery,
    june,
    landing_files,
    raw_row,
    create_raw_table,
    response_row,
    responses,
    spotify_item,
    track,
)
from tracklake.queries import extraction, models, quality, trends


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, tracks=(), artists=(), features=(), captured=(), files=()):
        tables = {
            "raw_tracks": create_raw_table(spark, tracks),
            "raw_artists": create_raw_table(spark, artists),
            "raw_audio_features": create_raw_table(spark, features),
            "api_responses": responses(spark, captured),
            "landing_files": landing_files(spark, files),
        }
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet", mode="ignore")
        return query(spark, str(tmp_path))

    return run_query


def test_delivery_impact(run):
    existing_rows = [
        raw_row(track(key), day)
        for key, day in [("a", 1), ("b", 1), ("c", 1), ("z", 2)]
    ]
    files = delivery(1, 2, tracks=[track("a"), track("a"), track("d")])
    impact = run(quality.delivery_impact, tracks=existing_rows, files=files)
    assert_rows_equal(impact, [("tracks", june(1), 1, 1, 2)])


def test_source_freshness(run):
    loads = [
        ("a", "deezer", 1),
        ("b", "deezer", 2),
        ("c", "deezer", 3),
        ("a", "spotify", 10),
    ]
    rows = [raw_row(track(key, source=source), day) for key, source, day in loads]
    assert_rows_equal(
        run(quality.source_freshness, tracks=rows),
        [
            ("tracks", "deezer", june(3), 7, 2, 1),
            ("tracks", "spotify", june(10), 0, 1, 0),
        ],
    )


def test_play_count_regressions_and_trending_tracks(run):
    plays = {"a": {1: 100, 2: 90, 3: 0, 5: 96}, "b": {1: 10, 5: 50}}
    rows = [
        raw_row(track(key, source="lastfm", popularity=count), day)
        for key, counts in plays.items()
        for day, count in counts.items()
    ]
    rows += [raw_row(track("score", popularity=day), day) for day in (1, 5)]
    assert_rows_equal(
        run(trends.play_count_regressions, tracks=rows),
        [("a", june(2), 90, june(1), 10), ("a", june(5), 96, june(1), 4)],
    )
    trending = run(trends.trending_tracks, tracks=rows).drop("run_date", "track_name")
    assert_rows_equal(
        trending, [(1, "b", 50, june(1), 40, 10.0), (2, "a", 96, june(2), 6, 2.0)]
    )


def test_raw_schema_drift(run):
    records = [
        ({"plays": 1}, 1),
        ({"plays": 2.5}, 3),
        ({"plays": "3", "source": "lastfm"}, 4),
    ]
    assert_rows_equal(
        run(quality.raw_schema_drift, artists=[raw_row(*row) for row in records]).drop(
            "entity"
        ),
        [
            (None, "plays", "number", 2, june(1), june(3)),
            ("lastfm", "plays", "string", 1, june(4), june(4)),
            ("lastfm", "source", "string", 1, june(4), june(4)),
        ],
    )


def test_raw_duplicate_keys(run):
    rows = [
        *[raw_row(track("repeat"), ordinal=0)] * 2,
        *(raw_row(track("conflict", popularity=n // 2), ordinal=n) for n in (1, 2, 3)),
        *(raw_row(track("daily"), day, ordinal=4) for day in (1, 2)),
    ]
    duplicates = run(quality.raw_duplicate_keys, tracks=rows).drop("entity", "run_date")
    assert_rows_equal(duplicates, [("repeat", 2, 1, 1), ("conflict", 3, 3, 2)])


def test_artist_join_coverage(run):
    credits = [
        ("a", "NOVA ", "id-Nova"),
        ("b", "Nova", None),
        ("c", "Renamed", "id-Nova"),
    ]
    tracks = [
        track(k, primary_artist_name=name, primary_artist_id=artist_id)
        for k, name, artist_id in credits
    ]
    coverage = run(
        quality.artist_join_coverage,
        tracks=list(map(raw_row, [*tracks, track("d"), track("e", source=None)])),
        artists=[raw_row(artist("Nova"))],
        features=[raw_row({"track_id": "d"})],
    )
    assert_rows_equal(coverage, [("spotify", 4, 2, 2, 1, 1), (None, 1, 0, 0, 1, 0)])


def test_endpoint_health(run):
    attempts = [
        response_row("deezer chart_tracks", None, 1, status=429),
        response_row("deezer chart_tracks", {"data": deezer_items(3)}, 1, attempt=2),
        response_row("deezer chart_tracks", {"data": []}, 2),
        response_row("deezer chart_tracks", {"error": {"code": 4}}, 3),
    ]
    health = run(extraction.endpoint_health, captured=attempts + attempts[:1])
    assert_rows_equal(
        health, [(june(1), "deezer", "chart_tracks", 3, 4, 1, 3, 1, 1, 1, 3, True)]
    )


def test_extraction_funnel(run):
    search_results = [
        spotify_item(1),
        spotify_item(1),
        spotify_item(2, popularity=0),
        spotify_item(3),
    ]
    pages = [
        response_row("spotify search_tracks", {"tracks": {"items": search_results}}, 1),
        response_row("deezer chart_tracks", None, 2, status=500),
    ]
    assert_rows_equal(
        run(extraction.extraction_funnel, captured=pages),
        [(june(1), "spotify", 4, 3, 2, False), (june(1), "deezer", 0, 0, 0, True)],
    )


def test_deezer_artist_profiles(run):
    bodies = [
        {
            "id": 1,
            "name": "Nova",
            "nb_fan": 9,
            "picture_medium": "",
            "picture": "small",
        },
        {"id": 1, "name": "Later"},
        {"id": 2, "name": "Echo", "picture_medium": "medium", "picture": "small"},
        {"id": 3, "name": ""},
    ]
    lookups = [response_row("deezer artist", body, n) for n, body in enumerate(bodies)]
    profiles = run(extraction.deezer_artist_profiles, captured=lookups)
    assert_rows_equal(
        profiles.select("artist_id", "artist_name", "followers", "image_url"),
        [("1", "Nova", 9, "small"), ("2", "Echo", 0, "medium")],
    )


def test_artist_follower_growth(run):
    # 3, 10 and 24 June 2024 were Mondays.
    followers_by_day = {3: 90, 9: 100, 10: 150, 11: 0, 24: 300}
    rows = [
        raw_row(artist("Nova", followers=count), day)
        for day, count in followers_by_day.items()
    ]
    assert_rows_equal(
        run(trends.artist_follower_growth, artists=rows).drop(
            "artist_name_key", "source"
        ),
        [
            (june(3), 100, *[None] * 3),
            (june(10), 150, 100, 50, 0.5),
            (june(24), 300, *[None] * 3),
        ],
    )


def test_top_tracks_per_genre(run):
    track_specs = [
        ("a", "Nova", 5),
        ("b", "NOVA", None),
        ("c", "Echo", 7),
        ("d", "Nobody", 9),
    ]
    top_tracks = run(
        trends.top_tracks_per_genre,
        tracks=[
            raw_row(track(k, primary_artist_name=name, popularity=n))
            for k, name, n in track_specs
        ],
        artists=[
            raw_row(artist("Nova", genres=["pop", "pop", "", "jazz"])),
            raw_row(artist("Echo", genres=["pop"])),
        ],
    )
    assert_rows_equal(
        top_tracks.select("genre", "genre_rank", "track_id"),
        [
            ("pop", 1, "c"),
            ("pop", 2, "a"),
            ("pop", 3, "b"),
            ("jazz", 1, "a"),
            ("jazz", 2, "b"),
        ],
    )


def test_genre_era_tempo_totals(run):
    totals = run(
        trends.genre_era_tempo_totals,
        tracks=[
            raw_row(
                track(
                    "a", primary_artist_name="Nova", release_date="1995", explicit=True
                )
            ),
            raw_row(track("b", primary_artist_name="Nova", release_date="2005")),
        ],
        artists=[raw_row(artist("Nova", genres=["pop"]))],
        features=[
            raw_row({"track_id": key, "tempo": 100, "energy": energy, "valence": 0.5})
            for key, energy in [("a", 0.1), ("b", 0.3)]
        ],
    )
    expected_by_era = {
        "90s": (1, 1, 1, 0.3),
        "2000s": (1, 0, 1, 0.4),
        None: (2, 1, 1, 0.35),
    }
    assert_rows_equal(
        totals,
        [
            (
                4 * (not genre) + 2 * (not era) + (not tempo),
                genre,
                era,
                tempo,
                *measures,
            )
            for genre in ("pop", None)
            for era, measures in expected_by_era.items()
            for tempo in ("Moderate", None)
        ],
    )


def test_dim_albums(run):
    tracks = [
        raw_row(
            track("a", album_id="lp", album_name="Old", duration_ms=5, popularity=9), 1
        ),
        raw_row(
            track("c", album_id="lp", album_name="Other", primary_artist_name="Nova"), 2
        ),
        raw_row(
            track("b", album_id="lp", primary_artist_name=" NOVA", duration_ms=6), 2
        ),
        raw_row(track("d", album_id=""), 2),
    ]
    new_releases = [
        response_row("spotify new_releases", {"albums": {"items": items}}, day, day)
        for day, items in [
            (3, [{"id": "lp", "name": "Listed"}, {"id": "ep", "name": "First"}]),
            (4, [{"id": "ep", "name": "Second", "release_date": "2024-05"}]),
        ]
    ]
    assert_rows_equal(
        run(models.dim_albums, tracks=tracks, captured=new_releases).drop("album_type"),
        [
            ("lp", None, None, june(3), 3, 1, 11, "a"),
            ("ep", "Second", june(-30), june(3), 0, 0, None, None),
        ],
    )
