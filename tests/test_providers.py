"""Test response parsing, pagination and normalisation. All response bodies are synthetic."""

import pytest

from tests.support import (
    assert_rows_equal,
    at,
    deezer_items,
    june,
    response_row,
    responses,
    spotify_item,
)
from tracklake.analytics.charts import movement
from tracklake.providers import deezer, feeds, health, lastfm, spotify
from tracklake.providers.endpoints import DEEZER_CHART
from tracklake.providers.registry import get_provider
from tracklake.providers.responses import classify_attempts, item_id, extract_items


def test_classifies_attempt_outcomes(spark):
    cases = [
        ("spotify", None, {}, "no_response", None, None),
        ("spotify", 429, {}, "rate_limited", None, None),
        ("deezer", 503, {"error": {"code": 4}}, "server_error", None, None),
        ("spotify", 401, {}, "token_expired", None, None),
        ("deezer", 401, {}, "client_error", None, None),
        ("deezer", 200, "<html>", "bad_body", None, None),
        ("deezer", 200, '{"data": [', "bad_body", None, None),
        ("deezer", 200, '{"data": []} <html>', "bad_body", None, None),
        ("deezer", 200, [], "bad_body", None, None),
        ("deezer", 200, None, "bad_body", None, None),
        (
            "deezer",
            200,
            {"error": {"code": "4", "message": "quota"}},
            "api_error",
            4,
            "quota",
        ),
        (
            "lastfm",
            200,
            {"error": 29, "message": "slow down"},
            "api_error",
            29,
            "slow down",
        ),
        ("lastfm", 200, {"error": None}, "api_error", None, None),
        ("spotify", 200, {"error": 1}, "usable", None, None),
        ("deezer", 302, {}, "usable", None, None),
    ]
    rows = [
        response_row(f"{provider} any", body, n, status=status)
        for n, (provider, status, body, *_) in enumerate(cases)
    ]
    classified = classify_attempts(responses(spark, rows + rows))
    assert_rows_equal(
        classified.select("request_id", "outcome", "error_code", "error_message"),
        [(n, *case[3:]) for n, case in enumerate(cases)],
    )


def test_extracts_only_non_empty_objects_from_final_attempts(spark):
    playlist = {"items": [{"track": None}, {"track": {}}, None, {"track": {"id": "p"}}]}
    rows = [
        response_row(
            "deezer chart_tracks", {"data": [None, {}, 5, [{"id": 1}], {"id": 9}]}, 1
        ),
        response_row("deezer chart_tracks", {"data": {"id": 1}}, 2),
        response_row("deezer unlisted", {"data": [{"id": 1}]}, 3),
        response_row("deezer track", {"id": 4}, 4),
        response_row("spotify playlist_tracks", playlist, 5),
        response_row("deezer chart_tracks", {"data": [{"id": 1}]}, 6),
        response_row("deezer chart_tracks", None, 6, attempt=2, status=500),
        response_row("deezer chart_tracks", {"data": [{"id": 1}]}, 7),
        response_row("deezer relabelled", {}, 7, attempt=2),
    ]
    responses_df = responses(spark, rows)
    result = extract_items(responses_df).selectExpr("request_id", "position", item_id())
    assert_rows_equal(result, [(1, 4, "9"), (4, 0, "4"), (5, 3, "p")])
    assert_rows_equal(
        extract_items(responses_df, [DEEZER_CHART]).select("request_id"), [(1,)]
    )


def test_pagination_stop_conditions(spark):
    def spotify_search_page(count, next_url="more"):
        return {"tracks": {"items": [None, *[{"id": "x"}] * count], "next": next_url}}

    def playlist_page(count, null_tracks=0):
        return {
            "items": [{"track": None}] * null_tracks + [{"track": {"id": "x"}}] * count,
            "next": "more",
        }

    def deezer_search_page(count, next_url="more"):
        return {"data": deezer_items(count), "next": next_url}

    # Each case is (endpoint, page bodies), followed by the expected (pages_read, item_count, failed).
    cases = [
        ("spotify search_tracks", [spotify_search_page(49)] * 6, 5, 245, False),
        (
            "spotify search_tracks",
            [spotify_search_page(50)] * 4 + [None],
            4,
            200,
            False,
        ),
        (
            "spotify search_tracks",
            [spotify_search_page(3), spotify_search_page(0), spotify_search_page(3)],
            2,
            3,
            False,
        ),
        (
            "spotify search_tracks",
            [spotify_search_page(3, next_url=""), spotify_search_page(3)],
            1,
            3,
            False,
        ),
        (
            "spotify search_tracks",
            [spotify_search_page(3), None, spotify_search_page(3)],
            2,
            0,
            True,
        ),
        (
            "spotify search_tracks",
            [spotify_search_page(3), spotify_search_page(3)],
            2,
            6,
            False,
        ),
        (
            "spotify playlist_tracks",
            [playlist_page(300), playlist_page(300, 10), None],
            2,
            490,
            False,
        ),
        (
            "spotify playlist_tracks",
            [playlist_page(0), playlist_page(2), {"next": "more"}, None],
            3,
            2,
            False,
        ),
        (
            "spotify playlist_tracks",
            [playlist_page(0), playlist_page(1)] * 600,
            1000,
            500,
            False,
        ),
        (
            "deezer search_tracks",
            [deezer_search_page(50), deezer_search_page(49), deezer_search_page(50)],
            2,
            99,
            False,
        ),
        (
            "deezer search_tracks",
            [deezer_search_page(50)] * 12 + [deezer_search_page(50, None), None],
            13,
            650,
            False,
        ),
    ]
    rows = [
        response_row(endpoint, body, request_id, page=2 * page)
        for request_id, (endpoint, bodies, *_) in enumerate(cases)
        for page, body in enumerate(bodies)
    ]
    summary = feeds.request_summary(responses(spark, rows))
    assert_rows_equal(
        summary.select("request_id", "pages_read", "item_count", "failed"),
        [(request_id, *case[2:]) for request_id, case in enumerate(cases)],
    )


def test_arrival_log_orders_by_feed_rank_and_excludes_failed_requests(spark):
    rows = [
        response_row(
            "deezer playlist_tracks", {"data": deezer_items(2, 10)}, 1, feed_rank=7
        ),
        response_row(
            "deezer chart_tracks", {"data": deezer_items(1, 20)}, 2, feed_rank=3
        ),
        response_row("deezer genre_chart", {"data": deezer_items(1, 30)}, 3),
        response_row("deezer genre_chart", None, 3, page=2, status=500),
    ]
    log = feeds.arrival_log(responses(spark, rows + rows))
    assert_rows_equal(
        log.select("ordinal", "item_id"), [(0, "20"), (1, "10"), (2, "11")]
    )


def test_lastfm_derives_ids_applies_defaults_and_infers_artists_from_tracks(spark):
    chart = [
        {
            "mbid": " ",
            "name": "Song A",
            "playcount": " 12 ",
            "artist": {"name": " Echo "},
        },
        {"name": "SONG A", "playcount": "99", "artist": {"name": "echo"}},
        {"mbid": " m1 ", "name": None, "artist": {"name": "Echo", "mbid": " a1 "}},
        {"artist": None},
    ]
    responses_df = responses(
        spark,
        [
            response_row("lastfm top_tracks", {"tracks": {"track": chart}}, 1),
            response_row(
                "lastfm top_artists",
                {"artists": {"artist": [{"name": "ECHO", "listeners": "5"}]}},
                2,
            ),
        ],
    )
    tracks = lastfm.tracks(responses_df)
    columns = [
        "track_id",
        "track_name",
        "popularity",
        "primary_artist_id",
        "all_artist_ids",
    ]
    assert tracks.orderBy("arrival").select(columns).collect() == [
        ("lfm:echo:song a", "Song A", 12, None, []),
        ("m1", None, 0, "a1", [" a1 "]),
        ("lfm::", "", 0, None, []),
    ]
    artists = lastfm.artists(responses_df, tracks).orderBy("arrival")
    assert artists.select("artist_id", "artist_name", "followers").collect() == [
        ("lfm:echo", "ECHO", 5),
        ("a1", "Echo", 0),
    ]


def test_deezer_distinguishes_missing_from_null_and_drops_artist_first_seen_without_name(
    spark,
):
    chart = [
        {"id": 0, "title": "no id"},
        {"id": 1, "title": ""},
        {"id": 1, "title": "bare", "album": None, "artist": {"id": 7}},
        {"id": 2, "title": "nulls", "rank": None, "album": {"id": None, "title": None}},
        {
            "id": 3,
            "title": "full",
            "duration": 2,
            "explicit_lyrics": 1,
            "artist": {"id": 7, "name": "Late"},
        },
    ]
    responses_df = responses(
        spark, [response_row("deezer chart_tracks", {"data": chart})]
    )
    tracks = deezer.tracks(responses_df)
    assert_rows_equal(
        tracks.select(
            "track_name",
            "duration_ms",
            "explicit",
            "popularity",
            "album_id",
            "album_name",
        ),
        [
            ("bare", 0, False, 0, "", ""),
            ("nulls", 0, False, None, "", None),
            ("full", 2000, True, 0, "", ""),
        ],
    )
    assert deezer.artists(responses_df, tracks).isEmpty()


def test_spotify_validates_before_deduplicating_and_keeps_only_referenced_lookups(
    spark,
):
    credits = [{"id": "lead"}, {"id": "guest"}, None, {"id": "guest"}]
    search_items = [
        *(
            spotify_item("t", popularity=score, artists=credits)
            for score in (0, 50, 60)
        ),
        spotify_item("no album", album={}),
        spotify_item("no artist", artists=[]),
        spotify_item("no length", duration_ms=None),
    ]
    artist_lookups = [
        None,
        {"id": "stranger"},
        {"id": "guest", "followers": None},
        {"id": "guest", "popularity": 9},
    ]
    audio_features = [{"id": "no album", "energy": 0.1}, {"id": "t", "energy": 0.5}]
    responses_df = responses(
        spark,
        [
            response_row(
                "spotify search_tracks", {"tracks": {"items": search_items}}, 1
            ),
            response_row("spotify artists_batch", {"artists": artist_lookups}, 2),
            response_row(
                "spotify artists_batch", {"artists": [{"id": "lead"}]}, 3, day=2
            ),
            response_row(
                "spotify audio_features", {"audio_features": audio_features}, 4
            ),
        ],
    )
    tracks = spotify.tracks(responses_df)
    assert tracks.select("popularity", "all_artist_ids").collect() == [
        (50, ["lead", "guest", None, "guest"])
    ]
    artists = spotify.artists(responses_df, tracks)
    assert artists.select(
        "artist_id", "genres", "popularity", "followers"
    ).collect() == [("guest", [], 0, 0)]
    assert_rows_equal(
        spotify.audio_features(responses_df, tracks).select("track_id", "energy"),
        [("t", 0.5)],
    )
    assert_rows_equal(
        spotify.credited_artists(responses_df, tracks).drop("run_date"),
        [("lead", 1, 1, False), ("guest", 1, 0, True)],
    )


def test_empty_chart_is_usable_but_not_healthy(spark):
    empty_body = {"data": [], "total": 0}
    rows = [
        response_row("deezer chart_tracks", empty_body, 1),
        response_row("deezer search_tracks", empty_body, 2),
        response_row("deezer chart_tracks", None, 3, day=2, status=403),
        response_row(
            "deezer search_tracks", {"data": deezer_items(1), "total": 80}, 4, day=2
        ),
        response_row("deezer chart_tracks", {"data": deezer_items(2)}, 5, day=3),
    ]
    report = health.diagnose(responses(spark, rows))
    assert_rows_equal(
        report.select(
            "run_date",
            "chart_ok",
            "chart_error",
            "sample_title",
            "search_total",
            "verdict",
        ),
        [
            (june(1), True, None, None, 0, "unreachable"),
            (june(2), False, "client_error", None, 80, "search_only"),
            (june(3), True, None, "Song 1", None, "chart_works"),
        ],
    )


def test_feed_yield_counts_first_seen_and_exclusive_tracks(spark):
    search_items = [*deezer_items(2, first=2), {"id": 9}]
    rows = [
        response_row("deezer search_tracks", {"data": search_items}, 1, feed_rank=2),
        response_row("deezer chart_tracks", {"data": deezer_items(2) * 2}, 2),
    ]
    assert_rows_equal(
        health.feed_yield(responses(spark, rows + rows)).drop("run_date", "provider"),
        [("chart_tracks", 4, 2, 2, 1), ("search_tracks", 2, 2, 1, 1)],
    )


def test_outage_ends_at_healthy_or_idle_minute(spark):
    attempts = [(0, 429), (0.5, 200), (1.9, None), (2, 200), (3, 500), (5, 500)]
    rows = [
        response_row(
            "deezer track", {}, request_id, status=status, fetched_at=at(1, minute / 60)
        )
        for request_id, (minute, status) in enumerate(attempts)
    ]
    outages = [(0, 2, 3, 2, 1), (3, 4, 1, 1, 0), (5, 6, 1, 1, 0)]
    assert_rows_equal(
        health.detect_outages(responses(spark, rows + rows)).drop("provider"),
        [
            (at(1, start / 60), at(1, end / 60), *counts)
            for start, end, *counts in outages
        ],
    )


def test_chart_movement_skips_days_without_chart_data(spark):
    def chart_response(day, track_ids):
        body = {"data": [{"id": n, "title": "Song"} for n in track_ids]}
        return response_row("deezer chart_tracks", body, day, day, request_arg="world")

    result = movement(
        responses(
            spark,
            [
                chart_response(1, [1, 2, 3, 4]),
                chart_response(2, []),
                chart_response(9, [2, 0, 2, 1, 3, 5]),
            ],
        )
    )
    assert_rows_equal(
        result.filter(result.run_date > june(1)).select(
            "track_id", "chart_rank", "previous_rank", "movement"
        ),
        [
            ("2", 1, 2, "up"),
            ("1", 2, 1, "down"),
            ("3", 3, 3, "same"),
            ("5", 4, None, "new"),
            ("4", None, 4, "dropped"),
        ],
    )


def test_get_provider_normalises_name_and_rejects_unknown_provider():
    assert get_provider(" Deezer ") is deezer
    with pytest.raises(ValueError, match="unknown provider"):
        get_provider("radio")
