"""Spotify provider: search and playlist tracks, plus batch artist and audio feature lookups."""

from pyspark.sql import DataFrame

from tracklake.functions.json_values import (
    READERS,
    as_boolean,
    as_integer,
    as_list,
    as_object,
    as_text,
    as_text_list,
    at,
)
from tracklake.operators.frames import summarise
from tracklake.providers.common import NO_GENRES, first_seen, to_records
from tracklake.providers.endpoints import (
    SPOTIFY_ARTISTS,
    SPOTIFY_FEATURES,
    get_track_feeds,
)
from tracklake.providers.feeds import feed_items
from tracklake.providers.responses import field, extract_items, with_default
from tracklake.records import ARTISTS, AUDIO_FEATURES, AUDIO_MEASURES, TRACKS

NAME = "spotify"
LOOKUPS = (SPOTIFY_ARTISTS, SPOTIFY_FEATURES)

_ID = as_text(field("id"))
_NAME = as_text(field("name"))
_DURATION = as_integer(field("duration_ms"))
_POPULARITY = as_integer(field("popularity"))

IS_VALID_TRACK = (
    f"{_ID} != '' AND {_NAME} != '' AND {_DURATION} != 0 AND {_POPULARITY} != 0 "
    f"AND {field('artists', '[0]')} IS NOT NULL AND size({as_object(field('album'))}) > 0"
)
TRACK_ID = _ID


def tracks(responses: DataFrame) -> DataFrame:
    """Return each day's valid, deduplicated tracks.

    Validation runs before deduplication, so an invalid duplicate never displaces a valid record.
    """
    artist_id = as_text(at("_artist", "$.id"))
    records = to_records(
        feed_items(responses, get_track_feeds(NAME)).filter(IS_VALID_TRACK),
        TRACKS,
        NAME,
        track_id=TRACK_ID,
        track_name=_NAME,
        duration_ms=_DURATION,
        explicit=with_default(field("explicit"), as_boolean, "false"),
        popularity=_POPULARITY,
        track_number=as_integer(field("track_number")),
        preview_url=as_text(field("preview_url")),
        album_id=as_text(field("album", ".id")),
        album_name=as_text(field("album", ".name")),
        album_type=as_text(field("album", ".album_type")),
        release_date=as_text(field("album", ".release_date")),
        primary_artist_id=as_text(field("artists", "[0].id")),
        primary_artist_name=as_text(field("artists", "[0].name")),
        all_artist_ids=f"transform({as_list(field('artists'))}, _artist -> {artist_id})",
    )
    return first_seen(records, TRACKS)


def _count_artist_credits(day_tracks: DataFrame) -> DataFrame:
    artist_credits = day_tracks.selectExpr(
        "run_date",
        "primary_artist_id",
        "explode(array_distinct(all_artist_ids)) AS artist_id",
    )
    return summarise(
        artist_credits.filter("artist_id IS NOT NULL"),
        ["run_date", "artist_id"],
        track_count="count(*)",
        primary_count="count_if(artist_id = primary_artist_id)",
    )


def _parse_artist_lookups(responses: DataFrame) -> DataFrame:
    records = to_records(
        extract_items(responses, [SPOTIFY_ARTISTS]),
        ARTISTS,
        NAME,
        artist_id=_ID,
        artist_name=_NAME,
        genres=with_default(field("genres"), as_text_list, NO_GENRES),
        popularity=with_default(field("popularity"), as_integer, "0"),
        followers=with_default(field("followers", ".total"), as_integer, "0"),
        image_url=as_text(field("images", "[0].url")),
    )
    return first_seen(records, ARTISTS)


def artists(responses: DataFrame, day_tracks: DataFrame) -> DataFrame:
    """Return lookup records for the artists credited on a track from the same day."""
    credit_counts = _count_artist_credits(day_tracks)
    return _parse_artist_lookups(responses).join(
        credit_counts, ["run_date", "artist_id"], "left_semi"
    )


def credited_artists(responses: DataFrame, day_tracks: DataFrame) -> DataFrame:
    """Return each day's primary and featured artists; ``fetched`` flags those found by a lookup."""
    lookups = _parse_artist_lookups(responses).selectExpr(
        "run_date", "artist_id", "true AS fetched"
    )
    joined = _count_artist_credits(day_tracks).join(
        lookups, ["run_date", "artist_id"], "left"
    )
    return joined.fillna({"fetched": False})


def audio_features(responses: DataFrame, day_tracks: DataFrame) -> DataFrame:
    """Return the audio features fetched for each day's tracks."""
    records = to_records(
        extract_items(responses, [SPOTIFY_FEATURES]),
        AUDIO_FEATURES,
        NAME,
        track_id=_ID,
        duration_ms=_DURATION,
        **{
            name: READERS[data_type](field(name))
            for name, data_type in AUDIO_MEASURES.items()
        },
    )
    join_key = ["run_date", "track_id"]
    return first_seen(records, AUDIO_FEATURES).join(
        day_tracks.select(join_key), join_key, "left_semi"
    )


def complete_days(
    responses: DataFrame, day_tracks: DataFrame, days: DataFrame
) -> DataFrame:
    """Return every captured day; a day with no valid tracks is landed with no records."""
    return days
