"""Deezer provider: charts, playlists and searches with integer ids and ranks; no audio features."""

from pyspark.sql import DataFrame

from tracklake.functions.json_values import as_boolean, as_double, as_integer, as_text
from tracklake.operators.frames import summarise
from tracklake.providers.common import NO_GENRES, first_seen, to_records
from tracklake.providers.endpoints import DEEZER_ARTIST, get_track_feeds
from tracklake.providers.feeds import feed_items
from tracklake.providers.responses import field, extract_items, with_default
from tracklake.records import ARTISTS, AUDIO_FEATURES, TRACKS

NAME = "deezer"
LOOKUPS = ()

# Blocked clients get empty lists with HTTP 200, so a day below this threshold counts as a failure.
MIN_TRACKS_PER_DAY = 50

_ID = as_text(field("id"))


def _has_id_and_name(name_key: str) -> str:
    return f"{_ID} NOT IN ('', '0') AND {as_text(field(name_key))} != ''"


IS_VALID_TRACK = _has_id_and_name("title")
TRACK_ID = _ID


def tracks(responses: DataFrame) -> DataFrame:
    """Return each day's valid, deduplicated tracks from all successful feeds."""
    explicit_lyrics = field("explicit_lyrics")
    artist_id = f"coalesce({as_text(field('artist', '.id'))}, '')"
    records = to_records(
        feed_items(responses, get_track_feeds(NAME)).filter(IS_VALID_TRACK),
        TRACKS,
        NAME,
        track_id=TRACK_ID,
        track_name=as_text(field("title")),
        duration_ms=f"try_multiply(coalesce({as_integer(field('duration'))}, 0), 1000L)",
        explicit=f"coalesce({as_boolean(explicit_lyrics)}, {as_double(explicit_lyrics)} != 0, false)",
        popularity=with_default(field("rank"), as_integer, "0"),
        preview_url=as_text(field("preview")),
        album_id=f"coalesce({as_text(field('album', '.id'))}, '')",
        album_name=with_default(field("album", ".title"), as_text, "''"),
        album_type="'album'",
        release_date=as_text(field("album", ".release_date")),
        primary_artist_id=artist_id,
        primary_artist_name=with_default(field("artist", ".name"), as_text, "''"),
        all_artist_ids=f"array({artist_id})",
    )
    return first_seen(records, TRACKS)


def artists(responses: DataFrame, day_tracks: DataFrame) -> DataFrame:
    """Derive each artist from their first track of the day, dropping those with no name on it."""
    track_artists = to_records(
        day_tracks.filter("primary_artist_id != ''"),
        ARTISTS,
        NAME,
        artist_id="primary_artist_id",
        artist_name="primary_artist_name",
        genres=NO_GENRES,
        popularity="0",
        followers="0",
    )
    return first_seen(track_artists, ARTISTS).filter("artist_name != ''")


def artist_profiles(responses: DataFrame) -> DataFrame:
    """Return artist records from full lookups, with the fan counts and images that tracks lack."""
    fan_count = with_default(field("nb_fan"), as_integer, "0")
    medium_picture = f"nullif({as_text(field('picture_medium'))}, '')"
    records = to_records(
        extract_items(responses, [DEEZER_ARTIST]).filter(_has_id_and_name("name")),
        ARTISTS,
        NAME,
        artist_id=_ID,
        artist_name=as_text(field("name")),
        genres=NO_GENRES,
        popularity=fan_count,
        followers=fan_count,
        image_url=f"coalesce({medium_picture}, {as_text(field('picture'))})",
    )
    return first_seen(records, ARTISTS)


def audio_features(responses: DataFrame, day_tracks: DataFrame) -> DataFrame:
    """Return a placeholder per track with its duration, rank and explicit flag but no measures."""
    return to_records(
        day_tracks,
        AUDIO_FEATURES,
        NAME,
        track_id="track_id",
        duration_ms="duration_ms",
        explicit="explicit",
        rank="popularity",
    )


def complete_days(
    responses: DataFrame, day_tracks: DataFrame, days: DataFrame
) -> DataFrame:
    """Return the days with at least ``MIN_TRACKS_PER_DAY`` tracks."""
    daily_counts = summarise(day_tracks, ["run_date"], tracks="count(*)")
    return daily_counts.filter(f"tracks >= {MIN_TRACKS_PER_DAY}")
