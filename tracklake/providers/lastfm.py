"""Last.fm provider: charts with play counts, sparse ids and numeric strings; no audio features."""

from pyspark.sql import DataFrame

from tracklake.functions.json_values import as_text
from tracklake.functions.text import strip
from tracklake.operators.frames import summarise
from tracklake.providers.common import NO_GENRES, first_seen, union_in_order, to_records
from tracklake.providers.endpoints import LASTFM_ARTISTS, LASTFM_CHART
from tracklake.providers.feeds import feed_items
from tracklake.providers.responses import (
    field,
    final_attempts,
    extract_items,
    with_default,
    with_outcome,
)
from tracklake.records import ARTISTS, AUDIO_FEATURES, TRACKS

NAME = "lastfm"
LOOKUPS = (LASTFM_ARTISTS,)


def count_or_zero(value: str) -> str:
    """Build SQL that trims ``value`` and casts it to bigint; non-integers like '3.7' become 0."""
    return f"coalesce(try_cast({strip(as_text(value))} AS bigint), 0)"


def _normalise_mbid(mbid: str) -> str:
    return f"nullif({strip(as_text(mbid))}, '')"


def _id_from_names(*names: str) -> str:
    parts = ", ".join(f"coalesce(lower({strip(name)}), '')" for name in names)
    return f"concat_ws(':', 'lfm', {parts})"


_NAME = as_text(field("name"))
_ARTIST_NAME = as_text(field("artist", ".name"))
_ARTIST_MBID = field("artist", ".mbid")

IS_VALID_TRACK = "true"
TRACK_ID = (
    f"coalesce({_normalise_mbid(field('mbid'))}, {_id_from_names(_ARTIST_NAME, _NAME)})"
)
ARTIST_ID = f"coalesce({_normalise_mbid(field('mbid'))}, {_id_from_names(_NAME)})"


def tracks(responses: DataFrame) -> DataFrame:
    """Return each day's chart tracks. Durations stay in seconds; staging converts them."""
    records = to_records(
        feed_items(responses, [LASTFM_CHART]),
        TRACKS,
        NAME,
        track_id=TRACK_ID,
        track_name=with_default(field("name"), as_text, "''"),
        duration_ms=count_or_zero(field("duration")),
        explicit="false",
        popularity=count_or_zero(field("playcount")),
        primary_artist_id=_normalise_mbid(_ARTIST_MBID),
        primary_artist_name=_ARTIST_NAME,
        all_artist_ids=f"array_remove(array(coalesce({as_text(_ARTIST_MBID)}, '')), '')",
    )
    return first_seen(records, TRACKS)


def artists(responses: DataFrame, day_tracks: DataFrame) -> DataFrame:
    """Return each day's chart artists, then artists found only on tracks (with zero counts)."""
    chart_artists = to_records(
        extract_items(responses, [LASTFM_ARTISTS]),
        ARTISTS,
        NAME,
        artist_id=ARTIST_ID,
        artist_name=with_default(field("name"), as_text, "''"),
        genres=NO_GENRES,
        popularity=count_or_zero(field("playcount")),
        followers=count_or_zero(field("listeners")),
    )
    track_artists = to_records(
        day_tracks.filter("primary_artist_name != ''"),
        ARTISTS,
        NAME,
        artist_id=f"coalesce(primary_artist_id, {_id_from_names('primary_artist_name')})",
        artist_name="primary_artist_name",
        genres=NO_GENRES,
        popularity="0",
        followers="0",
    )
    return first_seen(union_in_order([chart_artists, track_artists]), ARTISTS)


def audio_features(responses: DataFrame, day_tracks: DataFrame) -> DataFrame:
    """Return a placeholder record with null audio measures for each track."""
    return to_records(
        day_tracks, AUDIO_FEATURES, NAME, track_id="track_id", duration_ms="duration_ms"
    )


def complete_days(
    responses: DataFrame, day_tracks: DataFrame, days: DataFrame
) -> DataFrame:
    """Return the days on which both charts returned a usable response, even an empty one."""
    charts = [LASTFM_CHART, LASTFM_ARTISTS]
    usable_pages = final_attempts(responses, charts, with_outcome).filter(
        "outcome = 'usable'"
    )
    daily_counts = summarise(
        usable_pages, ["run_date"], charts="size(collect_set(endpoint))"
    )
    return daily_counts.filter(f"charts = {len(charts)}")
