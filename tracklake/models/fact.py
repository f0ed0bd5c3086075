"""The track fact table: staged tracks enriched with audio features and artist attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from tracklake.functions import music
from tracklake.models import dimension
from tracklake.operators.frames import derive
from tracklake.operators.joins import forward_fill, join_as_of, skew_safe_join

CONTINUOUS_MEASURES = (
    "danceability",
    "energy",
    "loudness_db",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo_bpm",
)
AUDIO_FEATURE_COLUMNS = (
    *CONTINUOUS_MEASURES,
    "musical_key",
    "musical_mode",
    "key_mode_label",
    "time_signature",
)
_ARTIST_COLUMNS = (
    "artist_name_key",
    "artist_surrogate_key",
    "genres_str",
    "primary_genre",
    "listener_count AS artist_listener_count",
    "follower_count",
)

# The published columns, in order.
COLUMNS = (
    "track_id",
    "artist_id",
    "album_id",
    "artist_surrogate_key",
    "track_name",
    "artist_name",
    "album_name",
    "album_type",
    "release_date",
    "release_year",
    "duration_ms",
    "duration_minutes",
    "is_explicit",
    "play_count",
    "popularity_score",
    "popularity_normalised",
    "preview_url",
    "genres_str",
    "primary_genre",
    "artist_listener_count",
    "follower_count",
    *AUDIO_FEATURE_COLUMNS,
    "mood_score",
    "era_bucket",
    "tempo_category",
    "source",
    "ingested_at",
    "run_date",
)


def _select_audio_features(features: DataFrame, *join_keys: str) -> DataFrame:
    return features.selectExpr(
        *join_keys,
        *(name for name in AUDIO_FEATURE_COLUMNS if name in features.columns)
    )


def _classify_tracks(tracks: DataFrame) -> DataFrame:
    return derive(
        tracks,
        release_year="year(release_date)",
        mood_score=music.mood_score("energy", "valence"),
        era_bucket=music.era_bucket("year(release_date)"),
        tempo_category=music.tempo_category("tempo_bpm"),
    )


def with_audio_features(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Left join audio features to staged tracks and derive mood, era and tempo category.

    Staging leaves both sides partitioned by track, so this join needs no shuffle.
    """
    return _classify_tracks(
        tracks.join(_select_audio_features(features, "track_id"), "track_id", "left")
    )


def with_artist(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Left join each track to the current version of its artist on ``artist_name_key``."""
    current_artists = dimension.current(artists).selectExpr(*_ARTIST_COLUMNS)
    return skew_safe_join(tracks, current_artists, ["artist_name_key"])


def build(tracks: DataFrame, features: DataFrame, artists: DataFrame) -> DataFrame:
    """Build the fact table with exactly one row per staged track."""
    return with_artist(with_audio_features(tracks, features), artists).selectExpr(
        *COLUMNS
    )


def build_daily(
    daily_tracks: DataFrame,
    daily_features: DataFrame,
    artists: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Build point-in-time facts, joining each day's tracks only to data known as of that day."""
    tracks_with_features = forward_fill(
        daily_tracks,
        _select_audio_features(daily_features, "track_id", "run_date"),
        "track_id",
    )
    artist_versions = artists.selectExpr(*_ARTIST_COLUMNS, "valid_from", "valid_to")
    enriched_tracks = join_as_of(
        tracks_with_features, artist_versions, "artist_name_key", calendar
    )
    return _classify_tracks(enriched_tracks).drop("valid_from", "valid_to")


def top_tracks_by_plays(tracks: DataFrame, count: int = 20) -> DataFrame:
    """Return the ``count`` most played tracks from staged tracks or fact rows."""
    top_tracks = tracks.orderBy(desc_nulls_last("play_count"), "track_id").limit(count)
    return top_tracks.select(
        "track_id", "track_name", "artist_name", "play_count", "popularity_normalised"
    )
