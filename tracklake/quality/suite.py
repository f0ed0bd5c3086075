"""The rules that the warehouse's six models are held to."""

from tracklake.models.mart import SECTIONS
from tracklake.quality.rules import (
    AcceptedRange,
    AcceptedValues,
    NotNull,
    Relationship,
    Rule,
    Unique,
)
from tracklake.records import PROVIDERS


def _not_null_rules(model: str, *columns: str) -> list[Rule]:
    return [NotNull(model, column) for column in columns]


STAGING_RULES: tuple[Rule, ...] = (
    *_not_null_rules(
        "stg_tracks", "track_id", "track_name", "artist_id", "duration_ms", "source"
    ),
    Unique("stg_tracks", "track_id"),
    AcceptedRange("stg_tracks", "duration_ms", 1_000, 7_200_000),
    AcceptedRange("stg_tracks", "play_count", 0, 999_999_999),
    AcceptedRange("stg_tracks", "popularity_score", 0, 100),
    AcceptedValues("stg_tracks", "source", PROVIDERS),
    *_not_null_rules("stg_artists", "artist_id_raw", "artist_name"),
    Unique("stg_artists", "artist_id_raw"),
    *_not_null_rules("stg_audio_features", "track_id"),
    Unique("stg_audio_features", "track_id"),
    AcceptedRange("stg_audio_features", "danceability", 0, 1),
    AcceptedRange("stg_audio_features", "energy", 0, 1),
    AcceptedRange("stg_audio_features", "valence", 0, 1),
)

MART_RULES: tuple[Rule, ...] = (
    *_not_null_rules(
        "dim_artists", "artist_surrogate_key", "artist_id_raw", "artist_name"
    ),
    *_not_null_rules("dim_artists", "is_current", "valid_from"),
    # An artist whose attributes revert to earlier values reuses the earlier surrogate key.
    Unique("dim_artists", "artist_surrogate_key", within=("valid_from",)),
    AcceptedValues("dim_artists", "is_current", (True, False)),
    *_not_null_rules(
        "fct_audio_features", "track_id", "artist_id", "track_name", "run_date"
    ),
    *_not_null_rules("mart_audio_trends", "agg_type", "dimension_value"),
    AcceptedValues(
        "mart_audio_trends", "agg_type", tuple(section.agg_type for section in SECTIONS)
    ),
)

RULES = (*STAGING_RULES, *MART_RULES)

# Excluded from RULES because the fact table allows tracks with no matching artist.
TRACK_HAS_ARTIST = Relationship(
    "stg_tracks", "artist_name_key", "dim_artists", "artist_name_key"
)
