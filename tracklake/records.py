"""The three kinds of record that every provider's data is normalised to."""

from collections.abc import Mapping
from dataclasses import dataclass

# Also the order in which the providers' records of one day are loaded.
PROVIDERS = ("spotify", "deezer", "lastfm")

RAW_SCHEMA = "raw_data string, loaded_at timestamp_ntz, ordinal bigint, run_date date"

AUDIO_MEASURES = {
    "danceability": "double",
    "energy": "double",
    "loudness": "double",
    "speechiness": "double",
    "acousticness": "double",
    "instrumentalness": "double",
    "liveness": "double",
    "valence": "double",
    "tempo": "double",
    "time_signature": "bigint",
    "key": "bigint",
    "mode": "bigint",
}

# Feature fields that only deezer fills and that no model reads.
_DEEZER_EXTRAS = {"bpm": "double", "explicit": "boolean", "rank": "bigint"}

_PROVENANCE_FIELDS = {"source": "string", "ingested_at": "date"}


@dataclass(frozen=True, eq=False)
class Entity:
    """A kind of record.

    Staging drops a record that lacks a ``required`` field. ``fields`` gives every field's type; an
    unreadable value is reported unless the field is ``unchecked``.
    """

    name: str
    id_field: str
    required: tuple[str, ...]
    fields: Mapping[str, str]
    unchecked: tuple[str, ...] = ()


TRACKS = Entity(
    name="tracks",
    id_field="track_id",
    required=("track_id", "track_name"),
    fields={
        "track_id": "string",
        "track_name": "string",
        "duration_ms": "bigint",
        "explicit": "boolean",
        "popularity": "bigint",
        "track_number": "bigint",
        "preview_url": "string",
        "album_id": "string",
        "album_name": "string",
        "album_type": "string",
        "release_date": "string",
        "primary_artist_id": "string",
        "primary_artist_name": "string",
        "all_artist_ids": "array<string>",
        **_PROVENANCE_FIELDS,
    },
)

ARTISTS = Entity(
    name="artists",
    id_field="artist_id",
    required=("artist_name",),
    fields={
        "artist_id": "string",
        "artist_name": "string",
        "genres": "array<string>",
        "popularity": "bigint",
        "followers": "bigint",
        "image_url": "string",
        **_PROVENANCE_FIELDS,
    },
)

AUDIO_FEATURES = Entity(
    name="audio_features",
    id_field="track_id",
    required=("track_id",),
    fields={
        "track_id": "string",
        **AUDIO_MEASURES,
        "duration_ms": "bigint",
        **_DEEZER_EXTRAS,
        **_PROVENANCE_FIELDS,
    },
    unchecked=tuple(_DEEZER_EXTRAS),
)

ENTITIES = (TRACKS, ARTISTS, AUDIO_FEATURES)
