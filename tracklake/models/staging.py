"""Staging models: typed, validated rows in standard units, deduplicated by latest load."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tracklake.functions import json_values, music
from tracklake.functions.text import name_key
from tracklake.operators.frames import summarise
from tracklake.operators.ranking import first_per_key, filter_latest_day, over
from tracklake.records import ARTISTS, AUDIO_FEATURES, TRACKS, Entity
from tracklake.scratch import materialise

# Load time takes precedence, so reloading an old day overrides newer days. Within a load, the
# first record is kept.
RECENCY_ORDER = ("loaded_at DESC", "run_date DESC", "ordinal")
# The same ordering as a single sort key; the record to keep has the highest value.
RECENCY_KEY = "struct(loaded_at, run_date, ~ordinal AS place)"
LOAD_COLUMNS = ("loaded_at", "ordinal")


def _build_parse_steps(entity: Entity, fields: Sequence[str]) -> list[list[str]]:
    return json_values.build_record_projections(
        "raw_data", {name: entity.fields[name] for name in fields}
    )


def parse_records(
    raw: DataFrame, entity: Entity, fields: Sequence[str] = ()
) -> DataFrame:
    """Parse the given record fields (all by default) into typed columns on the raw rows."""
    json_values.allow_duplicate_keys(raw.sparkSession)
    for step in _build_parse_steps(entity, fields or list(entity.fields)):
        raw = raw.selectExpr(*step)
    return raw


def with_record_id(raw: DataFrame, entity: Entity) -> DataFrame:
    parsed = parse_records(raw, entity, [entity.id_field])
    return parsed.withColumnRenamed(entity.id_field, "record_id")


def is_complete(entity: Entity) -> str:
    """Return a SQL predicate checking that required fields are non-null. Empty strings pass."""
    return " AND ".join(f"{name} IS NOT NULL" for name in entity.required)


@dataclass(frozen=True, eq=False)
class StagingModel:
    """Staging definition for a raw table. ``columns`` are SQL expressions over the typed record."""

    name: str
    entity: Entity
    key: str
    columns: Mapping[str, str]

    def only(self, *names: str) -> "StagingModel":
        """Return a copy with only the key, ``run_date`` and the named columns or record fields.

        Spark prunes unused columns but still parses their JSON; this skips the parsing too.
        """
        selected_columns = (self.key, "run_date", *names)
        return replace(
            self,
            columns={name: self.columns.get(name, name) for name in selected_columns},
        )

    @property
    def fields(self) -> list[str]:
        """The record fields that the model reads."""
        sql_tokens = re.findall(
            r"\w+", " ".join([*self.columns.values(), *self.entity.required])
        )
        return [name for name in self.entity.fields if name in sql_tokens]

    @property
    def _select_list(self) -> list[str]:
        """The staged column expressions, for a typed record whose key is already computed."""
        columns = {**self.columns, self.key: self.key}
        return [f"{sql} AS {name}" for name, sql in columns.items()]

    def _keyed(self, raw: DataFrame) -> DataFrame:
        complete_records = parse_records(raw, self.entity, self.fields).filter(
            is_complete(self.entity)
        )
        return complete_records.withColumn(self.key, expr(self.columns[self.key]))

    def candidates(self, raw: DataFrame) -> DataFrame:
        """Return every complete record as a staged row, with its load metadata columns."""
        return self._keyed(raw).selectExpr(*self._select_list, *LOAD_COLUMNS)

    def winners(self, candidates: DataFrame, per_day: bool = False) -> DataFrame:
        """Deduplicate to the latest candidate per key, or per key and day if ``per_day`` is set."""
        return first_per_key(
            candidates, [self.key, "run_date"] if per_day else [self.key], RECENCY_ORDER
        )

    def best(self, raw: DataFrame, per_day: bool = False) -> DataFrame:
        """Return the :meth:`winners` of :meth:`candidates`, deduplicating before transforming."""
        return self.winners(self._keyed(raw), per_day).selectExpr(
            *self._select_list, *LOAD_COLUMNS
        )

    def latest(self, raw: DataFrame) -> DataFrame:
        """Return the latest staged row per key. Incomplete records never supersede older ones."""
        return self.best(raw).drop(*LOAD_COLUMNS)

    def daily(self, raw: DataFrame) -> DataFrame:
        """Stage each day independently, returning one row per key and day."""
        return self.best(raw, per_day=True).drop(*LOAD_COLUMNS)

    def newest(self, raw: DataFrame) -> DataFrame:
        """Materialise and return the rows of :meth:`latest` with its maximum ``run_date``.

        Records loaded before the latest day's first load cannot supersede that day's records, so
        earlier loads are only parsed if none of that day's records remain after staging.
        """
        load_ranges = summarise(
            raw, ["run_date"], began="min(loaded_at)", ended="max(loaded_at)"
        )
        if days := load_ranges.collect():
            latest_day = max(days, key=lambda day: day.run_date)
            is_candidate_day = col("run_date").isin(
                [day.run_date for day in days if day.ended >= latest_day.began]
            )
            recent_loads = raw.filter(is_candidate_day).filter(
                f"loaded_at >= TIMESTAMP_NTZ '{latest_day.began}'"
            )
            latest_rows = materialise(
                self.latest(recent_loads).filter(col("run_date") == latest_day.run_date)
            )
            if not latest_rows.isEmpty():
                return latest_rows
        return filter_latest_day(materialise(self.latest(raw)))

    def view_sql(self, raw_table: str) -> str:
        """Return the SQL for a catalog view equivalent to :meth:`latest`."""
        subquery = raw_table
        for step in _build_parse_steps(self.entity, self.fields):
            subquery = f"(SELECT {', '.join(step)} FROM {subquery})"
        rank = f"row_number() {over([self.columns[self.key]], RECENCY_ORDER)}"
        columns = ", ".join(f"{sql} AS {name}" for name, sql in self.columns.items())
        return f"""
            SELECT {columns}
            FROM (SELECT *, {rank} AS _rank FROM {subquery} WHERE {is_complete(self.entity)})
            WHERE _rank = 1
        """


def _passthrough_columns(*names: str) -> dict[str, str]:
    return {name: name for name in names}


_DURATION_MS = music.duration_in_ms("duration_ms", "source")
_POPULARITY_SCORE = music.popularity_score("popularity", "source")
_PROVENANCE = _passthrough_columns("source", "ingested_at", "run_date")

STG_TRACKS = StagingModel(
    name="stg_tracks",
    entity=TRACKS,
    key="track_id",
    columns={
        "track_id": "track_id",
        "artist_id": "primary_artist_id",
        "artist_name_key": name_key("primary_artist_name"),
        **_passthrough_columns("album_id", "track_name"),
        "artist_name": "primary_artist_name",
        **_passthrough_columns("album_name", "album_type"),
        "release_date": music.release_date("release_date"),
        "duration_ms": _DURATION_MS,
        "duration_minutes": music.duration_minutes(_DURATION_MS),
        "is_explicit": "explicit",
        "play_count": "popularity",
        "popularity_score": _POPULARITY_SCORE,
        "popularity_normalised": music.popularity_normalised(
            _POPULARITY_SCORE, "popularity"
        ),
        "preview_url": "preview_url",
        **_PROVENANCE,
    },
)

# Artists are keyed by name because artist ids often differ between track and artist records.
STG_ARTISTS = StagingModel(
    name="stg_artists",
    entity=ARTISTS,
    key="artist_name_key",
    columns={
        "artist_id_raw": "artist_id",
        "artist_name": "artist_name",
        "artist_name_key": name_key("artist_name"),
        "genres_str": music.genres_text("genres"),
        "primary_genre": music.primary_genre("genres"),
        "listener_count": "popularity",
        "follower_count": "followers",
        "image_url": "image_url",
        **_PROVENANCE,
    },
)

STG_AUDIO_FEATURES = StagingModel(
    name="stg_audio_features",
    entity=AUDIO_FEATURES,
    key="track_id",
    columns={
        **_passthrough_columns("track_id", "danceability", "energy"),
        "loudness_db": "loudness",
        **_passthrough_columns(
            "speechiness", "acousticness", "instrumentalness", "liveness", "valence"
        ),
        "tempo_bpm": "tempo",
        "effective_tempo_bpm": "tempo",
        "musical_key": "key",
        "musical_mode": "mode",
        "key_mode_label": music.mode_label("mode"),
        "time_signature": "time_signature",
        "duration_ms": _DURATION_MS,
        "bpm_deezer": "cast(NULL AS double)",
        "deezer_rank": "cast(NULL AS bigint)",
        **_PROVENANCE,
    },
)

STAGING_MODELS = (STG_TRACKS, STG_ARTISTS, STG_AUDIO_FEATURES)
