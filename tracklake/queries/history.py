"""Queries on artist history, and incremental merges replayed for the latest day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tracklake.models import dimension
from tracklake.models.staging import STG_ARTISTS, STG_TRACKS
from tracklake.operators.joins import join_as_of
from tracklake.operators.upsert import label_changes, label_upsert_actions
from tracklake.plans.incremental import (
    DIMENSION_AUDIT_COLUMN,
    IncrementalFact,
    merge_deliveries,
    with_audit_timestamp,
)
from tracklake.plans.warehouse import DIMENSION
from tracklake.queries.dataset import Dataset
from tracklake.records import ARTISTS, TRACKS
from tracklake.scratch import new_folder
from tracklake.sources.tables import MergeOnReadTable

_AUDIENCE_COLUMNS = ("primary_genre", "listener_count", "follower_count")


def split_at_latest_day(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into those before the latest run date and those on it."""
    latest_run_date = raw.select(F.max("run_date")).scalar()
    return raw.filter(col("run_date") < latest_run_date), raw.filter(
        col("run_date") == latest_run_date
    )


def artist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild, store and return the SCD Type 2 artist history from the daily snapshots."""
    dataset = Dataset(spark, data_dir)
    return dataset.scratch_table(DIMENSION).replace(dataset.artist_history())


def artist_as_of(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2024, 6, 1),
    artist: str | None = None,
) -> DataFrame:
    """Return the artist dimension as of ``day``, optionally filtered by artist name."""
    snapshot = dimension.as_of(Dataset(spark, data_dir).artist_history(), day, artist)
    id_columns = ("artist_name_key", dimension.SURROGATE_KEY, "artist_name")
    return snapshot.select(
        *id_columns, "genres_str", *_AUDIENCE_COLUMNS, "valid_from", "valid_to"
    )


def track_artist_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each daily track row to the artist version valid on its run date."""
    dataset = Dataset(spark, data_dir)
    join_key = STG_ARTISTS.key
    daily_tracks = dataset.daily(STG_TRACKS.only(join_key, "play_count"))
    tracks = daily_tracks.select("run_date", "track_id", join_key, "play_count")
    versions = dataset.artist_history().select(
        join_key, dimension.SURROGATE_KEY, "valid_from", "valid_to", *_AUDIENCE_COLUMNS
    )
    return join_as_of(tracks, versions, join_key, calendar=dataset.raw(TRACKS)).drop(
        "valid_to"
    )


def artist_change_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect artists that are new or changed on the latest day, compared with prior history."""
    historical_rows, latest_rows = split_at_latest_day(
        Dataset(spark, data_dir).raw(ARTISTS)
    )
    history = dimension.build_history(STG_ARTISTS.daily(historical_rows))
    return dimension.detect_changes(
        history, dimension.build_snapshot(STG_ARTISTS.latest(latest_rows))
    )


def dim_artists_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge artists from every loadable delivery into the stored history and return it."""
    dataset = Dataset(spark, data_dir)
    table = dataset.scratch_dimension()
    table.replace(
        with_audit_timestamp(dataset.artist_history(), DIMENSION_AUDIT_COLUMN)
    )
    merge_deliveries(table, dataset.landing_files())
    return table.read().drop(DIMENSION_AUDIT_COLUMN)


def dim_artists_key_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest day's artists by surrogate key; return each row with its upsert action."""
    dataset = Dataset(spark, data_dir)
    historical_rows, latest_rows = split_at_latest_day(dataset.raw(ARTISTS))
    table = MergeOnReadTable(
        dataset.scratch_table(DIMENSION), [dimension.SURROGATE_KEY]
    )
    before = table.upsert(dimension.build_snapshot(STG_ARTISTS.latest(historical_rows)))
    incoming = table.upsert(dimension.build_snapshot(STG_ARTISTS.latest(latest_rows)))
    return label_upsert_actions(before, incoming, table.read(), table.key)


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rows loaded since the start of the latest day into the fact table; report changes."""
    dataset = Dataset(spark, data_dir)
    cutoff = (
        dataset.raw(TRACKS).select(F.max("run_date").cast("timestamp_ntz")).scalar()
    )
    is_new = col("loaded_at") >= cutoff
    raw = dataset.raw_tables()
    fact_table = IncrementalFact(spark, new_folder(spark, "fact"))
    before = fact_table.merge(
        {entity: df.filter(~is_new) for entity, df in raw.items()}
    )
    after = fact_table.merge({entity: df.filter(is_new) for entity, df in raw.items()})
    return label_changes(before, after, ["track_id"]).select(
        "track_id",
        "action",
        "track_name",
        "artist_name",
        "play_count",
        "artist_surrogate_key",
        "primary_genre",
        "follower_count",
        "tempo_bpm",
        "mood_score",
        "run_date",
    )
