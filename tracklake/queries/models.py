"""Queries on the staging models, the fact table and the mart."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.models import albums, fact, mart
from tracklake.models.staging import (
    STG_ARTISTS,
    STG_AUDIO_FEATURES,
    STG_TRACKS,
    parse_records,
)
from tracklake.plans.incremental import (
    DIMENSION_AUDIT_COLUMN,
    FACT_AUDIT_COLUMN,
    merge_artists,
    with_audit_timestamp,
)
from tracklake.plans.warehouse import FACT, MART
from tracklake.queries.dataset import Dataset
from tracklake.records import TRACKS

_MART_TRACKS = STG_TRACKS.only(*mart.TRACK_INPUTS)
_MART_FEATURES = STG_AUDIO_FEATURES.only(*mart.FEATURE_INPUTS)


def raw_typed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the main fields of each raw track into typed columns; unparseable values become null."""
    excluded_fields = ("preview_url", "album_name", "album_type", "all_artist_ids")
    fields = [name for name in TRACKS.fields if name not in excluded_fields]
    parsed_df = parse_records(Dataset(spark, data_dir).raw(TRACKS), TRACKS, fields)
    return parsed_df.select("run_date", "ordinal", "loaded_at", *fields)


def stg_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded valid record for each track, with normalised units."""
    return Dataset(spark, data_dir).latest(STG_TRACKS)


def stg_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded record for each artist name."""
    return Dataset(spark, data_dir).latest(STG_ARTISTS)


def stg_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded audio features for each track."""
    return Dataset(spark, data_dir).latest(STG_AUDIO_FEATURES)


def track_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily snapshots of staged tracks, each built from that day's rows only."""
    return Dataset(spark, data_dir).daily(STG_TRACKS)


def dim_artists_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist dimension after its initial load, with one current version per artist."""
    dataset = Dataset(spark, data_dir)
    dimension_df = merge_artists(dataset.scratch_dimension(), dataset.first_dimension())
    return dimension_df.drop(DIMENSION_AUDIT_COLUMN)


def dim_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the album dimension from staged tracks and new-release listings."""
    dataset = Dataset(spark, data_dir)
    albums_df = albums.build(
        dataset.latest(STG_TRACKS.only(*albums.TRACK_INPUTS)), dataset.responses()
    )
    return dataset.scratch_table("dim_albums").replace(albums_df)


def fct_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the track fact table with audio features, artist, mood, era and tempo class."""
    dataset = Dataset(spark, data_dir)
    tracks_df = dataset.latest(STG_TRACKS)
    features_df = dataset.latest(STG_AUDIO_FEATURES)
    fact_df = fact.build(tracks_df, features_df, dataset.first_dimension())
    return (
        dataset.scratch_table(FACT)
        .replace(with_audit_timestamp(fact_df, FACT_AUDIT_COLUMN))
        .drop(FACT_AUDIT_COLUMN)
    )


def _latest_tracks_with_features(dataset: Dataset) -> DataFrame:
    return fact.with_audio_features(
        dataset.newest(_MART_TRACKS), dataset.latest(_MART_FEATURES)
    )


def _latest_fact(dataset: Dataset) -> DataFrame:
    return fact.with_artist(
        _latest_tracks_with_features(dataset), dataset.first_dimension()
    )


def mart_audio_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the trends mart for the latest run date."""
    dataset = Dataset(spark, data_dir)
    return dataset.scratch_table(MART).replace(
        mart.build_daily(_latest_fact(dataset)).drop("run_date")
    )


def mart_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the trends mart for every run date, using only data known as of that date."""
    dataset = Dataset(spark, data_dir)
    tracks_df = dataset.daily(_MART_TRACKS)
    features_df = dataset.daily(_MART_FEATURES)
    fact_df = fact.build_daily(
        tracks_df, features_df, dataset.artist_history(), calendar=dataset.raw(TRACKS)
    )
    return dataset.scratch_table("mart_daily_history").replace(
        mart.build_daily(fact_df)
    )


def artist_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 artists for the latest run date, ranked by their most played track."""
    return mart.TOP_ARTISTS.of_day(_latest_fact(Dataset(spark, data_dir)))


def genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest day's audio features and popularity for genres with at least three tracks."""
    return mart.GENRES.of_day(_latest_fact(Dataset(spark, data_dir)))


def era_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest day's audio features and popularity by release era."""
    return mart.ERAS.of_day(_latest_tracks_with_features(Dataset(spark, data_dir)))


def source_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track count, plays and mean popularity per provider for the latest run date."""
    return mart.SOURCES.of_day(Dataset(spark, data_dir).newest(_MART_TRACKS))


def most_listened_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 leaderboard artists by listener count."""
    dataset = Dataset(spark, data_dir)
    tracks_with_artist_df = fact.with_artist(
        dataset.newest(_MART_TRACKS), dataset.first_dimension()
    )
    return mart.top_artists_by_listeners(
        mart.ARTIST_REACH.of_day(tracks_with_artist_df)
    )


def most_played_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most played tracks of the whole catalogue."""
    model = STG_TRACKS.only(
        "track_name", "artist_name", "play_count", "popularity_normalised"
    )
    return fact.top_tracks_by_plays(Dataset(spark, data_dir).latest(model))
