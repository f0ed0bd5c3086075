"""Queries on charts and on how the catalogue changes over time."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.analytics import charts, learning, sketches, trends
from tracklake.models import fact
from tracklake.models.staging import STG_ARTISTS, STG_AUDIO_FEATURES, STG_TRACKS
from tracklake.queries.dataset import Dataset
from tracklake.scratch import new_folder


def _read_track_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).candidates(STG_TRACKS.only())


def _read_daily_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).daily(
        STG_TRACKS.only("track_name", "play_count", "source")
    )


def chart_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report track entries, rank changes and exits for each provider chart."""
    return charts.movement(Dataset(spark, data_dir).responses())


def top_tracks_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tracks per genre and provider, using all of each artist's genres."""
    dataset = Dataset(spark, data_dir)
    output_columns = (
        "track_name",
        "artist_name",
        "play_count",
        "popularity_normalised",
        "source",
    )
    tracks_df = dataset.latest(STG_TRACKS.only("artist_name_key", *output_columns))
    return charts.top_per_genre(tracks_df, dataset.latest(STG_ARTISTS.only("genres")))


def genre_era_tempo_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table by genre, era and tempo class, with all subtotals."""
    dataset = Dataset(spark, data_dir)
    tracks_with_features_df = fact.with_audio_features(
        dataset.latest(
            STG_TRACKS.only("artist_name_key", "release_date", "is_explicit")
        ),
        dataset.latest(STG_AUDIO_FEATURES.only("energy", "valence", "tempo_bpm")),
    )
    return charts.drill_down_totals(
        fact.with_artist(tracks_with_features_df, dataset.first_dimension())
    )


def trending_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 20 fastest-growing tracks."""
    return trends.find_trending_tracks(_read_daily_plays(spark, data_dir))


def play_count_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a track's cumulative play count was below its previous maximum."""
    return trends.find_play_count_regressions(_read_daily_plays(spark, data_dir))


def play_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each track's play count for the latest run date from its earlier history."""
    return learning.forecast_plays(_read_daily_plays(spark, data_dir))


def track_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's days seen, streak count and longest streak across daily loads."""
    return trends.find_streaks(_read_track_candidates(spark, data_dir))


def catalogue_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, retained, returning and dropped tracks for each load."""
    return trends.compute_churn(_read_track_candidates(spark, data_dir))


def artist_follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week follower growth per artist and provider."""
    model = STG_ARTISTS.only("follower_count", "source")
    return trends.compute_follower_growth(Dataset(spark, data_dir).candidates(model))


def approx_catalogue_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling seven-day and cumulative distinct counts of tracks and artists."""
    catalogue_size = sketches.CatalogueSize(spark, new_folder(spark, "catalogue_size"))
    catalogue_size.add_days(
        Dataset(spark, data_dir).candidates(STG_TRACKS.only("artist_name_key"))
    )
    return catalogue_size.estimates()


def approx_play_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate play count quantiles per provider and day."""
    return sketches.play_quantiles(_read_daily_plays(spark, data_dir))
