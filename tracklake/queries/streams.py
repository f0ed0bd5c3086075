"""Queries that run a streaming job over all available input and return its output."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.plans.warehouse import DIMENSION
from tracklake.quality.audits import day_summary
from tracklake.queries.dataset import Dataset
from tracklake.scratch import new_folder
from tracklake.sources.raw import RawLayer
from tracklake.streaming.artists import ArtistHistory
from tracklake.streaming.features import TrackFeaturePairs
from tracklake.streaming.landing import LandingIngest
from tracklake.streaming.responses import ResponseHealth
from tracklake.streaming.tracks import DailyLeaderboard, LatestTracks


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landing files into empty raw tables and summarise the loaded run dates."""
    job_dir = new_folder(spark, "stream")
    raw_layer = RawLayer(spark, f"{job_dir}/raw")
    LandingIngest(spark, job_dir, raw_layer).run(
        Dataset(spark, data_dir).stream("landing_files")
    )
    return day_summary(raw_layer.tables())


def stream_latest_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest staged record for each track from the raw track stream."""
    job = LatestTracks(spark, new_folder(spark, "stream"))
    job.run(Dataset(spark, data_dir).stream("raw_tracks"))
    return job.table.read()


def stream_artist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the SCD Type 2 artist dimension from the raw stream, correcting history as needed."""
    job = ArtistHistory(spark, new_folder(spark, "stream"))
    job.run(Dataset(spark, data_dir).stream("raw_artists"))
    return job.table.read()


def stream_response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures and rate limits per provider in five-minute windows, with an alert flag."""
    job = ResponseHealth(spark, new_folder(spark, "stream"))
    job.run(Dataset(spark, data_dir).stream("api_responses"))
    return job.table.read().drop("hour")


def stream_track_feature_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed tracks to streamed audio features from the same run date."""
    dataset = Dataset(spark, data_dir)
    job = TrackFeaturePairs(spark, new_folder(spark, "stream"))
    job.run(
        job.interleave(
            dataset.stream("raw_tracks"), dataset.stream("raw_audio_features")
        )
    )
    return job.table.read()


def stream_daily_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each day's top 100 artists from the raw track stream."""
    dataset = Dataset(spark, data_dir)
    artists_table = dataset.scratch_table(DIMENSION)
    artists_table.replace(dataset.first_dimension())
    job = DailyLeaderboard(spark, new_folder(spark, "stream"), artists_table)
    job.run(dataset.stream("raw_tracks"))
    return job.table.read()
