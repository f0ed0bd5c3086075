"""Queries for audio feature analysis and machine learning models trained on the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.analytics import learning, sound
from tracklake.models import fact
from tracklake.models.staging import STG_AUDIO_FEATURES, STG_TRACKS
from tracklake.queries.dataset import Dataset

_MEASURES = STG_AUDIO_FEATURES.only(*fact.CONTINUOUS_MEASURES)


def audio_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the nine continuous audio features for tracks that have all of them."""
    return sound.standardise(Dataset(spark, data_dir).latest(_MEASURES))


def audio_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the audio features and with popularity."""
    dataset = Dataset(spark, data_dir)
    tracks = dataset.latest(STG_TRACKS.only("popularity_score"))
    return sound.compute_correlations(tracks, dataset.latest(_MEASURES))


def similar_sounding_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each track's five nearest neighbours by audio features."""
    return sound.similar_tracks(audio_feature_vectors(spark, data_dir))


def audio_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tracks into eight clusters by audio features."""
    return sound.cluster_tracks(audio_feature_vectors(spark, data_dir))


def _tracks_and_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    tracks = dataset.latest(
        STG_TRACKS.only("artist_name_key", "release_date", "popularity_score")
    )
    return fact.with_artist(tracks, dataset.first_dimension()), audio_feature_vectors(
        spark, data_dir
    )


def genre_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre from audio features for each track that has them."""
    return learning.classify_genres(*_tracks_and_vectors(spark, data_dir))


def popularity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted popularity for each track with audio features."""
    return learning.predict_popularity(*_tracks_and_vectors(spark, data_dir))
