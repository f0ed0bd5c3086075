"""Queries on artist and track relationships: matching, collaborations, playlists and similarity."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.analytics import matching, networks, playlists
from tracklake.models.staging import STG_ARTISTS, STG_AUDIO_FEATURES, STG_TRACKS
from tracklake.queries.dataset import Dataset
from tracklake.records import ARTISTS, TRACKS


def cross_provider_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute audio features for Last.fm and Deezer tracks from the matching Spotify track."""
    dataset = Dataset(spark, data_dir)
    return matching.impute_features(
        dataset.latest(
            STG_TRACKS.only("artist_name_key", "track_name", "duration_ms", "source")
        ),
        dataset.latest(STG_AUDIO_FEATURES.only(*matching.IMPUTED_FEATURES)),
    )


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist names by shared ids to resolve identities across providers, spellings and renames."""
    dataset = Dataset(spark, data_dir)
    return matching.resolve_artist_identities(dataset.raw(TRACKS), dataset.raw(ARTISTS))


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artist names that differ by a typo, a missing accent or whitespace."""
    dataset = Dataset(spark, data_dir)
    tracks_df = dataset.latest(STG_TRACKS.only("artist_name_key"))
    return matching.find_name_variants(
        tracks_df, dataset.candidates(STG_ARTISTS.only())
    )


def collaboration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared track count and release range for each pair of collaborating artists."""
    model = STG_TRACKS.only("release_date", "all_artist_ids")
    return networks.find_collaborations(Dataset(spark, data_dir).latest(model))


def collaboration_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's centrality in the collaboration graph."""
    return networks.centrality(collaboration_pairs(spark, data_dir))


def artist_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect artist communities in the collaboration graph."""
    return networks.detect_scenes(collaboration_pairs(spark, data_dir))


def similar_track_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recommendation candidates by traversing similar-track links from the latest chart."""
    return networks.compute_chart_reach(Dataset(spark, data_dir).responses())


def playlist_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten tracks that most often co-occur with each track in playlists."""
    return playlists.compute_co_occurrence(
        playlists.extract_memberships(Dataset(spark, data_dir).responses())
    )


def playlist_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten tracks per playlist, alongside a held-out track for evaluation."""
    memberships_df = playlists.extract_memberships(Dataset(spark, data_dir).responses())
    return playlists.recommend_with_holdout(memberships_df)
