"""Join the track stream with the audio features stream."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.functions import music
from tracklake.models.staging import (
    RECENCY_KEY,
    STG_AUDIO_FEATURES,
    STG_TRACKS,
    StagingModel,
)
from tracklake.operators.frames import derive, union_by_name, summarise
from tracklake.sources.tables import MergeOnReadTable, SnapshotTable
from tracklake.streaming.base import StreamJob

_JOIN_KEY = ("run_date", "track_id")
_MEASURES = ("energy", "valence", "tempo_bpm")


def _build_join_side(
    raw_df: DataFrame, model: StagingModel, alias: str, *columns: str
) -> DataFrame:
    """Return each record's join key and a struct named ``alias`` that sorts higher when newer."""
    struct_expr = f"struct({RECENCY_KEY} AS recency, {', '.join(columns)}) AS {alias}"
    return model.only(*columns).candidates(raw_df).selectExpr(*_JOIN_KEY, struct_expr)


def _get_latest_per_side(rows: DataFrame) -> DataFrame:
    return summarise(rows, _JOIN_KEY, track="max(track)", features="max(features)")


class PairTable:
    """Stores the latest track record and latest audio features per day and track ID.

    Either side of the join may arrive first and is stored until the other arrives, so new records
    can be written without a lookup.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = MergeOnReadTable(
            SnapshotTable(spark, folder), _JOIN_KEY, _get_latest_per_side
        )

    def add(self, raw_tracks_df: DataFrame, raw_features_df: DataFrame) -> None:
        join_sides = [
            _build_join_side(raw_tracks_df, STG_TRACKS, "track", "track_name"),
            _build_join_side(
                raw_features_df, STG_AUDIO_FEATURES, "features", *_MEASURES
            ),
        ]
        self._table.upsert(_get_latest_per_side(union_by_name(join_sides)))

    def read(self) -> DataFrame:
        """Return one row per day and track, with null measures for tracks without features."""
        tracks_df = self._table.read().filter("track IS NOT NULL")
        return tracks_df.selectExpr(
            *_JOIN_KEY,
            "track.track_name",
            "features IS NOT NULL AS has_features",
            *(f"features.{name}" for name in _MEASURES),
            f"{music.mood_score('features.energy', 'features.valence')} AS mood_score",
            f"{music.tempo_category('features.tempo_bpm')} AS tempo_category",
        )


class TrackFeaturePairs(StreamJob):
    """Joins tracks to the same day's audio features, which may arrive earlier, later or never."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = PairTable(spark, f"{folder}/track_features")

    @staticmethod
    def interleave(raw_tracks_df: DataFrame, raw_features_df: DataFrame) -> DataFrame:
        """Union the two streams into the job's input so that one checkpoint covers both."""
        return union_by_name(
            [
                derive(raw_tracks_df, is_track="true"),
                derive(raw_features_df, is_track="false"),
            ]
        )

    def process(self, batch: DataFrame) -> None:
        self.table.add(batch.filter("is_track"), batch.filter("NOT is_track"))
