"""Streaming jobs that consume raw track rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tracklake.models import dimension
from tracklake.models.mart import LEADERBOARD_ORDER, LEADERBOARD_SIZE
from tracklake.models.staging import STG_TRACKS
from tracklake.operators.frames import derive, union_by_name, summarise
from tracklake.operators.joins import skew_safe_join
from tracklake.operators.ranking import top_per_group
from tracklake.plans.latest import LatestRecords
from tracklake.scratch import Workspace
from tracklake.sources.tables import (
    PartitionedSnapshotTable,
    DayPredicate,
    PartitionedTable,
    SnapshotTable,
)
from tracklake.streaming.base import DailyJournal, StreamJob

_PLAYS_MODEL = STG_TRACKS.only("artist_name", "artist_name_key", "play_count")
_TRACK_KEY = ["run_date", "track_id"]
_ARTIST_KEY = ["run_date", "artist_name", "artist_name_key"]


def _compute_track_contributions(tracks_df: DataFrame) -> DataFrame:
    """Return each track's contribution to its artist's totals."""
    return tracks_df.selectExpr(
        *_ARTIST_KEY, "1L AS track_count", "play_count AS total_plays"
    )


def _aggregate_artist_totals(
    contributions_df: DataFrame, **extra_measures: str
) -> DataFrame:
    measures = {
        "track_count": "sum(track_count)",
        "total_plays": "max(total_plays)",
        **extra_measures,
    }
    return summarise(contributions_df, _ARTIST_KEY, **measures)


def _filter_by_artists(
    df: DataFrame, artists: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter ``df`` with a null-safe join to ``artists`` on run date and artist name."""
    join_sides = [
        derive(side, _artist="struct(run_date, artist_name)") for side in (df, artists)
    ]
    return skew_safe_join(*join_sides, ["_artist"], how).drop("_artist")


class LatestTracks(StreamJob):
    """Maintains each track's most recently loaded record, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = LatestRecords(
            SnapshotTable(spark, f"{folder}/latest_tracks"), STG_TRACKS
        )

    def process(self, batch: DataFrame) -> None:
        self.table.merge(batch)


class DailyLeaderboard(StreamJob):
    """Maintains each day's top artists, ranked by most played track, with dimension attributes.

    Artist totals are stored and updated incrementally: each batch adds its new records and retracts
    those it supersedes. An artist's other tracks are reread only if a correction lowers their
    maximum play count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        artists: PartitionedSnapshotTable | SnapshotTable,
    ):
        super().__init__(spark, folder)
        self._artists = artists
        self._tracks = DailyJournal(spark, folder, _PLAYS_MODEL)
        self._totals = PartitionedSnapshotTable(
            spark, f"{folder}/artist_totals", copies=2
        )
        self.table = PartitionedTable(
            spark,
            f"{folder}/daily_leaderboard",
            "run_date date, artist_rank int, artist_name string, track_count bigint, "
            "total_plays bigint, primary_genre string, listener_count bigint",
        )

    def process(self, batch: DataFrame) -> None:
        with Workspace(self.spark) as workspace:
            updates_df = workspace.store(_PLAYS_MODEL.best(batch, per_day=True))
            checksums = dict(
                summarise(
                    updates_df, ["run_date"], mark="bit_xor(xxhash64(*))"
                ).collect()
            )
            day_filter = checksums.__contains__
            label = f"batch{sum(checksums.values())}"
            # Commit the totals first. The label prevents double counting when a batch is replayed.
            if self._totals.labels()[-1:] != [label]:
                self._totals.replace(
                    self._totals_with(updates_df, day_filter, workspace),
                    label,
                    day_filter,
                )
            self._tracks.add(updates_df)

            totals_df = self._totals.read(day_filter)
            ranking_args = LEADERBOARD_ORDER, LEADERBOARD_SIZE, "artist_rank"
            top_artists_df = workspace.store(
                top_per_group(totals_df, ["run_date"], *ranking_args)
            )
            # Both broadcasts hold at most one leaderboard per day and avoid shuffling the dimension.
            artists_df = dimension.current(self._artists.read()).drop("artist_name")
            details_df = artists_df.join(
                broadcast(top_artists_df), "artist_name_key", "left_semi"
            )
            self.table.replace(
                top_artists_df.join(broadcast(details_df), "artist_name_key", "left")
            )

    def _totals_with(
        self, updates_df: DataFrame, day_filter: DayPredicate, workspace: Workspace
    ) -> DataFrame:
        """Return totals for the matching days after applying ``updates_df``, not yet in the journal."""
        if not self._totals.exists():
            return _aggregate_artist_totals(_compute_track_contributions(updates_df))
        existing_totals_df = self._totals.read(day_filter)
        previous_df = workspace.store(
            self._tracks.winners(day_filter, updates_df.select(_TRACK_KEY))
        )
        latest_df = _PLAYS_MODEL.winners(
            union_by_name([previous_df, updates_df]), per_day=True
        )
        retractions_df = previous_df.selectExpr(
            *_ARTIST_KEY, "-1L AS track_count", "play_count AS lost"
        )
        changes_df = workspace.store(
            union_by_name(
                [
                    derive(
                        _compute_track_contributions(latest_df), gained="total_plays"
                    ),
                    retractions_df,
                ]
            )
        )
        updated_totals_df = _aggregate_artist_totals(
            union_by_name(
                [_filter_by_artists(existing_totals_df, changes_df), changes_df]
            ),
            lowered="max(lost) = max(total_plays) AND NOT max(lost) <=> max(gained)",
        )
        updated_totals_df = workspace.store(updated_totals_df.filter("track_count > 0"))

        recompute_artists_df = workspace.store(updated_totals_df.filter("lowered"))
        all_tracks_df = union_by_name([self._tracks.rows(day_filter), updates_df])
        track_keys_df = workspace.store(
            _filter_by_artists(all_tracks_df, recompute_artists_df).select(_TRACK_KEY)
        )
        deduplicated_df = _PLAYS_MODEL.winners(
            all_tracks_df.join(track_keys_df, _TRACK_KEY, "left_semi"), per_day=True
        )
        totals_dfs = [
            _filter_by_artists(existing_totals_df, changes_df, "left_anti"),
            updated_totals_df.filter("lowered IS NOT TRUE").drop("lowered"),
            _aggregate_artist_totals(
                _compute_track_contributions(
                    _filter_by_artists(deduplicated_df, recompute_artists_df)
                )
            ),
        ]
        return union_by_name(totals_dfs)
