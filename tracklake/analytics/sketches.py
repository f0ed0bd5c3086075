"""Approximate aggregates from mergeable sketches, for when exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.operators.frames import summarise
from tracklake.sources.tables import SnapshotTable

# 2^14 registers: a standard error of 0.8%, in at most 16 kB.
_REGISTER_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


class CatalogueSize:
    """Approximate distinct track and artist counts, from stored daily HyperLogLog sketches."""

    def __init__(self, spark: SparkSession, folder: str):
        self._sketches = SnapshotTable(spark, folder)

    def add_days(self, track_candidates: DataFrame) -> None:
        """Upsert daily sketches. Pass complete days, as their existing sketches are replaced."""

        def build_sketch_expr(column: str) -> str:
            # Sketches ignore empty strings, so add a prefix to count them like any other value.
            return f"hll_sketch_agg('=' || {column}, {_REGISTER_BITS})"

        daily_sketches = summarise(
            track_candidates,
            ["run_date"],
            tracks=build_sketch_expr("track_id"),
            artists=build_sketch_expr("artist_name_key"),
        )
        self._sketches.upsert(daily_sketches, ["run_date"])

    def estimates(self) -> DataFrame:
        """Estimate rolling 7-day and cumulative distinct track and artist counts for each day."""
        # These unpartitioned windows process one row per day, regardless of catalogue size.
        frame_starts = {"7d": "6 PRECEDING", "to_date": "UNBOUNDED PRECEDING"}
        return self._sketches.read().selectExpr(
            "run_date",
            *(
                f"hll_sketch_estimate(hll_union_agg({column}) OVER (ORDER BY unix_date(run_date) "
                f"RANGE {start})) AS {column}_{suffix}"
                for column in ("tracks", "artists")
                for suffix, start in frame_starts.items()
            ),
        )


def play_quantiles(daily_tracks: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the maximum play count per day and source."""
    summary = summarise(
        daily_tracks.filter("play_count IS NOT NULL"),
        ["run_date", "source"],
        track_count="count(*)",
        quantiles=f"percentile_approx(play_count, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
        max_plays="max(play_count)",
    )
    percentiles = ("quantiles[0] AS p50", "quantiles[1] AS p90", "quantiles[2] AS p99")
    return summary.selectExpr(
        "run_date", "source", "track_count", *percentiles, "max_plays"
    )
