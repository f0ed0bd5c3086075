"""Monitor provider health from the stream of captured responses."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.operators.frames import derive, collect_distinct_periods
from tracklake.providers.health import attempt_counts
from tracklake.providers.responses import with_outcome
from tracklake.sources.tables import PartitionedTable
from tracklake.streaming.base import StreamJob


def _format_hour_partition(timestamp_col: str) -> str:
    """Return SQL for the hour partition, using a string cast to avoid the session time zone."""
    return f"translate(left(cast({timestamp_col} AS string), 13), ' ', 'h')"


class ResponseHealth(StreamJob):
    """Counts attempts per provider in five-minute windows and alerts if at least half fail."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._attempts = PartitionedTable(
            spark,
            f"{folder}/journal/attempts",
            "request_id bigint, page int, attempt int, provider string, outcome string, "
            "fetched_at timestamp_ntz, hour string",
            column="hour",
        )
        self.table = PartitionedTable(
            spark,
            f"{folder}/response_health",
            "provider string, interval_start timestamp_ntz, attempts bigint, failures bigint, "
            "rate_limited bigint, alert boolean, hour string",
            column="hour",
        )

    def process(self, batch: DataFrame) -> None:
        responses_df = derive(batch, hour=_format_hour_partition("fetched_at"))
        self._attempts.append(with_outcome(responses_df))
        # Duplicates of an attempt share a timestamp, so they are always in the same hour partition.
        attempts_df = self._attempts.read(
            collect_distinct_periods(responses_df, "hour")
        ).distinct()
        counts_df = derive(
            attempt_counts(attempts_df, "5 minutes"),
            hour=_format_hour_partition("interval_start"),
        )
        self.table.replace(counts_df.hint("rebalance", "hour"))
