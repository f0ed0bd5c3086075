"""Shared components for the streaming jobs.

Late data must never be dropped, since a day can be reloaded weeks later. A state store would have
to retain every key indefinitely, so the jobs keep their state in tables instead and recompute only
the keys or periods affected by a batch. Batch processing is idempotent, so results stay correct
when Spark replays the last batch after a restart.
"""

import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from tracklake.models.staging import StagingModel
from tracklake.operators.frames import literal_rows
from tracklake.operators.joins import skew_safe_join
from tracklake.records import RAW_SCHEMA
from tracklake.sources import folders
from tracklake.sources.tables import PartitionedSnapshotTable, DayPredicate

_BATCHES_PER_COMPACTION = 32
_SMALL_FILE_BYTES = 16 << 20


class StreamJob(ABC):
    """A job that stores its checkpoint and tables under ``folder``; reuse the folder to resume."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def process(self, batch: DataFrame) -> None:
        """Apply one micro-batch to the job's tables."""

    def settle(self) -> None:
        """Run deferred work that only needs to happen once across many batches."""

    def run(
        self, stream: DataFrame, every: str | None = None, settle_seconds: int = 300
    ) -> None:
        """Process available data and stop, or run on a trigger interval such as ``"1 minute"``.

        :meth:`settle` runs between batches every ``settle_seconds``, and when the query ends.
        """
        lock = threading.Lock()

        def process_batch(batch: DataFrame, _: int) -> None:
            with lock:
                self.process(batch)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        query = writer.start(checkpointLocation=f"{self.folder}/progress")
        terminated = False
        try:
            while not terminated:
                terminated = query.awaitTermination(settle_seconds)
                with lock:
                    self.settle()
        finally:
            query.stop()


class DailyJournal:
    """A log of staged rows, partitioned by day and deduplicated on read."""

    def __init__(self, spark: SparkSession, folder: str, model: StagingModel):
        self._model = model
        self._table = PartitionedSnapshotTable(
            spark, f"{folder}/journal/{model.name}", copies=2
        )

    def add(self, staged_df: DataFrame) -> None:
        """Append staged rows. Periodically deduplicate and compact partitions with many small files."""
        self._table.append(staged_df)
        if len(self._table.labels()) % _BATCHES_PER_COMPACTION == 0:
            locations = self._table.locations()
            if days := {
                day for day, folder in locations.items() if self._is_scattered(folder)
            }:
                self._table.replace(
                    self.winners(days.__contains__), "compact", days.__contains__
                )

    def rows(self, days: DayPredicate) -> DataFrame:
        """Return all rows for the matching days, including duplicates and superseded records."""
        if not self._table.exists():
            return self._model.candidates(
                literal_rows(self._table.spark, [], RAW_SCHEMA)
            )
        return self._table.read(days)

    def winners(
        self, days: DayPredicate, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per key and day, first semi-joining on all ``keys_df`` columns if given."""
        df = self.rows(days)
        if keys_df is not None:
            df = skew_safe_join(df, keys_df, keys_df.columns, "left_semi").select(
                df.columns
            )
        return self._model.winners(df, per_day=True)

    def _is_scattered(self, folder: str) -> bool:
        spark = self._table.spark
        expected_file_count = (
            folders.get_size_in_bytes(spark, folder) // _SMALL_FILE_BYTES
        )
        return (
            len(folders.list_names(spark, folder))
            > expected_file_count + _BATCHES_PER_COMPACTION // 2
        )
