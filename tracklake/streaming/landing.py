"""Ingest landing files into the raw layer as they arrive."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracklake.plans.load import load_inspected
from tracklake.sources import deliveries, folders
from tracklake.sources.inputs import LANDING_FILES_SCHEMA
from tracklake.sources.raw import RawLayer
from tracklake.sources.tables import PartitionedTable
from tracklake.streaming.base import StreamJob

_NO_DELIVERY = "nothing"


class LandingIngest(StreamJob):
    """Keeps each day's raw partitions in sync with the best delivery received so far.

    A delivery can span many batches, and a late bad file can invalidate one that is already loaded.
    Each new file also changes the load time of all the delivery's rows. Batches therefore only store
    their files with record counts, and :meth:`settle` audits each day using those counts. A day is
    overwritten only if its selected delivery has changed, gained files or become invalid, so an
    incomplete delivery never affects stored data.
    """

    def __init__(self, spark: SparkSession, folder: str, raw_layer: RawLayer):
        super().__init__(spark, folder)
        self._raw = raw_layer
        self._files = PartitionedTable(
            spark, f"{folder}/journal/files", f"{LANDING_FILES_SCHEMA}, records int"
        )
        # Each day's loaded delivery and source file fingerprint. Missing days are reprocessed.
        self._ledger = f"{folder}/journal/loaded"
        # A marker for each day this job has ever started loading, and may therefore truncate.
        self._claims = f"{folder}/journal/claimed"

    def process(self, batch: DataFrame) -> None:
        batch_stats_df = batch.selectExpr(
            "collect_set(run_date)", "min(file_id)", "max(file_id)"
        )
        days, *file_id_bounds = batch_stats_df.first()
        # When a batch is replayed after a restart, some or all of its files are already stored.
        existing_files_df = self._files.read(days).filter(
            col("file_id").between(*file_id_bounds)
        )
        new_files_df = batch.join(
            existing_files_df.select("file_id"), "file_id", "left_anti"
        )
        self._files.append(deliveries.with_record_counts(new_files_df))

    def settle(self) -> None:
        fingerprints = self._files.fingerprints()
        entries = [
            line.split() for line in folders.read_lines(self.spark, self._ledger)
        ]
        loaded_deliveries = {entry[0]: entry[1] for entry in entries if len(entry) == 3}
        stale_days = [
            day
            for day in fingerprints
            if [day, loaded_deliveries.get(day), fingerprints[day]] not in entries
        ]
        selected_deliveries = dict.fromkeys(stale_days, _NO_DELIVERY)
        for row in (
            deliveries.audit_deliveries(self._files.read(stale_days))
            .filter("chosen")
            .collect()
        ):
            selected_deliveries[str(row.run_date)] = f"{row.delivery}/{row.files}"

        claimed_days = folders.list_names(self.spark, self._claims)
        changed_days = [
            day
            for day in stale_days
            if selected_deliveries[day] != loaded_deliveries.get(day)
        ]
        if days_to_load := [
            day
            for day in changed_days
            if selected_deliveries[day] != _NO_DELIVERY or day in claimed_days
        ]:
            self._record(
                {
                    day: loaded_deliveries[day]
                    for day in loaded_deliveries
                    if day not in changed_days
                },
                fingerprints,
            )
            for day in set(days_to_load) - set(claimed_days):
                folders.create_marker(self.spark, f"{self._claims}/{day}")
            files_df = self._files.read(days_to_load)
            load_inspected(
                self._raw,
                files_df,
                files_df.drop("content"),
                map(date.fromisoformat, days_to_load),
            )
        self._record(loaded_deliveries | selected_deliveries, fingerprints)

    def _record(
        self, loaded_deliveries: Mapping[str, str], fingerprints: Mapping[str, str]
    ) -> None:
        lines = [
            f"{day} {loaded_deliveries[day]} {fingerprints[day]}"
            for day in loaded_deliveries
            if day in fingerprints
        ]
        folders.write_lines(self.spark, self._ledger, lines)
