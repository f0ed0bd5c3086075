"""Materialise a staging model as a table so that jobs need not reparse the full raw history."""

import hashlib
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tracklake.models.staging import LOAD_COLUMNS, StagingModel
from tracklake.operators.frames import union_by_name
from tracklake.operators.joins import skew_safe_join
from tracklake.scratch import materialise
from tracklake.sources import folders
from tracklake.sources.raw import RawLayer
from tracklake.sources.tables import MergeOnReadTable, SnapshotTable


class LatestRecords:
    """The most recently loaded record per key. Update it with :meth:`merge` or :meth:`follow`."""

    def __init__(self, table: SnapshotTable, model: StagingModel):
        self._spark = table.spark
        self._model = model
        self._table = MergeOnReadTable(table, [model.key], model.winners)
        # Manifest with a digest per processed raw partition. Unlisted ones are simply reprocessed.
        self._ledger = f"{table.path}/_days"

    def read(self) -> DataFrame:
        return self._table.read().drop(*LOAD_COLUMNS)

    def merge(self, raw_df: DataFrame) -> DataFrame:
        """Upsert raw rows and return their keys. Merges are idempotent and order-independent."""
        return self._table.upsert(self._model.best(raw_df)).select(self._model.key)

    def follow(self, raw: RawLayer) -> DataFrame:
        """Sync the table to match the model applied to the full raw table, and return it.

        Only partitions added or overwritten since the last call are parsed.
        """
        digests = self._digests(raw)
        manifest_entries = self._covered()
        unchanged_days = [
            day for day, digest in digests.items() if digest in manifest_entries
        ]
        if not unchanged_days:
            folders.write_lines(self._spark, self._ledger, [])
            self._table.replace(self._model.best(raw.read(self._model.entity)))
        elif not self._reflects(digests.values()):
            append_only = self._reflects(digests[day] for day in unchanged_days)
            self._catch_up(
                raw,
                unchanged_days,
                sorted(digests.keys() - unchanged_days),
                append_only,
            )
        folders.write_lines(self._spark, self._ledger, self._entries(digests.values()))
        return self.read()

    def peek(self, raw: RawLayer) -> DataFrame:
        """Return the same result as :meth:`follow` without writing anything."""
        if self._table.exists() and self._reflects(self._digests(raw).values()):
            return self.read()
        return self._model.latest(raw.read(self._model.entity))

    def _catch_up(
        self,
        raw: RawLayer,
        unchanged_days: Sequence[date],
        changed_days: Sequence[date],
        append_only: bool,
    ) -> None:
        """Merge ``changed_days`` and remove stale records stored outside ``unchanged_days``.

        A stale record may have superseded an older one; history is scanned only to restore those.
        A plain rerun needs no scan, as each stale record has a replacement at least as recent.
        """
        model, existing = self._model, self._table.read()
        is_unchanged = col("run_date").isin(unchanged_days)
        if append_only or existing.filter(~is_unchanged).isEmpty():
            self.merge(raw.read(model.entity, changed_days))
            return

        incoming = materialise(model.best(raw.read(model.entity, changed_days)))
        candidates = [existing.filter(is_unchanged), incoming]
        unreplaced_keys = materialise(
            self._without_successor(existing.filter(~is_unchanged), incoming)
        )
        if not unreplaced_keys.isEmpty():
            history = model.candidates(raw.read(model.entity, unchanged_days))
            candidates.append(
                skew_safe_join(history, unreplaced_keys, [model.key], "left_semi")
            )
        self._table.replace(model.winners(union_by_name(candidates)))

    def _without_successor(self, stale: DataFrame, incoming: DataFrame) -> DataFrame:
        key = self._model.key
        load_order = struct("loaded_at", "run_date")
        joined = stale.select(key, load_order.alias("old")).join(
            incoming.select(key, load_order.alias("new")), key, "left"
        )
        return joined.filter("new IS NULL OR new < old").select(key)

    def _reflects(self, digests: Iterable[str]) -> bool:
        """Check that the manifest lists exactly these digests and the current table version."""
        return self._covered() == set(self._entries(digests))

    def _entries(self, digests: Iterable[str]) -> list[str]:
        """Build the manifest lines. The trailing version detects a stale or partial manifest."""
        return [*digests, self._table.version()]

    def _covered(self) -> set[str]:
        return set(folders.read_lines(self._spark, self._ledger))

    def _digests(self, raw: RawLayer) -> dict[date, str]:
        """Hash each raw partition's file listing together with the model definition."""
        return {
            day: hashlib.sha256(
                repr((self._model.columns, day, files)).encode()
            ).hexdigest()
            for day, files in raw.day_versions(self._model.entity).items()
        }
