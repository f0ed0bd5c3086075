"""The raw layer: daily records stored as JSON text, in one table per entity."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tracklake.records import ENTITIES, RAW_SCHEMA, Entity
from tracklake.session import run_in_parallel
from tracklake.sources import folders
from tracklake.sources.catalog import Database
from tracklake.sources.tables import PartitionedTable


@dataclass(frozen=True)
class DailyLoad:
    """Replacement rows for whole daily partitions of one table, with a row count per day."""

    rows: DataFrame
    counts: Mapping[date, int]

    @property
    def empty_days(self) -> list[date]:
        return [day for day, count in self.counts.items() if count == 0]


@dataclass(frozen=True)
class RawLayer:
    """The three raw tables under ``root``, registered in the catalog if ``database`` is set."""

    spark: SparkSession
    root: str
    database: Database | None = None

    def read(self, entity: Entity, days: Iterable[date] | None = None) -> DataFrame:
        return self._table(entity).read(days)

    def tables(self) -> dict[Entity, DataFrame]:
        return {entity: self.read(entity) for entity in ENTITIES}

    def day_versions(self, entity: Entity) -> dict[date, str]:
        """Return a fingerprint per stored day, in date order, that changes on overwrite."""
        fingerprints = self._table(entity).fingerprints()
        return {
            date.fromisoformat(day): fingerprint
            for day, fingerprint in fingerprints.items()
        }

    def days(self, entity: Entity) -> list[date]:
        """Return the partition dates in order, including empty partitions."""
        return list(map(date.fromisoformat, self._table(entity).partitions()))

    def create(self, entities: Iterable[Entity] = ENTITIES) -> None:
        """Create any missing tables and register all stored partitions in the catalog."""
        for entity in entities:
            folders.create_folder(self.spark, self._table(entity).path)
            if self.database:
                self.database.list_partitions(entity.name, self._table(entity))

    def replace_days(self, loads: Mapping[Entity, DailyLoad]) -> None:
        """Overwrite only the daily partitions covered by ``loads``.

        The write is not atomic across tables; retry the call if it is interrupted.
        """

        def overwrite_partitions(entity: Entity) -> None:
            self._table(entity).replace(loads[entity].rows, loads[entity].empty_days)

        run_in_parallel(self.spark, overwrite_partitions, loads)
        self.create(loads)

    def restore(self, history: Mapping[Entity, DataFrame]) -> None:
        """Import existing raw rows, overwriting the daily partitions they cover."""
        # Rebalance by date, otherwise every task would write a file to every partition.
        rebalanced = {
            entity: df.hint("rebalance", "run_date") for entity, df in history.items()
        }
        self.replace_days(
            {entity: DailyLoad(df, {}) for entity, df in rebalanced.items()}
        )

    def _table(self, entity: Entity) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.root}/{entity.name}", RAW_SCHEMA)
