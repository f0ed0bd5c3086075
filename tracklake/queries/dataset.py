"""Models built from a directory of input tables, and scratch storage for queries that write."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame

from tracklake.models import dimension
from tracklake.models.staging import STG_ARTISTS, StagingModel
from tracklake.plans.extract import between
from tracklake.plans.incremental import dimension_table
from tracklake.plans.warehouse import Layers, Warehouse
from tracklake.scratch import new_folder
from tracklake.sources.inputs import InputTables
from tracklake.sources.raw import RawLayer
from tracklake.sources.tables import PartitionedSnapshotTable, SnapshotTable


class Dataset(InputTables):
    """Input tables and their derived models, exposed as lazy DataFrames."""

    def candidates(self, model: StagingModel) -> DataFrame:
        return model.candidates(self.raw(model.entity))

    def latest(self, model: StagingModel) -> DataFrame:
        return model.latest(self.raw(model.entity))

    def daily(self, model: StagingModel) -> DataFrame:
        return model.daily(self.raw(model.entity))

    def newest(self, model: StagingModel) -> DataFrame:
        return model.newest(self.raw(model.entity))

    def first_dimension(self) -> DataFrame:
        return dimension.build_snapshot(self.latest(STG_ARTISTS))

    def artist_history(self) -> DataFrame:
        return dimension.build_history(self.daily(STG_ARTISTS))

    def scratch_table(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, new_folder(self.spark, name))

    def scratch_dimension(self) -> PartitionedSnapshotTable:
        return dimension_table(self.spark, new_folder(self.spark, "dimension"))

    def scratch_raw_layer(self) -> RawLayer:
        """Create a writable copy of the raw tables."""
        layer = RawLayer(self.spark, new_folder(self.spark, "raw"))
        layer.restore(self.raw_tables())
        return layer

    @contextmanager
    def scratch_warehouse(self, last_day: date | None = None) -> Iterator[Warehouse]:
        """Yield a warehouse with raw rows up to ``last_day``. Only its files persist on exit."""
        history = {
            entity: between(df, None, last_day)
            for entity, df in self.raw_tables().items()
        }
        suffix = uuid.uuid4().hex
        layers = Layers(*(f"{layer}_{suffix}" for layer in astuple(Layers())))
        try:
            warehouse = Warehouse(
                self.spark, new_folder(self.spark, "warehouse"), layers
            )
            warehouse.raw.restore(history)
            yield warehouse
        finally:
            for database in astuple(layers):
                self.spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
