"""Archive superseded raw rows so that staging no longer reads the full history.

Old rows are deduplicated as in staging, and the row selected for each key stays in the raw table.
Archiving therefore never changes staging output, even if newer partitions are modified later.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tracklake.models.staging import STAGING_MODELS, StagingModel
from tracklake.operators.frames import (
    derive,
    literal_rows,
    collect_distinct_periods,
    union_by_name,
    summarise,
)
from tracklake.operators.joins import skew_safe_join
from tracklake.records import RAW_SCHEMA, Entity
from tracklake.session import run_in_parallel
from tracklake.sources.raw import DailyLoad, RawLayer
from tracklake.sources.tables import PartitionedSnapshotTable, SnapshotTable

_ROW_POSITION_COLUMNS = ["run_date", "ordinal"]


def _exclude_rows(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join raw rows against ``excluded_df``, preserving duplicates of unmatched rows."""
    join_keys = [*_ROW_POSITION_COLUMNS, "loaded_at", "digest"]
    hashed_dfs = [
        derive(side, digest="coalesce(md5(raw_data), '')") for side in (df, excluded_df)
    ]
    return skew_safe_join(*hashed_dfs, join_keys, "left_anti").select(df.columns)


@dataclass(frozen=True)
class RawArchive:
    """Archive tables for a raw layer, stored under ``folder``."""

    raw: RawLayer
    folder: str

    def read(self, entity: Entity) -> DataFrame:
        table = self._table(entity)
        return (
            table.read()
            if table.exists()
            else literal_rows(self.raw.spark, [], RAW_SCHEMA)
        )

    def take_in(self, retention_days: int) -> None:
        """Archive superseded rows at least ``retention_days`` days older than the latest run date.

        The old rows are first written to a plan table. If any step is interrupted, the next call
        resumes that plan, so no row is lost or duplicated.
        """
        spark = self.raw.spark
        run_in_parallel(spark, self._resume, [model.entity for model in STAGING_MODELS])
        if (
            latest_date := union_by_name(self.raw.tables().values())
            .select(F.max("run_date"))
            .first()[0]
        ):
            cutoff_date = latest_date - timedelta(days=retention_days)
            run_in_parallel(
                spark, lambda model: self._move(model, cutoff_date), STAGING_MODELS
            )

    def census(self) -> DataFrame:
        """Count the ``copies`` of each stored row per ``place`` (raw or archive)."""
        combined = union_by_name(
            derive(
                store.read(model.entity),
                entity=f"'{model.entity.name}'",
                place=f"'{location}'",
            )
            for model in STAGING_MODELS
            for location, store in (("raw", self.raw), ("archive", self))
        )
        return summarise(
            combined,
            ["entity", *_ROW_POSITION_COLUMNS, "loaded_at", "place"],
            copies="count(*)",
        )

    def _move(self, model: StagingModel, cutoff_date: date) -> None:
        entity = model.entity
        old_rows = self.raw.read(
            entity, [day for day in self.raw.days(entity) if day <= cutoff_date]
        )
        retained = (
            model.only()
            .best(old_rows)
            .selectExpr(*_ROW_POSITION_COLUMNS, "true AS stays")
        )
        flagged = skew_safe_join(old_rows, retained, _ROW_POSITION_COLUMNS).selectExpr(
            *old_rows.columns, "stays IS TRUE AS stays"
        )
        self._carry_out(entity, self._plan(entity).replace(flagged, "planned"))

    def _resume(self, entity: Entity) -> None:
        if self._plan(entity).labels()[-1:] == ["planned"]:
            plan = self._plan(entity).read()
            # Skip partitions reloaded since the interruption so that their new rows are preserved.
            reloaded_days = collect_distinct_periods(
                _exclude_rows(
                    self.raw.read(entity, collect_distinct_periods(plan)), plan
                )
            )
            self._carry_out(entity, plan.filter(~col("run_date").isin(reloaded_days)))

    def _carry_out(self, entity: Entity, plan: DataFrame) -> None:
        daily_counts = summarise(
            plan, ["run_date"], staying="count_if(stays)", rows="count(*)"
        )
        retained_counts = dict(
            daily_counts.filter("staying < rows")
            .select("run_date", "staying")
            .collect()
        )
        if retained_counts:
            table = self._table(entity)
            to_archive = plan.filter("NOT stays").drop("stays")
            if table.exists():
                existing = table.read(retained_counts.__contains__)
                to_archive = union_by_name(
                    [existing, _exclude_rows(to_archive, existing)]
                )
            table.replace(to_archive, only=retained_counts.__contains__)
            retained = plan.filter("stays").filter(
                col("run_date").isin(list(retained_counts))
            )
            self.raw.replace_days(
                {
                    entity: DailyLoad(
                        retained.hint("rebalance", "run_date"), retained_counts
                    )
                }
            )
        self._plan(entity).replace(plan.limit(0), "done")

    def _table(self, entity: Entity) -> PartitionedSnapshotTable:
        return PartitionedSnapshotTable(self.raw.spark, f"{self.folder}/{entity.name}")

    def _plan(self, entity: Entity) -> SnapshotTable:
        return SnapshotTable(
            self.raw.spark, f"{self.folder}/plans/{entity.name}", copies=2
        )
