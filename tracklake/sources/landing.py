"""Landing zone for extracted records, stored as JSON Lines partitioned by entity and run date.

``<root>/<entity>/run_date=<day>/part-*.json`` holds one record per line, with explicit null fields
and an ``ordinal`` that preserves record order. Unlike a single large JSON array, these files can be
written and read in parallel.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tracklake.functions import json_values
from tracklake.operators.frames import derive
from tracklake.records import Entity
from tracklake.sources.tables import PartitionedTable


def _build_record_schema(entity: Entity) -> str:
    fields = {"ordinal": "bigint", **entity.fields}
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


@dataclass(frozen=True)
class LandingZone:
    spark: SparkSession
    root: str

    def write(
        self, entity: Entity, records_df: DataFrame, empty_dates: Iterable[date] = ()
    ) -> None:
        """Overwrite the partitions in ``records_df`` and write empty ones for ``empty_dates``."""
        self._folders(entity).replace(records_df, empty_dates)

    def days(self, entity: Entity) -> set[date]:
        return {date.fromisoformat(day) for day in self._folders(entity).partitions()}

    def lines(
        self, entity: Entity, run_dates: Iterable[date] | None = None
    ) -> DataFrame:
        """Parse each line into a typed ``record`` struct, which is null if the line is malformed."""
        text_table = replace(
            self._folders(entity),
            file_format="text",
            schema="value string, run_date date",
        )
        parse_sql = json_values.parse(
            "value", f"struct<{_build_record_schema(entity)}>"
        )
        lines_df = text_table.read(run_dates).selectExpr(
            "*", json_values.once(parse_sql, "record")
        )
        return derive(
            lines_df, record="CASE WHEN record.ordinal IS NOT NULL THEN record END"
        )

    def read(
        self, entity: Entity, run_dates: Iterable[date] | None = None
    ) -> DataFrame:
        """Read the entity's records. A malformed line fails the read instead of being skipped."""
        error_sql = (
            f"raise_error(concat('malformed {entity.name} record on ', run_date))"
        )
        validated_df = self.lines(entity, run_dates).filter(
            f"if(record IS NULL, {error_sql}, true)"
        )
        return validated_df.select("run_date", "record.*")

    def _folders(self, entity: Entity) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            f"{self.root}/{entity.name}",
            f"{_build_record_schema(entity)}, run_date date",
            file_format="json",
            options={"ignoreNullFields": "false"},
        )
