"""Export raw rows to a replayable archive and quarantine invalid rows."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame

from tracklake.functions import json_values
from tracklake.models.staging import parse_records
from tracklake.operators.frames import collect_distinct_periods
from tracklake.quality.audits import find_invalid_rows
from tracklake.records import Entity
from tracklake.sources.landing import LandingZone
from tracklake.sources.tables import SnapshotTable


def export(
    raw_df: DataFrame,
    entity: Entity,
    zone: LandingZone,
    empty_days: Iterable[date] = (),
) -> None:
    """Write deduplicated raw records to a landing zone, overwriting their date partitions."""
    # A row with an ID is always a JSON object, so only rows without one are reparsed to check.
    parse_expr = json_values.parse_keys("raw_data", [entity.id_field])
    is_object = f"{entity.id_field} IS NOT NULL OR {parse_expr} IS NOT NULL"
    records = (
        parse_records(raw_df, entity)
        .filter(is_object)
        .drop("raw_data", "loaded_at")
        .distinct()
    )
    # Rebalance so that small partitions get one file each and large ones are split across files.
    zone.write(entity, records.hint("rebalance", "run_date"), empty_days)


def export_all(raw_tables: Mapping[Entity, DataFrame], zone: LandingZone) -> None:
    """Export all tables so that every day can be reloaded, even if an entity has no rows for it."""
    days_by_entity = {
        entity: set(collect_distinct_periods(df)) for entity, df in raw_tables.items()
    }
    for entity, df in raw_tables.items():
        export(
            df,
            entity,
            zone,
            empty_days=set().union(*days_by_entity.values()) - days_by_entity[entity],
        )


def quarantine(
    raw_tables: Mapping[Entity, DataFrame], table: SnapshotTable
) -> DataFrame:
    """Overwrite ``table`` with the invalid raw rows, so a rerun drops rows that have been fixed."""
    return table.replace(find_invalid_rows(raw_tables))
