"""Shared helpers for normalising provider data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tracklake.operators.frames import derive, union_by_name
from tracklake.operators.ranking import first_per_key
from tracklake.records import Entity

NO_GENRES = "cast(array() AS array<string>)"


def to_records(
    rows: DataFrame, entity: Entity, source: str, /, **fields: str
) -> DataFrame:
    """Project rows onto the ``entity`` schema using SQL expressions; omitted fields are null.

    The output retains ``run_date`` and the ``arrival`` sort key, which defines record order.
    """
    field_exprs = {**fields, "source": f"'{source}'", "ingested_at": "run_date"}
    columns = [
        f"cast({field_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in entity.fields.items()
    ]
    return rows.selectExpr("run_date", "arrival", *columns)


def first_seen(records: DataFrame, entity: Entity) -> DataFrame:
    """Deduplicate records by run date and entity id, keeping the earliest arrival."""
    return first_per_key(records, ["run_date", entity.id_field], ["arrival"])


def union_in_order(record_sets: Iterable[DataFrame]) -> DataFrame:
    """Union the record sets, prefixing ``arrival`` with each set's index to keep input order."""
    return union_by_name(
        derive(records, arrival=f"array_prepend(arrival, {index}L)")
        for index, records in enumerate(record_sets)
    )
