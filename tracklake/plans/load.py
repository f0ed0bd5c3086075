"""Load daily partitions into the raw layer from delivered files, a landing zone or an extraction.

Each day is validated before any write and then overwritten in all three tables, so reruns and
corrections never create duplicates.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, struct, to_json

from tracklake.operators.frames import derive, union_by_name, summarise
from tracklake.plans.extract import Extraction, between, extract
from tracklake.records import ENTITIES, Entity
from tracklake.scratch import checkpoint
from tracklake.sources import deliveries
from tracklake.sources.landing import LandingZone
from tracklake.sources.raw import DailyLoad, RawLayer

log = logging.getLogger(__name__)

Counts = Mapping[tuple[str, date], int]


@dataclass(frozen=True)
class LoadReport:
    """Loaded row counts per entity name and day, plus the date and reason of each rejection."""

    loaded: Counts
    refused: Sequence[tuple[date, str]]

    @property
    def failed_days(self) -> list[date]:
        """The days with at least one rejection and no successful load."""
        return sorted(
            {day for day, _ in self.refused} - {day for _, day in self.loaded}
        )


def _overwrite_days(
    raw: RawLayer,
    rows: Mapping[Entity, DataFrame],
    days: Sequence[date],
    counts: Counts,
    refused: Sequence[tuple[date, str]],
) -> LoadReport:
    for day, reason in refused:
        log.warning("refused %s: %s", day, reason)
    loaded_counts = {
        (e.name, day): counts.get((e.name, day), 0) for e in ENTITIES for day in days
    }
    raw.replace_days(
        {
            e: DailyLoad(rows[e], {day: loaded_counts[e.name, day] for day in days})
            for e in ENTITIES
            if days
        }
    )
    return LoadReport(loaded_counts, refused)


def _format_rejection_reason(delivery: Row) -> str:
    errors = f"{delivery.bad_files} bad files, missing: {delivery.missing_entities or 'nothing'}"
    return f"delivery {delivery.delivery} has {errors}"


def load_deliveries(
    raw: RawLayer, files: DataFrame, day: date | None = None
) -> LoadReport:
    """Load each day's latest loadable delivery of JSON array files; leave other days unchanged."""
    files = between(files, day, day)
    report = load_inspected(raw, files, checkpoint(deliveries.inspect_files(files)))
    if day and not report.loaded and not report.refused:
        log.warning("refused %s: nothing was delivered", day)
        return LoadReport({}, [(day, "nothing was delivered")])
    return report


def load_inspected(
    raw: RawLayer,
    files: DataFrame,
    inspected_files: DataFrame,
    days_to_clear: Iterable[date] = (),
) -> LoadReport:
    """Load files like :func:`load_deliveries`, using already materialised inspection results.

    A partition in ``days_to_clear`` is truncated if it has no loadable delivery.
    """
    audits = sorted(deliveries.audit_deliveries(inspected_files).collect())
    selected_by_day = {audit.run_date: audit for audit in audits if audit.chosen}
    rows = deliveries.flatten(files, inspected_files)
    return _overwrite_days(
        raw,
        rows={entity: rows.filter(col("entity") == entity.name) for entity in ENTITIES},
        days=sorted({*selected_by_day, *days_to_clear}),
        counts={
            (e.name, day): selected_by_day[day].by_entity[e.name]
            for e in ENTITIES
            for day in selected_by_day
        },
        refused=[
            (audit.run_date, _format_rejection_reason(audit))
            for audit in audits
            if not audit.loadable
        ],
    )


def capture_times(responses: DataFrame) -> DataFrame:
    """Return each day's latest fetch time as ``loaded_at``, which keeps reruns deterministic."""
    return summarise(responses, ["run_date"], loaded_at="max(fetched_at)")


def _with_load_times(rows: DataFrame, load_times: DataFrame | None) -> DataFrame:
    if load_times is None:
        return derive(rows, loaded_at="localtimestamp()")
    # Safe to broadcast: there is only one row per day.
    return rows.join(broadcast(load_times), "run_date")


def load_landed(
    raw: RawLayer,
    zone: LandingZone,
    day: date | None = None,
    load_times: DataFrame | None = None,
) -> LoadReport:
    """Load one or all landed days, timestamped with ``load_times`` or the current time."""
    landed_days = {entity: zone.days(entity) for entity in ENTITIES}
    requested_days = [day] if day else sorted(set().union(*landed_days.values()))
    lines = union_by_name(
        derive(zone.lines(e, requested_days), entity=f"'{e.name}'") for e in ENTITIES
    )
    line_counts_df = summarise(
        lines, ["entity", "run_date"], lines="count(*)", good="count(record)"
    )
    line_counts = line_counts_df.collect()
    rejections = [
        *(
            (d, f"no {e.name} landed")
            for d in requested_days
            for e in ENTITIES
            if d not in landed_days[e]
        ),
        *(
            (row.run_date, f"malformed {row.entity}")
            for row in line_counts
            if row.good < row.lines
        ),
    ]
    valid_days = sorted(
        set(requested_days) - {rejected_day for rejected_day, _ in rejections}
    )

    def build_raw_rows(entity: Entity) -> DataFrame:
        rows = derive(
            zone.lines(entity, valid_days), raw_data="value", ordinal="record.ordinal"
        )
        return _with_load_times(rows, load_times)

    return _overwrite_days(
        raw,
        rows={entity: build_raw_rows(entity) for entity in ENTITIES},
        days=valid_days,
        counts={(row.entity, row.run_date): row.lines for row in line_counts},
        refused=sorted(rejections),
    )


def load_folder(raw: RawLayer, folder: str, day: date | None = None) -> LoadReport:
    """Load a folder that is either a landing zone or holds ``<entity>/<day>/*.json`` arrays."""
    zone = LandingZone(raw.spark, folder)
    if any(zone.days(entity) for entity in ENTITIES):
        return load_landed(raw, zone, day)
    return load_deliveries(
        raw, deliveries.read_delivery_files(raw.spark, folder, day), day
    )


def load_responses(raw: RawLayer, responses: DataFrame) -> Extraction:
    """Extract and load the records of all providers, bypassing the landing zone.

    Providers are loaded together because a load overwrites the whole date partition. Loaded
    separately, each would overwrite the previous provider's rows.
    """
    extraction = extract(responses)
    # There is only one row per day and provider, so aggregate in a single task to avoid a shuffle.
    load_times = capture_times(extraction.captures.coalesce(1))

    def to_raw_load(entity: Entity, load: DailyLoad) -> DailyLoad:
        raw_json = to_json(struct(*entity.fields), {"ignoreNullFields": "false"})
        return DailyLoad(
            _with_load_times(load.rows.withColumn("raw_data", raw_json), load_times),
            load.counts,
        )

    raw.replace_days(
        {
            entity: to_raw_load(entity, load)
            for entity, load in extraction.records.items()
        }
    )
    return extraction
