"""Extract daily tracks, artists and audio features from captured API responses."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tracklake.operators.frames import literal_rows, union_by_name, summarise
from tracklake.operators.numbering import add_row_number
from tracklake.providers.common import union_in_order
from tracklake.providers.endpoints import get_track_feeds
from tracklake.providers.registry import Provider, get_provider
from tracklake.providers.responses import settle
from tracklake.records import (
    ARTISTS,
    AUDIO_FEATURES,
    ENTITIES,
    PROVIDERS,
    TRACKS,
    Entity,
)
from tracklake.scratch import Workspace, checkpoint
from tracklake.session import run_in_parallel
from tracklake.sources.landing import LandingZone
from tracklake.sources.raw import DailyLoad

log = logging.getLogger(__name__)


@dataclass(frozen=True, order=True)
class DayReport:
    """Extraction summary for one provider and day. Entity counts are 0 unless ``landed``."""

    run_date: date
    source: str
    unique_tracks: int
    landed: bool
    tracks: int
    artists: int
    audio_features: int


@dataclass(frozen=True)
class Extraction:
    """The records of all accepted days, with ordinals, and a report for every captured day.

    ``captures`` holds the latest ``fetched_at`` per ``run_date`` and ``provider`` in the responses.
    """

    records: Mapping[Entity, DailyLoad]
    days: Sequence[DayReport]
    captures: DataFrame

    @property
    def refused(self) -> list[DayReport]:
        return [report for report in self.days if not report.landed]

    def report(self) -> DataFrame:
        return literal_rows(
            self.records[TRACKS].rows.sparkSession,
            map(asdict, self.days),
            "run_date date, source string, unique_tracks bigint, landed boolean, "
            "tracks bigint, artists bigint, audio_features bigint",
        )

    def land(self, zone: LandingZone) -> None:
        """Overwrite the landing partitions of accepted days, leaving rejected days unchanged."""

        def write_entity(entity: Entity) -> None:
            zone.write(
                entity, self.records[entity].rows, self.records[entity].empty_days
            )

        if any(report.landed for report in self.days):
            run_in_parallel(zone.spark, write_entity, ENTITIES)


class _ProviderRun:
    """One provider's checkpointed tracks and the completeness result for each captured day."""

    def __init__(self, provider: Provider, pages: DataFrame, captures: DataFrame):
        self._provider = provider
        self._pages = pages
        self._tracks = checkpoint(provider.tracks(pages))
        days = captures.filter(col("provider") == provider.NAME).select("run_date")
        summary_inputs = [
            days,
            self._tracks.select("run_date", "track_id"),
            provider.complete_days(pages, self._tracks, days).selectExpr(
                "run_date", "true AS fit"
            ),
        ]
        self.verdicts = summarise(
            union_by_name(summary_inputs),
            ["run_date"],
            unique_tracks="count(track_id)",
            landed="count(fit) > 0",
        ).collect()

    def accepted_records(self, entity: Entity) -> DataFrame:
        derive_from_tracks = {
            TRACKS: lambda _, tracks: tracks,
            ARTISTS: self._provider.artists,
            AUDIO_FEATURES: self._provider.audio_features,
        }[entity]
        is_accepted = col("run_date").isin(
            [result.run_date for result in self.verdicts if result.landed]
        )
        return derive_from_tracks(self._pages, self._tracks).filter(is_accepted)


def between(df: DataFrame, start_date: date | None, end_date: date | None) -> DataFrame:
    """Filter to an inclusive ``run_date`` range. A ``None`` bound leaves that end open."""
    if start_date:
        df = df.filter(col("run_date") >= start_date)
    if end_date:
        df = df.filter(col("run_date") <= end_date)
    return df


def _prepare_shared_responses(
    responses: DataFrame, providers: Sequence[Provider], folder: str
) -> DataFrame:
    """Return the responses for ``providers``, materialised once if they have multiple consumers."""
    feeds = [
        endpoint
        for provider in providers
        for endpoint in get_track_feeds(provider.NAME)
    ]
    lookups = [endpoint for provider in providers for endpoint in provider.LOOKUPS]
    if len(providers) > 1 or lookups:
        return settle(responses, [*feeds, *lookups], folder)
    return responses


def extract(
    responses: DataFrame, provider_names: Sequence[str] = PROVIDERS
) -> Extraction:
    """Extract every captured day. Within a day, ordinals follow the order of ``provider_names``.

    If a provider's responses for a day are incomplete, the day is rejected for that provider only.
    """
    spark = responses.sparkSession
    providers = [get_provider(name) for name in provider_names]
    last_fetches = summarise(
        responses, ["run_date", "provider"], fetched_at="max(fetched_at)"
    )
    captures = checkpoint(last_fetches)
    # Adding row numbers materialises the records, so they stay readable after workspace cleanup.
    with Workspace(spark) as workspace:
        pages = _prepare_shared_responses(responses, providers, workspace.new_folder())
        runs = run_in_parallel(
            spark, lambda provider: _ProviderRun(provider, pages, captures), providers
        )

        def build_numbered_records(entity: Entity) -> DataFrame:
            records = union_in_order(
                run.accepted_records(entity) for run in runs.values()
            )
            return add_row_number(records, ["run_date"], ["arrival"], "ordinal").drop(
                "arrival"
            )

        records = run_in_parallel(spark, build_numbered_records, ENTITIES)
    reports = _build_day_reports(runs, records)
    for report in reports:
        if not report.landed:
            log.warning(
                "refused %s for %s: its answers are incomplete",
                report.run_date,
                report.source,
            )
    loads = {
        entity: DailyLoad(records[entity], _totals(reports, entity))
        for entity in ENTITIES
    }
    return Extraction(loads, reports, captures)


def extract_to_folder(
    responses: DataFrame, provider: str, folder: str, day: date | None = None
) -> Extraction:
    """Extract one provider's records to a landing zone, for one day or all captured days."""
    extraction = extract(between(responses, day, day), [provider])
    extraction.land(LandingZone(responses.sparkSession, folder))
    return extraction


def _build_day_reports(
    runs: Mapping[Provider, _ProviderRun], records: Mapping[Entity, DataFrame]
) -> list[DayReport]:
    tagged = union_by_name(
        df.select("run_date", "source", lit(entity.name).alias("entity"))
        for entity, df in records.items()
    )
    counts = {
        tuple(key): n for *key, n in tagged.groupBy(tagged.columns).count().collect()
    }
    entity_names = [entity.name for entity in records]
    return sorted(
        DayReport(
            source=provider.NAME,
            **result.asDict(),
            **{
                name: counts.get((result.run_date, provider.NAME, name), 0)
                for name in entity_names
            },
        )
        for provider, run in runs.items()
        for result in run.verdicts
    )


def _totals(reports: Sequence[DayReport], entity: Entity) -> dict[date, int]:
    totals = {report.run_date: 0 for report in reports if report.landed}
    for report in reports:
        if report.landed:
            totals[report.run_date] += getattr(report, entity.name)
    return totals
