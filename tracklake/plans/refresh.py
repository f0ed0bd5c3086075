"""End-to-end pipelines, from captured responses to tested marts.

Every step overwrites its output, so an interrupted pipeline can be recovered by rerunning it.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row

from tracklake.plans.extract import Extraction, between, extract_to_folder
from tracklake.plans.load import capture_times, load_landed, load_responses
from tracklake.plans.warehouse import MART, Warehouse
from tracklake.providers.registry import DEFAULT_PROVIDER, get_provider
from tracklake.quality import rules
from tracklake.quality.suite import RULES
from tracklake.records import Entity
from tracklake.session import step
from tracklake.sources.raw import DailyLoad

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """A pipeline run's extraction, its mart (if built) and any failed data quality rules."""

    extraction: Extraction
    mart: DataFrame | None = None
    failed_rules: Sequence[Row] = ()


def daily_refresh(
    warehouse: Warehouse,
    responses: DataFrame,
    provider: str = DEFAULT_PROVIDER,
    day: date | None = None,
    suite: Sequence[rules.Rule] = RULES,
) -> RefreshResult:
    """Extract, land and load one day (default: latest) for one provider, then build and test.

    If the day is rejected or was never captured, the pipeline stops before writing anything.
    """
    provider = get_provider(provider).NAME
    day = day or responses.selectExpr("max(run_date)").first()[0]
    with step(warehouse.spark, f"extract {provider} for {day}"):
        extraction = extract_to_folder(responses, provider, warehouse.landing.root, day)
    if not any(report.landed for report in extraction.days):
        return RefreshResult(extraction)
    load_times = capture_times(between(responses, day, day))
    with step(warehouse.spark, f"load {day}"):
        load_report = load_landed(warehouse.raw, warehouse.landing, day, load_times)
    if load_report.refused:
        raise RuntimeError(
            f"the files just landed cannot be loaded: {load_report.refused}"
        )
    return _build_and_test(warehouse, extraction, suite, rebuild_history=False)


def backfill(
    warehouse: Warehouse,
    responses: DataFrame,
    first: date | None = None,
    last: date | None = None,
    suite: Sequence[rules.Rule] = RULES,
) -> RefreshResult:
    """Backfill a range of captured days (default: all) for all providers at once."""
    with step(warehouse.spark, "extract and load all providers"):
        extraction = load_responses(warehouse.raw, between(responses, first, last))
    return _build_and_test(warehouse, extraction, suite, rebuild_history=True)


def add_day(
    warehouse: Warehouse, raw_tables: Mapping[Entity, DataFrame], day: date
) -> None:
    """Overwrite one day with its unmodified rows from ``raw_tables``, then rebuild the models.

    Only that day is parsed, and unaffected dimension partitions are not rewritten.
    """

    def build_daily_load(df: DataFrame) -> DailyLoad:
        day_df = between(df, day, day)
        # A partition with rows is overwritten implicitly; only an empty one must be listed.
        return DailyLoad(day_df, {} if day_df.select("run_date").take(1) else {day: 0})

    with step(warehouse.spark, f"load {day}"):
        warehouse.raw.replace_days(
            {entity: build_daily_load(df) for entity, df in raw_tables.items()}
        )
    with step(warehouse.spark, "build the models"):
        warehouse.build_staging()
        warehouse.build_marts()


def _build_and_test(
    warehouse: Warehouse,
    extraction: Extraction,
    suite: Sequence[rules.Rule],
    rebuild_history: bool,
) -> RefreshResult:
    with step(warehouse.spark, "build the models"):
        warehouse.build_staging()
        models = warehouse.build_marts(rebuild_history)
    with step(warehouse.spark, "test the models"):
        failures = rules.failed_rules(rules.report(models, suite))
    if failures:
        log.warning(rules.format_failures(failures))
    return RefreshResult(extraction, models[MART], failures)
