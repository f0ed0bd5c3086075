"""Reports on provider API health and on record counts after validation and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tracklake.functions.json_values import as_integer, at, once
from tracklake.operators.frames import derive, summarise
from tracklake.providers import deezer
from tracklake.providers.endpoints import (
    DEEZER_CHART,
    DEEZER_SEARCH,
    ENDPOINTS,
    LASTFM_CHART,
)
from tracklake.providers.registry import feed_items_with_track_id
from tracklake.providers.responses import (
    ATTEMPT_KEY,
    ORIGIN_COLUMNS,
    PAGE_KEY,
    final_attempts,
    item_name,
    items,
    with_outcome,
)
from tracklake.records import PROVIDERS

_PROVIDER_DAY = ["run_date", "provider"]
_PROBE_ENDPOINTS = (LASTFM_CHART, DEEZER_CHART, DEEZER_SEARCH)
_ATTEMPT_COUNTS = {
    "attempts": "count(*)",
    "failures": "count_if(outcome != 'usable')",
    "rate_limited": "count_if(outcome = 'rate_limited')",
}


def _join_to_captured_days(
    responses: DataFrame, providers: set[str], metrics: DataFrame
) -> DataFrame:
    days = (
        responses.filter(col("provider").isin(providers))
        .select(_PROVIDER_DAY)
        .distinct()
    )
    return days.join(metrics, _PROVIDER_DAY, "left")


def extraction_funnel(responses: DataFrame) -> DataFrame:
    """Count raw, valid and unique tracks per day and provider."""
    counts = summarise(
        feed_items_with_track_id(responses),
        _PROVIDER_DAY,
        raw_count="count(*)",
        valid_count="count(track_id)",
        unique_count="count(DISTINCT track_id)",
    )
    return derive(
        _join_to_captured_days(responses, set(PROVIDERS), counts).fillna(0),
        below_minimum=f"provider = '{deezer.NAME}' AND unique_count < {deezer.MIN_TRACKS_PER_DAY}",
    )


def feed_yield(responses: DataFrame) -> DataFrame:
    """Count valid, first-seen and exclusive tracks per day and endpoint.

    A feed with few ``exclusive_tracks`` uses up the rate limit and adds little to the catalogue.
    """
    feed_tracks = summarise(
        feed_items_with_track_id(responses).filter("track_id IS NOT NULL"),
        [*ORIGIN_COLUMNS, "track_id"],
        copies="count(*)",
        arrival="min(arrival)",
    )
    # After aggregation, each track has at most one row per endpoint.
    window = "OVER (PARTITION BY run_date, provider, track_id)"
    track_overlap = derive(
        feed_tracks,
        is_first=f"arrival = min(arrival) {window}",
        feeds=f"count(*) {window}",
    )
    return summarise(
        track_overlap,
        ORIGIN_COLUMNS,
        valid_items="sum(copies)",
        tracks="count(*)",
        first_tracks="count_if(is_first)",
        exclusive_tracks="count_if(feeds = 1)",
    )


def detect_outages(responses: DataFrame) -> DataFrame:
    """Find periods of consecutive minutes in which at least half of a provider's attempts failed.

    Attempts are pre-aggregated, so each provider's task sorts at most one row per minute.
    """
    attempts = with_outcome(responses).select(
        *ATTEMPT_KEY, "provider", "outcome", "fetched_at"
    )
    alert_minutes = attempt_counts(attempts.distinct(), "1 minute").filter("alert")
    outages = summarise(
        derive(alert_minutes, outage="session_window(interval_start, '1 minute')"),
        ["provider", "outage"],
        **{name: f"sum({name})" for name in _ATTEMPT_COUNTS},
    )
    return outages.selectExpr(
        "provider",
        "outage.start AS started_at",
        "outage.end AS ended_at",
        *_ATTEMPT_COUNTS,
    )


def attempt_counts(attempts: DataFrame, interval: str) -> DataFrame:
    """Count attempts per provider and interval, setting ``alert`` if at least half failed.

    ``attempts`` must already be deduplicated and have an ``outcome`` column.
    """
    windowed = derive(
        attempts, interval_start=f"window(fetched_at, '{interval}').start"
    )
    counts = summarise(windowed, ["provider", "interval_start"], **_ATTEMPT_COUNTS)
    return derive(counts, alert="2 * failures >= attempts")


def endpoint_health(responses: DataFrame) -> DataFrame:
    """Report retries, rate limits, failed and empty pages, and item counts per day and endpoint."""
    attempts = with_outcome(responses).selectExpr(
        *ATTEMPT_KEY,
        *ORIGIN_COLUMNS,
        "outcome = 'usable' AS usable",
        "outcome = 'rate_limited' AS limited",
        f"coalesce(array_size({items(ENDPOINTS)}), 0) AS items",
    )
    page_stats = summarise(
        attempts.distinct(),
        [*PAGE_KEY, *ORIGIN_COLUMNS],
        attempts="count(*)",
        rate_limited="count_if(limited)",
        failures="count_if(NOT usable)",
        last_attempt="max(attempt)",
        usable="max_by(usable, attempt)",
        items="max_by(items, attempt)",
    )
    # A page has more than one row here only if its retries were logged under another run date.
    window = f"OVER (PARTITION BY {', '.join(PAGE_KEY)})"
    pages = derive(
        page_stats,
        final=f"last_attempt = max(last_attempt) {window}",
        retried=f"sum(failures) {window} > 0",
    )
    health = summarise(
        pages,
        ORIGIN_COLUMNS,
        requests="count(DISTINCT request_id)",
        attempts="sum(attempts)",
        rate_limited="sum(rate_limited)",
        pages="count_if(final)",
        failed_pages="count_if(final AND NOT usable)",
        recovered_pages="count_if(final AND usable AND retried)",
        empty_pages="count_if(final AND usable AND items = 0)",
        item_count="sum(if(final AND usable, items, 0))",
    )
    return derive(health, healthy="item_count > 0")


def _extract_probe_results(attempts: DataFrame) -> DataFrame:
    usable_items = f"CASE WHEN outcome = 'usable' THEN {items(_PROBE_ENDPOINTS)} END"
    with_items = with_outcome(attempts).selectExpr("*", once(usable_items, "items"))
    return with_items.selectExpr(
        *ATTEMPT_KEY,
        *ORIGIN_COLUMNS,
        "outcome",
        f"NOT {DEEZER_SEARCH.matches} AS chart",
        "array(feed_rank, request_id, page) AS place",
        "array_size(items) AS items",
        f"{item_name('get(items, 0).item')} AS first_title",
        f"{as_integer(at('document', '$.total'))} AS total",
    )


def diagnose(responses: DataFrame) -> DataFrame:
    """Report, per day and provider, whether the chart works, only search works, or neither does.

    The verdict is based on item counts, since providers still return HTTP 200 to blocked clients.
    """
    metrics = summarise(
        derive(
            final_attempts(responses, _PROBE_ENDPOINTS, _extract_probe_results),
            usable="outcome = 'usable'",
        ),
        _PROVIDER_DAY,
        chart_ok="bool_or(chart AND usable)",
        chart_count="sum(items) FILTER (WHERE chart)",
        sample_title="min_by(first_title, place) FILTER (WHERE chart AND items > 0)",
        chart_error="min_by(outcome, place) FILTER (WHERE chart AND NOT usable)",
        search_ok="bool_or(NOT chart AND usable)",
        search_count="sum(items) FILTER (WHERE NOT chart)",
        search_total="max(total) FILTER (WHERE NOT chart AND usable)",
    )
    probed_providers = {endpoint.provider for endpoint in _PROBE_ENDPOINTS}
    defaults = {
        "chart_ok": False,
        "chart_count": 0,
        "search_ok": False,
        "search_count": 0,
    }
    return derive(
        _join_to_captured_days(responses, probed_providers, metrics).fillna(defaults),
        verdict="CASE WHEN chart_count > 0 THEN 'chart_works' "
        "WHEN search_count > 0 THEN 'search_only' ELSE 'unreachable' END",
    )
