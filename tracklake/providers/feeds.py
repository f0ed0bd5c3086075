"""Assemble each request's pages into a feed, applying its endpoint's pagination rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tracklake.functions.json_values import as_text, at, once
from tracklake.operators.frames import derive, summarise
from tracklake.operators.joins import skew_safe_join
from tracklake.operators.numbering import add_row_number
from tracklake.operators.ranking import first_per_key, over, top_per_group
from tracklake.providers.endpoints import PAGED, TRACK_FEEDS, Endpoint, case_by_endpoint
from tracklake.providers.responses import (
    ORIGIN_COLUMNS,
    entries,
    explode_items,
    final_attempts,
    item_id,
    item_name,
    items,
    with_outcome,
)
from tracklake.scratch import materialise

REQUEST_KEY = (*ORIGIN_COLUMNS, "request_id")


def _stop_condition(endpoint: Endpoint) -> str:
    next_link = as_text(at("document", endpoint.paging.next_path))
    return f"coalesce({next_link}, '') = '' OR {endpoint.paging.stops_when}"


def _parse_pages(responses: DataFrame, endpoints: Sequence[Endpoint]) -> DataFrame:
    """Parse each page's final attempt once and materialise it with its pagination metadata."""
    paged_endpoints = [endpoint for endpoint in endpoints if endpoint.paging]
    parsed = with_outcome(final_attempts(responses, endpoints))
    with_entries = parsed.selectExpr("*", once(entries(endpoints), "entries"))
    pages = derive(with_entries, entry_count="array_size(entries)").selectExpr(
        *REQUEST_KEY,
        "page",
        "request_arg",
        "feed_rank",
        "entries",
        "coalesce(entry_count, 0) AS entry_count",
        "outcome != 'usable' AS failed",
        f"{case_by_endpoint(paged_endpoints, _stop_condition, 'false')} AS stops",
    )
    return materialise(pages)


def _find_last_pages(pages: DataFrame, endpoints: Sequence[Endpoint]) -> DataFrame:
    """Return each request's ``last_page`` (null if it never stops) and whether it ``failed`` there.

    If the last page is truncated to ``max_entries``, ``room`` is how many of its entries to keep.

    Only pages that stop the request or count towards its entry limit affect the result, so the
    last page is among the first ``max_entries`` of them. This bounds the running sum's window.
    """
    capped = [
        endpoint
        for endpoint in endpoints
        if endpoint.paging and endpoint.paging.max_entries
    ]
    truncating = [endpoint for endpoint in capped if endpoint.paging.cut_to_max]

    def get_entry_limit(endpoint: Endpoint) -> int:
        return endpoint.paging.max_entries

    flagged_pages = derive(
        derive(
            pages,
            max_entries=case_by_endpoint(capped, get_entry_limit, "cast(NULL AS int)"),
        ),
        matters="(failed OR stops OR (max_entries IS NOT NULL AND entry_count > 0)) IS TRUE",
    )
    max_pages = max(map(get_entry_limit, capped), default=1)
    candidates = top_per_group(
        flagged_pages, REQUEST_KEY, ["matters DESC", "page"], max_pages, "place"
    )
    with_last_page = derive(
        derive(candidates, collected=f"sum(entry_count) {over(REQUEST_KEY, ['page'])}"),
        last_page="CASE WHEN failed OR stops OR collected >= max_entries THEN page END",
    )
    remaining = "CASE WHEN collected > max_entries THEN max_entries - collected + entry_count END"
    entries_to_keep = case_by_endpoint(truncating, lambda _: remaining)
    return first_per_key(
        with_last_page, REQUEST_KEY, ["last_page NULLS LAST"]
    ).selectExpr(
        *REQUEST_KEY, "last_page", "failed", f"cast({entries_to_keep} AS int) AS room"
    )


def _apply_paging_limits(
    responses: DataFrame, endpoints: Sequence[Endpoint]
) -> DataFrame:
    """Keep each request's pages through ``last_page``. Large requests are split across tasks."""
    pages = _parse_pages(responses, endpoints)
    joined = skew_safe_join(
        pages.drop("failed"), _find_last_pages(pages, endpoints), REQUEST_KEY, "inner"
    )
    return joined.filter("last_page IS NULL OR page <= last_page")


def _items_within_limit(endpoints: Sequence[Endpoint]) -> str:
    within_limit = (
        "(_entry, _index) -> room IS NULL OR page < last_page OR _index < room"
    )
    return items(endpoints, f"filter(entries, {within_limit})")


def feed_items(
    responses: DataFrame, endpoints: Sequence[Endpoint] = TRACK_FEEDS
) -> DataFrame:
    """Return one row per feed item, excluding requests that failed on any page read."""
    pages = _apply_paging_limits(responses, endpoints).filter("NOT failed")
    return explode_items(pages, _items_within_limit(endpoints))


def request_summary(
    responses: DataFrame, endpoints: Sequence[Endpoint] = PAGED
) -> DataFrame:
    """Return one row per request with its pages read, retained item count and failure flag."""
    item_count = (
        f"CASE WHEN NOT failed THEN array_size({_items_within_limit(endpoints)}) END"
    )
    return summarise(
        derive(_apply_paging_limits(responses, endpoints), kept=item_count),
        REQUEST_KEY,
        pages_read="count(*)",
        item_count="coalesce(sum(kept), 0)",
        failed="bool_or(failed)",
    )


def arrival_log(responses: DataFrame) -> DataFrame:
    """Return each feed item's id and name, numbered in arrival order per day and provider."""
    items_df = derive(feed_items(responses), item_id=item_id(), item_name=item_name())
    keys = ["run_date", "provider"]
    detail_columns = [
        "endpoint",
        "request_id",
        "page",
        "position",
        "item_id",
        "item_name",
    ]
    numbered = add_row_number(
        items_df.select(*keys, "arrival", *detail_columns), keys, ["arrival"], "ordinal"
    )
    return numbered.select(*keys, "ordinal", *detail_columns)
