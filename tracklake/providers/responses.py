"""Classify captured API responses and extract items from their JSON envelopes.

Each response row is one attempt at one page of one request. The final attempt supersedes earlier
ones for its page. The ``item`` column maps an item's top-level keys to VARIANT values.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tracklake.functions import json_values
from tracklake.functions.json_values import (
    OBJECT_TYPE,
    as_integer,
    as_object,
    as_text,
    at,
    once,
)
from tracklake.operators.frames import derive, union_by_name, summarise
from tracklake.operators.joins import skew_safe_join
from tracklake.operators.ranking import first_per_key
from tracklake.providers.endpoints import (
    ENDPOINTS,
    Endpoint,
    matches_any_endpoint,
    case_by_endpoint,
)

PAGE_KEY = ("request_id", "page")
ATTEMPT_KEY = (*PAGE_KEY, "attempt")
ORIGIN_COLUMNS = ("run_date", "provider", "endpoint")

# Sort key that orders items by arrival within a run date and provider.
ARRIVAL_KEY = "array(feed_rank, request_id, page, position)"

# Marker column for responses that are already deduplicated to their final attempts.
_DEDUPLICATED_MARKER = "_settled"

# HTTP 200 does not imply success: the body can be HTML, truncated JSON or an error object.
_OUTCOME = rf"""
    CASE
        WHEN status IS NULL THEN 'no_response'
        WHEN status = 429 THEN 'rate_limited'
        WHEN status >= 500 THEN 'server_error'
        WHEN status = 401 AND provider = 'spotify' THEN 'token_expired'
        WHEN status >= 400 THEN 'client_error'
        WHEN document IS NULL OR body NOT RLIKE r'^\s*\{{' THEN 'bad_body'
        WHEN provider IN ('lastfm', 'deezer') AND {at("document", "$.error")} IS NOT NULL
            THEN 'api_error'
        ELSE 'usable'
    END
"""


def field(key: str, path: str = "", item: str = "item") -> str:
    """Build SQL for the VARIANT at an item's ``key``, or a sub-``path`` (``.id``, ``[0].url``)."""
    value = f"{item}['{key}']"
    return at(value, f"${path}") if path else value


def with_default(value: str, reader: Callable[[str], str], default: str) -> str:
    """Build SQL that reads ``value``, using ``default`` for a missing key but not a JSON null."""
    return f"CASE WHEN {value} IS NULL THEN {default} ELSE {reader(value)} END"


def item_id(item: str = "item") -> str:
    return as_text(
        f"{item}[{case_by_endpoint(ENDPOINTS, lambda endpoint: repr(endpoint.id_key))}]"
    )


def item_name(item: str = "item") -> str:
    return as_text(
        f"{item}[{case_by_endpoint(ENDPOINTS, lambda endpoint: repr(endpoint.name_key))}]"
    )


def entries(endpoints: Sequence[Endpoint]) -> str:
    """Build SQL for a page's non-empty entries and their positions; null if it has no list."""

    def build_array(endpoint: Endpoint) -> str:
        if endpoint.single:
            return (
                f"array(try_variant_get(document, '{endpoint.path}', '{OBJECT_TYPE}'))"
            )
        return f"try_variant_get(document, '{endpoint.path}', 'array<{OBJECT_TYPE}>')"

    add_position = (
        "(_entry, _index) -> named_struct('position', _index, 'item', _entry)"
    )
    return _filter_non_empty(
        f"transform({case_by_endpoint(endpoints, build_array)}, {add_position})"
    )


def items(endpoints: Sequence[Endpoint], page_entries: str | None = None) -> str:
    """Build SQL for a page's items, unwrapping entries that nest theirs under ``item_key``."""
    page_entries = page_entries or entries(endpoints)
    nested_endpoints = [endpoint for endpoint in endpoints if endpoint.item_key]
    if not nested_endpoints:
        return page_entries
    item_expr = case_by_endpoint(
        nested_endpoints,
        lambda endpoint: as_object(f"_entry.item['{endpoint.item_key}']"),
        "_entry.item",
    )
    unwrap_entry = (
        f"_entry -> named_struct('position', _entry.position, 'item', {item_expr})"
    )
    return _filter_non_empty(f"transform({page_entries}, {unwrap_entry})")


def _filter_non_empty(indexed_items: str) -> str:
    return f"filter({indexed_items}, _placed -> size(_placed.item) > 0)"


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add ``document`` (the parsed body) and the attempt's ``outcome``."""
    json_values.allow_duplicate_keys(responses.sparkSession)
    parsed = responses.selectExpr(
        "*", once(json_values.parse("body", "variant"), "document")
    )
    return derive(parsed, outcome=_OUTCOME)


def final_attempts(
    responses: DataFrame,
    endpoints: Sequence[Endpoint],
    project: Callable[[DataFrame], DataFrame] = lambda attempts: attempts,
) -> DataFrame:
    """Return the highest-numbered attempt for each page of ``endpoints``.

    ``project`` runs before the shuffle, so callers that need only a few columns avoid shuffling
    full bodies. Attempts logged under other endpoints are also ranked, using only their keys.
    """
    predicate = matches_any_endpoint(endpoints)
    if _DEDUPLICATED_MARKER in responses.columns:
        return project(responses.filter(predicate))
    other_attempt_keys = responses.filter(f"NOT ({predicate})").select(*ATTEMPT_KEY)
    attempts = union_by_name([project(responses.filter(predicate)), other_attempt_keys])
    return first_per_key(attempts, PAGE_KEY, ["attempt DESC"]).filter(
        "provider IS NOT NULL"
    )


def settle(
    responses: DataFrame, endpoints: Sequence[Endpoint], output_dir: str
) -> DataFrame:
    """Materialise the final attempts as a replacement for ``responses`` when reading ``endpoints``.

    ``output_dir`` must not exist yet. The output is partitioned by provider and endpoint to allow
    partition pruning, and marked so that :func:`final_attempts` does not deduplicate it again.
    """
    pages = derive(
        final_attempts(responses, endpoints), **{_DEDUPLICATED_MARKER: "true"}
    )
    pages.write.partitionBy("provider", "endpoint").parquet(output_dir)
    return responses.sparkSession.read.schema(pages.schema).parquet(output_dir)


def explode_items(pages: DataFrame, page_items: str) -> DataFrame:
    """Explode pages into one row per item, with source metadata and the ``arrival`` sort key."""
    page_columns = (*PAGE_KEY, *ORIGIN_COLUMNS, "request_arg", "feed_rank")
    return derive(
        pages.selectExpr(*page_columns, f"inline({page_items})"), arrival=ARRIVAL_KEY
    )


def extract_items(
    responses: DataFrame, endpoints: Sequence[Endpoint] = ENDPOINTS
) -> DataFrame:
    """Extract items from every usable page, regardless of the other pages in its request."""
    pages = with_outcome(final_attempts(responses, endpoints)).filter(
        "outcome = 'usable'"
    )
    return explode_items(pages, items(endpoints))


def classify_attempts(responses: DataFrame) -> DataFrame:
    """Return one row per attempt with its outcome, any provider error and an ``is_final`` flag."""

    def extract_error_field(
        lastfm_path: str, deezer_path: str, reader: Callable[[str], str]
    ) -> str:
        lastfm_expr = at("document", lastfm_path)
        deezer_expr = at("document", deezer_path)
        field_expr = f"if(provider = 'lastfm', {lastfm_expr}, {deezer_expr})"
        return f"CASE WHEN outcome = 'api_error' THEN {reader(field_expr)} END"

    attempts = with_outcome(responses).selectExpr(
        *ATTEMPT_KEY,
        *ORIGIN_COLUMNS,
        "outcome",
        f"{extract_error_field('$.error', '$.error.code', as_integer)} AS error_code",
        f"{extract_error_field('$.message', '$.error.message', as_text)} AS error_message",
    )
    last_attempts = summarise(responses, PAGE_KEY, last_attempt="max(attempt)")
    return skew_safe_join(attempts.distinct(), last_attempts, PAGE_KEY).selectExpr(
        *attempts.columns, "attempt = last_attempt AS is_final"
    )
