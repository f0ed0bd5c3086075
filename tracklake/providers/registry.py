"""Provider lookup by name, and a common interface to feed items across providers."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from tracklake.operators.frames import derive
from tracklake.providers import deezer, lastfm, spotify
from tracklake.providers.endpoints import TRACK_FEEDS, Endpoint, case_by_endpoint
from tracklake.providers.feeds import feed_items


class Provider(Protocol):
    """Interface implemented by each provider module.

    ``day_tracks`` is the output of ``tracks``, and ``days`` holds each ``run_date`` captured for
    the provider. ``LOOKUPS`` lists all endpoints these functions read besides the track feeds.
    """

    NAME: str
    IS_VALID_TRACK: str
    TRACK_ID: str
    LOOKUPS: Sequence[Endpoint]

    def tracks(self, responses: DataFrame) -> DataFrame: ...

    def artists(self, responses: DataFrame, day_tracks: DataFrame) -> DataFrame: ...

    def audio_features(
        self, responses: DataFrame, day_tracks: DataFrame
    ) -> DataFrame: ...

    def complete_days(
        self, responses: DataFrame, day_tracks: DataFrame, days: DataFrame
    ) -> DataFrame: ...


DEFAULT_PROVIDER = lastfm.NAME
_BY_NAME: dict[str, Provider] = {
    module.NAME: module for module in (spotify, deezer, lastfm)
}


def get_provider(name: str) -> Provider:
    """Look up a provider by name, ignoring case and surrounding whitespace."""
    try:
        return _BY_NAME[name.strip().lower()]
    except KeyError:
        raise ValueError(
            f"unknown provider {name!r}; choose from {', '.join(_BY_NAME)}"
        ) from None


def feed_items_with_track_id(
    responses: DataFrame, endpoints: Sequence[Endpoint] = TRACK_FEEDS
) -> DataFrame:
    """Return feed items with a provider-specific ``track_id``, which is null for invalid tracks."""

    def build_track_id(endpoint: Endpoint) -> str:
        provider = _BY_NAME[endpoint.provider]
        return f"CASE WHEN {provider.IS_VALID_TRACK} THEN {provider.TRACK_ID} END"

    return derive(
        feed_items(responses, endpoints),
        track_id=case_by_endpoint(endpoints, build_track_id),
    )
