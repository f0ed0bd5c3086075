"""Provider endpoint definitions: JSON paths to response items, and pagination rules."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Paging:
    """Stop conditions for a paginated request, which also stops at any page with no next link.

    ``stops_when`` is a SQL predicate on a page's ``entry_count``, which is null if it has no list.
    Pagination also stops at ``max_entries``; the page that reaches the limit is truncated only
    if ``cut_to_max`` is set.
    """

    next_path: str
    stops_when: str
    max_entries: int | None = None
    cut_to_max: bool = False


@dataclass(frozen=True)
class Endpoint:
    """An API endpoint. ``path`` is the JSON path to its entry list, or one entry if ``single``."""

    provider: str
    name: str
    path: str
    single: bool = False
    id_key: str = "id"
    name_key: str = "name"
    item_key: str | None = None
    paging: Paging | None = None

    @property
    def matches(self) -> str:
        """SQL predicate matching responses from this endpoint."""
        return f"(provider = '{self.provider}' AND endpoint = '{self.name}')"


_NO_ENTRIES = "coalesce(entry_count, 0) = 0"
_SHORT_PAGE = "entry_count < coalesce(page_limit, 50)"

LASTFM_CHART = Endpoint("lastfm", "top_tracks", "$.tracks.track", id_key="mbid")
LASTFM_ARTISTS = Endpoint("lastfm", "top_artists", "$.artists.artist", id_key="mbid")
LASTFM_SIMILAR = Endpoint(
    "lastfm", "similar_tracks", "$.similartracks.track", id_key="mbid"
)

DEEZER_CHART = Endpoint("deezer", "chart_tracks", "$.data", name_key="title")
DEEZER_GENRE_CHART = Endpoint("deezer", "genre_chart", "$.data", name_key="title")
DEEZER_PLAYLIST = Endpoint("deezer", "playlist_tracks", "$.data", name_key="title")
DEEZER_SEARCH = Endpoint(
    "deezer",
    "search_tracks",
    "$.data",
    name_key="title",
    paging=Paging("$.next", f"{_NO_ENTRIES} OR {_SHORT_PAGE}"),
)
DEEZER_ARTIST = Endpoint("deezer", "artist", "$", single=True)

SPOTIFY_SEARCH = Endpoint(
    "spotify",
    "search_tracks",
    "$.tracks.items",
    paging=Paging("$.tracks.next", _NO_ENTRIES, max_entries=200),
)
SPOTIFY_PLAYLIST = Endpoint(
    "spotify",
    "playlist_tracks",
    "$.items",
    item_key="track",
    paging=Paging("$.next", "entry_count IS NULL", max_entries=500, cut_to_max=True),
)
SPOTIFY_ARTISTS = Endpoint("spotify", "artists_batch", "$.artists")
SPOTIFY_FEATURES = Endpoint("spotify", "audio_features", "$.audio_features")
SPOTIFY_RELEASES = Endpoint("spotify", "new_releases", "$.albums.items")

ENDPOINTS = (
    LASTFM_CHART,
    LASTFM_ARTISTS,
    LASTFM_SIMILAR,
    Endpoint("lastfm", "tag_top_tracks", "$.tracks.track", id_key="mbid"),
    Endpoint("lastfm", "artist_top_tracks", "$.toptracks.track", id_key="mbid"),
    Endpoint("lastfm", "track_info", "$.track", single=True, id_key="mbid"),
    Endpoint("lastfm", "artist_info", "$.artist", single=True, id_key="mbid"),
    DEEZER_CHART,
    DEEZER_GENRE_CHART,
    DEEZER_PLAYLIST,
    DEEZER_SEARCH,
    DEEZER_ARTIST,
    Endpoint("deezer", "track", "$", single=True, name_key="title"),
    SPOTIFY_SEARCH,
    SPOTIFY_PLAYLIST,
    SPOTIFY_ARTISTS,
    SPOTIFY_FEATURES,
    SPOTIFY_RELEASES,
    Endpoint("spotify", "artist", "$", single=True),
)

CHARTS = (LASTFM_CHART, DEEZER_CHART, DEEZER_GENRE_CHART)
PLAYLISTS = (DEEZER_PLAYLIST, SPOTIFY_PLAYLIST)
TRACK_FEEDS = (*CHARTS, *PLAYLISTS, DEEZER_SEARCH, SPOTIFY_SEARCH)
PAGED = tuple(endpoint for endpoint in ENDPOINTS if endpoint.paging)


def get_track_feeds(provider: str) -> list[Endpoint]:
    return [endpoint for endpoint in TRACK_FEEDS if endpoint.provider == provider]


def matches_any_endpoint(endpoints: Iterable[Endpoint]) -> str:
    """Build a SQL predicate matching responses from any of ``endpoints``."""
    return " OR ".join(endpoint.matches for endpoint in endpoints)


def case_by_endpoint(
    endpoints: Iterable[Endpoint],
    build_expr: Callable[[Endpoint], object],
    otherwise: str = "NULL",
) -> str:
    """Build a SQL CASE expression that selects ``build_expr(endpoint)`` for each response."""
    by_expr: dict[object, list[Endpoint]] = {}
    for endpoint in endpoints:
        by_expr.setdefault(build_expr(endpoint), []).append(endpoint)
    branches = " ".join(
        f"WHEN {matches_any_endpoint(group)} THEN {sql}"
        for sql, group in by_expr.items()
    )
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise
