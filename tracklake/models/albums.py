"""The album dimension, referenced by the fact table's ``album_id``."""

from pyspark.sql import DataFrame

from tracklake.functions import music
from tracklake.functions.json_values import as_text
from tracklake.operators.frames import derive, union_by_name, summarise
from tracklake.providers.endpoints import SPOTIFY_RELEASES
from tracklake.providers.responses import field, extract_items

# The staged columns that the dimension depends on.
TRACK_INPUTS = (
    "album_id",
    "album_name",
    "album_type",
    "release_date",
    "artist_name_key",
    "duration_ms",
    "play_count",
)
_DETAILS = "struct(album_name, album_type, release_date) AS details"


def _extract_album_listings(responses: DataFrame) -> DataFrame:
    items = derive(
        extract_items(responses, [SPOTIFY_RELEASES]),
        album_id=as_text(field("id")),
        album_name=as_text(field("name")),
        album_type=as_text(field("album_type")),
        release_date=music.release_date(as_text(field("release_date"))),
    )
    return items.selectExpr(
        "album_id",
        "run_date AS listed_on",
        f"struct(-unix_date(run_date) AS age, request_id, page, position, {_DETAILS}) AS listing",
    )


def build(tracks: DataFrame, responses: DataFrame) -> DataFrame:
    """Build one row per album that has a staged track or was listed as a new release.

    Name, type and release date come from the latest track, or the latest listing if there are no
    tracks. All measures support partial aggregation, so a skewed ``album_id`` is not a bottleneck.
    """
    staged_tracks = tracks.selectExpr(
        "album_id",
        "artist_name_key",
        "duration_ms",
        f"struct(-unix_date(run_date) AS age, track_id, {_DETAILS}) AS track",
        "struct(play_count IS NULL AS unplayed, ~play_count AS rarity, track_id) AS standing",
    )
    albums = summarise(
        union_by_name([staged_tracks, _extract_album_listings(responses)]).filter(
            "album_id != ''"
        ),
        ["album_id"],
        details="coalesce(min(track).details, min(listing).details)",
        first_listed="min(listed_on)",
        track_count="count(track)",
        artist_count="count(DISTINCT nullif(artist_name_key, ''))",
        total_duration_ms="try_sum(duration_ms)",
        top_track_id="min(standing).track_id",
    )
    return albums.selectExpr("album_id", "details.*", "* EXCEPT (album_id, details)")
