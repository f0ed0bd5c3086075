"""The artist dimension: SCD Type 2 history of each artist's genres and audience counts."""

from datetime import date

from pyspark.sql import DataFrame

from tracklake.functions.music import content_hash
from tracklake.functions.text import literal, name_key
from tracklake.operators.frames import union_by_name
from tracklake.operators.joins import is_valid_on
from tracklake.operators.versions import (
    build_versions,
    find_first_change_date,
    merge_versions,
)

NATURAL_KEY = "artist_natural_key"
SURROGATE_KEY = "artist_surrogate_key"

# A change in one of these opens a new version; a new image, id or source does not.
TRACKED_COLUMNS = ("genres_str", "listener_count", "follower_count")


def build_snapshot(staged_artists: DataFrame) -> DataFrame:
    """Convert each staged artist to an open-ended version valid from its ``run_date``."""
    return staged_artists.drop("ingested_at").selectExpr(
        f"{content_hash('artist_name_key', *TRACKED_COLUMNS)} AS {SURROGATE_KEY}",
        f"{content_hash('artist_name_key')} AS {NATURAL_KEY}",
        "* EXCEPT (run_date)",
        "run_date AS valid_from",
        "cast(NULL AS date) AS valid_to",
        "true AS is_current",
    )


def build_history(daily_artists: DataFrame) -> DataFrame:
    """Build the full dimension from one staged row per artist and day, regardless of load order."""
    return build_versions(build_snapshot(daily_artists), NATURAL_KEY, SURROGATE_KEY)


def extend_history(versions: DataFrame, daily_artists: DataFrame) -> DataFrame:
    """Extend the history in ``versions`` with staged rows from later days."""
    return build_versions(
        union_by_name([build_snapshot(daily_artists), versions]),
        NATURAL_KEY,
        SURROGATE_KEY,
    )


def first_change_date(dimension: DataFrame, incoming: DataFrame) -> date:
    """Return the earliest date :func:`merge` would affect, or ``date.max`` if nothing changes."""
    return (
        find_first_change_date(dimension, incoming, NATURAL_KEY, SURROGATE_KEY)
        or date.max
    )


def merge(dimension: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge a new, corrected or late-arriving :func:`build_snapshot` result into the dimension.

    Versions that ended before :func:`first_change_date` are unaffected and may be omitted.
    """
    return merge_versions(dimension, incoming, NATURAL_KEY, SURROGATE_KEY)


def current(dimension: DataFrame) -> DataFrame:
    return dimension.filter("is_current")


def as_of(
    dimension: DataFrame, as_of_date: date, artist_name: str | None = None
) -> DataFrame:
    """Return the versions valid on ``as_of_date``, optionally filtered by artist name."""
    valid_versions = dimension.filter(is_valid_on(f"DATE '{as_of_date.isoformat()}'"))
    if artist_name is None:
        return valid_versions
    return valid_versions.filter(f"artist_name_key = {name_key(literal(artist_name))}")


def detect_changes(dimension: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return artists that are new or differ from their current version, with the changed fields."""
    previous = current(dimension).selectExpr(NATURAL_KEY, "struct(*) AS previous")
    joined = incoming.join(previous, NATURAL_KEY, "left")
    # Compare by content hash, so a null genre list equals an empty one.
    changed_fields_sql = ", ".join(
        f"CASE WHEN {content_hash(name)} != {content_hash(f'previous.{name}')} THEN '{name}' END"
        for name in TRACKED_COLUMNS
    )
    return joined.filter(
        f"{SURROGATE_KEY} IS DISTINCT FROM previous.{SURROGATE_KEY}"
    ).selectExpr(
        "artist_name_key",
        "if(previous IS NULL, 'new', 'changed') AS change_type",
        SURROGATE_KEY,
        f"previous.{SURROGATE_KEY} AS previous_surrogate_key",
        "previous.valid_from AS previous_valid_from",
        f"CASE WHEN previous IS NOT NULL THEN concat_ws(',', {changed_fields_sql}) END AS changed_fields",
    )
