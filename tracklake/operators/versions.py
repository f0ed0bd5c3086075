"""SCD Type 2 history: each version of a key is valid from its start date until the next version.

Inputs have one row per key and ``valid_from`` date, so the number of days bounds every window.
"""

from datetime import date

from pyspark.sql import DataFrame

from tracklake.operators.frames import derive, union_by_name
from tracklake.operators.ranking import over

# The merge action for a key's incoming row, based on its current and previous versions.
_ACTION = """
    CASE
        WHEN _new IS NULL OR _new.day < _current.day OR _new.content = _current.content THEN 'none'
        WHEN _current IS NULL OR _new.day > _current.day THEN 'open'
        WHEN _new.content = _previous.content THEN 'reopen'
        ELSE 'correct'
    END
"""
_IS_KEPT = """
    CASE
        WHEN _incoming THEN _action IN ('open', 'correct')
        WHEN valid_to IS NULL THEN _action IN ('none', 'open')
        ELSE true
    END
"""
_VALID_TO = """
    CASE
        WHEN _incoming OR (_action = 'reopen' AND valid_to = _current.day) THEN NULL
        WHEN _action = 'open' AND valid_to IS NULL THEN _new.day
        ELSE valid_to
    END
"""


def build_versions(snapshots: DataFrame, key: str, tracked_col: str) -> DataFrame:
    """Build SCD Type 2 history from snapshots, with one version per change in ``tracked_col``."""
    window = over([key], ["valid_from"])
    flagged = derive(
        snapshots,
        _changed=f"{tracked_col} IS DISTINCT FROM lag({tracked_col}) {window}",
    )
    changes = flagged.filter("_changed").drop("_changed")
    versions = derive(changes, valid_to=f"lead(valid_from) {window}")
    return derive(versions, is_current="valid_to IS NULL")


def find_first_change_date(
    existing: DataFrame, snapshot: DataFrame, key: str, tracked_col: str
) -> date | None:
    """Return the earliest date of the snapshot rows :func:`merge_versions` would apply, if any."""
    current = existing.filter("valid_to IS NULL").selectExpr(
        key, f"{tracked_col} AS _content", "valid_from AS _since"
    )
    joined = snapshot.join(current, key, "left")
    changes = joined.filter(
        f"_since IS NULL OR (valid_from >= _since AND {tracked_col} != _content)"
    )
    return changes.selectExpr("min(valid_from)").first()[0]


def merge_versions(
    existing: DataFrame, snapshot: DataFrame, key: str, tracked_col: str
) -> DataFrame:
    """Merge a snapshot with one row per key into the existing versions in a single shuffle.

    A row is ignored if it is older than the current version or has the same tracked value. A later
    row closes that version and opens a new one. A same-day row corrects it, and if the correction
    restores the previous version's value, the previous version is reopened. Columns present on
    only one side are preserved.

    Closed versions may be omitted from ``existing`` unless they ended on the date of a change.
    """
    combined = union_by_name(
        [derive(existing, _incoming="false"), derive(snapshot, _incoming="true")]
    )

    def build_version_expr(condition: str) -> str:
        version_struct = f"struct(valid_from AS day, {tracked_col} AS content)"
        return f"max(CASE WHEN {condition} THEN {version_struct} END) OVER (PARTITION BY {key})"

    with_versions = derive(
        combined,
        _new=build_version_expr("_incoming"),
        _current=build_version_expr("NOT _incoming AND valid_to IS NULL"),
    )
    with_versions = derive(
        with_versions, _previous=build_version_expr("valid_to = _current.day")
    )
    merged = derive(
        derive(with_versions, _action=_ACTION).filter(_IS_KEPT), valid_to=_VALID_TO
    )
    return derive(
        merged.select(combined.columns).drop("_incoming"), is_current="valid_to IS NULL"
    )
