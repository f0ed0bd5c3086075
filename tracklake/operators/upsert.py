"""Key-based upserts and change detection.

Keys must not be null. Columns present on only one side are kept, and are null on the other's rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tracklake.operators.frames import derive, union_by_name

Combine = Callable[[DataFrame], DataFrame]


def upsert(
    existing: DataFrame, incoming: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Insert incoming rows, replacing all existing rows with the same key and keeping the rest."""
    unmatched = existing.join(incoming.select(*key_cols), list(key_cols), "left_anti")
    return union_by_name([unmatched.select(existing.columns), incoming])


def upsert_combined(
    existing: DataFrame,
    incoming: DataFrame,
    key_cols: Sequence[str],
    combine: Combine,
    bulk: bool = False,
) -> DataFrame:
    """Like :func:`upsert`, but use ``combine`` to merge each key's existing and incoming rows.

    Only rows with an incoming key are combined: when those keys are few enough to broadcast, the
    unmatched existing rows are never shuffled. Separating matched from unmatched rows takes two
    joins, which is not worthwhile for large loads. With ``bulk``, all rows are combined in one
    pass, so ``existing`` must contain only rows that ``combine`` keeps.
    """
    if bulk:
        all_rows = union_by_name([existing, incoming])
        return combine(all_rows).select(all_rows.columns)
    incoming_keys = incoming.select(*key_cols)
    unmatched = existing.join(incoming_keys, list(key_cols), "left_anti").select(
        existing.columns
    )
    matched = existing.join(incoming_keys, list(key_cols), "left_semi")
    return union_by_name([unmatched, combine(union_by_name([matched, incoming]))])


def label_changes(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add an ``action`` to ``after``: 'inserted', 'updated' (in any column) or 'unchanged'."""
    row_struct = struct(*before.columns)
    previous_rows = before.select(*key_cols, row_struct.alias("_before"))
    labelled = derive(
        after.withColumn("_after", row_struct).join(
            previous_rows, list(key_cols), "left"
        ),
        action="CASE WHEN _before IS NULL THEN 'inserted' "
        "WHEN _before <=> _after THEN 'unchanged' ELSE 'updated' END",
    )
    return labelled.select(*after.columns, "action")


def label_upsert_actions(
    before: DataFrame, incoming: DataFrame, after: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add each row's upsert ``action`` to ``after``: 'replaced', 'inserted' or 'kept'."""
    existing_keys = before.selectExpr(*key_cols, "true AS _stored")
    actions = incoming.join(existing_keys, list(key_cols), "left").selectExpr(
        *key_cols, "if(_stored, 'replaced', 'inserted') AS action"
    )
    labelled = after.join(actions, list(key_cols), "left").fillna({"action": "kept"})
    return labelled.select(*after.columns, "action")
