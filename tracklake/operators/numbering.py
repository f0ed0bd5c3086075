"""Gapless row numbers and prefix sums for groups that are too large for one task.

A window would sort a whole group, such as a day's records, in a single task. Instead, rows are
range-partitioned evenly, and only the partition totals are accumulated across a group.
Group columns must not be null, and ``order_by`` must be unique within a group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tracklake.operators.frames import derive, summarise
from tracklake.operators.ranking import over
from tracklake.scratch import checkpoint, materialise


def _range_partition(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows, adding a partition ID and a row ID consecutive within it.

    Range boundaries are sampled, so the result is checkpointed: every reader, and every retry
    after executor loss, must see the same partitions.
    """
    ordered = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return checkpoint(
        derive(
            ordered,
            _slice="spark_partition_id()",
            _place="monotonically_increasing_id()",
        )
    )


def _partition_offsets(
    partitioned: DataFrame, group_cols: Sequence[str], weight: str
) -> DataFrame:
    """Return each group's first row ID per partition and its total weight in earlier partitions."""
    totals = summarise(
        partitioned,
        [*group_cols, "_slice"],
        _weight=f"sum({weight})",
        _first="min(_place)",
    )
    return derive(
        totals, _before=f"sum(_weight) {over(group_cols, ['_slice'])} - _weight"
    )


def add_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    start: int = 0,
) -> DataFrame:
    """Add ``output_col``, numbering each group's rows from ``start``, sorted by ``order_by``."""
    partitioned = _range_partition(df, [*group_cols, *order_by])
    offsets = materialise(_partition_offsets(partitioned, group_cols, "1"))
    with_offsets = partitioned.join(offsets, [*group_cols, "_slice"])
    return with_offsets.selectExpr(
        *df.columns, f"_place - _first + _before + {start} AS {output_col}"
    )


def add_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    weight: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over the preceding rows in the group."""
    partitioned = _range_partition(df, [*group_cols, *order_by])
    partition_cols = [*group_cols, "_slice"]
    local_prefix_sum = f"sum({weight}) {over(partition_cols, ['_place'])} - {weight}"
    with_offsets = partitioned.join(
        _partition_offsets(partitioned, group_cols, weight), partition_cols
    )
    return with_offsets.selectExpr(
        *df.columns, f"_before + {local_prefix_sum} AS {output_col}"
    )
