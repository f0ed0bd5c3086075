"""Skew-safe and point-in-time joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct, xxhash64

from tracklake.operators.frames import derive, union_by_name
from tracklake.operators.ranking import over


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only if both sides come straight from a shuffle and nothing
    downstream relies on the join's partitioning. A table just deduplicated by the join key breaks
    the first condition, and a later grouping by that key breaks the second. Also joining on the
    key's hash gives the join its own partitioning, which restores both.
    """
    key_hash = xxhash64(*on)
    joined = left.withColumn("_key_hash", key_hash).join(
        right.withColumn("_key_hash", key_hash), ["_key_hash", *on], how
    )
    return joined.drop("_key_hash")


def is_valid_on(date_expr: str) -> str:
    """Return a SQL predicate for whether the half-open validity interval contains ``date_expr``."""
    return f"valid_from <= {date_expr} AND coalesce({date_expr} < valid_to, true)"


def join_as_of(
    df: DataFrame, versions: DataFrame, key_col: str, calendar: DataFrame
) -> DataFrame:
    """Left-join each row to the version of its key that was valid on its ``run_date``.

    Versions are bucketed by the months they overlap, so a row is compared with at most one month of
    versions however long the history grows. ``calendar`` is any cheap-to-compute DataFrame whose
    ``run_date`` values include those of ``df``.
    """
    months = calendar.selectExpr("collect_set(trunc(run_date, 'month'))").scalar()
    overlaps_month = (
        "month -> valid_from <= last_day(month) AND coalesce(month < valid_to, true)"
    )
    monthly_versions = derive(
        versions.withColumnRenamed(key_col, "_key").withColumn("_months", months),
        _month=f"explode(filter(_months, {overlaps_month}))",
    )
    join_condition = f"{key_col} = _key AND trunc(run_date, 'month') = _month AND {is_valid_on('run_date')}"
    return df.join(monthly_versions, expr(join_condition), "left").drop(
        "_key", "_month", "_months"
    )


def forward_fill(df: DataFrame, updates: DataFrame, key_col: str) -> DataFrame:
    """Fill each row with the values of its key's latest update on or before its ``run_date``.

    Both sides must have at most one row per key and day, which keeps window partitions small;
    otherwise use :func:`join_as_of`.
    """
    value_cols = [name for name in updates.columns if name not in (key_col, "run_date")]
    update_structs = updates.select(
        key_col, "run_date", struct(*value_cols).alias("_update")
    )
    window = over([key_col], ["run_date", "_update IS NULL"])
    filled = derive(
        union_by_name([df, update_structs]),
        _known=f"last(_update) IGNORE NULLS {window}",
    )
    return filled.filter("_update IS NULL").select(*df.columns, "_known.*")
