"""Helpers for building and aggregating DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def derive(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression."""
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})


def summarise(
    rows: DataFrame, group_cols: Sequence[str], /, **measures: str
) -> DataFrame:
    """Aggregate to one row per group, with each measure given as a SQL aggregate expression."""
    return rows.groupBy(*group_cols).agg(
        *(expr(f"{sql} AS `{name}`") for name, sql in measures.items())
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, without starting Python workers."""
    rows_json = json.dumps(list(rows), default=str)
    parsed = from_json(lit(rows_json), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def collect_distinct_periods(rows: DataFrame, column: str = "run_date") -> list:
    """Collect a column's sorted distinct days (or hours). The date range bounds the result size."""
    return sorted(row[0] for row in rows.select(column).distinct().collect())
