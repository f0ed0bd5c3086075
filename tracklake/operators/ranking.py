"""Top-N selection and deduplication per group.

Spark applies a rank limit on both sides of the shuffle, so every task sends at most ``count`` rows
per group. A heavily skewed group therefore costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def over(group_cols: Sequence[str], order_by: Sequence[str]) -> str:
    """Build a SQL window clause; ``order_by`` holds sort keys such as ``"loaded_at DESC"``."""
    return f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order_by)})"


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``count`` rows of each group, numbered from 1 in ``rank_col``."""
    ranked = df.selectExpr(
        "*", f"row_number() {over(group_cols, order_by)} AS {rank_col}"
    )
    return ranked.filter(f"{rank_col} <= {count}")


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key. Unlike ``dropDuplicates``, this keeps the first row by ``order_by``."""
    return top_per_group(df, key_cols, order_by, 1, "_rank").drop("_rank")


def filter_latest_day(df: DataFrame) -> DataFrame:
    """Keep rows with the latest ``run_date``. Reads ``df`` twice, so it should be materialised."""
    return df.filter(col("run_date") == df.select(F.max("run_date")).scalar())
