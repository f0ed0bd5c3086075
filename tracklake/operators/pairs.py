"""Pair generation within groups, tiled to distribute large groups across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tracklake.operators.frames import derive, summarise
from tracklake.operators.joins import skew_safe_join

TILE = 128


def repartition_tiles(tiles: DataFrame, *key: str) -> DataFrame:
    """Repartition tiles across all cores. By byte size, Spark would coalesce them into few tasks."""
    return tiles.repartition(
        2 * tiles.sparkSession.sparkContext.defaultParallelism, *key
    )


def tiled_join(
    rows: DataFrame,
    chosen: str,
    group_col: str,
    member_col: str,
    payload_cols: Sequence[str],
) -> DataFrame:
    """Pair each row ``a`` matching the predicate ``chosen`` with every row ``b`` in its group.

    Both sides of a group are hashed into blocks of about :data:`TILE` members, and each block pair
    gets its own join key. ``rows`` is read several times, so it should be materialised.
    """
    block_counts = summarise(
        rows,
        [group_col],
        _left=f"ceil(count_if({chosen}) / {TILE})",
        _right=f"ceil(count(*) / {TILE})",
    )
    with_block_counts = skew_safe_join(
        rows, block_counts.filter("_left > 0"), [group_col], "inner"
    )
    member_struct = f"struct({', '.join([member_col, *payload_cols])})"
    left = with_block_counts.filter(chosen).selectExpr(
        group_col,
        f"pmod(xxhash64({member_col}), _left) AS _i",
        "explode(sequence(0, _right - 1)) AS _j",
        f"{member_struct} AS a",
    )
    right = with_block_counts.selectExpr(
        group_col,
        "explode(sequence(0, _left - 1)) AS _i",
        f"pmod(xxhash64({member_col}), _right) AS _j",
        f"{member_struct} AS b",
    )
    tile_keys = [group_col, "_i", "_j"]
    # Size estimates ignore the explode above, so force a sort-merge join to prevent a broadcast.
    joined = repartition_tiles(left, *tile_keys).join(
        repartition_tiles(right, *tile_keys).hint("merge"), tile_keys
    )
    return joined.select("a", "b")


def explode_list_tiles(rows: DataFrame, array_col: str) -> DataFrame:
    """Explode a sorted array into one row per pair of blocks, as the arrays ``low`` and ``high``.

    Each element pair appears in exactly one row, the smaller in ``low`` and the larger in ``high``.
    """
    last_block = f"(size({array_col}) - 1) div {TILE}"
    blocks = derive(
        rows.filter(f"size({array_col}) > 1"), _i=f"explode(sequence(0, {last_block}))"
    )
    tiles = derive(
        derive(blocks, _j=f"explode(sequence(_i, {last_block}))"),
        low=f"slice({array_col}, _i * {TILE} + 1, {TILE})",
        high=f"slice({array_col}, _j * {TILE} + 1, {TILE})",
    )
    return tiles.drop(array_col, "_i", "_j")
