"""Approximate nearest neighbour search for standardised, low-dimensional vectors.

Points are sorted along several randomly rotated Z-order curves, which largely preserve locality.
Each ordering is split into equal-sized blocks, and a task searches one block exactly. Blocks are
split by rank rather than position, so neither dense regions nor duplicate vectors cause skew, and
the work per point and curve stays constant as the data grows. Curves are added until another one
is unlikely to improve the result.
"""

import itertools
import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

from tracklake.operators.frames import derive, union_by_name, summarise
from tracklake.operators.numbering import add_row_number
from tracklake.operators.ranking import top_per_group
from tracklake.scratch import Workspace, materialise

BLOCK_SIZE = 1024
_CURVES_PER_STEP = 3


def _z_order_key(vector_col: str, curve_col: str) -> Column:
    """Return each point's position on the random Z-order curve seeded by ``curve_col``."""

    @pandas_udf("bigint")
    def compute_positions(vectors: pd.Series, curves: pd.Series) -> pd.Series:
        positions = np.zeros(len(vectors), dtype=np.int64)
        for seed, row_indices in curves.groupby(curves).indices.items():
            points = np.stack(vectors.iloc[row_indices])
            dimensions = points.shape[1]
            bits = min(63 // dimensions, 20)
            rng = np.random.default_rng(seed)
            rotation, _ = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
            # Map standard normal coordinates to a roughly uniform distribution on (0, 1).
            unit_coords = (
                1
                + np.tanh(
                    0.8 * (points @ rotation + rng.uniform(-0.5, 0.5, dimensions))
                )
            ) / 2
            cells = np.minimum((unit_coords * 2**bits).astype(np.int64), 2**bits - 1)
            morton_codes = np.zeros(len(row_indices), dtype=np.int64)
            for bit in reversed(range(bits)):
                for cell in cells.T:
                    morton_codes = morton_codes << 1 | cell >> bit & 1
            positions[row_indices] = morton_codes
        return pd.Series(positions)

    return compute_positions(vector_col, curve_col)


def _search_blocks(blocks: DataFrame, count: int) -> DataFrame:
    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id")
        ids = block["id"].to_numpy()
        points = np.stack(block["vector"])
        # This proxy ranks a row's candidates like their true distances, which are computed below.
        proxy_distances = points @ (-2 * points.T)
        proxy_distances += np.square(points).sum(axis=1)
        # Each iteration masks the previous nearest neighbour, starting with the point itself.
        row_indices = nearest = np.arange(len(ids))
        results = []
        for _ in range(min(count, len(ids) - 1)):
            proxy_distances[row_indices, nearest] = np.inf
            nearest = proxy_distances.argmin(axis=1)
            distance = np.sqrt(np.square(points - points[nearest]).sum(axis=1))
            results.append(
                pd.DataFrame(
                    {"id": ids, "neighbour": ids[nearest], "distance": distance}
                )
            )
        return pd.concat(results) if results else pd.DataFrame()

    grouped = blocks.select("curve", "block", "id", "vector").groupBy("curve", "block")
    return grouped.applyInPandas(
        search_block, "id string, neighbour string, distance double"
    )


def search_along_curves(
    points: DataFrame,
    search_fn: Callable[[DataFrame], DataFrame],
    count: int,
    block_size: int = BLOCK_SIZE,
    tolerance: float = 0.02,
) -> DataFrame:
    """Return the ``count`` nearest neighbours that ``search_fn`` finds per ``id``, with ``rank``.

    ``search_fn`` receives the points with ``curve`` and ``block`` columns, and returns ``id``,
    ``neighbour`` and ``distance`` within each block. The fraction of matches found by only one
    curve estimates the fraction of another curve's matches that would be new (Good, 1953). The
    search stops when that estimate is at most ``tolerance``.
    """
    with Workspace(points.sparkSession) as workspace:
        points, top_matches = workspace.store(points), []
        num_points = max(points.count(), 1)
        block_expr = (
            f"floor(place / {num_points} * {math.ceil(num_points / block_size)})"
        )
        for first_curve in itertools.count(1, _CURVES_PER_STEP):
            curve_expr = f"explode(sequence({first_curve}, {first_curve + _CURVES_PER_STEP - 1}))"
            replicated = derive(points, curve=curve_expr)
            with_position = replicated.withColumn(
                "position", _z_order_key("vector", "curve")
            )
            ordered = add_row_number(
                with_position, ["curve"], ["position", "id"], "place"
            )
            new_matches = derive(
                search_fn(derive(ordered, block=block_expr)), finds="1L"
            )
            candidates = summarise(
                union_by_name([new_matches, *top_matches]),
                ["id", "neighbour"],
                distance="min(distance)",
                finds="sum(finds)",
            )
            ranked = top_per_group(
                candidates, ["id"], ["distance", "neighbour"], count, "rank"
            )
            top_matches = [workspace.store(ranked)]
            # Zero distances are not novel: each curve finds different duplicates, none closer.
            novelty_rate = (
                "coalesce(count_if(finds = 1 AND distance != 0) / sum(finds), 0)"
            )
            if top_matches[0].selectExpr(novelty_rate).first()[0] <= tolerance:
                return materialise(
                    top_matches[0].select("id", "rank", "neighbour", "distance")
                )


def nearest_neighbours(
    points: DataFrame, count: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours for each ``id``, ``vector`` row.

    Each neighbour is returned with its ``rank`` and exact distance.
    """
    return search_along_curves(
        points, partial(_search_blocks, count=count), count, block_size
    )
