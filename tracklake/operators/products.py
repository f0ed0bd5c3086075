"""Exact maximum inner product search (MIPS) between query and item vectors.

An inner product is at most the product of the two norms (Teflioudi, Gemulla and Mykytiuk, "LEMP",
2015). Items are split into blocks by descending norm, and a query prunes blocks that cannot match
its current top scores. A task multiplies a bounded batch of queries by one block, regardless of
duplicate vectors. If all items have similar norms, nothing is pruned and every pair is scored.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tracklake.operators.frames import derive, literal_rows, union_by_name, summarise
from tracklake.operators.joins import skew_safe_join
from tracklake.operators.neighbours import BLOCK_SIZE
from tracklake.operators.numbering import add_row_number
from tracklake.operators.ranking import top_per_group
from tracklake.scratch import Workspace, materialise

# Scores are inner products rounded to whole units, so that summation order cannot affect ties.
UNIT = 1e-4
# Each iteration extends the range of scanned blocks by this factor.
_GROWTH_FACTOR = 16

_L2_NORM = "sqrt(aggregate(features, 0D, (sum, x) -> sum + double(x) * x))"
_RESULT_SCHEMA = "id bigint, neighbour bigint, score double"


def _score_tiles(
    probes: DataFrame, items: DataFrame, group_col: str, count: int
) -> DataFrame:
    """Return the top ``count`` items for each query-block pair in ``probes``."""

    def score_tile(batch: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("neighbour")
        query_ids = batch["id"].to_numpy()
        item_ids = block["neighbour"].to_numpy()
        query_matrix, item_matrix = (
            np.stack(pdf["features"]).astype(float) for pdf in (batch, block)
        )
        scores = np.rint(query_matrix @ item_matrix.T / UNIT)
        for row_index, excluded_ids in enumerate(batch["barred"]):
            if excluded_ids is not None:
                scores[row_index, item_ids.searchsorted(excluded_ids)] = 0
        row_indices = np.arange(len(query_ids))
        results = []
        for _ in range(count):
            best_indices = scores.argmax(axis=1)
            columns = {
                "id": query_ids,
                "neighbour": item_ids[best_indices],
                "score": scores[row_indices, best_indices],
            }
            results.append(pd.DataFrame(columns))
            scores[row_indices, best_indices] = 0
        return pd.concat(results) if results else pd.DataFrame()

    tile_keys = [group_col, "block", "batch"]
    replicated_items = skew_safe_join(
        probes.select(tile_keys).distinct(), items, [group_col, "block"], "inner"
    )
    # Alias the keys, as columns that both sides derive from one DataFrame are ambiguous to Spark.
    aliased_keys = [f"_{name}" for name in tile_keys]
    blocks = replicated_items.select(*tile_keys, "neighbour", "features").toDF(
        *aliased_keys, "neighbour", "features"
    )
    scored = (
        probes.groupBy(tile_keys)
        .cogroup(blocks.groupBy(aliased_keys))
        .applyInPandas(score_tile, _RESULT_SCHEMA)
    )
    return scored.where("score > 0")


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    exclusions: DataFrame,
    group_col: str,
    count: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the ``count`` items in each query's group with the highest positive ``score``.

    Queries have an integer ``id``, items an integer ``neighbour``, and both have ``features``. The
    ``id``, ``neighbour`` pairs in ``exclusions`` are skipped. Ties go to the smaller ``neighbour``.
    """
    spark = queries.sparkSession
    with Workspace(spark) as workspace:
        with_norms = derive(items, shortness=f"-{_L2_NORM}")
        ordered = add_row_number(
            with_norms, [group_col], ["shortness", "neighbour"], "place"
        )
        items = workspace.store(derive(ordered, block=f"place div {block_size}"))
        queries = workspace.store(
            derive(queries, length=_L2_NORM, batch=f"id div {block_size}")
        )
        block_norms = summarise(items, [group_col, "block"], longest="-min(shortness)")
        exclusions_with_block = skew_safe_join(
            exclusions, items.select("neighbour", "block"), ["neighbour"], "inner"
        )
        exclusions = summarise(
            exclusions_with_block, ["id", "block"], barred="collect_list(neighbour)"
        )

        last_block = items.selectExpr("coalesce(max(block), -1)").first()[0]
        top_matches, start, stop = literal_rows(spark, [], _RESULT_SCHEMA), 0, 1
        while start <= last_block:
            thresholds = summarise(
                top_matches, ["id"], bar=f"IF(count(*) = {count}, min(score), NULL)"
            )
            current_blocks = block_norms.where(f"block >= {start} AND block < {stop}")
            query_blocks = skew_safe_join(
                queries.join(thresholds, "id", "left"),
                current_blocks,
                [group_col],
                "inner",
            )
            # An inner product half a unit below the threshold still rounds up to it.
            candidate_blocks = query_blocks.where(
                f"length * longest / {UNIT} >= coalesce(bar, 1) - 0.51"
            )
            probes = candidate_blocks.join(exclusions, ["id", "block"], "left").select(
                group_col, "block", "batch", "id", "features", "barred"
            )
            candidates = union_by_name(
                [top_matches, _score_tiles(probes, items, group_col, count)]
            )
            ranked = top_per_group(
                candidates, ["id"], ["score DESC", "neighbour"], count, "rank"
            )
            store_fn = workspace.store if stop <= last_block else materialise
            top_matches, start, stop = (
                store_fn(ranked.drop("rank")),
                stop,
                stop * _GROWTH_FACTOR,
            )
        return top_matches
