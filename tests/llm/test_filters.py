import numpy as np
import pytest

from tests.support import final_plan
from tracklake.llm import bloom, fuse, membership
from tracklake.llm.membership import ShardedFilter
from tracklake.scratch import Workspace, materialise


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 100, 5000, 300_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.arange(size, dtype=np.uint64)
    fuse_filter = fuse.build(np.concatenate([keys, keys[:5]]))
    assert fuse.contains(fuse_filter, keys).all()
    assert (
        fuse.contains(
            fuse_filter, np.arange(size, size + 100_000, dtype=np.uint64)
        ).mean()
        < 0.006
    )
    assert size < 300_000 or 8 * len(fuse_filter) / size < 9.6


def test_sharded_lookup_matches_broadcast_lookup(spark, monkeypatch):
    # No key maps to an odd-numbered shard, so some shards have no filter.
    keys_df = spark.range(-2000, 2000, 2)
    sharded_filter = ShardedFilter(
        materialise(fuse.build_shards(keys_df, 6)), 6, fuse.contains
    )
    probe_df = spark.range(40_000).selectExpr("id % 8000 - 4000 AS probe", "id")
    broadcast_df = sharded_filter.screen(probe_df, "probe")
    matched_rows = sorted(broadcast_df.collect())
    assert "Exchange" not in final_plan(broadcast_df)
    monkeypatch.setattr(membership, "BROADCAST_BYTES", 0)
    assert sorted(sharded_filter.screen(probe_df, "probe").collect()) == matched_rows
    assert {row.probe for row in matched_rows} >= set(range(-2000, 2000, 2))
    assert len(matched_rows) < 10_200


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    # Cover adjacent duplicates, duplicates across partitions, and one hot key.
    value_expr = (
        "CASE WHEN id < 1000 THEN id div 2 WHEN id >= 149000 THEN id - 148000 "
        "WHEN id >= 100000 THEN -1 ELSE id END"
    )
    df = spark.range(150_000, numPartitions=5).selectExpr(
        f"{value_expr} AS n", "xxhash64(n) AS key"
    )
    with Workspace(spark) as workspace:
        candidates_df = bloom.build_duplicate_filter(
            df.select("key"), workspace
        ).screen(df, "key")
        flagged = {row.n for row in candidates_df.select("n").distinct().collect()}
    duplicates = {-1, *range(500), *range(1000, 2000)}
    assert flagged >= duplicates
    assert len(flagged - duplicates) < 600
