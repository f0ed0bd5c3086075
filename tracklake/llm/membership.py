"""Approximate membership filters over 64-bit keys, sharded to scale to any size."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, isnull, lit, pmod

from tracklake.llm.arrays import run_slices
from tracklake.llm.documents import get_shuffle_partitions
from tracklake.operators.frames import union_by_name
from tracklake.operators.joins import skew_safe_join

SHARD_SCHEMA = "shard bigint, bits binary"
KEYS_PER_SHARD = 2_000_000
BROADCAST_BYTES = 64 << 20


def shard_count(spark: SparkSession, keys: int) -> int:
    """Return a shard count high enough to use the whole cluster and keep each shard small."""
    return max(get_shuffle_partitions(spark), -(-keys // KEYS_PER_SHARD))


@dataclass(frozen=True)
class ShardedFilter:
    """A membership filter with no false negatives, sharded by ``key mod shards``.

    ``table`` is materialised and holds the ``bits`` of each non-empty shard. ``contains`` tests
    unsigned keys against one shard's bits.
    """

    table: DataFrame
    shards: int
    contains: Callable[[bytes, np.ndarray], np.ndarray]

    def screen(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` may be in the set.

        A filter of at most :data:`BROADCAST_BYTES` is broadcast, avoiding a shuffle. For a larger
        filter, the distinct keys are shuffled to their shards. Both paths give the same result.
        """
        size_bytes = self.table.selectExpr("coalesce(sum(length(bits)), 0)").first()[0]
        if size_bytes <= BROADCAST_BYTES:
            return rows.filter(self._broadcast_test()(key))
        matched_keys = self._test_at_shards(rows.selectExpr(f"{key} AS key").distinct())
        return skew_safe_join(rows, matched_keys.toDF(key), [key], "left_semi").select(
            *rows.columns
        )

    def _broadcast_test(self) -> Callable:
        bits_by_shard = {row.shard: bytes(row.bits) for row in self.table.collect()}
        broadcast_bits = self.table.sparkSession.sparkContext.broadcast(bits_by_shard)
        num_shards, contains = self.shards, self.contains

        def may_contain(column: pa.Array) -> pa.Array:
            keys = column.to_numpy()
            order = np.argsort(keys % num_shards)
            keys, found = keys[order], np.zeros(len(keys), bool)
            for shard_slice in run_slices(keys % num_shards):
                if bits := broadcast_bits.value.get(
                    keys[shard_slice.start] % num_shards
                ):
                    found[order[shard_slice]] = contains(
                        bits, keys[shard_slice].view(np.uint64)
                    )
            return pa.array(found)

        # Mark as nondeterministic so the optimiser cannot copy the filter across a later join.
        return arrow_udf(may_contain, "boolean").asNondeterministic()

    def _test_at_shards(self, keys: DataFrame) -> DataFrame:
        contains = self.contains

        def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard, bits = None, None
            for batch in batches:
                for shard_slice in run_slices(batch["shard"].to_numpy()):
                    rows = batch[shard_slice]
                    if rows["bits"][0].is_valid:
                        shard = rows["shard"][0]
                        bits = rows["bits"][0].as_py()
                    if rows["shard"][0] == shard:
                        probe_keys = rows["key"].drop_null().to_numpy()
                        yield pa.record_batch(
                            {
                                "key": probe_keys[
                                    contains(bits, probe_keys.view(np.uint64))
                                ]
                            }
                        )

        # Sort each shard's bits before its keys so the keys can be probed in one streaming pass.
        combined = union_by_name(
            [self.table, keys.withColumn("shard", pmod("key", lit(self.shards)))]
        )
        ordered = combined.repartition("shard").sortWithinPartitions(
            "shard", isnull("bits")
        )
        return ordered.mapInArrow(probe_shards, "key bigint")
