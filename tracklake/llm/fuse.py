"""Binary fuse filters: static sets using about nine bits per key, with a 1/256 false positive rate.

A key is present if three cells, in consecutive segments of a byte array, XOR to its fingerprint
(Graf and Lemire, "Binary fuse filters: fast and smaller than xor filters", 2022).
"""

import math
import struct
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from tracklake.llm.arrays import splitmix64, sorted_distinct
from tracklake.llm.membership import SHARD_SCHEMA

_HEADER_FORMAT = "<3I"


class _Layout(NamedTuple):
    seed: int
    segment_length: int
    segments: int

    @classmethod
    def for_keys(cls, keys: int, seed: int) -> "_Layout":
        """Compute the layout using the paper's sizing formulas for a 3-wise filter."""
        log_keys = math.log(max(keys, 2))
        length = 1 << int(log_keys / math.log(3.33) + 2.25)
        capacity = keys * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_keys)
        return cls(seed, length, max(3, math.ceil(capacity / length)))

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's three cell indices and its fingerprint."""
        first_hash = splitmix64(splitmix64(keys) + np.uint64(self.seed))
        second_hash = splitmix64(first_hash)
        segment = ((first_hash >> 32) * np.uint64(self.segments - 2)) >> 32
        length = self.segment_length
        cells = [
            (segment + i) * length + ((second_hash >> 20 * i) & (length - 1))
            for i in range(3)
        ]
        return np.stack(cells, axis=1).astype(np.int64), first_hash.astype(np.uint8)


def _peel(cells: np.ndarray, num_cells: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Iteratively remove keys in singleton cells, returning (key indices, cells) for each round."""
    key_counts = np.bincount(cells.ravel(), minlength=num_cells)
    # Once a cell has only one key left, the sum of its key indices is that key's index.
    index_sums = np.zeros(num_cells, np.int64)
    np.add.at(index_sums, cells.ravel(), np.arange(len(cells)).repeat(3))
    rounds = []
    singletons = np.flatnonzero(key_counts == 1)
    while len(singletons):
        key_indices, first_indices = np.unique(
            index_sums[singletons], return_index=True
        )
        rounds.append((key_indices, singletons[first_indices]))
        affected_cells = cells[key_indices].ravel()
        np.subtract.at(key_counts, affected_cells, 1)
        np.subtract.at(index_sums, affected_cells, key_indices.repeat(3))
        singletons = affected_cells[key_counts[affected_cells] == 1]
    return rounds


def build(keys: np.ndarray) -> bytes:
    """Build a filter from unsigned 64-bit keys, retrying with a new seed if peeling fails."""
    keys = sorted_distinct(keys)
    for seed in count():
        layout = _Layout.for_keys(len(keys), seed)
        cells, fingerprints = layout.locate(keys)
        values = np.zeros(layout.segments * layout.segment_length, np.uint8)
        rounds = _peel(cells, len(values))
        if sum(len(peeled) for peeled, _ in rounds) == len(keys):
            for peeled, singletons in reversed(rounds):
                other_cells_xor = np.bitwise_xor.reduce(values[cells[peeled]], axis=1)
                values[singletons] = fingerprints[peeled] ^ other_cells_xor
            return struct.pack(_HEADER_FORMAT, *layout) + values.tobytes()


def contains(bits: bytes, keys: np.ndarray) -> np.ndarray:
    cells, fingerprints = _Layout(*struct.unpack_from(_HEADER_FORMAT, bits)).locate(
        keys
    )
    values = np.frombuffer(bits, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    return np.bitwise_xor.reduce(values[cells], axis=1) == fingerprints


def build_shards(keys: DataFrame, num_shards: int) -> DataFrame:
    """Build a sharded filter table from a single-column DataFrame of distinct keys."""

    def build_shard(rows: pa.Table) -> pa.Table:
        bits = build(rows["key"].to_numpy().view(np.uint64))
        return pa.table({"shard": rows["shard"][:1], "bits": [bits]})

    sharded_keys = keys.toDF("key").withColumn("shard", pmod("key", lit(num_shards)))
    return sharded_keys.groupBy("shard").applyInArrow(build_shard, SHARD_SCHEMA)
