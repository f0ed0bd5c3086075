"""Find candidate duplicate hashes using a pair of Bloom filters: seen-once and seen-twice.

Setting a bit that is already set in the first filter sets it in the second. Filter pairs merge by
the same rule in any order, so every task builds its own pair. Both are blocked Bloom filters, with
all bits of a key in one 64-bit word. A task emits only the words it updated, so its shuffle volume
scales with its own input rather than with the size of the whole filter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tracklake.llm.arrays import splitmix64, run_starts, to_binary
from tracklake.llm.membership import SHARD_SCHEMA, ShardedFilter, shard_count
from tracklake.scratch import Workspace

# Together these give a false positive rate of about 1 in 250 for keys that occur only once.
KEYS_PER_WORD = 4
BITS_PER_KEY = 6

_PARTIAL_WORD_DTYPE = np.dtype([("word", "<u4"), ("once", "<u8"), ("twice", "<u8")])


def _locate_bits(keys: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index within its shard and its bitmask for that word."""
    word_hash = splitmix64(keys)
    bit_hash = splitmix64(word_hash)
    bits = [np.uint64(1) << ((bit_hash >> 6 * i) & 63) for i in range(BITS_PER_KEY)]
    return (word_hash % words).astype(np.int64), np.bitwise_or.reduce(bits)


def contains(bits: bytes, keys: np.ndarray) -> np.ndarray:
    words = np.frombuffer(bits, np.uint64)
    word_idx, mask = _locate_bits(keys, len(words))
    return words[word_idx] & mask == mask


def _build_partial_filters(
    keys: np.ndarray, num_shards: int, words: int
) -> pa.RecordBatch:
    """Build both filters for a batch of keys, returning one row of updated words per shard."""
    word_idx, masks = _locate_bits(keys.view(np.uint64), words)
    global_idx, slots = np.unique(
        keys % num_shards * words + word_idx, return_inverse=True
    )
    updates = np.zeros(len(global_idx), _PARTIAL_WORD_DTYPE)
    updates["word"] = global_idx % words
    while len(slots):
        # Insert one key per word in each pass, so each key is checked against earlier keys' bits.
        active_slots, first_idx = np.unique(slots, return_index=True)
        updates["twice"][active_slots] |= (
            updates["once"][active_slots] & masks[first_idx]
        )
        updates["once"][active_slots] |= masks[first_idx]
        is_pending = updates["twice"][slots] & masks != masks
        is_pending[first_idx] = False
        slots = slots[is_pending]
        masks = masks[is_pending]
    shard_starts = run_starts(global_idx // words)
    blocks = to_binary(updates, np.append(shard_starts, len(global_idx)))
    return pa.record_batch(
        {"shard": global_idx[shard_starts] // words, "touched": blocks}
    )


def build_duplicate_filter(keys: DataFrame, workspace: Workspace) -> ShardedFilter:
    """Build a filter containing every duplicate key in a materialised single-column DataFrame."""
    num_keys = keys.count()
    num_shards = shard_count(keys.sparkSession, num_keys)
    words = num_keys // (num_shards * KEYS_PER_WORD) + 1

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_partial_filters(batch[0].to_numpy(), num_shards, words)
            for batch in batches
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_once, seen_twice = np.zeros((2, words), np.uint64)
        for batch in batches:
            shard = batch["shard"][:1]
            for block in batch["touched"].to_pylist():
                updates = np.frombuffer(block, _PARTIAL_WORD_DTYPE)
                seen_twice[updates["word"]] |= updates["twice"] | (
                    seen_once[updates["word"]] & updates["once"]
                )
                seen_once[updates["word"]] |= updates["once"]
        yield pa.record_batch({"shard": shard, "bits": [seen_twice.tobytes()]})

    partial_df = keys.mapInArrow(build, "shard bigint, touched binary")
    merged_df = partial_df.groupBy("shard").applyInArrow(merge, SHARD_SCHEMA)
    return ShardedFilter(workspace.store(merged_df), num_shards, contains)
