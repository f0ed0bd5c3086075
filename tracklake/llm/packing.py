"""Pack tokenised documents into training windows that mix the sources in target proportions.

Each source is a FIFO queue of tokens, and deficit round-robin fills the windows from the queues.
The windows are grouped into *segments* of bounded size. Each queue's offset at the start of a
segment is known in closed form, so every token is shuffled directly to its segment, and the
segments are packed independently.
"""

import os
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc
from tokenizers import Tokenizer

from tracklake.llm.arrays import (
    bounded_slices,
    flat_bytes,
    limit_batch_size,
    lengths_to_offsets,
    cache_per_worker,
    sorted_distinct,
    to_binary,
)
from tracklake.llm.documents import TEXT_OR_EMPTY
from tracklake.llm.round_robin import Mixture
from tracklake.llm.vocabulary import SLICE_BYTES, WordCache, broadcast_tokenizer
from tracklake.operators.frames import derive, literal_rows, union_by_name, summarise
from tracklake.operators.joins import skew_safe_join
from tracklake.operators.numbering import add_exclusive_prefix_sum
from tracklake.scratch import Workspace, materialise

PIECE_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)
SEGMENT_TOKENS = 1 << 17

# A run is the rows one task read from one file. A cell is one source's rows within a run.
_RUN_KEY = ["file", "block", "task"]
_CELL_KEY = [*_RUN_KEY, "source_key"]


class _TokenEncoder:
    """Encode texts as token ids of type ``dtype``, appending ``end_id`` to each text."""

    def __init__(self, tokenizer_json: str, end_id: int, dtype: str):
        # Disable tokenizer threads because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        vocabulary = self._tokenizer.get_vocab()
        self._sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._sizes[token_id] = len(token.content.encode())
        self._memo = WordCache(self._encode_passages, dtype)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = self._memo(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_passages(self, passages: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        encoded = (
            encode([passage], add_special_tokens=False)[0].ids for passage in passages
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int64)
        return ids, self._sizes[ids]


def _tokenise(docs: DataFrame, by_file: bool, get_encoder) -> DataFrame:
    """Return each row's token ``ids``, token count and token offset within its cell."""
    rows = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(source) AS source",
        f"{'input_file_name()' if by_file else repr('')} AS file",
        f"{'input_file_block_start()' if by_file else '0L'} AS block",
        "spark_partition_id() AS task",
        f"{TEXT_OR_EMPTY} AS text",
    )

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, tokens_per_cell = get_encoder(), Counter()
        for batch in batches:
            for chunk in (
                batch[row_slice]
                for row_slice in bounded_slices(batch["text"], SLICE_BYTES)
            ):
                ids, offsets = encode(chunk["text"])
                token_counts = np.diff(offsets)
                offsets_in_cell = []
                cell_keys = zip(
                    *(chunk[name].to_pylist() for name in ("file", "block", "source"))
                )
                for cell_key, n_tokens in zip(cell_keys, token_counts.tolist()):
                    offsets_in_cell.append(tokens_per_cell[cell_key])
                    tokens_per_cell[cell_key] += n_tokens
                passthrough = {name: chunk[name] for name in chunk.schema.names[:-1]}
                new_columns = {
                    "doc_tokens": token_counts,
                    "in_cell": offsets_in_cell,
                    "ids": to_binary(ids, offsets),
                }
                yield pa.record_batch(passthrough | new_columns)

    return rows.mapInArrow(
        tokenise_batches,
        "doc_id bigint, source string, file string, block bigint, task int, doc_tokens bigint, "
        "in_cell bigint, ids binary",
    )


def _with_queues(
    cells: DataFrame, max_queues: int, weights: Mapping[str | None, float]
) -> tuple[DataFrame, int]:
    """Return the cells with ``weight`` and ``queue`` added, and the number of dedicated queues.

    The largest sources each get a dedicated queue. The rest share two overflow queues numbered
    after those: one for weighted sources and one for unweighted sources.
    """

    def broadcast_lookup(values: Mapping, column: str, data_type: str) -> DataFrame:
        rows = [{"source": source, column: value} for source, value in values.items()]
        lookup = literal_rows(
            cells.sparkSession, rows, f"source string, {column} {data_type}"
        )
        return broadcast(lookup.selectExpr("struct(source) AS source_key", column))

    source_sizes = summarise(cells, ["source_key"], tokens="sum(tokens)")
    largest_sources = (
        source_sizes.orderBy(desc("tokens"), "source_key").limit(max_queues).collect()
    )
    dedicated_queues = {
        row.source_key.source: queue for queue, row in enumerate(largest_sources)
    }
    positive_weights = {
        source: float(weight) for source, weight in weights.items() if weight > 0
    }
    queued = cells.join(
        broadcast_lookup(dedicated_queues, "queue", "int"), "source_key", "left"
    )
    weighted = queued.join(
        broadcast_lookup(positive_weights, "weight", "double"), "source_key", "left"
    )
    return derive(
        weighted,
        queue=f"coalesce(queue, {len(dedicated_queues)} + int(weight IS NULL))",
    ), len(dedicated_queues)


def _with_phases(cells: DataFrame, phases: int) -> DataFrame:
    """Add each cell's ``phase`` by splitting the input into ranges of roughly equal token count."""
    if phases == 1:
        return derive(cells, phase="0")
    runs = derive(summarise(cells, _RUN_KEY, tokens="sum(tokens)"), whole="0")
    run_offsets = add_exclusive_prefix_sum(runs, ["whole"], _RUN_KEY, "tokens", "start")
    total_tokens = cells.selectExpr("sum(tokens)").first()[0]
    return cells.join(
        run_offsets.selectExpr(
            *_RUN_KEY, f"start * {phases} div {total_tokens} AS phase"
        ),
        _RUN_KEY,
    )


def _cumulative_phase_totals(
    cells: DataFrame, phases: int, n_queues: int
) -> np.ndarray:
    """Return each queue's cumulative token count at the end of each phase."""
    totals = np.zeros((phases, n_queues), np.int64)
    for row in summarise(cells, ["phase", "queue"], tokens="sum(tokens)").collect():
        totals[row.phase, row.queue] = row.tokens
    return totals.cumsum(0)


def _build_weighted_mixture(cells: DataFrame, lengths: np.ndarray) -> Mixture:
    """Build a mixture that weights each queue by the total weight of its unexhausted sources."""
    source_sizes = summarise(
        cells.filter("weight > 0"),
        ["source_key", "queue", "weight"],
        tokens="sum(tokens)",
    )
    sources = source_sizes.drop("source_key").toArrow()
    token_counts, weights, queues = (
        sources[name].to_numpy() for name in ("tokens", "weight", "queue")
    )
    return Mixture.by_source_weight(lengths, queues, token_counts, weights)


def _interleave(tokenised: DataFrame, cells: DataFrame) -> DataFrame:
    """Interleave the documents of ``cells`` in their shared queues, adding the ``in_queue`` offset.

    Documents are ordered by the time their source is scheduled to reach their midpoint. Weighted
    sources advance in proportion to their weights, and the rest so that all finish a phase together.
    """
    phase_key = ["source_key", "phase"]
    doc_key = [*_CELL_KEY, "in_cell"]
    rates = summarise(cells, phase_key, pace="coalesce(max(weight), sum(tokens))")
    cell_offsets = skew_safe_join(
        add_exclusive_prefix_sum(cells, phase_key, _RUN_KEY, "tokens", "cell_start"),
        rates,
        phase_key,
    )
    scheduled = skew_safe_join(tokenised, cell_offsets, _CELL_KEY, "inner").selectExpr(
        *doc_key,
        "queue",
        "phase",
        "doc_tokens",
        "(cell_start + in_cell + doc_tokens / 2) / pace AS due",
    )
    queue_offsets = add_exclusive_prefix_sum(
        scheduled, ["queue"], ["phase", "due", *doc_key], "doc_tokens", "in_queue"
    )
    return tokenised.join(
        materialise(queue_offsets.select(*doc_key, "queue", "in_queue")), doc_key
    )


def _split_into_segments(
    queued: DataFrame, mixture: Mixture, size: int, dtype: str
) -> DataFrame:
    """Split documents at the boundaries between segments of ``size`` tokens."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = range(-(-mixture.total // size))
        get_end_offsets = lru_cache(4096)(
            lambda segment: mixture.given((segment + 1) * size)
        )
        for batch in batches:
            parts = []
            span_columns = (
                batch[name].to_pylist() for name in ("queue", "in_queue", "doc_tokens")
            )
            for row_index, (queue, doc_start, n_tokens) in enumerate(
                zip(*span_columns)
            ):
                offset, doc_end = doc_start, doc_start + n_tokens
                while offset < doc_end:
                    segment = bisect_right(
                        segments, offset, key=lambda s: get_end_offsets(s)[queue]
                    )
                    part_end = min(doc_end, int(get_end_offsets(segment)[queue]))
                    parts.append(
                        (
                            row_index,
                            segment,
                            offset,
                            offset - doc_start,
                            part_end - offset,
                        )
                    )
                    offset = part_end
            row_indices, segment, in_queue, start, length = np.array(parts, np.int64).T
            passthrough = batch.select(
                ["doc_id", "source", "doc_tokens", "queue"]
            ).take(row_indices)
            ids = to_binary(
                flat_bytes(batch["ids"])[0].view(dtype), lengths_to_offsets(length)
            )
            new_columns = {
                "segment": segment,
                "in_queue": in_queue,
                "start": start,
                "ids": ids,
            }
            yield pa.record_batch(
                dict(zip(passthrough.schema.names, passthrough.columns)) | new_columns
            )

    return queued.mapInArrow(
        split_batches,
        "doc_id bigint, source string, doc_tokens bigint, queue int, segment bigint, "
        "in_queue bigint, start bigint, ids binary",
    )


def _fill_windows(
    parts: DataFrame, mixture: Mixture, size: int, window: int, dtype: str
) -> DataFrame:
    def pack_segment(rows: pa.Table) -> pa.Table:
        segment_start = rows["segment"][0].as_py() * size
        allocations = mixture.rounds(segment_start, segment_start + size, window)
        # Concatenate the queues, then split at every document or allocation boundary.
        rows = rows.sort_by([("queue", "ascending"), ("in_queue", "ascending")])
        data, byte_offsets = flat_bytes(rows["ids"].combine_chunks())
        ids = data.view(dtype)
        row_starts = byte_offsets // ids.itemsize
        allocation_starts = lengths_to_offsets(allocations.T.ravel())
        boundaries = sorted_distinct(np.concatenate([row_starts, allocation_starts]))
        row_indices = np.searchsorted(row_starts, boundaries[:-1], "right") - 1
        allocation_indices = (
            np.searchsorted(allocation_starts, boundaries[:-1], "right") - 1
        )
        window_offsets = (allocations.cumsum(1) - allocations).T.ravel()
        return pa.table(
            {
                "doc_id": rows["doc_id"].take(row_indices),
                "source": rows["source"].take(row_indices),
                "start": rows["start"].to_numpy()[row_indices]
                + boundaries[:-1]
                - row_starts[row_indices],
                "length": np.diff(boundaries),
                "doc_tokens": rows["doc_tokens"].take(row_indices),
                "sequence_id": segment_start // window
                + allocation_indices % len(allocations),
                "offset": window_offsets[allocation_indices]
                + boundaries[:-1]
                - allocation_starts[allocation_indices],
                "ids": to_binary(ids.astype("<u4"), boundaries),
            }
        )

    return parts.groupBy("segment").applyInArrow(pack_segment, PIECE_SCHEMA)


def pack_documents(
    docs: DataFrame,
    window: int = 1024,
    *,
    weights: Mapping[str | None, float] | None = None,
    phases: int = 1,
    by_file: bool = False,
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Split documents into pieces that fill windows without gaps; only the last window may be short.

    Each document is encoded as its token ids followed by ``end_id``. A piece holds ``length`` tokens
    beginning at ``start``, as little-endian 32-bit ``ids``, and is placed at ``offset`` in the
    window ``sequence_id``.

    By default every window has the source proportions of the whole input. With ``phases``, the
    input is split into up to that many ranges that each keep their own proportions, which preserves
    a curriculum. With ``weights``, sources are mixed in those proportions until exhausted, and
    unweighted sources come last. The ``window`` largest sources get dedicated queues. Smaller ones
    also keep their proportions, but are interleaved by whole document instead of sharing every
    window.

    Documents are queued in DataFrame order. Set ``by_file`` for a DataFrame read directly from
    files to order them by file name and position in the file, regardless of how Spark assigns the
    files to tasks.

    A null or empty text is encoded as just ``end_id``, and a null source is treated as a regular
    source. Every row is packed, including null ids and duplicates. Other columns are ignored, and
    empty input produces an empty result.
    """
    if min(window, phases) < 1 or (weights and phases > 1):
        raise ValueError(
            "window and phases must be positive, and weights exclude phases"
        )
    spark = docs.sparkSession
    limit_batch_size(spark)
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_file)
    max_token_id = max(
        end_id, *Tokenizer.from_str(tokenizer_broadcast.value).get_vocab().values()
    )
    dtype = "<u2" if max_token_id < 1 << 16 else "<u4"

    get_encoder = cache_per_worker(
        spark, lambda: _TokenEncoder(tokenizer_broadcast.value, end_id, dtype)
    )
    tokenised = derive(
        materialise(_tokenise(docs, by_file, get_encoder)), source_key="struct(source)"
    )
    with Workspace(spark) as workspace:
        cells = workspace.store(
            summarise(tokenised, _CELL_KEY, tokens="sum(doc_tokens)")
        )
        cells, n_dedicated = _with_queues(cells, window, weights or {})
        if not n_dedicated:
            return literal_rows(spark, [], PIECE_SCHEMA)
        cells = _with_phases(cells, phases)
        totals = _cumulative_phase_totals(cells, phases, n_dedicated + 2)
        mixture = (
            _build_weighted_mixture(cells, totals[-1])
            if weights
            else Mixture.through(totals)
        )
        cell_offsets = add_exclusive_prefix_sum(
            cells.filter(f"queue < {n_dedicated}"),
            ["queue"],
            _CELL_KEY,
            "tokens",
            "cell_start",
        )
        dedicated_docs = tokenised.join(materialise(cell_offsets), _CELL_KEY)
        queued_dfs = [derive(dedicated_docs, in_queue="cell_start + in_cell")]
        if totals[-1, n_dedicated:].any():
            queued_dfs.append(
                _interleave(tokenised, cells.filter(f"queue >= {n_dedicated}"))
            )

    queued = union_by_name(queued_dfs).select(
        "doc_id", "source", "doc_tokens", "queue", "in_queue", "ids"
    )
    segment_size = window * max(1, SEGMENT_TOKENS // window)
    return _fill_windows(
        _split_into_segments(queued, mixture, segment_size, dtype),
        mixture,
        segment_size,
        window,
        dtype,
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``n_tokens`` and ``piece_lengths``.

    A short sequence is padded to the window with ``pad_id``, unless its length is a power of two.
    """
    sequences = summarise(
        pieces,
        ["sequence_id"],
        n_tokens="sum(length)",
        pieces="sort_array(collect_list(struct(offset, length, ids)))",
    )
    padded_byte_length = f"int(4 * IF(bit_count(n_tokens) = 1, n_tokens, {window}))"
    concatenated_ids = "aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids))"
    pad_hex = pad_id.to_bytes(4, "little").hex()
    return sequences.selectExpr(
        "sequence_id",
        f"rpad({concatenated_ids}, {padded_byte_length}, X'{pad_hex}') AS ids",
        "n_tokens",
        "pieces.length AS piece_lengths",
    )
