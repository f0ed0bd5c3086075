import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    Doc,
    create_docs_df,
    reference_token_ids,
    edge_case_docs,
    prose,
)
from tracklake.llm import packing, queries
from tracklake.llm.packing import assemble_sequences, pack_documents
from tracklake.llm.round_robin import Mixture


def get_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def group_by_window(pieces, window_size):
    """Group pieces by window, asserting that they are contiguous."""
    windows, position = defaultdict(list), 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, window_size)
        assert 0 < piece.length <= window_size - piece.offset
        windows[piece.sequence_id].append(piece)
        position += piece.length
    return list(windows.values())


def tokens_by_source(pieces):
    return sum((Counter({piece.source: piece.length}) for piece in pieces), Counter())


def assert_round_trip(docs, windows):
    """Assert that each source's pieces, read in packing order, rebuild its documents in order."""
    reconstructed = defaultdict(list)
    for piece in (piece for window in windows for piece in window):
        if piece.start == 0:
            reconstructed[piece.source].append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(reconstructed[piece.source][-1][2])
        reconstructed[piece.source][-1][2].extend(get_token_ids(piece))
    expected = defaultdict(list)
    for doc in docs:
        token_ids = [*reference_token_ids(doc.text), 0]
        expected[doc.source].append((doc.doc_id, len(token_ids), token_ids))
    assert reconstructed == expected


def multi_source_docs(count=300):
    return [Doc(n, prose(n, n % 120), source="aaabbc"[n % 6]) for n in range(count)]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 400), st.integers(0, 5)), min_size=1, max_size=12
    ),
    st.integers(1, 40),
    st.integers(1, 6),
)
def test_rounds_fill_windows_and_drain_queues_for_any_partitioning(
    queues, window_size, windows_per_partition
):
    lengths, weights = map(np.array, zip(*queues))
    mixture = Mixture.by_weight(lengths, weights)
    partition_size = window_size * windows_per_partition
    allocations = np.vstack(
        [
            mixture.rounds(n, n + partition_size, window_size)
            for n in range(0, mixture.total, partition_size)
        ]
    )
    assert (allocations >= 0).all() and (allocations.sum(0) == lengths).all()
    assert (allocations.sum(1)[:-1] == window_size).all()


def test_fractional_token_share_carries_across_windows_and_partitions():
    lengths = np.array([9000, 970, 30])
    mixture = Mixture.through(lengths[None])
    allocations = np.vstack(
        [mixture.rounds(n, n + 40, 10) for n in range(0, 10_000, 40)]
    )
    expected_cumulative = np.outer(np.arange(1, 1001) / 1000, lengths)
    assert np.abs(allocations.cumsum(0) - expected_cumulative).max() <= 1


def test_packs_each_token_once_and_windows_match_corpus_proportions(spark, monkeypatch):
    monkeypatch.setattr(packing, "SEGMENT_TOKENS", 3000)
    docs = multi_source_docs() + edge_case_docs()
    pieces = pack_documents(create_docs_df(spark, docs), window=256).collect()
    windows = group_by_window(pieces, 256)
    totals = tokens_by_source(pieces)
    assert_round_trip(docs, windows)
    for counts in map(tokens_by_source, windows[:-1]):
        assert all(
            abs(counts[s] - 256 * n / totals.total()) <= 2 for s, n in totals.items()
        )


def test_weights_apply_until_sources_are_exhausted(spark):
    docs = multi_source_docs()
    windows = group_by_window(
        pack_documents(
            create_docs_df(spark, docs), 100, weights={"a": 1, "b": 3}
        ).collect(),
        100,
    )
    assert_round_trip(docs, windows)
    mixes = Counter(
        tuple(sorted(tokens_by_source(window).items())) for window in windows
    )
    expected = {(("a", 25), ("b", 75)), (("a", 100),), (("c", 100),)}
    assert sum(mixes[mix] for mix in expected) >= len(windows) - 4 and expected <= set(
        mixes
    )


def test_phases_follow_file_order(spark, tmp_path):
    docs = [Doc(n, prose(n, 20 + n), source="ab"[n >= 100]) for n in range(200)]
    create_docs_df(spark, docs, partitions=8).write.parquet(
        docs_path := str(tmp_path / "docs")
    )
    pieces = pack_documents(
        spark.read.parquet(docs_path), 128, phases=64, by_file=True
    ).collect()
    windows = group_by_window(pieces, 128)
    assert_round_trip(docs, windows)
    assert set(tokens_by_source(windows[0])) == {"a"}
    assert set(tokens_by_source(windows[-2])) == {"b"}


def test_handles_more_sources_than_tokens_per_window(spark):
    docs = [Doc(n, prose(n, n % 9), source=f"site {n % 30}") for n in range(90)]
    assert_round_trip(
        docs,
        group_by_window(
            pack_documents(create_docs_df(spark, docs), window=8).collect(), 8
        ),
    )


@pytest.mark.parametrize("weights", [None, {"a": 1, "c": 2, "d": 1}])
def test_shared_queue_preserves_source_proportions(spark, weights):
    sizes = {"a": 200, "b": 160, "c": 120, "d": 80, "e": 40}
    docs = [
        Doc(n, None, source=source)
        for n, source in enumerate(Counter(sizes).elements())
    ]
    windows = group_by_window(
        pack_documents(
            create_docs_df(spark, docs), window=2, weights=weights
        ).collect(),
        2,
    )
    assert_round_trip(docs, windows)
    shares, packed = Counter(weights or sizes), Counter()
    for window in windows[:100]:
        packed += tokens_by_source(window)
        assert all(
            abs(packed[s] - packed.total() * shares[s] / shares.total()) <= 2
            for s in sizes
        )


@pytest.mark.parametrize(
    "count, last", [(20, [0] * 4), (21, [0] * 5 + [7] * 11), (0, None)]
)
def test_pads_last_sequence_unless_length_is_power_of_two(spark, count, last):
    pieces_df = pack_documents(
        create_docs_df(spark, [Doc(n, None) for n in range(count)]), window=16
    )
    sequences = [
        get_token_ids(row)
        for row in sorted(assemble_sequences(pieces_df, 16, pad_id=7).collect())
    ]
    assert sequences == ([[0] * 16, last] if count else [])


def test_packed_pieces_query_matches_reference_tokenizer(spark, data_dir, sample_texts):
    tokens_by_doc = {
        n: np.array([*reference_token_ids(text), 0], "<u4")
        for n, text in sample_texts.items()
    }
    offsets = Counter()
    for window in group_by_window(
        queries.packed_pieces(spark, data_dir).collect(), 1024
    ):
        for piece in window:
            tokens = tokens_by_doc[piece.doc_id]
            assert (piece.start, piece.doc_tokens) == (
                offsets[piece.doc_id],
                len(tokens),
            )
            assert piece.ids_crc32 == zlib.crc32(
                tokens[piece.start : piece.start + piece.length]
            )
            offsets[piece.doc_id] += piece.length
    assert offsets == {doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()}
