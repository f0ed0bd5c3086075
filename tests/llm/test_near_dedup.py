import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import Doc, create_docs_df, null_last, edge_case_docs, words
from tests.support import assert_rows_equal
from tracklake.llm import components, minhash, near_dedup
from tracklake.llm.minhash import SimilarityConfig
from tracklake.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tracklake.scratch import Workspace


def shingles(text, size):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[n : n + size])
        for n in range(max(1, len(tokens) - size + 1))
        if tokens
    }


def brute_force(docs, config):
    sets = [shingles(doc.text, config.shingle_words) for doc in docs]
    groups = [{n} for n in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        union = len(sets[a] | sets[b]) if sets[a] & sets[b] else None
        if union and Fraction(len(sets[a] & sets[b]), union) >= Fraction(
            str(config.threshold)
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    for doc, doc_shingles, group in zip(docs, sets, groups):
        canonical = min(
            (docs[member] for member in group), key=lambda d: null_last(d.doc_id)
        )
        yield doc.doc_id, len(doc_shingles), canonical.doc_id, doc == canonical


def apply_random_edits(tokens, num_edits, rng):
    edited = list(tokens)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"edit{rng.random()}"
    return edited


def near_duplicate_docs():
    """Return variants of an omitted original, a chain of edits, and threshold boundary pairs."""
    rng = random.Random(2)
    texts = [
        apply_random_edits(words("cloud", 150), rng.randint(1, 6), rng)
        for _ in range(120)
    ]
    texts.append(words("chain", 120))
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    for prefix, short_length in [("at", 19), ("below", 18)]:
        texts += [
            [f"{prefix}{n}" for n in range(length)] for length in (22, short_length)
        ]
    texts += [
        ["Two", "words"],
        ["two\n", "WORDS"],
        ["words", "two"],
        ["two"],
        ["É"],
        ["é"],
    ]
    rng.shuffle(texts)
    return [
        *(Doc(n, " ".join(text)) for n, text in enumerate(texts)),
        Doc(None, "two words"),
    ]


@pytest.mark.parametrize("rule", [SimilarityConfig(3, 0.85), SimilarityConfig()])
def test_groups_match_brute_force(spark, rule):
    docs = near_duplicate_docs() + edge_case_docs()
    assert_rows_equal(
        find_near_duplicates(create_docs_df(spark, docs), rule), brute_force(docs, rule)
    )


def test_splitting_buckets_into_tiles_preserves_groups(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", 8)
    monkeypatch.setattr(components, "EDGES_PER_PART", 50)
    docs = near_duplicate_docs()
    config = SimilarityConfig(3, 0.85)
    assert_rows_equal(
        find_near_duplicates(create_docs_df(spark, docs), config),
        brute_force(docs, config),
    )


def test_large_near_duplicate_group_needs_no_tiling(spark, monkeypatch):
    original_tile_links = near_dedup._tile_links
    tile_row_counts = []

    def spy_tile_links(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_tile_links(tiles, *args)

    monkeypatch.setattr(near_dedup, "_tile_links", spy_tile_links)
    rng = random.Random(3)
    base_tokens = words("hot", 200)
    docs = [
        Doc(n, " ".join(apply_random_edits(base_tokens, 1, rng))) for n in range(1500)
    ]
    docs_df = create_docs_df(spark, docs + docs[:3])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert [row.doc_id for row in deduped_df.collect()] == [0]
    assert tile_row_counts == [0]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_docs_df(spark, [])).count() == 0


@settings(deadline=None)
@given(st.lists(st.text("aAbé \n\x0b ", max_size=20), min_size=1), st.integers(1, 5))
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts, size):
    hash_sets = [
        set(hashes.tolist())
        for hashes in minhash.compute_shingle_sets(pa.array(texts), size)
    ]
    for hash_set, text in zip(hash_sets, texts):
        assert len(hash_set) == len(shingles(text, size))
        assert len(hash_set & hash_sets[0]) == len(
            shingles(text, size) & shingles(texts[0], size)
        )


def test_min_and_max_hashes_are_unbiased_and_together_halve_variance():
    hashes = np.random.default_rng(0).integers(0, 2**64, (1500, 50), np.uint64)
    left = list(hashes[:, :40])
    right = list(hashes[:, 10:])
    matches = minhash.compute_signatures(left, 32) == minhash.compute_signatures(
        right, 32
    )
    assert matches[:, :32].mean() == pytest.approx(0.6, abs=0.01)
    assert matches[:, 32:].mean() == pytest.approx(0.6, abs=0.01)
    assert matches.mean(1).var() < 0.56 * matches[:, :32].mean(1).var()


def test_bitmap_filter_prunes_most_pairs_without_false_negatives():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**64, 150, np.uint64)
    sizes = np.sort(rng.integers(100, 150, 120))
    sets = [np.sort(rng.choice(hashes, size, replace=False)) for size in sizes]
    bitmaps = list(map(minhash.parity_bitmap, sets))
    candidates = minhash.find_candidate_pairs(
        sizes, bitmaps, np.arange(len(sets)), (17, 20)
    )
    candidate_pairs = {(a, b) for a, neighbours in candidates for b in neighbours}
    all_pairs = list(combinations(range(len(sets)), 2))
    similar_pairs = {
        (a, b)
        for a, b in all_pairs
        if minhash.meets_jaccard_threshold(sets[a], sets[b], (17, 20))
    }
    assert len(set(map(len, bitmaps))) > 1
    assert similar_pairs and similar_pairs <= candidate_pairs
    assert len(candidate_pairs - similar_pairs) < len(all_pairs) / 20


def test_connected_components_of_chain_and_star_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_PART", 200)
    edges_df = spark.range(3000).selectExpr(
        "id AS source", "IF(id < 2000, id - 1, 5000) AS target"
    )
    with Workspace(spark) as workspace:
        labels = components.connected_components(edges_df, workspace).collect()
    assert len(labels) == 3002
    assert len({row.label for row in labels}) == 2
    assert len({(row.node < 2000, row.label) for row in labels}) == 2
