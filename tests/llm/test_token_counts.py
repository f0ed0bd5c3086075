import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_docs_df,
    reference_token_ids,
    library_tokenizer,
    edge_case_docs,
    prose,
)
from tests.support import assert_rows_equal, final_plan
from tracklake.llm import queries, vocabulary
from tracklake.llm.token_counts import TokenCounter, count_merges, count_tokens

FRAGMENTS = [*" \n\t\r\x0b\x1c\x85   　é'.,!a1", "  ", "'s", "the", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(library_tokenizer().to_str())


def test_merges_lowest_rank_first_then_leftmost():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("abc", {("a", "b"): 0, ("b", "c"): 1, ("ab", "c"): 2}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("", {}) == 0


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_counts_match_reference_tokenizer_for_any_text(counter, texts):
    assert counter(pa.array(texts)).to_pylist() == [
        len(reference_token_ids(text)) for text in texts
    ]


def test_word_cache_eviction_does_not_change_counts(counter, monkeypatch):
    monkeypatch.setattr(vocabulary, "_REMEMBERED_WORDS", 50)
    for text in map(prose, range(5)):
        assert counter(pa.array([text])).to_pylist() == [len(reference_token_ids(text))]


def test_counts_edge_case_rows_without_shuffle(spark):
    docs = edge_case_docs()
    docs_df = create_docs_df(spark, docs).selectExpr("*", "'stale' AS n_tokens")
    counts_df = count_tokens(docs_df).select("doc_id", "n_bytes", "n_tokens")
    expected = [
        (d.doc_id, len((d.text or "").encode()), len(reference_token_ids(d.text)))
        for d in docs
    ]
    assert_rows_equal(counts_df, expected)
    assert "Exchange" not in final_plan(counts_df)
    assert count_tokens(create_docs_df(spark, [])).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            create_docs_df(spark, []),
            f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
        )


def test_token_counts_query_matches_reference_tokenizer(spark, data_dir, sample_texts):
    counts = {
        doc_id: len(reference_token_ids(text)) for doc_id, text in sample_texts.items()
    }
    expected = [
        (n, len(sample_texts[n].encode()), count, count > 512)
        for n, count in counts.items()
    ]
    assert_rows_equal(queries.token_counts(spark, data_dir), expected)
