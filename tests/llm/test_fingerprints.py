from hashlib import sha256
from itertools import pairwise
from statistics import mean

import pytest

from tests.llm.support import Doc, create_docs_df, edge_case_docs, prose, words
from tests.support import final_plan, table
from tracklake.llm import fingerprints, queries
from tracklake.llm.fingerprints import compare_with_next, fingerprint


def parse_anchors(encoded):
    return [divmod(int(digits, 16), 1 << 32) for digits in encoded.split()]


def jaccard(left, right):
    kmer_sets = [
        {kmer for _, kmer in parse_anchors(encoded)} for encoded in (left, right)
    ]
    return len(kmer_sets[0] & kmer_sets[1]) / len(kmer_sets[0] | kmer_sets[1])


def edit(text, next_text):
    half = len(text) // 2
    return text[: len(text) - half] + next_text[:half]


@pytest.mark.parametrize("k, s", [(6, 2), (9, 3), (4, 1), (3, 2)])
def test_anchors_are_closed_syncmers(spark, k, s):
    tokens = words("syncmers", 400) + ["tie"] * 12
    smers_df = table(
        spark, "inner array<string>", [(tokens[n : n + s],) for n in range(413 - s)]
    )
    smer_hashes = [row[0] for row in smers_df.selectExpr("hash(inner)").collect()]
    windows = [smer_hashes[n : n + k - s + 1] for n in range(413 - k)]
    expected = [
        n for n, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]

    [row] = fingerprint(
        create_docs_df(spark, [Doc(1, " ".join(tokens))]), k, s
    ).collect()
    anchors = dict(parse_anchors(row.fingerprint))
    assert list(anchors) == expected
    assert max(next_pos - pos for pos, next_pos in pairwise(expected)) <= k - s
    hash_kmer_pairs = {
        (kmer_hash, tuple(tokens[pos : pos + k])) for pos, kmer_hash in anchors.items()
    }
    assert (
        len(hash_kmer_pairs)
        == len(set(anchors.values()))
        == len({kmer for _, kmer in hash_kmer_pairs})
    )


def test_shifted_passage_matches_at_constant_offset(spark):
    passage = words("passage", 100)
    texts = [" ".join(words(n, n) + passage + words(-n, 30)) for n in (10, 47)]
    pair_df = table(spark, "a string, b string", [texts])
    decoded = fingerprints.decode_anchors(
        fingerprints.encode_anchors(fingerprints.anchors("a"))
    )
    [matches] = pair_df.selectExpr(
        fingerprints.matches(decoded, fingerprints.anchors("b"))
    ).first()
    assert {match.other_place - match.place for match in matches} == {37}
    assert matches[0].place < 14 and matches[-1].place > 100


def test_texts_sharing_nine_word_passage_share_an_anchor(spark):
    texts = [
        " ".join([*[f"before{side}"] * (n % 4), *words(n, 9), *[f"after{side}"] * side])
        for n in range(200)
        for side in (0, 1)
    ]
    rows = sorted(fingerprint(create_docs_df(spark, list(enumerate(texts)))).collect())
    assert all(
        jaccard(a.fingerprint, b.fingerprint) for a, b in zip(rows[::2], rows[1::2])
    )


def test_text_without_spaces_has_many_anchors(spark):
    cjk_text = "".join(chr(0x4E00 + n * n % 997) for n in range(300))
    [row] = fingerprint(create_docs_df(spark, [Doc(1, cjk_text)])).collect()
    assert len(row.anchors) > 80


def test_compare_with_next_handles_edge_cases(spark):
    docs = edge_case_docs()
    compared_df = compare_with_next(create_docs_df(spark, docs))
    rows = compared_df.collect()
    assert sorted((repr(row.doc_id), row.n_chars) for row in rows) == sorted(
        (repr(doc.doc_id), len(doc.text or "")) for doc in docs
    )
    by_id = {row.doc_id: row for row in rows}
    assert by_id[9001].fingerprint == by_id[9002].fingerprint
    assert (by_id[9001].near_edited, by_id[9001].near_next) == (1.0, 1.0)
    assert by_id[9004].edited_text == edit(docs[3].text, docs[4].text)
    assert sorted(row.near_next for row in rows if row.doc_id == 9008) == [0.0, 1.0]
    plan = final_plan(compared_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_compare_with_next_handles_single_document_and_empty_input(spark):
    [row] = compare_with_next(create_docs_df(spark, [Doc(5, prose(5))])).collect()
    assert (row.edited_text, row.near_next) == (edit(prose(5), prose(5)), 1.0)
    assert compare_with_next(create_docs_df(spark, [])).collect() == []


def test_query_distinguishes_edited_copy_from_next_document(
    spark, data_dir, sample_texts
):
    rows = sorted(queries.document_fingerprints(spark, data_dir).collect())
    assert [row.doc_id for row in rows] == sorted(sample_texts)
    edited_docs, fingerprint_by_text = [], {}
    for row, next_row in pairwise([*rows, rows[0]]):
        text = sample_texts[row.doc_id]
        edited_docs.append(Doc(row.doc_id, edit(text, sample_texts[next_row.doc_id])))
        assert row.n_chars == len(text)
        assert row.edited_sha256 == sha256(edited_docs[-1].text.encode()).hexdigest()
        assert row.near_edited == jaccard(row.fingerprint, row.edited_fingerprint)
        assert row.near_next == jaccard(row.fingerprint, next_row.fingerprint)
        assert fingerprint_by_text.setdefault(text, row.fingerprint) == row.fingerprint
    recomputed = (
        fingerprint(create_docs_df(spark, edited_docs)).select("fingerprint").collect()
    )
    assert [row.fingerprint for row in recomputed] == [
        row.edited_fingerprint for row in rows
    ]
    assert (
        mean(row.near_edited > row.near_next for row in rows if row.n_chars > 200)
        > 0.99
    )
