import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import Doc, create_docs_df, null_last, edge_case_docs, prose
from tests.support import assert_rows_equal, final_plan
from tracklake.llm import exact_dedup, membership
from tracklake.llm.exact_dedup import (
    Snapshot,
    drop_exact_duplicates,
    find_exact_duplicates,
)


def brute_force(docs):
    groups = defaultdict(list)
    for doc in docs:
        groups[re.sub("[ \t-\r]", "", doc.text or "")].append(doc)
    for content, group in groups.items():
        canonical = min(
            group, key=lambda doc: (-len(doc.text or ""), null_last(doc.doc_id))
        )
        digest = sha256(content.encode()).hexdigest()
        yield from (
            (d.doc_id, canonical.doc_id, len(group), d == canonical, digest)
            for d in group
        )


def copies():
    variants = [
        Doc(n, prose(n % 15).replace(" ", " \t" if n % 4 == 0 else " "))
        for n in range(90)
    ]
    return [*variants, Doc(100, "a b"), Doc(101, "ab"), Doc(102, "AB"), Doc(None, "ab")]


@pytest.mark.parametrize("broadcast_bytes", [0, membership.BROADCAST_BYTES])
def test_exact_duplicates_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(membership, "BROADCAST_BYTES", broadcast_bytes)
    docs = copies() + edge_case_docs()
    assert_rows_equal(
        find_exact_duplicates(create_docs_df(spark, docs)), brute_force(docs)
    )


def test_incremental_dedup_matches_full_dedup(spark, tmp_path):
    docs, snapshots = copies(), []
    for batch_id, batch in enumerate([docs[:10], [], docs[10:40]]):
        snapshot_dir = str(tmp_path / f"batch's {batch_id}")
        snapshots.append(
            Snapshot.write(create_docs_df(spark, batch), snapshot_dir, snapshots)
        )
    reopened = [Snapshot(spark, snapshot.folder) for snapshot in snapshots]
    assert_rows_equal(
        find_exact_duplicates(create_docs_df(spark, docs[40:]), reopened),
        brute_force(docs),
    )
    with pytest.raises(ValueError, match="no finished snapshot"):
        find_exact_duplicates(
            create_docs_df(spark, docs), [Snapshot(spark, str(tmp_path))]
        )


def test_byte_comparison_resolves_digest_collisions(spark, tmp_path, monkeypatch):
    original_entries = exact_dedup._entries
    monkeypatch.setattr(
        exact_dedup,
        "_entries",
        lambda docs: original_entries(docs).withColumn("digest", lit(b"same")),
    )
    snapshot = Snapshot.write(
        create_docs_df(spark, [Doc(1, "old")]), str(tmp_path / "old")
    )
    for text, keep_id in [("new", 2), ("o l d", 2), ("old", 1)]:
        result_df = find_exact_duplicates(
            create_docs_df(spark, [Doc(2, text)]), [snapshot]
        )
        [incoming] = result_df.filter("doc_id = 2").collect()
        assert (incoming.keep_id, incoming.group_size) == (
            keep_id,
            1 if text == "new" else 2,
        )


def test_compare_shuffles_candidates_but_not_bucketed_snapshot(cluster_like, tmp_path):
    snapshot = Snapshot.write(
        create_docs_df(cluster_like, copies()), str(tmp_path / "old")
    )
    compared_df = snapshot.compare(
        exact_dedup._entries(create_docs_df(cluster_like, copies()[:5]))
    )
    assert [row.same for row in compared_df.collect()] == [True] * 5
    assert final_plan(compared_df).count("Exchange hashpartitioning") == 1


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs = copies() + edge_case_docs()
    docs_df = create_docs_df(spark, docs)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = {
        (doc_id, digest)
        for doc_id, _, _, is_canonical, digest in brute_force(docs)
        if is_canonical
    }
    assert_rows_equal(
        deduped_df.select("doc_id", "row_key"),
        [(doc_id, "extra") for doc_id, _ in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_docs_df(spark, [])).count() == 0
