import random
from collections import defaultdict

import pytest

from tests.llm.support import Doc, create_docs_df, edge_case_docs, prose
from tests.support import assert_rows_equal, final_plan
from tracklake.llm import bloom, membership
from tracklake.llm.line_dedup import drop_repeated_lines
from tracklake.scratch import materialise


def key(line):
    return line.encode().strip().lower().decode()


def brute_force(docs, choose):
    docs_by_line = defaultdict(set)
    for doc in docs:
        for line in (doc.text or "").split("\n"):
            docs_by_line[key(line)].add((doc.doc_id, doc.text))

    def should_keep(line, doc_id):
        matches = docs_by_line[key(line)]
        keep_id = choose(
            (match_id for match_id, _ in matches if match_id is not None), default=None
        )
        return len(key(line)) < 20 or len(matches) < 3 or doc_id == keep_id

    for doc in docs:
        lines = (doc.text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(line, doc.doc_id)]
        yield doc.doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def docs_with_shared_lines():
    rng = random.Random(1)
    pool = [
        *(prose(n, 8) for n in range(80)),
        "n" * 19,
        "t" * 20,
        "É" * 20,
        "é" * 20,
        "🎵" * 19,
        "",
    ]

    def sample_line():
        line = rng.choice(pool)
        return rng.choice([line, line.encode().upper().decode(), f" \t{line}\r"])

    return [
        *(
            Doc(n, "\n".join(sample_line() for _ in range(rng.randint(1, 7))))
            for n in range(70)
        ),
        Doc(None, "\n".join(pool)),
        Doc(100, "\n".join([prose("within one document", 9)] * 4)),
        *[Doc(101, prose("three repeats", 9))] * 3,
        *edge_case_docs(),
    ]


@pytest.mark.parametrize("keep, choose", [("first", min), ("last", max)])
def test_line_dedup_matches_brute_force(spark, keep, choose):
    docs = docs_with_shared_lines()
    expected = list(brute_force(docs, choose))
    assert sum(num_dropped for *_, num_dropped in expected) > 100
    assert_rows_equal(
        drop_repeated_lines(create_docs_df(spark, docs), keep=keep), expected
    )


def test_false_positives_from_saturated_sharded_filter_do_not_drop_lines(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "KEYS_PER_WORD", 1000)
    monkeypatch.setattr(membership, "BROADCAST_BYTES", 0)
    docs = docs_with_shared_lines()
    assert_rows_equal(
        drop_repeated_lines(create_docs_df(spark, docs)), brute_force(docs, min)
    )


def test_text_column_is_shuffled_once(cluster_like):
    deduped_df = drop_repeated_lines(
        materialise(create_docs_df(cluster_like, docs_with_shared_lines()))
    )
    deduped_df.collect()
    scans = [line for line in final_plan(deduped_df).splitlines() if "FileScan" in line]
    assert sum("text#" in scan for scan in scans) == 1


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(create_docs_df(spark, [])).count() == 0
