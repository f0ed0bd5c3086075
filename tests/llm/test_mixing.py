from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest

from tests.llm.support import Doc, create_docs_df, null_last, edge_case_docs, prose
from tests.support import assert_rows_equal, table
from tracklake.llm import queries
from tracklake.llm.mixing import mix_sources, plan_mix, ramp_schedule


def size(text):
    return len((text or "").encode().split())


def schedule(spark, **weights):
    return table(spark, "source string, weights array<double>", weights.items())


def reference_targets(sizes, budget=1.5, cap=2):
    weights = dict(zip(sorted(sizes, key=null_last), cycle([3, 1, 2])))
    targets, remaining = {}, budget * sum(sizes.values())
    while True:
        allocations = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > cap * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = cap * sizes[source]
            remaining -= targets[source]
            del weights[source]


def test_query_samples_each_source_close_to_target(spark, data_dir, corpus):
    docs = corpus.execute("SELECT doc_id, text, source FROM documents").fetchall()
    by_id = {row.doc_id: row for row in queries.source_mix(spark, data_dir).collect()}
    by_source = defaultdict(list)
    for doc_id, text, source in docs:
        assert by_id[doc_id].size == size(text)
        assert by_id[doc_id].taken in (0, size(text), 2 * size(text))
        by_source[source].append(by_id[doc_id])
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows = by_source[source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_plan_handles_caps_and_edge_cases_regardless_of_partitioning(
    spark, cluster_like
):
    sources = ["hot"] * 12 + ["Z", "a", "é", "é", None]
    docs = [Doc(n, prose(n, 400 + n % 90), source=sources[n % 17]) for n in range(340)]
    docs += [*edge_case_docs(), Doc(500, "", source="wordless")]
    plans = [
        plan_mix(df, ramp_schedule(df, (3, 1, 2)), budget=1.5).collect()
        for df in (
            create_docs_df(spark, docs),
            create_docs_df(cluster_like, docs[::-1], partitions=5),
        )
    ]
    assert sorted(map(repr, plans[0])) == sorted(map(repr, plans[1]))
    assert Counter((row.doc_id, row.size) for row in plans[0]) == Counter(
        (doc.doc_id, size(doc.text)) for doc in docs
    )
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += size(doc.text)
    targets = {
        sizes[source]: target for source, target in reference_targets(sizes).items()
    }
    assert {row.source_size: row.target for row in plans[0]} == pytest.approx(targets)
    for row in plans[0]:
        if row.size == 0 or row.target == 2 * row.source_size:
            assert len(row.positions) == (2 if row.size else 0)


def test_output_order_follows_schedule(spark):
    sources = ("fading", "rising", "unlisted")
    docs = [Doc(n, prose(n, 10), source=sources[n % 3]) for n in range(1800)]
    docs_df = create_docs_df(spark, docs)
    schedule_df = schedule(
        spark, fading=[1, 0.5, 0], rising=[0, 0.5, 1], absent=[1, 1, 1]
    )
    mixed_df = mix_sources(docs_df, schedule_df, budget=1.0)
    assert mixed_df.dtypes == docs_df.dtypes
    rows = mixed_df.collect()
    assert Counter(row.source for row in rows) == {"fading": 900, "rising": 900}
    for num_rows, num_rising in enumerate(
        accumulate(row.source == "rising" for row in rows), start=1
    ):
        assert num_rising == pytest.approx(900 * (num_rows / 1800) ** 2, abs=2)

    positions = (
        plan_mix(docs_df, schedule_df, budget=1.0)
        .selectExpr("explode(positions)")
        .collect()
    )
    for index, (position,) in enumerate(sorted(positions)):
        assert position == pytest.approx(10 * index + 5, abs=15)


def test_zero_weight_interval_pauses_source(spark):
    docs = [Doc(n, prose(n, 10), source="ab"[n % 2]) for n in range(200)]
    schedule_df = schedule(spark, a=[1, 0, 0, 0, 1], b=[0, 0, 1, 0, 0])
    sources = [
        row.source
        for row in mix_sources(create_docs_df(spark, docs), schedule_df).collect()
    ]
    assert "".join(sources) == "a" * 50 + "b" * 100 + "a" * 50


def test_handles_empty_input_and_rejects_invalid_schedule(spark):
    empty_df = create_docs_df(spark, [])
    assert_rows_equal(mix_sources(empty_df, ramp_schedule(empty_df, (1,))), [])
    with pytest.raises(ValueError, match="schedule"):
        plan_mix(empty_df, schedule(spark, a=[1, -1]))
