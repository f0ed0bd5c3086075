"""A keyed table matches a dict given the same updates, regardless of when it is compacted."""

import random

import pytest

from tests.support import assert_rows_equal, june, table
from tracklake.operators.frames import summarise
from tracklake.sources import folders
from tracklake.sources.tables import (
    PartitionedSnapshotTable,
    MergeOnReadTable,
    SnapshotTable,
)

SCHEMA = "id int, score int"


@pytest.fixture
def base(spark, tmp_path):
    return SnapshotTable(spark, str(tmp_path / "a table"))


def highest(rows):
    return summarise(rows, ["id"], score="max(score)")


@pytest.mark.parametrize(
    ("combine", "keep"), [(None, lambda old, new: new), (highest, max)]
)
def test_reads_include_all_upserts_before_and_after_compaction(
    spark, base, combine, keep
):
    target = MergeOnReadTable(base, ["id"], combine, max_changes=3, max_share=1)
    rng, expected = random.Random(7), {}
    for step in range(5):
        updates = {key: rng.randrange(100) for key in rng.sample(range(8), 4)}
        written = target.upsert(table(spark, SCHEMA, updates.items()))
        assert_rows_equal(written, updates.items())
        expected |= {
            key: keep(expected.get(key, 0), score) for key, score in updates.items()
        }
        assert_rows_equal(target.read(), expected.items())
        assert len(base.labels()) == 1 + step // 3


def test_only_large_upserts_rewrite_large_base_table(spark, base):
    def make_df(row_count, version):
        ids = spark.range(row_count, numPartitions=1)
        return ids.selectExpr(
            "id", f"{version} AS edition", "md5(string(id)) AS payload"
        )

    target = MergeOnReadTable(base, ["id"])
    target.upsert(make_df(5000, 1))
    target.upsert(make_df(10, 2))
    assert len(base.labels()) == 1
    assert_rows_equal(target.read().groupBy("edition").count(), [(1, 4990), (2, 10)])
    target.upsert(make_df(3000, 3))
    assert len(base.labels()) == 2
    assert_rows_equal(base.read().groupBy("edition").count(), [(1, 2000), (3, 3000)])


def test_large_upsert_is_combined_in_one_pass(spark, base, stored_plans):
    target = MergeOnReadTable(base, ["id"], highest)
    target.upsert(table(spark, SCHEMA, [(1, 5), (2, None), (3, None), (4, 1)]))
    target.upsert(
        table(spark, SCHEMA, [(1, 2), (2, 7), (2, 7), (4, None), (5, 1), (5, 3)])
    )
    assert_rows_equal(base.read(), [(1, 5), (2, 7), (3, None), (4, 1), (5, 3)])
    assert stored_plans[-1].count("FileScan") == 2
    assert "Join" not in stored_plans[-1]


def test_upsert_replaces_all_rows_per_key_and_supports_new_columns(spark, base):
    target = MergeOnReadTable(base, ["id"], max_share=1)
    for updates in (
        [(1, 1), (1, 2), (2, 1)],
        [(1, 3), (1, 4), (1, 5)],
        [],
        [(1, 6), (1, None)],
    ):
        target.upsert(table(spark, SCHEMA, updates))
    assert_rows_equal(target.read(), [(1, 6), (1, None), (2, 1)])
    target.upsert(table(spark, "id int, note string", [(2, "new")]))
    assert_rows_equal(target.read(), [(1, 6, None), (1, None, None), (2, None, "new")])


def test_uncommitted_upsert_is_not_visible(spark, base, monkeypatch):
    def fail_commit(*_):
        raise OSError("lost")

    target = MergeOnReadTable(base, ["id"], max_share=1)
    target.upsert(table(spark, SCHEMA, [(1, 1)]))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(folders, "create_marker", fail_commit)
        target.upsert(table(spark, SCHEMA, [(1, 2)]))
    assert_rows_equal(target.read(), [(1, 1)])
    target.upsert(table(spark, SCHEMA, [(3, 3)]))
    assert_rows_equal(target.read(), [(1, 1), (3, 3)])


def test_stale_changes_do_not_reappear_when_folder_is_reused(spark, base):
    target = MergeOnReadTable(base, ["id"], max_share=1)
    for score in (1, 2):
        target.upsert(table(spark, SCHEMA, [(1, score)]))
    for _ in range(base.copies):
        target.replace(table(spark, SCHEMA, [(1, 3)]))
    assert_rows_equal(target.read(), [(1, 3)])


def test_partitioned_table_atomically_replaces_only_selected_partitions(
    spark, tmp_path
):
    def make_df(versions_by_day):
        return table(spark, "day date, edition int", versions_by_day.items())

    target, expected = (
        PartitionedSnapshotTable(spark, str(tmp_path / "a table"), "day", copies=2),
        {},
    )
    days = [None, june(1), june(2), june(3)]
    rng = random.Random(2)
    for version in range(8):
        selected_days = rng.sample(days, 3)
        updates = dict.fromkeys(selected_days[: version % 4], version)
        target.replace(make_df(updates), only=selected_days.__contains__)
        expected = {
            day: old for day, old in expected.items() if day not in selected_days
        } | updates
        assert_rows_equal(target.read(), expected.items())
    with pytest.raises(Exception, match="lost"):
        target.replace(make_df(expected).filter("raise_error('lost') IS NULL"))
    assert_rows_equal(target.read(), expected.items())
