"""Test that incremental staging matches a full rebuild and parses only the required raw data."""

import os
import random
from contextlib import contextmanager

import pytest

from tests.support import (
    assert_rows_equal,
    assert_df_equal,
    at,
    june,
    raw_row,
    create_raw_table,
    track,
)
from tracklake.models.staging import STG_TRACKS
from tracklake.plans.latest import LatestRecords
from tracklake.records import TRACKS
from tracklake.sources import folders
from tracklake.sources.raw import DailyLoad, RawLayer
from tracklake.sources.tables import SnapshotTable

PLAYS = STG_TRACKS.only("play_count")


@pytest.fixture
def raw(spark, tmp_path):
    return RawLayer(spark, str(tmp_path / "raw"))


@pytest.fixture
def stored(spark, tmp_path):
    return LatestRecords(SnapshotTable(spark, str(tmp_path / "staged")), PLAYS)


def load(raw, day, track_ids, plays=None, loaded_at=None):
    rows = [
        raw_row(track(key, popularity=plays or day), day, loaded_at)
        for key in track_ids
    ]
    raw.replace_days(
        {TRACKS: DailyLoad(create_raw_table(raw.spark, rows), {june(day): len(rows)})}
    )
    return raw


def plays(staged_df):
    return dict(staged_df.select("track_id", "play_count").collect())


def overwrite_preserving_mtime(file, content):
    """Overwrite a file but keep its mtime; a size or mtime change marks a partition as replaced."""
    original_stat = file.stat()
    file.write_bytes(content)
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@contextmanager
def unreadable(folder):
    """Temporarily corrupt the Parquet files with zero bytes to verify that none is read."""
    contents = {file: file.read_bytes() for file in folder.glob("*.parquet")}
    assert contents
    for file, content in contents.items():
        overwrite_preserving_mtime(file, bytes(len(content)))
    yield
    for file, content in contents.items():
        overwrite_preserving_mtime(file, content)


def test_history_is_parsed_only_for_records_deleted_by_reload(raw, stored, tmp_path):
    assert plays(stored.follow(load(raw, 1, "ab"))) == {"a": 1, "b": 1}
    with unreadable(tmp_path / "raw" / "tracks" / f"run_date={june(1)}"):
        assert plays(stored.follow(load(raw, 2, "bc"))) == {"a": 1, "b": 2, "c": 2}
        assert plays(stored.follow(load(raw, 2, "cb", plays=7))) == {
            "a": 1,
            "b": 7,
            "c": 7,
        }
        assert plays(stored.peek(raw)) == {"a": 1, "b": 7, "c": 7}
    assert plays(stored.peek(load(raw, 2, "c"))) == {"a": 1, "b": 1, "c": 2}
    assert plays(stored.follow(raw)) == {"a": 1, "b": 1, "c": 2}
    assert plays(stored.follow(load(raw, 1, ""))) == {"c": 2}


def test_random_loads_and_reloads_match_full_rebuild(raw, stored):
    rng = random.Random(11)
    for version in range(1, 9):
        keys = rng.sample("abcdefgh", rng.randint(0, 6))
        load(raw, rng.randint(1, 3), keys, version, at(rng.randint(4, 6)))
        assert_df_equal(stored.follow(raw), PLAYS.latest(raw.read(TRACKS)))


def test_deletes_apply_after_crash_between_merge_and_ledger_write(
    raw, stored, monkeypatch
):
    stored.follow(load(raw, 1, "a"))
    with monkeypatch.context() as patch:
        patch.setattr(folders, "write_lines", lambda *_: None)
        stored.follow(load(raw, 2, "ab"))
    assert plays(stored.follow(load(raw, 2, "c"))) == {"a": 1, "c": 2}


def test_small_new_partition_is_added_without_reading_existing_records(
    raw, stored, tmp_path
):
    rng = random.Random(5)
    keys = [f"t{rng.getrandbits(128):x}" for _ in range(2000)]
    stored.follow(load(raw, 1, keys))
    with unreadable(tmp_path / "staged" / "copy-1"):
        staged_df = stored.follow(load(raw, 2, [keys[0], "new", "new", None]))
    assert_rows_equal(
        staged_df.select("track_id", "play_count"),
        (dict.fromkeys(keys, 1) | {keys[0]: 2, "new": 2}).items(),
    )


def test_deletes_apply_with_truncated_ledger(spark, raw, stored, tmp_path):
    def truncate_ledger(num_lines):
        ledger_path = str(tmp_path / "staged" / "_days")
        folders.write_lines(
            spark, ledger_path, folders.read_lines(spark, ledger_path)[:num_lines]
        )

    stored.follow(load(load(raw, 1, "a"), 2, "ab"))
    truncate_ledger(2)
    assert plays(stored.follow(raw)) == {"a": 2, "b": 2}
    truncate_ledger(1)
    assert plays(stored.follow(load(raw, 2, "c"))) == {"a": 1, "c": 2}


def test_model_change_triggers_rebuild(spark, raw, stored, tmp_path):
    stored.follow(load(raw, 1, "a"))
    widened_table = LatestRecords(
        SnapshotTable(spark, str(tmp_path / "staged")), STG_TRACKS
    )
    assert widened_table.follow(raw).columns == list(STG_TRACKS.columns)


def test_detects_every_external_partition_overwrite(spark, raw, stored, tmp_path):
    stored.follow(load(load(raw, 1, "a"), 2, "b"))
    for version in range(3, 9):
        df = create_raw_table(spark, [raw_row(track("b", popularity=version), 2)]).drop(
            "run_date"
        )
        df.write.parquet(f"{tmp_path}/raw/tracks/run_date={june(2)}", mode="overwrite")
        assert plays(stored.follow(raw)) == {"a": 1, "b": version}
