"""Test that archiving moves superseded raw rows with no loss, duplication or change to staging."""

import pytest

from tests.support import assert_rows_equal, at, june, raw_row, create_raw_table, track
from tracklake.models.staging import STG_TRACKS
from tracklake.plans.retention import RawArchive
from tracklake.records import TRACKS
from tracklake.sources.raw import DailyLoad, RawLayer
from tracklake.sources.tables import PartitionedSnapshotTable

ROWS = [
    *[raw_row(track("a"), 1, ordinal=0)] * 2,
    raw_row(None, 1, ordinal=1),
    *[raw_row(track("a"), 2, ordinal=0)] * 2,
    raw_row(track("b", track_name=None), 2, ordinal=1),
    raw_row(track("a"), 9, ordinal=0),
]
EXPECTED_AFTER_ONE_WEEK = [
    (june(1), 0, "archive", 2),
    (june(1), 1, "archive", 1),
    (june(2), 0, "raw", 2),
    (june(2), 1, "archive", 1),
    (june(9), 0, "raw", 1),
]


@pytest.fixture
def archive(spark, tmp_path):
    raw = RawLayer(spark, str(tmp_path / "raw"))
    raw.restore({TRACKS: create_raw_table(spark, ROWS)})
    return RawArchive(raw, str(tmp_path / "archive"))


def get_row_locations(archive):
    return archive.census().select("run_date", "ordinal", "place", "copies")


def test_archiving_is_incremental_and_leaves_recent_partitions_unchanged(
    spark, archive
):
    latest_day_version = archive.raw.day_versions(TRACKS)[june(9)]
    for _ in range(2):
        archive.take_in(7)
        assert_rows_equal(get_row_locations(archive), EXPECTED_AFTER_ONE_WEEK)
    assert archive.raw.day_versions(TRACKS)[june(9)] == latest_day_version
    staged_without_latest_day = STG_TRACKS.latest(
        archive.raw.read(TRACKS, [june(1), june(2)])
    )
    assert_rows_equal(
        staged_without_latest_day.select("track_id", "run_date"), [("a", june(2))]
    )
    archive.take_in(0)
    assert (archive.raw.read(TRACKS).count(), archive.read(TRACKS).count()) == (1, 6)


@pytest.mark.parametrize(
    "stop", ["before archiving", "with the days emptied", "after all"]
)
def test_rerun_completes_interrupted_archiving(spark, archive, monkeypatch, stop):
    original_replace_days = RawLayer.replace_days

    def simulate_crash(store, loads, **_):
        if stop == "with the days emptied":
            loads = {
                TRACKS: DailyLoad(
                    create_raw_table(spark, []), dict.fromkeys(loads[TRACKS].counts, 0)
                )
            }
        if stop != "before archiving":
            original_replace_days(store, loads)
        raise OSError("lost")

    patch_target = (
        (PartitionedSnapshotTable, "replace")
        if stop == "before archiving"
        else (RawLayer, "replace_days")
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(*patch_target, simulate_crash)
        archive.take_in(7)
    reloaded = []
    if stop == "after all":
        archive.raw.restore(
            {
                TRACKS: create_raw_table(
                    spark, [raw_row(track("c"), 1, at(10), ordinal=5)]
                )
            }
        )
        reloaded = [(june(1), 5, "raw", 1)]
    archive.take_in(7)
    assert_rows_equal(get_row_locations(archive), EXPECTED_AFTER_ONE_WEEK + reloaded)
