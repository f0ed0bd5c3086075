"""Test that streaming results match batch results regardless of batching, order and restarts."""

import random
from dataclasses import replace

import pytest

from tests.support import (
    artist,
    assert_rows_equal,
    assert_df_equal,
    at,
    delivery,
    final_plan,
    june,
    landing_files,
    raw_row,
    create_raw_table,
    response_row,
    responses,
    track,
)
from tracklake.models import dimension
from tracklake.models.staging import STG_ARTISTS, STG_TRACKS, with_record_id
from tracklake.queries.flows import landing_flatten
from tracklake.records import ENTITIES, TRACKS
from tracklake.sources.inputs import InputTables
from tracklake.sources.raw import RawLayer
from tracklake.sources.tables import PartitionedSnapshotTable, SnapshotTable
from tracklake.streaming import base
from tracklake.streaming.artists import ArtistHistory
from tracklake.streaming.base import StreamJob
from tracklake.streaming.features import TrackFeaturePairs
from tracklake.streaming.landing import LandingIngest
from tracklake.streaming.responses import ResponseHealth
from tracklake.streaming.tracks import DailyLeaderboard, LatestTracks


@pytest.fixture
def inputs(spark, tmp_path):
    return InputTables(spark, str(tmp_path / "inputs"))


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")


def append_input(inputs, table_name, df):
    df.write.parquet(f"{inputs.folder}/{table_name}.parquet", mode="append")


def run_with_crash_before_commit(job, stream):
    """Fail after a micro-batch is written but before it is committed, then restart to replay it."""
    original_process = job.process

    def process_and_crash(batch):
        original_process(batch)
        raise RuntimeError("lost")

    job.process = process_and_crash
    with pytest.raises(Exception, match="lost"):
        job.run(stream)
    job.process = original_process
    job.run(stream)


def out_of_order_batches(make_record):
    """Return three overlapping batches of raw rows for a few keys, unordered by day or load time."""
    rng = random.Random(5)
    rows = [
        raw_row(make_record(rng), rng.randint(1, 5), at(rng.randint(5, 8)), ordinal=n)
        for n in range(90)
    ]
    rng.shuffle(rows)
    return [rows[:50], rows[40:85], rows[80:] + [raw_row(None, ordinal=99)]]


def test_micro_batches_use_adaptive_query_execution(spark, inputs, state):
    plans = []

    class PlanCaptureJob(StreamJob):
        def process(self, batch):
            plans.append(final_plan(batch.groupBy("run_date").count()))

    append_input(inputs, "raw_tracks", create_raw_table(spark, [raw_row(None)]))
    PlanCaptureJob(spark, state).run(inputs.stream("raw_tracks"))
    assert plans[0].startswith("AdaptiveSparkPlan")


def test_latest_tracks_match_batch_result(spark, inputs, state):
    def make_record(rng):
        return track(f"t{rng.randrange(12)}", track_name=rng.choice(["A", "B", None]))

    for batch in out_of_order_batches(make_record):
        append_input(inputs, "raw_tracks", create_raw_table(spark, batch))
    job = LatestTracks(spark, state)
    run_with_crash_before_commit(job, inputs.stream("raw_tracks", batch_bytes=1))
    assert_df_equal(job.table.read(), STG_TRACKS.latest(inputs.table("raw_tracks")))


def test_streams_date_partitioned_table(spark, inputs, state):
    df = create_raw_table(spark, [raw_row(track("a"), 1), raw_row(track("a"), 2)])
    df.write.partitionBy("run_date").parquet(f"{inputs.folder}/raw_tracks.parquet")
    job = LatestTracks(spark, state)
    job.run(inputs.stream("raw_tracks"))
    assert_rows_equal(job.table.read().select("track_id", "run_date"), [("a", june(2))])


def test_artist_history_matches_full_rebuild_after_each_batch(spark, inputs, state):
    def make_record(rng):
        return artist(f"Artist {rng.randrange(12)}", followers=rng.randrange(2))

    for batch in out_of_order_batches(make_record):
        append_input(inputs, "raw_artists", create_raw_table(spark, batch))
        job = ArtistHistory(spark, state)
        run_with_crash_before_commit(job, inputs.stream("raw_artists"))
        expected = dimension.build_history(
            STG_ARTISTS.daily(inputs.table("raw_artists"))
        )
        assert_df_equal(job.table.read(), expected)


def test_features_join_tracks_regardless_of_arrival_order(spark, inputs, state):
    def append_rows(table_name, *rows):
        append_input(inputs, table_name, create_raw_table(spark, rows))

    def run_join():
        job = TrackFeaturePairs(spark, state)
        job.run(
            job.interleave(
                inputs.stream("raw_tracks"), inputs.stream("raw_audio_features")
            )
        )
        return job.table.read().select(
            "run_date", "track_id", "has_features", "tempo_category"
        )

    append_rows("raw_tracks", raw_row(track("late"), 1), raw_row(track("late"), 3))
    append_rows("raw_audio_features", raw_row({"track_id": "early", "tempo": 60}, 2))
    assert_rows_equal(
        run_join(), [(june(day), "late", False, "No Data") for day in (1, 3)]
    )

    append_rows("raw_tracks", raw_row(track("early"), 2))
    append_rows(
        "raw_audio_features", raw_row({"track_id": "late", "tempo": 130}, 1, at(30))
    )
    assert_rows_equal(
        run_join(),
        [
            (june(1), "late", True, "Fast"),
            (june(2), "early", True, "Slow"),
            (june(3), "late", False, "No Data"),
        ],
    )


def test_correction_can_lower_artist_leaderboard_rank(spark, inputs, state):
    def track_row(track_id, artist_name, plays, loaded_day, ordinal):
        record = track(track_id, primary_artist_name=artist_name, popularity=plays)
        return raw_row(record, 1, at(loaded_day), ordinal=ordinal)

    artists = SnapshotTable(spark, f"{state}/artists")
    raw_artists = create_raw_table(spark, [raw_row(artist("nova", genres=["pop"]))])
    artists.replace(dimension.build_snapshot(STG_ARTISTS.latest(raw_artists)))
    job = DailyLeaderboard(spark, state, artists)
    append_input(
        inputs,
        "raw_tracks",
        create_raw_table(
            spark, [track_row("a", "Nova", 90, 1, 0), track_row("b", None, 50, 1, 1)]
        ),
    )
    job.run(inputs.stream("raw_tracks"))
    append_input(
        inputs,
        "raw_tracks",
        create_raw_table(spark, [track_row("a", "Nova", 10, 9, 2)]),
    )
    run_with_crash_before_commit(job, inputs.stream("raw_tracks"))
    assert_rows_equal(
        job.table.read().select(
            "artist_rank", "artist_name", "track_count", "total_plays", "primary_genre"
        ),
        [(1, None, 1, 50, None), (2, "Nova", 1, 10, "pop")],
    )


def test_response_health_counts_each_attempt_once(spark, inputs, state):
    def attempt_row(request_id, minutes, status):
        return response_row(
            "deezer track",
            {},
            request_id,
            status=status,
            fetched_at=at(1, minutes / 60),
        )

    job = ResponseHealth(spark, state)
    append_input(
        inputs,
        "api_responses",
        responses(spark, [attempt_row(1, 0, 200), attempt_row(2, 65, 200)]),
    )
    job.run(inputs.stream("api_responses"))
    append_input(
        inputs,
        "api_responses",
        responses(spark, [attempt_row(1, 0, 200), attempt_row(3, 4.99, 429)]),
    )
    run_with_crash_before_commit(job, inputs.stream("api_responses"))
    assert_rows_equal(
        job.table.read().drop("provider", "hour"),
        [(at(1, 0), 2, 1, 1, True), (at(1, 65 / 60), 1, 0, 0, False)],
    )


def test_late_malformed_file_rolls_back_loaded_delivery(spark, inputs, state):
    raw = RawLayer(spark, f"{state}/raw")
    file_ids = iter(range(100))

    def prepare_ingest(rows):
        files_with_ids = [row | {"file_id": next(file_ids)} for row in rows]
        append_input(inputs, "landing_files", landing_files(spark, files_with_ids))
        return LandingIngest(spark, state, raw), inputs.stream("landing_files")

    def get_loaded_ids():
        return [
            row.record_id for row in with_record_id(raw.read(TRACKS), TRACKS).collect()
        ]

    second_delivery = delivery(1, 2, tracks=[track("second")])
    run_with_crash_before_commit(
        *prepare_ingest(delivery(1, 1, tracks=[track("first")]) + second_delivery[:1])
    )
    assert get_loaded_ids() == ["first"]
    # The truncated JSON files are synthetic test data.
    for rows, expected_ids in [
        (second_delivery[1:], ["second"]),
        (delivery(1, 2, tracks="[{")[:1], ["first"]),
        (delivery(1, 1, tracks="[{")[:1], []),
    ]:
        job, stream = prepare_ingest(rows)
        job.run(stream)
        assert get_loaded_ids() == expected_ids


def test_redelivery_overwrites_partition_only_when_complete(spark, inputs, state):
    raw = RawLayer(spark, f"{state}/raw")
    raw.restore({TRACKS: create_raw_table(spark, [raw_row(track("stored"), 1)])})
    files = delivery(1, 2, tracks=[track("redelivered")]) + delivery(1, 3)[:1]
    files_with_ids = [row | {"file_id": file_id} for file_id, row in enumerate(files)]

    def ingest_files(rows):
        append_input(inputs, "landing_files", landing_files(spark, rows))
        LandingIngest(spark, state, raw).run(inputs.stream("landing_files"))
        [record] = with_record_id(raw.read(TRACKS), TRACKS).collect()
        return record.record_id, raw.day_versions(TRACKS)

    assert ingest_files(files_with_ids[:2])[0] == "stored"
    after_redelivery = ingest_files(files_with_ids[2:3])
    assert after_redelivery[0] == "redelivered"
    assert ingest_files(files_with_ids[3:]) == after_redelivery


def test_artist_history_recomputes_only_from_earliest_day_in_batch(spark, state):
    job = ArtistHistory(spark, state)
    processed_rows = []
    job.table = replace(job.table, max_share=1)
    # Followers by day: on-time batches, late batches that split and merge versions, an empty batch.
    for batch_id, followers in enumerate(
        [{1: 5, 2: 5}, {4: 5}, {6: 7}, {3: 7}, {4: 7}, {}]
    ):
        loaded_at = at(9 + batch_id)
        rows = [
            raw_row(artist("Nova", followers=n), d, loaded_at)
            for d, n in followers.items()
        ]
        rows += [raw_row(artist("Echo"), 5)] if batch_id == 0 else []
        job.process(create_raw_table(spark, rows))
        processed_rows += rows
        expected = dimension.build_history(
            STG_ARTISTS.daily(create_raw_table(spark, processed_rows))
        )
        assert_df_equal(job.table.read(), expected)


def test_day_split_across_micro_batches_is_loaded_once(
    spark, inputs, state, stored_plans
):
    files = delivery(1, 1)
    files += [delivery(1, 1, at(2, n), tracks=[track(f"t{n}")])[0] for n in range(17)]
    for index, file in enumerate(files):
        append_input(
            inputs, "landing_files", landing_files(spark, [file | {"file_id": -index}])
        )
    raw = RawLayer(spark, f"{state}/raw")
    for _ in range(2):
        LandingIngest(spark, state, raw).run(
            inputs.stream("landing_files", batch_bytes=1)
        )
    assert sum("posexplode" in plan for plan in stored_plans) == len(ENTITIES)
    assert_df_equal(raw.read(TRACKS), landing_flatten(spark, inputs.folder))


def test_leaderboard_totals_reflect_corrections_and_survive_compaction(
    spark, state, monkeypatch
):
    def make_record(rng):
        name = rng.choice(["Nova", "NOVA", "Echo", None])
        plays = rng.choice([None, 1, 2, 3, 4])
        return track(f"t{rng.randrange(6)}", primary_artist_name=name, popularity=plays)

    def simulate_crash(*_):
        raise OSError("lost")

    monkeypatch.setattr(base, "_BATCHES_PER_COMPACTION", 2)
    artists = SnapshotTable(spark, f"{state}/artists")
    artists.replace(
        dimension.build_snapshot(STG_ARTISTS.latest(create_raw_table(spark, [])))
    )
    incremental_job, single_batch_job = (
        DailyLeaderboard(spark, f"{state}/{n}", artists) for n in range(2)
    )
    batch1, batch2, batch3 = (
        create_raw_table(spark, batch) for batch in out_of_order_batches(make_record)
    )
    single_batch_job.process(batch1.union(batch2).union(batch3))

    incremental_job.process(batch1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(base.DailyJournal, "add", simulate_crash)
        incremental_job.process(batch2)
    incremental_job.process(batch2)
    assert (
        len(
            PartitionedSnapshotTable(spark, f"{state}/0/journal/stg_tracks")
            .read()
            .inputFiles()
        )
        == 5
    )
    incremental_job.process(batch3)
    assert_df_equal(incremental_job.table.read(), single_batch_job.table.read())
