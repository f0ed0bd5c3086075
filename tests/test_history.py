"""Tests for the SCD Type 2 dimension and other incrementally maintained tables."""

import itertools
from collections import defaultdict

import pytest

from tests.support import (
    artist,
    assert_rows_equal,
    assert_df_equal,
    at,
    delivery,
    expected_rows,
    june,
    landing_files,
    raw_row,
    create_raw_table,
    table,
    track,
    with_raw_tables,
)
from tracklake.models import dimension, fact
from tracklake.models.staging import STG_ARTISTS, STG_AUDIO_FEATURES, STG_TRACKS
from tracklake.operators.upsert import label_changes
from tracklake.operators.versions import (
    build_versions,
    find_first_change_date,
    merge_versions,
)
from tracklake.plans.incremental import (
    IncrementalFact,
    dimension_table,
    merge_artists,
    merge_deliveries,
)
from tracklake.queries import history
from tracklake.queries.expected import expected_sql
from tracklake.records import ARTISTS, AUDIO_FEATURES, TRACKS
from tracklake.scratch import checkpoint
from tracklake.sources.tables import SnapshotTable

SNAPSHOT_SCHEMA = "id int, valid_from date, content string"


def apply_snapshot(versions, day, content):
    """Apply a snapshot to one key's (day, content) versions using the reference SCD2 rules."""
    if not versions:
        return [(day, content)]
    *closed, (current_day, current_content) = versions
    if content == current_content or day < current_day:
        return versions
    if day > current_day:
        return [*versions, (day, content)]
    if closed and closed[-1][1] == content:
        return closed
    return [*closed, (day, content)]


def to_scd2_rows(key, versions):
    end_dates = [day for day, _ in versions[1:]] + [None]
    return [
        (key, day, content, end, end is None)
        for (day, content), end in zip(versions, end_dates)
    ]


@pytest.mark.parametrize("bounds", [None, "from the first change", "the day alone"])
def test_merge_matches_reference_for_all_short_snapshot_sequences(spark, bounds):
    events = [None, *itertools.product([june(1), june(2), june(3)], "ABC")]
    sequences = list(itertools.product(events, repeat=4))
    target_df = build_versions(table(spark, SNAPSHOT_SCHEMA, []), "id", "content")
    states = [[] for _ in sequences]
    for step in range(4):
        incoming_rows = [
            (key, *seq[step]) for key, seq in enumerate(sequences) if seq[step]
        ]
        snapshot_df = table(spark, SNAPSHOT_SCHEMA, incoming_rows)
        if bounds:
            for day in map(june, (1, 2, 3)):
                day_df = snapshot_df.filter(snapshot_df.valid_from == day)
                start_date = find_first_change_date(target_df, day_df, "id", "content")
                date_range = (
                    (day, day) if bounds == "the day alone" else (start_date, june(30))
                )
                in_scope = target_df.valid_to.isNull() | target_df.valid_to.between(
                    *date_range
                )
                merged_df = merge_versions(
                    target_df.filter(in_scope), day_df, "id", "content"
                )
                target_df = checkpoint(
                    target_df.filter(~in_scope).unionByName(merged_df).coalesce(4)
                )
        else:
            target_df = checkpoint(
                merge_versions(target_df, snapshot_df, "id", "content")
            )
        for key, day, content in incoming_rows:
            states[key] = apply_snapshot(states[key], day, content)
    assert_rows_equal(
        target_df,
        [row for key, state in enumerate(states) for row in to_scd2_rows(key, state)],
    )


def test_history_rebuild_matches_daily_merges(spark):
    counts = {1: 80, 2: 80, 3: 81, 4: 80, 6: None}
    rows = [
        raw_row(artist("Nova", popularity=n, image_url=f"day {d}"), d)
        for d, n in counts.items()
    ]
    daily_df = STG_ARTISTS.daily(create_raw_table(spark, rows))
    rebuilt_df = dimension.build_history(daily_df)
    merged_df = rebuilt_df.limit(0)
    for day in counts:
        snapshot_df = dimension.build_snapshot(
            daily_df.filter(daily_df.run_date == june(day))
        )
        merged_df = checkpoint(dimension.merge(merged_df, snapshot_df))
    assert_df_equal(merged_df, rebuilt_df)
    for day, expected in {
        0: [],
        2: [(80, "day 1")],
        3: [(81, "day 3")],
        5: [(80, "day 4")],
    }.items():
        assert_rows_equal(
            dimension.as_of(rebuilt_df, june(day)).select(
                "listener_count", "image_url"
            ),
            expected,
        )


def create_snapshot(spark, day, *records):
    raw_df = create_raw_table(spark, [raw_row(record, day) for record in records])
    return dimension.build_snapshot(STG_ARTISTS.latest(raw_df))


def test_detect_changes_reports_changed_fields(spark):
    existing_df = create_snapshot(
        spark, 1, artist("Same"), artist("Grown", genres=[]), artist("Absent")
    )
    incoming_df = create_snapshot(
        spark,
        2,
        artist("SAME", image_url="new"),
        artist("Grown", followers=0),
        artist("Fresh"),
    )
    changes_df = dimension.detect_changes(existing_df, incoming_df)
    assert_rows_equal(
        changes_df.select("artist_name_key", "change_type", "changed_fields"),
        [("grown", "changed", "follower_count"), ("fresh", "new", None)],
    )


def test_dimension_schema_evolution_is_additive(spark, tmp_path):
    dim_table = dimension_table(spark, str(tmp_path))
    merge_artists(
        dim_table,
        create_snapshot(spark, 1, artist("Nova", followers=1)).drop("image_url"),
    )
    incoming_df = create_snapshot(
        spark, 2, artist("Nova", followers=2, image_url="new")
    ).drop("source")
    assert_rows_equal(
        merge_artists(dim_table, incoming_df).select("valid_to", "source", "image_url"),
        [(june(2), "spotify", None), (None, None, "new")],
    )


def test_merge_does_not_rewrite_closed_versions_unless_reopened(spark, tmp_path):
    def merge(day, followers):
        merged_df = merge_artists(
            dim_table, create_snapshot(spark, day, artist("Nova", followers=followers))
        )
        return merged_df.select("follower_count", "valid_to")

    def list_first_version_files():
        return dim_table.read(lambda valid_to: valid_to == june(2)).inputFiles()

    dim_table = dimension_table(spark, str(tmp_path))
    merge(1, 10)
    merge(2, 20)
    original_files = list_first_version_files()
    assert_rows_equal(merge(3, 30), [(10, june(2)), (20, june(3)), (30, None)])
    assert_rows_equal(merge(3, 20), [(10, june(2)), (20, None)])
    assert list_first_version_files() == original_files != []
    assert_rows_equal(merge(2, 10), [(10, None)])


def test_deliveries_are_merged_exactly_once_in_landing_order(spark, tmp_path):
    def create_artists(*followers):
        return [artist("Nova", followers=count) for count in followers]

    rows = [
        *delivery(1, 1, at(1), artists=create_artists(10, 99)),
        *delivery(4, 1, at(4), artists=create_artists(40)),
        *delivery(2, 1, at(5), artists=create_artists(20)),
        *delivery(4, 2, at(6), artists=create_artists(10)),
        *delivery(7, 1, at(7), artists=create_artists(70), tracks=...),
    ]
    dim_table = dimension_table(spark, str(tmp_path))
    columns = ["follower_count", "valid_from", "valid_to"]
    merge_deliveries(dim_table, landing_files(spark, rows[:9]))
    assert_rows_equal(
        dim_table.read().select(columns), [(10, june(1), june(4)), (40, june(4), None)]
    )
    for _ in range(2):
        merge_deliveries(dim_table, landing_files(spark, rows))
        assert_rows_equal(dim_table.read().select(columns), [(10, june(1), None)])


def test_merge_matches_reference_for_sample_deliveries(spark, data_dir, duck):
    snapshots = sorted(
        expected_rows(duck, "artist_history"), key=lambda row: row["valid_from"]
    )
    files_sql = f"""
        ({expected_sql("landed_arrays")}) JOIN ({expected_sql("landing_audit")})
        USING (run_date, delivery) WHERE loadable
    """
    deliveries = duck.execute(
        f"SELECT DISTINCT loaded_at, run_date, delivery FROM {files_sql}"
    )
    for _, day, number in sorted(deliveries.fetchall()):
        records_sql = f"""
            SELECT
                unnest(elements)::VARCHAR AS raw_data, loaded_at, run_date,
                [file_id, generate_subscripts(elements, 1)] AS ordinal
            FROM {files_sql} AND entity = 'artists' AND run_date = '{day}' AND delivery = {number}
        """
        snapshots += expected_rows(
            with_raw_tables(duck, lambda _: records_sql), "dim_artists_initial"
        )
    states = defaultdict(list)
    for row in snapshots:
        key = row["artist_name_key"]
        states[key] = apply_snapshot(
            states[key], row["valid_from"], row["artist_surrogate_key"]
        )
    columns = [
        "artist_name_key",
        "valid_from",
        "artist_surrogate_key",
        "valid_to",
        "is_current",
    ]
    assert_rows_equal(
        history.dim_artists_merge(spark, data_dir).select(columns),
        [row for key, state in states.items() for row in to_scd2_rows(key, state)],
    )


def test_upsert_replaces_entire_rows_atomically(spark, tmp_path):
    target = SnapshotTable(spark, str(tmp_path))
    target.upsert(table(spark, "id int, v string", [(1, "kept"), (2, "old")]), ["id"])
    incoming_df = table(spark, "id int, v string", [(2, None), (3, "new")])
    with pytest.raises(Exception, match="lost"):
        target.upsert(incoming_df.filter("raise_error('lost') IS NULL"), ["id"])
    assert_rows_equal(target.read(), [(1, "kept"), (2, "old")])
    for _ in range(4):
        assert_rows_equal(
            target.upsert(incoming_df, ["id"]), [(1, "kept"), (2, None), (3, "new")]
        )
    assert len(list(tmp_path.glob("copy-*"))) == target.copies


def test_artist_and_feature_changes_propagate_to_unchanged_tracks(spark, tmp_path):
    names = ["untouched", "new artist", "new sound", "stale"]
    old_rows = {
        TRACKS: [raw_row(track(name, primary_artist_name=name), 2) for name in names],
        ARTISTS: [raw_row(artist("untouched", followers=1), 2)],
        AUDIO_FEATURES: [raw_row({"track_id": "fresh", "tempo": 99}, 2)],
    }
    new_rows = {
        TRACKS: [
            raw_row(track("fresh", primary_artist_name="untouched"), 3),
            raw_row(track("stale", popularity=5), 1),
        ],
        ARTISTS: [raw_row(artist("New Artist", followers=7), 3)],
        AUDIO_FEATURES: [raw_row({"track_id": "new sound", "tempo": 120}, 3)],
    }
    fact_table = IncrementalFact(spark, str(tmp_path))
    before_df = fact_table.merge(
        {entity: create_raw_table(spark, rows) for entity, rows in old_rows.items()}
    )
    after_df = fact_table.merge(
        {entity: create_raw_table(spark, rows) for entity, rows in new_rows.items()}
    )
    actions_df = label_changes(before_df, after_df, ["track_id"]).select(
        "track_id", "action"
    )
    assert dict(actions_df.collect()) == {
        "untouched": "unchanged",
        "stale": "unchanged",
        "new artist": "updated",
        "new sound": "updated",
        "fresh": "inserted",
    }
    raw_tables = {
        entity: create_raw_table(spark, old_rows[entity] + new_rows[entity])
        for entity in old_rows
    }
    rebuilt_df = fact.build(
        STG_TRACKS.latest(raw_tables[TRACKS]),
        STG_AUDIO_FEATURES.latest(raw_tables[AUDIO_FEATURES]),
        dimension.build_snapshot(STG_ARTISTS.latest(raw_tables[ARTISTS])),
    )
    fact_table.merge(
        {entity: create_raw_table(spark, rows) for entity, rows in new_rows.items()}
    )
    assert_df_equal(fact_table.read(), rebuilt_df)
