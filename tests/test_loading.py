"""Test that landing and loading overwrite only whole date partitions. Bad files are synthetic."""

import json

import pytest

from tests.support import (
    artist,
    assert_rows_equal,
    at,
    deezer_items,
    delivery,
    june,
    landing_files,
    lastfm_chart_responses,
    raw_row,
    create_raw_table,
    response_row,
    responses,
    spotify_item,
    track,
)
from tracklake.models.staging import parse_records, with_record_id
from tracklake.plans import archive, load
from tracklake.plans.extract import extract, extract_to_folder
from tracklake.records import ARTISTS, AUDIO_FEATURES, ENTITIES, TRACKS
from tracklake.sources.inputs import InputTables
from tracklake.sources.landing import LandingZone
from tracklake.sources.raw import RawLayer


@pytest.fixture
def raw(spark, tmp_path):
    """Return a raw layer seeded with one record per table on each of days 1, 2 and 3."""
    layer = RawLayer(spark, str(tmp_path / "raw"))
    seed_rows = [
        raw_row({"track_id": "old", "artist_id": "old"}, day) for day in (1, 2, 3)
    ]
    layer.restore({entity: create_raw_table(spark, seed_rows) for entity in ENTITIES})
    return layer


def ids_by_day(raw, entity):
    record_ids = {}
    for row in with_record_id(raw.read(entity), entity).orderBy("ordinal").collect():
        record_ids.setdefault(row.run_date.day, []).append(row.record_id)
    return record_ids


def landed(landing_dir, entity, day):
    files = (landing_dir / entity / f"run_date={june(day)}").glob("*.json")
    records = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    return sorted(records, key=lambda record: record["ordinal"])


def test_latest_valid_delivery_overwrites_partition_even_when_empty(spark, raw):
    files_df = landing_files(
        spark,
        [
            *delivery(1, 1, tracks=[track("superseded")], artists=[artist("Nova")]),
            *delivery(1, 2, tracks=[track("a"), None]),
            *delivery(
                1, 2, at(1, 23), tracks=[track("b")], artists=..., audio_features=...
            ),
            *delivery(1, 3, tracks='[{"track_id": "cut'),
            *delivery(2, 1, tracks=[track("lonely")], artists=...),
            *delivery(3, 1, tracks={"track_id": "no array"}),
        ],
    )
    for _ in range(2):
        report = load.load_deliveries(raw, files_df)
        assert ids_by_day(raw, TRACKS) == {1: ["a", None, "b"], 2: ["old"], 3: ["old"]}
    assert ids_by_day(raw, ARTISTS) == {2: ["old"], 3: ["old"]}
    assert report.failed_days == [june(2), june(3)]
    assert_rows_equal(
        raw.read(TRACKS, [june(1)]).select("ordinal", "loaded_at"),
        [(n, at(1, 23)) for n in range(3)],
    )


def test_loads_single_day_from_json_array_files(raw, tmp_path):
    contents = {
        "tracks/b": [track("é")],
        "tracks/a": [track("a")],
        "artists/a": [],
        "audio_features/a": [],
    }
    for day in (1, 2):
        for name, records in contents.items():
            entity, stem = name.split("/")
            file = tmp_path / "arrays" / entity / str(june(day)) / f"{stem}.json"
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_text(
                json.dumps(records, indent=2, ensure_ascii=False), encoding="utf-8"
            )
    load.load_folder(raw, str(tmp_path / "arrays"), june(2))
    assert ids_by_day(raw, TRACKS) == {1: ["old"], 2: ["a", "é"], 3: ["old"]}
    assert load.load_folder(raw, str(tmp_path / "arrays"), june(3)).failed_days == [
        june(3)
    ]


def test_replays_archived_day_with_missing_entity(spark, raw, tmp_path):
    tables = dict.fromkeys(ENTITIES, create_raw_table(spark, []))
    tables[TRACKS] = create_raw_table(
        spark, [raw_row(track("b"), 2), raw_row(track("a"), 2)]
    )
    archive.export_all(tables, LandingZone(spark, str(tmp_path / "archive")))
    load.load_folder(raw, str(tmp_path / "archive"))
    assert ids_by_day(raw, TRACKS) == {1: ["old"], 2: ["b", "a"], 3: ["old"]}
    assert ids_by_day(raw, ARTISTS) == {1: ["old"], 3: ["old"]}


def test_extraction_overwrites_only_accepted_partitions(spark, raw, tmp_path):
    landing_dir = tmp_path / "landing"
    initial_rows = [
        row for day in (1, 2, 3) for row in lastfm_chart_responses(day, ["z", "a", "z"])
    ]
    extract_to_folder(responses(spark, initial_rows), "lastfm", str(landing_dir))
    rerun_rows = [
        *lastfm_chart_responses(1, []),
        lastfm_chart_responses(2, ["without its artist chart"])[0],
    ]
    extraction = extract_to_folder(
        responses(spark, rerun_rows), "lastfm", str(landing_dir)
    )

    assert [day.run_date for day in extraction.refused] == [june(2)]
    assert landed(landing_dir, "tracks", 1) == []
    for day in (2, 3):
        assert [
            record["track_name"] for record in landed(landing_dir, "tracks", day)
        ] == ["z", "a"]
    assert set(landed(landing_dir, "audio_features", 3)[0]) == {
        "ordinal",
        *AUDIO_FEATURES.fields,
    }

    (landing_dir / "artists" / f"run_date={june(2)}" / "extra.json").write_text(
        '{"ordinal": 5, "art'
    )
    assert load.load_folder(raw, str(landing_dir)).failed_days == [june(2)]
    assert load.load_folder(raw, str(landing_dir), june(4)).failed_days == [june(4)]
    assert ids_by_day(raw, TRACKS) == {2: ["old"], 3: ["lfm:echo:z", "lfm:echo:a"]}


def test_providers_are_loaded_together_and_rejected_independently(spark, raw):
    rows = [
        *lastfm_chart_responses(1, ["l"]),
        response_row("deezer chart_tracks", {"data": deezer_items(50)}, 1),
        response_row(
            "spotify search_tracks", {"tracks": {"items": [spotify_item("s")]}}, 2
        ),
        response_row("spotify artist", {}, 3, fetched_at=at(1, 20)),
        *lastfm_chart_responses(2, ["l"]),
        response_row("deezer chart_tracks", {"data": deezer_items(49) * 2}, 4, day=2),
        response_row("deezer chart_tracks", {"data": []}, 5, day=3),
    ]
    extraction = load.load_responses(raw, responses(spark, rows))
    rejected_days = [
        (day.run_date.day, day.unique_tracks) for day in extraction.refused
    ]
    assert rejected_days == [(2, 49), (3, 0)]
    assert ids_by_day(raw, TRACKS) == {
        1: ["s", *map(str, range(1, 51)), "lfm:echo:l"],
        2: ["lfm:echo:l"],
        3: ["old"],
    }
    first_row = raw.read(TRACKS, [june(1)]).filter("ordinal = 0").first()
    assert first_row.loaded_at == at(1, 20)
    assert set(json.loads(first_row.raw_data)) == set(TRACKS.fields)


def round_trip_responses(spark, data_dir, rows):
    responses(spark, rows).write.parquet(str(data_dir / "api_responses.parquet"))
    return InputTables(spark, str(data_dir)).responses()


def test_attempts_are_ranked_once_for_all_providers(spark, tmp_path, stored_plans):
    def create_search_row(track_id, request_id, **columns):
        body = {"tracks": {"items": [spotify_item(track_id)]}}
        return response_row("spotify search_tracks", body, request_id, **columns)

    rows = [
        *lastfm_chart_responses(1, ["l"]),
        create_search_row("retried", 1),
        create_search_row("s", 1, attempt=2),
        create_search_row("lost to an endpoint that is not extracted", 2),
        response_row("deezer track", {}, 2, attempt=2),
        create_search_row("lost to another provider's feed", 3),
        response_row("deezer chart_tracks", {"data": deezer_items(50)}, 3, attempt=2),
        create_search_row("lost to an attempt without an answer", 4),
        response_row("spotify search_tracks", None, 4, attempt=2, status=None),
        response_row("spotify artists_batch", {"artists": [None, {"id": "lead"}]}, 5),
        response_row(
            "spotify audio_features", {"audio_features": [{"id": None}, {"id": "s"}]}, 6
        ),
        response_row("spotify artist", {}, 7, day=2),
    ]
    extraction = extract(round_trip_responses(spark, tmp_path, rows + rows))
    assert sum("attempt#" in plan and "Window" in plan for plan in stored_plans) == 1
    assert_rows_equal(
        extraction.report().drop("unique_tracks"),
        [
            (june(1), "spotify", True, 1, 1, 1),
            (june(1), "deezer", True, 50, 1, 50),
            (june(1), "lastfm", True, 1, 1, 1),
            (june(2), "spotify", True, 0, 0, 0),
        ],
    )
    assert_rows_equal(
        extraction.records[TRACKS].rows.filter("ordinal = 0").select("track_id"),
        [("s",)],
    )


def test_run_dates_and_load_times_are_computed_in_single_scan(
    spark, raw, tmp_path, stored_plans
):
    rows = [
        *lastfm_chart_responses(1, ["a"]),
        response_row(
            "lastfm top_tracks", None, 100, attempt=0, status=None, fetched_at=at(1, 20)
        ),
        *lastfm_chart_responses(2, ["b"]),
        response_row("radio playlist", {}, 1, day=2, fetched_at=at(2, 21)),
        response_row("radio playlist", {}, 2, day=2, fetched_at=None),
        response_row("spotify search_tracks", None, 3, day=3, status=500),
        response_row("spotify search_tracks", {}, 3, day=4, attempt=2),
    ]
    load.load_responses(raw, round_trip_responses(spark, tmp_path, rows + rows))
    for entity in ENTITIES:
        load_times_df = raw.read(entity).select("run_date", "loaded_at")
        assert_rows_equal(load_times_df, [(june(1), at(1, 20)), (june(2), at(2, 21))])
    scans = [
        line
        for plan in stored_plans
        for line in plan.splitlines()
        if "FileScan" in line
    ]
    assert sum("fetched_at#" in scan and "body#" not in scan for scan in scans) == 1


def test_loading_no_responses_is_noop(spark, raw):
    assert load.load_responses(raw, responses(spark, [])).days == []
    assert ids_by_day(raw, TRACKS) == {1: ["old"], 2: ["old"], 3: ["old"]}


def test_archive_round_trips_values_and_rejects_malformed_records(spark, tmp_path):
    records = [
        artist(
            ' "Quoted",\ttab\nline\\   é 🎵 ', genres=["", None], followers=2**63 - 1
        ),
        artist("", genres=[], image_url="", ingested_at="2024-06-01"),
        {},
    ]
    raw_df = create_raw_table(
        spark, [raw_row(record, day) for day, record in enumerate(records, 1)]
    )
    zone = LandingZone(spark, str(tmp_path))
    archive.export(
        raw_df.union(raw_df).union(create_raw_table(spark, [raw_row([], 9)])),
        ARTISTS,
        zone,
    )
    actual_df = zone.read(ARTISTS).orderBy("ordinal")
    assert (
        actual_df.collect()
        == parse_records(raw_df, ARTISTS).select(actual_df.columns).collect()
    )

    (tmp_path / "artists" / f"run_date={june(1)}" / "extra.json").write_text(
        '{"ordinal": 9} tail'
    )
    with pytest.raises(Exception, match="malformed artists record"):
        zone.read(ARTISTS).count()
