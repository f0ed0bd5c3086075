"""Test that valid JSON is parsed and invalid JSON rejected without the library's session config.

The malformed payloads are synthetic test data.
"""

import pytest

from tests.support import (
    assert_rows_equal,
    delivery,
    final_plan,
    june,
    landing_files,
    raw_row,
    create_raw_table,
    response_row,
    responses,
)
from tracklake.models.staging import STG_TRACKS
from tracklake.providers.responses import classify_attempts
from tracklake.quality import audits
from tracklake.queries.extraction import spotify_tracks
from tracklake.records import TRACKS
from tracklake.sources import deliveries

# Suffixes that try to close any array or object a parser might wrap around the payload.
INJECTION_SUFFIXES = [
    ",null]} junk",
    "]}} junk",
    '],"k":null}}',
    '],"text":[{}',
    ']},"x":{"y":[1',
    ",null",
    "]",
]


@pytest.fixture
def plain(spark):
    session = spark.newSession()
    assert session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    return session


def test_validates_response_bodies(plain):
    bodies = ['{"data":[{"id":1,"title":"a","title":"a"}]}']
    bodies += ['{"data":[]}' + suffix for suffix in INJECTION_SUFFIXES]
    rows = [
        response_row("deezer chart_tracks", body, n) for n, body in enumerate(bodies)
    ]
    outcomes_df = classify_attempts(responses(plain, rows)).select(
        "request_id", "outcome"
    )
    assert_rows_equal(
        outcomes_df, enumerate(["usable", *["bad_body"] * len(INJECTION_SUFFIXES)])
    )


def test_validates_landing_files(plain):
    contents = [
        '[{"track_id":"a","x":1,"x":1}]',
        *("[]" + suffix for suffix in INJECTION_SUFFIXES),
    ]
    files_df = landing_files(
        plain, [delivery(1, 1, tracks=content)[0] for content in contents]
    )
    counts_df = deliveries.inspect_files(files_df).select("file_id", "records")
    assert_rows_equal(counts_df, enumerate([1, *[None] * len(INJECTION_SUFFIXES)]))


def test_validates_raw_records(plain):
    malformed = [
        '{"track_id":"a","track_name":"b"}' + suffix for suffix in INJECTION_SUFFIXES
    ]
    valid = (
        '{"track_id":"old","track_id":"new","track_name":"b","album_id":{"k":1,"k":2}}'
    )
    raw_df = create_raw_table(plain, map(raw_row, [*malformed, valid]))
    assert_rows_equal(STG_TRACKS.latest(raw_df).select("track_id"), [("new",)])
    assert_rows_equal(
        audits.find_invalid_rows({TRACKS: raw_df}).select("reason"),
        [("not_object",)] * len(malformed),
    )


def test_schema_drift_counts_duplicate_keys_once_per_record(plain):
    raw_df = create_raw_table(
        plain, map(raw_row, ['{"k":"a","k":2}', '{"o":{"k":1,"k":2},"k":null}', "[]"])
    )
    assert_rows_equal(
        audits.schema_drift({TRACKS: raw_df}).drop(
            "entity", "source", "first_run_date"
        ),
        [
            ("k", "number", 1, june(1)),
            ("k", "null", 1, june(1)),
            ("o", "object", 1, june(1)),
        ],
    )


def test_feed_scans_and_parses_each_body_once(spark, data_dir, stored_plans):
    result_df = spotify_tracks(spark, data_dir)
    plans = "\n".join([*stored_plans, final_plan(result_df)])
    scans = [
        line for line in plans.splitlines() if "FileScan" in line and "attempt#" in line
    ]
    assert sorted("body#" in scan for scan in scans) == [False, True]
    assert plans.count("JsonToStructsEvaluator") + plans.count("from_json") == 1
