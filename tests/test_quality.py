"""Test data quality rules and audits on data with known defects."""

import pytest

from tests.support import (
    artist,
    assert_rows_equal,
    at,
    june,
    raw_row,
    create_raw_table,
    table,
    track,
)
from tracklake.models import dimension
from tracklake.models.staging import STG_ARTISTS, STG_TRACKS
from tracklake.plans.archive import quarantine
from tracklake.quality import audits, rules, side_effects
from tracklake.quality.suite import RULES
from tracklake.records import ARTISTS, AUDIO_FEATURES, TRACKS
from tracklake.sources.tables import SnapshotTable


@pytest.fixture(scope="module")
def models(spark):
    songs = [
        (1, "a", 0, "x"),
        (2, "a", 10, "x"),
        (3, "a", 11, "y"),
        (4, "A", -1, "y"),
        (5, None, None, "y"),
        (6, None, 5, None),
    ]
    return {
        "songs": table(spark, "id int, tag string, score int, owner string", songs),
        "owners": table(spark, "name string", [("x",), ("x",), (None,)]),
    }


def test_report_counts_failures_per_rule(models):
    expected_failures = {
        rules.NotNull("songs", "tag"): 2,
        rules.NotNull("songs", "id"): 0,
        rules.Unique("songs", "tag"): 1,
        rules.Unique("songs", "owner", within=("tag",)): 1,
        rules.AcceptedRange("songs", "score", 0, 10): 2,
        rules.AcceptedRange("songs", "id", low=2, inclusive=False): 2,
        rules.AcceptedValues("songs", "tag", ("A",)): 1,
        rules.AcceptedValues("songs", "owner", ("x",), where="id < 3"): 0,
        rules.Relationship("songs", "owner", "owners", "name"): 3,
    }
    assert_rows_equal(
        rules.report(models, list(expected_failures)),
        [
            (rule.model, rule.column, rule.name, n, n == 0)
            for rule, n in expected_failures.items()
        ],
    )


def test_find_violations_returns_all_failing_rows(models):
    suite = [
        rules.Unique("songs", "tag"),
        rules.AcceptedRange("songs", "score", high=10),
    ]
    assert_rows_equal(
        rules.find_violations(models, suite, {"songs": "id"}).drop(
            "model", "column_name"
        ),
        [
            *(("unique", key, "a", None) for key in "123"),
            ("accepted_range", "3", None, 11.0),
        ],
    )


def test_parsed_rules_report_all_failures_in_one_error(models):
    suite = rules.parse_rules(
        [
            {"rule": "not_null", "model": "songs", "column": "tag"},
            {"rule": "accepted_range", "model": "songs", "column": "score", "low": 0},
            {"rule": "unique", "model": "songs", "column": "id"},
        ]
    )
    with pytest.raises(rules.QualityError, match="2 quality rules failed"):
        rules.enforce(rules.report(models, suite))
    rules.enforce(rules.report(models, suite[2:]))
    with pytest.raises(ValueError, match="unknown rule"):
        rules.parse_rules([{"rule": "tasteful"}])


def test_standard_suite_has_no_duplicate_rules():
    assert (
        len({(rule.model, rule.column, rule.name) for rule in RULES})
        == len(RULES)
        == 32
    )


def test_quarantine_records_first_failure_reason_and_is_idempotent(spark, tmp_path):
    tracks = create_raw_table(
        spark,
        [
            raw_row('"gone"'),
            raw_row({"track_id": True, "popularity": "n/a"}),
            raw_row(track("t", popularity="n/a", explicit=1, ingested_at="2024-02-30")),
            raw_row(
                track("", popularity="-5", release_date="unknown", track_number=None)
            ),
        ],
    )
    raw = {
        TRACKS: tracks.union(tracks),
        AUDIO_FEATURES: create_raw_table(
            spark, [raw_row({"track_id": "t", "bpm": "fast", "energy": 7})]
        ),
    }
    quarantine_table = SnapshotTable(spark, str(tmp_path))
    quarantine(raw, quarantine_table)
    assert_rows_equal(
        quarantine(raw, quarantine_table).select("ordinal", "reason", "bad_keys"),
        [
            (0, "not_object", None),
            (1, "missing_key", "track_id,track_name"),
            (2, "bad_value", "explicit,ingested_at,popularity"),
        ],
    )
    assert quarantine_table.read().filter("ordinal = 0").first().raw_data == '"gone"'


def test_load_calendar_reports_gaps_and_late_rows(spark):
    raw = {
        TRACKS: create_raw_table(
            spark, [raw_row(None, 1), raw_row(track("t"), 3, at(4, 0))]
        ),
        ARTISTS: create_raw_table(spark, [raw_row(artist("Nova"), 1, at(1, 23.9))]),
        AUDIO_FEATURES: create_raw_table(spark, [raw_row({}, 1)]),
    }
    assert_rows_equal(
        audits.load_calendar(raw).select("run_date", "status", "late_rows"),
        [(june(1), "complete", 0), (june(2), "missing", 0), (june(3), "incomplete", 1)],
    )


def test_volume_anomalies_flag_missing_source_when_other_sources_have_data(spark):
    volumes = {1: 4, 2: 4, 3: 1, 4: 9, 5: 8}
    rows = [
        raw_row(track("t", source="deezer"), d)
        for d, n in volumes.items()
        for _ in range(n)
    ]
    rows += [raw_row(None, day) for day in range(1, 7)]
    assert_rows_equal(
        audits.volume_anomalies({TRACKS: create_raw_table(spark, rows)}).drop("entity"),
        [
            ("deezer", june(3), 1, 4, "thin"),
            ("deezer", june(4), 9, 4, "surge"),
            ("deezer", june(6), 0, 4, "missing"),
        ],
    )


def test_track_is_shadowed_only_when_older_run_date_is_loaded_later(spark):
    rows = [
        raw_row(track("shadowed", popularity=None), 1, at(9)),
        *(raw_row(track("shadowed", popularity=plays), 3) for plays in (30, 31)),
        *(raw_row(track("loaded together"), day, at(9)) for day in (1, 2)),
    ]
    result = side_effects.find_shadowed_tracks(
        STG_TRACKS.candidates(create_raw_table(spark, rows))
    )
    assert_rows_equal(result, [("shadowed", june(1), None, june(3), 30)])


def test_artist_name_collisions_require_same_source_and_run_date(spark):
    rows = [
        *(
            raw_row(artist("Nova", artist_id=artist_id))
            for artist_id in ("a", "a", "b", "", None)
        ),
        raw_row(artist("Echo", artist_id="a")),
        raw_row(artist("Echo", artist_id="b", source=None)),
        raw_row(artist("Echo", artist_id="c"), 2),
    ]
    result = side_effects.find_artist_name_collisions(
        STG_ARTISTS.candidates(create_raw_table(spark, rows))
    )
    assert_rows_equal(result, [("nova", "spotify", 2, 1, june(1))])


def test_versions_are_classified_by_first_matching_cause(spark):
    records_by_cause = {
        "new_artist": artist("Nova", followers=1, source=None),
        "other_source": artist("Nova", followers=2),
        "audience": artist("Nova", followers=3, genres=[]),
        "genres": artist("Nova", followers=4, genres=["pop"]),
        "other_id": artist("Nova", followers=5, artist_id="namesake"),
    }
    raw = create_raw_table(
        spark,
        [
            raw_row(record, day)
            for day, record in enumerate(records_by_cause.values(), 1)
        ],
    )
    assert_rows_equal(
        side_effects.count_versions_by_cause(
            dimension.build_history(STG_ARTISTS.daily(raw))
        ),
        [(june(day), cause, 1) for day, cause in enumerate(records_by_cause, 1)],
    )
