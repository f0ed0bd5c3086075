"""Test data builders and assertion helpers. All names and payloads in the tests are synthetic."""

import json
import math
from collections import Counter
from datetime import date, datetime, timedelta

from tracklake.operators.frames import literal_rows
from tracklake.queries.expected import expected_sql
from tracklake.records import ENTITIES, RAW_SCHEMA
from tracklake.sources.inputs import LANDING_FILES_SCHEMA, RESPONSES_SCHEMA


def june(day):
    return date(2024, 6, 1) + timedelta(days=day - 1)


def at(day, hour=6):
    return datetime(2024, 6, 1) + timedelta(days=day - 1, hours=hour)


def _to_json_text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def raw_row(record, day=1, loaded_at=None, **columns):
    return {
        "raw_data": _to_json_text(record),
        "run_date": june(day),
        "loaded_at": loaded_at or at(day),
        **columns,
    }


def create_raw_table(spark, rows):
    return literal_rows(
        spark, ({"ordinal": n, **row} for n, row in enumerate(rows)), RAW_SCHEMA
    )


def track(track_id, **fields):
    return {
        "track_id": track_id,
        "track_name": f"Song {track_id}",
        "source": "spotify",
        **fields,
    }


def artist(name, **fields):
    return {
        "artist_id": f"id-{name}",
        "artist_name": name,
        "source": "spotify",
        **fields,
    }


def response_row(endpoint, body, request_id=1, day=1, **columns):
    provider, endpoint_name = endpoint.split()
    return {
        "request_id": request_id,
        "provider": provider,
        "endpoint": endpoint_name,
        "feed_rank": 1,
        "page": 1,
        "attempt": 1,
        "status": 200,
        "body": _to_json_text(body),
        "run_date": june(day),
        "fetched_at": at(day),
        **columns,
    }


def responses(spark, rows):
    return literal_rows(spark, rows, RESPONSES_SCHEMA)


def spotify_item(track_id, **fields):
    return {
        "id": str(track_id),
        "name": "Song",
        "duration_ms": 1000,
        "popularity": 50,
        "album": {"id": "album"},
        "artists": [{"id": "lead", "name": "Lead"}],
        **fields,
    }


def deezer_items(count, first=1):
    return [
        {
            "id": n,
            "title": f"Song {n}",
            "duration": 90,
            "artist": {"id": 7, "name": "Ghost"},
        }
        for n in range(first, first + count)
    ]


def lastfm_chart_responses(day, titles, listeners=10):
    """Build a day's Last.fm track and artist charts, with one artist and one track per title."""
    credit = {"name": "Echo", "mbid": "echo"}
    tracks = [
        {"name": t, "duration": "200", "playcount": "1000", "artist": credit}
        for t in titles
    ]
    artists = (
        [{**credit, "playcount": "5", "listeners": str(listeners)}] if titles else []
    )
    return [
        response_row(
            "lastfm top_tracks", {"tracks": {"track": tracks}}, 100 * day, day
        ),
        response_row(
            "lastfm top_artists", {"artists": {"artist": artists}}, 100 * day + 1, day
        ),
    ]


def delivery(day, number, landed_at=None, **contents):
    """Build a delivery's landing file rows. Entities default to ``[]``; ``...`` omits one."""
    contents = {"tracks": [], "artists": [], "audio_features": [], **contents}
    return [
        {
            "entity": entity,
            "run_date": june(day),
            "delivery": number,
            "landed_at": landed_at or at(day, number),
            "file_path": f"{entity}/{june(day)}/{number}.json",
            "content": _to_json_text(content),
        }
        for entity, content in contents.items()
        if content is not ...
    ]


def landing_files(spark, rows):
    rows_with_ids = ({"file_id": n, **row} for n, row in enumerate(rows))
    return literal_rows(spark, rows_with_ids, LANDING_FILES_SCHEMA)


def table(spark, schema, rows):
    """Create a DataFrame from tuples. The DDL schema must not contain nested commas."""
    column_names = [column.split()[0] for column in schema.split(",")]
    return literal_rows(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


def _values_equal(value, other):
    if isinstance(value, float) and isinstance(other, float | int):
        return math.isclose(value, other, rel_tol=1e-10, abs_tol=1e-11)
    return value == other


def _sort_key(row):
    """Sort by non-float values first, so rounding error cannot change which rows are compared."""
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def assert_rows_equal(df, expected):
    """Assert that rows match in any order, tolerating float error caused by summation order."""
    actual_counts = Counter(map(tuple, df.collect()))
    expected_counts = Counter(map(tuple, expected))
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert len(extra) == len(missing), (extra[:5], missing[:5])
    mismatches = [
        (a, b)
        for a, b in zip(extra, missing)
        if len(a) != len(b) or not all(map(_values_equal, a, b))
    ]
    assert mismatches[:5] == []


def assert_df_equal(df, other):
    assert_rows_equal(df, other.select(df.columns).collect())


def expected_rows(duck, query_name):
    """Run a query's reference SQL in DuckDB and return the rows as dictionaries."""
    result = duck.execute(expected_sql(query_name))
    column_names = [column[0] for column in result.description]
    return [dict(zip(column_names, row)) for row in result.fetchall()]


def with_raw_tables(duck, sql_for_entity):
    """Return a cursor with each raw table shadowed by the query ``sql_for_entity(entity.name)``."""
    cursor = duck.cursor()
    for entity in ENTITIES:
        cursor.execute(
            f"CREATE TEMP TABLE raw_{entity.name} AS {sql_for_entity(entity.name)}"
        )
    return cursor


def final_plan(df):
    """Return the executed physical plan. Call this after an action."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
