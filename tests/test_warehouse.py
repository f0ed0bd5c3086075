"""Tests for layer builds and the end-to-end flows from API responses to validated marts."""

import re

import pytest

from tests.support import (
    artist,
    assert_rows_equal,
    june,
    lastfm_chart_responses,
    raw_row,
    create_raw_table,
    responses,
    track,
    with_raw_tables,
)
from tracklake.models import mart
from tracklake.models.staging import STG_TRACKS
from tracklake.plans import refresh
from tracklake.plans.dictionary import data_dictionary
from tracklake.plans.warehouse import DIMENSION, FACT, MART, Warehouse
from tracklake.queries import flows
from tracklake.queries.expected import expected_sql
from tracklake.records import ARTISTS, ENTITIES, TRACKS


def test_views_reflect_loads_and_builds_merge_into_dimension(spark, warehouse, layers):
    def load_day(day, followers):
        records = {
            TRACKS: track(f"t{day}", primary_artist_name="Nova"),
            ARTISTS: artist("Nova", followers=followers),
        }
        warehouse.raw.restore(
            {e: create_raw_table(spark, [raw_row(r, day)]) for e, r in records.items()}
        )

    warehouse.build_staging()
    assert spark.table(f"{layers.staging}.stg_tracks").isEmpty()
    load_day(1, followers=10)
    warehouse.build_marts()
    assert spark.table(f"{layers.marts}.{FACT}").count() == 1
    load_day(2, followers=20)
    staged = spark.table(f"{layers.staging}.stg_tracks")
    assert_rows_equal(staged, STG_TRACKS.latest(warehouse.raw.read(TRACKS)).collect())
    assert staged.count() == 2

    merged = warehouse.build_marts()[DIMENSION].collect()
    assert {(row.follower_count, row.valid_to) for row in merged} == {
        (10, june(2)),
        (20, None),
    }
    tracks = spark.table(f"{layers.marts}.{FACT}").select("track_id", "follower_count")
    assert_rows_equal(tracks, [("t1", 20), ("t2", 20)])
    warehouse.build_marts()
    # The catalog lists the partition column last.
    catalog_table = spark.table(f"{layers.marts}.{DIMENSION}")
    assert sorted(catalog_table.columns) == sorted(merged[0].asDict())
    assert_rows_equal(catalog_table.select(*merged[0].asDict()), merged)


def test_rejects_layer_names_used_by_another_warehouse(spark, warehouse, layers):
    warehouse.build_staging()
    with pytest.raises(ValueError, match="already stands for"):
        Warehouse(spark, f"{warehouse.root}-other", layers).build_staging()


def test_rerun_completes_partially_failed_refresh(spark, warehouse, monkeypatch):
    api_responses = responses(
        spark,
        lastfm_chart_responses(1, ["a"], listeners=10)
        + lastfm_chart_responses(2, ["a", "b"], 20),
    )
    first_result = refresh.daily_refresh(warehouse, api_responses, " LastFM ", june(1))
    assert first_result.failed_rules == []
    published = first_result.mart.collect()

    with monkeypatch.context() as patch:
        patch.setattr(
            mart, "build", lambda fact: fact.filter("raise_error('lost') IS NULL")
        )
        with pytest.raises(Exception, match="lost"):
            refresh.daily_refresh(warehouse, api_responses)
    assert_rows_equal(warehouse.table(MART).read(), published)

    rerun_result = refresh.daily_refresh(warehouse, api_responses)
    top_artists = rerun_result.mart.filter("agg_type = 'top_artists'")
    assert_rows_equal(
        top_artists.select("dimension_value", "track_count", "follower_count"),
        [("Echo", 2, 20)],
    )
    assert [warehouse.raw.read(entity).count() for entity in ENTITIES] == [3, 2, 3]
    versions = warehouse.table(DIMENSION).read().select("follower_count", "valid_to")
    assert_rows_equal(versions, [(10, june(2)), (20, None)])


def test_rejected_day_or_unknown_provider_writes_nothing(spark, warehouse, tmp_path):
    api_responses = responses(spark, lastfm_chart_responses(1, ["a"])[:1])
    with pytest.raises(ValueError, match="unknown provider"):
        refresh.daily_refresh(warehouse, api_responses, "radio")
    assert refresh.daily_refresh(warehouse, api_responses).mart is None
    assert list(tmp_path.iterdir()) == []


def test_backfill_of_earlier_day_repairs_dimension_history(spark, warehouse):
    response_rows = [
        row
        for day in (1, 2, 3)
        for row in lastfm_chart_responses(day, ["a"], listeners=day)
    ]
    refresh.backfill(warehouse, responses(spark, response_rows), first=june(3))
    refresh.backfill(warehouse, responses(spark, response_rows), last=june(1))
    versions = (
        warehouse.table(DIMENSION)
        .read()
        .select("follower_count", "valid_from", "valid_to")
    )
    assert_rows_equal(versions, [(1, june(1), june(3)), (3, june(3), None)])
    assert_rows_equal(
        warehouse.table(FACT).read().select("run_date", "follower_count"),
        [(june(3), 3)],
    )


def create_nova_raw_tables(spark, *days):
    records = {
        TRACKS: [(track(f"t{day}", primary_artist_name="Nova"), day) for day in days],
        ARTISTS: [(artist("Nova", followers=day), day) for day in days],
    }
    return {
        e: create_raw_table(spark, [raw_row(*row) for row in records.get(e, [])])
        for e in ENTITIES
    }


def test_add_day_is_idempotent_and_mart_build_prunes_partitions(
    spark, warehouse, stored_plans
):
    warehouse.raw.restore(create_nova_raw_tables(spark, 1))
    warehouse.build_marts()
    for _ in range(2):
        refresh.add_day(warehouse, create_nova_raw_tables(spark, 1, 2, 3), june(2))
        versions = spark.table(warehouse.qualify(DIMENSION)).select(
            "follower_count", "valid_to"
        )
        assert_rows_equal(versions, [(1, june(2)), (2, None)])
        tracks = spark.table(warehouse.qualify(FACT)).select(
            "run_date", "follower_count"
        )
        assert_rows_equal(tracks, [(june(1), 2), (june(2), 2)])
    assert re.search(r"PartitionFilters: \[[^\]]*run_date#\d+ = ", stored_plans[-1])


def test_mart_reads_only_latest_non_empty_partition(spark, warehouse, monkeypatch):
    original_build, input_dates = mart.build, []

    def build_spy(fact):
        input_dates.append(
            {re.search(r"run_date=([\d-]+)", file)[1] for file in fact.inputFiles()}
        )
        return original_build(fact)

    monkeypatch.setattr(mart, "build", build_spy)
    warehouse.raw.restore(create_nova_raw_tables(spark, 1, 2, 3))
    warehouse.build_marts()
    refresh.add_day(warehouse, create_nova_raw_tables(spark, 1, 2), june(3))
    assert input_dates == [{str(june(3))}, {str(june(2))}]
    assert_rows_equal(
        warehouse.table(FACT).read().select("track_id"), [("t1",), ("t2",)]
    )


def test_default_and_custom_descriptions_are_published_and_survive_rebuilds(
    spark, warehouse, layers
):
    warehouse.raw.restore(create_nova_raw_tables(spark, 1))
    warehouse.build_marts()
    warehouse.document({"stg_tracks": "Ours.", "*.run_date": "The load's day."})
    spark.sql(f"DROP DATABASE {layers.marts} CASCADE")
    warehouse = Warehouse(spark, warehouse.root, layers)
    refresh.add_day(warehouse, create_nova_raw_tables(spark, 2), june(2))

    entries = {
        (row.model, row.column_name): row
        for row in data_dictionary(warehouse).collect()
    }
    assert len(entries) == 3 * 4 + 19 + 11 + 21 + 14 + 40 + 14
    assert all(
        row.model_description and row.column_description for row in entries.values()
    )
    track_id_entry = entries["stg_tracks", "track_id"]
    assert track_id_entry[3:9] == (
        "string",
        "raw_tracks",
        "not_null,unique",
        2,
        0,
        "Ours.",
    )
    assert entries[FACT, "energy"][4:8] == (
        "dim_artists,stg_audio_features,stg_tracks",
        "",
        2,
        2,
    )
    for model in ("raw_artists", "stg_artists", FACT):
        assert entries[model, "run_date"].column_description == "The load's day."
    assert {"maximum", "sum"} <= set(
        entries[MART, "total_plays"].column_description.split()
    )


def with_loaded_samples(duck, condition):
    """Return the sample tables after loading the extracted days and sources matching ``condition``."""
    loaded_dates_sql = f"SELECT run_date FROM ({expected_sql('provider_extract')}) WHERE landed AND {condition}"
    return with_raw_tables(
        duck,
        lambda entity: f"""
            SELECT * FROM raw_{entity} WHERE run_date NOT IN ({loaded_dates_sql})
            UNION ALL BY NAME
            SELECT raw_data, loaded_at, ordinal, run_date FROM ({expected_sql("extracted_rows")})
            WHERE entity = '{entity}' AND {condition}
        """,
    )
